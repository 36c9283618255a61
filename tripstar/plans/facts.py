"""The trip fact and the key lookups behind it.

Nine of the fact's eleven keys are functions of the trip's own columns (the
day, the hour, the codes), because those dimensions are built from the same
trips. They are computed as expressions, which keeps the whole fact build in
one map-only stage. Only the zone keys need the lookup: an id that is not a
zone gets a NULL key. The ``lookup_*`` functions resolve the same keys by
joining the dimensions, for callers holding other dimension tables; tests
check that both routes agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar import schemas
from tripstar.functions import timekeys as tk
from tripstar.operators import joins, quality


def _pickup():
    return F.col("pickup_datetime_utc")


def _dropoff():
    return F.col("dropoff_datetime_utc")


def derive_trip_times(unified: DataFrame) -> DataFrame:
    """Signed duration and the day and hour of both ends of every trip."""
    return unified.select(
        "pickup_datetime_utc",
        "dropoff_datetime_utc",
        tk.duration_seconds(_pickup(), _dropoff()).alias("trip_duration_seconds"),
        tk.calendar_day(_pickup()).alias("pickup_date"),
        tk.calendar_day(_dropoff()).alias("dropoff_date"),
        tk.hour_of_day(_pickup()).alias("pickup_hour"),
        tk.hour_of_day(_dropoff()).alias("dropoff_hour"),
    )


def zone_keys(trips: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Add pu_zone_sk and do_zone_sk: the location id when it is a zone, else NULL."""
    ids = dim_zones.select("zone_sk").distinct()
    out = joins.lookup_key(trips, ids, "pu_location_id", "zone_sk", "zone_sk", "pu_zone_sk")
    return joins.lookup_key(out, ids, "do_location_id", "zone_sk", "zone_sk", "do_zone_sk")


def fct_trips(unified: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """One fact row per unified trip, repeated trips included."""
    keyed = unified.select(
        tk.date_sk(tk.calendar_day(_pickup())).alias("pickup_date_sk"),
        tk.date_sk(tk.calendar_day(_dropoff())).alias("dropoff_date_sk"),
        tk.hour_of_day(_pickup()).alias("pickup_time_sk"),
        tk.hour_of_day(_dropoff()).alias("dropoff_time_sk"),
        "pu_location_id",
        "do_location_id",
        F.col("vendor_id").alias("vendor_sk"),
        F.col("rate_code_id").alias("rate_code_sk"),
        F.col("payment_type_id").alias("payment_type_sk"),
        F.col("trip_type").alias("trip_type_sk"),
        F.col("service_type").alias("service_type_sk"),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra_charge",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        "total_amount",
        tk.duration_seconds(_pickup(), _dropoff()).alias("trip_duration_seconds"),
    )
    return zone_keys(keyed, dim_zones).select(*schemas.FACT_COLUMNS)


def references() -> list[quality.Reference]:
    """What each of the fact's keys stands for in a Silver trip, and where the dimensions hold it."""
    day = lambda ts: tk.date_sk(tk.calendar_day(ts))
    return [
        ("pickup_date_sk", day(_pickup()), "dim_date", "date_sk"),
        ("dropoff_date_sk", day(_dropoff()), "dim_date", "date_sk"),
        ("pickup_time_sk", tk.hour_of_day(_pickup()), "dim_time", "time_sk"),
        ("dropoff_time_sk", tk.hour_of_day(_dropoff()), "dim_time", "time_sk"),
        ("pu_zone_sk", F.col("pu_location_id"), "dim_zones", "zone_sk"),
        ("do_zone_sk", F.col("do_location_id"), "dim_zones", "zone_sk"),
        ("vendor_sk", F.col("vendor_id"), "dim_vendor", "vendor_sk"),
        ("rate_code_sk", F.col("rate_code_id"), "dim_rate_code", "rate_code_sk"),
        ("payment_type_sk", F.col("payment_type_id"), "dim_payment_type", "payment_type_sk"),
        ("trip_type_sk", F.col("trip_type"), "dim_trip_type", "trip_type_sk"),
        ("service_type_sk", F.col("service_type"), "dim_service_type", "service_type_sk"),
    ]


def lookup_date_keys(unified: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Date keys through dim_date, joined on the calendar day of each end.

    dim_date has at most one row per day of the trip window, so it is
    broadcast without a size probe.
    """
    trips = unified.select(
        "pickup_datetime_utc",
        "dropoff_datetime_utc",
        tk.calendar_day(_pickup()).alias("_pd"),
        tk.calendar_day(_dropoff()).alias("_dd"),
    )
    out = joins.lookup_key(trips, dim_date, "_pd", "date_key", "date_sk", "pickup_date_sk", broadcast=True)
    out = joins.lookup_key(out, dim_date, "_dd", "date_key", "date_sk", "dropoff_date_sk", broadcast=True)
    return out.select("pickup_datetime_utc", "dropoff_datetime_utc", "pickup_date_sk", "dropoff_date_sk")


def lookup_time_keys(unified: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Hour keys through dim_time (at most 24 rows, always broadcast)."""
    trips = unified.select(
        "pickup_datetime_utc",
        "dropoff_datetime_utc",
        tk.hour_of_day(_pickup()).alias("_ph"),
        tk.hour_of_day(_dropoff()).alias("_dh"),
    )
    out = joins.lookup_key(trips, dim_time, "_ph", "hour_of_day", "time_sk", "pickup_time_sk", broadcast=True)
    out = joins.lookup_key(out, dim_time, "_dh", "hour_of_day", "time_sk", "dropoff_time_sk", broadcast=True)
    return out.select("pickup_datetime_utc", "dropoff_datetime_utc", "pickup_time_sk", "dropoff_time_sk")


def lookup_zone_keys(unified: DataFrame, dim_zones: DataFrame) -> DataFrame:
    trips = unified.select("pu_location_id", "do_location_id")
    return zone_keys(trips, dim_zones).select("pu_location_id", "do_location_id", "pu_zone_sk", "do_zone_sk")


def lookup_code_keys(unified: DataFrame, dim_vendor: DataFrame, dim_rate_code: DataFrame,
                     dim_payment_type: DataFrame, dim_trip_type: DataFrame,
                     dim_service_type: DataFrame) -> DataFrame:
    """Code keys through the five code dimensions; a NULL code matches nothing."""
    out = unified.select("vendor_id", "rate_code_id", "payment_type_id", "trip_type", "service_type")
    out = joins.lookup_key(out, dim_vendor, "vendor_id", "vendor_sk", "vendor_sk", "vendor_sk")
    out = joins.lookup_key(out, dim_rate_code, "rate_code_id", "rate_code_sk", "rate_code_sk", "rate_code_sk")
    out = joins.lookup_key(out, dim_payment_type, "payment_type_id", "payment_type_sk", "payment_type_sk",
                           "payment_type_sk")
    out = joins.lookup_key(out, dim_trip_type, "trip_type", "trip_type_sk", "trip_type_sk", "trip_type_sk")
    out = joins.lookup_key(out, dim_service_type, "service_type", "service_type_sk", "service_type_sk",
                           "service_type_sk")
    return out.select("vendor_sk", "rate_code_sk", "payment_type_sk", "trip_type_sk", "service_type_sk")
