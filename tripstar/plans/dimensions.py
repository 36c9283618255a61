"""Gold dimensions.

Every dimension except zones is the set of members observed in the unified
trips. Each one is a single partial-then-final aggregation, so its shuffle
carries at most one row per member and task, whatever the trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar import rules as R
from tripstar.functions import timekeys as tk


def _both_ends(unified: DataFrame, fn, name: str) -> DataFrame:
    """Distinct values of ``fn`` over pickup and dropoff times, read in one scan."""
    return (
        unified.select(
            F.explode(F.array(fn(F.col("pickup_datetime_utc")), fn(F.col("dropoff_datetime_utc")))).alias(name)
        )
        .filter(F.col(name).isNotNull())
        .distinct()
    )


def date_attributes(days: DataFrame, day_col: str = "date_key") -> DataFrame:
    d = F.col(day_col)
    return days.select(
        d.alias("date_key"),
        tk.date_sk(d).alias("date_sk"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        tk.year_month_key(d).alias("year_month_key"),
        F.dayofmonth(d).alias("day_of_month"),
        tk.day_of_week_name(d).alias("day_of_week_name"),
        tk.day_of_week_iso(d).alias("day_of_week_iso"),
    )


def dim_date(unified: DataFrame) -> DataFrame:
    """One row per calendar day on which a trip starts or ends; gaps are not filled."""
    return date_attributes(_both_ends(unified, tk.calendar_day, "date_key"))


def hour_attributes(hours: DataFrame, hour_col: str = "hour_of_day") -> DataFrame:
    h = F.col(hour_col)
    return hours.select(h.alias("time_sk"), h.alias("hour_of_day"), tk.time_slot(h).alias("time_slot"))


def dim_time(unified: DataFrame) -> DataFrame:
    """One row per hour of day in which a trip starts or ends."""
    return hour_attributes(_both_ends(unified, tk.hour_of_day, "hour_of_day"))


def dim_zones(stg_zones: DataFrame) -> DataFrame:
    """Every zone of the lookup with an id, used by trips or not; copies count once."""
    return (
        stg_zones.filter(F.col("taxi_zone_id").isNotNull())
        .select(F.col("taxi_zone_id").alias("zone_sk"), "borough", "zone_id")
        .distinct()
    )


def dim_vendor(unified: DataFrame) -> DataFrame:
    """One row per vendor code. A code labelled differently by two services keeps
    the label that is not 'Other', so joining on it never doubles a trip."""
    named = F.when(F.col("vendor_description") != R.OTHER, F.col("vendor_description"))
    return (
        unified.groupBy(F.col("vendor_id").alias("vendor_sk"))
        .agg(F.coalesce(F.min(named), F.min("vendor_description")).alias("vendor_description"))
    )


def dim_rate_code(unified: DataFrame) -> DataFrame:
    return unified.select(
        F.col("rate_code_id").alias("rate_code_sk"), "rate_code_description"
    ).distinct()


def dim_payment_type(unified: DataFrame) -> DataFrame:
    """Observed payment types; a trip without one gives the member (NULL, 'Other')."""
    return unified.select(
        F.col("payment_type_id").alias("payment_type_sk"), "payment_type_description"
    ).distinct()


def dim_trip_type(unified: DataFrame) -> DataFrame:
    """Observed trip types; yellow trips give the member (NULL, NULL)."""
    return unified.select(F.col("trip_type").alias("trip_type_sk"), "trip_type_description").distinct()


def dim_service_type(unified: DataFrame) -> DataFrame:
    return unified.select(F.col("service_type").alias("service_type_sk")).distinct()


def observed_codes(unified: DataFrame, *by: str) -> DataFrame:
    """The distinct combinations of codes and labels: all that the code dimensions need of the trips.

    With ``by``, those of each value of other columns.
    """
    return unified.select(
        "vendor_id", "vendor_description", "rate_code_id", "rate_code_description", "payment_type_id",
        "payment_type_description", "trip_type", "trip_type_description", "service_type", *by,
    ).distinct()


def observed_hours(unified: DataFrame, *by: str) -> DataFrame:
    """The distinct full hours in which trips start and end: all that dim_date and dim_time need of the trips."""
    hour = lambda c: F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0)).alias(c)
    return unified.select(hour("pickup_datetime_utc"), hour("dropoff_datetime_utc"), *by).distinct()
