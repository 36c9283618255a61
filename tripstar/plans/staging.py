"""Silver models: typed zones, cleaned and decoded trips of each service, and their union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar import rules as R
from tripstar import schemas
from tripstar.functions import codes
from tripstar.operators import filters, joins


def stg_zones(raw_zones: DataFrame) -> DataFrame:
    """The zone lookup typed and renamed; every input row is kept."""
    return raw_zones.select(
        F.col("LocationID").cast("int").alias("taxi_zone_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_id"),
    )


def typed_trips(kept: DataFrame, rules: R.ServiceRules, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw columns cast and renamed to Silver names, with their labels.

    Amounts use ``try_cast`` so that one absurd value becomes NULL instead of
    failing a whole job under ANSI mode. The projection is one list of SQL
    expressions, so building it costs a single call into the JVM.
    """
    money = schemas.MONEY.simpleString()
    total = schemas.TOTAL.simpleString()
    if rules.has_trip_type:
        trip_type = "try_cast(trip_type AS INT)"
        trip_type_description = codes.trip_type_label_sql("trip_type")
    else:
        trip_type = "CAST(NULL AS INT)"
        trip_type_description = "CAST(NULL AS STRING)"
    return kept.selectExpr(
        "try_cast(VendorID AS INT) AS vendor_id",
        f"{codes.vendor_label_sql('VendorID', rules.service)} AS vendor_description",
        "try_cast(RatecodeID AS INT) AS rate_code_id",
        f"{codes.rate_code_label_sql('RatecodeID')} AS rate_code_description",
        "try_cast(payment_type AS INT) AS payment_type_id",
        f"{codes.payment_type_label_sql('payment_type')} AS payment_type_description",
        f"`{rules.pickup}` AS pickup_datetime_utc",
        f"`{rules.dropoff}` AS dropoff_datetime_utc",
        f"'{rules.service}' AS service_type",
        f"{trip_type} AS trip_type",
        f"{trip_type_description} AS trip_type_description",
        f"{codes.store_forward_flag_sql('store_and_fwd_flag')} AS stored_and_forwarded",
        f"try_cast(trip_distance AS {money}) AS trip_distance",
        f"try_cast(fare_amount AS {money}) AS fare_amount",
        f"try_cast(extra AS {money}) AS extra_charge",
        f"try_cast(mta_tax AS {money}) AS mta_tax",
        f"try_cast(tip_amount AS {money}) AS tip_amount",
        f"try_cast(tolls_amount AS {money}) AS tolls_amount",
        f"try_cast(improvement_surcharge AS {money}) AS improvement_surcharge",
        f"try_cast(total_amount AS {total}) AS total_amount",
        "try_cast(passenger_count AS INT) AS passenger_count",
        f"try_cast(congestion_surcharge AS {money}) AS congestion_surcharge",
        "try_cast(PULocationID AS INT) AS pu_location_id",
        "try_cast(DOLocationID AS INT) AS do_location_id",
        *keep,
    )


def stage_service(raw: DataFrame, zones: DataFrame, rules: R.ServiceRules,
                  lookup: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean, type, decode and enrich one service's raw trips into the 28 Silver columns.

    ``zones`` is the stg_zones output (or pass its ``joins.zone_lookup`` as
    ``lookup`` to share one lookup between services). The rule predicate is
    applied to raw values before any cast, so it reaches the Parquet scan.
    ``keep`` names raw columns to carry along.
    """
    kept = filters.clean(raw, rules)
    typed = typed_trips(kept, rules, keep)
    lookup = joins.zone_lookup(zones) if lookup is None else lookup
    enriched = joins.attach_zone_names(typed, lookup, "pu_location_id", "do_location_id")
    return enriched.select(*schemas.SILVER_COLUMNS, *keep)


def stg_yellow(raw_yellow: DataFrame, zones: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    return stage_service(raw_yellow, zones, R.YELLOW, lookup)


def stg_green(raw_green: DataFrame, zones: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    return stage_service(raw_green, zones, R.GREEN, lookup)


def unified_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both services' Silver rows stacked; nothing is removed."""
    return yellow.select(*schemas.SILVER_COLUMNS).unionByName(green.select(*schemas.SILVER_COLUMNS))


def enrich_zones(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Raw trips' location ids with pickup and dropoff borough and zone name."""
    trips = raw.select(
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
    )
    lookup = joins.zone_lookup(zones)
    return joins.attach_zone_names(trips, lookup, "pu_location_id", "do_location_id")
