"""Lookup joins from trips to small tables.

Only sides that can't grow with the data are hinted for broadcast (24 hours, one
row per day of the trip window). For all others Spark decides by their size, from
file statistics at first and again at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_lookup(stg_zones: DataFrame) -> DataFrame:
    """One row per zone id: (taxi_zone_id, borough, zone_id).

    Repeated lookup rows are copies, so grouping by the id keeps exactly one
    row per id and a trip can never be doubled by the join.
    """
    return (
        stg_zones.filter(F.col("taxi_zone_id").isNotNull())
        .groupBy("taxi_zone_id")
        .agg(F.min(F.struct("borough", "zone_id")).alias("z"))
        .select("taxi_zone_id", "z.borough", "z.zone_id")
    )


def attach_zone_names(trips: DataFrame, lookup: DataFrame, pu_col: str, do_col: str) -> DataFrame:
    """Left-join the zone lookup twice: pickup and dropoff borough and zone name.

    Unknown or NULL ids get NULL names and the trip stays.
    """
    pu = lookup.select(
        F.col("taxi_zone_id").alias("_pu_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone_id").alias("pickup_zone"),
    )
    do = lookup.select(
        F.col("taxi_zone_id").alias("_do_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone_id").alias("dropoff_zone"),
    )
    return (
        trips.join(pu, F.col(pu_col) == F.col("_pu_id"), "left")
        .join(do, F.col(do_col) == F.col("_do_id"), "left")
        .drop("_pu_id", "_do_id")
    )


def lookup_key(trips: DataFrame, dim: DataFrame, trip_col: str, dim_col: str, key_col: str, out: str,
               broadcast: bool = False) -> DataFrame:
    """Left-join ``dim`` on ``trip_col == dim_col`` and bring back ``key_col`` as ``out``.

    ``dim`` is reduced to distinct (match, key) pairs first, so a dimension with
    several labels per code can never multiply a trip. ``broadcast`` states
    that the dimension is bounded by construction.
    """
    side = dim.select(F.col(dim_col).alias("_m"), F.col(key_col).alias(out)).dropDuplicates(["_m"])
    if broadcast:
        side = F.broadcast(side)
    return trips.join(side, F.col(trip_col) == F.col("_m"), "left").drop("_m")
