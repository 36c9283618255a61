"""All models of the warehouse over one folder of input tables, built lazily.

Each model is built at most once per ``TripModels`` object, so a question that
needs the fact and two dimensions shares one Silver plan instead of
constructing it three times. Nothing is computed until an action runs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar import rules as R
from tripstar.operators import joins
from tripstar.plans import dimensions as D
from tripstar.plans import facts, staging
from tripstar.sources.tables import read_table


def calendar(spark: SparkSession, start: str = R.WINDOW_START, end: str = R.WINDOW_END) -> DataFrame:
    """Every day from ``start`` up to (not including) ``end``, with dim_date's columns.

    Accepted trips start and end inside the cleaning window, so every fact day
    key has a row here: joining the fact to this calendar keeps exactly the
    rows a join to the observed dim_date keeps, without another pass over the
    trips. One row per day, so it is always small enough to broadcast.
    """
    first = dt.date.fromisoformat(start[:10])
    last = dt.datetime.fromisoformat(end)
    days = (last.date() - first).days + (1 if last.time() != dt.time(0) else 0)
    return D.date_attributes(
        spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_key"))
    )


def clock_hours(spark: SparkSession) -> DataFrame:
    """The 24 hours of the day with dim_time's columns."""
    return D.hour_attributes(spark.range(24).select(F.col("id").cast("int").alias("hour_of_day")))


class TripModels:
    """Lazily built models over the tables stored as ``{root}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def raw_yellow(self) -> DataFrame:
        return read_table(self.spark, self.root, "yellow_trips")

    @cached_property
    def raw_green(self) -> DataFrame:
        return read_table(self.spark, self.root, "green_trips")

    @cached_property
    def raw_zones(self) -> DataFrame:
        return read_table(self.spark, self.root, "taxi_zones")

    @cached_property
    def listing(self) -> DataFrame:
        return read_table(self.spark, self.root, "landing_files")

    @property
    def raw_by_service(self) -> dict[str, DataFrame]:
        return {"yellow": self.raw_yellow, "green": self.raw_green}

    @cached_property
    def stg_zones(self) -> DataFrame:
        return staging.stg_zones(self.raw_zones)

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return joins.zone_lookup(self.stg_zones)

    @cached_property
    def stg_yellow(self) -> DataFrame:
        return staging.stg_yellow(self.raw_yellow, self.stg_zones, self.zone_lookup)

    @cached_property
    def stg_green(self) -> DataFrame:
        return staging.stg_green(self.raw_green, self.stg_zones, self.zone_lookup)

    @cached_property
    def unified(self) -> DataFrame:
        return staging.unified_trips(self.stg_yellow, self.stg_green)

    @cached_property
    def dim_date(self) -> DataFrame:
        return D.dim_date(self.unified)

    @cached_property
    def dim_time(self) -> DataFrame:
        return D.dim_time(self.unified)

    @cached_property
    def dim_zones(self) -> DataFrame:
        return D.dim_zones(self.stg_zones)

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return D.dim_vendor(self.unified)

    @cached_property
    def dim_rate_code(self) -> DataFrame:
        return D.dim_rate_code(self.unified)

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        return D.dim_payment_type(self.unified)

    @cached_property
    def dim_trip_type(self) -> DataFrame:
        return D.dim_trip_type(self.unified)

    @cached_property
    def dim_service_type(self) -> DataFrame:
        return D.dim_service_type(self.unified)

    @cached_property
    def fact(self) -> DataFrame:
        return facts.fct_trips(self.unified, self.dim_zones)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar(self.spark)

    @cached_property
    def hours(self) -> DataFrame:
        return clock_hours(self.spark)
