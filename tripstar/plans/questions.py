"""Business questions over the star schema.

Month, weekday and hour always refer to the pickup. Dimensions are joined with
inner joins, so a trip whose key matches nothing drops out of the question.
Each question aggregates with a partial (map-side) aggregation first, so the
hot pickup zone costs one row per task in the shuffle, not one per trip.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions import timekeys as tk
from tripstar.operators import filters, joins

# Relative rank accuracy of the percentile sketch (1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def _pickup_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    dates = F.broadcast(dim_date.select(F.col("date_sk").alias("_dsk"), "year_month_key"))
    return fact.join(dates, F.col("pickup_date_sk") == F.col("_dsk"), "inner").drop("_dsk")


def _zones(dim_zones: DataFrame, prefix: str) -> DataFrame:
    return dim_zones.select(
        F.col("zone_sk").alias(f"{prefix}_sk"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone_id").alias(f"{prefix}_zone"),
    )


def star_join(fact: DataFrame, dim_date: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Fact trips with their pickup month, borough and zone name; unmatched trips drop out."""
    out = _pickup_month(fact, dim_date)
    out = out.join(_zones(dim_zones, "pz"), F.col("pu_zone_sk") == F.col("pz_sk"), "inner")
    return out.select(
        "year_month_key",
        F.col("pz_borough").alias("borough"),
        F.col("pz_zone").alias("zone_id"),
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def _rank_in(partition_cols, order_col: str = "total_trips") -> F.Column:
    return F.rank().over(Window.partitionBy(*partition_cols).orderBy(F.desc(order_col)))


def top_routes_by_month(fact: DataFrame, dim_date: DataFrame, dim_zones: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest routes per month by zone name, each emitted as a PICKUP and a DROPOFF row.

    Ties share a rank and the next rank skips, so ties can give more than n
    routes. Routes are ranked once and the two labels are produced by one
    explode, instead of ranking the same counts twice.
    """
    trips = _pickup_month(fact.select("pickup_date_sk", "pu_zone_sk", "do_zone_sk"), dim_date)
    trips = trips.join(_zones(dim_zones, "pz"), F.col("pu_zone_sk") == F.col("pz_sk"), "inner")
    trips = trips.join(_zones(dim_zones, "dz"), F.col("do_zone_sk") == F.col("dz_sk"), "inner")
    routes = trips.groupBy("year_month_key", "pz_borough", "pz_zone", "dz_borough", "dz_zone").agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    ranked = routes.withColumn("rank", _rank_in(["year_month_key"])).filter(F.col("rank") <= n)
    sides = F.explode(
        F.array(
            F.struct(F.lit("PICKUP").alias("type"), F.col("pz_zone").alias("zone")),
            F.struct(F.lit("DROPOFF").alias("type"), F.col("dz_zone").alias("zone")),
        )
    ).alias("s")
    return (
        ranked.select("year_month_key", "total_trips", "rank", sides)
        .select("s.type", "year_month_key", "s.zone", "total_trips", "rank")
        .orderBy("year_month_key", "type", "rank")
    )


def top_zones_by_month(fact: DataFrame, dim_date: DataFrame, dim_zones: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest pickup zones and, separately, dropoff zones of each pickup month."""
    trips = _pickup_month(fact.select("pickup_date_sk", "pu_zone_sk", "do_zone_sk"), dim_date)
    roles = trips.select(
        "year_month_key",
        F.explode(
            F.array(
                F.struct(F.lit("PICKUP").alias("type"), F.col("pu_zone_sk").alias("zone_sk")),
                F.struct(F.lit("DROPOFF").alias("type"), F.col("do_zone_sk").alias("zone_sk")),
            )
        ).alias("r"),
    ).select("r.type", "year_month_key", "r.zone_sk")
    counts = (
        roles.filter(F.col("zone_sk").isNotNull())
        .groupBy("type", "year_month_key", "zone_sk")
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )
    ranked = counts.withColumn("rank", _rank_in(["type", "year_month_key"])).filter(F.col("rank") <= n)
    names = joins.zone_lookup(
        dim_zones.select(F.col("zone_sk").alias("taxi_zone_id"), "borough", "zone_id")
    ).select(F.col("taxi_zone_id").alias("_z"), F.col("zone_id").alias("zone"))
    return (
        ranked.join(names, F.col("zone_sk") == F.col("_z"), "inner")
        .select("type", "year_month_key", "zone_sk", "zone", "total_trips", "rank")
        .orderBy("year_month_key", "type", "rank", "zone_sk")
    )


def revenue_by_borough_month(fact: DataFrame, dim_date: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Exact revenue and tips, and tips as a percentage of fares, per month and borough."""
    rows = star_join(fact, dim_date, dim_zones)
    sums = rows.groupBy("year_month_key", "borough").agg(
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tips"),
        F.sum("fare_amount").alias("_fares"),
    )
    pct = F.try_divide(F.col("total_tips").cast("double"), F.col("_fares").cast("double")) * 100
    return (
        sums.select(
            "year_month_key",
            "borough",
            "total_revenue",
            "total_tips",
            F.when(F.col("_fares") != 0, pct).cast("double").alias("tip_percentage"),
        ).orderBy(F.asc_nulls_last("year_month_key"), F.asc_nulls_last("borough"))
    )


def speed_by_borough_hour(fact: DataFrame, dim_zones: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Plain mean of trip speeds (mph) per pickup borough and hour, with the day/night band."""
    trips = filters.positive_measures(
        fact.select("pickup_time_sk", "pu_zone_sk", "trip_distance", "trip_duration_seconds")
    )
    trips = trips.join(_zones(dim_zones, "pz"), F.col("pu_zone_sk") == F.col("pz_sk"), "inner")
    hours = F.broadcast(dim_time.select(F.col("time_sk").alias("_tsk"), "hour_of_day"))
    trips = trips.join(hours, F.col("pickup_time_sk") == F.col("_tsk"), "inner")
    mph = F.col("trip_distance").cast("double") / F.col("trip_duration_seconds").cast("double") * 3600
    return (
        trips.groupBy(F.col("pz_borough").alias("borough"), "hour_of_day")
        .agg(F.avg(mph).alias("avg_mph"))
        .select("borough", tk.day_night_band(F.col("hour_of_day")).alias("day_night_band"), "hour_of_day", "avg_mph")
        .orderBy(F.asc_nulls_last("borough"), "hour_of_day")
    )


def _with_zone_names(per_zone: DataFrame, dim_zones: DataFrame) -> DataFrame:
    names = _zones(dim_zones, "pz")
    return per_zone.join(names, F.col("pu_zone_sk") == F.col("pz_sk"), "inner").select(
        "pu_zone_sk",
        F.col("pz_zone").alias("zone_id"),
        F.col("pz_borough").alias("borough"),
        "p50_duration_seconds",
        "p90_duration_seconds",
    )


def _positive_durations(fact: DataFrame, dim_zones: DataFrame) -> DataFrame:
    trips = filters.positive_measures(
        fact.select("pu_zone_sk", "trip_distance", "trip_duration_seconds"), require_distance=False
    )
    ids = dim_zones.select(F.col("zone_sk").alias("_z"))
    return trips.join(ids, F.col("pu_zone_sk") == F.col("_z"), "left_semi")


def duration_percentiles_by_zone(fact: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Exact, linearly interpolated p50 and p90 of positive durations per pickup zone.

    Trips are counted per zone and duration first, so that what is sorted and
    merged depends on the number of distinct durations, not on trips.
    """
    trips = _positive_durations(fact, dim_zones)
    counts = trips.groupBy("pu_zone_sk", "trip_duration_seconds").agg(F.count(F.lit(1)).alias("trips"))
    per_zone = counts.groupBy("pu_zone_sk").agg(
        F.percentile("trip_duration_seconds", [0.5, 0.9], F.col("trips")).alias("p")
    )
    per_zone = per_zone.select(
        "pu_zone_sk",
        F.col("p")[0].alias("p50_duration_seconds"),
        F.col("p")[1].alias("p90_duration_seconds"),
    )
    return _with_zone_names(per_zone, dim_zones).orderBy(F.desc("p90_duration_seconds"), "pu_zone_sk")


def approx_duration_percentiles_by_zone(fact: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """p50 and p90 of positive durations per zone from a fixed-size quantile sketch.

    Memory doesn't depend on the number of trips, the rank error is under
    1 / PERCENTILE_ACCURACY, and every value is one of the zone's durations.
    """
    trips = _positive_durations(fact, dim_zones)
    per_zone = trips.groupBy("pu_zone_sk").agg(
        F.percentile_approx("trip_duration_seconds", [0.5, 0.9], PERCENTILE_ACCURACY).alias("p")
    )
    per_zone = per_zone.select(
        "pu_zone_sk",
        F.col("p")[0].cast("double").alias("p50_duration_seconds"),
        F.col("p")[1].cast("double").alias("p90_duration_seconds"),
    )
    return _with_zone_names(per_zone, dim_zones).orderBy(F.desc("p90_duration_seconds"), "pu_zone_sk")


def demand_by_weekday_hour(fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Trips per ISO weekday and pickup hour; trips with unknown zones count."""
    dates = F.broadcast(
        dim_date.select(F.col("date_sk").alias("_dsk"), "day_of_week_iso", "day_of_week_name")
    )
    hours = F.broadcast(dim_time.select(F.col("time_sk").alias("_tsk"), "hour_of_day"))
    trips = (
        fact.select("pickup_date_sk", "pickup_time_sk")
        .join(dates, F.col("pickup_date_sk") == F.col("_dsk"), "inner")
        .join(hours, F.col("pickup_time_sk") == F.col("_tsk"), "inner")
    )
    return (
        trips.groupBy("day_of_week_iso", "day_of_week_name", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .orderBy("day_of_week_iso", "hour_of_day")
    )


def peak_hours(demand: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest weekday-and-hour cells; ties go to the lower weekday, then hour."""
    return (
        demand.orderBy(F.desc("total_trips"), "day_of_week_iso", "hour_of_day")
        .limit(k)
        .select("day_of_week_name", "hour_of_day", "total_trips")
    )


def date_zone_slice(fact: DataFrame, first_date_sk: int, last_date_sk: int, zone_ids) -> DataFrame:
    """Trips and exact revenue per pickup day and zone, for a day range and a zone list.

    Both predicates are on the clustering columns, so over a clustered fact
    they prune partitions and row groups before any row is read.
    """
    zone_ids = [int(z) for z in zone_ids]
    if "pickup_month" in fact.columns:
        # Over the stored fact the month range also prunes whole partition folders.
        fact = fact.filter(F.col("pickup_month").between(first_date_sk // 100, last_date_sk // 100))
    return (
        fact.filter(F.col("pickup_date_sk").between(first_date_sk, last_date_sk))
        .filter(F.col("pu_zone_sk").isin(zone_ids))
        .groupBy("pickup_date_sk", "pu_zone_sk")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        .orderBy("pickup_date_sk", "pu_zone_sk")
    )


def all_answers(fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame, dim_zones: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """Every question's answer by name, with the column that its control total adds up."""
    demand = demand_by_weekday_hour(fact, dim_date, dim_time)
    return {
        "top_routes_by_month": (top_routes_by_month(fact, dim_date, dim_zones), "total_trips"),
        "top_zones_by_month": (top_zones_by_month(fact, dim_date, dim_zones), "total_trips"),
        "revenue_by_borough_month": (revenue_by_borough_month(fact, dim_date, dim_zones), "total_revenue"),
        "speed_by_borough_hour": (speed_by_borough_hour(fact, dim_zones, dim_time), "avg_mph"),
        "duration_percentiles_by_zone": (duration_percentiles_by_zone(fact, dim_zones), "p90_duration_seconds"),
        "demand_by_weekday_hour": (demand, "total_trips"),
        "peak_hours": (peak_hours(demand), "total_trips"),
    }


def control_totals(answers: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per question: the number of rows of its answer and the sum of its control column."""
    parts = [
        df.agg(F.count("*").alias("row_count"), F.coalesce(F.sum(column).cast("double"), F.lit(0.0)).alias("control_total")).select(F.lit(name).alias("question"), "*")
        for name, (df, column) in answers.items()
    ]
    return reduce(DataFrame.unionByName, parts)
