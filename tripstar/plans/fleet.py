"""Questions for planning a fleet: trips under way at once, and how long a trip will take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators import filters
from tripstar.sources.tables import materialize

#: Distance classes for each doubling of the distance.
CLASSES = 4
#: Seconds a mile where nothing was learned.
DEFAULT_PACE = 300.0


def peak_trips_under_way(unified: DataFrame) -> DataFrame:
    """Per service and day: the greatest number of trips under way at once, and the first moment with that many.

    A trip is under way from its pickup, included, to its dropoff, excluded, and counts on each
    day that it touches. Starts and ends are first added up by moment, so that a day has at most one
    row for each of its moments however many trips it has. Each day then begins with the trips that the
    days before left under way; days on which trips neither start nor end are filled in.
    """
    moment = F.inline(F.array(
        F.struct(F.col("pickup_datetime_utc").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime_utc").alias("moment"), F.lit(-1).alias("change")),
    ))
    changes = unified.where("dropoff_datetime_utc > pickup_datetime_utc").select("service_type", moment)
    changes = changes.groupBy("service_type", "moment").agg(F.sum("change").alias("change"))
    changes = materialize(changes.withColumn("trip_day", F.to_date("moment")), "moments")

    in_order = Window.partitionBy("service_type").orderBy("trip_day")
    days = changes.groupBy("service_type", "trip_day").agg(F.sum("change").alias("change"))  # one row for each day of the calendar
    days = days.withColumns({"left": F.sum("change").over(in_order), "next": F.lead("trip_day").over(in_order)})
    until = F.greatest("trip_day", F.coalesce(F.date_sub("next", 1), "trip_day"))
    filled = days.select("service_type", "change", "left", F.col("trip_day").alias("first"), F.explode(F.sequence("trip_day", until)).alias("trip_day"))
    at_midnight = filled.select(
        "service_type", F.col("trip_day").cast("timestamp_ntz").alias("moment"),
        F.when(F.col("trip_day") == F.col("first"), F.col("left") - F.col("change")).otherwise(F.col("left")).alias("change"), "trip_day",
    )
    moments = changes.unionByName(at_midnight).groupBy("service_type", "trip_day", "moment").agg(F.sum("change").alias("change"))
    level = F.sum("change").over(Window.partitionBy("service_type", "trip_day").orderBy("moment"))
    best = moments.withColumn("level", level).groupBy("service_type", "trip_day").agg(F.min(F.struct((-F.col("level")).alias("below"), "moment")).alias("peak"))
    return best.select("service_type", "trip_day", (-F.col("peak.below")).alias("peak_trips"), F.col("peak.moment").alias("peak_start")).where("peak_trips > 0")


def _distance_class() -> F.Column:
    return F.floor(F.log2(F.col("trip_distance").cast("double")) * CLASSES)


def learn_paces(trips: DataFrame) -> DataFrame:
    """Median seconds a mile by distance class and pickup hour, by class alone (hour NULL), and of all trips (both NULL)."""
    pace = F.col("trip_duration_seconds") / F.col("trip_distance").cast("double")
    seen = filters.positive_measures(trips).select(_distance_class().alias("class"), F.col("pickup_time_sk").alias("hour"), pace.alias("pace"))
    return seen.groupingSets([["class", "hour"], ["class"], []], "class", "hour").agg(F.percentile_approx("pace", 0.5).alias("pace"))


def estimate_durations(trips: DataFrame, paces: DataFrame) -> DataFrame:
    """``trips`` with ``estimated_seconds``, from what is known at pickup: the route's length and the hour.

    The estimate is the length times the median pace of earlier trips of about that length at that
    hour; of that length at any hour, or of all trips, where there were none.
    """
    paces = materialize(paces, "paces")  # a few thousand rows
    hourly = paces.where("class IS NOT NULL AND hour IS NOT NULL").withColumnsRenamed({"class": "_class", "hour": "_hour", "pace": "_hourly"})
    by_class = paces.where("class IS NOT NULL AND hour IS NULL").select(F.col("class").alias("_any_class"), F.col("pace").alias("_any_hour"))
    overall = paces.where("class IS NULL").first()
    default = overall.pace if overall and overall.pace else DEFAULT_PACE
    known = trips.withColumn("_c", _distance_class())
    known = known.join(F.broadcast(hourly), (F.col("_c") == F.col("_class")) & (F.col("pickup_time_sk") == F.col("_hour")), "left")
    known = known.join(F.broadcast(by_class), F.col("_c") == F.col("_any_class"), "left")
    pace = F.coalesce("_hourly", "_any_hour", F.lit(default))
    return known.select(*trips.columns, (pace * F.col("trip_distance").cast("double")).alias("estimated_seconds"))
