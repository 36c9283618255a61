"""Trips under way at once, estimated durations, the profile of models, and a whole backfill."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tripstar import jobs
from tripstar.plans import backfill, fleet, reports, warehouse
from tripstar.sources.tables import read_table, work_dir


def _made_up_trips():
    """Made-up trips: short ones, some over midnight, some of many days, repeated and backward ones."""
    draw = random.Random(2)
    start = dt.datetime(2023, 12, 30)
    rows = []
    for _ in range(300):
        at = start + dt.timedelta(seconds=draw.randrange(4 * 86400), microseconds=draw.choice((0, 0, 500000)))
        rows.append((draw.choice(("yellow", "green")), at, at + dt.timedelta(seconds=draw.choice((0, -60, 600, 7200, 30000)))))
    day = dt.datetime(2024, 2, 28)
    rows += [("green", day, day + dt.timedelta(days=4)), ("green", day + dt.timedelta(days=9), day + dt.timedelta(days=10)), rows[0], rows[0]]
    return rows


def test_peaks_equal_a_count_day_by_day(spark):
    rows = _made_up_trips()
    trips = spark.createDataFrame(rows, "service_type string, pickup_datetime_utc timestamp_ntz, dropoff_datetime_utc timestamp_ntz")
    levels = defaultdict(set)
    for service, a, b in rows:
        day = a.date()
        while a < b and (midnight := dt.datetime.combine(day, dt.time())) < b:
            levels[service, day].add(max(a, midnight))
            day += dt.timedelta(days=1)
    expected = set()
    for (service, day), moments in levels.items():
        under_way = [(-sum(s == service and a <= m < b for s, a, b in rows), m) for m in moments]
        expected.add((service, day, -min(under_way)[0], min(under_way)[1]))
    assert {tuple(r) for r in fleet.peak_trips_under_way(trips).collect()} == expected
    assert fleet.peak_trips_under_way(trips.limit(0)).isEmpty()


def test_estimates_beat_the_median(spark, data_root):
    data = f"{data_root}/sf0.01"
    found = jobs.estimate_trip_duration(spark, data).collect()
    assert found and all(r.estimated_seconds > 0 for r in found)
    past = jobs.filter_positive_measures(spark, data).where("pickup_date_sk < 20240901")
    middle = median(r[0] for r in past.select("trip_duration_seconds").collect())
    off = lambda guess: median(abs(guess(r) - r.trip_duration_seconds) for r in found)
    assert off(lambda r: r.estimated_seconds) <= 0.7 * off(lambda r: middle)


def test_estimates_without_earlier_trips(spark):
    trips = spark.createDataFrame([(5, "2.0", 600)], "pickup_time_sk int, trip_distance string, trip_duration_seconds long")
    trips = trips.withColumn("trip_distance", F.col("trip_distance").cast("decimal(18,3)"))
    guess = lambda past: fleet.estimate_durations(trips, fleet.learn_paces(past)).first().estimated_seconds
    assert guess(trips.limit(0)) == 2 * fleet.DEFAULT_PACE
    assert guess(trips) == 600
    assert guess(trips.withColumn("pickup_time_sk", F.lit(6))) == 600


def test_profile_of_a_model(spark):
    rows = [(1, "b", True, "2.500"), (None, "a ", False, "-10.000"), (1, None, None, None), (300, "Z", False, "2.500")]
    model = spark.createDataFrame(rows, "n int, name string, flag boolean, amount string")
    model = model.withColumns({"amount": F.col("amount").cast("decimal(18,3)"), "at": F.lit("2024-03-09 17:05:00.250").cast("timestamp_ntz"), "none": F.lit(None).cast("date")})
    got = {r.column_name: tuple(r)[2:] for r in reports.profile({"m": model}).collect()}
    assert got == {
        "n": ("int", 4, 1, 2, "1", "300"), "name": ("string", 4, 1, 3, "Z", "b"), "flag": ("boolean", 4, 1, 2, "false", "true"),
        "amount": ("decimal(18,3)", 4, 1, 2, "-10.000", "2.500"), "at": ("timestamp_ntz", 4, 0, 1, "2024-03-09 17:05:00.25", "2024-03-09 17:05:00.25"),
        "none": ("date", 4, 4, 0, None, None),
    }


def test_a_backfill_accounts_for_every_month(spark, small_dir):
    root = work_dir(spark, "test-backfill")
    deliveries, zones = read_table(spark, small_dir, "expected_deliveries"), jobs.raw_zones(spark, small_dir)
    raw = jobs.models(spark, small_dir).raw_by_service
    run = lambda: backfill.backfill(deliveries, jobs.listing(spark, small_dir), raw, zones, root)
    rows = run().collect()
    counts = {tuple(r)[:3]: r["count"] for r in _records_by_month(raw)}
    assert len(rows) == 256 and {r.status for r in rows} == {"loaded", "missing", "empty"}
    for r in rows:
        assert r.bronze_rows == (counts.get((r.service, r.source_year, r.source_month), 0) if r.status == "loaded" else 0)
        assert r.bronze_rows == r.silver_rows + r.rejected_rows
    fact = spark.table("fct_trips")
    assert sum(r.silver_rows for r in rows) == fact.count()
    assert sum(r.revenue for r in rows) == fact.agg(F.sum("total_amount")).first()[0]
    # A second run gives a second version with each month once.
    assert sorted(run().collect()) == sorted(rows)
    assert warehouse.open_warehouse(spark, f"{root}/warehouse").version == 1
    with pytest.raises(ValueError):
        backfill.backfill(deliveries.limit(0), jobs.listing(spark, small_dir), raw, zones, f"{root}-2")


def _records_by_month(raw):
    rows = []
    for service, df in raw.items():
        found = df.select(F.lit(service).alias("service"), warehouse.file_month(df).alias("m"))
        rows += found.groupBy("service", F.expr("m DIV 100"), F.col("m") % 100).count().collect()
    return rows
