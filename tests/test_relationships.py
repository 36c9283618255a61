"""Rejected trips with the rules they break, references of the fact, and answers from storage."""

from collections import Counter

from pyspark.sql import functions as F

from tripstar import jobs
from tripstar import rules as R
from tripstar.operators import filters, quality
from tripstar.plans import reports


def test_quarantine_has_what_silver_lacks(spark, data_root):
    for folder in ("odd", "sf0.001"):
        raw = jobs.models(spark, f"{data_root}/{folder}").raw_by_service
        found = reports.quarantine(raw).collect()
        assert all(r.failed_rules == sorted(set(r.failed_rules)) for r in found)
        for service, df in raw.items():
            pickup = R.SERVICES[service].pickup
            columns = ["source_file", "VendorID", pickup, "PULocationID", "total_amount"]
            key = lambda r: tuple(map(str, r))
            kept = Counter(map(key, filters.clean(df, R.SERVICES[service]).select(*columns).collect()))
            rejected = Counter(key((r.source_file, r.VendorID, r.pickup_datetime, r.PULocationID, r.total_amount)) for r in found if r.service == service)
            assert kept + rejected == Counter(map(key, df.select(*columns).collect()))


def test_every_broken_rule_is_named(spark, small_dir):
    """A trip made to break rules of every kind."""
    raw = jobs.raw_yellow(spark, small_dir).limit(1)
    bad = raw.withColumns({
        "fare_amount": F.lit(None).cast("double"), "tip_amount": F.lit(float("nan")), "trip_distance": F.lit(100.5), "tolls_amount": F.lit(10.0),
        "tpep_dropoff_datetime": F.lit("2025-09-01 00:00:00").cast("timestamp_ntz"), "tpep_pickup_datetime": F.lit("2015-01-01 00:00:00").cast("timestamp_ntz"),
        **{c: F.lit(1).cast("long") for c in ("VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID")},
        **{c: F.lit(0.5) for c in ("extra", "mta_tax", "total_amount", "improvement_surcharge")},
    })
    assert bad.select(filters.broken_rules(bad, R.YELLOW)).first()[0] == [
        "fare_amount:non_negative", "fare_amount:required", "fare_amount:upper_bound", "tip_amount:non_negative",
        "tpep_dropoff_datetime:time_window", "trip_distance:upper_bound"]


def test_null_is_no_orphan_and_matches_nothing(spark):
    trips = spark.createDataFrame([(1, "a"), (1, None), (9, "b"), (None, "b"), (9, "b")], "zone int, code string")
    dims = {"zones": spark.createDataFrame([(1,), (1,), (2,)], "id int"), "codes": spark.createDataFrame([("a",), ("b",), (None,)], "id string")}
    references = [("zone_sk", F.col("zone"), "zones", "id"), ("code_sk", F.col("code"), "codes", "id")]
    got = {tuple(r) for r in quality.check_relationships(trips, references, dims).collect()}
    assert got == {("zone_sk", "zones", 2, 1, 2, "fail"), ("code_sk", "codes", 4, 1, 0, "pass")}
    none = {tuple(r) for r in quality.check_relationships(trips.limit(0), references, dims).collect()}
    assert none == {("zone_sk", "zones", 0, 0, 0, "pass"), ("code_sk", "codes", 0, 0, 0, "pass")}


def test_unknown_zones_are_orphans(spark, data_root):
    data = f"{data_root}/odd"
    got = {r.fact_key: r for r in jobs.check_relationships(spark, data).collect()}
    trips = jobs.unified_trips(spark, data)
    known = [r[0] for r in jobs.dim_zones(spark, data).select("zone_sk").collect()]
    assert len(got) == 11
    assert {r.matched_trips + r.null_trips + r.orphan_trips for r in got.values()} == {trips.count()}
    assert got["pu_zone_sk"].orphan_trips == trips.where(~F.col("pu_location_id").isin(known)).count()


def test_answers_from_storage_equal_those_from_raw_trips(spark, small_dir):
    got = {r.question: r for r in jobs.answer_from_stored_warehouse(spark, small_dir).collect()}
    columns = dict.fromkeys(got, "total_trips") | {
        "revenue_by_borough_month": "total_revenue", "speed_by_borough_hour": "avg_mph", "duration_percentiles_by_zone": "p90_duration_seconds"}
    assert len(got) == 7
    for name, column in columns.items():
        rows = getattr(jobs, name)(spark, small_dir).collect()
        assert got[name].row_count == len(rows), name
        assert abs(got[name].control_total - float(sum(r[column] for r in rows if r[column] is not None))) < 1e-6, name
    # Nothing but stored models is read.
    df = jobs.answer_from_stored_warehouse(spark, small_dir)
    assert df.inputFiles() and not any(small_dir in f for f in df.inputFiles())
