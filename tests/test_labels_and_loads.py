"""Code labels, zone ranks, profiling reports and load audits, with answers written by hand for made-up trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripstar import schemas
from tripstar.functions import codes
from tripstar.operators import quality
from tripstar.plans import dimensions, questions, reports, warehouse
from tripstar.sources import bronze
from tripstar.sources.tables import work_dir


def _raw(spark, column, kind, values):
    return spark.createDataFrame([(v,) for v in values], f"{column} {kind}")


def _labels(df):
    return {tuple(r) for r in df.collect()}


def test_vendor_codes_by_service(spark):
    raw = {s: _raw(spark, "VendorID", "long", [1, 2, 6, 7, 5, None, 7]) for s in ("yellow", "green")}
    got = _labels(reports.decoded_codes(raw, "VendorID", codes.vendor_label, "vendor_id", per_service=True))
    both = {(1, "Creative Mobile Technologies"), (2, "Curb Mobility"), (6, "Myle Technologies Inc"), (5, "Other"), (None, "Other")}
    assert got == {(s, *c) for s in raw for c in both} | {("yellow", 7, "Helix"), ("green", 7, "Other")}


@pytest.mark.parametrize("column, label, expected", [
    ("RatecodeID", codes.rate_code_label, {(1, "Standard rate"), (2, "JFK"), (3, "Newark"), (4, "Nassau or Westchester"), (5, "Negotiated fare"),
                                           (6, "Group ride"), (99, "Null/unknown"), (7, "Other"), (None, "Other")}),
    ("payment_type", codes.payment_type_label, {(0, "Flex Fare trip"), (1, "Credit card"), (2, "Cash"), (3, "No Charge"), (4, "Dispute"), (5, "Unknown"),
                                                (6, "Voided Trip"), (8, "Other"), (None, "Other")}),
    ("trip_type", codes.trip_type_label, {(1, "Street-hail"), (2, "Dispatch"), (3, None), (None, None)}),
])
def test_codes_of_both_services(spark, column, label, expected):
    raw = {"yellow": _raw(spark, column, "long", [c for c, _ in expected]), "green": _raw(spark, column, "long", [1, 1, None])}
    assert _labels(reports.decoded_codes(raw, column, label, "code")) == expected


def test_store_and_forward_flags(spark):
    raw = {"yellow": _raw(spark, "flag", "string", ["Y", "N", "y", " N", "N ", "0", "", None, "Y"])}
    got = _labels(reports.decoded_codes(raw, "flag", codes.store_forward_flag, "flag", cast=None))
    assert got == {("Y", True), ("N", False)} | {(v, None) for v in ("y", " N", "N ", "0", "", None)}


def test_a_vendor_keeps_its_real_label(spark):
    trips = spark.createDataFrame(
        [(7, "Other", "green"), (7, "Helix", "yellow"), (7, "Helix", "yellow"), (5, "Other", "green"), (1, "A", "green"), (1, "A", "yellow")],
        "vendor_id int, vendor_description string, service_type string")
    assert _labels(dimensions.dim_vendor(trips)) == {(7, "Helix"), (5, "Other"), (1, "A")}
    conflicts = [(r.vendor_id, r.labels, r.services) for r in reports.vendor_label_conflicts(trips).collect()]
    assert conflicts == [(7, ["Helix", "Other"], ["green", "yellow"])]


def test_busiest_zones_by_month(spark):
    fact = spark.createDataFrame([(20240105, 1, 2)] * 3 + [(20240106, 2, 2)] * 2 + [(20240107, 3, None)] * 2 + [(20240108, 4, 1)] + [(20240201, 4, 4)],
                                 "pickup_date_sk int, pu_zone_sk int, do_zone_sk int")
    days = spark.createDataFrame([(d, f"{d // 10000}-{d // 100 % 100:02d}") for d in (20240105, 20240106, 20240107, 20240108, 20240201)], "date_sk int, year_month_key string")
    zones = spark.createDataFrame([(z, "B", f"Z{z % 3}") for z in (1, 2, 3, 4)], "zone_sk int, borough string, zone_id string")
    got = [tuple(r) for r in questions.top_zones_by_month(fact, days, zones, n=2).collect()]
    assert got == [  # zones 2 and 3 tie; names may be shared
        ("DROPOFF", "2024-01", 2, "Z2", 5, 1), ("DROPOFF", "2024-01", 1, "Z1", 1, 2),
        ("PICKUP", "2024-01", 1, "Z1", 3, 1), ("PICKUP", "2024-01", 2, "Z2", 2, 2), ("PICKUP", "2024-01", 3, "Z0", 2, 2),
        ("DROPOFF", "2024-02", 4, "Z1", 1, 1), ("PICKUP", "2024-02", 4, "Z1", 1, 1)]


def test_late_and_early_records(spark):
    path = "landing/trip-data/yellow_tripdata_2024-03.parquet"
    times = ["2024-03-31 23:59:59", "2024-02-29 23:00:00", "2023-03-05 00:00:00", "2024-04-01 00:00:00", None]
    raw = spark.createDataFrame([(t, path) for t in times], "t string, source_file string").withColumn("tpep_pickup_datetime", F.col("t").cast("timestamp_ntz"))
    assert [tuple(r) for r in reports.late_arrival_report({"yellow": raw}).collect()] == [("yellow", 2024, 3, 5, 2, 1, 1)]


def test_audit_of_loads(spark):
    rows = [("r1", "yellow", 2024, 1, "a"), ("r1", "yellow", 2024, 1, "a"), ("r1", "yellow", 2024, 1, "b"), ("r2", "yellow", 2024, 1, "a"), ("r1", "green", 2024, 1, "a")]
    table = spark.createDataFrame(rows, "run_id string, service string, source_year int, source_month int, source_uri string")
    assert _labels(bronze.load_audit(table)) == {("r1", "yellow", 2024, 1, 3, 2), ("r2", "yellow", 2024, 1, 1, 1), ("r1", "green", 2024, 1, 1, 1)}


def test_models_that_must_hold_rows(spark):
    counts = quality.row_counts({"full": spark.range(3), "empty": spark.range(0)})
    assert _labels(quality.check_not_empty(counts)) == {("full", 3, "pass"), ("empty", 0, "fail")}


def test_a_clustered_fact_is_read_in_part(spark):
    """Made-up trips of twelve months and forty zones, stored in arrival order and clustered."""
    first = dt.date(2024, 1, 1)
    trips = [(int((first + dt.timedelta(days=i * 7 % 366)).strftime("%Y%m%d")), i % 40 + 1) for i in range(4000)]
    fact = spark.createDataFrame(trips, "pickup_date_sk int, pu_zone_sk int").repartition(4)
    fact = fact.select(*[F.col(f.name) if f.name in fact.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FACT])
    report = {r.layout: r for r in warehouse.pruning_report(fact, work_dir(spark, "test-pruning"), 20240301, 20240331, [1, 2]).collect()}
    plain, clustered = report["unclustered"], report["clustered"]
    assert plain.rows_total == clustered.rows_total == 4000
    assert plain.files_scanned == plain.files_total and plain.scanned_fraction == 1.0
    wanted = sum(20240301 <= d <= 20240331 and z in (1, 2) for d, z in trips)
    assert wanted <= clustered.rows_scanned <= sum(20240301 <= d <= 20240331 for d, _ in trips)
    assert clustered.scanned_fraction == clustered.rows_scanned / 4000
