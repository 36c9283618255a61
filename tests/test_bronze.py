"""Bronze loads over monthly files written by the test: drift, failures, reruns, reloads, appends."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripstar import schemas
from tripstar.sources import bronze, landing

TS = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def _month_file(spark, folder, month, n, vendor_type="long", nan_tip=False):
    """Write a small yellow monthly file; ``vendor_type`` lets a month drift to double codes."""
    rows = spark.range(n).select(
        F.col("id").cast(vendor_type).alias("VendorID"),
        F.lit(dt.datetime.fromisoformat(f"{month}-03 10:00:00")).cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.lit(dt.datetime.fromisoformat(f"{month}-03 10:20:00")).cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        (F.lit(float("nan")) if nan_tip else F.lit(1.5)).alias("tip_amount"),
        F.lit(9.0).alias("total_amount"),
    )
    path = os.path.join(folder, "landing", "trip-data", f"yellow_tripdata_{month}.parquet")
    rows.coalesce(1).write.parquet(path)
    return path


@pytest.fixture()
def landing_folder(spark, scratch):
    paths = {
        "2019-01": _month_file(spark, scratch, "2019-01", 3),
        "2019-02": _month_file(spark, scratch, "2019-02", 2, vendor_type="double", nan_tip=True),
        "2019-03": _month_file(spark, scratch, "2019-03", 4),
    }
    corrupt = os.path.join(scratch, "landing", "trip-data", "yellow_tripdata_2019-04.parquet")
    # Made up for the test: a monthly file whose bytes are not Parquet.
    with open(corrupt, "wb") as fh:
        fh.write(b"made-up bytes that are not parquet")
    paths["2019-04"] = corrupt
    listing = spark.createDataFrame(
        [(f"landing/trip-data/yellow_tripdata_{m}.parquet", 100, dt.datetime(2019, 6, 1, tzinfo=dt.timezone.utc))
         for m in ("2019-01", "2019-02", "2019-03", "2019-04")]
        + [("landing/trip-data/_SUCCESS", 0, dt.datetime(2019, 6, 1, tzinfo=dt.timezone.utc)),
           ("landing/trip-data/yellow_tripdata_2019-13.parquet", 5, dt.datetime(2019, 6, 1, tzinfo=dt.timezone.utc)),
           ("landing/trip-data/yellow_tripdata_2019-03.parquet", 120, dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc))],
        schemas.LISTING,
    )
    return scratch, paths, listing


def test_scan_reads_each_schema_and_reports_failures(spark, landing_folder):
    _, paths, _ = landing_folder
    missing = paths["2019-01"].replace("2019-01", "2019-05")
    records, failures = landing.scan_monthly_files(spark, list(paths.values()) + [missing], schemas.YELLOW_RAW)
    assert set(failures) == {"landing/trip-data/yellow_tripdata_2019-04.parquet",
                             "landing/trip-data/yellow_tripdata_2019-05.parquet"}
    counts = {r.source_file: r["count"] for r in records.groupBy("source_file").count().collect()}
    assert counts == {f"landing/trip-data/yellow_tripdata_2019-0{m}.parquet": n for m, n in ((1, 3), (2, 2), (3, 4))}
    assert records.schema["VendorID"].dataType == schemas.YELLOW_RAW["VendorID"].dataType


def test_ingest_status_rerun_and_reload(spark, landing_folder):
    scratch, paths, listing = landing_folder
    records, failures = landing.scan_monthly_files(spark, list(paths.values()), schemas.YELLOW_RAW)
    path = os.path.join(scratch, "bronze")
    status = bronze.ingest_months(spark, records, listing, "yellow", path, "2019-01", "2019-05", "r1", TS,
                                  failures=failures)
    got = {(r.source_month, r.status, r.row_count) for r in status.collect()}
    assert got == {(1, "loaded", 3), (2, "loaded", 2), (3, "loaded", 4), (4, "failed", 0), (5, "missing", 0)}
    stored = bronze.read_bronze(spark, path)
    assert stored.count() == 9
    assert stored.filter(F.col("tip_amount").isNull()).count() == 2  # NaN became NULL
    assert {r.source_bytes for r in stored.filter("source_month = 3").collect()} == {120}

    bronze.ingest_months(spark, records, listing, "yellow", path, "2019-01", "2019-05", "r2", TS)
    assert bronze.read_bronze(spark, path).count() == 9

    bronze.reload_month(spark, records, listing, "yellow", 2019, 2, path, "r3", TS).collect()
    runs = {(r.source_month, r.run_id) for r in bronze.read_bronze(spark, path).select("source_month", "run_id")
            .distinct().collect()}
    assert runs == {(1, "r2"), (2, "r3"), (3, "r2")}

    empty = records.limit(0)
    status = bronze.reload_month(spark, empty, listing, "yellow", 2019, 3, path, "r4", TS).first()
    assert status.status == "empty"
    assert bronze.read_bronze(spark, path).filter("source_month = 3").count() == 4


def test_append_mode_duplicates_months(spark, landing_folder):
    scratch, paths, listing = landing_folder
    records, _ = landing.scan_monthly_files(spark, [paths["2019-01"], paths["2019-03"]], schemas.YELLOW_RAW)
    path = os.path.join(scratch, "append")
    bronze.append_months(spark, records, listing, "yellow", path, ["2019-01", "2019-03", "2019-01", "2019-06"], "r",
                         TS)
    got = {r.source_month: r["count"] for r in bronze.read_bronze(spark, path).groupBy("source_month").count().collect()}
    assert got == {1: 6, 3: 4}


def test_failed_month_leaves_no_partial_month_and_others_load(spark, landing_folder):
    scratch, paths, listing = landing_folder
    records, _ = landing.scan_monthly_files(spark, [paths["2019-01"], paths["2019-03"]], schemas.YELLOW_RAW)
    path = os.path.join(scratch, "bronze")
    bronze.ingest_months(spark, records, listing, "yellow", path, "2019-01", "2019-03", "r1", TS)
    # A load that dies part-way: one record of March makes any job reading it fail.
    broken = records.withColumn(
        "VendorID", F.when(F.col("VendorID") == 3, F.raise_error("simulated crash")).otherwise(F.col("VendorID"))
    )
    status = bronze.ingest_months(spark, broken, listing, "yellow", path, "2019-01", "2019-03", "r2", TS)
    got = {(r.source_month, r.status, r.row_count) for r in status.collect()}
    assert got == {(1, "loaded", 3), (2, "empty", 0), (3, "failed", 0)}
    stored = bronze.read_bronze(spark, path)
    assert stored.count() == 7
    runs = {(r.source_month, r.run_id) for r in stored.select("source_month", "run_id").distinct().collect()}
    assert runs == {(1, "r2"), (3, "r1")}  # March keeps all of its previous rows, none of the failed load
    bronze.ingest_months(spark, records, listing, "yellow", path, "2019-01", "2019-03", "r3", TS)
    assert {r.run_id for r in bronze.read_bronze(spark, path).select("run_id").distinct().collect()} == {"r3"}


def test_coverage_matrix(spark):
    present = spark.createDataFrame(
        [("yellow", 2019, 1), ("yellow", 2019, 1), ("yellow", 2019, 3), ("green", 2019, 2)],
        "service string, source_year int, source_month int",
    )
    got = {r.service: r for r in bronze.coverage_matrix(spark, present, first="2019-01", last="2019-04").collect()}
    y = got["yellow"]
    assert (y.first_month, y.last_month, y.months_present, y.months_expected) == ("2019-01", "2019-03", 2, 4)
    assert y.missing == ["2019-02", "2019-04"]
    assert got["green"].missing == ["2019-01", "2019-03", "2019-04"]


def test_columns_match_whatever_their_letter_case(spark, scratch):
    """One month spells the airport fee with a capital letter; both keep their values."""
    paths = []
    for month, name in (("2024-01", "airport_fee"), ("2024-02", "Airport_fee")):
        path = os.path.join(scratch, "landing", "trip-data", f"yellow_tripdata_{month}.parquet")
        spark.range(2).select(F.col("id").alias("VendorID"), F.lit(1.75).alias(name)).coalesce(1).write.parquet(path)
        paths.append(path)
    records, failures = landing.scan_monthly_files(spark, paths, schemas.YELLOW_RAW)
    assert not failures
    assert [r.airport_fee for r in records.collect()] == [1.75] * 4


def test_first_load_without_rows_reports_every_month(spark, scratch, landing_folder):
    _, _, listing = landing_folder
    none = spark.createDataFrame([], schemas.YELLOW_RAW).withColumn("source_file", F.lit("x"))
    status = bronze.ingest_months(spark, none, listing, "yellow", f"{scratch}/empty", "2019-01", "2019-05", "r", TS)
    assert [r.status for r in status.orderBy("source_month").collect()] == ["empty"] * 4 + ["missing"]


def test_reloading_a_month_filters_the_scan(spark, scratch, landing_folder):
    _, _, listing = landing_folder
    path = f"{scratch}/records"
    spark.createDataFrame([], schemas.YELLOW_RAW).withColumn("source_file", F.lit("x")).write.parquet(path)
    rows = bronze.bronze_rows(spark.read.parquet(path), listing, "yellow", "2019-03", "2019-03", "r", TS)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "yellow_tripdata_2019-03.parquet" in plan.split("PushedFilters")[1].split("]")[0]


def test_expected_files_of_overlapping_and_cancelled_agreements(spark):
    day = dt.date
    agreed = [("green", day(2019, 11, 30), day(2020, 1, 1)), ("green", day(2020, 1, 1), day(2020, 2, 1)),
              ("yellow", day(2020, 5, 1), day(2020, 4, 1)), (None, day(2020, 1, 1), day(2020, 1, 1)),
              ("yellow", None, day(2020, 1, 1))]
    rows = landing.expected_files(spark.createDataFrame(agreed, "service string, first_month date, last_month date"))
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("green", y, m, f"landing/trip-data/green_tripdata_{y}-{m:02d}.parquet")
        for y, m in ((2019, 11), (2019, 12), (2020, 1), (2020, 2))
    ]
