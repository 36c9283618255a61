"""Monthly files that were issued again: loading the latest issue, and what it changes."""

import datetime as dt
import decimal
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tripstar import schemas
from tripstar.plans import reports
from tripstar.sources import bronze, landing
from tripstar.sources.tables import work_dir

FILE = "landing/{}/yellow_tripdata_{}.parquet"


def _records(spark, rows, columns="VendorID long, passenger_count long, total_amount double, airport_fee double, store_and_fwd_flag string"):
    """Made-up records: (folder, month, values...)."""
    table = spark.createDataFrame([(*r[2:], FILE.format(r[0], r[1])) for r in rows], f"{columns}, source_file string")
    return table.withColumn("tpep_pickup_datetime", F.lit("2023-01-05 10:00:00").cast("timestamp_ntz"))


def _original(spark):
    return _records(spark, [
        ("trip-data", "2023-01", 1, 1, 5.0, 1.25, "Y"), ("trip-data", "2023-01", 1, 1, 5.0, 1.25, "N"), ("trip-data", "2023-01", 2, None, float("nan"), None, None),
        ("trip-data", "2023-02", 1, 2, 7.5, None, "N"), ("trip-data", "2023-02", 1, 2, 7.5, None, "N"), ("trip-data", "2023-02", 6, 1, 1.1, 0.0, "N"),
        ("trip-data", "2022-12", 7, 1, 9.0, 1.0, "N"), ("trip-data", "2022-13", 9, 9, 9.0, 9.0, "N"),
    ])


def _again(spark):
    whole = _records(spark, [("reissued", "2023-01", 1, 1, 5.0, 1.25), ("reissued", "2023-01", 2, None, None, float("nan")), ("reissued", "2023-01", 2, 3, 4.0, 1.0)],
                     "VendorID long, passenger_count long, total_amount double, airport_fee double")
    drifted = _records(spark, [("reissued", "2023-02", 1, 2.0, 7.5, None, "N"), ("reissued", "2023-02", 6, float("nan"), 1.15, 0.0, "N"), ("reissued", "2023-04", 1, 1.0, 3.0, 0.5, "N")],
                       "VendorID long, passenger_count double, total_amount double, Airport_fee double, store_and_fwd_flag string")
    return [whole, drifted]


def test_a_month_comes_from_its_latest_issue(spark):
    base = work_dir(spark, "test-issues")
    issues = [_original(spark), landing.stacked(_again(spark), schemas.YELLOW_RAW)]
    for run in (1, 2):  # loading again adds nothing
        status = bronze.load_issues(spark, issues, "yellow", f"{base}/yellow", f"{base}/status").collect()
        assert sorted((r.source_year, r.source_month, r.row_count, r.status) for r in status) == [
            (2022, 12, 1, "loaded"), (2023, 1, 3, "loaded"), (2023, 2, 2, "loaded"), (2023, 4, 1, "loaded")]
        assert len({(r.run_id, r.ingest_ts) for r in status}) == 1
        rows = bronze.read_bronze(spark, f"{base}/yellow", "yellow")
        got = sorted(((r.source_month, r.VendorID, r.passenger_count, r.total_amount, r.airport_fee, r.store_and_fwd_flag) for r in rows.collect()), key=str)
        assert got == sorted([
            (12, 7, 1, 9.0, 1.0, "N"), (1, 1, 1, 5.0, 1.25, None), (1, 2, None, None, None, None), (1, 2, 3, 4.0, 1.0, None),
            (2, 1, 2, 7.5, None, "N"), (2, 6, None, 1.15, 0.0, "N"), (4, 1, 1, 3.0, 0.5, "N")], key=str)
        assert {r.run_id for r in rows.select("run_id").distinct().collect()} == {status[0].run_id}
        assert spark.read.parquet(f"{base}/status").count() == 4 * run


def test_a_month_that_fails_keeps_its_earlier_rows(spark):
    base = work_dir(spark, "test-failing")
    good = _original(spark)
    bronze.load_issues(spark, [good], "yellow", f"{base}/yellow", f"{base}/status")
    broken = good.withColumn("VendorID", F.when(F.col("source_file").contains("2023-02"), F.raise_error(F.lit("made-up damage")).cast("long")).otherwise(F.col("VendorID") + 10))
    status = bronze.load_issues(spark, [broken], "yellow", f"{base}/yellow", f"{base}/status").collect()
    assert {(r.source_month, r.status, r.row_count) for r in status} == {(12, "loaded", 1), (1, "loaded", 3), (2, "failed", 0)}
    found = sorted((r.source_month, r.VendorID) for r in bronze.read_bronze(spark, f"{base}/yellow", "yellow").collect())
    assert found == [(1, 11), (1, 11), (1, 12), (2, 1), (2, 1), (2, 6), (12, 17)]


def test_folders_in_order_of_issue(spark, scratch):
    """A made-up month of two trips that is issued again with one."""
    base = work_dir(spark, "test-folders")
    for folder, month, fares in (("a", "2023-01", [5.0, 6.0]), ("a", "2023-02", [7.0]), ("b", "2023-01", [8.0])):
        os.makedirs(f"{scratch}/{folder}", exist_ok=True)
        at = pa.array([dt.datetime(2023, 1, 5)] * len(fares), pa.timestamp("us"))
        pq.write_table(pa.table({"tpep_pickup_datetime": at, "fare_amount": fares}), f"{scratch}/{folder}/yellow_tripdata_{month}.parquet")
    status = bronze.load_folder(spark, [f"{scratch}/a", f"{scratch}/b"], "yellow", f"{base}/yellow", f"{base}/status", "2023-01", "2023-02")
    assert sorted((r.source_month, r.status, r.row_count) for r in status.collect()) == [(1, "loaded", 1), (2, "loaded", 1)]
    assert sorted(r.fare_amount for r in bronze.read_bronze(spark, f"{base}/yellow", "yellow").collect()) == [7.0, 8.0]


def test_what_an_issue_changes(spark):
    got = {tuple(r) for r in reports.reissue_changes(_original(spark), _again(spark)).collect()}
    money = decimal.Decimal
    assert got == {
        # Without the flag, both trips of vendor 1 are alike: one is kept and one withdrawn. NaN equals NULL.
        (2023, 1, 2, 1, 1, money("-1.00")),
        (2023, 2, 1, 2, 1, money("-7.45")),
        (2023, 4, 0, 0, 1, money("3.00")),
    }
