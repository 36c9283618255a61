"""Stored warehouses open again by name; a landing folder loads in one call."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tripstar import jobs
from tripstar.plans import dimensions, questions, warehouse
from tripstar.schemas import RAW_SCHEMAS
from tripstar.sources import bronze
from tripstar.sources.tables import work_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_stored_warehouse_opens_from_its_folder(spark, small_dir):
    root = work_dir(spark, "test-open")
    raw = [read(spark, small_dir) for read in (jobs.raw_yellow, jobs.raw_green, jobs.raw_zones)]
    warehouse.build_warehouse(spark, *raw, root, run_checks=False)
    for name in warehouse.MODELS:
        spark.catalog.dropTempView(name)

    wh = warehouse.open_warehouse(spark, root)
    m = jobs.models(spark, small_dir)
    for name in warehouse.MODELS:
        assert spark.table(name).columns == wh.table(name).columns
    for name in warehouse.OBSERVED:
        assert _rows(spark.table(name)) == _rows(getattr(dimensions, name)(m.unified)), name
    answer = questions.revenue_by_borough_month(spark.table("fct_trips"), spark.table("dim_date"), spark.table("dim_zones"))
    assert _rows(answer) == _rows(jobs.revenue_by_borough_month(spark, small_dir))
    with pytest.raises(AnalysisException):  # nothing stored is replaced
        warehouse.build_warehouse(spark, *raw, root, run_checks=False)


def _month_file(folder, name, fares, fee):
    """A made-up monthly file with one trip per fare."""
    at = pa.array([dt.datetime(2023, 1, 5)] * len(fares), pa.timestamp("us"))
    pq.write_table(pa.table({"VendorID": pa.array([1] * len(fares), pa.int32()), "tpep_pickup_datetime": at, "fare_amount": fares, fee: [1.25] * len(fares)}), f"{folder}/{name}")


def test_a_landing_folder_loads_in_one_call(spark, scratch):
    landed, base = f"{scratch}/landed", work_dir(spark, "test-load")
    os.mkdir(landed)
    _month_file(landed, "yellow_tripdata_2023-01.parquet", [5.0, 6.0], "airport_fee")
    _month_file(landed, "yellow_tripdata_2023-02.parquet", [7.0], "Airport_fee")
    for name, content in (("yellow_tripdata_2023-03.parquet", b""), ("yellow_tripdata_2023-04.parquet", b"not parquet"), ("_SUCCESS", b"")):
        with open(f"{landed}/{name}", "wb") as out:
            out.write(content)

    status = bronze.load_folder(spark, landed, "yellow", f"{base}/yellow", f"{base}/status", "2023-01", "2023-05")
    found = {r.source_month: (r.status, r.row_count) for r in status.collect()}
    assert found == {1: ("loaded", 2), 2: ("loaded", 1), 3: ("empty", 0), 4: ("failed", 0), 5: ("missing", 0)}
    rows = bronze.read_bronze(spark, f"{base}/yellow", "yellow")
    assert rows.where(F.col("airport_fee") == 1.25).count() == 3
    assert set(f.name for f in RAW_SCHEMAS["yellow"]) <= set(rows.columns)

    bronze.load_folder(spark, landed, "yellow", f"{base}/yellow", f"{base}/status", "2023-03", "2023-03")
    assert spark.read.parquet(f"{base}/status").count() == 6
    assert bronze.read_bronze(spark, f"{base}/yellow", "yellow").count() == 3


def test_a_folder_with_empty_files_only(spark, scratch):
    base = work_dir(spark, "test-load-empty")
    with open(f"{scratch}/green_tripdata_2020-01.parquet", "wb"):
        pass
    status = bronze.load_folder(spark, scratch, "green", f"{base}/green", f"{base}/status", "2020-01", "2020-01")
    assert [r.status for r in status.collect()] == ["empty"]


def test_a_month_is_written_by_few_tasks(spark):
    path = work_dir(spark, "test-files") + "/yellow"
    month = (F.col("id") % 3 + 1).cast("int").alias("source_month")
    bronze.write_bronze(spark.range(0, 900, 1, 12).select("id", F.lit(2023).alias("source_year"), month), path)
    assert len(spark.read.parquet(path).inputFiles()) == 3  # one from each of the twelve tasks would be 36
    assert spark.read.parquet(path).count() == 900


def test_silver_months_are_written_by_few_tasks(spark):
    path = work_dir(spark, "test-silver-files") + "/unified_trips"
    keys = (F.lit("yellow").alias("service_type"), (F.col("id") % 3 + 202301).cast("int").alias("file_month"))
    warehouse._write_silver(spark.range(0, 900, 1, 12).select("id", *keys), path)
    assert len(spark.read.parquet(path).inputFiles()) == 3
    assert spark.read.parquet(path).count() == 900
