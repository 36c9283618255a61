"""The whole history in one call: from the delivery plan over Bronze and Silver to the star schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.plans import warehouse
from tripstar.sources import bronze, landing


def _existing(spark: SparkSession, root: str) -> warehouse.Warehouse | None:
    try:
        return warehouse.open_warehouse(spark, root)
    except AnalysisException:  # nothing was published under this folder yet
        return None


def backfill(deliveries: DataFrame, listing: DataFrame, records: dict[str, DataFrame], raw_zones: DataFrame, root: str) -> DataFrame:
    """Load every expected file that arrived, build the warehouse, and account for each month's records.

    ``deliveries`` says which monthly files are expected, ``listing`` which arrived, and ``records``
    holds each service's records with their ``source_file``. Bronze, a status row for each month and
    run, and the warehouse with its quality reports are stored under ``root``. Running again replaces
    the months in Bronze and adds a version to the warehouse, so that each month is there once.

    Returns one row per service and expected month: its ``status`` ('missing' if the file isn't
    listed, 'empty' if it has no records, 'failed' if they could not be loaded, else 'loaded'), rows in
    Bronze, kept and rejected rows, and the revenue of those kept.
    """
    spark = deliveries.sparkSession
    expected = landing.expected_files(deliveries)
    arrived = listing.select("file_path").distinct().withColumn("arrived", F.lit(True))
    files = expected.join(arrived, "file_path", "left").collect()  # one row for each service and month
    if not files:
        raise ValueError("no monthly file is expected")

    stored, status, months = {}, [], {}
    for service, df in records.items():
        paths = [f.file_path for f in files if f.arrived and f.service == service]
        path = f"{root}/bronze/{service}"
        loaded = bronze.load_issues(spark, [df.where(F.col("source_file").isin(paths))], service, path, f"{root}/status/{service}")
        status.append(loaded.select(F.lit(service).alias("service"), "source_year", "source_month", "row_count", F.col("status").alias("outcome")))
        months[service] = [r.m for r in loaded.where("status = 'loaded'").select((F.col("source_year") * 100 + F.col("source_month")).alias("m")).collect()]
        stored[service] = bronze.read_bronze(spark, path, service) if months[service] else df.limit(0)

    wh = _existing(spark, f"{root}/warehouse")
    if wh:
        wh = warehouse.refresh_warehouse(wh, stored, months)
    else:
        wh = warehouse.build_warehouse(spark, stored["yellow"], stored["green"], raw_zones, f"{root}/warehouse")

    kept = wh.stored("unified_trips").groupBy(F.col("service_type").alias("service"), "file_month").agg(F.count("*").alias("silver_rows"), F.sum("total_amount").alias("revenue"))
    kept = kept.select("service", F.expr("file_month DIV 100").cast("int").alias("source_year"), (F.col("file_month") % 100).alias("source_month"), "silver_rows", "revenue")
    key = ["service", "source_year", "source_month"]
    plan = spark.createDataFrame([(f.service, f.source_year, f.source_month, bool(f.arrived)) for f in files], "service string, source_year int, source_month int, arrived boolean")
    rows = plan.join(status[0].unionByName(status[1]), key, "left").join(kept, key, "left")
    here = F.col("outcome") == "loaded"
    number = lambda c: F.when(here, F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint")
    return rows.select(
        *key,
        F.when(~F.col("arrived"), "missing").when(F.col("outcome").isNull(), "empty").otherwise(F.col("outcome")).alias("status"),
        number("row_count").alias("bronze_rows"),
        number("silver_rows").alias("silver_rows"),
        (number("row_count") - number("silver_rows")).alias("rejected_rows"),
        F.when(here, F.coalesce("revenue", F.lit(0))).otherwise(0).cast("decimal(28,2)").alias("revenue"),
    )
