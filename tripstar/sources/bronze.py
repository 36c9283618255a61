"""Bronze: raw trip records stamped with lineage, stored by source month.

Bronze is Parquet partitioned by ``source_year``/``source_month`` (the month in
the file name, never the pickup time). Loads use dynamic partition overwrite,
so a load replaces exactly the months it writes, a rerun never duplicates a
month, and a failed job leaves the previous version of every month visible:
the new files only replace a month when the whole job commits. A crash during
the commit itself can leave a month out until the load is run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.schemas import LINEAGE, RAW_SCHEMAS
from tripstar.sources import landing
from tripstar.sources.tables import conform_columns, gathered

PARTITIONS = ["source_year", "source_month"]


def new_run() -> tuple[str, dt.datetime]:
    """One run id and ingest time, made once per run and stamped on every row."""
    return str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc)


def listed_files(listing: DataFrame, service: str, first: str, last: str) -> DataFrame:
    """Well-formed, listed files of a service with a month in range (latest delivery)."""
    return landing.latest_listing(listing, (service,), first, last)


def bronze_rows(records: DataFrame, listing: DataFrame, service: str, first: str = "2015-01",
                last: str = "2025-08", run_id: str | None = None, ingest_ts=None) -> DataFrame:
    """The Bronze rows one load of a month range gives, lazily.

    ``records`` holds the delivered records with a ``source_file`` column
    naming each row's file (see ``landing.scan_monthly_files``). Only rows of
    listed, well-formed files in range are kept; raw columns are cast to the
    service's declared schema with NaN turned into NULL.
    """
    if run_id is None or ingest_ts is None:
        run_id, ingest_ts = new_run()
    files = listed_files(listing, service, first, last).select(
        F.col("file_path").alias("_fp"),
        F.col("size_bytes").alias("source_bytes"),
        "source_year",
        "source_month",
    )
    # One row per monthly file, a dozen a year. The paths reach the scan as a filter,
    # so loading a month doesn't read the others.
    paths = [r._fp for r in files.select("_fp").collect()]
    rows = records.filter(F.col("source_file").isin(paths)).join(F.broadcast(files), F.col("source_file") == F.col("_fp"), "inner")
    return rows.select(
        *conform_columns(rows, RAW_SCHEMAS[service], nan_to_null=True),
        F.col("source_year").cast("int").alias("source_year"),
        F.col("source_month").cast("int").alias("source_month"),
        F.col("source_file").alias("source_uri"),
        F.col("source_bytes").cast("bigint").alias("source_bytes"),
        F.lit(run_id).alias("run_id"),
        F.lit(ingest_ts).cast("timestamp").alias("ingest_ts"),
    )


def write_bronze(rows: DataFrame, path: str, mode: str = "replace") -> None:
    """Store Bronze rows by source month.

    ``replace`` overwrites only the months present in ``rows`` (dynamic
    partition overwrite); ``append`` adds the rows again, as a plain append
    load does.
    """
    writer = gathered(rows, *PARTITIONS).write.partitionBy(*PARTITIONS)
    if mode == "replace":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    elif mode == "append":
        writer.mode("append").parquet(path)
    else:
        raise ValueError(f"unknown write mode: {mode}")


def read_bronze(spark: SparkSession, path: str, service: str | None = None) -> DataFrame:
    """Stored Bronze rows. With ``service`` its declared schema is used, so a
    table whose only load found no rows can be read too."""
    if service is None:
        return spark.read.parquet(path)
    return spark.read.schema(T.StructType([*RAW_SCHEMAS[service].fields, *LINEAGE.fields])).parquet(path)


def month_status(spark: SparkSession, listing: DataFrame, counts: DataFrame, services=("yellow", "green"),
                 first: str = "2015-01", last: str = "2025-08", failures: dict[str, str] | None = None) -> DataFrame:
    """Status of every expected service month: loaded, missing, empty or failed.

    ``counts`` is (source_file, row_count) over the delivered records;
    ``failures`` maps listed paths whose file could not be read.
    """
    manifest = landing.month_manifest(spark, services, first, last)
    files = landing.latest_listing(listing, services, first, last).select(
        "service", "source_year", "source_month", F.col("file_path").alias("_fp"), "size_bytes"
    )
    failed = spark.createDataFrame([(p,) for p in (failures or {})], "_failed string")
    out = (
        manifest.join(files, ["service", "source_year", "source_month"], "left")
        .join(counts, F.col("_fp") == F.col("source_file"), "left")
        .join(F.broadcast(failed), F.col("_fp") == F.col("_failed"), "left")
    )
    n = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_fp").isNull(), "missing")
        .when(F.col("_failed").isNotNull(), "failed")
        .when(n == 0, "empty")
        .otherwise("loaded")
    )
    return out.select(
        "service",
        F.col("source_year").cast("int").alias("source_year"),
        F.col("source_month").cast("int").alias("source_month"),
        status.alias("status"),
        F.when(status == "loaded", n).otherwise(F.lit(0).cast("bigint")).alias("row_count"),
    )


def ingest_months(spark: SparkSession, records: DataFrame, listing: DataFrame, service: str, bronze_path: str,
                  first: str = "2015-01", last: str = "2025-08", run_id: str | None = None, ingest_ts=None,
                  mode: str = "replace", failures: dict[str, str] | None = None) -> DataFrame:
    """Load every delivered monthly file of a range into Bronze and return the
    status of each expected month.

    One run id covers the whole run. In ``replace`` mode only the loaded months
    are overwritten; missing or empty months keep whatever Bronze held. The
    range is written by one job; if that job fails, the months are loaded one
    by one and those that still fail are reported as ``failed`` with their
    previous rows untouched.
    """
    if run_id is None or ingest_ts is None:
        run_id, ingest_ts = new_run()
    failures = dict(failures or {})
    rows = bronze_rows(records, listing, service, first, last, run_id, ingest_ts)
    try:
        write_bronze(rows, bronze_path, mode)
    except Exception:
        if mode != "replace":
            raise
        # The one-job load failed and committed nothing. Load month by month so
        # that every readable month still loads, each fully or not at all, and
        # report the months that fail.
        months = listed_files(listing, service, first, last).select("file_path", "source_year", "source_month")
        for m in months.collect():
            key = f"{m.source_year:04d}-{m.source_month:02d}"
            try:
                write_bronze(bronze_rows(records, listing, service, key, key, run_id, ingest_ts), bronze_path, mode)
            except Exception as exc:  # a month that cannot be loaded is reported, the others go on
                failures[m.file_path] = type(exc).__name__
    loaded = (
        read_bronze(spark, bronze_path, service)
        .filter(F.col("run_id") == run_id)
        .groupBy(F.col("source_uri").alias("source_file"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return month_status(spark, listing, loaded, (service,), first, last, failures)


def load_issues(spark: SparkSession, issues: list[DataFrame], service: str, bronze_path: str, status_path: str) -> DataFrame:
    """Load monthly files that were issued more than once into Bronze; returns this run's status rows.

    Each of ``issues``, from the first to the latest, holds the records of some monthly files, named
    by ``source_file``. A month is loaded from its latest issue alone. Columns are found whatever
    their letter case or number type; missing ones, and NaN, become NULL. Records of files whose name
    tells no month are left out.

    All months are written by one job. If it fails, they are written one by one: each loads whole
    or not at all, and those that fail keep their earlier rows. ``status_path`` gets a row for each
    month: run id, ingest time, year, month, row count, and 'loaded' or 'failed'. Loading again
    replaces the months, so that each is there once.
    """
    run_id, ingest_ts = new_run()
    stamp = [F.lit(run_id).alias("run_id"), F.lit(ingest_ts).cast("timestamp").alias("ingest_ts")]
    files, latest = [], {}
    for at, records in enumerate(issues):
        files.append([f for f in landing.months_of_files(records).collect() if f.source_year is not None])  # one row a file
        latest |= {(f.source_year, f.source_month): at for f in files[at]}

    def rows(at: int, months: list[tuple[int, int]]) -> DataFrame:
        found = [f for f in files[at] if (f.source_year, f.source_month) in months]
        named = F.broadcast(spark.createDataFrame(found, "source_uri string, source_year int, source_month int"))
        kept = issues[at].where(F.col("source_file").isin([f.source_file for f in found]))
        values = kept.select(*conform_columns(kept, RAW_SCHEMAS[service], nan_to_null=True), F.col("source_file").alias("source_uri"), *stamp)
        return values.join(named, "source_uri")

    def store(months: list[tuple[int, int]]) -> None:
        parts = [rows(at, [m for m in months if latest[m] == at]) for at in range(len(issues))]
        write_bronze(reduce(DataFrame.unionByName, parts), bronze_path)

    failed = set()
    if latest:
        try:
            store(sorted(latest))
        except Exception:
            for month in sorted(latest):
                try:
                    store([month])
                except Exception:  # reported in the status, while the other months go on
                    failed.add(month)
    stored = read_bronze(spark, bronze_path, service).where(F.col("run_id") == run_id) if len(failed) < len(latest) else rows(0, [])
    counts = stored.groupBy(*PARTITIONS).agg(F.count("*").alias("row_count"))
    months = spark.createDataFrame([(*m, "failed" if m in failed else "loaded") for m in sorted(latest)], "source_year int, source_month int, status string")
    status = months.join(counts, PARTITIONS, "left").select(*stamp, *PARTITIONS, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "status")
    status.coalesce(1).write.mode("append").parquet(status_path)
    return spark.read.parquet(status_path).where(F.col("run_id") == run_id)


def load_folder(spark: SparkSession, folder: str | list[str], service: str, bronze_path: str, status_path: str,
                first: str = "2015-01", last: str = "2025-08") -> DataFrame:
    """Load a service's monthly files from a landing folder into Bronze; returns this run's status rows.

    With several folders, a file is read from the last one that has it, so that files
    issued again replace the original ones.

    Lists the folder, reads each file of the range under its own schema, replaces
    the delivered months and appends one status row per expected month, with the
    run's id and time, to ``status_path``. Empty files (of no bytes) are not read.
    """
    run_id, ingest_ts = new_run()
    folders = [folder] if isinstance(folder, str) else folder
    listings = [landing.list_folder(spark, f).withColumn("issue", F.lit(i)) for i, f in enumerate(folders)]
    last_issue = {c: F.max_by(c, "issue").alias(c) for c in ("size_bytes", "landed_at")}
    listing = reduce(DataFrame.unionByName, listings).groupBy("file_path").agg(*last_issue.values(), F.max("issue").alias("issue"))
    wanted = listed_files(listing, service, first, last).where("size_bytes > 0").select("file_path").join(listing, "file_path")
    paths = [f"{folders[r.issue].rstrip('/')}/{r.name}" for r in wanted.select("issue", landing.file_name("file_path").alias("name")).collect()]  # one per month
    records, failures = landing.scan_monthly_files(spark, paths, RAW_SCHEMAS[service])
    if records is None:
        records = spark.createDataFrame([], RAW_SCHEMAS[service]).withColumn("source_file", F.lit(""))
    status = ingest_months(spark, records, listing, service, bronze_path, first, last, run_id, ingest_ts, failures=failures)
    status.select("*", F.lit(run_id).alias("run_id"), F.lit(ingest_ts).alias("ingest_ts")).write.mode("append").parquet(status_path)
    return spark.read.parquet(status_path).where(F.col("run_id") == run_id)


def append_months(spark: SparkSession, records: DataFrame, listing: DataFrame, service: str, bronze_path: str,
                  months: list[str], run_id: str | None = None, ingest_ts=None) -> None:
    """Load the listed months in append mode by one job; a month listed k times lands k times."""
    if not months:
        return
    if run_id is None or ingest_ts is None:
        run_id, ingest_ts = new_run()
    loads = [bronze_rows(records, listing, service, m, m, run_id, ingest_ts) for m in months]
    write_bronze(reduce(DataFrame.unionByName, loads), bronze_path, "append")


def reload_month(spark: SparkSession, records: DataFrame, listing: DataFrame, service: str, year: int,
                 month: int, bronze_path: str, run_id: str | None = None, ingest_ts=None) -> DataFrame:
    """Reload one service month without touching the others; returns its status row.

    A missing or empty month writes nothing, so its previous rows stay.
    """
    key = f"{year:04d}-{month:02d}"
    return ingest_months(spark, records, listing, service, bronze_path, key, key, run_id, ingest_ts)


def coverage_matrix(spark: SparkSession, present: DataFrame, services=("yellow", "green"), first: str = "2015-01",
                    last: str = "2025-08") -> DataFrame:
    """Per service: first and last month present, months present and expected,
    and the sorted list of expected months without data.

    ``present`` has (service, source_year, source_month) for Bronze rows; it
    is reduced to distinct months before the join.
    """
    months = present.select("service", "source_year", "source_month").distinct().withColumn("_here", F.lit(True))
    manifest = landing.month_manifest(spark, services, first, last)
    grid = manifest.join(months, ["service", "source_year", "source_month"], "left")
    label = F.format_string("%04d-%02d", F.col("source_year"), F.col("source_month"))
    here = F.col("_here").isNotNull()
    return (
        grid.groupBy("service")
        .agg(
            F.min(F.when(here, label)).alias("first_month"),
            F.max(F.when(here, label)).alias("last_month"),
            F.count_if(here).cast("bigint").alias("months_present"),
            F.count(F.lit(1)).cast("bigint").alias("months_expected"),
            F.sort_array(F.filter(F.collect_list(F.when(~here, label)), lambda x: x.isNotNull())).alias("missing"),
        )
    )


def load_audit(bronze: DataFrame) -> DataFrame:
    """Rows and distinct files per run, service and source month of Bronze rows."""
    return bronze.groupBy("run_id", "service", "source_year", "source_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_uri").alias("file_count"),
    )
