"""The landing folder: its listing, the expected months and monthly file scans.

Monthly files are named ``{service}_tripdata_{yyyy}-{mm}.parquet``. The listing
is a table of (file_path, size_bytes, landed_at); a path may be listed more
than once when a file is delivered again, and stray names (``_SUCCESS``,
temporary files, impossible months) are ignored.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.sources.tables import conform_columns

# File name of a monthly trip file: service, four-digit year, two-digit month.
MONTHLY_FILE = r"(?:^|/)(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})\.parquet$"
MONTHLY_NAME = r"((?:yellow|green)_tripdata_[0-9]{4}-[0-9]{2}\.parquet)(?:/|$)"
LANDING_PREFIX = "landing/trip-data"


def parse_month(first: str) -> tuple[int, int]:
    year, month = first.split("-")
    return int(year), int(month)


def months_between(first: str, last: str) -> list[tuple[int, int]]:
    """Every (year, month) from ``first`` to ``last`` inclusive, both 'yyyy-MM'."""
    fy, fm = parse_month(first)
    ly, lm = parse_month(last)
    return [(i // 12, i % 12 + 1) for i in range(fy * 12 + fm - 1, ly * 12 + lm)]


def monthly_file_name(service: str, year: int, month: int) -> str:
    return f"{service}_tripdata_{year:04d}-{month:02d}.parquet"


def expected_names(services, first: str, last: str) -> list[str]:
    """File names of every expected service month: one per service and month."""
    return [monthly_file_name(s, y, m) for s in services for y, m in months_between(first, last)]


def file_name(path_col: str) -> F.Column:
    return F.substring_index(F.col(path_col), "/", -1)


def file_month(path_col: str = "source_file") -> tuple[F.Column, F.Column, F.Column]:
    """(service, year, month) named by a monthly file path; NULLs for other names.

    One pattern test per row, then plain substrings: a monthly name ends in
    ``_tripdata_yyyy-MM.parquet``.
    """
    name = file_name(path_col)
    valid = name.rlike(MONTHLY_FILE) & F.substring(name, -10, 2).cast("int").between(1, 12)
    return (
        F.when(valid, F.substring_index(name, "_tripdata_", 1)).alias("service"),
        F.when(valid, F.substring(name, -15, 4).cast("int")).alias("source_year"),
        F.when(valid, F.substring(name, -10, 2).cast("int")).alias("source_month"),
    )


def months_of_files(records: DataFrame) -> DataFrame:
    """``source_file``, ``source_year`` and ``source_month`` of each file that ``records`` come from.

    Names are parsed once a file, not once a record: a month has millions of records.
    """
    _, *month = file_month("source_file")
    return records.select("source_file").distinct().select("source_file", *month)


def latest_listing(listing: DataFrame, services=("yellow", "green"), first: str = "2015-01",
                   last: str = "2025-08") -> DataFrame:
    """One row per expected monthly file that was delivered: its service and
    month, and the size and arrival time of its latest delivery.

    Names are matched against the set of expected names, so stray entries
    (``_SUCCESS``, temporary files, month 13, other services or months) drop
    out. The test is a hash-set lookup; when the listing is joined to trip
    records, it is the filter Catalyst infers for the records side, and it
    stays that cheap.
    """
    name = file_name("file_path")
    wanted = listing.filter(name.isin(expected_names(services, first, last)))
    latest = wanted.groupBy("file_path").agg(
        F.max_by("size_bytes", "landed_at").alias("size_bytes"),
        F.max("landed_at").alias("landed_at"),
    )
    return latest.select(
        "file_path",
        "size_bytes",
        "landed_at",
        F.substring_index(name, "_tripdata_", 1).alias("service"),
        F.substring(name, -15, 4).cast("int").alias("source_year"),
        F.substring(name, -10, 2).cast("int").alias("source_month"),
    )


def month_manifest(spark: SparkSession, services=("yellow", "green"), first: str = "2015-01",
                   last: str = "2025-08", prefix: str = LANDING_PREFIX) -> DataFrame:
    """One row per service and expected month, with the path its file should have."""
    fy, fm = parse_month(first)
    ly, lm = parse_month(last)
    months = F.sequence(
        F.make_date(F.lit(fy), F.lit(fm), F.lit(1)), F.make_date(F.lit(ly), F.lit(lm), F.lit(1)),
        F.expr("INTERVAL 1 MONTH"),
    )
    grid = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(s) for s in services])).alias("service"))
        .select("service", F.explode(months).alias("m"))
    )
    return grid.select(
        "service",
        F.year("m").alias("source_year"),
        F.month("m").alias("source_month"),
        F.format_string(f"{prefix}/%s_tripdata_%04d-%02d.parquet", F.col("service"), F.year("m"), F.month("m")).alias(
            "url"
        ),
    )


def list_folder(spark: SparkSession, folder: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """The listing of a landing folder on any file system Spark can reach, empty files included.

    ``file_path`` is the name under ``prefix``, as listings have it.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    rows = [
        (f"{prefix}/{f.getPath().getName()}", files.getContentSummary(f.getPath()).getLength(),
         dt.datetime.fromtimestamp(f.getModificationTime() / 1000, dt.timezone.utc))
        for f in files.listStatus(path)
    ]
    return spark.createDataFrame(rows, "file_path string, size_bytes bigint, landed_at timestamp")


def stacked(tables: list[DataFrame], schema: T.StructType) -> DataFrame:
    """Records of files with different schemas in one table, cast to ``schema``, with their ``source_file``."""
    parts = [df.select(*conform_columns(df, schema), "source_file") for df in tables]
    return reduce(DataFrame.unionByName, parts)


def scan_monthly_files(spark: SparkSession, paths: list[str], schema: T.StructType,
                       prefix: str = LANDING_PREFIX, footer_threads: int = 16) -> tuple[DataFrame | None, dict[str, str]]:
    """Read monthly files, each under its own schema, cast to the declared raw schema.

    Files are grouped by their physical schema (a code column may be int in one
    month and double in the next), each group is read in one distributed scan
    and cast, and the groups are stacked. ``source_file`` names each row's file
    as the listing does (``prefix/name``). A file whose footer cannot be read is
    returned in the failures map, keyed by its listing path, instead of
    stopping the other months.
    """

    def physical_schema(path: str):
        try:
            return path, spark.read.parquet(path).schema, None
        except Exception as exc:  # unreadable or missing file: report it and go on
            return path, None, type(exc).__name__

    groups: dict[str, list[str]] = {}
    failures: dict[str, str] = {}
    # Footer reads are independent metadata calls; a few run at once.
    with ThreadPoolExecutor(max_workers=max(1, min(footer_threads, len(paths)))) as pool:
        for path, physical, error in pool.map(physical_schema, paths):
            if physical is None:
                named = re.search(MONTHLY_NAME, path.rstrip("/"))
                failures[f"{prefix}/{named.group(1)}" if named else path] = error
            else:
                groups.setdefault(physical.json(), []).append(path)
    parts = []
    for members in groups.values():
        df = spark.read.parquet(*members)
        # The path segment naming the month: the file itself, or the folder of a multi-part file.
        name = F.regexp_extract(F.col("_metadata.file_path"), MONTHLY_NAME, 1)
        parts.append(
            df.select(*conform_columns(df, schema), F.concat(F.lit(prefix + "/"), name).alias("source_file"))
        )
    if not parts:
        return None, failures
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, failures


def expected_files(deliveries: DataFrame) -> DataFrame:
    """One row per service month that some agreement in ``deliveries`` expects, with its file's path.

    Agreements may overlap; one whose last month comes before its first, or that
    lacks its service or a month, expects nothing.
    """
    first, last = F.trunc("first_month", "MM"), F.trunc("last_month", "MM")
    months = deliveries.where(F.col("service").isNotNull() & (first <= last)).select(
        "service", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    )
    return months.distinct().select(
        "service",
        F.year("month").alias("source_year"),
        F.month("month").alias("source_month"),
        F.concat(F.lit("landing/trip-data/"), "service", F.lit("_tripdata_"), F.date_format("month", "yyyy-MM"), F.lit(".parquet")).alias("file_path"),
    )
