"""Storing the models in versions: the full Bronze-to-Gold build, refreshes of what
changed, the clustered fact, pruning measurements and CSV export.

A build or refresh writes new folders only. The catalog, written last as one file, says for each
version which folders hold a model and which of their rows still count. A reader therefore sees
one version whole, and earlier versions stay readable.

Silver is written once and every Gold model reads it back, so the cleaning
plan never runs twice. It is stored by service and file month, the grain at which files are
issued again. The fact is partitioned by pickup month and range
partitioned on (pickup_date_sk, pu_zone_sk) before the write: every task
writes a narrow, sorted slice of one month, which gives tight min/max
statistics per file and row group for date-and-zone filters to skip on, and
no task ever holds a whole month.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import rules as R
from tripstar import schemas
from tripstar.operators import joins, quality
from tripstar.plans import dimensions as D
from tripstar.plans import facts, staging
from tripstar.sources import landing
from tripstar.sources.tables import gathered

MODELS = [
    "stg_zones",
    "stg_yellow",
    "stg_green",
    "unified_trips",
    "dim_date",
    "dim_time",
    "dim_zones",
    "dim_vendor",
    "dim_rate_code",
    "dim_payment_type",
    "dim_trip_type",
    "dim_service_type",
    "fct_trips",
]

#: Dimensions whose members are those that trips show.
OBSERVED = ["dim_date", "dim_time", "dim_vendor", "dim_rate_code", "dim_payment_type", "dim_trip_type", "dim_service_type"]

MONTH_COLUMN = "pickup_month"
CLUSTER_KEYS = ["pickup_date_sk", "pu_zone_sk"]

#: Trips that one task of the clustered write sorts, about 200 MB.
RANGE_ROWS = 1 << 20


# Silver models stored as the service partitions of the unified table.
SERVICE_VIEWS = {"stg_yellow": "yellow", "stg_green": "green"}

#: Schemas of partitioned tables, which have no file to tell it while they have no rows.
STORED = {
    "unified_trips": T.StructType([*schemas.SILVER.fields, T.StructField("file_month", T.IntegerType())]),
    "fct_trips": T.StructType([*schemas.FACT.fields, T.StructField(MONTH_COLUMN, T.IntegerType())]),
}


class Part(NamedTuple):
    """A stored folder, and the SQL condition for those of its rows that count."""

    path: str
    rows: str = "true"


@dataclass
class Warehouse:
    """One version of the stored models, and views over them.

    Silver is stored once, as ``unified_trips`` partitioned by service and file month; the
    per-service Silver models are views over one service each.
    """

    spark: SparkSession
    root: str
    version: int = 0
    parts: dict[str, list[Part]] = field(default_factory=dict)
    #: Tables read so far; each costs a listing of all its folders.
    _read: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def save(self) -> None:
        """Publish this version: one file added to the catalog, so it is there whole or not at all."""
        rows = [(self.version, name, n, *part) for name, parts in self.parts.items() for n, part in enumerate(parts)]
        table = self.spark.createDataFrame(rows, "version int, model string, part int, path string, rows string")
        table.coalesce(1).write.mode("append").parquet(f"{self.root}/catalog")

    def register(self) -> None:
        """Make every model a view of the session under its own name, for SQL."""
        for name in MODELS:
            self.table(name).createOrReplaceTempView(name)

    def stored(self, name: str) -> DataFrame:
        """A stored table with its partition columns, for filters that should skip whole folders."""
        for part in self.parts[name]:
            if part.path not in self._read:
                reader = self.spark.read.schema(STORED[name]) if name in STORED else self.spark.read
                self._read[part.path] = reader.parquet(part.path)
        return reduce(DataFrame.unionByName, [self._read[p.path].where(p.rows) for p in self.parts[name]])

    def stored_fact(self) -> DataFrame:
        """The stored fact with its ``pickup_month`` partition column."""
        return self.stored("fct_trips")

    def table(self, name: str) -> DataFrame:
        if name in SERVICE_VIEWS:
            return self.table("unified_trips").filter(F.col("service_type") == SERVICE_VIEWS[name])
        df = self.stored(name)
        return df.select(*STORED[name].names[:-1]) if name in STORED else df


def latest_version(spark: SparkSession, root: str) -> int:
    return spark.read.parquet(f"{root}/catalog").agg(F.max("version")).first()[0]


def open_warehouse(spark: SparkSession, root: str, version: int | None = None) -> Warehouse:
    """A warehouse stored earlier under ``root``, its models registered by name.

    Opens the latest version unless told otherwise. A build or refresh that did not finish is in
    no catalog and can't be opened.
    """
    version = latest_version(spark, root) if version is None else version
    catalog = spark.read.parquet(f"{root}/catalog")
    parts: dict[str, list[Part]] = {}
    for r in catalog.where(F.col("version") == version).orderBy("part").collect():  # a few rows for each model
        parts.setdefault(r.model, []).append(Part(r.path, r.rows))
    if not parts:
        raise ValueError(f"no version {version} under {root}")
    wh = Warehouse(spark, root, version, parts)
    wh.register()
    return wh


def _write(df: DataFrame, path: str) -> None:
    """Store a model in a new folder; one that exists is an error, never replaced."""
    df.write.parquet(path)


def _write_silver(df: DataFrame, path: str) -> None:
    keys = ("service_type", "file_month")
    gathered(df, *keys).write.partitionBy(*keys).parquet(path)


def with_pickup_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(MONTH_COLUMN, (F.col("pickup_date_sk") / 100).cast("int"))


def write_clustered_fact(fact: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the fact partitioned by pickup month, each file sorted by date then zone.

    Rows are range partitioned on (pickup_date_sk, pu_zone_sk), so each write
    task holds a contiguous key range and files cover narrow date ranges. A
    row-position tiebreaker is the last range key: a hot zone-day, or a large
    group of identical trips, is split over several tasks instead of landing
    in one. ``partitions`` fixes the number of ranges; by default it is the
    session's shuffle partition count, which adaptive execution coalesces when
    ranges are small, or more where ranges would exceed ``RANGE_ROWS``. ``path``
    must be new.
    """
    if partitions is None:
        wanted = -(-fact.count() // RANGE_ROWS)
        partitions = wanted if wanted > int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None
    keyed = with_pickup_month(fact).withColumn("_pos", F.monotonically_increasing_id())
    range_keys = [*CLUSTER_KEYS, "_pos"]
    ranged = (
        keyed.repartitionByRange(partitions, *range_keys)
        if partitions
        else keyed.repartitionByRange(*range_keys)
    )
    laid = ranged.sortWithinPartitions(MONTH_COLUMN, *CLUSTER_KEYS).drop("_pos")
    laid.write.partitionBy(MONTH_COLUMN).parquet(path)


def _write_together(items: list[tuple[DataFrame, str]], threads: int) -> None:
    """Write several independent models at once; Spark schedules their jobs side by side.

    The plans are built by the caller; only the write actions run in the
    pool. The first failure is raised after the others finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(items)))) as pool:
        futures = [pool.submit(write, df, path) for write, df, path in items]
        for f in futures:
            f.result()


def file_month(raw: DataFrame) -> Column:
    """The month (yyyymm) of the file that a raw row came in; 0 where none is named."""
    if "source_year" in raw.columns:
        year, month = F.col("source_year"), F.col("source_month")
    elif "source_file" in raw.columns:
        _, year, month = landing.file_month("source_file")
    else:
        return F.lit(0)
    return F.coalesce(year * 100 + month, F.lit(0)).cast("int")


def with_file_month(raw: DataFrame) -> DataFrame:
    """Raw rows with their ``file_month``."""
    if "source_year" in raw.columns or "source_file" not in raw.columns:
        return raw.withColumn("file_month", file_month(raw))
    files = landing.months_of_files(raw)
    months = files.select(F.col("source_file").alias("_file"), file_month(files).alias("_month"))
    named = raw.join(F.broadcast(months), F.col("source_file") == F.col("_file"), "left")  # one row a file
    return named.withColumn("file_month", F.coalesce("_month", F.lit(0))).drop("_file", "_month")


def of_months(raw: DataFrame, months: Iterable[int]) -> DataFrame:
    """Raw rows of some file months; on Bronze, only their folders are read."""
    months = sorted(months)
    if "source_year" not in raw.columns:
        return raw.where(file_month(raw).isin(months))
    wanted = [(F.col("source_year") == m // 100) & (F.col("source_month") == m % 100) for m in months]
    return raw.where(reduce(Column.__or__, wanted, F.lit(False)))


def _silver(raw: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Both services' Silver rows with the month of their file."""
    lookup = joins.zone_lookup(zones)
    parts = [staging.stage_service(with_file_month(df), zones, R.SERVICES[s], lookup, keep=("file_month",)) for s, df in raw.items()]
    return reduce(DataFrame.unionByName, parts)


def _store(wh: Warehouse, at: str, silver: DataFrame, fact_trips: DataFrame | None, run_checks: bool, threads: int) -> None:
    """Add what Gold needs of new Silver rows to ``wh``, stored in the folder ``at``, and derive the dimensions and reports anew.

    ``fact_trips`` are the trips of the new fact folder. The observed dimensions come from small
    tables that hold, for each file month, the codes and hours that its trips show. Quality checks are
    counted by file month too, so that a report is a sum.
    """
    small = {"observed_codes": D.observed_codes(silver, "file_month"), "observed_hours": D.observed_hours(silver, "service_type", "file_month")}
    if run_checks:
        for s in R.SERVICES:
            mine = silver.where(F.col("service_type") == s)
            small[f"quality_counts_{s}"] = quality.failure_counts(mine, R.declared_checks(s), "service_type", "file_month")
    writes = [(_write, df, f"{at}/{name}") for name, df in small.items()]
    if fact_trips is not None:
        writes.insert(0, (write_clustered_fact, facts.fct_trips(fact_trips, wh.table("dim_zones")), f"{at}/fct_trips"))
    _write_together(writes, threads)
    for _, _, path in writes:
        wh.parts.setdefault(path.rsplit("/", 1)[1], []).append(Part(path))

    derived = {n: getattr(D, n)(wh.stored("observed_hours" if n in ("dim_date", "dim_time") else "observed_codes")) for n in OBSERVED}
    if run_checks:
        derived |= {f"quality_report_{s}": quality.merged_report(wh.stored(f"quality_counts_{s}"), R.declared_checks(s)) for s in R.SERVICES}
    _write_together([(_write, df, f"{at}/{name}") for name, df in derived.items()], threads)
    wh.parts |= {name: [Part(f"{at}/{name}")] for name in derived}


def build_warehouse(spark: SparkSession, raw_yellow: DataFrame, raw_green: DataFrame, raw_zones: DataFrame,
                    root: str, run_checks: bool = True, threads: int = 4) -> Warehouse:
    """Build and store the thirteen models in dependency order under ``root``.

    Zones are written first. Silver is written once: both services' cleaned
    trips go into ``unified_trips``, in one job whose tasks read both raw tables side by side;
    ``stg_yellow`` and ``stg_green`` are named views over its partitions. The dimensions and the
    fact are built from the stored Silver, models of the same level concurrently
    (``threads`` jobs at a time). The declared quality checks run on the
    stored Silver and their reports are stored beside the models.
    ``root`` must not hold a warehouse yet; ``open_warehouse`` opens this one later.
    """
    wh = Warehouse(spark, root)
    at = f"{root}/v0"
    _write(staging.stg_zones(raw_zones), f"{at}/stg_zones")
    wh.parts["stg_zones"] = [Part(f"{at}/stg_zones")]
    zones = wh.table("stg_zones")
    silver = _silver({"yellow": raw_yellow, "green": raw_green}, zones)
    _write_together([(_write_silver, silver, f"{at}/unified_trips"), (_write, D.dim_zones(zones), f"{at}/dim_zones")], threads)
    wh.parts |= {name: [Part(f"{at}/{name}")] for name in ("unified_trips", "dim_zones")}
    _store(wh, at, wh.stored("unified_trips"), wh.table("unified_trips"), run_checks, threads)
    wh.save()
    wh.register()
    return wh


def _pickup_months(trips: DataFrame) -> set[int]:
    """Months (yyyymm) in which trips start; at most one value for each calendar month."""
    p = F.col("pickup_datetime_utc")
    return {r.m for r in trips.select((F.year(p) * 100 + F.month(p)).alias("m")).distinct().collect()}


def _picked_up_in(months: set[int]) -> str:
    """Trips that start in some months, as ranges of time that file statistics can tell."""
    index = sorted(m // 100 * 12 + m % 100 - 1 for m in months)
    starts = [i for i in index if i - 1 not in index]
    ends = [i + 1 for i in index if i + 1 not in index]
    day = lambda i: f"TIMESTAMP_NTZ '{i // 12:04d}-{i % 12 + 1:02d}-01 00:00:00'"
    return " OR ".join(f"(pickup_datetime_utc >= {day(a)} AND pickup_datetime_utc < {day(b)})" for a, b in zip(starts, ends)) or "false"


def refresh_warehouse(wh: Warehouse, bronze: dict[str, DataFrame], changed: dict[str, Iterable[int]], threads: int = 4) -> Warehouse:
    """A new version of a stored warehouse after the records of some files changed.

    ``bronze`` has the new Bronze of each service and ``changed`` the months (yyyymm) of the files
    that were loaded again, added or withdrawn. Only their records are cleaned again. The fact is
    rebuilt for the pickup months in which a trip of those files starts, before or after, from the
    stored Silver; all other months stay as they are stored. Dimensions and quality reports are put
    together from what is known of each file month. Every model then equals one built anew.

    Nothing that is stored is touched: ``wh`` and all earlier versions can still be read. A refresh that
    did not finish leaves files that no version has, and can be run again. One refresh of a warehouse
    runs at a time.
    """
    changed = {s: sorted({int(m) for m in months}) for s, months in changed.items()}
    changed = {s: months for s, months in changed.items() if months}
    if not changed:
        return wh
    # Folders never change once they are written, so what was read of them still holds.
    version = latest_version(wh.spark, wh.root) + 1
    at = f"{wh.root}/v{version}-{uuid.uuid4().hex[:8]}"
    new = Warehouse(wh.spark, wh.root, version, {name: list(parts) for name, parts in wh.parts.items()}, wh._read)
    old_rows = " OR ".join(f"(service_type = '{s}' AND file_month IN ({', '.join(map(str, months))}))" for s, months in changed.items())
    checked = "quality_counts_yellow" in wh.parts
    for name in ("unified_trips", "observed_codes", "observed_hours", *(f"quality_counts_{s}" for s in R.SERVICES if checked)):
        new.parts[name] = [Part(p.path, f"{p.rows} AND NOT ({old_rows})") for p in wh.parts[name]]

    path = f"{at}/unified_trips"
    _write_silver(_silver({s: of_months(bronze[s], months) for s, months in changed.items()}, wh.table("stg_zones")), path)
    new.parts["unified_trips"].append(Part(path))
    fresh = Warehouse(wh.spark, wh.root, parts={"unified_trips": [Part(path)]}, _read=wh._read).stored("unified_trips")
    touched = _pickup_months(fresh.unionByName(wh.stored("unified_trips").where(old_rows)))
    months = ", ".join(map(str, sorted(touched)))
    if touched:
        new.parts["fct_trips"] = [Part(p.path, f"{p.rows} AND {MONTH_COLUMN} NOT IN ({months})") for p in wh.parts["fct_trips"]]
    _store(new, at, fresh, new.table("unified_trips").where(_picked_up_in(touched)) if touched else None, checked, threads)
    new.save()
    new.register()
    return new


def version_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Per model: ``rows_before``, ``rows_after``, ``rows_removed`` and ``rows_added`` between two versions.

    A row that occurs a times before and b times after counts max(a - b, 0) times as removed and
    max(b - a, 0) times as added. Rows that both versions read from the same folder are not compared.
    """
    out = []
    for name in MODELS:
        source = "unified_trips" if name in SERVICE_VIEWS else name
        old, new = dict(before.parts[source]), dict(after.parts[source])
        gone = {p: f"({rows}) AND NOT ({new.get(p, 'false')})" for p, rows in old.items() if new.get(p) != rows}
        come = {p: f"({rows}) AND NOT ({old.get(p, 'false')})" for p, rows in new.items() if old.get(p) != rows}
        sides = []
        for sign, parts in ((-1, gone), (1, come)):
            if parts:
                side = Warehouse(before.spark, before.root, parts={source: [Part(*p) for p in parts.items()]}, _read=after._read)
                sides.append(side.table(name).withColumn("_n", F.lit(sign)))
        for wh, column in ((before, "rows_before"), (after, "rows_after")):
            out.append(wh.table(name).agg(F.count("*").alias(column)).withColumn("model", F.lit(name)))
        if sides:
            moved = reduce(DataFrame.unionByName, sides)
            moved = moved.groupBy(*moved.columns[:-1]).agg(F.sum("_n").alias("_n"))
            changes = {"rows_removed": F.greatest(F.lit(0), -F.col("_n")), "rows_added": F.greatest(F.lit(0), F.col("_n"))}
            out.append(moved.agg(*(F.sum(x).alias(c) for c, x in changes.items())).withColumn("model", F.lit(name)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), out)
    columns = ("rows_before", "rows_after", "rows_removed", "rows_added")
    return rows.groupBy("model").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns))


def model_row_counts(wh: Warehouse, names=None) -> DataFrame:
    names = names or MODELS
    return quality.row_counts({n: wh.table(n) for n in names})


def cluster_fact(fact: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Store the fact clustered by pickup date and zone and read it back."""
    write_clustered_fact(fact, path, partitions)
    return fact.sparkSession.read.parquet(path).select(*schemas.FACT_COLUMNS)


def file_key_ranges(stored: DataFrame) -> DataFrame:
    """Per stored file: row count and min/max of the clustering keys."""
    return stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("pickup_date_sk").alias("min_date"),
        F.max("pickup_date_sk").alias("max_date"),
        F.min("pu_zone_sk").alias("min_zone"),
        F.max("pu_zone_sk").alias("max_zone"),
    )


def files_scanned(stored: DataFrame, first_date_sk: int, last_date_sk: int, zone_ids) -> DataFrame:
    """Files (and their rows) whose key ranges may hold rows matching a date-range
    and zone-list filter, as min/max statistics let a reader decide."""
    zones = [int(z) for z in zone_ids]
    ranges = file_key_ranges(stored)
    date_hit = (F.col("max_date") >= first_date_sk) & (F.col("min_date") <= last_date_sk)
    zone_hit = (F.col("max_zone") >= min(zones)) & (F.col("min_zone") <= max(zones))
    return ranges.agg(
        F.count(F.lit(1)).alias("files_total"),
        F.sum("rows").cast("bigint").alias("rows_total"),
        F.count_if(date_hit & zone_hit).cast("bigint").alias("files_scanned"),
        F.coalesce(F.sum(F.when(date_hit & zone_hit, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_scanned"),
    )


def pruning_report(fact: DataFrame, root: str, first_date_sk: int, last_date_sk: int, zone_ids) -> DataFrame:
    """Files and rows a date-and-zone filter must scan, unclustered against clustered.

    The unclustered layout keeps the fact's arrival order and partitions.
    """
    spark = fact.sparkSession
    plain = f"{root}/fact_unclustered"
    clustered = f"{root}/fact_clustered"
    _write(fact, plain)
    # The clustered copy is laid out from the stored one; the fact is computed once.
    write_clustered_fact(spark.read.parquet(plain), clustered)
    rows = []
    for layout, path in (("unclustered", plain), ("clustered", clustered)):
        stats = files_scanned(spark.read.parquet(path), first_date_sk, last_date_sk, zone_ids)
        rows.append(stats.select(F.lit(layout).alias("layout"), "*"))
    out = rows[0].unionByName(rows[1])
    return out.withColumn(
        "scanned_fraction", F.try_divide(F.col("rows_scanned").cast("double"), F.col("rows_total").cast("double"))
    )


def export_csv(df: DataFrame, path: str, header_upper: bool = True, decimals: dict[str, int] | None = None) -> None:
    """Save a (small, ordered) result as one CSV file with a header row.

    NULL is written as an empty field; fields holding a comma or a quote are
    quoted, with quotes doubled. ``decimals`` formats double columns with a
    fixed number of decimals.
    """
    decimals = decimals or {}
    cols = []
    for c in df.columns:
        col = F.format_string(f"%.{decimals[c]}f", F.col(c)) if c in decimals else F.col(c).cast("string")
        col = F.when(F.col(c).isNotNull(), col)
        cols.append(col.alias(c.upper() if header_upper else c))
    (
        df.select(*cols)
        .coalesce(1)
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the single CSV file under ``path``, numbered from 1."""
    lines = spark.read.text(f"{path}/*.csv")
    return lines.select(
        F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).alias("line_no"),
        F.col("value").alias("line"),
    )
