"""Profiling reports over raw and Silver trips: rejections, copies, late rows, label conflicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import rules as R
from tripstar.operators import filters
from tripstar.sources import landing


def _with_file_month(raw: DataFrame, service: str) -> list:
    _, year, month = landing.file_month("source_file")
    return [F.lit(service).alias("service"), year, month]


def rejected_trip_counts(raw_by_service: dict[str, DataFrame]) -> DataFrame:
    """Raw trips per service and source month by the first rule group they fail, or 'kept'."""
    parts = []
    for service, raw in raw_by_service.items():
        rules = R.SERVICES[service]
        parts.append(
            raw.select(*_with_file_month(raw, service), filters.first_failed_rule(raw, rules).alias("outcome"))
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("service", "source_year", "source_month", "outcome").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def duplicate_trip_report(raw_by_service: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated records per service and file month.

    Rows are grouped on every column (NULL equals NULL, NaN equals NaN), so
    each distinct record is one group; the second aggregation then counts
    groups per month. The first shuffle is spread by the whole row's hash, so a
    hot zone or month does not concentrate it.
    """
    parts = []
    for service, raw in raw_by_service.items():
        copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(copies.select(*_with_file_month(copies, service), "_n"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.groupBy("service", "source_year", "source_month")
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_copies", F.col("row_count") - F.col("distinct_rows"))
    )


def late_arrival_report(raw_by_service: dict[str, DataFrame]) -> DataFrame:
    """Per service and file month: rows whose pickup month precedes or follows the file's month."""
    parts = []
    for service, raw in raw_by_service.items():
        pickup = F.col(R.SERVICES[service].pickup)
        parts.append(
            raw.select(
                *_with_file_month(raw, service),
                (F.year(pickup) * 12 + F.month(pickup)).alias("_pm"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    file_idx = F.col("source_year") * 12 + F.col("source_month")
    return rows.groupBy("service", "source_year", "source_month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_pm") < file_idx).cast("bigint").alias("earlier_rows"),
        F.count_if(F.col("_pm") > file_idx).cast("bigint").alias("later_rows"),
        F.count_if(F.col("_pm").isNull()).cast("bigint").alias("null_pickup_rows"),
    )


def vendor_label_conflicts(unified: DataFrame) -> DataFrame:
    """Vendor codes carrying more than one label across Silver rows, with the labels
    and services as sorted lists. Distinct triples are taken first, so the
    collected lists stay as small as the code tables."""
    triples = unified.select("vendor_id", "vendor_description", "service_type").distinct()
    return (
        triples.groupBy("vendor_id")
        .agg(
            F.sort_array(F.collect_set("vendor_description")).alias("labels"),
            F.sort_array(F.collect_set("service_type")).alias("services"),
        )
        .filter(F.size("labels") > 1)
    )


def decoded_codes(raw_by_service: dict[str, DataFrame], column: str, label, out: str, per_service: bool = False,
                  cast: str | None = "int") -> DataFrame:
    """Distinct raw values of ``column`` with their label (NULL being one value)."""
    parts = []
    for service, raw in raw_by_service.items():
        cols = [F.lit(service).alias("service")] if per_service else []
        parts.append(raw.select(*cols, F.col(column).alias("_v")).distinct())
    vals = parts[0]
    for p in parts[1:]:
        vals = vals.unionByName(p)
    vals = vals.distinct()
    key = F.col("_v").try_cast(cast) if cast else F.col("_v")
    if per_service:
        labelled = None
        for service in raw_by_service:
            expr = label(F.col("_v"), service)
            labelled = F.when(F.col("service") == service, expr) if labelled is None else labelled.when(
                F.col("service") == service, expr
            )
        return vals.select("service", key.alias(out), labelled.alias("_label"))
    return vals.select(key.alias(out), label(F.col("_v")).alias("_label"))


# Charges that make up a trip's total, per service (missing columns count as 0).
TOTAL_COMPONENTS = {
    "yellow": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
               "congestion_surcharge", "airport_fee"],
    "green": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
              "congestion_surcharge", "ehail_fee"],
}


def _cents(column: str) -> str:
    """A money column as an exact decimal; NULL and NaN become NULL."""
    return f"CASE WHEN isnan(`{column}`) THEN NULL ELSE try_cast(`{column}` AS DECIMAL(18,4)) END"


def total_mismatch_report(raw_by_service: dict[str, DataFrame], tolerance: str = "0.01") -> DataFrame:
    """Per service and file month: trips whose total_amount differs from the sum of
    its charges by more than ``tolerance`` dollars.

    Amounts are compared as exact decimals, fractions of a cent included; a missing or NaN charge counts as
    zero, and a trip without a total is not checked.
    """
    parts = []
    for service, raw in raw_by_service.items():
        present = [c for c in TOTAL_COMPONENTS[service] if c in raw.columns]
        charges = " + ".join(f"coalesce({_cents(c)}, 0)" for c in present)
        parts.append(
            raw.select(
                *_with_file_month(raw, service),
                F.expr(_cents("total_amount")).alias("_total"),
                F.expr(charges).alias("_charges"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    gap = F.abs(F.col("_total") - F.col("_charges"))
    off = gap > F.lit(tolerance).cast("decimal(18,4)")
    return rows.groupBy("service", "source_year", "source_month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("_total").alias("checked_rows"),
        F.count_if(off).cast("bigint").alias("mismatched_rows"),
        F.max(gap).alias("max_gap"),
    )


def quarantine(raw_by_service: dict[str, DataFrame]) -> DataFrame:
    """Every raw trip that cleaning rejects, with all the rules that it breaks."""
    parts = []
    for service, raw in raw_by_service.items():
        rules = R.SERVICES[service]
        rows = raw.select(
            F.lit(service).alias("service"), "source_file", "VendorID", F.col(rules.pickup).alias("pickup_datetime"), F.col(rules.dropoff).alias("dropoff_datetime"),
            "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "total_amount", filters.broken_rules(raw, rules).alias("failed_rules"),
        )
        parts.append(rows.where(F.size("failed_rules") > 0))
    return reduce(DataFrame.unionByName, parts)


def _comparable(df: DataFrame, columns: list[str], numbers: set[str]) -> list:
    """``columns`` in lower case, so that equal values are equal: numbers as doubles where types differ, NaN as NULL."""
    found = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for c in columns:
        value = F.col(found[c].name)
        if c in numbers:
            value = value.cast("double")
        if c in numbers or isinstance(found[c].dataType, (T.DoubleType, T.FloatType)):
            value = F.nanvl(value, F.lit(None).cast("double"))
        out.append(value.alias(c))
    return out


def reissue_changes(original: DataFrame, reissued: list[DataFrame]) -> DataFrame:
    """Per month that was issued again: records kept, withdrawn and added, and the change of revenue.

    Each table of ``reissued`` is compared with ``original`` in the columns that both have, whatever
    their letter case. Numbers compare by value; NULL and NaN are one value. A record that
    occurs a times before and b times after is kept min(a, b) times. Records are grouped as a whole,
    which spreads a month with many of them.
    """
    parts = []
    for again in reissued:
        kinds = [{f.name.lower(): f.dataType for f in df.schema.fields} for df in (original, again)]
        columns = [c for c in kinds[0] if c in kinds[1] and c != "source_file"]
        numbers = {c for c in columns if kinds[0][c] != kinds[1][c]}
        _, *month = landing.file_month("source_file")
        months = [tuple(r) for r in again.select(*month).distinct().collect() if r[0]]  # one row a month
        wanted = F.coalesce(month[0] * 100 + month[1], F.lit(0)).isin([y * 100 + m for y, m in months])
        total = F.coalesce(F.nanvl("total_amount", F.lit(None)).cast("decimal(18,2)"), F.lit(0)).alias("_total")
        side = lambda df, sign: df.where(wanted).select(*month, *_comparable(df, columns, numbers), total, F.lit(sign).alias("_sign"))
        rows = side(original, -1).unionByName(side(again, 1))
        before, after = (F.count_if(F.col("_sign") == sign) for sign in (-1, 1))
        parts.append(
            rows.groupBy("source_year", "source_month", *columns).agg(
                F.least(before, after).alias("unchanged_rows"),
                F.greatest(before - after, F.lit(0)).alias("withdrawn_rows"),
                F.greatest(after - before, F.lit(0)).alias("added_rows"),
                F.sum(F.col("_total") * F.col("_sign")).alias("revenue_change"),
            ).select("source_year", "source_month", "unchanged_rows", "withdrawn_rows", "added_rows", "revenue_change")
        )
    counts = [F.sum(c).cast("bigint").alias(c) for c in ("unchanged_rows", "withdrawn_rows", "added_rows")]
    return reduce(DataFrame.unionByName, parts).groupBy("source_year", "source_month").agg(*counts, F.sum("revenue_change").cast("decimal(28,2)").alias("revenue_change"))


#: Binary logarithm of a distinct-count sketch's size: errors of about 2%, and next to none for small counts.
SKETCH_SIZE = 12


def profile(models: dict[str, DataFrame]) -> DataFrame:
    """Every column of every model: type, rows, NULLs, approximate number of distinct values, least and greatest value.

    Each model is read once. Values are shown as text; text compares by character code.
    """
    parts = []
    for name, df in models.items():
        measures = [F.count("*").alias("_rows")]
        for i, c in enumerate(df.columns):
            distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), F.lit(SKETCH_SIZE)))
            measures += [F.count(c).alias(f"_n{i}"), distinct.alias(f"_d{i}"), F.min(c).alias(f"_a{i}"), F.max(c).alias(f"_z{i}")]
        columns = [
            F.struct(
                F.lit(name).alias("model"), F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"), F.col("_rows").alias("row_count"),
                (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"), F.col(f"_d{i}").alias("distinct_count"),
                F.col(f"_a{i}").cast("string").alias("min_value"), F.col(f"_z{i}").cast("string").alias("max_value"),
            )
            for i, (c, kind) in enumerate(df.dtypes)
        ]
        parts.append(df.agg(*measures).select(F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, parts)
