"""Data-quality checks over a model.

A check selects the violating rows; none means it passes. NULLs pass every
check except not_null. ``flag_violations`` evaluates any number of checks in a
single scan and emits one row per (row, failing column); ``quality_report``
counts failures of all declared checks in one aggregation over the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.rules import Check

#: A key of the trips: its name, the Silver value that it stands for, and its dimension's name and key column.
Reference = tuple[str, Column, str, str]


def parse_bound(value: str) -> Column:
    """A wall-clock bound as a ``timestamp_ntz`` literal. A malformed bound raises,
    because a NULL bound would silently pass every row."""
    from datetime import datetime

    text = str(value)
    try:
        datetime.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"unparsable timestamp bound: {value!r}") from exc
    return F.lit(text).cast("timestamp_ntz")


def violation(check: Check, as_written: bool = False) -> Column:
    """The predicate selecting a check's violating rows.

    ``as_written=True`` gives the literal template predicates for max_value
    (``col <= max``) and column_order (``a < b``), which select the valid rows;
    reports produced with those templates can be reproduced this way.
    """
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "non_negative":
        return c < 0
    if check.kind == "max_value":
        return c <= F.lit(check.value) if as_written else c > F.lit(check.value)
    if check.kind == "column_order":
        other = F.col(str(check.value))
        return c < other if as_written else c > other
    if check.kind == "max_timestamp":
        return c > parse_bound(check.value)
    if check.kind == "min_timestamp":
        return c < parse_bound(check.value)
    raise ValueError(f"unknown check kind: {check.kind}")


def present(df: DataFrame, checks: list[Check]) -> list[Check]:
    return [ch for ch in checks if ch.column in df.columns]


def flag_violations(df: DataFrame, checks: list[Check], as_written: bool = False) -> DataFrame:
    """One row per (row, failing check column): the row's columns plus column_name.

    Checks naming an absent column are skipped. A row failing two columns
    appears twice.
    """
    checks = present(df, checks)
    if not checks:
        return df.withColumn("column_name", F.lit(None).cast("string")).limit(0)
    failed = F.filter(
        F.array(*[F.when(violation(ch, as_written), F.lit(ch.column)) for ch in checks]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("column_name", F.explode(failed))


def quality_report(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Failures per declared check, all counted in one pass over the model.

    status is 'pass' at zero failures, else 'fail' (error) or 'warn' (warn).
    Checks on a column the model lacks report 'missing_column' with NULL
    failures while the others still run.
    """
    live = present(df, checks)
    counts = df.agg(
        *[F.count_if(violation(ch)).alias(f"_c{i}") for i, ch in enumerate(live)],
        F.count(F.lit(1)).alias("_rows"),
    )
    entries = []
    for ch in checks:
        if ch in live:
            failures = F.col(f"_c{live.index(ch)}").cast("bigint")
            status = F.when(failures == 0, "pass").otherwise("fail" if ch.severity == "error" else "warn")
        else:
            failures = F.lit(None).cast("bigint")
            status = F.lit("missing_column")
        entries.append(
            F.struct(
                F.lit(ch.kind).alias("check"),
                F.lit(ch.column).alias("column_name"),
                F.lit(ch.severity).alias("severity"),
                failures.alias("failures"),
                status.alias("status"),
            )
        )
    return counts.select(F.inline(F.array(*entries)))


def failure_counts(df: DataFrame, checks: list[Check], *by: str) -> DataFrame:
    """Failures of each declared check for each value of ``by``, to be added up by ``merged_report``.

    All are counted in one pass. Checks on a column that the model lacks are left out.
    """
    live = present(df, checks)
    counts = df.groupBy(*by).agg(*[F.count_if(violation(ch)).alias(f"_c{i}") for i, ch in enumerate(live)])
    entries = [F.struct(F.lit(ch.kind).alias("check"), F.lit(ch.column).alias("column_name"), F.col(f"_c{i}").alias("failures")) for i, ch in enumerate(live)]
    return counts.select(*by, F.inline(F.array(*entries)))


def merged_report(counts: DataFrame, checks: list[Check]) -> DataFrame:
    """``quality_report`` of a model whose failures were counted in parts."""
    declared = [(i, ch.kind, ch.column, ch.severity) for i, ch in enumerate(checks)]
    declared = counts.sparkSession.createDataFrame(declared, "at int, check string, column_name string, severity string")
    sums = counts.groupBy("check", "column_name").agg(F.sum("failures").alias("failures"))
    rows = declared.join(sums, ["check", "column_name"], "left").withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "error", "fail").otherwise("warn")
    return rows.orderBy("at").select("check", "column_name", "severity", "failures", status.alias("status"))


def check_not_empty(counts: DataFrame) -> DataFrame:
    """Given (model, row_count), add status 'pass' when the model has a row, else 'fail'."""
    return counts.select(
        "model",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.when(F.col("row_count") > 0, "pass").otherwise("fail").alias("status"),
    )


def row_counts(models: dict[str, DataFrame]) -> DataFrame:
    """(model, row_count) for several models, as one plan of global counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        for name, df in models.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in more than one row, with their row count and whether all
    their rows are identical in every column."""
    others = [c for c in df.columns if c != key]
    whole = F.struct(*[F.col(c) for c in others]) if others else F.lit(None)
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.to_json(F.struct(whole.alias("r")))).alias("_versions"),
        )
        .filter(F.col("row_count") > 1)
        .select(key, "row_count", (F.col("_versions") == 1).alias("identical"))
    )


def check_relationships(trips: DataFrame, references: list[Reference], dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per fact key: trips whose value is in the dimension, is NULL, or is an orphan that the dimension lacks.

    NULL matches nothing, even where the dimension has a NULL member. All keys are checked in one
    pass: trips are counted by key and value first, and only those counts meet the dimensions.
    """
    text = "string"
    values = F.inline(F.array(*[F.struct(F.lit(key).alias("fact_key"), value.cast(text).alias("value")) for key, value, _, _ in references]))
    counts = trips.select(values).groupBy("fact_key", "value").agg(F.count("*").alias("n"))
    members = None
    for key, _, dimension, column in references:
        found = dimensions[dimension].select(F.lit(key).alias("fact_key"), F.col(column).cast(text).alias("value"))
        members = found if members is None else members.unionByName(found)
    members = members.where("value IS NOT NULL").distinct().withColumn("known", F.lit(True))
    names = trips.sparkSession.createDataFrame([(key, dimension) for key, _, dimension, _ in references], "fact_key string, dimension string")
    kind = F.when(F.col("value").isNull(), "null").when(F.col("known"), "matched").otherwise("orphan")
    judged = counts.join(members, ["fact_key", "value"], "left").select("fact_key", "n", kind.alias("kind"))
    total = lambda k: F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{k}_trips")
    sums = names.join(judged, "fact_key", "left").groupBy("fact_key", "dimension").agg(total("matched"), total("null"), total("orphan"))
    return sums.withColumn("status", F.when(F.col("orphan_trips") > 0, "fail").otherwise("pass"))
