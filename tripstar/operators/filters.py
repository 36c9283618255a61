"""Row filters built from a service's cleaning rules.

Each rule group is a single boolean Column, so a filter is one predicate that
Catalyst can push into the Parquet scan. The predicates treat NaN the way the
rules ask: a NaN amount fails ``>= 0`` and fails a cap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.rules import ServiceRules

_FLOATING = (T.DoubleType, T.FloatType)


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _and(parts: list[str]) -> str:
    return " AND ".join(f"({p})" for p in parts) if parts else "true"


def floating_columns(df: DataFrame) -> set[str]:
    """Names of float and double columns, read from the schema once."""
    return {f.name for f in df.schema.fields if isinstance(f.dataType, _FLOATING)}


# Each rule group is rendered as one SQL boolean expression: Catalyst sees the
# same predicate as with Column operators, but the plan is built in a single
# call instead of one round trip per comparison.


def required_sql(columns) -> str:
    """Every column holds a value (NaN counts as a value)."""
    return _and([f"{_q(c)} IS NOT NULL" for c in columns])


def non_negative_sql(columns, floating: set[str]) -> str:
    """Every column is >= 0; NULL yields NULL and NaN yields false."""
    return _and([f"{_q(c)} >= 0" + (f" AND NOT isnan({_q(c)})" if c in floating else "") for c in columns])


def upper_bound_sql(caps, floating: set[str]) -> str:
    """Every column is at or below its cap; NaN yields false; values are never clipped."""
    return _and([f"{_q(c)} <= {cap!r}" + (f" AND NOT isnan({_q(c)})" if c in floating else "") for c, cap in caps])


def time_window_sql(pickup: str, dropoff: str, start: str, end: str, start_inclusive: bool) -> str:
    """Both wall-clock times after the start (inclusive or strict) and before the end."""
    op = ">=" if start_inclusive else ">"
    return _and(
        [f"{_q(c)} {op} TIMESTAMP_NTZ '{start}' AND {_q(c)} < TIMESTAMP_NTZ '{end}'" for c in (pickup, dropoff)]
    )


def required_predicate(columns) -> Column:
    return F.expr(required_sql(columns))


def non_negative_predicate(df: DataFrame, columns, floating: set[str] | None = None) -> Column:
    return F.expr(non_negative_sql(columns, floating_columns(df) if floating is None else floating))


def upper_bound_predicate(df: DataFrame, caps, floating: set[str] | None = None) -> Column:
    return F.expr(upper_bound_sql(caps, floating_columns(df) if floating is None else floating))


def time_window_predicate(pickup: str, dropoff: str, start: str, end: str, start_inclusive: bool) -> Column:
    return F.expr(time_window_sql(pickup, dropoff, start, end, start_inclusive))


def filter_required(raw: DataFrame, rules: ServiceRules) -> DataFrame:
    return raw.filter(required_predicate(rules.required))


def filter_non_negative(raw: DataFrame, rules: ServiceRules) -> DataFrame:
    return raw.filter(non_negative_predicate(raw, rules.non_negative))


def filter_upper_bounds(raw: DataFrame, rules: ServiceRules) -> DataFrame:
    return raw.filter(upper_bound_predicate(raw, rules.upper_bounds))


def filter_time_window(raw: DataFrame, rules: ServiceRules) -> DataFrame:
    return raw.filter(
        time_window_predicate(
            rules.pickup, rules.dropoff, rules.window_start, rules.window_end, rules.window_start_inclusive
        )
    )


def rule_group_sql(raw: DataFrame, rules: ServiceRules) -> list[tuple[str, str]]:
    """The rule groups in the order they are judged, each as a passing SQL predicate."""
    floating = floating_columns(raw)
    return [
        ("required", required_sql(rules.required)),
        ("non_negative", non_negative_sql(rules.non_negative, floating)),
        ("upper_bound", upper_bound_sql(rules.upper_bounds, floating)),
        (
            "time_window",
            time_window_sql(
                rules.pickup, rules.dropoff, rules.window_start, rules.window_end, rules.window_start_inclusive
            ),
        ),
    ]


def keep_predicate(raw: DataFrame, rules: ServiceRules) -> Column:
    """All of a service's cleaning rules as one predicate."""
    return F.expr(_and([sql for _, sql in rule_group_sql(raw, rules)]))


def clean(raw: DataFrame, rules: ServiceRules) -> DataFrame:
    """Keep the raw rows that pass every rule group; repeated rows stay."""
    return raw.filter(keep_predicate(raw, rules))


def first_failed_rule(raw: DataFrame, rules: ServiceRules) -> Column:
    """Name of the first rule group a row fails, or 'kept'. NULL counts as failing."""
    cases = " ".join(
        f"WHEN NOT coalesce({sql}, false) THEN '{name}'" for name, sql in rule_group_sql(raw, rules)
    )
    return F.expr(f"CASE {cases} ELSE 'kept' END")


def broken_rules(raw: DataFrame, rules: ServiceRules) -> Column:
    """Every rule that a row breaks, as ``column:rule`` in character order; NULL breaks all rules of its column."""
    floating = floating_columns(raw)
    window = lambda c: time_window_sql(c, c, rules.window_start, rules.window_end, rules.window_start_inclusive)
    tests = {f"{c}:required": required_sql([c]) for c in rules.required}
    tests |= {f"{c}:non_negative": non_negative_sql([c], floating) for c in rules.non_negative}
    tests |= {f"{c}:upper_bound": upper_bound_sql([(c, cap)], floating) for c, cap in rules.upper_bounds}
    tests |= {f"{c}:time_window": window(c) for c in (rules.pickup, rules.dropoff)}
    broken = ", ".join(f"CASE WHEN NOT coalesce({tests[name]}, false) THEN '{name}' END" for name in sorted(tests))
    return F.expr(f"array_compact(array({broken}))")


def positive_measures(fact: DataFrame, require_distance: bool = True) -> DataFrame:
    """Fact rows with positive duration (and positive distance unless told otherwise)."""
    pred = F.col("trip_duration_seconds") > 0
    if require_distance:
        pred = pred & (F.col("trip_distance") > 0)
    return fact.filter(pred)
