"""The rule predicates against a plain-Python restatement, on generated rows full of edge values."""

import datetime as dt
import math
import random

import pytest

from tripstar import rules as R
from tripstar import schemas
from tripstar.operators import filters

START = dt.datetime(2015, 1, 1)
END = dt.datetime(2025, 9, 1)


def _value(rng, kind, cap=None):
    """A value biased toward edges: NULL, NaN, negatives, zero, the cap and just above it."""
    choices = [None, 0, -1, 1, 5]
    if kind == "double":
        choices += [math.nan, 0.5, -0.01]
    if cap is not None:
        choices += [cap, cap + (1 if kind == "long" else 0.01)]
    v = rng.choice(choices)
    if v is None or kind == "double" and isinstance(v, float) and math.isnan(v):
        return v
    return int(v) if kind == "long" else float(v)


def _time(rng):
    return rng.choice([None, START, START + dt.timedelta(seconds=1), START - dt.timedelta(seconds=1),
                       END, END - dt.timedelta(microseconds=1), dt.datetime(2019, 6, 1, 12)])


def _expected(row, rules):
    def ok_nonneg(v):
        return v is not None and not (isinstance(v, float) and math.isnan(v)) and v >= 0

    def ok_cap(v, cap):
        return v is not None and not (isinstance(v, float) and math.isnan(v)) and v <= cap

    def ok_time(t):
        if t is None:
            return False
        after = t >= START if rules.window_start_inclusive else t > START
        return after and t < END

    if any(row[c] is None for c in rules.required):
        return "required"
    if not all(ok_nonneg(row[c]) for c in rules.non_negative):
        return "non_negative"
    if not all(ok_cap(row[c], cap) for c, cap in rules.upper_bounds):
        return "upper_bound"
    if not (ok_time(row[rules.pickup]) and ok_time(row[rules.dropoff])):
        return "time_window"
    return "kept"


@pytest.mark.parametrize("service", ["yellow", "green"])
def test_first_failed_rule_matches_restatement(spark, service):
    rules = R.SERVICES[service]
    schema = schemas.RAW_SCHEMAS[service]
    caps = dict(rules.upper_bounds)
    rng = random.Random(7)
    rows = []
    for _ in range(600):
        row = {}
        for f in schema.fields:
            kind = "long" if f.dataType.typeName() == "long" else f.dataType.typeName()
            if f.name in (rules.pickup, rules.dropoff):
                row[f.name] = _time(rng)
            elif kind in ("long", "double"):
                # Made up for the test: most rows valid, some fields pushed to an edge.
                row[f.name] = _value(rng, kind, caps.get(f.name)) if rng.random() < 0.15 else (
                    1 if kind == "long" else 1.0)
            else:
                row[f.name] = rng.choice([None, "Y", "N", "y"])
        if rng.random() < 0.7:
            row[rules.pickup], row[rules.dropoff] = dt.datetime(2019, 6, 1, 12), dt.datetime(2019, 6, 1, 13)
        rows.append(row)
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    got = [r.o for r in df.select(filters.first_failed_rule(df, rules).alias("o")).collect()]
    want = [_expected(r, rules) for r in rows]
    assert got == want
    assert len(set(want)) == 5
    kept = df.filter(filters.keep_predicate(df, rules)).count()
    assert kept == want.count("kept")
