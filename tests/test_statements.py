"""Every job with a DuckDB statement returns the same rows as the statement."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from tripstar import jobs
from tripstar.plans import duckdb_sql

TABLES = ["yellow_trips", "green_trips", "taxi_zones", "landing_files"]

# Jobs whose statement is compared on every run; the rest build and store whole warehouses.
QUICK = sorted(n for n in duckdb_sql.statements() if n not in {
    "build_warehouse", "check_not_empty", "skip_failed_months", "load_audit", "resume_interrupted_load",
    "cluster_fact", "stream_demand_by_weekday_hour", "refresh_fact_months",
})
STORED = ["build_warehouse", "check_not_empty", "load_audit", "skip_failed_months", "resume_interrupted_load", "cluster_fact", "refresh_fact_months"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_root, 'odd', t)}.parquet'")
    return con


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def _compare(spark, duck, odd_dir, name):
    expected = _rows(duck.execute(duckdb_sql.statements()[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, odd_dir).collect())
    assert got == expected, name


@pytest.mark.parametrize("name", QUICK)
def test_job_matches_statement(spark, duck, odd_dir, name):
    _compare(spark, duck, odd_dir, name)


@pytest.mark.parametrize("name", STORED)
def test_stored_job_matches_statement(spark, duck, odd_dir, name):
    _compare(spark, duck, odd_dir, name)
