"""Quality checks: single-pass flagging, the report's statuses and bound parsing."""

import datetime as dt

import pytest

from tripstar import rules as R
from tripstar.operators import quality
from tripstar.rules import Check


@pytest.fixture()
def model(spark):
    # Silver rows made up for the test.
    rows = [
        (1, 5, dt.datetime(2019, 1, 1, 10), dt.datetime(2019, 1, 1, 9)),  # dropoff before pickup
        (None, -1, dt.datetime(2019, 1, 1, 10), dt.datetime(2019, 1, 1, 10)),  # two failures, equal times pass
        (2, 70, dt.datetime(2014, 12, 31, 23), None),  # over the cap, too early, NULL dropoff passes
    ]
    return spark.createDataFrame(
        rows, "vendor_id int, passenger_count int, pickup_datetime_utc timestamp_ntz, dropoff_datetime_utc timestamp_ntz"
    )


def test_flag_violations_one_row_per_failing_column(model):
    checks = [Check("not_null", "vendor_id"), Check("non_negative", "passenger_count"),
              Check("non_negative", "airport_fee")]
    got = sorted((r.vendor_id, r.column_name) for r in quality.flag_violations(model, checks).collect())
    assert got == [(None, "passenger_count"), (None, "vendor_id")]


def test_corrected_and_literal_predicates(model):
    cap = [Check("max_value", "passenger_count", "warn", 60)]
    assert [r.passenger_count for r in quality.flag_violations(model, cap).collect()] == [70]
    assert sorted(r.passenger_count for r in quality.flag_violations(model, cap, as_written=True).collect()) == [-1, 5]
    order = [Check("column_order", "pickup_datetime_utc", "error", "dropoff_datetime_utc")]
    assert [r.vendor_id for r in quality.flag_violations(model, order).collect()] == [1]


def test_timestamp_bounds(model):
    low = [Check("min_timestamp", "pickup_datetime_utc", "error", R.CHECK_MIN_TIMESTAMP)]
    assert [r.vendor_id for r in quality.flag_violations(model, low).collect()] == [2]
    with pytest.raises(ValueError):
        quality.flag_violations(model, [Check("max_timestamp", "pickup_datetime_utc", "error", "2025-08-31T25:00")])


def test_report_statuses(model):
    checks = [
        Check("not_null", "vendor_id"),
        Check("max_value", "passenger_count", "warn", 60),
        Check("max_value", "passenger_count", "warn", 100),
        Check("non_negative", "airport_fee"),
    ]
    got = {(r.check, r.column_name, r.failures, r.status) for r in quality.quality_report(model, checks).collect()}
    assert got == {
        ("not_null", "vendor_id", 1, "fail"),
        ("max_value", "passenger_count", 1, "warn"),
        ("max_value", "passenger_count", 0, "pass"),
        ("non_negative", "airport_fee", None, "missing_column"),
    }


def test_declared_check_counts():
    assert len(R.declared_checks("yellow")) == 34
    assert len(R.declared_checks("green")) == 36


def test_check_unique(spark):
    zones = spark.createDataFrame(
        [(1, "A", "x"), (1, "A", "x"), (2, "B", None), (2, "B", "y"), (3, "C", "z")], "LocationID long, b string, z string"
    )
    got = sorted((r.LocationID, r.row_count, r.identical) for r in quality.check_unique(zones, "LocationID").collect())
    assert got == [(1, 2, True), (2, 2, False)]
