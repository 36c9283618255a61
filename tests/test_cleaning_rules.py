"""Edge rows for the cleaning rules, built in the test: each case changes one valid trip."""

import datetime as dt
import math

import pytest

from tripstar import rules as R
from tripstar import schemas
from tripstar.operators import filters
from tripstar.plans import staging

T0 = dt.datetime(2019, 5, 1, 8, 0, 0)


def _valid(service: str, **changes) -> dict:
    """A valid raw trip, made up for the test, with ``changes`` applied."""
    row = {f.name: None for f in schemas.RAW_SCHEMAS[service].fields}
    pickup, dropoff = (R.SERVICES[service].pickup, R.SERVICES[service].dropoff)
    row.update(
        {
            "VendorID": 1,
            pickup: T0,
            dropoff: T0 + dt.timedelta(minutes=12),
            "passenger_count": 1,
            "trip_distance": 2.5,
            "RatecodeID": 1,
            "store_and_fwd_flag": "N",
            "PULocationID": 1,
            "DOLocationID": 2,
            "payment_type": 1,
            "fare_amount": 12.0,
            "extra": 0.5,
            "mta_tax": 0.5,
            "tip_amount": 2.0,
            "tolls_amount": 0.0,
            "improvement_surcharge": 0.3,
            "total_amount": 15.3,
            "congestion_surcharge": 2.5,
        }
    )
    if service == "green":
        row["trip_type"] = 1
    row.update(changes)
    return row


def _kept(spark, service: str, **changes) -> bool:
    schema = schemas.RAW_SCHEMAS[service]
    row = _valid(service, **changes)
    df = spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)
    return filters.clean(df, R.SERVICES[service]).count() == 1


@pytest.mark.parametrize("service", ["yellow", "green"])
def test_valid_trip_is_kept(spark, service):
    assert _kept(spark, service)


def test_window_start_is_inclusive_for_yellow_only(spark):
    start = dt.datetime(2015, 1, 1)
    assert _kept(spark, "yellow", tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=5))
    assert not _kept(spark, "green", lpep_pickup_datetime=start, lpep_dropoff_datetime=start + dt.timedelta(minutes=5))


@pytest.mark.parametrize("service", ["yellow", "green"])
def test_window_end_is_exclusive(spark, service):
    rules = R.SERVICES[service]
    end = dt.datetime(2025, 9, 1)
    assert not _kept(spark, service, **{rules.pickup: end - dt.timedelta(hours=1), rules.dropoff: end})
    noon = dt.datetime(2025, 8, 31, 12)
    assert _kept(spark, service, **{rules.pickup: noon, rules.dropoff: noon + dt.timedelta(minutes=3)})


@pytest.mark.parametrize("service", ["yellow", "green"])
def test_caps_pass_at_the_cap_and_drop_above(spark, service):
    for column, cap in R.SERVICES[service].upper_bounds:
        value = int(cap) if column == "passenger_count" else float(cap)
        above = value + 1 if column == "passenger_count" else value + 0.01
        assert _kept(spark, service, **{column: value}), column
        assert not _kept(spark, service, **{column: above}), column


def test_yellow_only_caps(spark):
    for change in ({"fare_amount": 200.0}, {"tolls_amount": 12.0}, {"passenger_count": 8}):
        assert not _kept(spark, "yellow", **change)
        assert _kept(spark, "green", **change)


@pytest.mark.parametrize("service", ["yellow", "green"])
def test_null_or_nan_amount_fails_non_negative(spark, service):
    assert not _kept(spark, service, passenger_count=None)
    assert not _kept(spark, service, tip_amount=None)
    assert not _kept(spark, service, tip_amount=math.nan)
    assert not _kept(spark, service, fare_amount=-5.0)


def test_congestion_surcharge_is_checked_for_green_only(spark):
    for value in (None, -2.5):
        assert _kept(spark, "yellow", congestion_surcharge=value)
        assert not _kept(spark, "green", congestion_surcharge=value)


def test_dropoff_before_pickup_is_kept(spark):
    assert _kept(spark, "yellow", tpep_dropoff_datetime=T0 - dt.timedelta(minutes=1))


def test_green_requires_trip_type(spark):
    assert not _kept(spark, "green", trip_type=None)
    assert _kept(spark, "green", trip_type=3)


def test_first_failed_rule_order(spark):
    schema = schemas.YELLOW_RAW
    rows = [
        _valid("yellow", VendorID=None, fare_amount=-1.0),
        _valid("yellow", fare_amount=-1.0, trip_distance=500.0),
        _valid("yellow", trip_distance=500.0, tpep_pickup_datetime=dt.datetime(2010, 1, 1)),
        _valid("yellow", tpep_pickup_datetime=dt.datetime(2010, 1, 1)),
        _valid("yellow"),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    got = [r.o for r in df.select(filters.first_failed_rule(df, R.YELLOW).alias("o")).collect()]
    assert got == ["required", "non_negative", "upper_bound", "time_window", "kept"]


def test_silver_labels_and_types(spark):
    schema = schemas.GREEN_RAW
    rows = [
        _valid("green", VendorID=7, trip_type=3, payment_type=None, store_and_fwd_flag="y"),
        _valid("green", VendorID=2, trip_type=2, RatecodeID=99, store_and_fwd_flag="Y"),
    ]
    raw = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    zones = spark.createDataFrame([(1, "B1", "Z1"), (1, "B1", "Z1"), (2, None, "Z2 ")], "LocationID long, Borough string, Zone string")
    silver = staging.stg_green(raw, staging.stg_zones(zones))
    assert [(f.name, f.dataType) for f in silver.schema] == [(f.name, f.dataType) for f in schemas.SILVER]
    got = {r.vendor_id: r for r in silver.collect()}
    assert got[7].vendor_description == "Other"
    assert got[7].trip_type == 3 and got[7].trip_type_description is None
    assert got[7].payment_type_id is None and got[7].payment_type_description == "Other"
    assert got[7].stored_and_forwarded is None
    assert got[2].vendor_description == "Curb Mobility" and got[2].rate_code_description == "Null/unknown"
    assert got[2].trip_type_description == "Dispatch" and got[2].stored_and_forwarded is True
    assert got[2].pickup_zone == "Z1" and got[2].dropoff_borough is None and got[2].dropoff_zone == "Z2 "
    assert silver.count() == 2
