"""Profiling reports on rows built in the test."""

import math
from decimal import Decimal

from tripstar.plans import reports

FILE = "landing/trip-data/yellow_tripdata_2020-02.parquet"


def test_total_mismatch_report(spark):
    cols = "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, " \
           "improvement_surcharge double, congestion_surcharge double, airport_fee double, total_amount double, " \
           "source_file string"
    # Trips made up for the test.
    rows = [
        (10.0, 0.5, 0.5, 2.0, 0.0, 0.3, 2.5, None, 15.8, FILE),   # adds up
        (10.0, 0.5, 0.5, 2.0, 0.0, 0.3, 2.5, 0.0, 15.82, FILE),   # two cents over
        (10.0, 0.5, 0.5, math.nan, 0.0, 0.3, 2.5, 0.0, 13.8, FILE),  # NaN tip counts as zero
        (10.0, 0.5, 0.5, 2.0, 0.0, 0.3, 2.5, 0.0, None, FILE),    # no total: not checked
        (-10.0, -0.5, -0.5, 0.0, 0.0, -0.3, -2.5, 0.0, -13.8, FILE),  # a refund that adds up
    ]
    raw = spark.createDataFrame(rows, cols)
    got = reports.total_mismatch_report({"yellow": raw}).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.service, r.source_year, r.source_month) == ("yellow", 2020, 2)
    assert (r.total_rows, r.checked_rows, r.mismatched_rows) == (5, 4, 1)
    assert r.max_gap == Decimal("0.02")


def test_duplicate_report_treats_nan_and_null_as_equal(spark):
    cols = "VendorID long, tip_amount double, source_file string"
    rows = [(1, math.nan, FILE), (1, math.nan, FILE), (None, 1.0, FILE), (None, 1.0, FILE), (2, 1.0, FILE)]
    got = reports.duplicate_trip_report({"yellow": spark.createDataFrame(rows, cols)}).first()
    assert (got.row_count, got.distinct_rows, got.extra_copies) == (5, 3, 2)


def test_total_with_fractions_of_a_cent_matches(spark):
    """10.005 + 3 x 0.505 is 11.52 exactly; rounding each charge first would show a gap."""
    row = spark.createDataFrame(
        [("landing/trip-data/yellow_tripdata_2019-01.parquet", 10.005, 0.505, 0.505, 0.505, 11.52)],
        "source_file string, fare_amount double, extra double, mta_tax double, tip_amount double, total_amount double",
    )
    found = reports.total_mismatch_report({"yellow": row}).first()
    assert (found.checked_rows, found.mismatched_rows) == (1, 0)
