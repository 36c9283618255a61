"""Questions that promise an order return their rows in it."""

import pytest

from tripstar import jobs


def _key_none_last(v):
    return (v is None, v)


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    names = ["top_routes_by_month", "revenue_by_borough_month", "speed_by_borough_hour",
             "duration_percentiles_by_zone", "demand_by_weekday_hour", "peak_hours"]
    return {n: getattr(jobs, n)(spark, small_dir).collect() for n in names}


def test_top_routes_order(rows):
    got = [(r.year_month_key, r.type, r.rank) for r in rows["top_routes_by_month"]]
    assert got == sorted(got)


def test_revenue_order(rows):
    got = [(r.year_month_key, _key_none_last(r.borough)) for r in rows["revenue_by_borough_month"]]
    assert got == sorted(got)


def test_speed_order_puts_unknown_borough_last(rows):
    got = [(_key_none_last(r.borough), r.hour_of_day) for r in rows["speed_by_borough_hour"]]
    assert got == sorted(got)
    assert rows["speed_by_borough_hour"][-1].borough is None


def test_percentiles_order(rows):
    p90 = [r.p90_duration_seconds for r in rows["duration_percentiles_by_zone"]]
    assert p90 == sorted(p90, reverse=True)


def test_demand_and_peak_order(rows):
    got = [(r.day_of_week_iso, r.hour_of_day) for r in rows["demand_by_weekday_hour"]]
    assert got == sorted(got) and len(got) == len(set(got))
    totals = [r.total_trips for r in rows["peak_hours"]]
    assert totals == sorted(totals, reverse=True) and len(totals) == 5
