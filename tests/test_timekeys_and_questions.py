"""Calendar keys, durations and the questions' aggregation rules on rows built in the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tripstar import schemas
from tripstar.functions import timekeys as tk
from tripstar.plans import dimensions as D
from tripstar.plans import questions


def test_duration_truncates_to_seconds_in_any_session_zone(spark):
    df = spark.sql(
        "SELECT timestamp_ntz'2024-03-10 01:59:59.9' AS a, timestamp_ntz'2024-03-10 03:00:00.1' AS b"
    )
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert df.select(tk.duration_seconds(F.col("a"), F.col("b"))).first()[0] == 3601
        assert df.select(tk.duration_seconds(F.col("b"), F.col("a"))).first()[0] == -3601
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_time_slots_and_bands(spark):
    hours = spark.createDataFrame([(h,) for h in (5, 6, 11, 12, 16, 17, 21, 22)], "hour_of_day int")
    got = D.hour_attributes(hours).orderBy("hour_of_day").collect()
    assert [r.time_slot for r in got] == [
        "Madrugada", "Mañana", "Mañana", "Tarde", "Tarde", "Noche", "Noche", "Madrugada"
    ]
    bands = hours.select(tk.day_night_band(F.col("hour_of_day")).alias("b")).collect()
    assert [r.b for r in bands] == ["NOCTURNO (22h-6h)"] + ["DIURNO (6h-22h)"] * 6 + ["NOCTURNO (22h-6h)"]


def test_date_attributes(spark):
    days = spark.createDataFrame([(dt.date(2024, 3, 11),), (dt.date(2024, 3, 17),)], "date_key date")
    got = D.date_attributes(days).orderBy("date_key").collect()
    assert (got[0].date_sk, got[0].day_of_week_name, got[0].day_of_week_iso) == (20240311, "Mon", 1)
    assert (got[1].day_of_week_name, got[1].day_of_week_iso, got[1].year_month_key) == ("Sun", 7, "2024-03")


def _fact(spark, rows):
    """Fact rows, made up for the test, from (pickup_date_sk, time_sk, pu_zone, do_zone, distance, fare,
    tip, total, duration)."""
    full = []
    for d, h, pu, do, dist, fare, tip, total, dur in rows:
        full.append(
            (d, d, h, h, pu, do, 1, 1, 1, None, "yellow", 1, Decimal(dist), Decimal(fare), Decimal(0), Decimal(0),
             Decimal(tip), Decimal(0), Decimal(0), Decimal(0), Decimal(total), dur)
        )
    return spark.createDataFrame(full, schemas.FACT)


def _dims(spark):
    dates = D.date_attributes(
        spark.createDataFrame([(dt.date(2024, 3, 11),), (dt.date(2024, 4, 2),)], "date_key date")
    )
    hours = D.hour_attributes(spark.createDataFrame([(h,) for h in range(24)], "hour_of_day int"))
    zones = spark.createDataFrame(
        [(1, "B1", "Z1"), (2, "B1", "Z2"), (3, None, "Z3"), (4, "B2", "Z1")], "zone_sk int, borough string, zone_id string"
    )
    return dates, hours, zones


def test_percentiles_interpolate(spark):
    dates, hours, zones = _dims(spark)
    fact = _fact(spark, [(20240311, 8, 1, 2, "1.0", "5", "1", "6", d) for d in (10, 20, 30, 100, 0, -5)])
    got = questions.duration_percentiles_by_zone(fact, zones).collect()
    assert len(got) == 1
    assert got[0].p50_duration_seconds == 25.0
    assert abs(got[0].p90_duration_seconds - 79.0) < 1e-9
    approx = questions.approx_duration_percentiles_by_zone(fact, zones).collect()
    assert 20.0 <= approx[0].p50_duration_seconds <= 30.0
    assert 30.0 <= approx[0].p90_duration_seconds <= 100.0


def test_tip_percentage_is_null_when_fares_sum_to_zero(spark):
    dates, hours, zones = _dims(spark)
    fact = _fact(spark, [(20240311, 8, 1, 2, "1", "5", "1", "6", 60), (20240311, 9, 1, 2, "1", "-5", "1", "-4", 60),
                         (20240402, 9, 3, 2, "1", "10", "2", "12", 60), (20240402, 9, None, 2, "1", "10", "2", "12", 60)])
    got = {(r.year_month_key, r.borough): r for r in questions.revenue_by_borough_month(fact, dates, zones).collect()}
    assert set(got) == {("2024-03", "B1"), ("2024-04", None)}
    assert got[("2024-03", "B1")].tip_percentage is None
    assert got[("2024-03", "B1")].total_revenue == Decimal("2.00")
    assert got[("2024-04", None)].tip_percentage == 20.0


def test_rank_ties_keep_all_tied_routes(spark):
    dates, hours, zones = _dims(spark)
    rows = []
    # Eleven routes; routes 10 and 11 tie for rank 10 with one trip each.
    for i in range(9):
        rows += [(20240311, 8, 1 + i % 4, 1 + (i // 4) % 4, "1", "5", "0", "5", 60)] * (20 - i)
    rows += [(20240311, 8, 3, 4, "1", "5", "0", "5", 60), (20240311, 8, 4, 4, "1", "5", "0", "5", 60)]
    fact = _fact(spark, rows)
    got = questions.top_routes_by_month(fact, dates, zones).collect()
    ranks = sorted(r.rank for r in got if r.type == "PICKUP")
    assert ranks[-2:] == [10, 10]
    assert len(got) == 2 * 11
    # Zones 1 and 4 share the name Z1, so their routes merge by name.
    assert len({(r.zone, r.total_trips) for r in got}) <= 22


def test_peak_hours_tie_break(spark):
    demand = spark.createDataFrame(
        [(3, "Wed", 18, 10), (1, "Mon", 19, 10), (1, "Mon", 18, 10), (2, "Tue", 8, 11), (5, "Fri", 1, 3),
         (6, "Sat", 2, 9), (7, "Sun", 3, 9)],
        "day_of_week_iso int, day_of_week_name string, hour_of_day int, total_trips long",
    )
    got = [(r.day_of_week_name, r.hour_of_day) for r in questions.peak_hours(demand).collect()]
    assert got == [("Tue", 8), ("Mon", 18), ("Mon", 19), ("Wed", 18), ("Sat", 2)]


def test_unknown_zone_counts_in_demand_but_not_in_speed(spark):
    dates, hours, zones = _dims(spark)
    fact = _fact(spark, [(20240311, 8, None, 2, "3", "5", "0", "5", 600), (20240311, 8, 1, 2, "3", "5", "0", "5", 600)])
    demand = questions.demand_by_weekday_hour(fact, dates, hours).collect()
    assert [(r.day_of_week_iso, r.hour_of_day, r.total_trips) for r in demand] == [(1, 8, 2)]
    speed = questions.speed_by_borough_hour(fact, zones, hours).collect()
    assert [(r.borough, r.hour_of_day, r.avg_mph) for r in speed] == [("B1", 8, 18.0)]
