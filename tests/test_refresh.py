"""A refresh makes a new version that equals a full rebuild; earlier versions stay as they were."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripstar import jobs
from tripstar.plans import warehouse
from tripstar.sources import bronze
from tripstar.sources.tables import work_dir

TS = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _versions_agree(new, full):
    for name in (*warehouse.MODELS, "quality_report_yellow", "quality_report_green"):
        if name in full.parts or name in warehouse.SERVICE_VIEWS:
            assert _bag(new.table(name)) == _bag(full.table(name)), name


def test_refresh_after_a_changed_delivery_equals_rebuild(spark, small_dir):
    base = work_dir(spark, "test-refresh")
    listing = jobs.listing(spark, small_dir)
    records = {"yellow": jobs.raw_yellow(spark, small_dir), "green": jobs.raw_green(spark, small_dir)}
    paths = {s: f"{base}/bronze/{s}" for s in records}
    for s in records:
        bronze.ingest_months(spark, records[s], listing, s, paths[s], run_id="r1", ingest_ts=TS)
    stored = {s: bronze.read_bronze(spark, p, s) for s, p in paths.items()}
    zones = jobs.raw_zones(spark, small_dir)
    wh = warehouse.build_warehouse(spark, stored["yellow"], stored["green"], zones, f"{base}/wh")
    before = {name: _bag(wh.table(name)) for name in warehouse.MODELS}

    # The month is delivered again with about half of its records.
    smaller = records["yellow"].filter(F.xxhash64(*records["yellow"].columns) % 2 == 0)
    bronze.reload_month(spark, smaller, listing, "yellow", 2019, 3, paths["yellow"], "r2", TS).collect()
    stored = {s: bronze.read_bronze(spark, p, s) for s, p in paths.items()}
    new = warehouse.refresh_warehouse(wh, stored, {"yellow": [201903]})
    full = warehouse.build_warehouse(spark, stored["yellow"], stored["green"], zones, f"{base}/full")
    _versions_agree(new, full)
    assert new.table("unified_trips").count() == new.table("fct_trips").count() < wh.table("fct_trips").count()

    # Views and a later opening show the new version; the old one reads as before.
    opened = warehouse.open_warehouse(spark, f"{base}/wh")
    assert opened.version == new.version == 1
    assert _bag(spark.table("fct_trips")) == _bag(full.table("fct_trips"))
    first = warehouse.open_warehouse(spark, f"{base}/wh", version=0)
    assert {name: _bag(first.table(name)) for name in warehouse.MODELS} == before

    changes = {r.model: tuple(r)[1:] for r in warehouse.version_changes(first, opened).collect()}
    assert list(sorted(changes)) == sorted(warehouse.MODELS)
    for name in warehouse.MODELS:
        old, now = before[name], _bag(new.table(name))
        assert changes[name] == (old.total(), now.total(), (old - now).total(), (now - old).total()), name
    again = warehouse.refresh_warehouse(new, stored, {"yellow": [201903]})
    assert all((r.rows_removed, r.rows_added) == (0, 0) for r in warehouse.version_changes(new, again).collect())
    assert warehouse.refresh_warehouse(again, stored, {"yellow": []}) is again


def test_only_touched_months_are_stored_again(spark, small_dir):
    root = work_dir(spark, "test-touched")
    raw = [jobs.raw_yellow(spark, small_dir), jobs.raw_green(spark, small_dir)]
    wh = warehouse.build_warehouse(spark, *raw, jobs.raw_zones(spark, small_dir), root, run_checks=False)
    green = wh.stored("unified_trips").where("service_type = 'green'")
    busiest = green.groupBy("file_month").count().orderBy(F.desc("count"), "file_month").first().file_month
    new = warehouse.refresh_warehouse(wh, dict(zip(("yellow", "green"), raw)), {"green": [busiest]})
    (old_part, new_part) = new.parts["fct_trips"]
    assert old_part.path == wh.parts["fct_trips"][0].path
    months = {r[0] for r in spark.read.parquet(new_part.path).select("pickup_month").distinct().collect()}
    assert months == warehouse._pickup_months(green.where(F.col("file_month") == busiest))
    plan = new.table("fct_trips")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [NOT pickup_month" in plan or "PartitionFilters: [isnotnull(pickup_month" in plan


def test_refresh_after_a_month_is_emptied_and_a_code_appears(spark, small_dir):
    """Every trip of March 2019 moves to April, with a rate code never seen before."""
    base = work_dir(spark, "test-emptied")
    zones = jobs.raw_zones(spark, small_dir)
    yellow, green = jobs.raw_yellow(spark, small_dir), jobs.raw_green(spark, small_dir)
    rare = F.col("RatecodeID") == 6
    wh = warehouse.build_warehouse(spark, yellow.where(~rare), green.where(~rare), zones, f"{base}/wh", run_checks=False)
    pickup, dropoff = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    march = F.col(pickup).between("2019-03-01", "2019-03-31 23:59:59.999999")
    later = {c: F.when(march, F.col(c) + F.expr("interval 31 days")).otherwise(F.col(c)) for c in (pickup, dropoff)}
    moved = yellow.where(~rare).withColumns({"RatecodeID": F.when(march, 6).otherwise(F.col("RatecodeID")), **later})
    gone = ~F.col("lpep_pickup_datetime").between("2019-03-01", "2019-03-31 23:59:59.999999")
    fewer = green.where(~rare).where(gone)
    month = warehouse.file_month(yellow).alias("m")
    changed = {
        "yellow": [r.m for r in yellow.where(march).select(month).distinct().collect()],
        "green": [r.m for r in green.where(~gone).select(month).distinct().collect()],
    }
    new = warehouse.refresh_warehouse(wh, {"yellow": moved, "green": fewer}, changed)
    full = warehouse.build_warehouse(spark, moved, fewer, zones, f"{base}/full", run_checks=False)
    _versions_agree(new, full)
    assert new.table("fct_trips").where("pickup_date_sk between 20190301 and 20190331").isEmpty()


def test_a_warehouse_without_trips(spark, small_dir):
    base = work_dir(spark, "test-no-trips")
    raw = {"yellow": jobs.raw_yellow(spark, small_dir), "green": jobs.raw_green(spark, small_dir)}
    nothing = [df.limit(0) for df in raw.values()]
    wh = warehouse.build_warehouse(spark, *nothing, jobs.raw_zones(spark, small_dir), f"{base}/wh")
    assert wh.table("fct_trips").isEmpty() and wh.table("quality_report_yellow").count() == 34
    new = warehouse.refresh_warehouse(wh, raw, {"yellow": [201903]})
    assert new.table("fct_trips").count() == new.table("unified_trips").count() > 0
    # Refreshed once more from the first version, after a refresh that broke off.
    broken = raw["yellow"].withColumn("VendorID", F.raise_error(F.lit("made-up damage")).cast("long"))
    with pytest.raises(Exception, match="made-up damage"):
        warehouse.refresh_warehouse(wh, raw | {"yellow": broken}, {"yellow": [201904]})
    other = warehouse.refresh_warehouse(wh, raw, {"yellow": [201904]})
    assert (new.version, other.version) == (1, 2)
    months = lambda w: {r.file_month for r in w.stored("unified_trips").select("file_month").distinct().collect()}
    assert months(warehouse.open_warehouse(spark, f"{base}/wh", version=1)) == {201903}
    assert months(warehouse.open_warehouse(spark, f"{base}/wh")) == {201904}
    with pytest.raises(ValueError):
        warehouse.open_warehouse(spark, f"{base}/wh", version=7)
