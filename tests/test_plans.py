"""Physical plan properties: filters reach the scan, lookups broadcast, no Python UDFs."""

from tripstar import jobs
from tripstar.plans import staging, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_rules_reach_the_parquet_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(jobs.stg_yellow(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("IsNotNull(tpep_pickup_datetime)", "GreaterThanOrEqual(fare_amount,0.0)",
              "LessThanOrEqual(fare_amount,150.0)", "LessThan(tpep_dropoff_datetime,2025-09-01T00:00)"):
        assert f in pushed, f


def test_fact_projection_prunes_raw_columns(spark, small_dir):
    plan = _plan(jobs.fct_trips(spark, small_dir).select("pickup_date_sk", "total_amount"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "yellow_trips" in line][0]
    assert "store_and_fwd_flag" not in scan.split("ReadSchema")[1]
    assert "airport_fee" not in scan.split("ReadSchema")[1]


def test_lookups_are_broadcast_and_no_python_runs(spark, small_dir):
    for name in ("fct_trips", "revenue_by_borough_month", "top_routes_by_month", "speed_by_borough_hour"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "BroadcastHashJoin" in plan, name
        assert "SortMergeJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_fact_build_shuffles_only_small_lookups(spark, small_dir):
    plan = _plan(jobs.fct_trips(spark, small_dir))
    # The trip rows never shuffle: the only exchanges feed the zone-id lookup.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert all(any(k in line for k in ("zone_sk", "taxi_zone_id", "_m#")) for line in exchanges), exchanges


def test_file_names_are_parsed_once_a_file(spark, small_dir):
    """A Silver build tells the month of each distinct file name, not that of every trip's."""
    silver = warehouse._silver({"yellow": jobs.raw_yellow(spark, small_dir)}, staging.stg_zones(jobs.raw_zones(spark, small_dir)))
    lines = silver.select("file_month")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    parsing = [i for i, line in enumerate(lines) if "RLIKE" in line]
    assert parsing
    assert all("Aggregate" in lines[i] or "Aggregate" in lines[i + 1] for i in parsing)
