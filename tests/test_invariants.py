"""Laws that hold between models, checked on the smallest shared tables."""

import math

import pytest
from pyspark.sql import functions as F

from tripstar import jobs, schemas
from tripstar.plans import dimensions as D
from tripstar.plans import facts, questions, warehouse
from tripstar.sources.tables import work_dir


@pytest.fixture(scope="module")
def built(spark, small_dir):
    unified = jobs.unified_trips(spark, small_dir).cache()
    dim_zones = jobs.dim_zones(spark, small_dir)
    fact = facts.fct_trips(unified, dim_zones).cache()
    return unified, dim_zones, fact


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_fact_rows_equal_unified_rows(spark, small_dir, built):
    unified, _, fact = built
    y, g = jobs.stg_yellow(spark, small_dir).count(), jobs.stg_green(spark, small_dir).count()
    assert unified.count() == y + g == fact.count()
    assert [(f.name, f.dataType) for f in fact.schema] == [(f.name, f.dataType) for f in schemas.FACT]


@pytest.mark.parametrize(
    "build,key",
    [(D.dim_date, "date_sk"), (D.dim_time, "time_sk"), (D.dim_vendor, "vendor_sk"), (D.dim_rate_code, "rate_code_sk"),
     (D.dim_payment_type, "payment_type_sk"), (D.dim_trip_type, "trip_type_sk"),
     (D.dim_service_type, "service_type_sk")],
)
def test_dimension_keys_are_unique(built, build, key):
    dim = build(built[0])
    assert dim.count() == dim.select(key).distinct().count()


def test_lookups_equal_computed_keys(built):
    unified, dim_zones, fact = built
    looked = facts.lookup_date_keys(unified, D.dim_date(unified)).select("pickup_date_sk", "dropoff_date_sk")
    assert _bag(looked) == _bag(fact.select("pickup_date_sk", "dropoff_date_sk"))
    looked = facts.lookup_time_keys(unified, D.dim_time(unified)).select("pickup_time_sk", "dropoff_time_sk")
    assert _bag(looked) == _bag(fact.select("pickup_time_sk", "dropoff_time_sk"))
    codes = facts.lookup_code_keys(unified, D.dim_vendor(unified), D.dim_rate_code(unified),
                                   D.dim_payment_type(unified), D.dim_trip_type(unified), D.dim_service_type(unified))
    cols = ["vendor_sk", "rate_code_sk", "payment_type_sk", "trip_type_sk", "service_type_sk"]
    assert _bag(codes) == _bag(fact.select(*cols))


def test_demand_sums_to_fact_rows(built):
    unified, _, fact = built
    demand = questions.demand_by_weekday_hour(fact, D.dim_date(unified), D.dim_time(unified))
    assert demand.agg(F.sum("total_trips")).first()[0] == fact.count()


def test_clustering_changes_no_result(spark, built):
    unified, dim_zones, fact = built
    stored = warehouse.cluster_fact(fact, work_dir(spark, "test-cluster") + "/fact", partitions=4)
    assert _bag(stored) == _bag(fact)
    dates = D.dim_date(unified)
    a = questions.revenue_by_borough_month(fact, dates, dim_zones)
    b = questions.revenue_by_borough_month(stored, dates, dim_zones)
    assert _bag(a) == _bag(b)


def test_approx_percentiles_within_one_percent_of_rank(spark, built):
    """Every approximate percentile lies between the durations 1% of the ranks below and above, rounded outwards."""
    _, dim_zones, fact = built
    approx = {r.pu_zone_sk: r for r in questions.approx_duration_percentiles_by_zone(fact, dim_zones).collect()}
    pos = fact.filter("trip_duration_seconds > 0 AND pu_zone_sk IS NOT NULL")
    zones = pos.groupBy("pu_zone_sk").agg(F.sort_array(F.collect_list("trip_duration_seconds")).alias("d")).collect()
    assert len(zones) == len(approx)
    for zone in zones:
        last = len(zone.d) - 1
        for p, name in ((0.5, "p50_duration_seconds"), (0.9, "p90_duration_seconds")):
            low = zone.d[max(0, math.floor((p - 0.01) * last))]
            high = zone.d[min(last, math.ceil((p + 0.01) * last))]
            assert low <= approx[zone.pu_zone_sk][name] <= high


@pytest.mark.parametrize("n", [2, 150, 5000])
def test_percentiles_of_zones_of_any_size(spark, n):
    """The exact question interpolates; the approximate one stays within 1% of the rank."""
    durations = sorted((i * 7919) % 5000 + 1 for i in range(n))
    fact = spark.createDataFrame([(20240101, 1, 1.0, d) for d in durations],
                                 "pickup_date_sk int, pu_zone_sk int, trip_distance double, trip_duration_seconds long")
    zones = spark.createDataFrame([(1, "B", "Z")], "zone_sk int, borough string, zone_id string")
    exact = questions.duration_percentiles_by_zone(fact, zones).first()
    got = questions.approx_duration_percentiles_by_zone(fact, zones).first()
    for p, name in ((0.5, "p50_duration_seconds"), (0.9, "p90_duration_seconds")):
        at = p * (n - 1)
        low, high = durations[math.floor(at)], durations[math.ceil(at)]
        assert exact[name] == pytest.approx(low + (high - low) * (at - math.floor(at)))
        assert durations[max(0, math.floor((p - 0.01) * (n - 1)))] <= got[name]
        assert got[name] <= durations[min(n - 1, math.ceil((p + 0.01) * (n - 1)))]


def test_clustered_write_splits_a_hot_key(spark):
    """One (day, zone) holding most rows is spread over several files, none lost."""
    rows = spark.range(4000).select(
        F.when(F.col("id") < 3000, F.lit(20240101)).otherwise(F.lit(20240102) + F.col("id") % 20).cast("int")
        .alias("pickup_date_sk"),
        F.when(F.col("id") < 3000, F.lit(7)).otherwise(F.col("id") % 50).cast("int").alias("pu_zone_sk"),
        F.lit(5).alias("trip_duration_seconds"),
    )
    path = work_dir(spark, "test-hot") + "/fact"
    warehouse.write_clustered_fact(rows, path, partitions=8)
    stored = spark.read.parquet(path)
    assert stored.count() == 4000
    hot_files = stored.filter("pickup_date_sk = 20240101 AND pu_zone_sk = 7").select(
        F.input_file_name()).distinct().count()
    assert hot_files > 1


def test_slice_over_stored_fact_prunes_months(spark, built):
    _, _, fact = built
    path = work_dir(spark, "test-slice") + "/fact"
    warehouse.write_clustered_fact(fact, path, partitions=4)
    stored = spark.read.parquet(path)
    sliced = questions.date_zone_slice(stored, 20190101, 20190331, [1, 2, 3])
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_month" in plan
    assert _bag(sliced) == _bag(questions.date_zone_slice(fact, 20190101, 20190331, [1, 2, 3]))


def test_large_facts_are_laid_out_in_more_ranges(spark, small_dir, monkeypatch):
    fact = jobs.fct_trips(spark, small_dir)
    monkeypatch.setattr(warehouse, "RANGE_ROWS", fact.count() // 40)
    path = work_dir(spark, "test-ranges") + "/fact"
    warehouse.write_clustered_fact(fact, path)
    stored = spark.read.parquet(path)
    task = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1)
    rows = [r["count"] for r in stored.groupBy(task).count().collect()]
    assert sum(rows) == fact.count()
    assert max(rows) <= 3 * warehouse.RANGE_ROWS  # the session's eight partitions would hold five times as many
