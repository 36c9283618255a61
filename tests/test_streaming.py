"""Streaming jobs survive stops and restarts without losing or repeating data."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tripstar import jobs, schemas
from tripstar.sources import bronze
from tripstar.streaming import demand, ingest


def _write_listing(spark, folder, rows):
    spark.createDataFrame(rows, schemas.LISTING).coalesce(1).write.mode("append").parquet(folder)


def test_file_ingest_resumes_after_restart(spark, small_dir, scratch):
    records = jobs.raw_yellow(spark, small_dir)
    listing = jobs.listing(spark, small_dir).filter(F.col("file_path").contains("yellow_tripdata_2019"))
    rows = sorted(listing.collect(), key=lambda r: r.landed_at)
    arrivals, out, ckpt = (os.path.join(scratch, p) for p in ("arrivals", "bronze", "ckpt"))

    def run():
        stream = spark.readStream.schema(schemas.LISTING).option("maxFilesPerTrigger", 1).parquet(arrivals)
        ingest.start_file_ingest(stream, records, "yellow", out, ckpt).awaitTermination()

    _write_listing(spark, arrivals, [tuple(r) for r in rows[:5]])
    run()
    first = bronze.read_bronze(spark, out).count()
    run()  # a restart with nothing new changes nothing
    assert bronze.read_bronze(spark, out).count() == first
    later = [tuple(r) for r in rows[5:]] + [tuple(rows[0])]  # the first file is delivered again
    _write_listing(spark, arrivals, later)
    run()
    expected = bronze.bronze_rows(records, listing, "yellow", "2019-01", "2019-12", "x", dt.datetime.now())
    cols = [f.name for f in schemas.YELLOW_RAW.fields] + ["source_year", "source_month", "source_uri"]
    got = bronze.read_bronze(spark, out).select(*cols)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*cols)).count() == 0


def test_demand_counts_restart_without_double_counting(spark, small_dir, scratch):
    fact = jobs.fct_trips(spark, small_dir)
    dim_date, dim_time = jobs.dim_date(spark, small_dir), jobs.dim_time(spark, small_dir)
    arrivals, out, ckpt = (os.path.join(scratch, p) for p in ("fact", "demand", "ckpt"))
    wave = F.pmod(F.xxhash64(*fact.columns), F.lit(2))

    def run():
        stream = spark.readStream.schema(schemas.FACT).parquet(arrivals)
        demand.start_demand_counts(stream, dim_date, dim_time, out, ckpt).awaitTermination()

    fact.filter(wave == 0).write.parquet(arrivals)
    run()
    run()
    fact.filter(wave == 1).write.mode("append").parquet(arrivals)
    run()
    got = sorted(tuple(r) for r in demand.read_demand(spark, out).collect())
    want = sorted(tuple(r) for r in jobs.demand_by_weekday_hour(spark, small_dir).collect())
    assert sum(r[3] for r in got) == fact.count()
    assert got == want


def test_demand_counts_are_spread_over_tasks(spark, small_dir, scratch):
    arrivals, out, ckpt = (f"{scratch}/{name}" for name in ("fact", "demand", "ckpt"))
    jobs.fct_trips(spark, small_dir).limit(100).write.parquet(arrivals)
    stream = spark.readStream.schema(schemas.FACT).parquet(arrivals)
    query = demand.start_demand_counts(stream, jobs.dim_date(spark, small_dir), jobs.dim_time(spark, small_dir), out, ckpt)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    # Each shuffle partition keeps its own counts; one task for all of them would hold them all at once.
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [s.numTasks for s in stages if s]
