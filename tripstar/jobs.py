"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``yellow_trips``, ``green_trips``, ``taxi_zones``, ``landing_files``,
one Parquet file each) and returns its result as a DataFrame.

Jobs that store tables (Bronze loads, the warehouse build, the clustered
fact, CSV export) write under a fresh folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return the stored result read
back, so the returned DataFrame does not recompute the load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar import rules as R
from tripstar import schemas
from tripstar.functions import codes
from tripstar.operators import filters, quality
from tripstar.plans import backfill, dimensions, facts, fleet, questions, reports, staging, warehouse
from tripstar.plans.models import TripModels
from tripstar.sources import bronze, landing
from tripstar.sources.tables import materialize, read_table, work_dir

# Parameters of the date-and-zone access path used by the slice and pruning jobs.
SLICE_FIRST_DATE_SK = 20190101
SLICE_LAST_DATE_SK = 20190331
SLICE_ZONES = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)

# A fixed run id and ingest time make stored loads reproducible.
RUN_ID = "run-0001"
RERUN_ID = "run-0002"
INGEST_TS = "2025-10-01T00:00:00Z"
REINGEST_TS = "2025-10-02T00:00:00Z"


# ----------------------------------------------------------------------------- inputs


def models(spark: SparkSession, root: str) -> TripModels:
    return TripModels(spark, root)


def raw_yellow(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yellow_trips")


def raw_green(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "green_trips")


def raw_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_zones")


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_files")


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


# ----------------------------------------------------------------------------- Silver


def stg_zones(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_zones


def stg_yellow(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_yellow


def stg_green(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).stg_green


def unified_trips(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).unified


def filter_required(spark: SparkSession, root: str) -> DataFrame:
    """Green raw trips holding every required field."""
    return filters.filter_required(raw_green(spark, root), R.GREEN)


def filter_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Green raw trips whose checked amounts and codes are all >= 0."""
    return filters.filter_non_negative(raw_green(spark, root), R.GREEN)


def filter_upper_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Yellow raw trips at or below every yellow cap."""
    return filters.filter_upper_bounds(raw_yellow(spark, root), R.YELLOW)


def filter_time_window(spark: SparkSession, root: str) -> DataFrame:
    """Green raw trips inside the green time window."""
    return filters.filter_time_window(raw_green(spark, root), R.GREEN)


def decode_vendor(spark: SparkSession, root: str) -> DataFrame:
    raw = models(spark, root).raw_by_service
    out = reports.decoded_codes(raw, "VendorID", codes.vendor_label, "vendor_id", per_service=True)
    return out.withColumnRenamed("_label", "vendor_description")


def decode_rate_code(spark: SparkSession, root: str) -> DataFrame:
    raw = models(spark, root).raw_by_service
    out = reports.decoded_codes(raw, "RatecodeID", codes.rate_code_label, "rate_code_id")
    return out.withColumnRenamed("_label", "rate_code_description")


def decode_payment_type(spark: SparkSession, root: str) -> DataFrame:
    raw = models(spark, root).raw_by_service
    out = reports.decoded_codes(raw, "payment_type", codes.payment_type_label, "payment_type_id")
    return out.withColumnRenamed("_label", "payment_type_description")


def decode_trip_type(spark: SparkSession, root: str) -> DataFrame:
    out = reports.decoded_codes({"green": raw_green(spark, root)}, "trip_type", codes.trip_type_label, "trip_type")
    return out.withColumnRenamed("_label", "trip_type_description")


def decode_store_forward(spark: SparkSession, root: str) -> DataFrame:
    raw = models(spark, root).raw_by_service
    out = reports.decoded_codes(raw, "store_and_fwd_flag", codes.store_forward_flag, "store_and_fwd_flag", cast=None)
    return out.withColumnRenamed("_label", "stored_and_forwarded")


def enrich_zones(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return staging.enrich_zones(m.raw_yellow, m.stg_zones)


def derive_trip_times(spark: SparkSession, root: str) -> DataFrame:
    return facts.derive_trip_times(models(spark, root).unified)


def rejected_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.rejected_trip_counts(models(spark, root).raw_by_service)


def duplicate_trip_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_trip_report(models(spark, root).raw_by_service)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrival_report(models(spark, root).raw_by_service)


def total_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose total differs from the sum of their charges, per service and file month."""
    return reports.total_mismatch_report(models(spark, root).raw_by_service)


def vendor_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reports.vendor_label_conflicts(models(spark, root).unified)


# ----------------------------------------------------------------------------- Gold


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_date


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_time


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_zones


def dim_vendor(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_vendor


def dim_rate_code(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_rate_code


def dim_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_payment_type


def dim_trip_type(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_trip_type


def dim_service_type(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_service_type


def fct_trips(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).fact


def lookup_date_keys(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    hours = materialize(dimensions.observed_hours(m.unified), "hours")
    return facts.lookup_date_keys(m.unified, dimensions.dim_date(hours))


def lookup_time_keys(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    hours = materialize(dimensions.observed_hours(m.unified), "hours")
    return facts.lookup_time_keys(m.unified, dimensions.dim_time(hours))


def lookup_zone_keys(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return facts.lookup_zone_keys(m.unified, m.dim_zones)


def lookup_code_keys(spark: SparkSession, root: str) -> DataFrame:
    """Code keys through the five code dimensions, which share one stored pass over the trips."""
    m = models(spark, root)
    codes = materialize(dimensions.observed_codes(m.unified), "codes")
    build = (dimensions.dim_vendor, dimensions.dim_rate_code, dimensions.dim_payment_type, dimensions.dim_trip_type,
             dimensions.dim_service_type)
    return facts.lookup_code_keys(m.unified, *(dim(codes) for dim in build))


def filter_positive_measures(spark: SparkSession, root: str) -> DataFrame:
    return filters.positive_measures(models(spark, root).fact).select(
        "pickup_date_sk", "pickup_time_sk", "pu_zone_sk", "trip_distance", "trip_duration_seconds", "service_type_sk"
    )


# ----------------------------------------------------------------------------- questions
# Questions join the generated calendar and clock hours: every fact key lies in
# them, so the rows match a join to the observed dimensions, and the trips are
# scanned once.


def star_join(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return questions.star_join(m.fact, m.calendar, m.dim_zones)


def top_routes_by_month(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return questions.top_routes_by_month(m.fact, m.calendar, m.dim_zones)


def top_zones_by_month(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return questions.top_zones_by_month(m.fact, m.calendar, m.dim_zones)


def revenue_by_borough_month(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return questions.revenue_by_borough_month(m.fact, m.calendar, m.dim_zones)


def speed_by_borough_hour(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return questions.speed_by_borough_hour(m.fact, m.dim_zones, m.hours)


def duration_percentiles_by_zone(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return questions.duration_percentiles_by_zone(m.fact, m.dim_zones)


def approx_duration_percentiles_by_zone(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return questions.approx_duration_percentiles_by_zone(m.fact, m.dim_zones)


def demand_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return questions.demand_by_weekday_hour(m.fact, m.calendar, m.hours)


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return questions.peak_hours(demand_by_weekday_hour(spark, root))


def date_zone_slice(spark: SparkSession, root: str) -> DataFrame:
    return questions.date_zone_slice(
        models(spark, root).fact, SLICE_FIRST_DATE_SK, SLICE_LAST_DATE_SK, SLICE_ZONES
    )


# ----------------------------------------------------------------------------- quality


def _flag(spark: SparkSession, root: str, kind: str) -> DataFrame:
    checks = [c for c in R.declared_checks("yellow") if c.kind == kind]
    return quality.flag_violations(models(spark, root).stg_yellow, checks)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return _flag(spark, root, "not_null")


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return _flag(spark, root, "non_negative")


def check_max_value(spark: SparkSession, root: str) -> DataFrame:
    return _flag(spark, root, "max_value")


def check_column_order(spark: SparkSession, root: str) -> DataFrame:
    return _flag(spark, root, "column_order")


def check_max_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return _flag(spark, root, "max_timestamp")


def check_min_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return _flag(spark, root, "min_timestamp")


def quality_report_yellow(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(models(spark, root).stg_yellow, R.declared_checks("yellow"))


def quality_report_green(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(models(spark, root).stg_green, R.declared_checks("green"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(raw_zones(spark, root), "LocationID")


# ----------------------------------------------------------------------------- stored models


def _build(spark: SparkSession, root: str) -> warehouse.Warehouse:
    return warehouse.build_warehouse(
        spark, raw_yellow(spark, root), raw_green(spark, root), raw_zones(spark, root), work_dir(spark, "warehouse")
    )


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build and store all thirteen models, run the declared checks, and report row counts."""
    return warehouse.model_row_counts(_build(spark, root))


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    wh = _build(spark, root)
    manifest = landing.month_manifest(spark)
    counts = warehouse.model_row_counts(wh).unionByName(
        quality.row_counts({"month_manifest": manifest})
    )
    return quality.check_not_empty(counts)


def cluster_fact(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.cluster_fact(fct_trips(spark, root), work_dir(spark, "fact") + "/fct_trips")


def pruning_report(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.pruning_report(
        fct_trips(spark, root), work_dir(spark, "pruning"), SLICE_FIRST_DATE_SK, SLICE_LAST_DATE_SK, SLICE_ZONES
    )


def export_question_csv(spark: SparkSession, root: str) -> DataFrame:
    """The speed question saved as one CSV file, returned as its numbered lines."""
    path = work_dir(spark, "export") + "/speed_by_borough_hour"
    warehouse.export_csv(speed_by_borough_hour(spark, root), path, decimals={"avg_mph": 12})
    return warehouse.read_lines(spark, path)


# ----------------------------------------------------------------------------- Bronze


def _bronze_columns(service: str) -> list[str]:
    return [f.name for f in schemas.RAW_SCHEMAS[service].fields] + [f.name for f in schemas.LINEAGE.fields]


def _ingest(spark: SparkSession, root: str, service: str, path: str, run_id: str = RUN_ID,
            ingest_ts: str = INGEST_TS, first: str = "2015-01", last: str = "2025-08") -> DataFrame:
    records = read_table(spark, root, f"{service}_trips")
    return bronze.ingest_months(
        spark, records, listing(spark, root), service, path, first, last, run_id, _ts(ingest_ts)
    )


def ingest_yellow_months(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "bronze")
    path = f"{base}/yellow"
    _ingest(spark, root, "yellow", path).write.parquet(f"{base}/status")
    return bronze.read_bronze(spark, path).select(*_bronze_columns("yellow"))


def ingest_green_months(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "bronze")
    path = f"{base}/green"
    _ingest(spark, root, "green", path).write.parquet(f"{base}/status")
    return bronze.read_bronze(spark, path).select(*_bronze_columns("green"))


# Months loaded by the append job, in order: one month twice and one empty month.
APPEND_MONTHS = ["2019-01", "2019-02", "2019-01", "2020-01"]


def bronze_append(spark: SparkSession, root: str) -> DataFrame:
    path = work_dir(spark, "bronze") + "/yellow"
    bronze.append_months(
        spark, raw_yellow(spark, root), listing(spark, root), "yellow", path, APPEND_MONTHS, RUN_ID, _ts(INGEST_TS)
    )
    return bronze.read_bronze(spark, path).select(*_bronze_columns("yellow"))


def skip_failed_months(spark: SparkSession, root: str) -> DataFrame:
    """Load both services over the default range and report every expected month."""
    base = work_dir(spark, "bronze")
    parts = [_ingest(spark, root, s, f"{base}/{s}") for s in ("yellow", "green")]
    return parts[0].unionByName(parts[1])


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "bronze")
    stored = []
    for s in ("yellow", "green"):
        _ingest(spark, root, s, f"{base}/{s}")
        stored.append(bronze.read_bronze(spark, f"{base}/{s}").select(F.lit(s).alias("service"), "*"))
    return bronze.load_audit(stored[0].unionByName(stored[1], allowMissingColumns=True)).select(
        "run_id", "service", "source_year", "source_month", "row_count", "file_count"
    )


# The month the reload job replaces.
RELOAD_SERVICE, RELOAD_YEAR, RELOAD_MONTH = "yellow", 2019, 3


def reload_month(spark: SparkSession, root: str) -> DataFrame:
    path = work_dir(spark, "bronze") + f"/{RELOAD_SERVICE}"
    _ingest(spark, root, RELOAD_SERVICE, path)
    records = read_table(spark, root, f"{RELOAD_SERVICE}_trips")
    bronze.reload_month(
        spark, records, listing(spark, root), RELOAD_SERVICE, RELOAD_YEAR, RELOAD_MONTH, path, RERUN_ID,
        _ts(REINGEST_TS)
    ).collect()
    return bronze.read_bronze(spark, path).select(
        "VendorID", "source_year", "source_month", "source_uri", "run_id", "ingest_ts"
    )


def coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Months present per service in Bronze as one load of the default range gives it."""
    lst = listing(spark, root)
    parts = [
        bronze.bronze_rows(read_table(spark, root, f"{s}_trips"), lst, s, run_id=RUN_ID, ingest_ts=_ts(INGEST_TS))
        .select(F.lit(s).alias("service"), "source_year", "source_month")
        for s in ("yellow", "green")
    ]
    return bronze.coverage_matrix(spark, parts[0].unionByName(parts[1]))


# Months the interrupted first run got through before it stopped.
INTERRUPTED_AFTER = "2018-06"


def resume_interrupted_load(spark: SparkSession, root: str) -> DataFrame:
    """A first run that stopped after some months, then a full rerun with a new run id.

    Every month ends loaded exactly once, stamped by the run that last wrote it.
    """
    path = work_dir(spark, "bronze") + "/yellow"
    _ingest(spark, root, "yellow", path, RUN_ID, INGEST_TS, "2015-01", INTERRUPTED_AFTER)
    _ingest(spark, root, "yellow", path, RERUN_ID, REINGEST_TS)
    return bronze.read_bronze(spark, path).select(
        "VendorID", "tpep_pickup_datetime", "PULocationID", "total_amount", "source_year", "source_month",
        "source_uri", "run_id"
    )


def refresh_fact_months(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse from Bronze, reload a month, and rebuild only the fact's months that it touches."""
    base = work_dir(spark, "refresh")
    paths = {s: f"{base}/bronze/{s}" for s in ("yellow", "green")}
    for s in paths:
        _ingest(spark, root, s, paths[s])
    stored = {s: bronze.read_bronze(spark, p, s) for s, p in paths.items()}
    wh = warehouse.build_warehouse(spark, stored["yellow"], stored["green"], raw_zones(spark, root), f"{base}/warehouse", run_checks=False)
    records = read_table(spark, root, f"{RELOAD_SERVICE}_trips")
    bronze.reload_month(
        spark, records, listing(spark, root), RELOAD_SERVICE, RELOAD_YEAR, RELOAD_MONTH, paths[RELOAD_SERVICE],
        RERUN_ID, _ts(REINGEST_TS)
    ).collect()
    stored = {s: bronze.read_bronze(spark, p, s) for s, p in paths.items()}
    return warehouse.refresh_warehouse(wh, stored, {RELOAD_SERVICE: [RELOAD_YEAR * 100 + RELOAD_MONTH]}).table("fct_trips")


def _yellow_issues(spark: SparkSession, root: str) -> list[DataFrame]:
    """The original yellow files, and those issued again in two schemas."""
    again = [read_table(spark, root, f"yellow_reissued_{kind}") for kind in ("int", "double")]
    return [raw_yellow(spark, root), landing.stacked(again, schemas.YELLOW_RAW)]


def load_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Bronze after loading all yellow monthly files, of each month its latest issue."""
    base = work_dir(spark, "bronze")
    bronze.load_issues(spark, _yellow_issues(spark, root), "yellow", f"{base}/yellow", f"{base}/status")
    return bronze.read_bronze(spark, f"{base}/yellow", "yellow").select(*[c for c in _bronze_columns("yellow") if c != "source_bytes"])


def reissue_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per month, what the yellow files that were issued again change against the original ones."""
    return reports.reissue_changes(raw_yellow(spark, root), [read_table(spark, root, f"yellow_reissued_{kind}") for kind in ("int", "double")])


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, take in the yellow files that were issued again, and report what changed in each model."""
    base = work_dir(spark, "refresh")
    old = warehouse.build_warehouse(spark, raw_yellow(spark, root), raw_green(spark, root), raw_zones(spark, root), f"{base}/warehouse")
    issues = _yellow_issues(spark, root)
    bronze.load_issues(spark, issues, "yellow", f"{base}/yellow", f"{base}/status")
    files = landing.months_of_files(issues[1])
    changed = [r.m for r in files.select(warehouse.file_month(files).alias("m")).distinct().collect() if r.m]  # one row a month
    stored = {"yellow": bronze.read_bronze(spark, f"{base}/yellow", "yellow"), "green": raw_green(spark, root)}
    return warehouse.version_changes(old, warehouse.refresh_warehouse(old, stored, {"yellow": changed}))


def quarantine_trips(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of raw trips that cleaning rejects, each with every rule that it breaks."""
    return materialize(reports.quarantine(models(spark, root).raw_by_service), "quarantine")


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Whether each of the fact's keys finds its dimension member, with the trips for which it does not."""
    m = models(spark, root)
    codes = materialize(dimensions.observed_codes(m.unified), "codes")
    hours = materialize(dimensions.observed_hours(m.unified), "hours")
    found = {n: getattr(dimensions, n)(hours if n in ("dim_date", "dim_time") else codes) for n in warehouse.OBSERVED}
    return quality.check_relationships(m.unified, facts.references(), found | {"dim_zones": m.dim_zones})


def answer_from_stored_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Every question answered from a warehouse that was stored and opened anew, as row counts and control totals."""
    wh = warehouse.open_warehouse(spark, _build(spark, root).root)
    answers = questions.all_answers(*(wh.table(n) for n in ("fct_trips", "dim_date", "dim_time", "dim_zones")))
    return questions.control_totals(answers)


def month_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every service month for which a delivery is agreed on; fails if there is none."""
    manifest = landing.expected_files(read_table(spark, root, "expected_deliveries"))
    if manifest.isEmpty():
        raise ValueError("no monthly file is expected")
    return manifest


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Load and build the whole history, and account for every expected month's records in each layer."""
    deliveries = read_table(spark, root, "expected_deliveries")
    return backfill.backfill(deliveries, listing(spark, root), models(spark, root).raw_by_service, raw_zones(spark, root), work_dir(spark, "backfill"))


def profile_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every stored model with its type, gaps, distinct values and range."""
    wh = _build(spark, root)
    return reports.profile({name: wh.table(name) for name in warehouse.MODELS})


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Per service and day, how many trips were under way at once at the busiest moment."""
    return fleet.peak_trips_under_way(models(spark, root).unified)


# Trips from this day on are estimated, from what earlier ones took.
ESTIMATED_FROM = 20240901


def estimate_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """How long each trip of the latest twelve months should take, learned from earlier ones."""
    trips = filters.positive_measures(models(spark, root).fact)
    paces = fleet.learn_paces(trips.where(F.col("pickup_date_sk") < ESTIMATED_FROM))
    later = trips.where(F.col("pickup_date_sk") >= ESTIMATED_FROM)
    columns = ("pickup_date_sk", "pickup_time_sk", "pu_zone_sk", "do_zone_sk", "service_type_sk", "trip_distance", "trip_duration_seconds")
    return fleet.estimate_durations(later.select(*columns), paces)
