"""What each job returns, stated as DuckDB SQL over the input tables.

"x is not NaN" is written ``CAST(x AS VARCHAR) <> 'nan'``: DuckDB may answer a
plain ``isnan`` filter from Parquet statistics that do not record NaN, and
NaN compares greater than every number, so ``x >= 0`` alone keeps it.

The statements are written independently of the DataFrame code (they do not
read the rule tables) so that tests can compare the two. Input tables are
views named yellow_trips, green_trips, taxi_zones and landing_files.
"""

from __future__ import annotations

# Zone lookup with one row per id (repeated lookup rows are copies).
ZONE_LOOKUP = """
SELECT DISTINCT CAST(LocationID AS INTEGER) AS zid, Borough AS zborough, Zone AS zname
FROM taxi_zones WHERE LocationID IS NOT NULL
"""

# Yellow rows passing every cleaning rule.
YELLOW_KEPT = """
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND VendorID IS NOT NULL AND RatecodeID IS NOT NULL AND PULocationID IS NOT NULL
  AND DOLocationID IS NOT NULL AND fare_amount IS NOT NULL
  AND VendorID >= 0 AND passenger_count >= 0 AND RatecodeID >= 0 AND PULocationID >= 0 AND DOLocationID >= 0
  AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) <> 'nan' AND extra >= 0 AND CAST(extra AS VARCHAR) <> 'nan'
  AND mta_tax >= 0 AND CAST(mta_tax AS VARCHAR) <> 'nan' AND tip_amount >= 0 AND CAST(tip_amount AS VARCHAR) <> 'nan'
  AND tolls_amount >= 0 AND CAST(tolls_amount AS VARCHAR) <> 'nan' AND trip_distance >= 0 AND CAST(trip_distance AS VARCHAR) <> 'nan'
  AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) <> 'nan'
  AND improvement_surcharge >= 0 AND CAST(improvement_surcharge AS VARCHAR) <> 'nan'
  AND fare_amount <= 150 AND trip_distance <= 100 AND passenger_count <= 7 AND mta_tax <= 50
  AND tolls_amount <= 10 AND improvement_surcharge <= 10
  AND tpep_pickup_datetime >= TIMESTAMP '2015-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-09-01 00:00:00'
  AND tpep_dropoff_datetime >= TIMESTAMP '2015-01-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2025-09-01 00:00:00'
"""

# Green rows passing every cleaning rule.
GREEN_KEPT = """
SELECT * FROM green_trips
WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
  AND VendorID IS NOT NULL AND RatecodeID IS NOT NULL AND PULocationID IS NOT NULL
  AND DOLocationID IS NOT NULL AND fare_amount IS NOT NULL AND trip_type IS NOT NULL
  AND VendorID >= 0 AND passenger_count >= 0 AND RatecodeID >= 0 AND PULocationID >= 0 AND DOLocationID >= 0
  AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) <> 'nan' AND extra >= 0 AND CAST(extra AS VARCHAR) <> 'nan'
  AND mta_tax >= 0 AND CAST(mta_tax AS VARCHAR) <> 'nan' AND tip_amount >= 0 AND CAST(tip_amount AS VARCHAR) <> 'nan'
  AND tolls_amount >= 0 AND CAST(tolls_amount AS VARCHAR) <> 'nan' AND trip_distance >= 0 AND CAST(trip_distance AS VARCHAR) <> 'nan'
  AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) <> 'nan'
  AND improvement_surcharge >= 0 AND CAST(improvement_surcharge AS VARCHAR) <> 'nan'
  AND congestion_surcharge >= 0 AND CAST(congestion_surcharge AS VARCHAR) <> 'nan'
  AND fare_amount <= 500 AND trip_distance <= 100 AND passenger_count <= 10 AND mta_tax <= 60
  AND tolls_amount <= 60 AND improvement_surcharge <= 60
  AND lpep_pickup_datetime > TIMESTAMP '2015-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-09-01 00:00:00'
  AND lpep_dropoff_datetime > TIMESTAMP '2015-01-01 00:00:00' AND lpep_dropoff_datetime < TIMESTAMP '2025-09-01 00:00:00'
"""

_RATE = """CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
  WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
  WHEN 99 THEN 'Null/unknown' ELSE 'Other' END"""
_PAYMENT = """CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
  WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' ELSE 'Other' END"""
_VENDOR_YELLOW = """CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'Curb Mobility'
  WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Other' END"""
_VENDOR_GREEN = """CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'Curb Mobility'
  WHEN 6 THEN 'Myle Technologies Inc' ELSE 'Other' END"""
_TRIP_TYPE = "CASE trip_type WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' END"
_FLAG = "CASE store_and_fwd_flag WHEN 'Y' THEN true WHEN 'N' THEN false END"


def _silver(kept: str, service: str, pickup: str, dropoff: str, vendor: str, trip_type: str, trip_desc: str) -> str:
    return f"""
WITH z AS ({ZONE_LOOKUP}), k AS ({kept})
SELECT CAST(k.VendorID AS INTEGER) AS vendor_id, {vendor} AS vendor_description,
  CAST(k.RatecodeID AS INTEGER) AS rate_code_id, {_RATE} AS rate_code_description,
  CAST(k.payment_type AS INTEGER) AS payment_type_id, {_PAYMENT} AS payment_type_description,
  k.{pickup} AS pickup_datetime_utc, k.{dropoff} AS dropoff_datetime_utc,
  '{service}' AS service_type, {trip_type} AS trip_type, {trip_desc} AS trip_type_description,
  {_FLAG} AS stored_and_forwarded,
  CAST(k.trip_distance AS DECIMAL(18,3)) AS trip_distance, CAST(k.fare_amount AS DECIMAL(18,3)) AS fare_amount,
  CAST(k.extra AS DECIMAL(18,3)) AS extra_charge, CAST(k.mta_tax AS DECIMAL(18,3)) AS mta_tax,
  CAST(k.tip_amount AS DECIMAL(18,3)) AS tip_amount, CAST(k.tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
  CAST(k.improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
  CAST(k.total_amount AS DECIMAL(18,2)) AS total_amount, CAST(k.passenger_count AS INTEGER) AS passenger_count,
  CAST(k.congestion_surcharge AS DECIMAL(18,3)) AS congestion_surcharge,
  CAST(k.PULocationID AS INTEGER) AS pu_location_id, CAST(k.DOLocationID AS INTEGER) AS do_location_id,
  pz.zborough AS pickup_borough, pz.zname AS pickup_zone, dz.zborough AS dropoff_borough, dz.zname AS dropoff_zone
FROM k LEFT JOIN z pz ON k.PULocationID = pz.zid LEFT JOIN z dz ON k.DOLocationID = dz.zid
"""


STG_YELLOW = _silver(YELLOW_KEPT, "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", _VENDOR_YELLOW,
                     "CAST(NULL AS INTEGER)", "CAST(NULL AS VARCHAR)")
STG_GREEN = _silver(GREEN_KEPT, "green", "lpep_pickup_datetime", "lpep_dropoff_datetime", _VENDOR_GREEN,
                    "CAST(k.trip_type AS INTEGER)", _TRIP_TYPE)
UNIFIED_TRIPS = f"({STG_YELLOW}) UNION ALL ({STG_GREEN})"

STG_ZONES = """SELECT CAST(LocationID AS INTEGER) AS taxi_zone_id, Borough AS borough, Zone AS zone_id
FROM taxi_zones"""

FILTER_REQUIRED = """SELECT * FROM green_trips
WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL AND VendorID IS NOT NULL
  AND RatecodeID IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND fare_amount IS NOT NULL AND trip_type IS NOT NULL"""

FILTER_NON_NEGATIVE = """SELECT * FROM green_trips
WHERE VendorID >= 0 AND passenger_count >= 0 AND RatecodeID >= 0 AND PULocationID >= 0 AND DOLocationID >= 0
  AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) <> 'nan' AND extra >= 0 AND CAST(extra AS VARCHAR) <> 'nan'
  AND mta_tax >= 0 AND CAST(mta_tax AS VARCHAR) <> 'nan' AND tip_amount >= 0 AND CAST(tip_amount AS VARCHAR) <> 'nan'
  AND tolls_amount >= 0 AND CAST(tolls_amount AS VARCHAR) <> 'nan' AND trip_distance >= 0 AND CAST(trip_distance AS VARCHAR) <> 'nan'
  AND total_amount >= 0 AND CAST(total_amount AS VARCHAR) <> 'nan'
  AND improvement_surcharge >= 0 AND CAST(improvement_surcharge AS VARCHAR) <> 'nan'
  AND congestion_surcharge >= 0 AND CAST(congestion_surcharge AS VARCHAR) <> 'nan'"""

FILTER_UPPER_BOUNDS = """SELECT * FROM yellow_trips
WHERE fare_amount <= 150 AND trip_distance <= 100
  AND passenger_count <= 7 AND mta_tax <= 50
  AND tolls_amount <= 10
  AND improvement_surcharge <= 10"""

FILTER_TIME_WINDOW = """SELECT * FROM green_trips
WHERE lpep_pickup_datetime > TIMESTAMP '2015-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-09-01 00:00:00'
  AND lpep_dropoff_datetime > TIMESTAMP '2015-01-01 00:00:00' AND lpep_dropoff_datetime < TIMESTAMP '2025-09-01 00:00:00'"""

DECODE_VENDOR = f"""
SELECT DISTINCT 'yellow' AS service, CAST(VendorID AS INTEGER) AS vendor_id, {_VENDOR_YELLOW} AS vendor_description
FROM yellow_trips
UNION ALL
SELECT DISTINCT 'green', CAST(VendorID AS INTEGER), {_VENDOR_GREEN} FROM green_trips"""

DECODE_RATE_CODE = f"""
SELECT RatecodeID AS rate_code_id, {_RATE} AS rate_code_description FROM (
  SELECT CAST(RatecodeID AS INTEGER) AS RatecodeID FROM yellow_trips
  UNION SELECT CAST(RatecodeID AS INTEGER) FROM green_trips)"""

DECODE_PAYMENT_TYPE = f"""
SELECT payment_type AS payment_type_id, {_PAYMENT} AS payment_type_description FROM (
  SELECT CAST(payment_type AS INTEGER) AS payment_type FROM yellow_trips
  UNION SELECT CAST(payment_type AS INTEGER) FROM green_trips)"""

DECODE_TRIP_TYPE = f"""
SELECT trip_type, {_TRIP_TYPE} AS trip_type_description FROM (
  SELECT DISTINCT CAST(trip_type AS INTEGER) AS trip_type FROM green_trips)"""

DECODE_STORE_FORWARD = f"""
SELECT store_and_fwd_flag, {_FLAG} AS stored_and_forwarded FROM (
  SELECT store_and_fwd_flag FROM yellow_trips UNION SELECT store_and_fwd_flag FROM green_trips)"""

ENRICH_ZONES = f"""
WITH z AS ({ZONE_LOOKUP})
SELECT t.PULocationID AS pu_location_id, t.DOLocationID AS do_location_id,
  pz.zborough AS pickup_borough, pz.zname AS pickup_zone, dz.zborough AS dropoff_borough, dz.zname AS dropoff_zone
FROM yellow_trips t LEFT JOIN z pz ON t.PULocationID = pz.zid LEFT JOIN z dz ON t.DOLocationID = dz.zid"""

_DURATION = ("date_diff('second', date_trunc('second', pickup_datetime_utc), "
             "date_trunc('second', dropoff_datetime_utc))")

DERIVE_TRIP_TIMES = f"""
SELECT pickup_datetime_utc, dropoff_datetime_utc, {_DURATION} AS trip_duration_seconds,
  CAST(pickup_datetime_utc AS DATE) AS pickup_date, CAST(dropoff_datetime_utc AS DATE) AS dropoff_date,
  CAST(hour(pickup_datetime_utc) AS INTEGER) AS pickup_hour, CAST(hour(dropoff_datetime_utc) AS INTEGER) AS dropoff_hour
FROM ({UNIFIED_TRIPS})"""

DIM_DATE = f"""
WITH u AS ({UNIFIED_TRIPS}),
d AS (SELECT CAST(pickup_datetime_utc AS DATE) AS d FROM u UNION SELECT CAST(dropoff_datetime_utc AS DATE) FROM u)
SELECT d AS date_key, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(year(d) AS INTEGER) AS year,
  CAST(month(d) AS INTEGER) AS month, strftime(d, '%Y-%m') AS year_month_key,
  CAST(day(d) AS INTEGER) AS day_of_month, strftime(d, '%a') AS day_of_week_name,
  CAST(isodow(d) AS INTEGER) AS day_of_week_iso
FROM d WHERE d IS NOT NULL"""

DIM_TIME = f"""
WITH u AS ({UNIFIED_TRIPS}),
h AS (SELECT hour(pickup_datetime_utc) AS h FROM u UNION SELECT hour(dropoff_datetime_utc) FROM u)
SELECT CAST(h AS INTEGER) AS time_sk, CAST(h AS INTEGER) AS hour_of_day,
  CASE WHEN h BETWEEN 6 AND 11 THEN 'Mañana' WHEN h BETWEEN 12 AND 16 THEN 'Tarde'
       WHEN h BETWEEN 17 AND 21 THEN 'Noche' ELSE 'Madrugada' END AS time_slot
FROM h WHERE h IS NOT NULL"""

DIM_ZONES = """SELECT DISTINCT CAST(LocationID AS INTEGER) AS zone_sk, Borough AS borough, Zone AS zone_id
FROM taxi_zones WHERE LocationID IS NOT NULL"""

DIM_VENDOR = f"""
SELECT vendor_id AS vendor_sk,
  coalesce(min(CASE WHEN vendor_description <> 'Other' THEN vendor_description END), min(vendor_description))
    AS vendor_description
FROM ({UNIFIED_TRIPS}) GROUP BY vendor_id"""

DIM_RATE_CODE = f"""SELECT DISTINCT rate_code_id AS rate_code_sk, rate_code_description FROM ({UNIFIED_TRIPS})"""
DIM_PAYMENT_TYPE = f"""SELECT DISTINCT payment_type_id AS payment_type_sk, payment_type_description
FROM ({UNIFIED_TRIPS})"""
DIM_TRIP_TYPE = f"""SELECT DISTINCT trip_type AS trip_type_sk, trip_type_description FROM ({UNIFIED_TRIPS})"""
DIM_SERVICE_TYPE = f"""SELECT DISTINCT service_type AS service_type_sk FROM ({UNIFIED_TRIPS})"""

FCT_TRIPS = f"""
WITH u AS ({UNIFIED_TRIPS}), z AS ({ZONE_LOOKUP})
SELECT CAST(strftime(CAST(pickup_datetime_utc AS DATE), '%Y%m%d') AS INTEGER) AS pickup_date_sk,
  CAST(strftime(CAST(dropoff_datetime_utc AS DATE), '%Y%m%d') AS INTEGER) AS dropoff_date_sk,
  CAST(hour(pickup_datetime_utc) AS INTEGER) AS pickup_time_sk,
  CAST(hour(dropoff_datetime_utc) AS INTEGER) AS dropoff_time_sk,
  pz.zid AS pu_zone_sk, dz.zid AS do_zone_sk,
  vendor_id AS vendor_sk, rate_code_id AS rate_code_sk, payment_type_id AS payment_type_sk,
  trip_type AS trip_type_sk, service_type AS service_type_sk, passenger_count, trip_distance, fare_amount,
  extra_charge, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, total_amount,
  {_DURATION} AS trip_duration_seconds
FROM u LEFT JOIN z pz ON u.pu_location_id = pz.zid LEFT JOIN z dz ON u.do_location_id = dz.zid"""

LOOKUP_DATE_KEYS = f"""
WITH u AS ({UNIFIED_TRIPS}), d AS ({DIM_DATE})
SELECT u.pickup_datetime_utc, u.dropoff_datetime_utc, pd.date_sk AS pickup_date_sk, dd.date_sk AS dropoff_date_sk
FROM u LEFT JOIN d pd ON CAST(u.pickup_datetime_utc AS DATE) = pd.date_key
LEFT JOIN d dd ON CAST(u.dropoff_datetime_utc AS DATE) = dd.date_key"""

LOOKUP_TIME_KEYS = f"""
WITH u AS ({UNIFIED_TRIPS}), t AS ({DIM_TIME})
SELECT u.pickup_datetime_utc, u.dropoff_datetime_utc, pt.time_sk AS pickup_time_sk, dt.time_sk AS dropoff_time_sk
FROM u LEFT JOIN t pt ON hour(u.pickup_datetime_utc) = pt.hour_of_day
LEFT JOIN t dt ON hour(u.dropoff_datetime_utc) = dt.hour_of_day"""

LOOKUP_ZONE_KEYS = f"""
WITH u AS ({UNIFIED_TRIPS}), z AS ({ZONE_LOOKUP})
SELECT u.pu_location_id, u.do_location_id, pz.zid AS pu_zone_sk, dz.zid AS do_zone_sk
FROM u LEFT JOIN z pz ON u.pu_location_id = pz.zid LEFT JOIN z dz ON u.do_location_id = dz.zid"""

LOOKUP_CODE_KEYS = f"""
SELECT vendor_id AS vendor_sk, rate_code_id AS rate_code_sk, payment_type_id AS payment_type_sk,
  trip_type AS trip_type_sk, service_type AS service_type_sk FROM ({UNIFIED_TRIPS})"""

_FACT_DATE_ZONE = f"""
WITH f AS ({FCT_TRIPS}), d AS ({DIM_DATE}), z AS ({DIM_ZONES})"""

STAR_JOIN = f"""{_FACT_DATE_ZONE}
SELECT d.year_month_key, z.borough, z.zone_id, f.fare_amount, f.tip_amount, f.total_amount
FROM f JOIN d ON f.pickup_date_sk = d.date_sk JOIN z ON f.pu_zone_sk = z.zone_sk"""

FILTER_POSITIVE_MEASURES = f"""
SELECT pickup_date_sk, pickup_time_sk, pu_zone_sk, trip_distance, trip_duration_seconds, service_type_sk
FROM ({FCT_TRIPS}) WHERE trip_duration_seconds > 0 AND trip_distance > 0"""

REVENUE_BY_BOROUGH_MONTH = f"""{_FACT_DATE_ZONE}
SELECT d.year_month_key, z.borough, SUM(f.total_amount) AS total_revenue, SUM(f.tip_amount) AS total_tips,
  100.0 * CAST(SUM(f.tip_amount) AS DOUBLE) / NULLIF(CAST(SUM(f.fare_amount) AS DOUBLE), 0) AS tip_percentage
FROM f JOIN d ON f.pickup_date_sk = d.date_sk JOIN z ON f.pu_zone_sk = z.zone_sk
GROUP BY d.year_month_key, z.borough ORDER BY 1, 2 NULLS LAST"""

SPEED_BY_BOROUGH_HOUR = f"""
WITH f AS ({FCT_TRIPS}), z AS ({DIM_ZONES}), t AS ({DIM_TIME})
SELECT z.borough,
  CASE WHEN t.hour_of_day BETWEEN 6 AND 21 THEN 'DIURNO (6h-22h)' ELSE 'NOCTURNO (22h-6h)' END AS day_night_band,
  t.hour_of_day, AVG(CAST(f.trip_distance AS DOUBLE) / f.trip_duration_seconds * 3600) AS avg_mph
FROM f JOIN z ON f.pu_zone_sk = z.zone_sk JOIN t ON f.pickup_time_sk = t.time_sk
WHERE f.trip_duration_seconds > 0 AND f.trip_distance > 0
GROUP BY z.borough, t.hour_of_day ORDER BY z.borough NULLS LAST, t.hour_of_day"""

DURATION_PERCENTILES_BY_ZONE = f"""
WITH f AS ({FCT_TRIPS}), z AS ({DIM_ZONES})
SELECT f.pu_zone_sk, z.zone_id, z.borough,
  quantile_cont(f.trip_duration_seconds, 0.5) AS p50_duration_seconds,
  quantile_cont(f.trip_duration_seconds, 0.9) AS p90_duration_seconds
FROM f JOIN z ON f.pu_zone_sk = z.zone_sk WHERE f.trip_duration_seconds > 0
GROUP BY f.pu_zone_sk, z.zone_id, z.borough ORDER BY p90_duration_seconds DESC"""

DEMAND_BY_WEEKDAY_HOUR = f"""
WITH f AS ({FCT_TRIPS}), d AS ({DIM_DATE}), t AS ({DIM_TIME})
SELECT d.day_of_week_iso, d.day_of_week_name, t.hour_of_day, COUNT(*) AS total_trips
FROM f JOIN d ON f.pickup_date_sk = d.date_sk JOIN t ON f.pickup_time_sk = t.time_sk
GROUP BY 1, 2, 3 ORDER BY 1, 3"""

PEAK_HOURS = f"""
SELECT day_of_week_name, hour_of_day, total_trips FROM ({DEMAND_BY_WEEKDAY_HOUR})
ORDER BY total_trips DESC, day_of_week_iso, hour_of_day LIMIT 5"""

TOP_ROUTES_BY_MONTH = f"""{_FACT_DATE_ZONE},
r AS (
  SELECT d.year_month_key, pz.borough AS pb, pz.zone_id AS pn, dz.borough AS db, dz.zone_id AS dn,
    COUNT(*) AS total_trips
  FROM f JOIN d ON f.pickup_date_sk = d.date_sk JOIN z pz ON f.pu_zone_sk = pz.zone_sk
  JOIN z dz ON f.do_zone_sk = dz.zone_sk
  GROUP BY 1, 2, 3, 4, 5),
k AS (SELECT *, CAST(RANK() OVER (PARTITION BY year_month_key ORDER BY total_trips DESC) AS INTEGER) AS rank FROM r)
SELECT 'PICKUP' AS type, year_month_key, pn AS zone, total_trips, rank FROM k WHERE rank <= 10
UNION ALL
SELECT 'DROPOFF', year_month_key, dn, total_trips, rank FROM k WHERE rank <= 10
ORDER BY 2, 1, 5"""

TOP_ZONES_BY_MONTH = f"""{_FACT_DATE_ZONE},
r AS (
  SELECT 'PICKUP' AS type, d.year_month_key, f.pu_zone_sk AS zone_sk, COUNT(*) AS total_trips
  FROM f JOIN d ON f.pickup_date_sk = d.date_sk WHERE f.pu_zone_sk IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'DROPOFF', d.year_month_key, f.do_zone_sk, COUNT(*)
  FROM f JOIN d ON f.pickup_date_sk = d.date_sk WHERE f.do_zone_sk IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(RANK() OVER (PARTITION BY type, year_month_key ORDER BY total_trips DESC) AS INTEGER) AS rank
      FROM r)
SELECT k.type, k.year_month_key, k.zone_sk, z.zone_id AS zone, k.total_trips, k.rank
FROM k JOIN z ON k.zone_sk = z.zone_sk WHERE k.rank <= 10"""

DATE_ZONE_SLICE = f"""
SELECT pickup_date_sk, pu_zone_sk, COUNT(*) AS trips, SUM(total_amount) AS revenue FROM ({FCT_TRIPS})
WHERE pickup_date_sk BETWEEN 20190101 AND 20190331 AND pu_zone_sk IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
GROUP BY 1, 2"""

_SILVER_COLS = """vendor_id, vendor_description, rate_code_id, rate_code_description, payment_type_id,
  payment_type_description, pickup_datetime_utc, dropoff_datetime_utc, service_type, trip_type,
  trip_type_description, stored_and_forwarded, trip_distance, fare_amount, extra_charge, mta_tax, tip_amount,
  tolls_amount, improvement_surcharge, total_amount, passenger_count, congestion_surcharge, pu_location_id,
  do_location_id, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone"""


def _flagged(conditions: list[tuple[str, str]]) -> str:
    parts = [f"SELECT {_SILVER_COLS}, '{name}' AS column_name FROM s WHERE {cond}" for name, cond in conditions]
    return f"WITH s AS ({STG_YELLOW})\n" + "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL = _flagged(
    [(c, f"{c} IS NULL") for c in ("vendor_id", "rate_code_id", "pu_location_id", "do_location_id", "fare_amount",
                                   "pickup_datetime_utc", "dropoff_datetime_utc")]
)
CHECK_NON_NEGATIVE = _flagged(
    [(c, f"{c} < 0") for c in ("vendor_id", "passenger_count", "trip_distance", "rate_code_id", "pu_location_id",
                               "do_location_id", "fare_amount", "extra_charge", "mta_tax", "tip_amount",
                               "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge")]
)
CHECK_MAX_VALUE = _flagged(
    [("passenger_count", "passenger_count > 10"), ("trip_distance", "trip_distance > 100"),
     ("fare_amount", "fare_amount > 500"), ("mta_tax", "mta_tax > 60"), ("tolls_amount", "tolls_amount > 60"),
     ("improvement_surcharge", "improvement_surcharge > 60")]
)
CHECK_COLUMN_ORDER = _flagged([("pickup_datetime_utc", "pickup_datetime_utc > dropoff_datetime_utc")])
CHECK_MAX_TIMESTAMP = _flagged(
    [(c, f"{c} > TIMESTAMP '2025-08-31 23:59:59.999999'") for c in ("pickup_datetime_utc", "dropoff_datetime_utc")]
)
CHECK_MIN_TIMESTAMP = _flagged(
    [(c, f"{c} < TIMESTAMP '2015-01-01 00:00:00'") for c in ("pickup_datetime_utc", "dropoff_datetime_utc")]
)

CHECK_UNIQUE = """
SELECT LocationID, COUNT(*) AS row_count, COUNT(DISTINCT (Borough, Zone, service_zone)) = 1 AS identical
FROM taxi_zones GROUP BY LocationID HAVING COUNT(*) > 1"""

VENDOR_LABEL_CONFLICTS = f"""
SELECT vendor_id, list_sort(list(DISTINCT vendor_description)) AS labels,
  list_sort(list(DISTINCT service_type)) AS services
FROM ({UNIFIED_TRIPS}) GROUP BY vendor_id HAVING COUNT(DISTINCT vendor_description) > 1"""

_FILE_MONTH = """CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-([0-9]{2})\\.parquet$', 1) AS INTEGER)
    AS source_year,
  CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-([0-9]{2})\\.parquet$', 2) AS INTEGER) AS source_month"""

LATE_ARRIVAL_REPORT = f"""
WITH r AS (
  SELECT 'yellow' AS service, {_FILE_MONTH}, tpep_pickup_datetime AS p FROM yellow_trips
  UNION ALL
  SELECT 'green', {_FILE_MONTH}, lpep_pickup_datetime FROM green_trips)
SELECT service, source_year, source_month, COUNT(*) AS total_rows,
  COUNT(*) FILTER (WHERE year(p) * 12 + month(p) < source_year * 12 + source_month) AS earlier_rows,
  COUNT(*) FILTER (WHERE year(p) * 12 + month(p) > source_year * 12 + source_month) AS later_rows,
  COUNT(*) FILTER (WHERE p IS NULL) AS null_pickup_rows
FROM r GROUP BY 1, 2, 3"""

def _copies(table: str, service: str) -> str:
    return f"""
SELECT '{service}' AS service, {_FILE_MONTH}, a.n AS row_count, d.n AS distinct_rows
FROM (SELECT source_file, COUNT(*) AS n FROM {table} GROUP BY source_file) a
JOIN (SELECT source_file, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {table}) GROUP BY source_file) d
  USING (source_file)"""


DUPLICATE_TRIP_REPORT = f"""
WITH g AS ({_copies('yellow_trips', 'yellow')} UNION ALL {_copies('green_trips', 'green')})
SELECT service, source_year, source_month, CAST(SUM(row_count) AS BIGINT) AS row_count,
  CAST(SUM(distinct_rows) AS BIGINT) AS distinct_rows, CAST(SUM(row_count) - SUM(distinct_rows) AS BIGINT) AS extra_copies
FROM g GROUP BY 1, 2, 3"""


def _not_nan(col: str) -> str:
    return f"CAST({col} AS VARCHAR) <> 'nan'"


def _outcome(pickup: str, dropoff: str, required: list[str], non_negative: list[str], caps: list[tuple[str, int]],
             strict_start: bool) -> str:
    req = " OR ".join(f"{c} IS NULL" for c in required)
    nonneg = " AND ".join(
        f"{c} >= 0" + (f" AND {_not_nan(c)}" if c[0].islower() and c != "passenger_count" else "")
        for c in non_negative
    )
    capped = " AND ".join(f"{c} <= {cap}" for c, cap in caps)
    op = ">" if strict_start else ">="
    window = " AND ".join(
        f"{t} {op} TIMESTAMP '2015-01-01 00:00:00' AND {t} < TIMESTAMP '2025-09-01 00:00:00'" for t in (pickup, dropoff)
    )
    return f"""CASE WHEN {req} THEN 'required'
    WHEN NOT coalesce({nonneg}, false) THEN 'non_negative'
    WHEN NOT coalesce({capped}, false) THEN 'upper_bound'
    WHEN NOT coalesce({window}, false) THEN 'time_window'
    ELSE 'kept' END"""


_NON_NEGATIVE_RAW = ["VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "fare_amount",
                     "extra", "mta_tax", "tip_amount", "tolls_amount", "trip_distance", "total_amount",
                     "improvement_surcharge"]
_YELLOW_OUTCOME = _outcome(
    "tpep_pickup_datetime", "tpep_dropoff_datetime",
    ["tpep_pickup_datetime", "tpep_dropoff_datetime", "VendorID", "RatecodeID", "PULocationID", "DOLocationID",
     "fare_amount"],
    _NON_NEGATIVE_RAW,
    [("fare_amount", 150), ("trip_distance", 100), ("passenger_count", 7), ("mta_tax", 50), ("tolls_amount", 10),
     ("improvement_surcharge", 10)],
    False,
)
_GREEN_OUTCOME = _outcome(
    "lpep_pickup_datetime", "lpep_dropoff_datetime",
    ["lpep_pickup_datetime", "lpep_dropoff_datetime", "VendorID", "RatecodeID", "PULocationID", "DOLocationID",
     "fare_amount", "trip_type"],
    _NON_NEGATIVE_RAW + ["congestion_surcharge"],
    [("fare_amount", 500), ("trip_distance", 100), ("passenger_count", 10), ("mta_tax", 60), ("tolls_amount", 60),
     ("improvement_surcharge", 60)],
    True,
)

REJECTED_TRIP_COUNTS = f"""
WITH r AS (
  SELECT 'yellow' AS service, {_FILE_MONTH}, {_YELLOW_OUTCOME} AS outcome FROM yellow_trips
  UNION ALL
  SELECT 'green', {_FILE_MONTH}, {_GREEN_OUTCOME} FROM green_trips)
SELECT service, source_year, source_month, outcome, COUNT(*) AS row_count FROM r GROUP BY 1, 2, 3, 4"""


def _quality(silver: str, green: bool) -> str:
    not_null = ["vendor_id", "rate_code_id", "pu_location_id", "do_location_id", "fare_amount",
                "pickup_datetime_utc", "dropoff_datetime_utc"] + (["trip_type"] if green else [])
    non_negative = ["vendor_id", "passenger_count", "trip_distance", "rate_code_id", "pu_location_id",
                    "do_location_id", "fare_amount", "extra_charge", "mta_tax", "tip_amount", "tolls_amount",
                    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"] + (
        ["trip_type"] if green else [])
    caps = [("passenger_count", 10), ("trip_distance", 100), ("fare_amount", 500), ("mta_tax", 60),
            ("tolls_amount", 60), ("improvement_surcharge", 60), ("airport_fee", 150)]
    rows = [("not_null", c, "error", f"{c} IS NULL") for c in not_null]
    rows += [("non_negative", c, "error", f"{c} < 0") for c in non_negative]
    rows += [("max_value", c, "warn", f"{c} > {cap}") for c, cap in caps]
    rows += [("column_order", "pickup_datetime_utc", "error", "pickup_datetime_utc > dropoff_datetime_utc")]
    rows += [("max_timestamp", c, "error", f"{c} > TIMESTAMP '2025-08-31 23:59:59.999999'")
             for c in ("pickup_datetime_utc", "dropoff_datetime_utc")]
    rows += [("min_timestamp", c, "error", f"{c} < TIMESTAMP '2015-01-01 00:00:00'")
             for c in ("pickup_datetime_utc", "dropoff_datetime_utc")]
    parts = []
    for check, col, severity, cond in rows:
        if col == "airport_fee":
            failures = "CAST(NULL AS BIGINT)"
        else:
            failures = f"(SELECT COUNT(*) FROM s WHERE {cond})"
        parts.append(f"SELECT '{check}' AS \"check\", '{col}' AS column_name, '{severity}' AS severity, "
                     f"{failures} AS failures")
    body = "\n  UNION ALL ".join(parts)
    return f"""
WITH s AS ({silver}), q AS (
  {body})
SELECT "check", column_name, severity, failures,
  CASE WHEN failures IS NULL THEN 'missing_column' WHEN failures = 0 THEN 'pass'
       WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM q"""


QUALITY_REPORT_YELLOW = _quality(STG_YELLOW, False)
QUALITY_REPORT_GREEN = _quality(STG_GREEN, True)

# Expected months of both services with the path each month's file should have.
_MANIFEST = """
SELECT s.service, CAST(year(r.d) AS INTEGER) AS source_year, CAST(month(r.d) AS INTEGER) AS source_month,
  printf('landing/trip-data/%s_tripdata_%04d-%02d.parquet', s.service, year(r.d), month(r.d)) AS url
FROM (VALUES ('yellow'), ('green')) s(service),
  range(TIMESTAMP '2015-01-01', TIMESTAMP '2025-09-01', INTERVAL 1 MONTH) r(d)"""

_RECORDS = """
SELECT 'yellow' AS service, source_file FROM yellow_trips
UNION ALL SELECT 'green', source_file FROM green_trips"""

SKIP_FAILED_MONTHS = f"""
WITH m AS ({_MANIFEST}), l AS (SELECT DISTINCT file_path FROM landing_files),
c AS (SELECT source_file, COUNT(*) AS n FROM ({_RECORDS}) GROUP BY source_file)
SELECT m.service, m.source_year, m.source_month,
  CASE WHEN l.file_path IS NULL THEN 'missing' WHEN coalesce(c.n, 0) = 0 THEN 'empty' ELSE 'loaded' END AS status,
  CASE WHEN l.file_path IS NOT NULL THEN coalesce(c.n, 0) ELSE 0 END AS row_count
FROM m LEFT JOIN l ON l.file_path = m.url LEFT JOIN c ON c.source_file = m.url"""

# Bronze rows of one load of the default range: records of listed files of expected months.
_LOADED = f"""
SELECT r.service, m.source_year, m.source_month, r.source_file
FROM ({_RECORDS}) r JOIN ({_MANIFEST}) m ON r.source_file = m.url
WHERE r.source_file IN (SELECT file_path FROM landing_files)"""

COVERAGE_MATRIX = f"""
WITH p AS (SELECT DISTINCT service, source_year, source_month FROM ({_LOADED})),
g AS (
  SELECT m.service, printf('%04d-%02d', m.source_year, m.source_month) AS label, p.service IS NOT NULL AS here
  FROM ({_MANIFEST}) m LEFT JOIN p USING (service, source_year, source_month))
SELECT service, min(label) FILTER (WHERE here) AS first_month, max(label) FILTER (WHERE here) AS last_month,
  COUNT(*) FILTER (WHERE here) AS months_present, COUNT(*) AS months_expected,
  coalesce(list_sort(list(label) FILTER (WHERE NOT here)), []) AS missing
FROM g GROUP BY service"""

LOAD_AUDIT = f"""
SELECT 'run-0001' AS run_id, service, source_year, source_month, COUNT(*) AS row_count,
  COUNT(DISTINCT source_file) AS file_count
FROM ({_LOADED}) GROUP BY 2, 3, 4"""

RESUME_INTERRUPTED_LOAD = """
SELECT VendorID, tpep_pickup_datetime, PULocationID,
  CASE WHEN CAST(total_amount AS VARCHAR) = 'nan' THEN NULL ELSE total_amount END AS total_amount,
  CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-([0-9]{2})\\.parquet$', 1) AS INTEGER) AS source_year,
  CAST(regexp_extract(source_file, '_tripdata_([0-9]{4})-([0-9]{2})\\.parquet$', 2) AS INTEGER) AS source_month,
  source_file AS source_uri, 'run-0002' AS run_id
FROM yellow_trips
WHERE regexp_matches(source_file, '(^|/)yellow_tripdata_(201[5-9]|202[0-4])-(0[1-9]|1[0-2])\\.parquet$|(^|/)yellow_tripdata_2025-0[1-8]\\.parquet$')
  AND source_file IN (SELECT file_path FROM landing_files)"""

_MODEL_COUNTS = [
    ("stg_zones", STG_ZONES), ("stg_yellow", STG_YELLOW), ("stg_green", STG_GREEN),
    ("unified_trips", UNIFIED_TRIPS), ("dim_date", DIM_DATE), ("dim_time", DIM_TIME), ("dim_zones", DIM_ZONES),
    ("dim_vendor", DIM_VENDOR), ("dim_rate_code", DIM_RATE_CODE), ("dim_payment_type", DIM_PAYMENT_TYPE),
    ("dim_trip_type", DIM_TRIP_TYPE), ("dim_service_type", DIM_SERVICE_TYPE), ("fct_trips", FCT_TRIPS),
]
BUILD_WAREHOUSE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS model, (SELECT COUNT(*) FROM ({sql})) AS row_count" for name, sql in _MODEL_COUNTS
)
CHECK_NOT_EMPTY = f"""
WITH c AS ({BUILD_WAREHOUSE}
  UNION ALL SELECT 'month_manifest', (SELECT COUNT(*) FROM ({_MANIFEST})))
SELECT model, row_count, CASE WHEN row_count > 0 THEN 'pass' ELSE 'fail' END AS status FROM c"""


def _dec(col: str) -> str:
    return f"CASE WHEN CAST({col} AS VARCHAR) = 'nan' THEN NULL ELSE CAST({col} AS DECIMAL(18,4)) END"


def _mismatch(table: str, service: str, charges: list[str]) -> str:
    total = " + ".join(f"coalesce({_dec(c)}, 0)" for c in charges)
    return f"SELECT '{service}' AS service, {_FILE_MONTH}, {_dec('total_amount')} AS t, {total} AS c FROM {table}"


TOTAL_MISMATCH_REPORT = f"""
WITH r AS (
  {_mismatch('yellow_trips', 'yellow', ['fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                                        'improvement_surcharge', 'congestion_surcharge', 'airport_fee'])}
  UNION ALL
  {_mismatch('green_trips', 'green', ['fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                                      'improvement_surcharge', 'congestion_surcharge', 'ehail_fee'])})
SELECT service, source_year, source_month, COUNT(*) AS total_rows, COUNT(t) AS checked_rows,
  COUNT(*) FILTER (WHERE abs(t - c) > 0.01) AS mismatched_rows, max(abs(t - c)) AS max_gap
FROM r GROUP BY 1, 2, 3"""


def statements() -> dict[str, str]:
    """DuckDB SQL per job name, for the jobs whose result SQL can state."""
    return {
        "stg_zones": STG_ZONES,
        "stg_yellow": STG_YELLOW,
        "stg_green": STG_GREEN,
        "unified_trips": UNIFIED_TRIPS,
        "filter_required": FILTER_REQUIRED,
        "filter_non_negative": FILTER_NON_NEGATIVE,
        "filter_upper_bounds": FILTER_UPPER_BOUNDS,
        "filter_time_window": FILTER_TIME_WINDOW,
        "decode_vendor": DECODE_VENDOR,
        "decode_rate_code": DECODE_RATE_CODE,
        "decode_payment_type": DECODE_PAYMENT_TYPE,
        "decode_trip_type": DECODE_TRIP_TYPE,
        "decode_store_forward": DECODE_STORE_FORWARD,
        "enrich_zones": ENRICH_ZONES,
        "derive_trip_times": DERIVE_TRIP_TIMES,
        "dim_date": DIM_DATE,
        "dim_time": DIM_TIME,
        "dim_zones": DIM_ZONES,
        "dim_vendor": DIM_VENDOR,
        "dim_rate_code": DIM_RATE_CODE,
        "dim_payment_type": DIM_PAYMENT_TYPE,
        "dim_trip_type": DIM_TRIP_TYPE,
        "dim_service_type": DIM_SERVICE_TYPE,
        "fct_trips": FCT_TRIPS,
        "cluster_fact": FCT_TRIPS,
        "refresh_fact_months": FCT_TRIPS,
        "lookup_date_keys": LOOKUP_DATE_KEYS,
        "lookup_time_keys": LOOKUP_TIME_KEYS,
        "lookup_zone_keys": LOOKUP_ZONE_KEYS,
        "lookup_code_keys": LOOKUP_CODE_KEYS,
        "star_join": STAR_JOIN,
        "filter_positive_measures": FILTER_POSITIVE_MEASURES,
        "revenue_by_borough_month": REVENUE_BY_BOROUGH_MONTH,
        "speed_by_borough_hour": SPEED_BY_BOROUGH_HOUR,
        "duration_percentiles_by_zone": DURATION_PERCENTILES_BY_ZONE,
        "demand_by_weekday_hour": DEMAND_BY_WEEKDAY_HOUR,
        "stream_demand_by_weekday_hour": DEMAND_BY_WEEKDAY_HOUR,
        "peak_hours": PEAK_HOURS,
        "top_routes_by_month": TOP_ROUTES_BY_MONTH,
        "top_zones_by_month": TOP_ZONES_BY_MONTH,
        "date_zone_slice": DATE_ZONE_SLICE,
        "check_not_null": CHECK_NOT_NULL,
        "check_non_negative": CHECK_NON_NEGATIVE,
        "check_max_value": CHECK_MAX_VALUE,
        "check_column_order": CHECK_COLUMN_ORDER,
        "check_max_timestamp": CHECK_MAX_TIMESTAMP,
        "check_min_timestamp": CHECK_MIN_TIMESTAMP,
        "check_unique": CHECK_UNIQUE,
        "vendor_label_conflicts": VENDOR_LABEL_CONFLICTS,
        "late_arrival_report": LATE_ARRIVAL_REPORT,
        "duplicate_trip_report": DUPLICATE_TRIP_REPORT,
        "rejected_trip_counts": REJECTED_TRIP_COUNTS,
        "quality_report_yellow": QUALITY_REPORT_YELLOW,
        "quality_report_green": QUALITY_REPORT_GREEN,
        "skip_failed_months": SKIP_FAILED_MONTHS,
        "coverage_matrix": COVERAGE_MATRIX,
        "load_audit": LOAD_AUDIT,
        "resume_interrupted_load": RESUME_INTERRUPTED_LOAD,
        "build_warehouse": BUILD_WAREHOUSE,
        "check_not_empty": CHECK_NOT_EMPTY,
        "total_mismatch_report": TOTAL_MISMATCH_REPORT,
    }
