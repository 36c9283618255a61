"""Declared schemas of the raw, Silver and Gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)
TOTAL = T.DecimalType(18, 2)

# Raw yellow records, in the column order the monthly files carry.
YELLOW_RAW = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

# Raw green records, in the column order the monthly files carry.
GREEN_RAW = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("trip_type", T.LongType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

RAW_SCHEMAS = {"yellow": YELLOW_RAW, "green": GREEN_RAW}

# Lineage columns stamped on every Bronze row.
LINEAGE = T.StructType(
    [
        T.StructField("source_year", T.IntegerType()),
        T.StructField("source_month", T.IntegerType()),
        T.StructField("source_uri", T.StringType()),
        T.StructField("source_bytes", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

LISTING = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# The 28 Silver columns shared by both services, in order.
SILVER = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("vendor_description", T.StringType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("rate_code_description", T.StringType()),
        T.StructField("payment_type_id", T.IntegerType()),
        T.StructField("payment_type_description", T.StringType()),
        T.StructField("pickup_datetime_utc", T.TimestampNTZType()),
        T.StructField("dropoff_datetime_utc", T.TimestampNTZType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("trip_type", T.IntegerType()),
        T.StructField("trip_type_description", T.StringType()),
        T.StructField("stored_and_forwarded", T.BooleanType()),
        T.StructField("trip_distance", MONEY),
        T.StructField("fare_amount", MONEY),
        T.StructField("extra_charge", MONEY),
        T.StructField("mta_tax", MONEY),
        T.StructField("tip_amount", MONEY),
        T.StructField("tolls_amount", MONEY),
        T.StructField("improvement_surcharge", MONEY),
        T.StructField("total_amount", TOTAL),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("congestion_surcharge", MONEY),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("pickup_zone", T.StringType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("dropoff_zone", T.StringType()),
    ]
)

# The trip fact: eleven keys, then the measures.
FACT = T.StructType(
    [
        T.StructField("pickup_date_sk", T.IntegerType()),
        T.StructField("dropoff_date_sk", T.IntegerType()),
        T.StructField("pickup_time_sk", T.IntegerType()),
        T.StructField("dropoff_time_sk", T.IntegerType()),
        T.StructField("pu_zone_sk", T.IntegerType()),
        T.StructField("do_zone_sk", T.IntegerType()),
        T.StructField("vendor_sk", T.IntegerType()),
        T.StructField("rate_code_sk", T.IntegerType()),
        T.StructField("payment_type_sk", T.IntegerType()),
        T.StructField("trip_type_sk", T.IntegerType()),
        T.StructField("service_type_sk", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", MONEY),
        T.StructField("fare_amount", MONEY),
        T.StructField("extra_charge", MONEY),
        T.StructField("mta_tax", MONEY),
        T.StructField("tip_amount", MONEY),
        T.StructField("tolls_amount", MONEY),
        T.StructField("improvement_surcharge", MONEY),
        T.StructField("congestion_surcharge", MONEY),
        T.StructField("total_amount", TOTAL),
        T.StructField("trip_duration_seconds", T.LongType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER.fields]
FACT_COLUMNS = [f.name for f in FACT.fields]
