"""Weekday-and-hour demand kept up to date as fact rows arrive.

The counts are a streaming aggregation over a stream-static join with the day
and hour dimensions. There is no watermark: a row arriving late for a pickup
long past still counts, and the state is only 7 x 24 groups, so it never
needs trimming. The running counts live in the checkpoint's state store; each
batch rewrites the whole (tiny) result table, so replaying a batch after a
restart writes the same table again instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def demand_counts(fact_stream: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    dates = F.broadcast(dim_date.select(F.col("date_sk").alias("_dsk"), "day_of_week_iso", "day_of_week_name"))
    hours = F.broadcast(dim_time.select(F.col("time_sk").alias("_tsk"), "hour_of_day"))
    return (
        fact_stream.select("pickup_date_sk", "pickup_time_sk")
        .join(dates, F.col("pickup_date_sk") == F.col("_dsk"), "inner")
        .join(hours, F.col("pickup_time_sk") == F.col("_tsk"), "inner")
        .groupBy("day_of_week_iso", "day_of_week_name", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )


def start_demand_counts(fact_stream: DataFrame, dim_date: DataFrame, dim_time: DataFrame, output_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the demand table at ``output_path``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A shuffle of the few result rows; coalesce() would put the whole aggregation into one task.
        batch.repartition(1).write.mode("overwrite").parquet(output_path)

    writer = (
        demand_counts(fact_stream, dim_date, dim_time)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_demand(spark, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select(
        "day_of_week_iso", "day_of_week_name", "hour_of_day", F.col("total_trips").cast("bigint")
    ).orderBy("day_of_week_iso", "hour_of_day")
