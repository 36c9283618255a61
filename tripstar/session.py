"""Spark settings for running the warehouse on large trip tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per input split.
PARTITION_BYTES = 256 * 1024 * 1024


def recommended_conf(cores: int | None = None) -> dict[str, str]:
    """Settings sized for the data: adaptive execution coalesces small shuffle
    partitions and splits skewed join partitions, input splits are 256 MB, and
    shuffles start from four partitions per core: the questions shuffle a few rows
    per task, whatever the input's volume."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if cores is not None:
        conf["spark.sql.shuffle.partitions"] = str(max(4 * cores, 1))
    return conf


def builder(app: str = "tripstar", master: str | None = None, cores: int | None = None) -> SparkSession.Builder:
    """A session builder carrying ``recommended_conf``."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for key, value in recommended_conf(cores).items():
        b = b.config(key, value)
    return b
