"""Reading input tables and conforming them to declared schemas."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(table_path(root, name))


def conform_columns(df: DataFrame, schema: T.StructType, nan_to_null: bool = False) -> list[Column]:
    """Columns of ``df`` cast to ``schema``; absent columns become typed NULLs.

    Names match regardless of letter case, which monthly files don't keep.

    With ``nan_to_null`` a floating NaN becomes NULL, so later ``>= 0`` rules
    cannot mistake it for a large number.
    """
    found = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        own = found.get(f.name.lower())
        if own:
            c = F.col(own.name)
            if own.dataType != f.dataType:
                c = c.try_cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if nan_to_null and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return cols


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's stored tables, under the session's shared
    checkpoint folder (``spark.checkpoint.dir``).

    When the setting is missing and Spark runs in local mode, a private
    temporary folder is used and recorded as the checkpoint folder. On a
    cluster the setting is required, because executors must share the folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="tripstar-")
        spark.sparkContext.setCheckpointDir(base)
    # A relative folder is one of this machine in local mode only; elsewhere Hadoop's default file system has it.
    if spark.sparkContext.master.startswith("local") and not re.match(r"^[A-Za-z][\w+.-]*:", base) and not base.startswith("/"):
        base = os.path.abspath(base)
    return f"{base.rstrip('/')}/tripstar/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Store a (small, derived) table once under the shared work folder and read it back.

    Later uses read the stored rows instead of recomputing the plan, and size
    checks on the stored copy cost a read of the copy, not of its source.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out so that each task of a partitioned write has a bounded share of few partitions.

    Such a write sorts what a task holds. Straight from a scan that would be a whole input
    split, which grows with the table, and each task would add a file to every partition. Here
    small partitions share a task, and large ones are split over several.
    """
    return df.hint("rebalance", *(F.col(k) for k in keys))
