"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight
(Efraimidis-Spirakis), so that good documents tend to come first. A source whose
target holds whole passes over it gives those first; the rest of its target is
filled in key order by a running sum of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType
from pyspark.sql.window import Window

from tripstar.llm import text as T
from tripstar.sources.tables import materialize

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3


@F.arrow_udf(StructType().add("size", LongType()).add("weight", DoubleType()))
def measure(texts: pa.Array) -> pa.Array:
    """Number of words, and the share of letters among the bytes that are not white space (0.01 to 1)."""
    size, weight = [], []
    for _, data, offsets in T.slices(texts):
        first = T.word_bounds(data, offsets)[2]
        lower = data | 32
        letters = np.concatenate(([0], np.cumsum(((lower >= 97) & (lower <= 122)) | (data >= 128))))
        solid = np.concatenate(([0], np.cumsum(data > 32)))
        size.append(np.diff(first))
        weight.append(np.maximum(np.diff(letters[offsets]) / np.maximum(np.diff(solid[offsets]), 1), 0.01))
    size, weight = (np.concatenate(x or [np.empty(0)]) for x in (size, weight))
    return pa.StructArray.from_arrays([pa.array(size, pa.int64()), pa.array(weight, pa.float64())], ["size", "weight"])


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """``target`` words for rows of (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes. A target stops at ``most`` times its source's size; the
    excess goes to the others by weight. With sources sorted by the level at
    which they fill up, the final level is the highest of those that result when
    the first 0, 1, 2, ... sources are full.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    cap = F.lit(most) * F.col("source_size")
    rest = Window.orderBy(F.col("cap") / F.col("w"), F.asc_nulls_last("source")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = Window.orderBy(F.col("cap") / F.col("w"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(full), F.lit(0))) / F.sum("w").over(rest)
    return (
        sources.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("cap", cap)
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("w")))
        .drop("w", "cap", "level")
    )


def mix(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    ``taken`` is the number of words that the mix takes from the document,
    repeats counted; only the last document of a source is taken in part. Null
    text has size 0 and is never taken; null is a source of its own. Keys come
    from ``doc_id``, so reruns agree. Other columns are ignored.

    A source may hold any share of the rows: documents are put in order by ranges of
    (source, key), whose sums are added up first, so each task ranks one range.
    """
    measured = docs.select("doc_id", "source", measure("text").alias("m")).select("doc_id", "source", "m.size", "m.weight")
    sized = materialize(measured, "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # A uniform draw in (0, 1) from the identifier; the key -ln(u)/w is shown as 1 - exp(-key), in the same order.
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) + 0.5) / float(1 << 53)
    keyed = sized.where("size > 0").select("doc_id", "source", "size", (1 - F.pow(draw, 1 / F.col("weight"))).alias("key"))
    ranges = keyed.repartitionByRange("source", "key", "doc_id").withColumn("range", F.spark_partition_id())
    ranges = materialize(ranges, "ranges")
    before = lambda *by: Window.partitionBy("source", *by[:-1]).orderBy(*by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("source", "range").agg(F.sum("size").alias("n"))
    sums = sums.select(F.col("source").alias("_s"), F.col("range").alias("_r"), F.coalesce(F.sum("n").over(before(["range"])), F.lit(0)).alias("_before"))
    placed = ranges.join(sums, F.col("source").eqNullSafe(F.col("_s")) & (F.col("range") == F.col("_r")))
    start = F.col("_before") + F.coalesce(F.sum("size").over(before("range", ["key", "doc_id"])), F.lit(0))
    started = placed.select("doc_id", "source", "size", start.alias("start"))
    everyone = started.unionByName(sized.where("size = 0").select("doc_id", "source", "size", F.lit(0).cast("long").alias("start")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - passes * F.col("source_size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    taken = (passes * F.col("size") + part).cast("long")
    return (
        everyone.withColumnRenamed("source", "_source")
        .join(source_targets(totals), F.col("_source").eqNullSafe(F.col("source")))
        .select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it whole (parts of a half and more count)."""
    times = mix(docs).where("taken > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    return docs.join(times, "doc_id").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select(*docs.columns)
