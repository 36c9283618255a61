"""Connected components of a graph of links, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that can be reached) for every node of the links (a, b).

    Every round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains shrink quickly. Labels are stored after
    each round; neither links nor labels reach the driver.
    """
    ends = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(ends.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    changed = not labels.isEmpty()
    while changed:
        near = ends.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        stepped = lower.join(jump, "via").select("node", "old", F.least("via", "far").alias("component"))
        stored = materialize(stepped, "labels")
        changed = not stored.where("component < old").isEmpty()
        labels = stored.drop("old")
    return labels
