"""A quality classifier: gradient-boosted trees over histograms of document statistics.

Trees are complete and stored as flat arrays, so a batch of documents walks
through all of them in a few numpy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm import text as T

#: At most so many labelled documents are read for training.
SAMPLE_ROWS = 20_000
KEEP_FROM = 0.3
STATISTICS = 15

_KIND = np.full(256, 7, np.uint8)  # other symbols
for _k, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\r\v\f", b".,;:'\"()-?", b"!#$%&*|")):
    _KIND[list(_chars)] = _k
_KIND[128:] = 8


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: its length, shares of kinds of bytes, and how words are sized and repeated."""
    rows = [np.empty((0, STATISTICS))]
    for _, data, offsets in T.slices(texts):
        n = np.diff(offsets)
        doc = np.repeat(np.arange(len(n)), n)
        kinds = np.bincount(doc * 9 + _KIND[data], minlength=9 * len(n)).reshape(-1, 9)
        hashes, first = T.words(T.lower_ascii(data), offsets)
        count = np.diff(first)
        of = np.repeat(np.arange(len(n)), count).astype(np.uint64)
        seen = np.sort((of << np.uint64(40)) | (hashes >> np.uint64(24)))
        fresh = np.bincount((seen[np.diff(seen, prepend=np.uint64(2**64 - 1)) != 0] >> np.uint64(40)).astype(int), minlength=len(n))
        echo = np.bincount(of[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])].astype(int), minlength=len(n))
        solid = n - kinds[:, 3] - kinds[:, 4]
        some, many = np.maximum(n, 1), np.maximum(count, 1)
        rows.append(np.column_stack([np.log1p(count), solid / many, fresh / many, fresh / np.sqrt(many), echo / many, kinds / some[:, None], kinds[:, 4] / many]))
    return np.concatenate(rows)


@dataclass
class Trees:
    """Complete trees of one depth: the feature and threshold of each inner node, the value of each leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), int)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Boosted trees on the logistic loss; splits are sought among the bins of each feature.

    With no rows, or labels of one kind only, the score is near that kind's share.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature, threshold, leaf = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(y) == 0 or y.min() == y.max():
        return Trees(feature, threshold, leaf, start)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)])
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(depth):
            width, base = 2**level, 2**level - 1
            best = np.full(width, 1e-9)
            for f, edge in enumerate(edges):
                cell = (node - base) * bins + binned[:, f]
                g, h = (np.cumsum(np.bincount(cell, v, width * bins).reshape(width, bins), 1) for v in (slope, bend))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                gain[:, len(edge) :] = 0
                at = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(width), at] > best):
                    best[k], feature[t, base + k], threshold[t, base + k] = gain[k, at[k]], f, edge[at[k]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        node -= inner
        leaf[t] = rate * np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + ridge)
        total += leaf[t, node]
    return Trees(feature, threshold, leaf, start)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fifth of all, by the checksum of its number."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> Trees:
    """A classifier of ``labels.quality``, learnt from at most ``most`` labelled documents that are not held out."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def measured(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("quality"), pa.array(list(statistics(b.column("text"))), pa.list_(pa.float64()))], ["quality", "x"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
    found = rows.mapInArrow(measured, "quality int, x array<double>").toArrow()
    x = np.array(found["x"].to_pylist()).reshape(-1, STATISTICS)
    y = found["quality"].to_numpy().astype(float)
    order = np.lexsort((*x.T, y))  # the same trees whatever order the rows came in
    return train(x[order], y[order])


def score(docs: DataFrame, model: Trees) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from a score of 0.3).

    Null text is scored as empty. Nothing but the text enters the score.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)), pa.float64())

    out = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), scored("text").alias("score"))
    return out.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(docs: DataFrame, model: Trees) -> DataFrame:
    """The rows of ``docs`` whose text the classifier accepts."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)), pa.float64())

    return docs.where(scored("text") >= KEEP_FROM)
