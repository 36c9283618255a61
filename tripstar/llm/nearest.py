"""Exact search for the vectors with the highest inner products, by a join on Voronoi cells.

A few vectors serve as pivots, and every vector belongs to the cell of its nearest pivot. A cell's
summary has its radius and the least distances to the pivot. With them, a query knows for each cell
the highest score that a member can have, and over all cells a score that its last result has at
least. It is sent to those cells only that can beat this score, and each cell is searched in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm import vectors as V
from tripstar.sources.tables import materialize

PIVOTS = 32
#: Components of vectors that a task holds at once (in 64 bits each).
_HELD = 1 << 24
#: Scores worked out at once.
_SCORES = 1 << 22
#: Share of the bounds' size added for rounding.
_SLACK = 1e-9
_FOUND = "query_id long, vec_id long, score long"


def _nearest_pivot(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squared = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1)
    cell = squared.argmin(1)
    return cell, np.sqrt(((x - pivots[cell]) ** 2).sum(1))


def _best(queries: np.ndarray, ids: np.ndarray, x: np.ndarray, members: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best members for each query, ties to the one that comes first; a query's own row is left out."""
    exact = int(np.abs(queries).max(initial=0)) * int(np.abs(x).max(initial=0)) * x.shape[1] < 2**53
    kind = np.float64 if exact else np.int64  # floating-point products are faster, and exact up to here
    x, lowest = x.astype(kind, copy=False).T, -np.inf if exact else np.iinfo(np.int64).min
    step = max(1, _SCORES // max(len(members), 1))
    for row in range(0, len(ids), step):
        own = ids[row : row + step]
        scores = queries[row : row + step].astype(kind, copy=False) @ x
        at = np.searchsorted(members, own)
        while (here := (at < len(members)) & (members[np.minimum(at, len(members) - 1)] == own)).any():
            scores[np.flatnonzero(here), at[here]] = lowest
            at += here
        for _ in range(min(k, len(members))):
            top = scores.argmax(1)
            value = scores[np.arange(len(own)), top]
            scores[np.arange(len(own)), top] = lowest
            real = value != lowest
            yield pa.RecordBatch.from_arrays([pa.array(own[real]), pa.array(members[top[real]]), pa.array(value[real].astype(np.int64))], ["query_id", "vec_id", "score"])


def search(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` rows with the highest inner products.

    Rows for which ``is_query`` holds are searched for among all rows but those of their own
    ``vec_id``. Components count as ``floor(256 * x)``, so that scores are whole numbers; they must fit
    64 bits. Ties go to the smaller ``vec_id``. A query with fewer than ``k`` candidates gets them all.

    Vectors that are null or hold null or non-finite components take no part, nor do rows without a
    ``vec_id``. Shorter vectors count as if zeros followed. Each copy of a repeated row can be a result,
    and a repeated query asks once. Other
    columns are ignored. The result is exact whatever the data; where vectors lie without any
    clusters, a query is sent to every cell.

    A cell may hold any share of all rows: it is cut by a hash into blocks that fit into memory, and
    queries, which are fewer, are what is sent around. Scores are worked out as one matrix product
    for many queries at once.
    """
    vectors = V.usable(vectors).where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    width = V.width(vectors)
    # Vectors in an order that has nothing to do with their values; as many as a parameter says.
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "embedding").limit(pivots).collect()
    if not chosen:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = V.whole(pa.array([r.embedding for r in chosen], pa.list_(pa.float64())), width).astype(np.float64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cell, distance = _nearest_pivot(V.whole(b["embedding"], width).astype(np.float64), centres)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cell), pa.array(distance)], [*b.schema.names, "cell", "distance"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = materialize(vectors.mapInArrow(assign, f"vec_id long, embedding {kind}, is_query boolean, cell long, distance double"), "cells")
    by_distance = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    near = placed.select("cell", "distance", "vec_id").withColumn("at", by_distance).where(F.col("at") <= k + 1)
    near = near.groupBy("cell").agg(F.collect_list(F.struct("distance", "vec_id")).alias("near"))
    summary = placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("distance").alias("radius")).join(near, "cell").collect()  # one row for each pivot
    cells = np.array([s.cell for s in summary])
    radius = np.array([s.radius for s in summary])
    close = [(centres[s.cell], *n) for s in summary for n in s.near]
    close_to, close_by, close_ids = (np.array(c) for c in zip(*close))
    blocks = {s.cell: -(-s.rows * max(width, 1) // _HELD) for s in summary}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every block of every cell that may hold one of its results."""
        for b in batches:
            x = V.whole(b["embedding"], width).astype(np.float64)
            norm = np.sqrt((x**2).sum(1))[:, None]
            slack = _SLACK * norm * (np.sqrt((centres**2).sum(1)).max() + radius.max() + 1)
            sure = np.where(b["vec_id"].to_numpy()[:, None] == close_ids, -np.inf, x @ close_to.T - norm * close_by)
            least = np.sort(sure, axis=1)[:, -k][:, None] if sure.shape[1] >= k else -np.inf
            row, at = np.nonzero(x @ centres[cells].T + norm * radius + slack >= least - slack)
            for block in range(max(blocks.values())):
                has = np.array([blocks[c] > block for c in cells])[at]
                rows = pa.array(row[has])
                yield pa.RecordBatch.from_arrays(
                    [b["vec_id"].take(rows), b["embedding"].take(rows), pa.array(cells[at[has]]), pa.array(np.full(has.sum(), block))], ["vec_id", "embedding", "cell", "block"]
                )

    columns = f"vec_id long, embedding {kind}, cell long, block long"
    sent = placed.where("is_query").select("vec_id", "embedding").distinct().mapInArrow(send, columns).withColumn("asks", F.lit(True))
    count = F.element_at(F.create_map(*[F.lit(x).cast("long") for item in blocks.items() for x in item]), F.col("cell"))
    held = placed.select("vec_id", "embedding", "cell", F.pmod(F.xxhash64("vec_id", "embedding"), count).alias("block"), F.lit(False).alias("asks"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks come one after another, each with its members first and the queries after them."""
        block, members, x = None, [], []
        for b in batches:
            key = b["cell"].to_numpy() * (1 << 32) + b["block"].to_numpy()
            asks = b["asks"].to_numpy(zero_copy_only=False)
            turns = np.flatnonzero((np.diff(key, prepend=-1) != 0) | (np.diff(asks, prepend=asks[:1]) != 0))
            for start, end in zip(np.union1d(turns, [0])[: len(b)], [*turns[turns > 0], len(b)]):
                if key[start] != block:
                    block, members, x = key[start], [], []
                part = b.slice(start, end - start)
                ids, values = part["vec_id"].to_numpy(), V.whole(part["embedding"], width)
                if not asks[start]:
                    members.append(ids)
                    x.append(values)
                elif members:
                    members, x = [np.concatenate(members)], [np.concatenate(x)]
                    yield from _best(values, ids, x[0], members[0], k)

    together = held.unionByName(sent).repartition("cell", "block").sortWithinPartitions("cell", "block", "asks", "vec_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = together.mapInArrow(solve, _FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
