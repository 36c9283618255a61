"""Runs of equal windows across all documents.

A window is a fixed number of consecutive units (words or bytes) of one text. Of
the k-mers in a window, the one with the least hash is its anchor; equal windows
have equal anchors at equal places. Consecutive windows with the same anchor form
a path, so a text becomes few paths, and only paths whose anchor occurs elsewhere
need a closer look. Where all paths through an anchor are equal, nothing branches
and whole paths are known to be repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tripstar.llm import text as T
from tripstar.sources.tables import materialize

_PLACE = np.uint64((1 << 21) - 1)
_BLOCK = 1 << 20


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Texts compressed for the way between executors; null is empty."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return pa.array([squeeze((t or "").encode()) for t in texts.to_pylist()], pa.binary())


def unpacked(column: pa.Array) -> list[bytes]:
    expand = zstandard.ZstdDecompressor().decompress
    return [expand(v) for v in column.to_pylist()]


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive keys."""
    n = len(keys) - width + 1
    rows = np.concatenate((keys, np.full(-len(keys) % width, np.uint64(2**64 - 1)))).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def paths(values: np.ndarray, first: np.ndarray, window: int, k: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor hash, path hash) of every path; starts count from the text's first unit."""
    found = []
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for base in range(0, max(len(values) - window + 1, 0), _BLOCK):
        part = values[base : base + _BLOCK + window - 1]
        n = len(part) - k + 1
        mers = T.runs(part, np.arange(n), np.arange(k, k + n))
        places = _least((mers & ~_PLACE) | np.arange(n, dtype=np.uint64), window - k + 1) & _PLACE
        of = texts[base : base + len(places)]
        inside = np.arange(base, base + len(places)) + window <= first[of + 1]
        new = np.ones(len(places), bool)
        new[1:] = (places[1:] != places[:-1]) | (of[1:] != of[:-1]) | ~inside[:-1]
        starts = np.flatnonzero(new & inside)
        stop = np.concatenate((np.flatnonzero(new | ~inside), [len(places)]))
        ends = stop[np.searchsorted(stop, starts, "right")]
        if len(starts):
            found.append((of[starts], base + starts - first[of[starts]], ends - starts, mers[places[starts].astype(int)], T.runs(part, starts, ends + window - 1)))
    if not found:
        return tuple(np.empty(0, t) for t in (int, int, int, np.uint64, np.uint64))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def repeated_paths(docs: DataFrame, units: Units, window: int, k: int) -> DataFrame:
    """Stored rows (anchor, path, doc_id, start, windows) of the paths whose anchor occurs more than once.

    ``units`` turns the bytes and offsets of texts into unit hashes and the first
    unit of each text.
    """

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("doc_id").to_numpy()
            for row, data, offsets in T.slices(b.column("text")):
                of, start, windows, anchor, path = paths(*units(data, offsets), window, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.astype(np.int64)), pa.array(path.astype(np.int64)), pa.array(ids[row + of]), pa.array(start, pa.int32()), pa.array(windows, pa.int32())],
                    ["anchor", "path", "doc_id", "start", "windows"],
                )

    rows = docs.select("doc_id", "text").mapInArrow(trace, "anchor long, path long, doc_id long, start int, windows int")
    rows = materialize(rows, "paths")
    again = rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    return materialize(rows.join(again, "anchor", "left_semi"), "repeated")


def branching(found: DataFrame) -> DataFrame:
    """The anchors through which different paths lead."""
    return found.groupBy("anchor").agg(F.min("path").alias("a"), F.max("path").alias("b")).where("a != b").select("anchor")


def with_texts(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Each document's compressed text with its spans (start, windows, ...), joined on ``doc_id``.

    A text's spans are at most as many as its windows.
    """
    cols = [c for c in spans.columns if c != "doc_id"]
    listed = spans.groupBy(F.col("doc_id").alias("_id")).agg(*(F.collect_list(c).alias(c) for c in cols))
    return docs.select("doc_id", packed("text").alias("packed")).join(listed, F.col("doc_id") == F.col("_id"), how).drop("_id")


def covered(n: int, starts: list[int] | None, windows: list[int] | None, window: int) -> np.ndarray:
    """Which of ``n`` units lie in one of the windows."""
    change = np.zeros(n + 1, int)
    if starts:
        at = np.array(starts)
        np.add.at(change, at, 1)
        np.add.at(change, at + np.array(windows) + window - 1, -1)
    return np.cumsum(change[:n]) > 0
