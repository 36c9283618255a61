"""Compressing vectors to one byte for each part (product quantisation).

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in its position's codebook. The nearest entry is found by slicing and intersecting:
in every dimension the entries are sorted by their coordinate, with a mask of those that come
before each place. A radius cuts out a range of coordinates, whose mask is the difference of
two such masks, and the masks of all dimensions ANDed leave the few entries to measure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm import vectors as V

PARTS = 16
#: Entries of a codebook; a mask of them fills 64 bits.
ENTRIES = 64
ROUNDS = 2
#: Parts measured at once.
_ROWS = 1 << 14


class Slices:
    """A codebook's entries, sorted in each dimension with the masks of the entries before each place."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.before = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
        gaps = np.where(gaps > 0, gaps, gaps.max(initial=1))
        #: Half the entries have another one nearer than this.
        self.radius = int(np.sqrt(np.median(gaps.min(axis=1)))) + 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries whose every coordinate is at most ``radius`` away."""
        found = np.full(len(parts), ~np.uint64(0))
        for j in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, j], parts[:, j] - radius, "left")
            high = np.searchsorted(self.sorted[:, j], parts[:, j] + radius, "right")
            found &= self.before[high, j] ^ self.before[low, j]
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; ties go to the entry that comes first.

        An entry found inside the radius is the nearest one, as all that are as near were measured. If
        the best lies beyond, its distance is the next radius; where there was none, the radius doubles.
        """
        best = np.zeros(len(parts), np.int64)
        distance = np.full(len(parts), -1, np.int64)
        open_rows = np.arange(len(parts))
        radius = np.full(len(parts), self.radius, np.int64)
        while len(open_rows):
            masks = self.within(parts[open_rows], radius)
            bits = np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, entry = np.nonzero(bits)
            measured = ((parts[open_rows[row]] - self.entries[entry]) ** 2).sum(1)
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            least = np.minimum.reduceat(measured, starts) if len(row) else measured
            some = row[starts]
            # Entries come in order within a row, so the first that is as near as the least is the one.
            hits = np.flatnonzero(measured == np.repeat(least, np.diff(np.append(starts, len(row)))))
            first = hits[np.diff(row[hits], prepend=-1) != 0]
            best[open_rows[some]], distance[open_rows[some]] = entry[first], least
            done = np.zeros(len(open_rows), bool)
            done[some] = least <= radius[some] ** 2
            radius *= 2
            radius[some] = np.ceil(np.sqrt(least)).astype(np.int64) + 1
            open_rows, radius = open_rows[~done], radius[~done]
        return best, distance


def _assigned(books: list[Slices], column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, whole vectors, entry of every part, squared distances) for consecutive rows."""
    size = books[0].entries.shape[1]
    for row in range(0, len(column), _ROWS):
        x = V.whole(column.slice(row, _ROWS), size * len(books))
        found = [b.nearest(x[:, k * size : (k + 1) * size]) for k, b in enumerate(books)]
        yield row, x, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _refine(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry replaced by the rounded-down mean of the parts nearest to it."""
    parts, entries, size = codebooks.shape
    books = [Slices(b) for b in codebooks]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, size + 1), np.int64)  # the last column counts the parts
        for batch in batches:
            for _, x, codes, _ in _assigned(books, batch["embedding"]):
                for k in range(parts):
                    order = np.argsort(codes[:, k], kind="stable")
                    starts = np.flatnonzero(np.diff(codes[order, k], prepend=-1))
                    used = k * entries + codes[order, k][starts]
                    total[used, :-1] += np.add.reduceat(x[order, k * size : (k + 1) * size], starts)
                    total[used, -1] += np.diff(np.append(starts, len(order)))
        at = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(list(total[at]), pa.list_(pa.int64()))], ["entry", "total"])

    partial = vectors.mapInArrow(sums, "entry long, total array<long>").select("entry", F.posexplode("total").alias("at", "total"))
    out = codebooks.reshape(-1, size).copy()
    total = np.zeros((len(out), size + 1), np.int64)
    for r in partial.groupBy("entry", "at").agg(F.sum("total").alias("total")).collect():  # one number for each coordinate of the codebooks
        total[r.entry, r["at"]] = r.total
    used = total[:, -1] > 0
    out[used] = total[used, :-1] // total[used, -1:]
    return out.reshape(codebooks.shape)


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks learned from all usable ``vectors``, as whole numbers by (part, entry, position).

    They start as the parts of the vectors with the ``entries`` (at most 64) smallest ``vec_id``s.
    Each round moves every entry to the mean of the parts nearest to it; an entry that is nearest
    to none stays. Only the codebooks themselves pass through the driver.
    """
    if not 1 <= entries <= 64:
        raise ValueError("a codebook holds 1 to 64 entries")
    vectors = V.usable(vectors).select("vec_id", "embedding")
    size = -(-V.width(vectors) // parts)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    start = V.whole(pa.array([r.embedding for r in first], pa.list_(pa.float64())), size * parts)
    codebooks = np.ascontiguousarray(start.reshape(len(first), parts, size).transpose(1, 0, 2))
    for _ in range(rounds if len(first) and size else 0):
        codebooks = _refine(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``codes`` (one byte for each part) and ``error`` (squared distance) of every usable vector.

    Vectors that are null or hold null or non-finite components are left out. Vectors shorter than
    the longest one count as if zeros followed, also where the parts would not be equal otherwise.
    Repeated rows are encoded each time; other columns are ignored. Numbers are exact as long as
    components stay below about a million.
    """
    parts, entries, size = codebooks.shape
    vectors = V.usable(vectors).select("vec_id", "label", "embedding")
    if not size:  # vectors without components
        return vectors.select("vec_id", "label", F.lit(bytes(parts)).alias("codes"), F.lit(0).cast("long").alias("error"))
    books = [Slices(b) for b in codebooks] if entries else []

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, codes, distances in _assigned(books, batch["embedding"]) if len(batch) else ():
                same = batch.slice(row, len(codes))
                raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(codes), [None, pa.py_buffer(codes.astype(np.uint8).tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [same["vec_id"], same["label"], raw.cast(pa.binary()), pa.array(distances.sum(1))], ["vec_id", "label", "codes", "error"]
                )

    fields = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(coded, f"vec_id {fields['vec_id']}, label {fields['label']}, codes binary, error long")


def decode(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that rows of codes stand for."""
    return np.concatenate([codebooks[k][codes[:, k]] for k in range(len(codebooks))], axis=1) / V.SCALE
