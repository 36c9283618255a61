"""Removal of long byte strings that occur more than once, by suffix arrays.

Paths that branch from a common anchor are cut at longer anchors, which settles most
of them. The suffixes at the windows that are left are sorted in batches of bounded
size: neighbours with a common prefix of a whole window form an interval, one string
with its occurrences in the batch. Intervals of different batches meet by a hash of
their prefix, one row for each batch, however often a string occurs and whatever
surrounds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm import repeats
from tripstar.llm import text as T

WINDOW = 200
ANCHOR = 40
_BATCH_BYTES = 1 << 21
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _VALUES[data], offsets


def _order(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``keys``, each below 2**bits, in stable ascending order, and where a new key begins."""
    low = len(keys).bit_length()
    if bits + low > 64:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    else:
        # Sorting values that end in their place is many times faster than sorting places.
        keys = np.sort((keys << np.uint64(low)) | np.arange(len(keys), dtype=np.uint64))
        order = (keys & np.uint64((1 << low) - 1)).astype(np.int64)
        keys >>= np.uint64(low)
    return order, np.concatenate(([True], keys[1:] != keys[:-1]))


def intervals(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` in order of their first ``depth`` bytes, and where a new prefix begins.

    Ranks of short prefixes are joined to ranks of prefixes twice as long until
    they cover the depth. Every start has ``depth`` bytes after it.
    """
    width = min(4, depth)
    padded = np.concatenate((data, np.zeros(width, np.uint8))).astype(np.uint64)
    key = sum(padded[i : i + len(data)] << np.uint64(8 * (width - 1 - i)) for i in range(width))
    bits = 8 * width
    rank = np.zeros(len(data) + depth, np.uint32)  # from 1; 0 past the end
    while width < depth:
        order, new = _order(key, bits)
        rank[order] = np.cumsum(new, dtype=np.uint32)
        step = min(width, depth - width)
        bits = 2 * len(data).bit_length()
        key = (rank[: len(data)].astype(np.uint64) << np.uint64(bits // 2)) | rank[step : step + len(data)]
        width += step
    return _order(key[starts], bits)


def _segments(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(documents, starts, bytes, offsets) of the listed paths, about ``_BATCH_BYTES`` at a time."""
    places, held, size = [], [], 0

    def joined() -> tuple[np.ndarray, ...]:
        docs, starts = np.array(places, np.int64).T
        return docs, starts, np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])

    for b in batches:
        for doc, text, starts, counts in zip(b.column("doc_id").to_pylist(), repeats.unpacked(b.column("packed")), b.column("start").to_pylist(), b.column("windows").to_pylist(), strict=True):
            for s, n in zip(starts, counts, strict=True):
                if held and size + n + window > _BATCH_BYTES:
                    yield joined()
                    places, held, size = [], [], 0
                places.append((doc, s))
                held.append(text[s : s + n + window - 1])
                size += len(held[-1])
    if held:
        yield joined()


def _finer(window: int, anchor: int):
    """The listed paths, cut into paths through longer anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, at, data, offsets in _segments(batches, window):
            of, start, windows, anchors, path = repeats.paths(*_bytes(data, offsets), window, anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.astype(np.int64)), pa.array(path.astype(np.int64)), pa.array(docs[of]), pa.array(at[of] + start, pa.int32()), pa.array(windows, pa.int32())],
                ["anchor", "path", "doc_id", "start", "windows"],
            )

    return cut


def _sorted(window: int):
    """Intervals of the suffixes in each batch of listed paths, as rows (prefix, doc_id, start, windows).

    Runs of windows that the batch has several times have their number in
    ``windows``. Besides, each interval has one row with the hash of its prefix:
    ``windows`` is 0 if it is a single suffix, else -1.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, at, data, offsets in _segments(batches, window):
            counts = np.diff(offsets) - window + 1
            of = np.repeat(np.arange(len(counts)), counts)
            inner = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = offsets[of] + inner
            order, new = intervals(data, starts, window)
            single = new & np.concatenate((new[1:], [True]))
            hit = np.sort(order[~single])
            lead = hit[np.flatnonzero(np.concatenate(([True], (np.diff(hit) != 1) | (np.diff(of[hit]) != 0)))[: len(hit)])]
            runs = np.diff(np.concatenate((np.searchsorted(hit, lead), [len(hit)])))
            # In the order of the text, places take little room.
            first = np.sort(order[new])
            alone = np.zeros(len(of), bool)
            alone[order[single]] = True
            prefix = T.runs(_VALUES[data], starts[first], starts[first] + window).astype(np.int64)
            rows = np.concatenate((lead, first))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((np.zeros(len(lead), np.int64), prefix))),
                    pa.array(docs[of[rows]]),
                    pa.array(at[of[rows]] + inner[rows], pa.int32()),
                    pa.array(np.concatenate((runs, alone[first].astype(int) - 1)), pa.int32()),
                ],
                ["prefix", "doc_id", "start", "windows"],
            )

    return scan


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, windows) of single suffixes whose prefix another batch has too, from rows sorted by prefix."""
    held, before = None, False  # the last row, and whether the one before it has the same prefix
    for b in batches:
        if not b.num_rows:
            continue
        rows = pa.Table.from_batches([b] if held is None else [held, b]).combine_chunks()
        prefix = rows["prefix"].to_numpy()
        same = prefix[1:] == prefix[:-1]
        hit = (np.concatenate(([before], same[:-1])) | same if len(same) else same) & (rows["windows"].to_numpy()[:-1] == 0)
        yield from _ones(rows.slice(0, len(same)).filter(pa.array(hit)))
        held, before = rows.slice(len(same)).to_batches()[0], bool(same[-1]) if len(same) else before
    if before and held["windows"][0].as_py() == 0:
        yield from _ones(pa.Table.from_batches([held]))


def _ones(rows: pa.Table) -> list[pa.RecordBatch]:
    one = pa.array(np.ones(rows.num_rows, np.int32))
    return pa.table({"doc_id": rows["doc_id"], "start": rows["start"], "windows": one}).combine_chunks().to_batches()


def _clean(window: int):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, text, starts, counts in zip(b.column("doc_id").to_pylist(), repeats.unpacked(b.column("packed")), b.column("start").to_pylist(), b.column("windows").to_pylist(), strict=True):
                if not starts:
                    rows.append((doc, len(text), 0, 0, hashlib.sha256(text).hexdigest(), text))
                    continue
                gone = repeats.covered(len(text), starts, counts, window)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((doc, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(),) * 4 + (pa.string(), pa.binary()), strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return clean


def _settle(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The paths that occur several times as a whole, and those to compare with others through the same anchor."""
    groups = found.groupBy("anchor", "path").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("at"))
    groups = repeats.materialize(groups, "groups")
    whole = found.join(groups.where("n > 1").select("anchor", "path"), ["anchor", "path"], "left_semi").select("doc_id", "start", "windows")
    # Of equal paths one is enough to compare with the others.
    return whole, groups.join(repeats.branching(groups), "anchor", "left_semi").select("at.*")


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes.

    A byte goes if it lies in a string of ``window`` bytes that also starts anywhere
    else, in the same document or another; overlaps count, and all strings are
    judged on the input. Removal may cut a character, so what is kept is binary.
    Null text is empty. ``doc_id`` is unique and not null; other columns are ignored.
    """
    found = repeats.repeated_paths(docs, _bytes, window, anchor)
    whole, heads = _settle(found)
    finer = repeats.with_texts(docs, heads, "inner").mapInArrow(_finer(window, window - (window - anchor) // 4), "anchor long, path long, doc_id long, start int, windows int")
    part, heads = _settle(repeats.materialize(finer, "finer"))
    suffixes = repeats.with_texts(docs, heads, "inner").mapInArrow(_sorted(window), "prefix long, doc_id long, start int, windows int")
    suffixes = repeats.materialize(suffixes, "suffixes")
    within = suffixes.where("windows > 0").select("doc_id", "start", "windows")
    across = suffixes.where("windows <= 0").repartition("prefix").sortWithinPartitions("prefix").mapInArrow(_across, "doc_id long, start int, windows int")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return repeats.with_texts(docs, whole.union(part).union(within).union(across), "left").mapInArrow(_clean(window), schema)
