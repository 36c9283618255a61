"""Removal of long word sequences that an earlier document has too.

Word k-mers are the edges of a de Bruijn graph over all documents. Stretches of
windows through one anchoring edge are compacted to a path by its hash; joins find
the paths that several documents share. Where different paths branch from an edge,
the words at the source coordinates decide window by window.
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

WINDOW = 50
EDGE = 20


def _open_windows(window: int):
    """(hash, doc_id, start) of every window of the listed paths."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, text, starts, counts in zip(b.column("doc_id").to_pylist(), repeats.unpacked(b.column("packed")), b.column("start").to_pylist(), b.column("windows").to_pylist(), strict=True):
                data = np.frombuffer(text, np.uint8)
                hashes, _ = T.words(data, np.array([0, len(data)]))
                at = np.unique(np.concatenate([np.arange(s, s + n) for s, n in zip(starts, counts, strict=True)]))
                found = T.runs(hashes, at, at + window)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(np.full(len(at), doc), pa.int64()), pa.array(at, pa.int32())], ["window", "doc_id", "start"])

    return read


def _clean(window: int):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, text, starts, counts in zip(b.column("doc_id").to_pylist(), repeats.unpacked(b.column("packed")), b.column("start").to_pylist(), b.column("windows").to_pylist(), strict=True):
                words = text.split()  # at the same six kinds of white space as everywhere here
                gone = repeats.covered(len(words), starts, counts, window)
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if starts else words)
                rows.append((doc, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return clean


def remove_repeats(docs: DataFrame, window: int = WINDOW, edge: int = EDGE) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and the ``kept`` text.

    A word goes if it lies in a window of ``window`` words that also starts in a
    document with a smaller ``doc_id``; all windows are judged on the input. Words
    are compared byte by byte, as they are. Kept words are joined by one space.
    Null and empty texts, and those shorter than a window, lose nothing. ``doc_id``
    is unique and not null; other columns are ignored.
    """
    found = repeats.repeated_paths(docs, T.words, window, edge)
    first = found.groupBy("anchor", "path").agg(F.min("doc_id").alias("source"))
    traced = found.join(first, ["anchor", "path"])
    whole = traced.where("doc_id > source").select("doc_id", "start", "windows")
    # The first document with a path may still share some of its windows with other paths.
    heads = traced.where("doc_id = source").join(repeats.branching(found), "anchor", "left_semi").select("doc_id", "start", "windows")
    schema = "window long, doc_id long, start int"
    windows = repeats.materialize(repeats.with_texts(docs, heads, "inner").mapInArrow(_open_windows(window), schema), "windows")
    sources = windows.groupBy("window").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last").drop("last")
    single = windows.join(sources, "window").where("doc_id > source").select("doc_id", "start", F.lit(1).alias("windows"))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    return repeats.with_texts(docs, whole.union(single), "left").mapInArrow(_clean(window), schema)
