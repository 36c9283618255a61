"""Bulk-synchronous best-fit packing of tokenised documents into sequences.

Lengths are at most the capacity of a sequence, so documents sorted by length form
at most that many runs of equal length, and so do gaps. Each sweep matches a run of
documents with its successor among the runs of gaps, the shortest that holds it;
rank within the run decides which document goes to which gap. Gaps are updated and
the sweep repeats until every run is placed. Documents themselves never leave the
executors: they learn their place by a join on length and rank.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripstar.sources.tables import materialize

CAPACITY = 1024
END_OF_TEXT = 2
RANK_BINS = 64
#: How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[str, tiktoken.Encoding] = {}


def encoder(ranks: str) -> tiktoken.Encoding:
    """The tokenizer of a file of base64 tokens and their ids, kept for the life of the process.

    Strings that look like special tokens are encoded as ordinary text.
    """
    if ranks not in _encoders:
        with open(ranks, "rb") as lines:
            ids = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        _encoders[ranks] = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
    return _encoders[ranks]


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32) of every tokenised document.

    A document ends with one end-of-text id, so null and empty texts have one
    token. Longer ones are cut into full sequences after a first, shorter piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode_to_numpy
        for b in batches:
            for k in range(0, b.num_rows, 1024):
                part = b.slice(k, 1024)
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.append(encode(text or "", disallowed_special=()), END_OF_TEXT).astype("<u4")
                    n = len(ids)
                    bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(doc, i, s, e - s, zlib.crc32(ids[s:e])) for i, (s, e) in enumerate(zip(bounds, bounds[1:], strict=False))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def place_runs(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best-fit places (length, first rank, end rank, first sequence, offset) for runs of equal lengths.

    The item of rank r goes to sequence (first sequence + r - first rank). Work
    and result depend on the number of distinct lengths, not on how many items
    there are.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, count)
    sizes: list[int] = []  # the gaps that exist, ascending
    places, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                bisect.insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
                k = min(n, end - rank)
                leave(gap, first + k, n - k)
            else:
                gap, first = capacity, opened
                k = -(-(end - rank) // (capacity // length))
                opened += k
            places.append((length, rank, rank + k, first, capacity - gap))
            leave(gap - length, first, k)
            rank += k
    return places


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``cut`` (a stored table with doc_id, piece and length) with ``sequence_id`` and ``offset``.

    Pieces of a sequence follow one another without gaps. Repeated rows are
    packed each for itself. A length may be shared by any number of pieces: they
    are ranked in bins, whose sizes are summed first.
    """
    spark = cut.sparkSession
    binned = cut.withColumn("_bin", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BINS)))
    sizes = binned.groupBy("length", "_bin").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(place_runs(counts, capacity), "_length long, _from long, _to long, _first long, offset long")
    before = Window.partitionBy("length").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("length", "_bin").orderBy("doc_id", "piece")) - 1
    ranked = binned.join(starts, ["length", "_bin"]).withColumn("_rank", rank)
    # Places are as many as pairs of lengths at most, whatever the number of documents.
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(F.broadcast(places), here).select(*cut.columns, (F.col("_first") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack whole documents; an empty table gives an empty result.

    ``tokenizer`` is a file of ranked tokens; without one, ``byte_bpe_50k.tiktoken``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(materialize(pieces(docs, path, capacity), "pieces"), capacity)
