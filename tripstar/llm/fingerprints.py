"""MinHash fingerprints of documents, and near duplicates found through them.

A fingerprint holds, for each of many universal hash functions, the low bits of
the smallest value among the text's word shingles. The share of places in which
two fingerprints agree estimates the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm import jaccard
from tripstar.llm import text as T
from tripstar.sources.tables import materialize

WORDS = 5
HASHES = 128
BANDS = 32
_draw = np.random.default_rng(7)
_FACTOR = _draw.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _draw.integers(0, 2**32, HASHES, dtype=np.uint32)


def signatures(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """One row of ``HASHES`` 16-bit values per text; texts without words share one signature."""
    out = [np.empty((0, HASHES), np.uint16)]
    for _, data, offsets in T.slices(texts):
        found, first = T.shingles(*T.words(data, offsets), words)
        rows = np.full((len(offsets) - 1, HASHES), 0xFFFF, np.uint16)
        filled = np.diff(first) > 0
        x, starts = (found >> np.uint64(32)).astype(np.uint32), first[:-1][filled]
        for k in range(HASHES if len(starts) else 0):
            rows[filled, k] = np.minimum.reduceat(x * _FACTOR[k] + _SHIFT[k], starts) & np.uint32(0xFFFF)
        out.append(rows)
    return np.concatenate(out)


def _hex(rows: np.ndarray) -> list[str]:
    return [r.tobytes().hex() for r in rows]


def _spread(docs: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Documents in ranges of ``doc_id``, each with the document that follows its last one.

    ``bounds`` are the largest identifiers of the ranges, descending. A bound goes
    to the range before its own too, and the first document of all to the last.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for b in batches:
            ids = b.column("doc_id").to_numpy()
            home = len(bounds) - np.searchsorted(bounds[::-1], ids)
            leads = np.flatnonzero(bounds[home - 1] == ids)
            before = np.where(home[leads] > 1, home[leads] - 1, len(bounds))
            packed = pa.array([squeeze((t or "").encode()) for t in b.column("text").to_pylist()], pa.binary())
            rows = np.concatenate((np.arange(len(ids)), leads))
            last = np.concatenate((np.zeros(len(ids), bool), np.ones(len(leads), bool)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((home, before)), pa.int64()), pa.array(last), pa.array(ids[rows]), packed.take(pa.array(rows))], ["part", "last", "doc_id", "packed"])

    return docs.select("doc_id", "text").mapInArrow(spread, "part long, last boolean, doc_id long, packed binary")


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints from ranges sorted by descending ``doc_id``, each ended by a row that only follows."""
    expand = zstandard.ZstdDecompressor().decompress
    held: list[tuple[int, str]] = []  # documents whose successor is the next of the list

    def judged(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        texts = [t for _, t in rows]
        edited = [t[: len(t) - len(t) // 3] + after[: len(t) // 3] for t, after in zip(texts, texts[1:], strict=False)]
        own, changed = signatures(pa.array(texts, pa.large_string())), signatures(pa.array(edited, pa.large_string()))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([d for d, _ in rows[:-1]], pa.int64()),
                pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array(_hex(own[:-1]), pa.string()),
                pa.array(_hex(changed), pa.string()),
                pa.array((own[:-1] == changed).mean(1), pa.float64()),
                pa.array((own[:-1] == own[1:]).mean(1), pa.float64()),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    for b in batches:
        for last, doc, packed in zip(*(b.column(c).to_pylist() for c in ("last", "doc_id", "packed")), strict=True):
            held.append((doc, expand(packed).decode()))
            if last or len(held) > 512:
                if len(held) > 1:
                    yield judged(held)
                held = [] if last else held[-1:]


def fingerprint(docs: DataFrame) -> DataFrame:
    """One row per document with its fingerprint and that of an edited text.

    The edited text has the last third of the code points replaced by the first
    as many of the next document, in descending ``doc_id``; the first follows the
    last. ``near_edited`` and ``near_next`` are the likeness (0 to 1) of the
    document's fingerprint to the edited text's and to the next document's. Null
    text is empty. ``doc_id`` is unique and not null; other columns are ignored; an
    empty table gives an empty result.

    Texts cross the network once, compressed.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit((i + 1) / parts) for i in range(parts)))
    row = docs.agg(F.percentile_approx("doc_id", shares, F.lit(10 * parts)).alias("at"), F.max("doc_id").alias("top")).first()
    bounds = np.array(sorted({*(row.at or []), *([] if row.top is None else [row.top])}, reverse=True), np.int64)
    ranges = _spread(docs, bounds).repartition("part").sortWithinPartitions("part", "last", F.desc("doc_id"))
    return ranges.mapInArrow(_judge, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def near_duplicates(docs: DataFrame, alike: int = jaccard.ALIKE) -> DataFrame:
    """``doc_id`` and ``group_id`` of documents with a near duplicate, found through their fingerprints.

    Fingerprints that agree in a whole band meet; in each band the smallest
    ``doc_id`` is compared with the others by exact Jaccard similarity, so a group of
    copies costs one comparison for each of its members and band. Where that leaves
    documents that met in different groups, all that met there go through the exact
    join. Only pairs that agree in no band can be missed.
    """

    @F.arrow_udf("array<binary>")
    def bands(texts: pa.Array) -> pa.Array:
        width = 2 * HASHES // BANDS
        return pa.array([[s[i : i + width] for i in range(0, len(s), width)] for s in (r.tobytes() for r in signatures(texts))], pa.list_(pa.binary()))

    lowered = docs.select("doc_id", F.coalesce(F.lower("text"), F.lit("")).alias("text")).where("text rlike '[^ \\t-\\r]'")
    keys = materialize(lowered.select(F.col("doc_id").alias("b"), F.posexplode(bands("text")).alias("band", "key")), "bands")
    leads = keys.groupBy("band", "key").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1")
    pairs = materialize(keys.join(leads, ["band", "key"]).where("a != b").select("a", "b").distinct(), "pairs")
    met = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = jaccard.whole_sets(lowered.join(met, "doc_id", "left_semi"), WORDS).withColumnRenamed("shingles", "path")
    links = materialize(jaccard.compare(pairs, materialize(sets, "sets"), alike).select("a", "b"), "links")
    group = F.coalesce("component", "b")
    member = keys.join(leads, ["band", "key"]).join(jaccard.components(links), F.col("b") == F.col("node"), "left").select("band", "key", "b", group.alias("group"))
    member = materialize(member, "members")
    apart = member.groupBy("band", "key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    unsettled = member.join(apart, ["band", "key"], "left_semi").select(F.col("b").alias("doc_id")).distinct()
    exact = jaccard.near_duplicates(lowered.join(unsettled, "doc_id", "left_semi"), WORDS, alike).where("component_id != doc_id")
    links = links.union(exact.select("component_id", "doc_id"))
    return jaccard.components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("group_id"))
