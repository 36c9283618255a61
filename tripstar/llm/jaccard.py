"""Near-duplicate documents by an exact Jaccard join on word shingles.

Every document is a set of shingles in one global order, rarest first. Two sets
that are alike share a shingle near their start, so sets meet in buckets by those
shingles. The set of a bucket whose shingles are the most widespread is its pivot, as
it's like most variants of one text: the others form a prefix tree, whose
walk computes the overlaps with the pivot and keeps those of a shared path. As
Jaccard distance obeys the triangle inequality, two sets whose distances to the
pivot differ too much can't be alike; only the few pairs that this leaves between
different components are compared in a second walk. Where many are left, the sets are
dealt to new buckets by what tells them from the pivot, with a pivot each. No link
between components is lost, and the pairs within a group of copies are never listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripstar.llm import text as T
from tripstar.llm.graph import components
from tripstar.sources.tables import materialize

WORDS = 5
#: Similarity in per cent from which two documents are linked.
ALIKE = 75
BLOCK = 500
#: Members outside a bucket's largest group up to which its pairs are listed.
CROWD = 32
#: How often crowded buckets are dealt anew before their pairs are listed after all.
LEVELS = 3
SLACK = 1e-6
#: Most rows of the digest of ids that every task gets, with 64 bits each.
DIGEST_ROWS = 1 << 18
_DOC_BITS = 12


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of consecutive texts as ascending 52-bit numbers, and how many each text has."""
    for _, data, offsets in T.slices(texts):
        found, first = T.shingles(*T.words(T.lower_ascii(data), offsets), words)
        of = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first))
        keyed = np.sort((of << np.uint64(64 - _DOC_BITS)) | (found >> np.uint64(_DOC_BITS)))
        keyed = keyed[np.diff(keyed, prepend=~keyed[:1]) != 0]
        n = np.bincount((keyed >> np.uint64(64 - _DOC_BITS)).astype(int), minlength=len(offsets) - 1)
        yield (keyed & np.uint64(2 ** (64 - _DOC_BITS) - 1)).astype(np.int64), n


def _heads(values: np.ndarray, n: np.ndarray, take: np.ndarray) -> np.ndarray:
    """The first ``take`` of each text's ``n`` values."""
    place = np.arange(len(values)) - np.repeat(np.cumsum(n) - n, n)
    return values[place < np.repeat(take, n)]


def _lists(values: np.ndarray, n: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32()), pa.array(values, pa.int64()))


def _may_lack(n: np.ndarray, alike: int) -> np.ndarray:
    """How many of its n shingles a set may lack in a set that is alike."""
    return n - -(-n * alike // 100)


def _probe(n: np.ndarray, alike: int) -> np.ndarray:
    """How many of its lowest shingles a set is probed by: half as many again as it may lack."""
    return np.minimum(n, _may_lack(n, alike) * 3 // 2 + 1)


def _profile(docs: DataFrame, words: int, alike: int) -> DataFrame:
    """Per document: size and identity of its set, and its lowest shingles.

    Shingles that several sets of a batch have are counted in ``sure`` there and
    handed on once per batch, in ``common``, so a very frequent shingle costs one
    row per batch. Copies within a batch are handed on once.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            sizes, names, lows = [], [], []
            for values, n in _sets(b.column("text"), words):
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(T.mix(values.astype(np.uint64)))))
                ends = np.cumsum(n)
                names.append(T.mix(total[ends] - total[ends - n] + n.astype(np.uint64)) | np.uint64(1))
                sizes.append(n)
                lows.append(_heads(values, n, _probe(n, alike)))
            n, name, low = np.concatenate(sizes), np.concatenate(names).astype(np.int64), np.concatenate(lows)
            m = _probe(n, alike)
            once = np.zeros(len(n), bool)
            once[np.unique(name, return_index=True)[1]] = True
            once &= n > 0
            low, m = low[np.repeat(once, m)], np.where(once, m, 0)
            order = np.argsort(low, kind="stable")
            ranked = low[order]
            same = ranked[1:] == ranked[:-1]
            several = np.zeros(len(low), bool)
            several[order[1:][same]] = several[order[:-1][same]] = True
            owner = np.repeat(np.arange(len(n)), m)
            sure = np.bincount(owner[several], minlength=len(n))
            common = np.unique(low[several])
            first = np.zeros(len(n), int)
            first[0] = len(common)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(n, pa.int64()), pa.array(name, mask=n == 0), pa.array(sure, pa.int64()), _lists(low[~several], m - sure), _lists(common, first)],
                ["doc_id", "n_shingles", "set_id", "sure", "low", "common"],
            )

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, n_shingles long, set_id long, sure long, low array<long>, common array<long>")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set_id, hits) from rows (shingle, set_id) sorted by both: how many of its shingles another set has too.

    Owner 0 stands for several sets. A shingle has a row per batch of documents
    at most, so a run of equal shingles fits in memory.
    """
    rest = np.empty(0, np.int64), np.empty(0, np.int64)

    def count(shingle: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
        fresh = np.ones(len(shingle), bool)
        fresh[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
        shingle, owner = shingle[fresh], owner[fresh]
        same = shingle[1:] == shingle[:-1]
        several = np.concatenate((same, [False])) | np.concatenate(([False], same))
        owners, hits = np.unique(owner[several & (owner != 0)], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(hits, pa.int64())], ["set_id", "hits"])

    for b in batches:
        if b.num_rows:
            shingle, owner = (np.concatenate((r, b.column(i).to_numpy())) for i, r in enumerate(rest))
            cut = np.searchsorted(shingle, shingle[-1])
            rest = shingle[cut:], owner[cut:]
            if cut:
                yield count(shingle[:cut], owner[:cut])
    if len(rest[0]):
        yield count(*rest)


def likely(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose ``key`` is in the column of that name in ``ids``, and few others.

    Every id sets one bit of a digest with ``DIGEST_ROWS`` rows at most, so it can be
    broadcast whatever the number of ids, and rows are sorted out where they are
    read. The more ids, the more others pass; an exact join has to follow.
    """
    row = F.pmod(F.xxhash64(key), F.lit(DIGEST_ROWS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(key), F.lit(64)))
    digest = ids.groupBy(row.alias("_row")).agg(F.bit_or(bit).alias("_bits"))
    return rows.join(F.broadcast(digest), (row == F.col("_row")) & (F.col("_bits").bitwiseAND(bit) != 0)).select(*rows.columns)


def whole_sets(docs: DataFrame, words: int) -> DataFrame:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row = 0
            for values, n in _sets(b.column("text"), words):
                yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(row, len(n)), pa.array(n, pa.int64()), _lists(values, n)], ["id", "n", "shingles"])
                row += len(n)

    return docs.select("doc_id", "text").mapInArrow(whole, "id long, n long, shingles array<long>")


def walk(query: np.ndarray, paths: list[np.ndarray], least: list[int]) -> list[int]:
    """Overlap of each path with the query (ascending), or -1 where it stays under its ``least``.

    Paths in sorted order are the leaves of a prefix tree from left to right. The
    counts along a stretch shared with the path before are taken over, and a path
    is left where its remaining length can't reach the least overlap.
    """
    out = [-1] * len(paths)
    last, counts = np.empty(0, np.int64), np.zeros(1, np.int64)
    for i in sorted(range(len(paths)), key=lambda i: paths[i].astype(">i8").tobytes()):
        path = paths[i]
        k = min(len(path), len(last))
        differ = np.flatnonzero(path[:k] != last[:k])
        k = int(differ[0]) if len(differ) else k
        if counts[k] + len(path) - k < least[i]:
            continue
        at = np.minimum(np.searchsorted(query, path[k:]), max(len(query) - 1, 0))
        found = query[at] == path[k:] if len(query) else np.zeros(len(path) - k, bool)
        counts = np.concatenate((counts[: k + 1], counts[k] + np.cumsum(found)))
        last = path
        if counts[-1] >= least[i]:
            out[i] = int(counts[-1])
    return out


def _beside(pairs: DataFrame, paths: DataFrame, judge: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``judge`` applied to the path of each a and the paths of its partners in the pairs (a, b).

    Pairs are grouped by a, in blocks of about ``BLOCK``, so a set with any
    number of partners is spread over tasks. Only paths that the pairs name are
    shuffled, however few of all these are.
    """
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    keyed = pairs.join(blocks, "a").withColumn("block", F.pmod(F.xxhash64("b"), F.col("blocks"))).drop("blocks")
    leaves = keyed.join(likely(paths.withColumnRenamed("id", "b"), pairs, "b"), "b")
    roots = blocks.join(likely(paths.withColumnRenamed("id", "a"), pairs, "a"), "a").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    named = lambda df, *cols: df.select(*(F.col(c).alias(f"{c}_") for c in cols))  # both sides come from the same tables
    out = named(roots, "a", "block", "n", "path").groupBy("a_", "block_").cogroup(leaves.select("a", "block", "b", "n", "path").groupBy("a", "block"))
    return out.applyInArrow(judge, schema)


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    lists = column.combine_chunks()
    at, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    return [flat[s:e] for s, e in zip(at, at[1:], strict=False)]


def compare(pairs: DataFrame, paths: DataFrame, alike: int) -> DataFrame:
    """``a``, ``b`` and ``distance`` of the pairs (a, b), or of those that are alike if ``alike`` is over 0."""

    def overlaps(root: pa.Table, others: pa.Table) -> pa.Table:
        if not root.num_rows or not others.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "distance": pa.array([], pa.float64())})
        n, m = root["n_"][0].as_py(), others["n"].to_numpy()
        least = -(-(n + m) * alike // (100 + alike))
        found = np.array(walk(np.sort(root["path_"][0].values.to_numpy()), _arrays(others["path"]), least.tolist()))
        kept = found >= 0
        b, both = others["b"].to_numpy()[kept], found[kept]
        return pa.table({"a": pa.array(np.full(len(b), root["a_"][0].as_py()), pa.int64()), "b": pa.array(b, pa.int64()), "distance": 1 - both / (n + m[kept] - both)})

    return _beside(pairs, paths, overlaps, "a long, b long, distance double")


def _differences(pairs: DataFrame, paths: DataFrame, alike: int) -> DataFrame:
    """Bucket rows of the sets b by what tells them from their pivot a, for pairs (a, b).

    With d(x) for the shingles that only one of x and the pivot has, x and y differ
    in |d(x)| + |d(y)| - 2 |d(x) and d(y)| shingles. Sets that are alike, but not both
    like the pivot, must therefore share some of these, and meet in a bucket
    by the first one shared. A set that is like the pivot has links left to find only to
    sets that aren't, and with those it shares about half of its d(x) or more. So it's enough
    to list the first half, of which those that no other set has need no bucket.
    """
    differ_by = (100 - alike) / (100 + alike)

    def differ(root: pa.Table, others: pa.Table) -> pa.Table:
        if not root.num_rows or not others.num_rows:
            return pa.table({c: pa.array([], pa.list_(pa.int64()) if c == "differs" else pa.int64()) for c in ("a", "id", "n", "size", "own", "differs")})
        a, m, pivot = root["a_"][0].as_py(), root["n_"][0].as_py(), root["path_"][0].values.to_numpy()
        n, found = others["n"].to_numpy(), _arrays(others["path"])
        own = n - np.array([len(path) for path in found])
        lists = [np.setxor1d(pivot, path, assume_unique=True) for path in found]
        size = own + np.array([len(x) for x in lists]) + m - len(pivot)
        # Shingles that no set but the pivot has are lacking in all others: one element, sorted last, stands for them.
        last = np.full(int(m > len(pivot)), -1)
        most = n * (100 - alike) / alike
        half = (size + (n - m) * differ_by) / 2
        most = np.where(size <= (n + m) * differ_by + SLACK, np.minimum(half, most), most)
        take = np.maximum(np.floor(most + SLACK).astype(int) + 1 - own, 0)
        lists = [np.concatenate((x, last))[:k] for x, k in zip(lists, take, strict=True)]
        flat = _lists(np.concatenate(lists), np.array([len(x) for x in lists]))
        return pa.table({"a": pa.array(np.full(len(n), a), pa.int64()), "id": others["b"], "n": n, "size": size, "own": own, "differs": flat})

    found = _beside(pairs, paths, differ, "a long, id long, n long, size long, own long, differs array<long>")
    rows = found.select("a", "id", "n", "size", "own", F.posexplode("differs").alias("at", "element"))
    return rows.select(F.xxhash64("a", "element").alias("bucket"), "id", "n", "size", (F.col("own") + F.col("at")).alias("at"))


def _linked(sets: DataFrame, ids: DataFrame, alike: int) -> DataFrame:
    """Links (a, b) that join every two alike sets of (id, n, shingles), directly or through others.

    Only sets with an ``id`` in ``ids`` take part; ``sets`` may hold others.

    Every bucket's members are compared with one of them, its pivot. What is then left
    between different components of a bucket is listed as pairs if these are few for
    each member. Members of more crowded buckets are dealt anew, by what tells them
    from the pivot, until no bucket is crowded or ``LEVELS`` is reached.
    """
    far = 1 - alike / 100
    differ = (100 - alike) / (100 + alike)  # alike sets of n and m shingles differ in this part of n + m at most
    may_lack: Column = F.col("n") - F.ceil(F.col("n") * alike / 100)
    shingles = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    known = shingles.withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).where("df > 1")
    # Rarest first, by powers of two: one number holds a shingle's 52 bits and, above them, how often it occurs.
    ranked = F.shiftleft(F.floor(F.log2("df")), 52) + F.col("shingle")
    spread = F.sum(F.floor(F.log2("df"))) / F.max("n")  # high in a text that its variants were made from, as few of its shingles are rare
    ordered = known.select("id", "n", "df", ranked.alias("ranked")).groupBy("id").agg(F.max("n").alias("n"), spread.alias("spread"), F.sort_array(F.array_distinct(F.collect_list("ranked"))).alias("path"))
    ordered = ordered.join(ids, "id", "left_semi")  # rows lie by id already, so this moves ids only
    # Shingles of one set only come first in the order; they can't be shared, so paths start after them.
    paths = ordered.where(F.size("path") >= F.col("n") - may_lack)
    paths = materialize(paths, "paths")
    alone = F.col("n") - F.size("path")
    starts = paths.select("id", "n", "spread", alone.alias("alone"), F.posexplode(F.slice("path", F.lit(1), (may_lack - alone + 1).cast("int"))).alias("at", "bucket"))
    rows = starts.select("bucket", "id", "n", "spread", F.col("n").alias("size"), (F.col("alone") + F.col("at")).alias("at"))

    links = near = rest = None
    for level in range(1, LEVELS + 1):
        # Two sets can be alike only if the places of what they share first leave room for it, for both together.
        room = F.col("n") * differ - F.col("at")
        rows = materialize(rows, "buckets")
        pivots = rows.groupBy("bucket").agg(F.min_by("id", F.struct(-F.col("spread"), "id")).alias("a"), F.max(room).alias("most"), F.count("*").alias("members")).where("members > 1").drop("members")
        met = materialize(rows.join(pivots, "bucket").where(room + F.col("most") >= -SLACK).drop("most"), "met")
        fresh = met.where("a != id").select("a", F.col("id").alias("b")).distinct()
        if near is not None:
            fresh = fresh.join(near, ["a", "b"], "left_anti")
        compared = materialize(compare(materialize(fresh, "fresh"), paths, 0), "pivots")
        near = compared if near is None else near.union(compared)
        links = near.where(F.col("distance") <= far + SLACK).select("a", "b")
        groups = components(links)

        member = (
            met.join(near.withColumnRenamed("b", "id"), ["a", "id"], "left")
            .join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("bucket", "a", "id", "n", "size", "at", F.coalesce("component", "id").alias("group"), F.coalesce("distance", F.lit(0.0)).alias("distance"))
        )
        member = materialize(member, "members")
        parts = member.groupBy("bucket", "group").agg(F.count("*").alias("n"))
        open_ = parts.groupBy("bucket").agg((F.sum("n") - F.max("n")).alias("strays")).where("strays > 0")
        member = member.join(open_, "bucket")
        few = F.col("strays") <= (CROWD if level < LEVELS else 2**62)
        pairs = _pairs(member.where(few), far, differ)
        rest = pairs if rest is None else rest.union(pairs)
        crowded = materialize(member.where(~few & (F.col("a") != F.col("id"))).select("a", F.col("id").alias("b")).distinct(), "crowded")
        if level == LEVELS or crowded.isEmpty():
            break
        rows = _differences(crowded, paths, alike).join(paths.select("id", "spread"), "id")
    known = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = materialize(rest.distinct().join(known, ["a", "b"], "left_anti"), "pairs")
    return links.union(compare(rest, paths, alike).select("a", "b"))


def _pairs(member: DataFrame, far: float, differ: float) -> DataFrame:
    """Pairs (a, b) of a bucket's members in different groups that may be alike."""
    x, y = member.alias("x"), member.alias("y")
    left = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    return x.join(
        y,
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.id") < F.col("y.id"))
        & (F.col("x.group") != F.col("y.group"))
        & (F.abs(F.col("x.distance") - F.col("y.distance")) <= far + SLACK)
        & (2 * left >= F.col("x.size") + F.col("y.size") - (F.col("x.n") + F.col("y.n")) * differ - SLACK),
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def near_duplicates(docs: DataFrame, words: int = WORDS, alike: int = ALIKE) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``words`` words, A-Z lower-cased;
    with fewer words, the whole sequence. Two documents are linked when their sets
    are alike by ``alike`` per cent or more; the component is the smallest
    ``doc_id`` reachable by links, the document's own included. Null and empty
    texts have no shingles and no links. ``doc_id`` is unique and not null; other
    columns are ignored; an empty table gives an empty result.
    """
    profile = materialize(_profile(docs, words, alike), "profiles")
    rows = profile.select(F.explode("low").alias("shingle"), "set_id").union(profile.select(F.explode("common"), F.lit(0).cast("long")))
    hits = rows.repartition("shingle").sortWithinPartitions("shingle", "set_id").mapInArrow(_shared, "set_id long, hits long")
    hits = hits.groupBy("set_id").agg(F.sum("hits").alias("hits"))
    sets = profile.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n"), F.sum("sure").alias("sure"))
    sets = materialize(sets.join(hits, "set_id", "left"), "sets")
    may_lack = F.col("n") - F.ceil(F.col("n") * alike / 100)
    probed = F.least("n", F.floor(may_lack * 1.5) + 1)
    # A set that shares too few of its lowest shingles with all others together is like none of them.
    candidates = sets.where(F.col("sure") + F.coalesce("hits", F.lit(0)) >= probed - may_lack).select("id")
    texts = likely(docs.select("doc_id", "text"), candidates.withColumnRenamed("id", "doc_id"), "doc_id")
    whole = materialize(whole_sets(texts, words), "shingles")
    groups = components(_linked(whole, candidates, alike))
    named = sets.join(groups, F.col("id") == F.col("node"), "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return profile.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame, words: int = WORDS, alike: int = ALIKE) -> DataFrame:
    """The rows of ``docs`` that stay when every group of near duplicates is reduced to its smallest ``doc_id``."""
    dropped = near_duplicates(docs, words, alike).where("component_id != doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
