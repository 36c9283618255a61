"""How far the sources of each language differ in the terms that they use.

Equal texts of a language are brought together first, with the number of copies that
each source holds, so that a text is split into terms once however often it occurs.
Document frequencies and counts are then sums weighted by those copies.

A term's share in a group is smoothed, so a term that a source lacks has one and the same
share there. Pairs of sources are therefore compared through the terms that both have, the
distinct shares of each, and one value for all terms that neither has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm import text as T
from tripstar.sources.tables import materialize

#: Documents of a language that must hold a term for it to count.
LEAST_DOCS = 3
#: Terms listed for a source.
TOP_TERMS = 200
#: Shares are whole multiples of one billionth.
SCALE = 1_000_000_000

#: Bytes of terms: letters and all bytes of characters beyond ASCII.
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Bytes of text counted at once.
_BYTES = 1 << 24
_COUNTS = "lang string, source string, term string, n long, docs long"


def collapse(docs: DataFrame) -> DataFrame:
    """One row for each different text of a language: ``lang``, ``text``, and ``copies`` of it by source.

    Null ``lang``, ``source`` and ``text`` count as empty. A text is told by its SHA-256 digest; only
    one of its copies is shuffled from each task.
    """
    named = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text"))).withColumn("digest", F.sha2("text", 256))
    copies = named.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    by_text = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("copies"))
    return named.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(by_text, ["lang", "digest"]).drop("digest")


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of some texts one after another, and the text of each."""
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = _IN_TERM[data]
    new = inside[1:] & ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    new[first] = inside[1:][first]
    starts = np.flatnonzero(new)
    letters = T.lower_ascii(data[inside[1:]])
    ends = np.append(np.cumsum(inside[1:])[starts] - 1, len(letters))
    terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
    return terms.dictionary_encode(), np.searchsorted(offsets, starts, "right") - 1


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sums by language, source and term: occurrences ``n`` and documents ``docs``, copies included."""
    for batch in batches:
        for row, data, offsets in T.slices(batch["text"], _BYTES):
            terms, doc = _terms(data, offsets)
            if not len(terms):
                continue
            size = len(terms.dictionary)
            # Each text once with each of its terms, then with each source that has copies of it.
            once, n = np.unique(doc * size + terms.indices.to_numpy(), return_counts=True)
            doc, term = once // size, once % size
            copies = batch["copies"].slice(row, len(offsets) - 1)
            holders = np.diff(copies.offsets.to_numpy())
            first = np.cumsum(holders) - holders
            times = holders[doc]
            at = np.repeat(first[doc] - np.cumsum(times) + times, times) + np.arange(times.sum())
            copies = copies.flatten()
            lang = batch["lang"].slice(row, len(offsets) - 1).take(pa.array(np.repeat(np.arange(len(holders)), holders))).dictionary_encode()
            source = copies.field("source").dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            weight = copies.field("copies").to_numpy()[at]
            groups = len(lang.dictionary) * len(source.dictionary)
            key = np.repeat(term, times) * groups + group[at]
            # Rows of one term stay together, which compresses well.
            order = np.argsort(key, kind="stable")
            key = key[order]
            starts = np.flatnonzero(np.diff(key, prepend=-1))
            sums = [np.add.reduceat(x[order], starts) for x in (np.repeat(n, times) * weight, weight)]
            key = key[starts]
            group = key % groups
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(group // len(source.dictionary))),
                    source.dictionary.take(pa.array(group % len(source.dictionary))),
                    terms.dictionary.take(pa.array(key // groups)).cast(pa.binary()).cast(pa.string()),
                    *map(pa.array, sums),
                ],
                ["lang", "source", "term", "n", "docs"],
            )


def _share(n: str, total: str) -> Column:
    """The smoothed share of ``n`` of ``total`` occurrences over ``terms`` terms, in billionths; exact at any size."""
    whole = f"{total} + terms"
    return F.expr(
        f"1 + CASE WHEN {n} < 9000000000 THEN {SCALE} * ({n} + 1) DIV ({whole}) ELSE {SCALE} * CAST({n} + 1 AS DECIMAL(20, 0)) DIV ({whole}) END"
    )


def _gap(p: str, q: str) -> str:
    return f"((({p} - {q}) * ({p} - {q})) DIV {q})"


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences of the sources within each language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of letters A to Z, in either case, and of characters beyond ASCII. Those in fewer
    than ``least_docs`` documents of a language are left out. With a source's share p of a term and
    another share q, both in billionths, a term adds (p - q) squared over q, rounded down. Part ``pair``
    has the sum over all terms against every other source of the language. Part ``term`` has the
    ``top_terms`` terms that stand out most, against the language as a whole; only terms that are more
    frequent in the source count. Ties go to the item that comes first.

    Null ``lang``, ``source`` and ``text`` count as empty; repeated rows count each time. A source
    without terms is compared as well; without any term in the language, values are 0. A table
    without rows gives no rows. Other columns are ignored.
    """
    counts = collapse(docs).mapInArrow(count_terms, _COUNTS).repartition("lang", "term")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    kept = materialize(kept.where(F.col("docs") >= least_docs).drop("docs"), "terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = groups.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    # The share of a term that the source lacks.
    groups = materialize(groups.withColumn("zero", F.when(F.col("terms") > 0, F.expr(f"1 + {SCALE} DIV (total + terms)")).otherwise(1)), "groups")

    shares = kept.select("*", F.inline("sources")).join(groups, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})
    standing_out = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_gap("p", "q")).alias("value"))
    return _ranked(_pairs(shares, groups), "pair").unionByName(_ranked(standing_out, "term").where(F.col("rank") <= top_terms))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of every source from every other one of its language."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("zero").alias("item_zero"), F.col("total").alias("item_total"))
    neither = groups.join(others, "lang").where("source <> item").select("lang", "source", "item", F.expr(f"terms * {_gap('zero', 'item_zero')}").alias("value"))
    # Terms of one source, as if the other had none of them: one row for each distinct share.
    levels = shares.groupBy("lang", "source", "zero", "p").agg(F.count("*").alias("n")).join(others, "lang").where("source <> item")
    here = levels.groupBy("lang", "source", "item").agg(F.sum(F.expr(f"n * ({_gap('p', 'item_zero')} - {_gap('zero', 'item_zero')})")).alias("value"))
    there = levels.groupBy("lang", F.col("item").alias("source"), F.col("source").alias("item")).agg(
        F.sum(F.expr(f"n * ({_gap('item_zero', 'p')} - {_gap('item_zero', 'zero')})")).alias("value")
    )
    # Terms of both: what the lines above took for them is put right.
    both = shares.select("lang", "source", "terms", "p", "zero", F.inline("sources").alias("item", "item_n")).where("source <> item")
    both = both.join(others, ["lang", "item"]).withColumn("item_p", _share("item_n", "item_total"))
    put_right = f"{_gap('p', 'item_p')} - {_gap('p', 'item_zero')} - {_gap('zero', 'item_p')} + {_gap('zero', 'item_zero')}"
    both = both.groupBy("lang", "source", "item").agg(F.sum(F.expr(put_right)).alias("value"))
    parts = neither.unionByName(here).unionByName(there).unionByName(both)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
