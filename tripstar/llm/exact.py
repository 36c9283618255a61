"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Sorting the distinct blocks gives each
an integer name; names of adjacent blocks form pairs, whose distinct values are
sorted and named in turn, until one name stands for the whole text. Equal names
mean equal texts, whatever any hash says.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripstar.sources.tables import materialize

BLOCK_CHARS = 4096


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased; null is empty."""
    return F.coalesce(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def rank_names(values: DataFrame) -> DataFrame:
    """Distinct rows of ``values`` with ``name``: their position when sorted by hash and value.

    Rows are range partitioned by the hash, whose samples stay small however long
    the values are; a row's position is its place in its partition
    plus the sizes of the partitions before it (one row per partition).
    """
    cols = values.columns
    hashed = values.distinct().withColumn("_hash", F.xxhash64(*cols))
    ordered = hashed.repartitionByRange("_hash").sortWithinPartitions("_hash", *cols).drop("_hash")
    placed = materialize(ordered.withColumn("_at", F.monotonically_increasing_id()), "names")
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    name = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("_part", part).join(offsets, "_part").select(*cols, name.alias("name"))


def name_texts(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``n_blocks`` and ``name`` for rows of (doc_id, text).

    Two texts are equal exactly if both their block counts and names are.
    """
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    cut = texts.select("doc_id", blocks.alias("blocks")).select(
        "doc_id", F.size("blocks").alias("n_blocks"), F.posexplode("blocks").alias("at", "block")
    )
    named = cut.join(rank_names(cut.select("block")), "block")
    level = materialize(named.select("doc_id", "n_blocks", F.col("n_blocks").alias("left"), "at", "name"), "blocks")
    most = level.agg(F.max("left")).first()[0] or 1
    whole = level.where("left = 1")
    while most > 1:
        side = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
        pairs = (
            level.where("left > 1")
            .groupBy("doc_id", "n_blocks", "left", F.floor(F.col("at") / 2).alias("at"))
            .agg(side(0).alias("a"), F.coalesce(side(1), F.lit(-1)).alias("b"))
        )
        named = pairs.join(rank_names(pairs.select("a", "b")), ["a", "b"])
        left = F.ceil(F.col("left") / 2).cast("int").alias("left")
        level = materialize(named.select("doc_id", "n_blocks", left, "at", "name"), "blocks")
        whole = whole.unionByName(level.where("left = 1"))
        most = (most + 1) // 2
    return whole.select("doc_id", "n_blocks", "name")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest ``doc_id`` stays. ``doc_id`` must be
    unique and not null; an empty table gives an empty result; other columns are
    ignored, whatever their names.

    A text whose length and checksum occur once equals no other, so only the
    others are cut into blocks and named.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    marks = [F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("mark")]
    repeated = texts.groupBy(*marks).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = materialize(repeated, "repeated")  # stored, so that the join can split a very frequent text
    suspects = texts.select("*", *marks).join(repeated, ["n_bytes", "mark"], "left_semi").select("doc_id", "text")
    named = materialize(name_texts(materialize(suspects, "suspects")), "identities")
    groups = named.groupBy("n_blocks", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = named.join(groups.where("group_size > 1"), ["n_blocks", "name"]).select("doc_id", "keep_id", "group_size")
    keep = F.coalesce("keep_id", "doc_id")
    return (
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            keep.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (keep == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when equal texts are reduced to one."""
    dropped = exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
