"""From raw documents to packed training sequences.

Each stage takes what the one before kept: documents of poor quality go, then exact
copies, then near copies; sources are mixed to their target weights, and what is
left is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.llm import exact, jaccard, mixing, packing, quality
from tripstar.sources.tables import materialize, read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    return quality.keep_good(docs, quality.fit(docs, read_table(spark, data, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    return jaccard.keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("drop poor quality", drop_poor_quality),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in a data folder."""
    docs = read_table(spark, data, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data), name.replace(" ", "-"))
    return docs
