"""Training-data jobs over one data folder: functions of (spark, data folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import divergence, exact, jaccard, mixing, nearest, packing, passages, quality, substrings, urls, vector_codes
from tripstar.llm import fingerprints as minhash
from tripstar.sources.tables import materialize, read_table


def exact_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact.exact_duplicates(read_table(spark, data, "documents"))


def mix_sources(spark: SparkSession, data: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix(read_table(spark, data, "documents"))


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = read_table(spark, data, "documents")
    return quality.score(docs, quality.fit(docs, read_table(spark, data, "labels")))


def pack_sequences(spark: SparkSession, data: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.pack_documents(read_table(spark, data, "documents"))


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard.near_duplicates(read_table(spark, data, "documents"))


def fingerprints(spark: SparkSession, data: str) -> DataFrame:
    """Fingerprints of each document and of an edited text, with how alike they are."""
    return minhash.fingerprint(read_table(spark, data, "documents"))


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return urls.judge(read_table(spark, data, "pages"))


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """How many words of each document repeat a long passage of an earlier one, and a digest of the rest."""
    return passages.remove_repeats(read_table(spark, data, "documents")).drop("kept")


def repeated_substrings(spark: SparkSession, data: str) -> DataFrame:
    """How many bytes of each document lie in long strings that occur elsewhere, and a digest of the rest."""
    return substrings.remove_repeats(read_table(spark, data, "documents")).drop("kept")


def source_divergence(spark: SparkSession, data: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that stand out in each."""
    return divergence.audit(read_table(spark, data, "documents"))


def compressed_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Each vector's code with its error, the errors of its label together, and a digest of the codebooks."""
    vectors = read_table(spark, data, "embeddings")
    codebooks = vector_codes.fit(vectors)
    coded = materialize(vector_codes.encode(vectors, codebooks), "codes")
    # Stored, so that Spark knows its size and can split a label with many vectors.
    labels = materialize(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def nearest_vectors(spark: SparkSession, data: str) -> DataFrame:
    """The five vectors most like every fiftieth one, by inner product."""
    return nearest.search(read_table(spark, data, "embeddings"), F.col("vec_id") % 50 == 0)
