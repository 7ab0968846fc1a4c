"""From raw documents to token ids: language, repeated lines, near copies, source mix, encoding.

Every stage gets what the stage before it kept, as a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.llm import byte_bpe, fingerprints, language_profiles, line_dedup, source_mix
from tunefold.llm.common import table, written
from tunefold.llm.queries import vocabulary


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents show.

    Very short texts that have letters stay: they are too short to tell.
    """
    return language_profiles.in_known_language(docs, language_profiles.learn_profiles(docs))


def new_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that occurred before, and drop documents of which nothing but white space is left."""
    cut = line_dedup.without_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies, and all that have no id."""
    return fingerprints.first_of_each_group(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    return source_mix.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every document."""
    return byte_bpe.encode_documents(docs, vocabulary())


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", new_lines),
    ("simhash_dedup", distinct_documents),
    ("source_mix", weighted_sources),
    ("byte_bpe", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
