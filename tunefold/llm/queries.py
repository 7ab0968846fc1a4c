"""Corpus jobs over stored tables: (session, folder of tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tunefold.llm import (
    byte_bpe, collocations, fingerprints, language_profiles, licence_notices, likelihood_filter, line_dedup,
    neighbour_quality, pivot_permutation, source_mix, spelling_variants, url_rules, warc_zst,
)
from tunefold.llm.common import table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the multilingual byte vocabulary, from ``TOKENIZER_DIR`` unless a folder is given."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that occurred before, exactly or within two edits."""
    return line_dedup.without_repeated_lines(table(spark, root, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts, likelihood ratio against texts labelled as good, and verdict for every document."""
    docs, trusted = table(spark, root, "documents"), likelihood_filter.trusted_sample(table(spark, root, "labels"))
    return likelihood_filter.judge_quality(docs, likelihood_filter.learn_ratios(docs, trusted))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's URL."""
    return url_rules.judge_urls(table(spark, root, "pages"))


def source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    return source_mix.mixed_sizes(table(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    return byte_bpe.round_trip_digests(table(spark, root, "documents"), vocabulary())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from the votes of similar labelled ones."""
    return neighbour_quality.predicted_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to compressed WARC archives and read back."""
    return warc_zst.archived_pages(table(spark, root, "pages"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return pivot_permutation.linked_vectors(table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return language_profiles.predicted_languages(table(spark, root, "documents"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return fingerprints.near_duplicates(table(spark, root, "documents"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: where the usual phrases stand, and what the strictest licence asks."""
    return licence_notices.licence_labels(table(spark, root, "documents"))


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every frequent word with its neighbours one letter apart and the spelling it goes back to."""
    return spelling_variants.spelling_variants(table(spark, root, "documents"))


def phrase_mining(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words occur together far more often than by chance."""
    return collocations.collocations(table(spark, root, "documents"))
