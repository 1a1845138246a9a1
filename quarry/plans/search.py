"""Search queries over ``snippets`` (``doc_id, text``).

The example searches use the terms ``of`` and ``the``; each function takes
them as parameters with those defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import search
from quarry.session import fresh_dir
from quarry.sources.tables import read_table

W1, W2 = "of", "the"


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.tokenize(read_table(spark, data_dir, "snippets"))


def tokenize_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token list of every document with a text."""
    return _tokens(spark, data_dir)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat inverted index: occurrences of each term in each document."""
    return search.term_frequencies(_tokens(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term, its (document, frequency) postings."""
    return search.inverted_index(search.term_frequencies(_tokens(spark, data_dir)))


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat positional index: every token with its position."""
    return search.token_positions(_tokens(spark, data_dir))


def positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term, one (document, position) posting per occurrence."""
    return search.positional_index(search.token_positions(_tokens(spark, data_dir)))


def term_lookup(spark: SparkSession, data_dir: str, term: str = W2) -> DataFrame:
    """Documents holding ``term`` as given, with its frequency."""
    return search.term_lookup(_tokens(spark, data_dir), term)


def two_term_search(spark: SparkSession, data_dir: str, w1: str = W1, w2: str = W2) -> DataFrame:
    """Documents holding both terms, scored by the product of their frequencies."""
    return search.two_term_search(_tokens(spark, data_dir), w1, w2)


def search_min_tf_score(spark: SparkSession, data_dir: str, w1: str = W1, w2: str = W2) -> DataFrame:
    """Two-term search with the caller's score: the smaller frequency."""
    found = search.two_term_search(_tokens(spark, data_dir), w1, w2, score=lambda a, b: F.least(a, b))
    return found.select("doc_id", "score")


def search_first_position(spark: SparkSession, data_dir: str, w1: str = W1, w2: str = W2) -> DataFrame:
    """Positions of ``w2`` scored against the first position of ``w1``."""
    return search.first_position_search(_tokens(spark, data_dir), w1, w2)


def phrase_search(spark: SparkSession, data_dir: str, w1: str = W1, w2: str = W2) -> DataFrame:
    """Every position where ``w2`` directly follows ``w1``."""
    return search.phrase_search(_tokens(spark, data_dir), w1, w2)


def bigram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every adjacent token pair."""
    return search.bigram_frequencies(_tokens(spark, data_dir))


def duplicate_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts shared by several documents."""
    return search.duplicate_texts(read_table(spark, data_dir, "snippets"))


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both indexes, then summarise the stored term-frequency table per term."""
    tf_path, _ = search.write_indexes(_tokens(spark, data_dir), fresh_dir(spark, "search-index"))
    return search.index_summary(spark.read.parquet(tf_path))


def stored_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index once and answer four two-term searches from it."""
    tf_path, pos_path = search.write_indexes(_tokens(spark, data_dir), fresh_dir(spark, "search-index"))
    searches = [("of", "the"), ("data", "is"), ("the", "the"), ("the", "unicorn")]
    return search.search_stored(spark.read.parquet(tf_path), spark.read.parquet(pos_path), searches)


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most relevant documents for each of several free-text searches."""
    searches = ["data", "which data can", "Café, ACME-9", "the unicorn", "the more the data"]
    return search.ranked_search(_tokens(spark, data_dir), searches, 10)
