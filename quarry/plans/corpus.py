"""Corpus queries over ``article_lines`` (``file, line_no, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import corpus
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_lines")


def article_corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, words, characters, DisCo occurrences and lines without DisCo."""
    return corpus.corpus_report(_lines(spark, data_dir))


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten lines in file and line order."""
    return corpus.first_lines(_lines(spark, data_dir), 10)


def lines_with_needle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines containing DisCo."""
    return corpus.lines_with(_lines(spark, data_dir))


def lines_without_needle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines not containing DisCo anywhere."""
    return corpus.lines_without(_lines(spark, data_dir))


def lines_not_equal_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines other than those consisting of DisCo alone."""
    return corpus.lines_not_equal(_lines(spark, data_dir))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct word."""
    return corpus.word_frequencies(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words."""
    return corpus.top_words(_lines(spark, data_dir), 20)


def needle_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, lines with DisCo and DisCo occurrences per file."""
    return corpus.needle_count_per_file(_lines(spark, data_dir))


def balanced_parens_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracket balance and bracket count of every line."""
    return corpus.balanced_parens(_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with at least 0.1% of all occurrences, counted in bounded memory."""
    return corpus.frequent_words(_lines(spark, data_dir))
