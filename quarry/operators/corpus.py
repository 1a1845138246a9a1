"""Corpus statistics over article lines (``file, line_no, line``).

Words are the pieces between single spaces; counts never normalise case,
punctuation or Unicode.  Every statistic is a per-line expression summed
with partial aggregation, so a corpus of any size is one pass and one small
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    bracket_count,
    brackets_balanced,
    count_overlapping,
    space_pieces,
    space_words,
    utf16_length,
)

NEEDLE = "DisCo"


def corpus_report(lines: DataFrame, needle: str = NEEDLE) -> DataFrame:
    """One row: lines, words, UTF-16 characters, needle occurrences, lines kept."""
    line = F.col("line")
    zero = F.lit(0).cast("bigint")
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.size(space_pieces(line))).cast("bigint"), zero).alias("words"),
        F.coalesce(F.sum(utf16_length(line)).cast("bigint"), zero).alias("chars"),
        F.coalesce(F.sum(count_overlapping(line, needle)).cast("bigint"), zero).alias("disco"),
        F.count(F.when(~line.contains(needle), 1)).alias("kept"),
    )


def lines_with(lines: DataFrame, needle: str = NEEDLE) -> DataFrame:
    return lines.where(F.col("line").contains(needle)).select("file", "line_no", "line")


def lines_without(lines: DataFrame, needle: str = NEEDLE) -> DataFrame:
    return lines.where(~F.col("line").contains(needle)).select("file", "line_no", "line")


def lines_not_equal(lines: DataFrame, word: str = NEEDLE) -> DataFrame:
    return lines.where(F.col("line") != F.lit(word)).select("file", "line_no", "line")


def first_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines in (file, line_no) order: a top-k, not a full sort."""
    return lines.orderBy("file", "line_no").limit(n).select("file", "line_no", "line")


def words(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(space_words(F.col("line"))).alias("word"))


def word_frequencies(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct word; frequent words are pre-counted map-side."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order."""
    top = word_frequencies(lines).orderBy(F.desc("n"), F.asc("word")).limit(k)
    order = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(order).cast("int").alias("position"), "word", "n")


def needle_count_per_file(lines: DataFrame, needle: str = NEEDLE) -> DataFrame:
    line: Column = F.col("line")
    return lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(line.contains(needle), 1)).alias("lines_with"),
        F.sum(count_overlapping(line, needle)).cast("bigint").alias("occurrences"),
    )


def balanced_parens(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    return lines.select("file", "line_no", brackets_balanced(line).alias("balanced"), bracket_count(line).alias("brackets"))


#: Partial sketches that are merged before the last one, so that no task merges those of every partition.
SKETCH_GROUPS = 64


def frequent_words(lines: DataFrame, share: float = 0.001, slack: float = 0.0001) -> DataFrame:
    """Words occurring at least ``share`` of all words, with estimated counts.

    Counts come from frequent-items sketches, whose memory never depends on
    the vocabulary.  A sketch that tracks ``m`` words is off by less than
    ``3.5 / m`` of all words, which is kept below half of ``slack``; every word
    at ``share`` is reported and none below ``share - slack``.
    """
    tracked, most = int(7 / slack), int(1 / (share - slack)) + 1
    partial = (
        words(lines)
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part"))
        .agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("n"))
    )
    # Grouped by a constant, so that no words give no row.
    whole = partial.groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("total"))
    top = whole.select("total", F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("top"))
    enough = F.col("top.count") >= (share - slack / 2) * F.col("total")
    return top.where(enough).select(F.col("top.item").alias("word"), F.col("top.count").alias("n_est"))
