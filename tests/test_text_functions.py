"""Column expressions for text, checked on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions import text


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line, pieces",
    [
        ("", [""]),
        ("   ", []),
        (" a", ["", "a"]),
        ("a  b", ["a", "", "b"]),
        ("a b  ", ["a", "b"]),
        ("a\tb\fc", ["a\tb\fc"]),
        ("one", ["one"]),
    ],
)
def test_space_pieces_follow_java_split(spark, line, pieces):
    assert _one(spark, text.space_pieces, line) == pieces


def test_space_words_drop_empty_pieces(spark):
    assert _one(spark, text.space_words, "  Is is. is  ") == ["Is", "is.", "is"]


def test_utf16_length_counts_surrogates(spark):
    assert _one(spark, text.utf16_length, "a😀b") == 4
    assert _one(spark, text.utf16_length, "") == 0
    assert _one(spark, text.utf16_length, "äé") == 2


@pytest.mark.parametrize(
    "line, needle, count",
    [
        ("aaaa", "aa", 3),
        ("DisCoDisCo x DisCo", "DisCo", 3),
        ("disco", "DisCo", 0),
        ("a.b.c", ".", 2),
        ("(x)(y)", ")(", 1),
        ("", "##", 0),
        ("####", "##", 3),
        ("a1a1a", "a1a", 2),
    ],
)
def test_count_overlapping(spark, line, needle, count):
    assert _one(spark, lambda c: text.count_overlapping(c, needle), line) == count


def test_count_overlapping_rejects_empty_needle():
    with pytest.raises(ValueError):
        text.count_overlapping(F.col("x"), "")


@pytest.mark.parametrize(
    "line, balanced",
    [("", True), ("no brackets", True), ("(a(b)c)", True), (")(", False), ("((", False), ("())(()", False), ("(()())", True)],
)
def test_brackets_balanced(spark, line, balanced):
    assert _one(spark, text.brackets_balanced, line) is balanced


def test_bracket_count(spark):
    assert _one(spark, text.bracket_count, "(a)(b") == 3


@pytest.mark.parametrize(
    "doc, tokens",
    [
        ("Hello, World.", ["hello", "world"]),
        ("a\nb", ["a", "b"]),
        ("", [""]),
        ("   ", []),
        (" DATA  base ", ["", "data", "", "base"]),
        ("tab\there", ["tab\there"]),
    ],
)
def test_snippet_tokens(spark, doc, tokens):
    assert _one(spark, text.snippet_tokens, doc) == tokens
