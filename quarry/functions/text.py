"""Column expressions for text: splitting, counting and normalising.

They are built from Spark's own functions, so they stay inside generated code
and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_pieces(text: Column) -> Column:
    """Split at every single space the way ``String.split(" ")`` does.

    Leading and inner empty pieces are kept, trailing ones dropped: an empty
    text gives one empty piece, a text of only spaces gives none.  Tabs, form
    feeds and newlines do not separate.
    """
    trimmed = F.rtrim(text)
    return F.when((text != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def space_words(text: Column) -> Column:
    """The non-empty pieces between single spaces: the words of a line."""
    return F.filter(F.split(text, " "), lambda piece: piece != F.lit(""))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / F.lit(2)).cast("bigint")


def java_literal_pattern(needle: str) -> str:
    """A Java regex matching ``needle`` literally.

    Every character that is not a letter or digit is escaped; letters and
    digits are kept as they are, since an escaped digit would be a
    back-reference.
    """
    return "".join(c if c.isalnum() else "\\" + c for c in needle)


def count_overlapping(text: Column, needle: str) -> Column:
    """Occurrences of ``needle`` in ``text``, overlapping ones included.

    A zero-width look-ahead matches at every start position, so ``aa`` is
    found three times in ``aaaa``.
    """
    if not needle:
        raise ValueError("the needle must not be empty")
    return F.regexp_count(text, F.lit("(?=" + java_literal_pattern(needle) + ")")).cast("bigint")


def bracket_count(text: Column) -> Column:
    """Number of round brackets in ``text``."""
    return F.regexp_count(text, F.lit(r"[()]")).cast("bigint")


def brackets_balanced(text: Column) -> Column:
    """True when round-bracket depth never drops below zero and ends at zero.

    Other characters are ignored.  Once the depth goes negative it stays
    negative, so one fold over the brackets decides the result.
    """
    only_brackets = F.regexp_replace(text, r"[^()]", "")
    depth = F.aggregate(
        F.split(only_brackets, ""),
        F.lit(0),
        lambda acc, c: F.when(acc < 0, acc)
        .when(c == F.lit("("), acc + 1)
        .when(c == F.lit(")"), acc - 1)
        .otherwise(acc),
    )
    return F.when(only_brackets == F.lit(""), F.lit(True)).otherwise(depth == 0)


def snippet_tokens(text: Column) -> Column:
    """Tokens of a searchable document.

    Newlines become spaces, commas and full stops are deleted, the text is
    lower-cased, and the result is split at single spaces as in
    :func:`space_pieces`.  No stop words or stemming.
    """
    cleaned = F.lower(F.translate(text, "\n,.", " "))
    return space_pieces(cleaned)
