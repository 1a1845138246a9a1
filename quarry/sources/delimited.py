"""Headerless, unquoted comma-separated lines read by position.

The files arrive as a table of raw lines (``file, line_no, line``) or as text
files; either way a line's fields are its parts split at every comma, with
quotes as ordinary characters and nothing trimmed.  Lines too short for a
record are set aside rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"


def fields(line: Column, sep: str = ",") -> Column:
    """All parts of ``line`` between separators, empty ones included."""
    return F.split(line, "\\" + sep if sep in ".|()[]{}^$*+?\\" else sep, -1)


def field(parts: Column, n: int) -> Column:
    """Field ``n`` counted from 1, null when the line is shorter."""
    return F.get(parts, n - 1)


def is_digits(text: Column) -> Column:
    """True for a non-empty run of ASCII digits."""
    return F.coalesce(text.rlike(DIGITS), F.lit(False))


def digits_as_int(text: Column) -> Column:
    """The integer value of a digit run, null for anything else or overflow."""
    return F.when(is_digits(text), text.try_cast("int"))


def positional(lines: DataFrame, names: list[str], min_fields: int, line_col: str = "line") -> DataFrame:
    """Rows with at least ``min_fields`` fields, named by position.

    Extra fields are dropped; missing trailing fields (beyond ``min_fields``)
    are null.
    """
    parts = fields(F.col(line_col))
    keep = [c for c in lines.columns if c != line_col]
    with_parts = lines.select(*keep, parts.alias("__parts"))
    return with_parts.where(F.size("__parts") >= min_fields).select(
        *keep, *[field(F.col("__parts"), i + 1).alias(name) for i, name in enumerate(names)]
    )
