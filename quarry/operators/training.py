"""Workout records from JSON Lines (``file, line_no, line``).

A line is a record when it parses as exactly one JSON object; blank lines are
skipped and anything else is malformed and set aside.  Parsing uses Spark's
variant type, so records with any key order, escapes or raw UTF-8 are read
without a Python worker, and the schema is inferred by a distributed
aggregate (``schema_of_variant_agg``) rather than by sampling on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blank: empty or white space only.  Object: one JSON object, surrounded by
# JSON white space at most (the variant parser alone would accept trailing
# text after the object).
_BLANK = r"^\s*\z"
_OBJECT_SHAPE = r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*\z"

# Field types of the workout records as the inference reports them.
WORKOUT_FIELDS = [
    ("averageHR", "bigint"),
    ("comment", "string"),
    ("device", "string"),
    ("length", "bigint"),
    ("maxHR", "bigint"),
    ("sportType", "string"),
    ("userId", "bigint"),
]


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once per row, however often later steps use it.

    Spark copies a plain expression into every column and filter that refers to
    it; the value of a one-element generator is not copied.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``__v`` (the parsed object or null) and ``kind``: record, blank or malformed.

    Only text shaped ``{...}`` is parsed.  The parser stops after the first
    value, so the line is read as the first element of a list that must have
    exactly one more, the line's own checksum: a second object or any trailing
    text breaks that, and no line can hold its own checksum.  An object that
    names a key twice is malformed.
    """
    line, mark, wrapped = F.col("line"), F.md5("line"), F.col("__wrapped")
    text = F.concat(F.lit("["), F.when(line.rlike(_OBJECT_SHAPE), line), F.lit(',"'), mark, F.lit('"]'))
    alone = (F.try_variant_get(wrapped, "$[1]", "string") == mark) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    parsed = _once(lines, "__wrapped", F.try_parse_json(text))
    with_v = _once(parsed, "__v", F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))).drop("__wrapped")
    kind = (
        F.when(F.col("__v").isNotNull(), F.lit("record"))
        .when(line.rlike(_BLANK), F.lit("blank"))
        .otherwise(F.lit("malformed"))
    )
    return with_v.withColumn("kind", kind)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor one JSON object."""
    return classify(lines).where(F.col("kind") == F.lit("malformed")).select("file", "line_no", "line")


def infer_fields(lines: DataFrame) -> list[tuple[str, str]]:
    """The union of fields over all records with their types, alphabetical.

    One distributed aggregate merges the types of each field; only one row for
    each field name comes back to the driver.  Fields without any value are
    strings, and nested objects are read as their JSON text.
    """
    records = classify(lines).where(F.col("kind") == F.lit("record")).select("__v")
    members = records.lateralJoin(lines.sparkSession.tvf.variant_explode(F.col("__v").outer()))
    found = members.groupBy("key").agg(F.schema_of_variant_agg("value").alias("type")).collect()
    kinds = {r["key"]: r["type"].lower() for r in found}
    return sorted((name, "string" if kind == "void" or "object<" in kind else kind) for name, kind in kinds.items())


def _path(name: str) -> str:
    quote = "'" if '"' in name else '"'
    return f"$[{quote}{name}{quote}]"


def records(lines: DataFrame, fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """``file, line_no`` and one column per field; absent keys and JSON nulls are null."""
    fields = infer_fields(lines) if fields is None else fields
    typed = classify(lines).where(F.col("kind") == F.lit("record"))
    cols = [F.try_variant_get("__v", _path(name), kind).alias(name) for name, kind in fields]
    return typed.select("file", "line_no", *cols)


def schema_report(fields: list[tuple[str, str]]) -> list[tuple[int, str, str]]:
    """``(position, field, type)`` rows for an inferred field list."""
    return [(i + 1, name, kind) for i, (name, kind) in enumerate(sorted(fields))]


def per_sport(recs: DataFrame) -> DataFrame:
    """Workouts and the highest non-null maxHR per sport as written (null sport is a group)."""
    return recs.groupBy(F.col("sportType").alias("sport")).agg(
        F.count(F.lit(1)).alias("workouts"), F.max("maxHR").cast("bigint").alias("max_hr")
    )


def per_user(recs: DataFrame) -> DataFrame:
    """Workouts, minutes, mean average heart rate and peak heart rate per user."""
    return (
        recs.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("workouts"),
            F.sum("length").cast("bigint").alias("total_length"),
            F.avg("averageHR").cast("double").alias("mean_avg_hr"),
            F.max("maxHR").cast("bigint").alias("max_hr"),
        )
    )


def select_workouts(recs: DataFrame, predicate: str) -> DataFrame:
    """Workouts satisfying a SQL predicate over the record fields, e.g. ``"sportType = 'running'"``.

    The predicate goes through Spark's SQL parser, so it can be supplied as
    configuration rather than code.
    """
    return recs.where(predicate).select("file", "line_no", "userId", "length", "maxHR", "averageHR", "comment")


def running(recs: DataFrame) -> DataFrame:
    """Workouts whose sport is exactly ``running`` (case-sensitive)."""
    return select_workouts(recs, "sportType = 'running'")
