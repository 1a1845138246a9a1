"""The billing, league and workout reports straight from folders of raw files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ingest, league, training, weblog
from quarry.sources.text import read_text_lines


def write_reports(spark: SparkSession, logs: str, matches: str, workouts: str, customers: DataFrame, out: str) -> None:
    """Read all files below three folders and write three reports and three quarantines below ``out``.

    ``logs`` holds access logs, ``matches`` league CSV files and ``workouts``
    JSON Lines.  Written are ``billing`` (``custId, bytes``), ``league``
    (``file, position, team, points``) and ``workouts`` (``sport, workouts,
    max_hr``), and under ``quarantine/<report>`` the lines that could not be
    read, with file and line number.  A rerun replaces all of them.
    """
    log_lines = read_text_lines(spark, logs, file_col="log_file")
    match_lines, workout_lines = read_text_lines(spark, matches), read_text_lines(spark, workouts)
    tables = {
        "billing": weblog.billing(weblog.usage_lines(log_lines), customers),
        "league": league.league_table(league.read_matches(match_lines)),
        "workouts": training.per_sport(training.records(workout_lines, training.WORKOUT_FIELDS)),
        "quarantine/billing": ingest.quarantined_lines(log_lines),
        "quarantine/league": league.bad_lines(match_lines),
        "quarantine/workouts": training.bad_lines(workout_lines),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")


def read_reports(spark: SparkSession, out: str) -> DataFrame:
    """The three written reports in one table: ``report, file, name, value``."""
    columns = {
        "billing": (F.lit(None), F.col("custId"), F.col("bytes")),
        "league": (F.col("file"), F.col("team"), F.col("points")),
        "workouts": (F.lit(None), F.col("sport"), F.col("max_hr")),
    }
    kinds = (("file", "string"), ("name", "string"), ("value", "bigint"))
    reports = [
        spark.read.parquet(f"{out}/{report}").select(F.lit(report).alias("report"), *[c.cast(kind).alias(name) for c, (name, kind) in zip(found, kinds)])
        for report, found in columns.items()
    ]
    return reduce(DataFrame.unionByName, reports)
