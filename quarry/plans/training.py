"""Workout queries over ``training_jsonl`` (raw JSON Lines with file and line number)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import models, training
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_jsonl")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.records(_lines(spark, data_dir), training.WORKOUT_FIELDS)


def read_training_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records with the union of fields found in the files."""
    return training.records(_lines(spark, data_dir))


def training_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred schema: position, field and type, alphabetical."""
    rows = training.schema_report(training.infer_fields(_lines(spark, data_dir)))
    return spark.createDataFrame(rows, "position int, field string, type string")


def bad_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither blank nor one JSON object."""
    return training.bad_lines(_lines(spark, data_dir))


def running_trainings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts whose sport is exactly ``running``."""
    return training.running(_records(spark, data_dir))


def training_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts and highest maxHR per sport as written."""
    return training.per_sport(_records(spark, data_dir))


def training_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts, minutes, mean average and peak heart rate per user."""
    return training.per_user(_records(spark, data_dir))


def sport_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sport of every held-out workout (line number divisible by 5)."""
    return models.sport_classifier(_records(spark, data_dir))
