"""Queries over the integer column ``numbers.n``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import numbers
from quarry.sources.tables import read_table


def number_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prime factors and copies of every distinct value of at least 2."""
    return numbers.factor_table(read_table(spark, data_dir, "numbers"))


def sum_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of squares of all non-null values."""
    return numbers.sum_of_squares(read_table(spark, data_dir, "numbers"))


def factor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total multiplicity and divisible rows per prime."""
    return numbers.factor_histogram(read_table(spark, data_dir, "numbers"))
