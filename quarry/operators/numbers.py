"""Integer column jobs: prime factorisation, factor histograms, sums of squares.

Values repeat heavily, so each job first counts copies per distinct value
(partial aggregation collapses repeats before the shuffle) and factorises
every distinct value once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import prime_factors


def value_copies(numbers: DataFrame, col: str = "n") -> DataFrame:
    """Distinct values of at least 2 with the number of rows holding each.

    The counted values are dealt over the session's shuffle partitions: they
    are few bytes but costly to factorise, and adaptive execution would
    otherwise pack them into a single task by size.
    """
    counted = numbers.where(F.col(col) >= 2).groupBy(F.col(col).alias("n")).agg(F.count(F.lit(1)).alias("copies"))
    return counted.repartition(int(numbers.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def factor_table(numbers: DataFrame, col: str = "n") -> DataFrame:
    """``n, factors, copies``: prime factors (ascending, with multiplicity) per distinct value.

    The factor array comes out of a one-element generator, so later
    expressions that read it several times do not factorise again.
    """
    counted = value_copies(numbers, col)
    return counted.select("n", F.explode(F.array(prime_factors(F.col("n")))).alias("factors"), "copies")


def factor_histogram(numbers: DataFrame, col: str = "n") -> DataFrame:
    """Per prime: total multiplicity over all rows, and rows divisible by it."""
    factored = factor_table(numbers, col)
    per_prime = factored.select(
        "copies",
        F.inline(
            F.transform(
                F.array_distinct("factors"),
                lambda p: F.struct(
                    p.alias("prime"), F.size(F.filter("factors", lambda f: f == p)).alias("multiplicity")
                ),
            )
        ),
    )
    return per_prime.groupBy("prime").agg(
        F.sum(F.col("multiplicity") * F.col("copies")).cast("bigint").alias("occurrences"),
        F.sum("copies").cast("bigint").alias("numbers"),
    )


def sum_of_squares(numbers: DataFrame, col: str = "n") -> DataFrame:
    """Exact sum of squares as ``decimal(38,0)`` and the count of non-null values."""
    value = F.col(col).cast("decimal(38,0)")
    return numbers.agg(
        F.coalesce(F.sum(value * value), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
        F.count(F.col(col)).alias("rows"),
    )
