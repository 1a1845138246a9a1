"""A keyed result table written by a streaming query, one folder per micro-batch.

Each micro-batch writes the rows it changed to ``<sink>/batch_id=<n>``,
overwriting that folder, so a batch replayed after a restart writes the same
rows again instead of adding them twice.  The current table is the newest
row per key over all batches.  Writes are plain Parquet appends in a shared
folder, which keeps the sink usable from any cluster without a table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, batch_id: int, sink: str) -> None:
    """Store one micro-batch's changed rows; replays overwrite the same folder."""
    df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def writer(sink: str):
    """A ``foreachBatch`` function writing into the changelog at ``sink``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, sink)

    return write


def latest(spark: SparkSession, sink: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The newest row per key over all batches written so far.

    ``max_by`` keeps one partial row per key before the shuffle, so reading
    the table costs one aggregation however many batches were written.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    rows = reader.parquet(sink)
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row"))
    return newest.select(*keys, *[F.col("__row." + c).alias(c) for c in values])
