"""Structured Streaming jobs over raw lines arriving as files.

Sources are folders (or globs) of Parquet files holding raw lines with the
same columns as the batch tables: ``log_file, line_no, line`` for access
logs and ``file, line_no, line`` for other text.  Every job keeps its
progress and state in ``checkpoint`` (a shared folder), so stopping it and
starting it again with the same checkpoint resumes where it stopped: files
already read are not read again and state is restored.

Sinks are changelogs (see :mod:`quarry.streaming.changelog`) except for the
de-duplicated log copy, which is an append-only Parquet file sink.

Each ``start_*`` function returns the running query; ``trigger_once`` runs
until everything available at start is processed (``availableNow``), which is
how a scheduled incremental job runs, and otherwise polls every
``interval``.  The keyword ``state_partitions`` picks the number of state
partitions for a new checkpoint (default: the session's shuffle partitions);
``max_files_per_trigger`` bounds the files read per micro-batch.

State notes for large deployments: de-duplication by file position keeps
every position seen, because re-shipped files may arrive any time later;
that state grows with the log and belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).  Aggregation state is
bounded by the number of keys (hours, words, teams, sports, customers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.timestamps import hour_start
from quarry.operators import corpus, league, training, weblog
from quarry.streaming import changelog

LOG_SCHEMA = "log_file string, line_no bigint, line string"
LINE_SCHEMA = "file string, line_no bigint, line string"


def read_lines(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(
    df: DataFrame,
    checkpoint: str,
    name: str,
    output_mode: str = "update",
    foreach_batch=None,
    sink_path: str | None = None,
    trigger_once: bool = True,
    interval: str = "30 seconds",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets its state and shuffle partitions.

    Spark fixes that number on a checkpoint's first start and keeps it in the
    checkpoint, so it only matters for a new checkpoint; the session setting
    is restored once the query has started.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).queryName(name)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    else:
        w = w.format("parquet").option("path", sink_path)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime=interval)
    if not state_partitions:
        return w.start()
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return w.start()
    finally:
        spark.conf.set(key, previous)


def start_log_dedup(
    spark: SparkSession, source: str, checkpoint: str, sink: str, trigger_once: bool = True, **kw
) -> StreamingQuery:
    """Append each log position once, whatever the number of deliveries."""
    lines = read_lines(spark, source, LOG_SCHEMA, kw.get("max_files_per_trigger"))
    unique = lines.dropDuplicates(["log_file", "line_no"])
    return _start(
        unique,
        checkpoint,
        "log_dedup",
        output_mode="append",
        sink_path=sink,
        trigger_once=trigger_once,
        state_partitions=kw.get("state_partitions"),
    )


def start_hourly_bytes(
    spark: SparkSession, source: str, checkpoint: str, sink: str, trigger_once: bool = True, **kw
) -> StreamingQuery:
    """GET requests and bytes per UTC hour of request time; late lines join their own hour.

    No watermark: a line written days late still updates its hour, and the
    state holds one row per hour seen.
    """
    lines = read_lines(spark, source, LOG_SCHEMA, kw.get("max_files_per_trigger"))
    gets = (
        weblog.well_formed_requests(lines)
        .where(F.col("method") == F.lit("GET"))
        .where("ts is not null and amount is not null")
        .select("log_file", "line_no", "ts", "amount")
        .dropDuplicates(["log_file", "line_no"])
    )
    hourly = gets.groupBy(hour_start(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("amount").cast("bigint").alias("bytes")
    )
    return _start(
        hourly,
        checkpoint,
        "hourly_bytes",
        foreach_batch=changelog.writer(sink),
        trigger_once=trigger_once,
        state_partitions=kw.get("state_partitions"),
    )


def start_word_counts(
    spark: SparkSession, source: str, checkpoint: str, sink: str, trigger_once: bool = True, **kw
) -> StreamingQuery:
    """Running count of every word of arriving article lines."""
    lines = read_lines(spark, source, LINE_SCHEMA, kw.get("max_files_per_trigger"))
    counts = corpus.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start(
        counts,
        checkpoint,
        "word_counts",
        foreach_batch=changelog.writer(sink),
        trigger_once=trigger_once,
        state_partitions=kw.get("state_partitions"),
    )


def start_training_max_hr(
    spark: SparkSession, source: str, checkpoint: str, sink: str, trigger_once: bool = True, **kw
) -> StreamingQuery:
    """Running workout count and highest maxHR per sport, with the fixed record schema."""
    lines = read_lines(spark, source, LINE_SCHEMA, kw.get("max_files_per_trigger"))
    recs = training.records(lines, training.WORKOUT_FIELDS)
    per_sport = training.per_sport(recs)
    return _start(
        per_sport,
        checkpoint,
        "training_max_hr",
        foreach_batch=changelog.writer(sink),
        trigger_once=trigger_once,
        state_partitions=kw.get("state_partitions"),
    )


def start_billing(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    checkpoint: str,
    sink: str,
    trigger_once: bool = True,
    **kw,
) -> StreamingQuery:
    """Running billed bytes per known customer; each log position counts once, across restarts."""
    lines = read_lines(spark, source, LOG_SCHEMA, kw.get("max_files_per_trigger"))
    usage = (
        weblog.well_formed_requests(lines)
        .where(F.col("method") == F.lit("GET"))
        .select(
            "log_file",
            "line_no",
            weblog.path_customer_id(F.col("path")).alias("custId"),
            "amount",
        )
        .where("custId is not null and amount is not null")
        .dropDuplicates(["log_file", "line_no"])
    )
    known = usage.join(customers.select("custId").distinct(), "custId", "left_semi")
    totals = known.groupBy("custId").agg(F.sum("amount").cast("bigint").alias("bytes"))
    return _start(
        totals,
        checkpoint,
        "billing",
        foreach_batch=changelog.writer(sink),
        trigger_once=trigger_once,
        state_partitions=kw.get("state_partitions"),
    )


def start_active_customers(
    spark: SparkSession, source: str, customers: DataFrame, checkpoint: str, sink: str, trigger_once: bool = True, **kw
) -> StreamingQuery:
    """Note each known customer when its first usage line arrives; the state holds one id per customer."""
    lines = read_lines(spark, source, LOG_SCHEMA, kw.get("max_files_per_trigger"))
    ids = weblog.well_formed_requests(lines).where(F.col("method") == F.lit("GET")).select(weblog.path_customer_id(F.col("path")).alias("custId"))
    known = ids.where(F.col("custId").isNotNull()).join(customers.select("custId").distinct(), "custId", "left_semi")
    return _start(
        known.dropDuplicates(["custId"]),
        checkpoint,
        "active_customers",
        output_mode="append",
        foreach_batch=changelog.writer(sink),
        trigger_once=trigger_once,
        state_partitions=kw.get("state_partitions"),
    )


def read_passive_customers(spark: SparkSession, customers: DataFrame, sink: str) -> DataFrame:
    """Customers that no usage line has named so far, one row each."""
    return customers.distinct().join(spark.read.parquet(sink).select("custId"), "custId", "left_anti")


def _league_batch_writer(match_sink: str, table_sink: str):
    """Stores changed matches, then recomputes the standings of the files they touch."""

    def write(changed: DataFrame, batch_id: int) -> None:
        changelog.write_batch(changed, batch_id, match_sink)
        spark = changed.sparkSession
        touched = changed.select("file").distinct()
        matches = changelog.latest(spark, match_sink, ["file", "match_id"]).join(touched, "file", "left_semi")
        table = league.league_table(matches).groupBy("file").agg(
            F.collect_list(F.struct("team", "points")).alias("standings")
        )
        changelog.write_batch(table, batch_id, table_sink)

    return write


def start_league_table(
    spark: SparkSession, source: str, checkpoint: str, match_sink: str, table_sink: str, trigger_once: bool = True, **kw
) -> StreamingQuery:
    """League points per file and team from arriving match lines.

    State keeps, per (file, match_id), the valid line with the smallest line
    number seen so far, so a line arriving late with a smaller number replaces
    the one counted before.  Each micro-batch recomputes only the seasons
    whose matches changed and stores each season's whole table as one row,
    so a team that no longer appears in a season's valid matches drops out.
    """
    lines = read_lines(spark, source, LINE_SCHEMA, kw.get("max_files_per_trigger"))
    best = league.match_lines(lines).groupBy("file", "match_id").agg(
        F.min(F.struct("line_no", "home_team", "away_team", "home_goals", "away_goals", "audience")).alias("m")
    )
    flat = best.select(
        "file",
        "match_id",
        F.col("m.line_no").alias("line_no"),
        F.col("m.home_team").alias("home_team"),
        F.col("m.away_team").alias("away_team"),
        F.col("m.home_goals").alias("home_goals"),
        F.col("m.away_goals").alias("away_goals"),
        F.col("m.audience").alias("audience"),
    )
    return _start(
        flat,
        checkpoint,
        "league_table",
        foreach_batch=_league_batch_writer(match_sink, table_sink),
        trigger_once=trigger_once,
        state_partitions=kw.get("state_partitions"),
    )


def start_bad_match_lines(
    spark: SparkSession, source: str, checkpoint: str, sink: str, trigger_once: bool = True, **kw
) -> StreamingQuery:
    """Set arriving lines that cannot be read as a match aside, each position once, with the reason."""
    lines = read_lines(spark, source, LINE_SCHEMA, kw.get("max_files_per_trigger"))
    return _start(
        league.bad_lines(lines),
        checkpoint,
        "bad_match_lines",
        output_mode="append",
        sink_path=sink,
        trigger_once=trigger_once,
        state_partitions=kw.get("state_partitions"),
    )


def read_latest(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The current contents of a changelog sink."""
    return changelog.latest(spark, sink, keys)


def read_league_table(spark: SparkSession, table_sink: str) -> DataFrame:
    """``file, team, points`` from the newest standings of every season."""
    seasons = changelog.latest(spark, table_sink, ["file"])
    return seasons.select("file", F.inline("standings")).select("file", "team", "points")
