"""Client sessions from the log stream, each written once, when it is closed.

Log files arrive in the order of the date that ends their names.  That date,
not the clients' clocks, moves the watermark: a request may reach the log up to
:data:`LATENESS` after it was made, so once files of a date have been read, no
session that ended earlier than that and a gap before it can grow.  Such
sessions are written and leave the state, which holds open sessions alone.

Clients are dealt into :data:`BUCKETS`, and the open sessions of a bucket are one
state: a batch costs a few calls of Python, however many clients there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from quarry.functions.timestamps import from_seconds, seconds_of
from quarry.operators.ingest import file_day
from quarry.operators.weblog import well_formed_requests
from quarry.operators.weblog_reports import SESSION_GAP_SECONDS as GAP
from quarry.streaming.jobs import LOG_SCHEMA, _start, read_lines

#: Hours before the start of its file's date at which a request is still in time.
LATENESS = 12
#: Groups of clients that share a state; a checkpoint keeps to the number it began with.
BUCKETS = 256
FIELDS = ["client", "start", "end", "requests", "bytes"]
STATE = "client array<string>, start array<bigint>, end array<bigint>, requests array<bigint>, bytes array<bigint>"
SESSION = "client string, start timestamp_ntz, end timestamp_ntz, requests bigint, bytes bigint"


def join_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    """Join pieces of a client's sessions between which no more than a gap lies."""
    pieces = pieces.sort_values(["client", "start"], ignore_index=True)
    reached = pieces.groupby("client")["end"].cummax().groupby(pieces["client"]).shift()
    session = (~(pieces["start"] - reached <= GAP)).cumsum()
    how = {"client": "first", "start": "min", "end": "max", "requests": "sum", "bytes": "sum", "day": "max"}
    return pieces.groupby(session).agg({name: how[name] for name in pieces.columns})


def _shorten(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join what lies together before it is shuffled, so that a busy client sends few rows."""
    for frame in frames:
        yield join_pieces(frame)


def _close(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add arriving pieces to a bucket's open sessions; hand out and forget those that nothing can join any more."""
    watermark = state.getCurrentWatermarkMs() // 1000
    known = pd.DataFrame(dict(zip(FIELDS, state.get if state.exists else [[]] * len(FIELDS)))).astype({name: "int64" for name in FIELDS[1:]})
    for frame in () if state.hasTimedOut else frames:
        arrived = frame.loc[frame["end"] >= watermark, FIELDS]
        known = join_pieces(pd.concat([known, arrived]) if len(known) else arrived)
    still_open = known["end"] + GAP >= watermark
    kept = known[still_open]
    if len(kept):
        state.update(tuple(kept[name].tolist() for name in FIELDS))
        state.setTimeoutTimestamp((int(kept["end"].min()) + GAP) * 1000)
    elif state.exists:
        state.remove()
    yield known[~still_open]


def _with_times(sessions: DataFrame) -> DataFrame:
    return sessions.select("client", from_seconds(F.col("start")).alias("start"), from_seconds(F.col("end")).alias("end"), "requests", "bytes")


def start_closed_sessions(spark: SparkSession, source: str, checkpoint: str, sink: str, trigger_once: bool = True, **kw) -> StreamingQuery:
    """Append each session to ``sink`` once it is closed.

    Lines of files without a date, malformed lines, lines whose time or size
    cannot be read, and requests made more than :data:`LATENESS` hours before
    their file's date are left out.  A line delivered again counts once: its
    position is remembered until files of its date are too late as a whole.
    """
    at, day = seconds_of(F.col("ts")), F.timestamp_seconds(F.unix_date(file_day(F.col("log_file"))).cast("bigint") * 86400)
    requests = (
        well_formed_requests(read_lines(spark, source, LOG_SCHEMA, kw.get("max_files_per_trigger")))
        .select("log_file", "line_no", "client", at.alias("start"), "amount", day.alias("day"))
        .where("start is not null and amount is not null and day is not null")
        .where(F.col("start") >= F.unix_seconds("day") - LATENESS * 3600)
        .withWatermark("day", f"{LATENESS} hours")
        .dropDuplicatesWithinWatermark(["log_file", "line_no"])
        .select("client", "start", F.col("start").alias("end"), F.lit(1).cast("bigint").alias("requests"), F.col("amount").alias("bytes"), "day")
    )
    longs = [StructField(name, LongType()) for name in FIELDS[1:]]
    # The schema of the requests also says that ``day`` moves the watermark.
    pieces = requests.mapInPandas(_shorten, requests.schema)
    closed = pieces.withColumn("bucket", F.pmod(F.xxhash64("client"), F.lit(BUCKETS))).groupBy("bucket").applyInPandasWithState(
        _close,
        StructType([requests.schema["client"], *longs]),
        STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return _start(
        _with_times(closed), checkpoint, "closed_sessions", output_mode="append", sink_path=sink,
        trigger_once=trigger_once, state_partitions=kw.get("state_partitions"),
    )


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The sessions still open after the last finished batch, read from the stream's state."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    [found] = operators.where("operatorName = 'applyInPandasWithState'").select("operatorId").distinct().collect()
    state = spark.read.format("statestore").option("operatorId", found[0]).load(checkpoint)
    value = "value.groupState" if "groupState" in state.schema["value"].dataType.names else "value"
    sessions = state.select(F.inline(F.arrays_zip(*[F.col(f"{value}.{name}").alias(name) for name in FIELDS])))
    return _with_times(sessions)


def all_sessions(spark: SparkSession, checkpoint: str, sink: str) -> DataFrame:
    """Every session once: the closed ones from ``sink``, then those still open."""
    return spark.read.schema(SESSION).parquet(sink).unionByName(open_sessions(spark, checkpoint))
