"""A folder of growing log files as a Spark data source, for batch and stream reads.

``spark.read.format("log_folder").load(folder)`` and
``spark.readStream.format("log_folder").load(folder)`` read the complete lines
of all files below the folder.  A stream's progress is the size of every file
at the end of a batch; the next batch reads the bytes added since, cut into
ranges that are read by different tasks.  A line belongs to the range that holds
its line feed, so a half-written line waits and none is read twice.

Files may only grow; one that is replaced under its old name is not read again
before it is larger than it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming import changelog

#: Bytes read by one task, and at once.
RANGE, BLOCK = 64 << 20, 4 << 20
SCHEMA = "log_file string, range_start bigint, place bigint, line string"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder.rstrip("/")))


def _unfinished(file: pa.NativeFile, at: int) -> bytes:
    """What the line that goes on at byte ``at`` holds before it."""
    parts = []
    while at > 0:
        size = min(BLOCK, at)
        block = file.read_at(size, at - size)
        feed = block.rfind(b"\n")
        parts.append(block[feed + 1 :])
        if feed >= 0:
            break
        at -= size
    return b"".join(reversed(parts))


def lines_ending_in(file: pa.NativeFile, start: int, stop: int) -> Iterator[list[bytes]]:
    """Lines whose line feed is one of the bytes from ``start`` to before ``stop``, some at a time."""
    rest, found, at = [], False, start
    while at < stop:
        block = file.read_at(min(BLOCK, stop - at), at)
        if not block:
            raise OSError(f"a log file ended at byte {at} though it had {stop}")
        at += len(block)
        *ended, last = block.split(b"\n")
        if ended:
            if not found:
                rest.insert(0, _unfinished(file, start))
            ended[0] = b"".join([*rest, ended[0]])
            rest, found = [], True
            yield ended
        rest.append(last)


class _Ranges:
    """Byte ranges of files, shared by the batch and the stream reader."""

    def __init__(self, folder: str):
        self.folder = folder

    def sizes(self) -> dict[str, int]:
        store, root = open_store(self.folder)
        files = store.get_file_info(fs.FileSelector(root, recursive=True))
        return {f.path[len(root) :].lstrip("/"): f.size for f in files if f.type == fs.FileType.File and not f.base_name.startswith((".", "_"))}

    def plan(self, before: dict[str, int], after: dict[str, int]) -> list[InputPartition]:
        """Ranges that cover what was added, small ones put together."""
        tasks, room = [], 0
        for name, size in sorted(after.items()):
            for start in range(before.get(name, 0), size, RANGE):
                stop = min(start + RANGE, size)
                if not tasks or room < stop - start:
                    tasks.append([])
                    room = RANGE
                tasks[-1].append((name, start, stop))
                room -= stop - start
        return [InputPartition(task) for task in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        store, root = open_store(self.folder)
        for name, start, stop in partition.value:
            place = 0
            with store.open_input_file(f"{root}/{name}") as file:
                for lines in lines_ending_in(file, start, stop):
                    n = len(lines)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([name] * n, pa.string()),
                            pa.array([start] * n, pa.int64()),
                            pa.array(range(place + 1, place + n + 1), pa.int64()),
                            pa.array([line.decode("utf-8", "replace") for line in lines], pa.string()),
                        ],
                        names=["log_file", "range_start", "place", "line"],
                    )
                    place += n


class _BatchReader(_Ranges, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.plan({}, self.sizes())


class _StreamReader(_Ranges, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.sizes()

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.plan(start, end)

    def commit(self, end: dict) -> None:
        """Nothing to clean up: the files stay."""


class LogFolder(DataSource):
    """The data source ``log_folder``."""

    @classmethod
    def name(cls) -> str:
        return "log_folder"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self.options["path"])

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options["path"])


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace a line's range and place in it by ``line_no``, its number in the file from 1."""
    counts = lines.groupBy("log_file", "range_start").agg(F.max("place").alias("lines"))
    earlier = Window.partitionBy("log_file").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("log_file", "range_start", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    others = [c for c in lines.columns if c not in ("log_file", "range_start", "place", "line")]
    numbered = lines.join(before, ["log_file", "range_start"])
    return numbered.select("log_file", (F.col("before") + F.col("place")).alias("line_no"), "line", *others)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``log_file, line_no, line`` of every complete line in the folder now."""
    spark.dataSource.register(LogFolder)
    return number_lines(spark.read.format("log_folder").load(folder))


def follow_folder(spark: SparkSession, folder: str, checkpoint: str, sink: str) -> StreamingQuery:
    """Take in the lines completed since the last run with the same ``checkpoint``, then stop."""
    spark.dataSource.register(LogFolder)
    added = spark.readStream.format("log_folder").load(folder)
    write = added.writeStream.option("checkpointLocation", checkpoint).foreachBatch(changelog.writer(sink))
    return write.trigger(availableNow=True).start()


def followed_lines(spark: SparkSession, sink: str) -> DataFrame:
    """``log_file, line_no, line`` taken in so far, and the ``batch_id`` that took each in."""
    return number_lines(spark.read.schema(f"{SCHEMA}, {changelog.BATCH_COLUMN} bigint").parquet(sink))
