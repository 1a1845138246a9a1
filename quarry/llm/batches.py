"""Helpers shared by the operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once inside a task (one longer text is handled alone).
CHUNK_BYTES = 8 << 20


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents, a null text being empty.

    Other columns are dropped, whatever their names.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(value_lengths(batch[column]))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def value_lengths(array: pa.Array) -> np.ndarray:
    """Bytes of each string or binary value; null counts as 0."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(array), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def binary_data(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, end to end, and where each value starts and the last ends."""
    if array.type in (pa.string(), pa.binary()):
        kind = np.int32
    else:
        kind = np.int64
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, kind)[array.offset : array.offset + len(array) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), bounds - bounds[:1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary array over ``data`` whose values lie between successive ``bounds`` (in bytes)."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.binary())


def map_texts(docs: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str, size: int = CHUNK_BYTES) -> DataFrame:
    """Run ``work`` over runs of (doc_id, text) rows with about ``size`` bytes of text."""
    return texts_of(docs).mapInArrow(lambda batches: work(chunks(batches, size=size)), schema)
