"""Compress vectors to a few small codes by exact integer product quantisation.

Components become integers, vectors are cut into equal parts, and every part
is replaced by the number of the nearest entry in a small codebook.  Distances
come from matrix products: integers are split into limbs so small that every
float64 product sum stays below 2^53 and is exact; the limbs' products are put
together again in 64-bit integers.  Results therefore do not depend on the
order of the rows, the number of tasks or the linear-algebra library.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import binary_array, binary_data
from quarry.session import fresh_dir

#: Vectors whose distances are computed at once inside a task.
ROWS_AT_ONCE = 4096


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """The integers as float64 limbs of ``bits`` bits, lowest first; the highest limb carries the sign."""
    limbs = []
    while values.size and (values.max() >= 1 << bits or values.min() < -(1 << bits)):
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray, bits: int | None = None) -> np.ndarray:
    """``left @ right`` of integer matrices (or stacks of them), exact wherever the result fits 64 bits.

    ``bits`` is the width of a limb; by default the widest that keeps the sums
    of float64 products below 2^53.
    """
    inner = max(left.shape[-1], 1)
    widest = (52 - int(inner).bit_length()) // 2
    bits = min(bits or widest, widest)
    out = np.zeros((*left.shape[:-1], right.shape[-1]), np.int64)
    rights = _limbs(right, bits)
    for i, a in enumerate(_limbs(left, bits)):
        for j, b in enumerate(rights):
            if (shift := bits * (i + j)) < 64:  # higher limbs vanish modulo 2^64
                out += (a @ b).astype(np.int64) << np.int64(shift)
    return out


def nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of several, and its squared distance.

    ``vectors`` is (rows, parts, width), ``codebooks`` (parts, entries, width);
    both results are (rows, parts).
    """
    parts = np.ascontiguousarray(vectors.transpose(1, 0, 2))
    lengths = (codebooks**2).sum(axis=2)[:, None, :]
    apart = lengths - 2 * exact_products(parts, np.ascontiguousarray(codebooks.transpose(0, 2, 1)))
    codes = apart.argmin(axis=2)
    errors = np.take_along_axis(apart, codes[:, :, None], 2)[:, :, 0] + (parts**2).sum(axis=2)
    return codes.T, errors.T


def _whole_numbers(batch: pa.RecordBatch, scale: int, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows that can be coded, and their vectors as integers."""
    column = batch["embedding"]
    flat = pc.cast(column.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    ends = np.cumsum(sizes)
    rows = np.flatnonzero((sizes == length) & (bad[ends] == bad[ends - sizes]))
    return rows, [np.floor(scale * flat[ends[i] - sizes[i] : ends[i]]) for i in rows]


def _stored(vectors: DataFrame, keep: list[str], scale: int, length: int, path: str) -> DataFrame:
    """The vectors that take part, as 32-bit integers, written once for all rounds."""
    largest = int(2 ** ((61 - length.bit_length()) // 2))
    kinds = dict(vectors.dtypes)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = _whole_numbers(batch, scale, length)
            if not len(rows):
                continue
            numbers = np.stack(found)
            if np.abs(numbers).max() > largest:
                raise ValueError(f"components beyond {largest / scale:g} give distances beyond 64 bits")
            data = numbers.astype("<i4")
            bounds = np.arange(len(rows) + 1) * 4 * length
            chosen = [batch[c].take(pa.array(rows)) for c in keep]
            yield pa.RecordBatch.from_arrays([*chosen, binary_array(data.view(np.uint8).ravel(), bounds)], names=[*[f"c{i}" for i in range(len(keep))], "numbers"])

    schema = ", ".join([*[f"c{i} {kinds[c]}" for i, c in enumerate(keep)], "numbers binary"])
    vectors.select(*[f"`{c}`" for c in keep], "embedding").mapInArrow(work, schema).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _matrix(numbers: pa.Array, parts: int, length: int) -> np.ndarray:
    return binary_data(numbers)[0].view("<i4").astype(np.int64).reshape(len(numbers), parts, length // parts)


def _sums(stored: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Per part and entry: the sum of the vector parts nearest to it, and their number last."""
    parts, entries, width = codebooks.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                vectors = _matrix(batch["numbers"][start : start + ROWS_AT_ONCE], parts, parts * width)
                codes = nearest(vectors, codebooks)[0] + np.arange(parts) * entries
                np.add.at(total[:, :width], codes, vectors)
                total[:, width] += np.bincount(codes.ravel(), minlength=len(total))
        used = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total.ravel()[used])], names=["cell", "value"])

    # One number for each cell of the codebooks comes back, however many rows there are.
    cells = stored.select("numbers").mapInArrow(work, "cell int, value long").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, value in cells.collect():
        out[cell] = value
    return out.reshape(parts, entries, width + 1)


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector; returns the coded rows and the codebooks (parts, entries, width).

    Each component x becomes floor(``scale`` * x).  A part's codebook starts
    with that part of the ``entries`` vectors with the smallest ``vec_id``.
    Each round assigns every part to its nearest entry (the first, if several
    are) and moves the entry to the rounded-down mean of its parts; an entry
    without parts stays.  The rows hold ``vec_id``, the columns ``keep``,
    ``code`` (an entry's number for each part) and ``error`` (the squared
    distances to the entries, summed).

    Vectors that are null or empty, or hold null or non-finite components,
    take no part, nor do those of another length than the vector with the
    smallest ``vec_id``.  Repeated rows are each coded and each count for the
    means, but start one entry only.  Rows without a ``vec_id`` are coded and
    start no entry.  With fewer vectors than ``entries`` the codebooks are
    smaller; with none, no rows come back.  Components too large for exact
    64-bit distances raise an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark, columns = vectors.sparkSession, ["vec_id", *keep]
    kinds = dict(vectors.dtypes)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))) & (F.size("embedding") > 0)
    named = vectors.where(usable & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    first = named.orderBy("vec_id", "embedding").limit(1).collect()
    out_schema = ", ".join([f"c{i} {kinds[c]}" for i, c in enumerate(columns)]) + ", code binary, error long"
    if not first:
        return spark.createDataFrame([], out_schema).toDF(*columns, "code", "error"), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0]["embedding"])
    if length % parts:
        raise ValueError(f"{length} components do not make {parts} equal parts")
    alike = named.where(F.size("embedding") == length)
    smallest = [r[0] for r in alike.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    seeds = alike.where(F.col("vec_id").isin(smallest)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").collect()
    stored = _stored(vectors, columns, scale, length, fresh_dir(spark, "vector-numbers"))
    start = np.floor(scale * np.array([r["embedding"] for r in seeds])).astype(np.int64)
    codebooks = np.ascontiguousarray(start.reshape(len(seeds), parts, length // parts).transpose(1, 0, 2))
    for _ in range(rounds):
        totals = _sums(stored, codebooks)
        count = totals[:, :, -1:]
        codebooks = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), codebooks)
    final = codebooks

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                codes, errors = nearest(_matrix(rows["numbers"], parts, length), final)
                coded = binary_array(codes.astype(np.uint8).ravel(), np.arange(len(rows) + 1) * parts)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], coded, pa.array(errors.sum(axis=1))], names=[*rows.schema.names[:-1], "code", "error"])

    return stored.mapInArrow(work, out_schema).toDF(*columns, "code", "error"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
