"""Store token ids as entropy-coded files and read them back.

A folder written here holds two Parquet tables.  ``codes`` gives the code
length of every id; with the canonical rule that fixes all codes.  ``blocks``
holds the documents in ascending ``doc_id`` order: each row is an independent
block of whole documents with its coded bits and the bit offset of every
256th id, so blocks decode alone and in parallel from those checkpoints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import binary_array, binary_data, chunks
from quarry.llm.huffman import Code, code_lengths
from quarry.llm.tokens import part_offsets, store_token_ids, stored_ids

#: Longest code in bits; the decoding table has two to this power of entries.
LONGEST_CODE = 18
#: Ids between two stored bit offsets.
CHECKPOINT = 256
#: Ids in a block, but for a longer document, which has a block of its own.
BLOCK_IDS = 1 << 18


def id_counts(stored: DataFrame) -> DataFrame:
    """How often each id occurs in stored token ids: (``id``, ``count``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in chunks(batches, "ids"):
            ids, _ = stored_ids(batch["ids"], batch["n"])
            found = np.bincount(ids, minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "count"])

    return stored.mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_id_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Tokenise all documents and write their ids, each closed by ``end_id``, to the folder ``path``.

    Empty and null texts are the ``end_id`` alone; repeated rows stay
    repeated, next to each other; rows without a ``doc_id`` come first.
    """
    spark = docs.sparkSession
    stored = store_token_ids(docs, tokenizer_path, end_id)
    counts = id_counts(stored).orderBy("id").toPandas()  # one row for each id of the vocabulary at most
    lengths = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    lengths[counts["id"].to_numpy(np.int64)] = code_lengths(counts["count"].to_numpy(np.int64), LONGEST_CODE)
    spark.createDataFrame(
        [(i, int(n)) for i, n in enumerate(lengths) if n], "id int, bits int"
    ).coalesce(1).write.parquet(f"{path}/codes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, written = Code(lengths), TaskContext.get().partitionId(), 0
        for batch in chunks(batches, "ids", 2 * BLOCK_IDS):
            ids, bounds = stored_ids(batch["ids"], batch["n"])
            stream, begin = code.encode(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([written]),
                    pa.array([len(ids)]),
                    pa.array([batch["doc_id"].to_pylist()], pa.list_(batch["doc_id"].type)),
                    pa.array([np.diff(bounds)]),
                    pa.array([begin[::CHECKPOINT]]),
                    pa.array([stream], pa.binary()),
                ],
                names=["part", "before", "n", "doc_ids", "doc_lengths", "checkpoints", "bits"],
            )
            written += len(ids)

    kind = dict(docs.dtypes)["doc_id"]
    schema = (
        f"part int, before long, n long, doc_ids array<{kind}>, doc_lengths array<long>, "
        "checkpoints array<long>, bits binary"
    )
    ordered = stored.select("doc_id", "n", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n", "ids")
    ordered.mapInArrow(encode, schema).write.parquet(f"{path}/blocks")


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder written by ``write_id_files``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    """
    codes = spark.read.parquet(f"{path}/codes").toPandas()  # one row for each id in use
    lengths = np.zeros(int(codes["id"].max()) + 1 if len(codes) else 1, np.int64)
    lengths[codes["id"].to_numpy(np.int64)] = codes["bits"]
    blocks = spark.read.parquet(f"{path}/blocks")
    first = part_offsets(blocks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for block in chunks(batches, "bits", 1):
            n = block["n"][0].as_py()
            stream, _ = binary_data(block["bits"])
            begin = block["checkpoints"].flatten().to_numpy()
            runs = np.minimum(n - np.arange(len(begin)) * CHECKPOINT, CHECKPOINT)
            ids = code.decode(stream, begin, runs).astype("<u4")
            doc_lengths = block["doc_lengths"].flatten().to_numpy()
            bounds = np.concatenate([[0], np.cumsum(doc_lengths)])
            start = first[block["part"][0].as_py()] + block["before"][0].as_py()
            yield pa.RecordBatch.from_arrays(
                [block["doc_ids"].flatten(), pa.array(start + bounds[:-1]), pa.array(doc_lengths), binary_array(ids.view(np.uint8), bounds * 4)],
                names=["doc_id", "start", "n_tokens", "ids"],
            )

    kind = dict(blocks.dtypes)["doc_ids"][len("array<") : -1]
    return blocks.mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids binary")
