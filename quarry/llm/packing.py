"""Pack documents into fixed-length training sequences by concatenating and cutting.

Two passes: the first stores every document's ids and the tokens that each
task wrote; prefix sums over those totals then give every document its place
in one long stream, which the second pass cuts at every multiple of the
sequence length.  Only the last sequence can fall short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.batches import binary_array, chunks
from quarry.llm.tokens import part_offsets, store_token_ids, stored_ids


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """One row for each piece of a document that lies in one sequence.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` (with the closing ``end_id``), ``sequence_id``
    and ``offset`` (its place there) and ``ids`` (little-endian unsigned
    32-bit).  Pieces fill each sequence without gaps.  An empty or null text
    is the ``end_id`` alone; a repeated row is packed again; no documents give
    no pieces.
    """
    stored = store_token_ids(docs, tokenizer_path, end_id)
    first = part_offsets(stored)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "ids"):
            ids, bounds = stored_ids(batch["ids"], batch["n"])
            n = np.diff(bounds)
            begin = np.fromiter(map(first.__getitem__, batch["part"].to_pylist()), np.int64) + batch["before"].to_numpy()
            pieces = (begin + n - 1) // length - begin // length + 1
            doc = np.repeat(np.arange(len(n)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = begin[doc] // length + nth
            left = np.maximum(begin[doc], sequence * length)
            right = np.minimum(begin[doc] + n[doc], (sequence + 1) * length)
            data = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(doc)),
                    pa.array(left - begin[doc]),
                    pa.array(right - left),
                    pa.array(n[doc]),
                    pa.array(sequence),
                    pa.array(left - sequence * length),
                    binary_array(data.view(np.uint8), np.concatenate([[0], np.cumsum(right - left)]) * 4),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return stored.mapInArrow(cut, schema)
