"""Count byte-pair tokens without producing their ids.

A piece of text starts as one symbol for each byte.  The adjacent pair of
lowest merge rank is joined again and again until no pair can be joined; the
number of tokens is the number of bytes less the number of joins.  A heap
finds the next pair and a linked list keeps the neighbours.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quarry.llm.batches import map_texts, value_lengths
from quarry.llm.tokens import byte_letters

#: How byte-level vocabularies of this kind cut a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct pieces whose counts a task remembers before it starts afresh.
REMEMBERED_PIECES = 1_000_000


class MergeCounter(dict):
    """Number of tokens of a piece of text; remembers the pieces it has counted."""

    def __init__(self, definition: str):
        super().__init__()
        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"]
        letters = byte_letters()
        self._byte_ids = [vocabulary[letters[b]] for b in range(256)]
        self._merges = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        special = [regex.escape(t["content"]) for t in parsed.get("added_tokens", [])]
        self._special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        count = self[piece] = self._merge(piece.encode())
        return count

    def _merge(self, data: bytes) -> int:
        merges, n = self._merges, len(data)
        symbols = [self._byte_ids[b] for b in data]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                heap.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
        heapq.heapify(heap)
        left_over = n
        while heap:
            _, i, left, right, joined = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # a neighbour was joined since
            symbols[i], symbols[j] = joined, -1
            after[i] = k = after[j]
            left_over -= 1
            if k < n:
                before[k] = i
                if found := merges.get((joined, symbols[k])):
                    heapq.heappush(heap, (found[0], i, joined, symbols[k], found[1]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], joined))):
                heapq.heappush(heap, (found[0], h, symbols[h], joined, found[1]))
        return left_over

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token written out in it is one token."""
        if self._special is None or not self._special.search(text):
            return sum(map(self.__getitem__, PIECES.findall(text)))
        parts = self._special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECES.findall(part))) for part in parts)


@lru_cache(maxsize=2)
def merge_counter(definition: str) -> MergeCounter:
    return MergeCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    An empty or null text has no bytes and no tokens; each repeated row is
    counted; no documents give no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = merge_counter(definition)
        for batch in batches:
            counts = np.fromiter(map(counter.count, batch["text"].to_pylist()), np.int64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(value_lengths(batch["text"])), pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"]
            )

    return map_texts(docs, count, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long")
