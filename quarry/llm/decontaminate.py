"""Find benchmark passages inside training documents by winnowing.

Both sides are cut into words.  Of every run of consecutive k-word hashes that
a full window holds, the smallest is kept as a fingerprint.  Two texts that
share a whole window therefore share a fingerprint, so only documents'
fingerprints that the benchmark has too are followed up: each is extended to
every window around it and checked word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import chunks, texts_of
from quarry.session import checkpoint_root

#: Bytes of benchmark text that travel to the tasks at once; more is matched in several passes.
BLOCK_BYTES = 32 << 20
#: Words of a fingerprinted run.
RUN = 5
#: Lower-cases A-Z and turns every ASCII character but digits and letters into a space.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


def _hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(len(starts), np.uint64)
    for i in range(length):
        out += (ids[starts + i].astype(np.uint64) + np.uint64(1)) * _FACTORS[i]
    return out ^ (out >> np.uint64(29))


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (a minimum or maximum) over every run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = pick(values[:-step], values[step:]), have + step
    return values


def _known_runs(ids: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` consecutive words all occur in the benchmark."""
    known = np.concatenate([[0], np.cumsum(ids > 0)])
    return np.flatnonzero(known[length:] - known[:-length] == length)


def _fingerprints(ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that are smallest in some window of words."""
    if len(ids) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = np.full(len(ids) - RUN + 1, _NONE)
    starts = _known_runs(ids, RUN)
    hashes[starts] = _hashes(ids, starts, RUN)
    width = window - RUN + 1
    smallest = _slide(hashes, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)])
    kept = np.flatnonzero((_slide(padded, width, np.maximum) == hashes) & (hashes != _NONE))
    return kept, hashes[kept]


class BenchmarkIndex:
    """Fingerprints and windows of the benchmark items of one block."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        self.window, self.words = window, {}
        sequences = []
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in words_of(text.encode())]
            if ids:
                sequences.append((item, np.array(ids, np.int64)))
        prints, owners, samples = [np.empty(0, np.uint64)], defaultdict(lambda: defaultdict(set)), defaultdict(dict)
        for item, ids in sequences:
            length = min(len(ids), window)
            if length == window:
                prints.append(_fingerprints(ids, window)[1])
            starts = np.arange(len(ids) - length + 1)
            for start, value in zip(starts, _hashes(ids, starts, length).tolist()):
                owners[length][value].update([item] if item is not None else [])
                samples[length][value] = ids[start : start + length]
        self.prints = np.unique(np.concatenate(prints))
        #: By window length: sorted hashes, the words behind each, the items that hold it.
        self.windows = {}
        for length, by_hash in owners.items():
            hashes = sorted(by_hash)
            self.windows[length] = np.array(hashes, np.uint64), np.stack([samples[length][h] for h in hashes]), [by_hash[h] for h in hashes]

    def matches(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, starts, window numbers) of all benchmark windows in a stream of word ids."""
        for length, (hashes, samples, _) in self.windows.items():
            if len(ids) < length:
                continue
            if length == self.window:
                at, found = _fingerprints(ids, length)
                at = at[np.isin(found, self.prints)]
                starts = np.unique((at[:, None] - np.arange(length - RUN + 1)).ravel())
                starts = starts[(starts >= 0) & (starts <= len(ids) - length)]
            else:
                starts = _known_runs(ids, length)
            value = _hashes(ids, starts, length)
            number = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            hit = hashes[number] == value
            starts, number = starts[hit], number[hit]
            same = (ids[starts[:, None] + np.arange(length)] == samples[number]).all(axis=1)
            yield length, starts[same], number[same]


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[str, str], ...], window: int) -> BenchmarkIndex:
    return BenchmarkIndex(items, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Benchmark passages in every document.

    ``benchmark`` holds ``item_id`` and ``text``.  A passage is ``window``
    consecutive words of an item, or the whole of a shorter item.  Columns:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside passages), ``spans``
    (start and end word of each stretch hit, end exclusive, one after the
    other) and ``items`` (items found, sorted as strings).

    Null and empty texts have no words and match nothing; an empty benchmark
    matches nothing; repeated documents are each reported, repeated items once.
    Words in passages of an item without an ``item_id`` are hit like any
    others, but ``items`` cannot name it.
    """
    if window < RUN or window > len(_FACTORS):
        raise ValueError(f"a window has {RUN} to {len(_FACTORS)} words")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = texts_of(docs).select(
        "doc_id", "text", F.array().cast("array<long>").alias("spans"), F.array().cast("array<string>").alias("items")
    )
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        rows = tuple(sorted(((r["item"], r["text"]) for r in mine.toLocalIterator()), key=lambda r: (r[0] or "", r[1])))
        found = _match(found, rows, window, last=block == blocks - 1)
        if block < blocks - 1:
            checkpoint_root(docs.sparkSession)
            found = found.checkpoint()
    return found


def _match(docs: DataFrame, items: tuple[tuple[str, str], ...], window: int, last: bool) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(items, window)
        known = index.words.get
        for batch in chunks(batches):
            parts, lengths = [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = words_of(text)
                parts.append(np.fromiter((known(w, 0) for w in words), np.int64, len(words)))
                lengths.append(len(words))
            n_words = np.array(lengths, np.int64)
            gap = np.zeros(1, np.int64)  # between documents, so that no window crosses them
            ids = np.concatenate([x for part in parts for x in (part, gap)])
            first = np.cumsum(n_words + 1) - n_words - 1
            step, owners = np.zeros(len(ids) + 1, np.int64), defaultdict(set)
            for doc, (spans, earlier) in enumerate(zip(batch["spans"].to_pylist(), batch["items"].to_pylist())):
                if spans:
                    step[first[doc] + np.array(spans[::2])] += 1
                    step[first[doc] + np.array(spans[1::2])] -= 1
                    owners[doc].update(earlier)
            for length, starts, number in index.matches(ids):
                np.add.at(step, starts, 1)
                np.add.at(step, starts + length, -1)
                doc = np.searchsorted(first, starts, side="right") - 1
                for d, n in set(zip(doc.tolist(), number.tolist())):
                    owners[d] |= index.windows[length][2][n]
            hit = np.cumsum(step[:-1]) > 0
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
            total = np.concatenate([[0], np.cumsum(hit)])
            bounds = np.searchsorted(edges, np.append(first, len(ids)))
            spans = edges - np.repeat(first, np.diff(bounds))
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(n_words),
                "n_hit": pa.array(total[first + n_words] - total[first]),
                "spans": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(spans)),
                "items": pa.array([sorted(owners[d]) if d in owners else [] for d in range(len(batch))], pa.list_(pa.string())),
            }
            if not last:
                columns["text"] = batch["text"]
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_hit long, spans array<long>, items array<string>"
    return docs.select("doc_id", "text", "spans", "items").mapInArrow(work, schema + ("" if last else ", text string"))
