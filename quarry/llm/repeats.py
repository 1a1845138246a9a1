"""Find and remove long passages that occur earlier in the corpus, byte for byte.

Every passage of ``length`` bytes holds one anchor: the run of ``ANCHOR``
bytes whose hash is smallest (the first one of equals).  Equal passages have equal
anchors at the same place, so only the text around repeated anchors has to be
compared, and all occurrences of an anchor meet in one group.  A group is an
enhanced suffix array: its texts sorted from the anchor on, with the common
prefix of neighbours.  A stack scan yields the tree of common-prefix intervals;
sorting an interval's members by what precedes the anchor shows how far they
agree to the left before they differ.  Each pair of such intervals is a maximal
repeat with all of its occurrences; the earliest one stays.  Groups of many
texts are not held: their passages are hashed one by one, and the earliest place
of each hash is found by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import binary_data, chunks, map_texts, texts_of

ANCHOR = 24
#: Texts around anchors that are compared before the results are passed on.
GROUP_ROWS = 50_000
#: Texts around one anchor that are held and compared at once.
GROUP_TEXTS = 5_000


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of every run of ANCHOR bytes, put together from runs of 8 and 16."""
    power, out = 0x9E3779B97F4A7C15, (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    for size in (1, 2, 4, 8):
        eight = out
        out = out[:-size] * np.uint64(power) + out[size:]
        power = power * power % (1 << 64)
    out = eight[:-16] * np.uint64(power) + out[8:]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each run of passages that share an anchor: anchor hash, text, first passage, passages, anchor's distance from it."""
    width = length - ANCHOR + 1
    if len(data) < length:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 4
    hashes = _rolling(data)
    best = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    have = 1
    while have < width:
        step = min(have, width - have)
        best, have = np.minimum(best[:-step], best[step:]), have + step
    anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(len(anchor) + 1, np.int64)  # passages that lie inside one text
    fits = np.diff(bounds) >= length
    np.add.at(whole, bounds[:-1][fits], 1)
    np.add.at(whole, bounds[1:][fits] - length + 1, -1)
    inside = np.cumsum(whole[:-1]) > 0
    change = np.diff(anchor, prepend=-1) != 0
    change[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(change)
    count = np.diff(first, append=len(anchor))
    first, count = first[inside[first]], count[inside[first]]
    text = np.searchsorted(bounds, first, side="right") - 1
    return hashes[anchor[first]], text, first - bounds[text], count, anchor[first] - first


def common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def intervals(ordered: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The common-prefix intervals of sorted strings: (prefix length, first, last + 1), by a stack scan."""
    stack = [(0, 0)]
    for i in range(1, len(ordered) + 1):
        shared, start = common(ordered[i - 1], ordered[i]) if i < len(ordered) else -1, i - 1
        while stack and stack[-1][0] > shared:
            size, start = stack.pop()
            if i - start > 1:
                yield size, start, i
        if shared >= 0 and (not stack or stack[-1][0] < shared):
            stack.append((shared, start))


def maximal_repeats(left: list[bytes], right: list[bytes], length: int) -> Iterator[tuple[int, int, list[int]]]:
    """Maximal repeats of ``length`` bytes or more around a shared anchor, with all occurrences.

    ``right`` holds each occurrence's text from the anchor on, ``left`` the
    text before it, read backwards.  Yields bytes before and after the
    anchor's start and the members.
    """
    order = sorted(range(len(right)), key=right.__getitem__)
    for after, start, stop in intervals([right[i] for i in order]):
        members = sorted(order[start:stop], key=left.__getitem__)
        for before, low, high in intervals([left[i] for i in members]):
            if before + after >= length:
                yield before, after, members[low:high]


def cover(spans: list[int], start: int, end: int) -> None:
    """Add a stretch to ``spans``, as part of the last one if it starts inside that."""
    if spans and spans[-2] <= start <= spans[-1]:
        spans[-1] = max(spans[-1], end)
    else:
        spans += start, end


def repeated_spans(docs: DataFrame, length: int = 100, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """``doc_id`` and ``spans``: bytes covered by a passage of ``length`` bytes that also starts earlier.

    Earlier means in a smaller ``doc_id`` or before it in the same document.
    ``spans`` holds start and end of stretches, one after the other; they may
    overlap.  Documents without any are left out.  At most ``group_texts`` texts
    around an anchor are held at once.
    """
    if not 2 * ANCHOR <= length < 256:
        raise ValueError(f"passages have {2 * ANCHOR} to 255 bytes")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, text, first, count, distance = anchors(*binary_data(batch["text"]), length)
            _, at, number = np.unique(key, return_index=True, return_counts=True)
            known = np.ones(len(key), bool)
            known[at] = number > 1
            # Only one of an anchor's places in this run of texts has to meet those elsewhere.
            again = np.ones(len(key), bool)
            again[at] = False
            key = np.where(again, key + np.arange(len(key), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch["doc_id"].take(pa.array(text)), pa.array(first << 17 | count << 9 | distance << 1 | known)],
                names=["key", "doc_id", "place"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    named = docs.where("doc_id is not null")
    found = map_texts(named, find, f"key long, doc_id {kind}, place long")
    seen = F.count("*").over(Window.partitionBy("key"))
    places = found.withColumn("seen", seen).where("place % 2 = 1 or seen > 1").groupBy("doc_id").agg(F.collect_set("place").alias("places"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            earliest: dict[tuple[int, bytes], tuple] = {}
            done: dict = {}
            batch = batch.filter(batch["places"].is_valid())
            docs = sorted(zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["places"].to_pylist()), key=lambda d: d[0])
            for doc, text, places in docs:
                for place in sorted(places):
                    first, count, distance = place >> 17, place >> 9 & 255, place >> 1 & 255
                    around = text[first : first + count + length - 1]
                    # Equal surroundings after the first are repeats; no comparison is needed.
                    if earliest.setdefault((distance, around), (doc, first)) != (doc, first):
                        cover(done.setdefault(doc, []), first, first + len(around))
            key = [xxhash.xxh64_intdigest(around[d : d + ANCHOR]) - (1 << 63) for d, around in earliest]
            rows = {
                "key": key + [xxhash.xxh64_intdigest(str(d)) - (1 << 63) for d in done],
                "doc_id": [doc for doc, _ in earliest.values()] + list(done),
                "place": [first << 8 | d for (_, first), (d, _) in zip(earliest.values(), earliest)] + [None] * len(done),
                "around": [around for _, around in earliest] + [None] * len(done),
                "spans": [None] * len(earliest) + list(done.values()),
            }
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("key", pa.int64()), ("doc_id", batch["doc_id"].type), ("place", pa.int64()), ("around", pa.binary()), ("spans", pa.list_(pa.int64()))]))

    schema = f"key long, doc_id {kind}, place long, around binary, spans array<long>"
    # The same join side as in remove_repeats, so that Spark shuffles the texts once for both.
    around = texts_of(docs).join(places, "doc_id", "left").mapInArrow(surroundings, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, at, spans, held, hashed = [], None, {}, 0, False

        def close() -> None:
            if len(group) < 2:
                return
            left = [a[:d][::-1] for _, _, d, a in group]
            right = [a[d:] for _, _, d, a in group]
            place = [(doc, first + d) for doc, first, d, _ in group]
            reach = [(0, 0)] * len(group)
            for before, after, members in maximal_repeats(left, right, length):
                stays = min(place[i] for i in members)
                for i in members:
                    if place[i] != stays:
                        reach[i] = max(reach[i][0], before), max(reach[i][1], after)
            for (doc, anchor), (before, after) in zip(place, reach):
                if before or after:
                    spans.setdefault(doc, []).extend((anchor - before, anchor + after))

        def rows(passages: list[bytes], docs: list, starts: list, stretches: list) -> pa.RecordBatch:
            columns = [pa.array(passages, pa.binary()), pa.array(docs, doc_type), pa.array(starts, pa.int64()), pa.array(stretches, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, names=["passage", "doc_id", "start", "spans"])

        def passages() -> pa.RecordBatch:
            """The earliest place of each passage in the group; later ones are repeats already."""
            earliest: dict[bytes, tuple] = {}
            for doc, first, _, around in sorted(group, key=lambda g: g[:2]):
                for i in range(len(around) - length + 1):
                    place = doc, first + i
                    if earliest.setdefault(xxhash.xxh3_128_digest(around[i : i + length]), place) != place:
                        cover(spans.setdefault(doc, []), first + i, first + i + length)
            group.clear()
            return rows(list(earliest), [doc for doc, _ in earliest.values()], [start for _, start in earliest.values()], [None] * len(earliest))

        def result() -> pa.RecordBatch:
            # Ready stretches get a key of their own, so that they are spread like the passages.
            out = rows([xxhash.xxh3_128_digest(str(doc)) for doc in spans], list(spans), [None] * len(spans), list(spans.values()))
            spans.clear()
            return out

        for batch in batches:
            doc_type = batch["doc_id"].type
            for key, doc, found, text, ready in zip(*(column.to_pylist() for column in batch.columns)):
                if ready is not None:
                    spans.setdefault(doc, []).extend(ready)
                    continue
                if key != at:
                    if hashed:
                        yield passages()
                    else:
                        close()
                    group, at, hashed = [], key, False
                group.append((doc, found >> 8, found & 255, text))
                if len(group) >= group_texts:
                    hashed = True
                    yield passages()
            held += len(batch)
            if held >= GROUP_ROWS and spans:
                yield result()
                held = 0
        if hashed:
            yield passages()
        else:
            close()
        if spans:
            yield result()

    schema = f"passage binary, doc_id {kind}, start long, spans array<long>"
    compared = around.repartition("key").sortWithinPartitions("key").mapInArrow(compare, schema)
    place = F.struct("doc_id", "start")
    placed = compared.withColumn("stays", F.min(place).over(Window.partitionBy("passage")))
    later = F.when(place != F.col("stays"), F.array("start", F.col("start") + length))
    repeated = placed.select("doc_id", F.coalesce("spans", later).alias("spans")).where("spans is not null")
    return repeated.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 100, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """Every document without the bytes of passages that occur earlier.

    Columns: ``doc_id``, ``n_bytes``, ``spans`` (start and end of each removed
    stretch, in order and apart), and ``kept``, the bytes that stay.  Null and
    empty texts keep nothing and lose nothing.  Rows that share a ``doc_id``
    must be copies; they are one document, reported for each row.  Rows without
    a ``doc_id`` stay whole and match nothing.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                merged: list[int] = []
                for start, end in sorted(zip(spans[::2], spans[1::2])) if spans else ():
                    if merged and start <= merged[-1]:
                        merged[-1] = max(merged[-1], end)
                    else:
                        merged += start, end
                edges = [0, *merged, len(text)]
                sizes.append(len(text))
                removed.append(merged)
                kept.append(b"".join(text[s:e] for s, e in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.int64())), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    joined = texts_of(docs).join(repeated_spans(docs, length, group_texts), "doc_id", "left")
    return joined.mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, spans array<long>, kept binary")
