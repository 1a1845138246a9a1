"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

Fingerprints that differ in few bits must be found without comparing all
pairs.  Each of the 64 bits gets a vector of ``distance + 1`` bits; each
non-zero vector of that length gives one mask, which keeps the bits whose
vectors have odd overlap with it.  Up to ``distance`` vectors never span the
whole space, so some mask avoids all differing bits: the two fingerprints
agree under it and meet in that table.  No pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts
from quarry.llm.components import connected_components
from quarry.session import checkpoint_root

#: Groups with more fingerprints than this are split by a second set of masks.
LARGEST_GROUP = 4096


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased; words lie between ASCII white space.  A text of fewer
    words than ``shingle`` is one shingle; a text without words has
    fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(count)), "<u8", count
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle) for t in batch["text"].to_pylist()), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return map_texts(docs, work, f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint long")


def covering_masks(bits: list[int], distance: int) -> list[int]:
    """Masks over the given bit positions such that any ``distance`` of them are all left out by some mask."""
    vectors = range(1, 1 << (distance + 1))
    owner = {bit: vectors[i % len(vectors)] for i, bit in enumerate(bits)}
    return [sum(1 << bit for bit in bits if (owner[bit] & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` holds distinct fingerprints.  Within each group of a table only
    the edges of a spanning forest are returned, not all pairs.  A group that
    is too large for one task is split by a second set of masks over the bits
    that its own mask left out; those groups agree in so many bits that their
    size is bounded.
    """
    masks = covering_masks(list(range(64)), distance)
    keyed = prints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("key")) for i, m in enumerate(masks)])).alias("k"),
    ).select("fingerprint", "k.*")
    sizes = keyed.groupBy("t", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes, ["t", "key"]).checkpoint()
    small = shared.where(F.col("size") <= LARGEST_GROUP).select("fingerprint", "t", F.lit(-1).alias("u"), "key")
    finer = None
    for i, mask in enumerate(masks):
        rest = covering_masks([b for b in range(64) if not mask >> b & 1], distance)
        keys = F.array(*[F.struct(F.lit(j).alias("u"), F.col("fingerprint").bitwiseAND(_signed(m | mask)).alias("key")) for j, m in enumerate(rest)])
        finer = F.when(F.col("t") == i, keys) if finer is None else finer.when(F.col("t") == i, keys)
    large = shared.where(F.col("size") > LARGEST_GROUP).select("fingerprint", "t", F.explode(finer).alias("k")).select("fingerprint", "t", "k.*")
    groups = small.unionByName(large).groupBy("t", "u", "key").agg(F.collect_list("fingerprint").alias("members"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = batch["members"].flatten().to_numpy(), batch["members"].offsets.to_numpy()
            bounds = bounds - bounds[0]
            pairs = bounds[:-1][np.diff(bounds) == 2]
            near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance] if len(pairs) else pairs
            found = [np.stack([values[near], values[near + 1]])]
            found += [_forest(values[s:e], distance) for s, e in zip(bounds[:-1], bounds[1:]) if e - s > 2]
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return groups.where(F.size("members") > 1).select("members").mapInArrow(connect, "a long, b long")


def _forest(values: np.ndarray, distance: int) -> np.ndarray:
    """Edges that join each fingerprint to one reached before it, component by component."""
    left, edges = values, []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= distance
            edges += [(at, b) for b in left[near]]
            queue += list(left[near])
            left = left[~near]
    return np.array(edges, np.int64).reshape(-1, 2).T


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest ``doc_id`` that can be
    reached over links.  All texts without words share fingerprint zero and so
    one component.  Repeated rows stay repeated and share a component.
    """
    checkpoint_root(docs.sparkSession)
    stored = fingerprints(docs, shingle).checkpoint()
    # Copies and texts with equal fingerprints collapse to one node before any comparison.
    nodes = stored.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    joined = connected_components(links(nodes.select("fingerprint"), distance))
    named = nodes.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = named.join(smallest, "component").select("fingerprint", "component_id")
    return stored.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
