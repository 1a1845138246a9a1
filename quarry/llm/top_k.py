"""Exact top-k search by inner product over an impact-ordered index.

Vectors are dealt into blocks of bounded size.  In a block, every dimension
has posting segments: the rows whose component falls into one quantised step.
For a query, a segment's impact is the most that it can add to a score.
Segments are processed by descending impact, which tightens a lower and an
upper bound for every row.  Processing stops only when the bounds prove that
few rows can still be among the best; those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of the index, and queries sent to a block together.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
#: Quantised steps of each dimension.
LEVELS = 256


class ImpactIndex:
    """Posting segments over one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        n, dims = vectors.shape
        self.low = vectors.min(axis=0)
        self.high = vectors.max(axis=0)
        self.step = (self.high - self.low) // LEVELS + 1
        segment = (vectors - self.low) // self.step + np.arange(dims) * LEVELS
        self.rows = (np.argsort(segment.T.ravel(), kind="stable") % n).astype(np.int64)
        self.sizes = np.bincount(segment.ravel(), minlength=dims * LEVELS)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.used = np.flatnonzero(self.sizes)

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best rows, ties to the smaller id, without row ``own_id``."""
        weight = np.abs(query)
        dim, level = np.divmod(self.used, LEVELS)
        bottom = level * self.step[dim]
        top = np.minimum(bottom + self.step[dim] - 1, (self.high - self.low)[dim])
        # A negative weight gains most from small components: measure from the upper end.
        falling = query[dim] < 0
        span = (self.high - self.low)[dim]
        bottom, top = np.where(falling, span - top, bottom), np.where(falling, span - bottom, top)
        least, impact = weight[dim] * bottom, weight[dim] * top
        order = np.argsort(-impact, kind="stable")
        taken = np.cumsum(self.sizes[self.used[order]])
        n, dims = self.vectors.shape
        floor, seen = np.zeros(n), np.zeros(n)
        slack = weight @ (self.step - 1)  # all that a row can lie above the bottoms of its steps
        others = self.ids != own_id
        k = min(k, int(others.sum()))
        possible, done = others, 0
        for share in (0.5, 0.75, 1.0):
            stop = int(np.searchsorted(taken, share * taken[-1])) + 1
            now, done = order[done:stop], stop
            sizes = self.sizes[self.used[now]]
            offset = np.cumsum(sizes) - sizes
            rows = self.rows[np.repeat(self.starts[self.used[now]] - offset, sizes) + np.arange(sizes.sum())]
            floor += np.bincount(rows, np.repeat(least[now], sizes), n)
            seen += np.bincount(rows, minlength=n)
            ahead = impact[order[stop]] if stop < len(order) else 0  # no segment left adds more
            if k:
                bar = np.partition(floor[others], -k)[-k]
                possible = others & (floor + slack + (dims - seen) * ahead >= bar)
            if possible.sum() <= 8 * k:
                break
        at = np.flatnonzero(possible)
        scores = self.vectors[at] @ query
        chosen = np.lexsort((self.ids[at], -scores))[:k]
        return at[chosen], scores[chosen]


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of integers; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _width(vectors: pa.ListArray) -> int:
    return int(vectors.value_lengths().to_numpy(zero_copy_only=False).max(initial=1))


def search(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` best other vectors for every vector that ``is_query`` selects.

    ``vectors`` holds ``vec_id`` and ``embedding``; each component x counts as
    floor(``scale`` * x).  Columns: ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, ties to the smaller ``vec_id``.

    Rows without an id and vectors that are null or hold null, NaN or infinite
    components take no part.  Shorter vectors count as ending in zeros.  A
    repeated ``vec_id`` counts once.  With no other vector there is no row.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    ready = vectors.where(F.col("vec_id").isNotNull() & usable)
    count, asked = ready.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    blocks, groups = -(-count // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    rows = ready.select(F.col("vec_id").cast("long").alias("id"), whole.alias("v"), is_query.alias("asks"))

    def gathered(part: DataFrame, n: int, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        members = F.collect_list(F.struct("id", "v"))
        return part.groupBy(block.alias("block")).agg(members["id"].alias(f"{name}_ids"), members["v"].alias(f"{name}s"))

    index = gathered(rows, blocks, "vector")
    queries = gathered(rows.where("asks"), groups, "query").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built, block, width = None, None, 0
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                vectors, queries = row["vectors"].flatten(), row["querys"].flatten()
                need = max(_width(vectors), _width(queries))
                if row["block"][0].as_py() != block or need > width:
                    ids, first = np.unique(row["vector_ids"].flatten().to_numpy(), return_index=True)
                    built, block, width = ImpactIndex(ids, _matrix(vectors, need)[first]), row["block"][0].as_py(), need
                asked, first = np.unique(row["query_ids"].flatten().to_numpy(), return_index=True)
                out = [(q, *built.best(v, q, k)) for q, v in zip(asked, _matrix(queries, width)[first])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(asked, [len(at) for _, at, _ in out])),
                        pa.array(np.concatenate([built.ids[at] for _, at, _ in out])),
                        pa.array(np.concatenate([score for _, _, score in out])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    # Every block needs all queries. A broadcast would gather these copies on the driver, whatever the size of the queries alone.
    found = queries.hint("merge").join(index, "block").sortWithinPartitions("block").mapInArrow(work, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
