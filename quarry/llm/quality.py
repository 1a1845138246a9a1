"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector with a few entries of +1 and -1.
A word's meaning vector is the sum of the index vectors found next to it in the
whole corpus; sums are whole numbers, so partial sums from all tasks add up to
the same vectors in any order.  A document is the pooled vectors of its words.
A two-layer network, fitted on labelled documents, turns that into a
probability, and a temperature fitted on documents kept aside calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts
from quarry.llm.words import WordStream, hashes, plain, shapes, word_stream
from quarry.session import fresh_dir

#: Words share this many vectors by hash, word shapes (case and punctuation) the next ones.
WORD_VECTORS, SHAPE_VECTORS = 1 << 15, 1 << 10
DIMENSIONS = 24
#: Words on either side that count as near.
REACH = 2
#: How far apart words are compared, to tell texts that repeat themselves.
ECHOES = 3
#: Labelled documents that the network is fitted on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Parts into which ids are hashed when far more documents than that are labelled.
DRAWS = 1 << 20

#: Bytes of text handled at once; each word takes some hundred bytes of vectors meanwhile.
CHUNK = 2 << 20

_ALL = WORD_VECTORS + SHAPE_VECTORS
_SLICES = 32


def index_vectors() -> np.ndarray:
    """Four entries of +1 or -1 for each word and shape."""
    random = np.random.default_rng(3)
    out = np.zeros((_ALL, DIMENSIONS), np.float32)
    where = random.permuted(np.tile(np.arange(DIMENSIONS), (_ALL, 1)), axis=1)[:, :4]
    np.put_along_axis(out, where, random.choice([-1, 1], where.shape), axis=1)
    return out


def _numbers(stream: WordStream) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of each word in the stream and of its shape."""
    word = (hashes(plain(stream.words)) % np.uint64(WORD_VECTORS)).astype(np.int64)
    shape = WORD_VECTORS + (hashes(shapes(stream.words)) % np.uint64(SHAPE_VECTORS)).astype(np.int64)
    return word[stream.codes], shape[stream.codes]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Meaning vectors of unit length from all documents; their number is fixed."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums = index_vectors(), np.zeros((DIMENSIONS, _ALL), np.int64)
        for batch in batches:
            stream = word_stream(batch["text"])
            if not len(stream.codes):
                continue
            word, shape = _numbers(stream)
            doc = np.repeat(np.arange(len(batch)), np.diff(stream.bounds))
            own = index[word] + index[shape]
            near = np.zeros_like(own)
            for distance in range(1, REACH + 1):
                same = (doc[distance:] == doc[:-distance])[:, None]
                near[distance:] += own[:-distance] * same
                near[:-distance] += own[distance:] * same
            for d, values in enumerate(np.ascontiguousarray(near.T)):
                sums[d] += np.bincount(word, values, _ALL).astype(np.int64) + np.bincount(shape, values, _ALL).astype(np.int64)
        pieces = np.array_split(sums.T, _SLICES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_SLICES), pa.int32()), pa.array([np.ascontiguousarray(p).tobytes() for p in pieces], pa.binary())], names=["slice", "sums"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, sums in zip(batch["slice"].to_pylist(), batch["sums"].to_pylist()):
                totals[number] = totals.get(number, 0) + np.frombuffer(sums, np.int64)
        for number, sums in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([sums.tobytes()], pa.binary())], names=["slice", "sums"])

    schema = "slice int, sums binary"
    parts = map_texts(docs, gather, schema, CHUNK).repartition("slice").mapInArrow(add, schema).orderBy("slice").collect()
    if not parts:
        return np.zeros((_ALL, DIMENSIONS), np.float32)
    sums = np.concatenate([np.frombuffer(p["sums"], np.int64) for p in parts]).reshape(_ALL, DIMENSIONS).astype(np.float64)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``features`` of every document.

    The features are mean and spread of the vectors of its words and shapes,
    how alike words at small distances are, and its length.
    """

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stream = word_stream(batch["text"])
            n = np.diff(stream.bounds)
            out = np.zeros((len(n), 4 * DIMENSIONS + ECHOES + 1), np.float32)
            doc = np.repeat(np.arange(len(n)), n)
            if len(stream.codes):
                filled, count = np.flatnonzero(n), n[n > 0, None]
                for i, number in enumerate(_numbers(stream)):
                    own = vectors[number]
                    mean = np.add.reduceat(own, stream.bounds[filled]) / count
                    spread = np.add.reduceat(own * own, stream.bounds[filled]) / count - mean**2
                    at = 2 * DIMENSIONS * i
                    out[filled, at : at + 2 * DIMENSIONS] = np.hstack([mean, np.sqrt(np.maximum(spread, 0))])
                    if i == 0:
                        for distance in range(1, ECHOES + 1):
                            alike = np.einsum("ij,ij->i", own[distance:], own[:-distance]) * (doc[distance:] == doc[:-distance])
                            out[:, -1 - distance] = np.bincount(doc[distance:], alike, len(n)) / np.maximum(n, 1)
            out[:, -1] = np.log1p(n)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.FixedSizeListArray.from_arrays(out.ravel(), out.shape[1]).cast(pa.list_(pa.float32()))],
                names=["doc_id", "features"],
            )

    return map_texts(docs, pool, f"doc_id {dict(docs.dtypes)['doc_id']}, features array<float>", CHUNK)


class Network:
    """Two layers and a temperature, fitted with Adam on standardised features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 5):
        random = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        x, y = (features - self.mean) / self.scale, labels.astype(np.float64)
        aside = random.random(len(y)) < 0.2 if len(y) >= 50 else np.zeros(len(y), bool)
        self.weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        train, step = np.flatnonzero(~aside), 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(train), max(len(train) // 128, 1)):
                step += 1
                inner = np.tanh(x[rows] @ self.weights[0] + self.weights[1])
                error = (1 / (1 + np.exp(-(inner @ self.weights[2] + self.weights[3]))) - y[rows]) / len(rows)
                back = np.outer(error, self.weights[2]) * (1 - inner**2)
                slopes = [x[rows].T @ back + 1e-4 * self.weights[0], back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
                for w, g, a, b in zip(self.weights, slopes, first, second):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= 0.003 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
        if aside.any():
            raw, kept = self._raw(features[aside]), y[aside]
            options = np.geomspace(0.25, 8, 60)
            self.temperature = min(options, key=lambda t: np.logaddexp(0, np.where(kept == 1, -raw, raw) / t).sum())

    def _raw(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh((features - self.mean) / self.scale @ self.weights[0] + self.weights[1])
        return inner @ self.weights[2] + self.weights[3]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._raw(features) / self.temperature, -50, 50)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad) of the
    documents to learn from; only their texts and labels are used, those of up
    to :data:`TRAINING_DOCUMENTS` documents drawn from all of them.  Null and
    empty texts get a score like any other; repeated rows get the same score.
    Without labels, or with one kind only, every score is the share of good
    labels (one half without any).
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "document-vectors")
    pooled(docs, word_vectors(docs)).write.parquet(path)
    stored = spark.read.parquet(path)
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)").dropDuplicates(["doc_id"])
    # Ids are chosen before any features move; of many labels an evenly drawn share goes into the choice.
    labelled = known.join(stored.select("doc_id"), "doc_id", "left_semi")
    share = int(DRAWS * min(1, 2 * TRAINING_DOCUMENTS / max(labelled.count(), 1)))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = labelled.where(F.pmod(order[0], F.lit(DRAWS)) <= share).orderBy(*order).limit(TRAINING_DOCUMENTS)
    # A document whose row is repeated teaches once.
    features = stored.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("features").alias("features"))
    sample = features.orderBy(*order).toPandas()
    good = sample["quality"].to_numpy()
    if len(set(good)) < 2:
        return stored.select("doc_id", F.lit(float(good.mean()) if len(good) else 0.5).alias("score"))
    network = Network(np.stack(sample["features"]).astype(np.float64), good)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(network.score(features))], names=["doc_id", "score"])

    return stored.mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
