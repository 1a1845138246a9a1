"""Toxicity of whole texts by a bidirectional gated recurrent network.

Texts are read in overlapping windows of words.  A word enters as a vector for
the word itself plus vectors for its short character runs, so that
unseen spellings and inflections of known words still count.  Two gated
recurrent layers read each window in both directions, attention pools their
states, and the highest window decides the document.  Everything is trained and
run in numpy.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import chunks, map_texts, texts_of
from quarry.llm.words import WordStream, character_runs, hashes, plain, word_stream

#: Words in a window and between the starts of two windows.
WINDOW, STRIDE = 24, 12
#: Hashed word vectors, hashed vectors of character runs, and their lengths in bytes.
WORD_VECTORS, RUN_VECTORS, RUN_BYTES = 1 << 14, 1 << 17, (4, 5)
INPUT, HIDDEN = 12, 10
#: Labels of each kind to learn from, chosen by a hash of the id, and the most windows that one text teaches through.
TRAINING_DOCUMENTS, TRAINING_WINDOWS = 3_000, 96
#: Bytes of text scored at once.
CHUNK = 4 << 20

_STEPS, _BATCH = 450, 192


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows and the sum of their values."""
    order = np.argsort(rows, kind="stable")
    starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
    return rows[order[starts]], np.add.reduceat(values[order], starts)


class Words:
    """Distinct words as the numbers of their vectors; word 0 fills up short windows."""

    def __init__(self, words: pa.Array):
        words = pa.concat_arrays([pa.array([""], words.type), plain(words)])
        self.word = (hashes(words) % np.uint64(WORD_VECTORS)).astype(np.int64)
        runs = [character_runs(words, size, RUN_VECTORS) for size in RUN_BYTES]
        length = sum(np.diff(bounds) for _, bounds in runs)
        self.bounds = np.concatenate([[0], np.cumsum(length)])
        self.runs = np.empty(int(self.bounds[-1]), np.int64)
        at = self.bounds[:-1].copy()
        for numbers, bounds in runs:
            size = np.diff(bounds)
            self.runs[np.repeat(at - bounds[:-1], size) + np.arange(bounds[-1])] = numbers
            at += size


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window and the text it belongs to; together they cover every word."""
    n = np.diff(bounds)
    count = np.maximum(-(-(n - WINDOW) // STRIDE) + 1, n > 0)
    text = np.repeat(np.arange(len(n)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return bounds[text] + nth * STRIDE, text


def window_words(stream_codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Word numbers of each window, one row for each place in it; 0 beyond the end of the text."""
    at = starts + np.arange(WINDOW)[:, None]
    return np.where(at < ends, stream_codes[np.minimum(at, len(stream_codes) - 1)] + 1, 0)


class RecurrentNetwork:
    """Weights, training and scoring of the network."""

    def __init__(self, seed: int = 1):
        random, h = np.random.default_rng(seed), HIDDEN

        def normal(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.w = {
            "word": normal(WORD_VECTORS, INPUT, scale=0.1),
            "runs": normal(RUN_VECTORS, INPUT, scale=0.3),
            "pool": normal(2 * h, scale=0.3),
            "out": normal(2 * h, scale=0.3),
            "bias": np.zeros(1, np.float32),
        }
        for side in ("f", "b"):  # forwards, backwards; update gate, reset gate, candidate
            self.w |= {
                f"in_{side}": normal(INPUT, 3 * h, scale=0.5),
                f"own_{side}": normal(h, 3 * h, scale=0.3),
                f"add_{side}": np.repeat(np.float32([-1, 1, 0]), h),
            }
        #: Turns the highest raw window score of a text into a probability.
        self.slope, self.shift = 1.0, 0.0

    def inputs(self, words: Words) -> np.ndarray:
        runs = np.add.reduceat(self.w["runs"][words.runs], words.bounds[:-1]) / np.sqrt(np.diff(words.bounds))[:, None]
        return self.w["word"][words.word] + runs

    def forward(self, numbers: np.ndarray, inputs: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Raw scores of windows given by word numbers (place, window)."""
        steps, n = numbers.shape
        h, w, notes = HIDDEN, self.w, {}
        states = np.empty((steps, n, 2 * h), np.float32)
        for k, side in enumerate("fb"):
            ready = inputs @ w[f"in_{side}"] + w[f"add_{side}"]
            state = np.zeros((n, h), np.float32)
            own, saved = w[f"own_{side}"], []
            for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
                given = ready[numbers[t]]
                gates = _sigmoid(given[:, : 2 * h] + state @ own[:, : 2 * h])
                update, reset = gates[:, :h], gates[:, h:]
                fresh = np.tanh(given[:, 2 * h :] + (reset * state) @ own[:, 2 * h :])
                if keep:
                    saved.append((t, state, update, reset, fresh))
                state = state + update * (fresh - state)
                states[t, :, k * h : (k + 1) * h] = state
            notes[side] = saved
        weight = np.exp(np.clip(states @ w["pool"], -30, 30)) * (numbers > 0)
        weight /= weight.sum(axis=0) + 1e-9
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if keep:
            notes |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ w["out"] + w["bias"], notes

    def slopes(self, numbers: np.ndarray, words: Words, labels: np.ndarray) -> dict:
        """Gradient of the mean cross-entropy over the given windows; for the two tables, the rows in use and theirs."""
        h, w = HIDDEN, self.w
        inputs = self.inputs(words)
        raw, notes = self.forward(numbers, inputs, keep=True)
        error = ((_sigmoid(raw) - labels) / len(labels)).astype(np.float32)
        states, weight, pooled = notes["states"], notes["weight"], notes["pooled"]
        out = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = np.outer(error, w["out"])
        to_weight = weight * (np.einsum("tnh,nh->tn", states, to_pooled) - (pooled * to_pooled).sum(axis=1))
        out["pool"] = np.einsum("tn,tnh->h", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * w["pool"]
        to_inputs = np.zeros_like(inputs)
        for k, side in enumerate("fb"):
            own, back = w[f"own_{side}"], np.zeros((numbers.shape[1], h), np.float32)
            to_own, to_ready = np.zeros_like(own), np.zeros((len(inputs), 3 * h), np.float32)
            to_given = np.empty((*numbers.shape, 3 * h), np.float32)
            for t, state, update, reset, fresh in reversed(notes[side]):
                back = back + to_states[t, :, k * h : (k + 1) * h]
                to_fresh = back * update * (1 - fresh**2)
                to_update = back * (fresh - state) * update * (1 - update)
                through = to_fresh @ own[:, 2 * h :].T
                to_reset = through * state * reset * (1 - reset)
                gates = np.hstack([to_update, to_reset])
                to_own[:, : 2 * h] += state.T @ gates
                to_own[:, 2 * h :] += (reset * state).T @ to_fresh
                to_given[t, :, : 2 * h], to_given[t, :, 2 * h :] = gates, to_fresh
                back = back * (1 - update) + through * reset + gates @ own[:, : 2 * h].T
            rows, sums = _by_row(numbers.ravel(), to_given.reshape(-1, 3 * h))
            to_ready[rows] = sums
            out |= {f"own_{side}": to_own, f"add_{side}": to_ready.sum(axis=0), f"in_{side}": inputs.T @ to_ready}
            to_inputs += to_ready @ w[f"in_{side}"].T
        length = np.diff(words.bounds)
        out["word"] = _by_row(words.word, to_inputs)
        out["runs"] = _by_row(words.runs, np.repeat(to_inputs / np.sqrt(length)[:, None], length, axis=0))
        return out

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Highest raw window score of each text; the score of an empty window for a text without words."""
        stream = word_stream(texts)
        inputs = self.inputs(Words(stream.words))
        starts, text = windows(stream.bounds)
        best = np.full(len(texts), self.w["bias"][0], np.float64)
        filled = np.diff(stream.bounds) > 0
        best[filled] = -np.inf
        for i in range(0, len(starts), 1 << 14):
            part = slice(i, i + (1 << 14))
            numbers = window_words(stream.codes, starts[part], stream.bounds[text[part] + 1])
            np.maximum.at(best, text[part], self.forward(numbers, inputs)[0])
        return best

    def probability(self, raw: np.ndarray) -> np.ndarray:
        return _sigmoid(np.clip(self.slope * raw + self.shift, -50, 50))


def texts_with_runs(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """How many clean and how many toxic texts hold each character run; the last column counts the texts."""
    stream = word_stream(texts)
    words, text = Words(stream.words), np.repeat(np.arange(len(texts)), np.diff(stream.bounds))
    out = np.zeros((2, RUN_VECTORS + 1), np.int64)
    out[:, -1] = np.bincount(labels, minlength=2)
    for some in np.array_split(np.arange(len(labels)), len(labels) // 200 + 1):
        part = slice(*np.searchsorted(text, [some[0], some[-1] + 1]))
        pairs = np.unique(text[part] * (1 << 32) + stream.codes[part] + 1)
        doc, word = pairs >> 32, pairs & 0xFFFFFFFF
        length = np.diff(words.bounds)[word]
        runs = words.runs[np.repeat(words.bounds[word] - np.cumsum(length) + length, length) + np.arange(length.sum())]
        held = np.unique(np.repeat(doc, length) * RUN_VECTORS + runs)
        for kind in (0, 1):
            out[kind, :-1] += np.bincount(held[labels[held // RUN_VECTORS] == kind] % RUN_VECTORS, minlength=RUN_VECTORS)
    return out


def evidence_of(counts: np.ndarray) -> np.ndarray:
    """For each character run, how much more often toxic texts hold it than clean ones (log ratio)."""
    clean, toxic = (counts[:, :-1] + 1) / (counts[:, -1:] + 2)
    return np.log(toxic / clean)


def window_signs(stream: WordStream, words: Words, evidence: np.ndarray) -> np.ndarray:
    """The strongest evidence of toxicity in each window."""
    of_word = np.maximum.reduceat(evidence[words.runs], words.bounds[:-1])
    of_word[0] = -np.inf
    starts, text = windows(stream.bounds)
    parts = [slice(i, i + (1 << 14)) for i in range(0, len(starts), 1 << 14)]
    return np.concatenate([[], *(of_word[window_words(stream.codes, starts[p], stream.bounds[text[p] + 1])].max(axis=0) for p in parts)])


def teaching_parts(texts: pa.Array, evidence: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The parts of each text to learn from, as the text's number and the part's words.

    Texts of up to ``TRAINING_WINDOWS`` windows are taken whole.  Of a longer
    one, half of the windows are those with the strongest evidence in all of
    the text, and half are spread evenly from its start to its end.
    """
    stream = word_stream(texts)
    starts, text = windows(stream.bounds)
    taken = np.ones(len(starts), bool)
    edges, half = np.searchsorted(text, np.arange(len(texts) + 1)), TRAINING_WINDOWS // 2
    long = np.flatnonzero(np.diff(edges) > TRAINING_WINDOWS)
    if len(long):
        signs = window_signs(stream, Words(stream.words), evidence)
        for low, high in zip(edges[long], edges[long + 1]):
            taken[low:high] = False
            taken[low + np.argsort(-signs[low:high], kind="stable")[:half]] = True
            taken[np.linspace(low, high - 1, half).astype(np.int64)] = True
    rows = np.flatnonzero(taken)
    # Neighbouring windows form one part, which has the same windows again.
    fresh = (np.diff(rows, prepend=-2) != 1) | (np.diff(text[rows], prepend=-1) != 0)
    first, last = rows[fresh], rows[np.append(fresh[1:], True)[: len(rows)]]
    size = np.minimum(starts[last] + WINDOW, stream.bounds[text[last] + 1]) - starts[first]
    bounds = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(starts[first] - bounds[:-1], size) + np.arange(bounds[-1])
    words = stream.words.take(pa.array(stream.codes[at]))
    return text[first], pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), " ")


def train(parts: pa.Array, owner: np.ndarray, target: np.ndarray, evidence: np.ndarray, seed: int = 2) -> RecurrentNetwork:
    """Fit the network to parts of labelled texts; ``owner`` is the number of each part's text in ``target``.

    Labels mark whole texts, not windows.  A clean text teaches through all of
    its windows.  A toxic one teaches through the windows that tell it from
    clean texts: first those whose words have character runs found mostly in
    toxic texts, then those that the network itself finds most toxic.
    """
    random, network = np.random.default_rng(seed), RecurrentNetwork()
    stream = word_stream(parts)
    words = stream.words
    starts, part = windows(stream.bounds)
    text = owner[part]
    if len(set(target[text].tolist())) < 2:
        return network

    def numbers_of(rows: np.ndarray) -> np.ndarray:
        return window_words(stream.codes, starts[rows], stream.bounds[part[rows] + 1])

    def telling(scores: np.ndarray, enough: float) -> np.ndarray:
        top = np.full(len(target), -np.inf)
        np.maximum.at(top, text, scores)
        return np.flatnonzero((target[text] == 1) & (scores >= np.minimum(top[text], enough)))

    every, clean = np.arange(len(starts)), np.flatnonzero(target[text] == 0)
    known = Words(words)
    sign = window_signs(stream, known, evidence)
    toxic = telling(sign, np.log(8))
    if (sign[toxic] > np.log(4)).any():  # texts without any such word teach nothing yet
        toxic = toxic[sign[toxic] > np.log(4)]
    pool = clean
    first = {k: np.zeros_like(v) for k, v in network.w.items()}
    second = {k: np.zeros_like(v) for k, v in network.w.items()}
    for step in range(1, _STEPS + 1):
        if step in (_STEPS // 3, _STEPS * 2 // 3):
            inputs = network.inputs(known)
            raw = np.concatenate([network.forward(numbers_of(some), inputs)[0] for some in np.array_split(every, len(every) // (1 << 14) + 1)])
            hard = clean[np.argsort(-raw[clean])[: max(len(clean) // 50, 1)]]
            pool = np.concatenate([clean, np.repeat(hard, 20)])
            toxic = np.union1d(toxic[raw[toxic] > -4], np.flatnonzero((target[text] == 1) & (raw > 2)))
            if not len(toxic):
                toxic = telling(raw, 0)
        rows = np.concatenate([random.choice(toxic, _BATCH // 3), random.choice(pool, _BATCH - _BATCH // 3)])
        used, numbers = np.unique(np.append(numbers_of(rows).ravel(), 0), return_inverse=True)
        slopes = network.slopes(numbers[:-1].reshape(WINDOW, -1), Words(words.take(pa.array(used[1:] - 1))), target[text[rows]])
        rate = 0.01 if step < _STEPS * 0.7 else 0.003
        for name, w in network.w.items():
            rows, g = slopes[name] if name in ("word", "runs") else (slice(None), slopes[name])
            a = first[name][rows] = 0.9 * first[name][rows] + 0.1 * g
            b = second[name][rows] = 0.99 * second[name][rows] + 0.01 * g * g
            w[rows] -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-6)
    return network


def _calibrate(network: RecurrentNetwork, raw: np.ndarray, labels: np.ndarray) -> None:
    """Choose slope and shift that make the texts kept aside likeliest."""
    signed = np.where(labels == 1, -1, 1)
    options = [(slope, -slope * middle) for slope in np.geomspace(0.2, 3, 12) for middle in np.linspace(-8, 8, 65)]
    network.slope, network.shift = min(
        options, key=lambda o: np.logaddexp(0, signed * (o[0] * raw + o[1])).mean() + 1e-3 * (np.log(o[0]) ** 2 + (o[1] / o[0]) ** 2 / 16)
    )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every document, from all of its text.

    ``labels`` holds ``doc_id`` and ``toxic`` (1 or 0) of the documents to
    learn from; at most :data:`TRAINING_DOCUMENTS` of each kind are drawn from
    them.  Null and empty texts get the score of a window without words;
    repeated rows get the same score.  Without labels, or with one kind only,
    every score is the share of toxic labels (zero without any).
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    clean, toxic = (
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for kind in (0, 1)
    )
    # The chosen labels are bounded, so they can go to every task; only texts of the sample are shuffled.
    chosen = texts_of(docs).join(F.broadcast(clean.unionByName(toxic)), "doc_id").dropDuplicates(["doc_id"])
    sample = chosen.withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(100)) < 15).checkpoint()
    number = {(r["toxic"], r["aside"]): r["count"] for r in sample.groupBy("toxic", "aside").count().collect()}
    total = sum(number.values())
    if len({kind for kind, _ in number}) < 2:
        return docs.select("doc_id", F.lit(sum(n for (kind, _), n in number.items() if kind) / max(total, 1)).alias("score"))
    calibrated = total >= 100 and {(0, False), (1, False)} <= set(number)
    taught = sample.where(~F.col("aside")) if calibrated else sample

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, RUN_VECTORS + 1), np.int64)
        for batch in chunks(batches, size=CHUNK):
            held += texts_with_runs(batch["text"], batch["toxic"].to_numpy())
        runs = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (runs, *held[:, runs])], names=["run", "clean", "toxic"])

    counts = np.zeros((2, RUN_VECTORS + 1), np.int64)
    found = taught.select("text", "toxic").mapInArrow(count, "run long, clean long, toxic long").groupBy("run").agg(F.sum("clean"), F.sum("toxic")).toArrow()
    counts[:, found[0].to_numpy()] = found[1].to_numpy(), found[2].to_numpy()
    evidence = evidence_of(counts)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=CHUNK):
            text, parts = teaching_parts(batch["text"], evidence)
            rows = batch.select(["doc_id", "toxic"]).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.arange(len(text))), parts], names=["doc_id", "toxic", "nth", "part"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            rows = pa.Table.from_batches(parts).combine_chunks()
            owner = rows["doc_id"].combine_chunks().dictionary_encode().indices.to_numpy()
            _, first = np.unique(owner, return_index=True)
            network = train(rows["part"].combine_chunks(), owner, rows["toxic"].to_numpy()[first], evidence)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network)], pa.binary())], names=["network"])

    kind = dict(docs.dtypes)["doc_id"]
    # Trained in a task: the sample stays off the driver, and numpy keeps to one core there.
    drawn = taught.select("doc_id", "text", "toxic").mapInArrow(draw, f"doc_id {kind}, toxic int, nth long, part string")
    fitted = drawn.repartition(1).sortWithinPartitions("doc_id", "nth").mapInArrow(fit, "network binary").first()
    network = pickle.loads(fitted["network"]) if fitted else RecurrentNetwork()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=CHUNK):
            yield pa.RecordBatch.from_arrays([pa.array(network.score_texts(batch["text"])), batch["toxic"]], names=["raw", "toxic"])

    if calibrated and {(0, True), (1, True)} <= set(number):
        judged = sample.where("aside").select("text", "toxic").mapInArrow(judge, "raw double, toxic int").toArrow()
        _calibrate(network, judged["raw"].to_numpy(), judged["toxic"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = network.score_texts(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(network.probability(raw))], names=["doc_id", "score"])

    return map_texts(docs, score, f"doc_id {kind}, score double", CHUNK)
