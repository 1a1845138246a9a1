"""Token ids of whole texts, with each distinct word tokenised once for many texts.

The tokenizer's definition is read where the job is submitted and travels with
the tasks, so executors need no copy of the file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarry.llm.batches import binary_array, binary_data, map_texts
from quarry.session import fresh_dir

#: Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 900_000


#: Punctuation that is set apart from the end of a word, so that the word is tokenised once with and without it.
ENDINGS = ".,;:!?|"
#: Latin letters, without the one whose lower case has a mark of its own (U+0130).
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that ignores case and white space and never joins letters to anything else.

    For such a tokenizer the ids of a text are the ids of its pieces, one after
    the other, so only pieces not met before are tokenised.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self.id_type = np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._letters = byte_letters()
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.empty(0, self.id_type)
        self._bounds = np.zeros(1, np.int64)

    def _tokenise(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), self.id_type, int(lengths.sum())), lengths

    def _learn(self, pieces: list[str]) -> None:
        # Latin words need no more than lower case and go straight to the merges.
        plain = [p for p in pieces if p.isalpha() and max(p) < "\u0250" and "İ" not in p]
        merge, letters = self._tokenizer.model.tokenize, self._letters
        found = [[t.id for t in merge(p.lower().encode().decode("latin-1").translate(letters))] for p in plain]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), self.id_type, int(lengths.sum()))
        known = set(plain)
        others = [p for p in pieces if p not in known]
        more, more_lengths = self._tokenise(others)
        self._known.update(zip(chain(plain, others), range(len(self._known), len(self._known) + len(pieces))))
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(np.concatenate([lengths, more_lengths]))])
        self._ids = np.concatenate([self._ids, ids, more])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's closed by ``end_id``, and the bounds of each text in them."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        whole = words.dictionary
        stem = pc.utf8_rtrim(whole, ENDINGS)
        # Only these letters surely stay letters: others may end in a mark once normalised, which joins the punctuation.
        cut = pc.match_substring_regex(stem, f"^[{LATIN}]+$")
        ending = pc.if_else(cut, pc.replace_substring_regex(whole, f"^[{LATIN}]+", ""), "")
        stem = pc.if_else(cut, pc.ascii_lower(stem), whole)
        pieces = pa.concat_arrays([stem, ending]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self._known) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        if new := [p for p in distinct if p not in self._known]:
            self._learn(new)
        number = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        number = number[pieces.indices.to_numpy()].reshape(2, -1).T[words.indices.to_numpy()].ravel()
        starts, lengths = self._bounds[number], self._bounds[number + 1] - self._bounds[number]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])]
        word_bounds = split.offsets.to_numpy().astype(np.int64)
        bounds = before[2 * (word_bounds - word_bounds[0])]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def store_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenise every document once and store the result in the shared folder.

    Returns the stored rows: ``doc_id``, ``n`` (ids with the closing
    ``end_id``), ``part`` (the task that wrote the row), ``before`` (ids that
    task wrote ahead of it) and ``ids``, two or four bytes each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = word_encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, bounds = encoder.encode(batch["text"], end_id)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(bounds)),
                    pa.array(np.full(len(batch), part, np.int32)),
                    pa.array(written + bounds[:-1]),
                    binary_array(ids, bounds * ids.itemsize),
                ],
                names=["doc_id", "n", "part", "before", "ids"],
            )
            written += int(bounds[-1])

    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "token-ids")
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n long, part int, before long, ids binary"
    map_texts(docs, encode, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def stored_ids(ids: pa.Array, n: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of stored rows, end to end, and the bounds of each row in them."""
    data, _ = binary_data(ids)
    bounds = np.concatenate([[0], np.cumsum(n.to_numpy())])
    width = len(data) // max(int(bounds[-1]), 1)
    return data.view(np.uint16 if width == 2 else np.uint32), bounds


def part_offsets(totals: DataFrame) -> dict[int, int]:
    """Ids in all parts before each part, from one (part, n) row for each writing task."""
    offsets, total = {}, 0
    for part, n in totals.groupBy("part").sum("n").orderBy("part").collect():
        offsets[part] = total
        total += n
    return offsets
