"""Texts as streams of word numbers, so that per-word work is done once per distinct word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PUNCTUATION = ".,;:!?|\"'()[]{}<>-*#"


class WordStream(NamedTuple):
    """The words of a run of texts: ``words[codes[bounds[i]:bounds[i + 1]]]`` are those of text i."""

    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def word_stream(texts: pa.Array) -> WordStream:
    """Words between spaces and line ends, as written."""
    split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    words = split.flatten().dictionary_encode()
    bounds = split.offsets.to_numpy().astype(np.int64)
    codes, bounds = words.indices.to_numpy().astype(np.int64), bounds - bounds[0]
    if (empty := pc.index(words.dictionary, "").as_py()) >= 0:  # from repeated spaces
        kept = codes != empty
        codes, bounds = codes[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]
    return WordStream(words.dictionary, codes, bounds)


def plain(words: pa.Array) -> pa.Array:
    """Lower case, without punctuation at either end."""
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


def shapes(words: pa.Array) -> pa.Array:
    """Letter case and punctuation alone: ``Word,`` becomes ``Aa,`` and ``12|`` becomes ``0|``."""
    for pattern, mark in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\p{N}+", "0")):
        words = pc.replace_substring_regex(words, pattern, mark)
    return words


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    from quarry.llm.batches import binary_data

    return binary_data(words.cast(pa.binary()))


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word that is the same on every machine."""
    data, bounds = _bytes_of(words)
    length = np.diff(bounds)
    if not len(data):
        return np.zeros(len(words), np.uint64)
    factors = np.random.default_rng(11).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
    place = np.arange(len(data)) - np.repeat(bounds[:-1], length)
    values = (data.astype(np.uint64) + np.uint64(1)) * factors[place % 64] + (place // 64).astype(np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    out = sums[bounds[1:]] - sums[bounds[:-1]]
    out ^= out >> np.uint64(31)
    return out * np.uint64(0x9E3779B97F4A7C15) ^ (out >> np.uint64(17))


def character_runs(words: pa.Array, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each run of ``size`` bytes in the words, marked at both ends, and each word's bounds."""
    marked = pc.binary_join_element_wise("\x02", words, "\x03" + "\x00" * (size - 2), "")
    data, bounds = _bytes_of(marked)
    runs = np.zeros(max(len(data) - size + 1, 0), np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x100000001B3) + data[i : i + len(runs)]
    runs = (runs ^ (runs >> np.uint64(15))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    length = np.diff(bounds) - size + 1
    kept = np.repeat(bounds[:-1] - np.cumsum(length) + length, length) + np.arange(length.sum())
    return (runs[kept] % np.uint64(buckets)).astype(np.int64), np.concatenate([[0], np.cumsum(length)])
