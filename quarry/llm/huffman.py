"""Canonical length-limited Huffman codes over integer ids, encoded and decoded in numpy."""

from __future__ import annotations

import numpy as np


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for symbols with positive counts (package-merge).

    A symbol alone gets one bit.  Ties between equal counts go to the earlier
    symbol, so equal counts always give equal codes.
    """
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit codes of {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    weights, levels = leaves, []
    for _ in range(limit - 1):
        even = len(weights) // 2 * 2
        packages = weights[0:even:2] + weights[1:even:2]
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < n)  # True: a symbol, False: a package of the level before
        weights = merged[by_weight]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        symbols = int(is_leaf[:take].sum())
        lengths[:symbols] += 1
        take = 2 * (take - symbols)
    lengths[:take] += 1
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code given by each symbol's length in bits (0: the symbol has no code)."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(self.lengths)
        by_length = used[np.argsort(self.lengths[used], kind="stable")]
        bits = self.lengths[by_length]
        self.limit = int(bits.max(initial=1))
        span = np.int64(1) << (self.limit - bits)
        first = np.cumsum(span) - span  # codes padded with zeros on the right
        self._codes = np.zeros(len(self.lengths), np.uint64)
        self._codes[by_length] = (first >> (self.limit - bits)).astype(np.uint64)
        self._symbols = np.zeros(1 << self.limit, np.uint32)
        self._symbols[: int(span.sum())] = np.repeat(by_length, span)
        self._bits = np.ones(1 << self.limit, np.int64)
        self._bits[: int(span.sum())] = np.repeat(bits, span)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream (with 8 spare bytes) and the bit at which each id begins."""
        bits = self.lengths[ids]
        begin = np.cumsum(bits) - bits
        words = np.zeros(int(bits.sum()) // 64 + 2, np.uint64)
        if len(ids):
            word, room = begin >> 6, 64 - (begin & 63) - bits
            codes = self._codes[ids]
            fits = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[starts]] = np.add.reduceat(fits, starts)
            over = np.flatnonzero(room < 0)  # at most one code runs into each next word
            words[word[over] + 1] += codes[over] << (64 + room[over]).astype(np.uint64)
        return words.astype(">u8").tobytes(), begin

    def decode(self, stream: np.ndarray, begin: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Ids of many runs at once: ``n[i]`` ids from bit ``begin[i]`` on, run after run."""
        order = np.argsort(-n, kind="stable")
        at, left = begin[order].astype(np.int64), n[order]
        place = (np.cumsum(n) - n)[order]
        out = np.empty(int(n.sum()), np.uint32)
        window = np.ndarray(len(stream) - 3, ">u4", stream, strides=(1,))
        mask = (1 << self.limit) - 1
        for step in range(int(n.max(initial=0))):
            runs = int(np.searchsorted(-left, -step, side="left"))  # runs with more than ``step`` ids
            at = at[:runs]
            code = (window[at >> 3].astype(np.int64) >> (32 - self.limit - (at & 7))) & mask
            out[place[:runs] + step] = self._symbols[code]
            at = at + self._bits[code]
        return out
