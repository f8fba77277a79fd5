"""FM-index over a sequence of word ids: count and locate many phrases at once.

The index holds the Burrows-Wheeler transform of a shard's words in a wavelet tree,
so the rank of a word at any row takes a step per bit of the vocabulary. Phrases are
found from their last word to their first, and located by walking back to the nearest
sampled suffix position. All steps are vector operations over every phrase.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Zeros separate segments; an earlier one is the smaller."""
    n = len(symbols)
    rank = symbols.astype(np.int64)
    gaps = np.flatnonzero(rank == 0)
    rank += len(gaps)
    rank[gaps] = np.arange(len(gaps))
    width = 1
    while True:
        later = np.zeros(n, np.int64)
        later[: n - width] = rank[width:] + 1
        key = rank * (max(n, int(rank.max(initial=0))) + 2) + later
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        width *= 2


class WaveletTree:
    """Ranks of symbols in a sequence, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self._levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            zeros = np.concatenate(([0], np.cumsum(~ones)))
            self._levels.append((bit, zeros))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its row."""
        first, last = np.zeros_like(rows), rows
        for bit, zeros in self._levels:
            ones = (symbols >> bit & 1).astype(bool)
            first = np.where(ones, zeros[-1] + first - zeros[first], zeros[first])
            last = np.where(ones, zeros[-1] + last - zeros[last], zeros[last])
        return last - first


class FMIndex:
    """Index of segments of word ids from 1 on, each segment followed by a zero."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = symbols.astype(np.int64)
        order = suffix_order(symbols)
        self._before = symbols[order - 1]  # the row of the first suffix gets the last symbol, a zero
        size = int(symbols.max(initial=0)) + 1
        self._tree = WaveletTree(self._before, max(1, size.bit_length()))
        self._below = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size))))
        self._position = np.where((order % SAMPLE_EVERY == 0) | (self._before == 0), order, -1)
        self._size = size

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row of each phrase, a row of equally many word ids; equal where it does not occur."""
        first, last = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self._before))
        for column in phrases.T[::-1]:
            known = column < self._size
            symbol = np.where(known, column, 0)
            first = np.where(known, self._below[symbol] + self._tree.rank(symbol, first), 0)
            last = np.where(known, self._below[symbol] + self._tree.rank(symbol, last), 0)
            last = np.maximum(first, last)
        return first, last

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes at ``rows``."""
        out = np.empty(len(rows), np.int64)
        open_, rows, steps = np.arange(len(rows)), rows.copy(), 0
        while len(open_):
            position = self._position[rows]
            done = position >= 0
            out[open_[done]] = position[done] + steps
            open_, rows, steps = open_[~done], rows[~done], steps + 1
            symbol = self._before[rows]
            rows = self._below[symbol] + self._tree.rank(symbol, rows)
        return out
