"""Maximal repeats in a set of short texts, from the interval tree of an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Suffixes that are sorted at once; whole groups of equal prefixes stay together.
SORTED_SUFFIXES = 20_000


def intervals(lcp: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals (length, first row, last row) of at least ``least``, children before parents.

    ``lcp[k]`` is the common prefix of rows k - 1 and k; the stack holds the open intervals.
    """
    stack = [(0, 0)]
    for row, length in enumerate([*lcp[1:], 0], start=1):
        first = row - 1
        while stack[-1][0] > length:
            depth, first = stack.pop()
            if depth >= least:
                yield depth, first, row - 1
        if length > stack[-1][0]:
            stack.append((length, first))


def maximal_repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray, least: int, first: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every maximal repeat of at least ``least`` bytes, with all its occurrences.

    Suffix k is ``data[starts[k]:ends[k]]``, at least ``least`` long; equal ``groups``
    mark equal prefixes of that length. ``first`` is true where no byte precedes the
    suffix in its text. Yields (length, suffix numbers). A repeat counts if its
    occurrences are preceded by different bytes, else a longer one covers it.
    """
    before = np.where(first, -1 - np.arange(len(starts)), data[np.maximum(starts, 1) - 1])
    order = np.argsort(groups, kind="stable")
    bounds = np.flatnonzero(np.concatenate(([True], np.diff(groups[order]) != 0)))
    sizes = np.diff(np.append(bounds, len(order)))
    left = before[order]
    diverse = np.minimum.reduceat(left, bounds) != np.maximum.reduceat(left, bounds) if len(bounds) else np.zeros(0, bool)
    order = order[np.repeat(diverse & (sizes > 1), sizes)]
    at = 0
    while at < len(order):
        stop = min(at + SORTED_SUFFIXES, len(order))
        while stop < len(order) and groups[order[stop]] == groups[order[stop - 1]]:
            stop += 1
        yield from _repeats(data, starts, ends, least, before, order[at:stop])
        at = stop


def _repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int, before: np.ndarray, own: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    length = ends[own] - starts[own]
    width = int(length.max())
    columns = np.arange(width)
    text = data[np.minimum(starts[own][:, None] + columns, len(data) - 1)]
    text[columns >= length[:, None]] = 0
    order = np.lexsort((length, text.reshape(-1).view(f"S{width}")))  # trailing zeros compare like the end of a text
    own, text, length = own[order], text[order], length[order]
    differs = text[1:] != text[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    lcp = np.concatenate(([0], np.minimum(common, np.minimum(length[1:], length[:-1]))))
    left = before[own]
    for depth, low, high in intervals(lcp.tolist(), least):
        part = left[low : high + 1]
        if (part != part[0]).any():
            yield depth, own[low : high + 1]
