"""Whole texts as NumPy arrays inside a task: UTF-8 bytes, word positions and substring hashes.

Spark hands a task its rows as Arrow batches. These helpers view a text column as
one byte array with document offsets, so the work per word is vectorised.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once in a task, so that arrays of 8 bytes for each stay in the processor's cache.
#: A single longer document is handled alone.
CHUNK_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(inside: Iterable[int]) -> np.ndarray:
    """A 256-entry table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(inside)] = True
    return table


#: Bytes of words that end at ASCII white space.
SPACED_WORD = ~byte_class([0x20, *range(0x09, 0x0E)])
#: Bytes of words made of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC_WORD = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20250201).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, end to end, and the offsets of its rows; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, pa.scalar("" if pa.types.is_string(column.type) else b"", column.type))
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of text at most, or list entries, one row at least."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch.schema.field(column).type) else pc.binary_length
        sizes = pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside`` bytes, never across rows, and the first word of each row.

    The third array has one entry more than there are rows, like ``offsets``.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    within = inside[data]
    opens, closes = within.copy(), within.copy()
    opens[1:] &= ~within[:-1]
    closes[:-1] &= ~within[1:]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    opens[firsts], closes[lasts] = within[firsts], within[lasts]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    out = []
    for base in (_MULTIPLIER, inverse):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SubstringHashes:
    """64-bit hashes of any substrings of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray, fold_case: bool = False) -> None:
        size = 1 << max(12, int(len(data)).bit_length())
        self._forward, self._back = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _EXACT)[data] * self._forward[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]`` for each pair; equal strings have equal hashes wherever they stand."""
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def sliding(self, width: int) -> np.ndarray:
        """A weaker hash of the ``width`` bytes from each position on; only its upper bits are well spread."""
        out = self._sums[width:] - self._sums[:-width]
        out *= self._back[: len(out)]
        return out


def windows(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words of a row, and the window bounds of the rows.

    A row with fewer words, but not none, has one window of all its words.
    """
    counts = np.diff(firsts)
    windowed = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(windowed)))
    total = int(bounds[-1])
    if not total:
        return np.zeros(0, np.uint64), bounds
    rows = np.repeat(np.arange(len(counts)), windowed)
    at = firsts[:-1][rows] + np.arange(total) - bounds[:-1][rows]
    length = np.minimum(counts[rows], width)
    out = np.zeros(total, np.uint64)
    for k in range(width):
        more = k < length
        out = np.where(more, mix(out * _MULTIPLIER + hashes[np.minimum(at + k, len(hashes) - 1)] + np.uint64(1)), out)
    return out, bounds


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as maximal spans in order; spans that touch are joined."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    first = np.ones(len(starts), bool)
    first[1:] = starts[1:] > ends[:-1]
    last = np.ones(len(starts), bool)
    last[:-1] = first[1:]
    return starts[first], ends[last]


def without_spans(text: str | bytes | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without the given byte spans, which are in order and apart; a character that loses a byte goes."""
    if text is None or (isinstance(text, str) and not spans):
        return text
    data, kept, at = text.encode() if isinstance(text, str) else text, [], 0
    for start, end in spans:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]]).decode(errors="ignore")
