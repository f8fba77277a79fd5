"""Static range asymmetric numeral system (rANS) for blocks of token ids.

All blocks of a corpus share one frequency table. A block interleaves ``LANES``
coder states over one stream of 32-bit words, which makes each step a vector
operation. Every ``CHECKPOINT_STEPS`` steps the block keeps its states and stream
position, so several readers can decode parts of one block at the same time. A
CRC-32 of the ids guards each block.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Frequencies of a table add up to 2**PRECISION.
PRECISION = 20
LANES = 512
CHECKPOINT_STEPS = 256

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEADER = np.dtype([("tokens", "<u8"), ("words", "<u8"), ("checkpoints", "<u4"), ("crc", "<u4")])


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2**PRECISION, at least 1 for every id that occurs."""
    total, seen = int(counts.sum()), counts > 0
    out = np.zeros(len(counts), np.int64)
    if not total:
        return out
    if int(seen.sum()) > 1 << PRECISION:
        raise ValueError(f"more than {1 << PRECISION} different ids")
    out[seen] = np.maximum(1, (counts[seen].astype(np.float64) / total * (1 << PRECISION)).astype(np.int64))
    surplus = int(out.sum()) - (1 << PRECISION)
    for at in np.argsort(-out, kind="stable"):  # the most frequent ids carry the rounding
        if not surplus:
            break
        change = min(surplus, int(out[at]) - 1) if surplus > 0 else surplus
        out[at] -= change
        surplus -= change
    return out


@dataclass(frozen=True)
class Table:
    """The frequency table that all blocks share."""

    frequencies: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self.frequencies)[:-1]))


class RangeCoder:
    """Encoder and decoder for one shared table."""

    def __init__(self, table: Table) -> None:
        self._frequency = table.frequencies.astype(np.uint64)
        self._start = table.starts.astype(np.uint64)
        self._symbol = np.repeat(np.arange(len(table.frequencies), dtype=np.uint32), table.frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """One self-contained block; ``ids`` are non-negative integers that the table holds."""
        ids = ids.astype(np.uint32)
        steps = -(-len(ids) // LANES)
        state = np.full(LANES, _LOW, np.uint64)
        words: list[np.ndarray] = []
        saved: list[np.ndarray] = []
        written, positions = 0, []
        for step in range(steps - 1, -1, -1):
            part = ids[step * LANES : (step + 1) * LANES]
            own = state[: len(part)]
            frequency = self._frequency[part]
            if not frequency.all():
                raise ValueError("an id is not in the frequency table")
            full = own >= frequency << np.uint64(63 - PRECISION)
            if full.any():
                words.append((own[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
                written += len(words[-1])
                own = np.where(full, own >> _WORD, own)
            quotient, rest = np.divmod(own, frequency)
            state[: len(part)] = (quotient << np.uint64(PRECISION)) + rest + self._start[part]
            if step % CHECKPOINT_STEPS == 0:
                saved.append(state.astype("<u8"))
                positions.append(written)
        header = np.array([(len(ids), written, len(saved), zlib.crc32(ids.astype("<u4").tobytes()))], _HEADER)
        at = written - np.array(positions[::-1], "<u8")
        return b"".join([header.tobytes(), at.astype("<u8").tobytes(), *(s.tobytes() for s in saved[::-1]), *(w.tobytes() for w in words[::-1])])

    def decode(self, block: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids between two checkpoints of a block, all of them by default.

        A whole block is checked against its checksum; damage is an error.
        """
        header = np.frombuffer(block, _HEADER, 1)[0]
        count, tokens = int(header["checkpoints"]), int(header["tokens"])
        last = count if last is None else min(last, count)
        offset = _HEADER.itemsize
        positions = np.frombuffer(block, "<u8", count, offset)
        states = np.frombuffer(block, "<u8", count * LANES, offset + 8 * count).reshape(count, LANES)
        words = np.frombuffer(block, "<u4", int(header["words"]), offset + 8 * count * (1 + LANES)).astype(np.uint64)
        start, stop = first * CHECKPOINT_STEPS * LANES, min(tokens, last * CHECKPOINT_STEPS * LANES)
        out = np.empty(max(0, stop - start), np.uint32)
        if len(out):
            state, at = states[first].copy(), int(positions[first])
            mask = np.uint64((1 << PRECISION) - 1)
            for k in range(0, len(out), LANES):
                n = min(LANES, len(out) - k)
                own = state[:n]
                slot = own & mask
                part = self._symbol[slot]
                out[k : k + n] = part
                own = self._frequency[part] * (own >> np.uint64(PRECISION)) + slot - self._start[part]
                low = own < _LOW
                short = int(low.sum())
                if short:
                    own[low] = (own[low] << _WORD) | words[at : at + short]
                    at += short
                state[:n] = own
        if first == 0 and last == count and zlib.crc32(out.astype("<u4").tobytes()) != int(header["crc"]):
            raise ValueError("the block's checksum does not match its ids")
        return out
