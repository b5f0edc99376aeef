"""Static range asymmetric numeral system (rANS) for blocks of token ids.

One frequency table, counted over the whole corpus, codes every block. A block deals its ids to
interleaved lanes in turn. All lanes take a step together, so each step is a few array operations.
At regular steps a checkpoint keeps the lane states and the place in the stream; decoding can start
at any of them.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

SCALE_BITS = 20
LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
MOST_LANES = 2048
IDS_PER_LANE = 128
CHECKPOINT_STEPS = 128


class FrequencyTable:
    """Counts of ids scaled to a power of two; every id that occurs keeps a frequency of 1 at least."""

    def __init__(self, counts: np.ndarray) -> None:
        total, scale = int(counts.sum()), 1 << SCALE_BITS
        if np.count_nonzero(counts) > scale // 2:
            raise ValueError("too many different ids for the frequency scale")
        freq = np.where(counts > 0, np.maximum(1, counts.astype(float) / max(1, total) * scale).astype(np.int64), 0)
        spare = scale - int(freq.sum())
        for i in np.argsort(-freq, kind="stable"):
            if not total or not spare:
                break
            change = max(spare, -(int(freq[i]) // 2))
            freq[i] += change
            spare -= change
        self.freq = freq.astype(np.uint64)
        self.start = np.cumsum(self.freq) - self.freq
        self.id_at = np.repeat(np.arange(len(freq), dtype=np.int32), freq)


class Block(NamedTuple):
    """An encoded run of ids. ``states`` and ``offsets`` hold one entry for each checkpoint."""

    n_ids: int
    lanes: int
    stream: bytes
    states: bytes
    offsets: list[int]
    checksum: int


def encode(ids: np.ndarray, table: FrequencyTable) -> Block:
    """Encodes ids that all occur in ``table``."""
    n = len(ids)
    lanes = min(MOST_LANES, max(1, n // IDS_PER_LANE))
    x = np.full(lanes, LOW)
    freq, start = table.freq[ids], table.start[ids]
    limit = freq << np.uint64(63 - SCALE_BITS)
    words, states = [], []
    steps = -(-n // lanes)
    for step in range(steps - 1, -1, -1):
        part = slice(step * lanes, min(n, (step + 1) * lanes))
        now, f = x[:part.stop - part.start], freq[part]
        full = now >= limit[part]
        words.append(now[full].astype(np.uint32))
        now = np.where(full, now >> WORD_BITS, now)
        quotient = now // f
        x[:len(now)] = (quotient << np.uint64(SCALE_BITS)) + (now - quotient * f) + start[part]
        if step % CHECKPOINT_STEPS == 0:
            states.append(x.copy())
    words.reverse()
    ends = np.cumsum([0, *map(len, words)])
    return Block(n, lanes, np.concatenate(words).astype("<u4").tobytes() if words else b"",
                 np.concatenate(states[::-1]).astype("<u8").tobytes() if states else b"",
                 ends[:steps:CHECKPOINT_STEPS].tolist(), zlib.crc32(ids.astype("<u4").tobytes()))


def decode(block: Block, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from checkpoint ``first`` up to checkpoint ``last`` (default: to the end).

    Decoding a whole block verifies its checksum.
    """
    lanes, span = block.lanes, block.lanes * CHECKPOINT_STEPS
    begin, end = first * span, block.n_ids if last is None else min(block.n_ids, last * span)
    if end <= begin:
        return np.empty(0, np.int32)
    stream = np.frombuffer(block.stream, "<u4")
    x = np.frombuffer(block.states, "<u8")[first * lanes:(first + 1) * lanes].copy()
    at, mask, out = block.offsets[first], np.uint64((1 << SCALE_BITS) - 1), np.empty(end - begin, np.int32)
    for i in range(begin, end, lanes):
        now = x[:min(lanes, end - i)]
        slot = now & mask
        found = table.id_at[slot]
        out[i - begin:i - begin + len(now)] = found
        now = table.freq[found] * (now >> np.uint64(SCALE_BITS)) + slot - table.start[found]
        low = np.flatnonzero(now < LOW)
        now[low] = (now[low] << WORD_BITS) | stream[at:at + len(low)]
        at += len(low)
        x[:len(now)] = now
    if first == 0 and end == block.n_ids and zlib.crc32(out.astype("<u4").tobytes()) != block.checksum:
        raise ValueError("a block of token ids is damaged: its checksum differs")
    return out
