"""Range asymmetric numeral coding of token ids with numpy.

A block deals its ids out over interleaved lanes, each with a coder state of
its own, so one numpy step codes one id per lane. Checkpoints keep the states
of all lanes every CHECKPOINT_ROWS steps; decoding can start at any of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
SCALE = np.uint64(SCALE_BITS)
MAX_LANES, CHECKPOINT_ROWS = 1024, 256


class Frequencies:
    """Frequencies of ids 0..n-1, scaled to a sum of 2**SCALE_BITS; seen ids keep at least 1."""

    def __init__(self, scaled: np.ndarray):
        self.scaled = scaled.astype(np.uint64)
        self.below = np.concatenate(([0], np.cumsum(self.scaled)[:-1])).astype(np.uint64)
        self.ids = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled.astype(np.int64))

    @staticmethod
    def scale(counts: np.ndarray) -> np.ndarray:
        """Scale counts over all ids; needs fewer than 2**SCALE_BITS different ids."""
        total, size = int(counts.sum()), 1 << SCALE_BITS
        if not total:
            return np.zeros(len(counts), np.int64)
        scaled = np.where(counts > 0, np.maximum(1, counts.astype(np.float64) * size // total), 0).astype(np.int64)
        excess = int(scaled.sum()) - size
        for i in np.argsort(-scaled):  # the most frequent ids lose or gain least by it
            step = min(excess, int(scaled[i]) // 2) if excess > 0 else excess
            scaled[i] -= step
            excess -= step
            if not excess:
                return scaled
        raise ValueError(f"more than {size} different ids")


class Block(NamedTuple):
    lanes: int
    words: bytes  # uint32, in decoding order
    positions: bytes  # int64: the next word at each checkpoint
    states: bytes  # uint64: the lanes' states at each checkpoint


def encode(ids: np.ndarray, model: Frequencies) -> Block:
    """Code ids that all have a frequency; the lane of an id is its index modulo the lane count."""
    lanes = int(np.clip(len(ids) // 64, 1, MAX_LANES))
    state, out, kept = np.full(lanes, LOWEST, np.uint64), [], []
    for row in range((len(ids) - 1) // lanes, -1, -1):
        part = ids[row * lanes:(row + 1) * lanes]
        x, f = state[:len(part)], model.scaled[part]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out.append((x[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        x = np.where(full, x >> WORD, x)
        times = x // f
        state[:len(part)] = (times << SCALE) + (x - times * f) + model.below[part]
        if row % CHECKPOINT_ROWS == 0:
            kept.append((len(out), state.copy()))
    sizes = np.cumsum([0, *map(len, out)])
    positions = np.array([sizes[-1] - sizes[n] for n, _ in reversed(kept)], np.int64)
    return Block(lanes, b"".join(w.tobytes() for w in reversed(out)), positions.tobytes(),
                 b"".join(s.tobytes() for _, s in reversed(kept)))


def decode(block: Block, size: int, model: Frequencies, checkpoint: int = 0) -> np.ndarray:
    """The ids of a block of ``size`` ids, from a checkpoint on."""
    words = np.frombuffer(block.words, np.uint32)
    lanes, first = block.lanes, checkpoint * CHECKPOINT_ROWS * block.lanes
    out = np.empty(max(0, size - first), np.uint32)
    if not len(out):
        return out
    at = int(np.frombuffer(block.positions, np.int64)[checkpoint])
    state = np.frombuffer(block.states, np.uint64)[checkpoint * lanes:(checkpoint + 1) * lanes].copy()
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for start in range(0, len(out), lanes):
        x = state[:len(out) - start]
        slot = x & mask
        ids = model.ids[slot]
        x = model.scaled[ids] * (x >> SCALE) + slot - model.below[ids]
        low = np.flatnonzero(x < LOWEST)
        x[low] = x[low] << WORD | words[at:at + len(low)]
        at += len(low)
        state[:len(x)] = x
        out[start:start + len(x)] = ids
    return out
