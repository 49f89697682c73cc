"""Words and word n-grams of Arrow text columns, hashed with numpy.

The functions work on the UTF-8 buffer of a whole batch, so the cost is a few
array passes per byte instead of a Python step per word. Memory stays within a
small multiple of SLICE_BYTES, or of the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is evenly distributed."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash base and of its inverse, for positions below ``size``."""
    capacity = max(SLICE_BYTES, 1 << (size - 1).bit_length())
    if capacity not in _powers:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(capacity, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        if capacity > SLICE_BYTES:
            return tuple(tables)
        _powers[capacity] = tuple(tables)
    return _powers[capacity]


class Words:
    """The words of some texts: byte spans, 64-bit hashes, and the first word of each text."""

    def __init__(self, data, starts, ends, hashes, first):
        self.data, self.starts, self.ends, self.hashes, self.first = data, starts, ends, hashes, first


class WordScanner:
    """Finds maximal runs of word bytes; unless ``fold`` is off, A-Z count as a-z in the hashes.

    ``is_word_byte`` gives 0 or False for other bytes. Between neighbours for
    which it gives 1 and 2, a run is split.
    """

    def __init__(self, is_word_byte, fold: bool = True):
        folded = np.arange(256)
        folded[65:91] += 32 * fold
        self.folded = folded.astype(np.uint8)
        self.kind = np.array([int(is_word_byte(int(b))) for b in folded], np.uint8)
        self.value = (folded + 1).astype(np.uint64)

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; none spans two texts."""
        inside = np.zeros(len(data) + 2, bool)
        kind = self.kind[data]
        inside[1:-1] = kind > 0
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        split = np.flatnonzero((kind[1:] + kind[:-1] == 3) & (kind[1:] > 0) & (kind[:-1] > 0))
        begins[split + 1] = stops[split] = True
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges + 1]
        stops[edges - 1] = inside[edges]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        return Words(data, starts, ends, self._hashes(data, starts, ends), np.searchsorted(starts, offsets))

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out, i = np.empty(len(starts), np.uint64), 0
        while i < len(starts):
            base = int(starts[i])
            j = max(i + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
            piece = data[base:int(ends[j - 1])]
            power, inverse = _power_tables(len(piece))
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(self.value[piece] * power[:len(piece)], out=sums[1:])
            a, b = starts[i:j] - base, ends[i:j] - base
            out[i:j] = mix((sums[b] - sums[a]) * inverse[a])
            i = j
        return out


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text offsets) of runs of rows up to SLICE_BYTES, or of one longer row.

    A null text counts as an empty one.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word.

    Runs that cross from one text into the next are included; callers leave them out.
    """
    total, factor = np.zeros(max(0, len(words) - size + 1), np.uint64), np.uint64(1)
    for k in range(size):
        total += words[k:k + len(total)] * factor
        factor = np.uint64(int(factor) * int(_NEXT_WORD) % (1 << 64))
    return mix(total + np.uint64(size))
