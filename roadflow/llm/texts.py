"""Byte-level views of text columns for vectorised work inside Spark tasks.

``text_chunks`` walks an Arrow batch in runs of whole texts of bounded size, so that the
numpy arrays derived from a run stay small whatever the batch holds. ``segment_hashes``
gives 64-bit hashes of any slices of an array from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
WHITESPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, text boundaries) for runs of whole texts. Null counts as empty."""
    column = pc.cast(pc.fill_null(column, ""), pa.large_string())
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    values = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield row, values[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (one to one)."""
    h = hashes ^ (hashes >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def running_sums(values: np.ndarray) -> np.ndarray:
    up, _ = _powers(1 << max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return sums


def segment_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end], equal for equal slices, from ``running_sums(values)``."""
    _, down = _powers(1 << max(20, int(len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every maximal run without white space; runs end with their text."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    black = ~WHITESPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.r_[False, black[:-1]], np.r_[black[1:], False]
    starts = np.flatnonzero(black & (~before | edge[:-1]))
    ends = np.flatnonzero(black & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def shingles(data: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each run of ``width`` lower-cased words, sorted, each once per text.

    A text with fewer words gives its whole word sequence as one shingle; one without words gives none.
    """
    starts, ends, text = words(data, bounds)
    count = np.bincount(text, minlength=len(bounds) - 1)
    first = np.cumsum(count) - count
    sums = running_sums(segment_hashes(running_sums(LOWER[data]), starts, ends))
    at = np.arange(len(starts))
    whole = (count[text] < width) & (at == first[text])
    begin = np.flatnonzero((at + width <= first[text] + count[text]) | whole)
    end = np.minimum(begin + width, first[text[begin]] + count[text[begin]])
    hashes, text = segment_hashes(sums, begin, end), text[begin]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    once = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][: len(hashes)]
    return text[once], hashes[once]


class KeyTable:
    """Places of 64-bit keys in an array of distinct ones, by a hash table that takes whole arrays."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.slots = np.full(1 << (2 * len(keys)).bit_length(), -1, np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._home(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            unplaced = self.slots[at] != left
            left, at = left[unplaced], (at[unplaced] + 1) % len(self.slots)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of every key, -1 where it is unknown."""
        at = self._home(keys)
        found = self.slots[at]
        if not len(self.keys):
            return found
        other = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(other):
            at[other] = (at[other] + 1) % len(self.slots)
            found[other] = self.slots[at[other]]
            other = other[(found[other] >= 0) & (self.keys[found[other]] != keys[other])]
        return found
