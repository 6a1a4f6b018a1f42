"""Vectorised work on the UTF-8 bytes of many texts: slices of Arrow batches, words, substring fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SPACES = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@cache
def byte_codes() -> np.ndarray:
    """A fixed random 64-bit code for each byte value."""
    return np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@cache
def lower_table() -> np.ndarray:
    """Byte values with A-Z mapped to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def byte_set(members: Iterable[int]) -> np.ndarray:
    """A table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into row slices of about ``size`` bytes of text, at least one row each.

    Yields the slice, its texts' bytes end to end, and the offsets of the texts in them.
    A null text is empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield batch.slice(first, stop - first), data[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first]
            first = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """The first powers of an odd base modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if count <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:count]


class Fingerprints:
    """64-bit fingerprints of any substrings of ``data`` from one pass of prefix sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_codes()[data] * _powers_of(_BASE, len(data)), out=self.sums[1:])
        self.shift = _powers_of(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def windows(self, start: int, end: int, size: int) -> np.ndarray:
        """Fingerprints of all windows of ``size`` bytes between two positions."""
        last = end - size + 1
        return mix((self.sums[start + size : end + 1] - self.sums[start:last]) * self.shift[start:last])


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``letters`` bytes, and per text the range of its words.

    Runs never cross from one text to the next.  The third array has one entry more than
    there are texts: text i has the words from entry i up to entry i + 1.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    cuts = offsets[1:-1]
    before[cuts[cuts < len(data)]] = False
    after[cuts[cuts > 0] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of all runs of ``size`` consecutive word codes."""
    count = max(0, len(codes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total += codes[i : i + count] * np.uint64(pow(_BASE, 2 * i + 1, 1 << 64))
    return mix(total)
