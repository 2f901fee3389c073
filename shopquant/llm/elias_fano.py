"""Rising whole numbers in about 2 + log2(largest / count) bits each (Elias-Fano).

The low bits of every number are packed side by side.  The high bits are a bit
vector: one set bit per number, one clear bit per step of the high part.  Numbers
are read and searched where they lie, many at a time.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

LARGEST = (1 << 56) - 1     # the largest number a sequence can hold


class MonotoneSequence:
    """Numbers from 0 to ``LARGEST`` in rising order, equal ones allowed."""

    def __init__(self, count: int, width: int, lows: bytes, highs: bytes):
        self.count, self.width = count, width
        self._low_bytes, self._high_words = lows, np.frombuffer(highs, "<u8")
        # A number's low bits lie within the eight bytes from the byte where they start.
        self._lows = np.ndarray(max(0, len(lows) - 7), "<u8", lows, strides=(1,))

    @classmethod
    def of(cls, values: np.ndarray) -> MonotoneSequence:
        values = values.astype(np.int64, copy=False)
        count = len(values)
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        bits = (values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-width // 8)])
        bits = np.unpackbits(bits, axis=1, count=width, bitorder="little") if width and count else np.empty(0, np.uint8)
        lows = np.packbits(bits, bitorder="little").tobytes() + bytes(8)
        ones = (values >> width) + np.arange(count)
        highs = np.zeros(64 * (int(ones[-1]) // 64 + 2) if count else 64, np.uint8)
        highs[ones] = 1
        return cls(count, width, lows, np.packbits(highs, bitorder="little").tobytes())

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.width, len(self._low_bytes)], "<i8").tobytes()
        return head + self._low_bytes + self._high_words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> MonotoneSequence:
        count, width, size = np.frombuffer(data, "<i8", 3).tolist()
        return cls(count, width, data[24:24 + size], data[24 + size:])

    def _low(self, at: np.ndarray) -> np.ndarray:
        first = at * self.width
        return (self._lows[first >> 3] >> (first & 7).astype(np.uint64)).astype(np.int64) & ((1 << self.width) - 1)

    def all(self) -> np.ndarray:
        at = np.arange(self.count)
        bits = np.unpackbits(self._high_words.view(np.uint8), bitorder="little")
        return ((np.flatnonzero(bits) - at) << self.width) | self._low(at)

    @cached_property
    def _buckets(self) -> np.ndarray:
        """How many numbers come before those of each high part; worked out once for searching."""
        clear = np.flatnonzero(np.unpackbits(self._high_words.view(np.uint8), bitorder="little") == 0)
        return np.concatenate([[0], clear - np.arange(len(clear))])

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first number that is not below each of ``values``, none of which exceeds the last number."""
        high, low = values >> self.width, values & ((1 << self.width) - 1)
        first, last = self._buckets[high], self._buckets[high + 1]
        # Halve the bucket of numbers with the same high part until the place is found.
        open_ = np.flatnonzero(first < last)
        while len(open_):
            middle = (first[open_] + last[open_]) >> 1
            below = self._low(middle) < low[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
            open_ = open_[first[open_] < last[open_]]
        return first
