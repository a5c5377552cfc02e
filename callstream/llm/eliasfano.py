"""Elias-Fano coding of ascending whole numbers, with random access.

Each number is cut in two.  The low bits are packed side by side; the high parts
are written in unary into one bit string, in which number i is the i-th one.  That
takes about two bits more per number than the low bits do.  The place of every
``STEP``-th one is kept as well, so any number is found by counting ones in a few
machine words.
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np

STEP = 64
HEAD = "<QqBQ"


class Ascending:
    """Ascending numbers in coded form."""

    def __init__(self, count: int, base: int, width: int, low: np.ndarray, high: np.ndarray,
                 places: np.ndarray):
        self.count, self.base, self.width = count, base, width
        self.low, self.high, self.places = low, high, places

    @classmethod
    def encode(cls, values: np.ndarray) -> Ascending:
        values = np.asarray(values, np.int64)
        count, base = len(values), int(values[0]) if len(values) else 0
        apart = (values - base).astype(np.uint64)
        width = max(0, (int(apart[-1]) // count).bit_length() - 1) if count else 0
        low = apart[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)
        ones = (apart >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        return cls(count, base, width, np.packbits(low.astype(np.uint8), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::STEP].astype("<u4"))

    def to_bytes(self) -> bytes:
        return (struct.pack(HEAD, self.count, self.base, self.width, len(self.high))
                + self.low.tobytes() + self.high.tobytes() + self.places.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Ascending:
        count, base, width, high = struct.unpack_from(HEAD, data)
        at = struct.calcsize(HEAD)
        lows = -(-count * width // 8)
        return cls(count, base, width, np.frombuffer(data, np.uint8, lows, at),
                   np.frombuffer(data, np.uint8, high, at + lows),
                   np.frombuffer(data, "<u4", -(-count // STEP), at + lows + high))

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        """Number i, by finding the i-th one from the nearest kept place."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        start, left = int(self.places[i // STEP]), i % STEP
        byte = start // 8
        word = int.from_bytes(self.high[byte:byte + 8].tobytes(), "little") >> start % 8 << start % 8
        while left >= (ones := word.bit_count()):
            left, byte = left - ones, byte + 8
            word = int.from_bytes(self.high[byte:byte + 8].tobytes(), "little")
        for _ in range(left):
            word &= word - 1
        apart = byte * 8 + (word & -word).bit_length() - 1 - i
        at, end = i * self.width, (i + 1) * self.width
        low = int.from_bytes(self.low[at // 8:-(-end // 8)].tobytes(), "little") >> at % 8
        return self.base + (apart << self.width | low & (1 << self.width) - 1)

    @cached_property
    def values(self) -> np.ndarray:
        """All numbers at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        bits = np.unpackbits(self.low, bitorder="little")[:self.count * self.width]
        low = bits.reshape(self.count, self.width).astype(np.int64) @ (
            1 << np.arange(self.width, dtype=np.int64))
        return self.base + ((ones - np.arange(self.count) << self.width) | low)
