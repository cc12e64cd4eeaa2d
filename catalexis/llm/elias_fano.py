"""Elias-Fano coding of non-decreasing whole numbers, with constant-time access.

n numbers below u take about 2 + log2(u / n) bits each: the low bits as they are,
the high bits as gaps in unary. A sample of every 256th one-bit leads ``select``
close to any number, so no table of 64-bit offsets is kept.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
HEAD = "<QQBQ"


def encode(values: np.ndarray) -> bytes:
    """``values``: non-decreasing, not negative."""
    values = np.asarray(values, np.uint64)
    n, universe = len(values), int(values[-1]) + 1 if len(values) else 1
    low_bits = max(0, (universe // max(n, 1)).bit_length() - 1)
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(np.uint8) & 1
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    parts = [np.packbits(low.ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes()]
    samples = ones[::SAMPLE].astype("<u4" if len(high) < 2**32 else "<u8")
    return struct.pack(HEAD, n, len(parts[1]), low_bits, samples.itemsize) + samples.tobytes() + parts[0] + parts[1]


class EliasFano:
    """Read access to encoded numbers."""

    def __init__(self, data: bytes):
        self.n, high_size, self.low_bits, item = struct.unpack_from(HEAD, data)
        n_samples, at = -(-self.n // SAMPLE), struct.calcsize(HEAD)
        self.samples = np.frombuffer(data, f"<u{item}", n_samples, at)
        at += n_samples * item
        low_size = -(-self.n * self.low_bits // 8)
        self.low = np.frombuffer(data, np.uint8, low_size, at)
        self.high = np.frombuffer(data, np.uint8, high_size, at + low_size)

    def __len__(self) -> int:
        return self.n

    def _low(self, first: int, last: int) -> np.ndarray:
        start, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start >> 3 : (end + 7) >> 3], bitorder="little")[start & 7 :][: end - start]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64)) if self.low_bits else np.zeros(last - first, np.int64)

    def select(self, first: int, last: int) -> np.ndarray:
        """Numbers ``first`` to ``last`` (exclusive)."""
        if first >= last:
            return np.zeros(0, np.int64)
        sampled, after = first // SAMPLE, (last - 1) // SAMPLE + 1
        start = int(self.samples[sampled])
        end = int(self.samples[after]) if after < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start >> 3 : (end + 7) >> 3], bitorder="little")[start & 7 :]
        ones = np.flatnonzero(bits)[first - sampled * SAMPLE : last - sampled * SAMPLE] + start
        return ((ones - np.arange(first, last)) << self.low_bits) | self._low(first, last)

    def __getitem__(self, i: int) -> int:
        return int(self.select(i, i + 1)[0])
