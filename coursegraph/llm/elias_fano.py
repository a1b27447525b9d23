"""Elias-Fano coding of non-decreasing integers, with select.

The low bits of every value are packed as they are; the high parts are a bit
string that holds a one for each value, preceded by a zero for each step of
the high part. n values up to u take about 2 + log2(u / n) bits each. Value i
is found from the i-th one bit; the positions of every SAMPLE-th one are kept,
so a lookup reads a short stretch of the bit string.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 256


class EliasFano:
    """A sequence that lies in a buffer: ``header`` (n, low_bits, upper bytes), then samples, upper and lower bits."""

    def __init__(self, buffer: bytes | memoryview):
        n, low_bits, upper_bytes = (int(x) for x in np.frombuffer(buffer, "<u8", 3))
        n_samples = -(-n // SAMPLE)
        self.n, self.low_bits = n, low_bits
        self.samples = np.frombuffer(buffer, "<u8", n_samples, 24)
        self.upper = np.frombuffer(buffer, np.uint8, upper_bytes, 24 + 8 * n_samples)
        lower_at = 24 + 8 * n_samples + upper_bytes
        self.lower = np.frombuffer(buffer, np.uint8, -(-n * low_bits // 8), lower_at)
        self.size = lower_at + len(self.lower)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        upper = np.zeros((int(ones[-1]) + 8) // 8 * 8 if n else 0, np.uint8)
        upper[ones] = 1
        lower = ((values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        upper_bytes = np.packbits(upper, bitorder="little").tobytes()
        header = np.array([n, low_bits, len(upper_bytes)], "<u8").tobytes()
        return header + ones[::SAMPLE].astype("<u8").tobytes() + upper_bytes + np.packbits(lower, bitorder="little").tobytes()

    def select(self, first: int, last: int) -> np.ndarray:
        """Values first to last - 1."""
        if first >= last:
            return np.empty(0, np.int64)
        from_bit = int(self.samples[first // SAMPLE]) // 8 * 8
        to_sample = -(-last // SAMPLE)
        to_byte = int(self.samples[to_sample]) // 8 + 1 if to_sample < len(self.samples) else len(self.upper)
        ones = np.flatnonzero(np.unpackbits(self.upper[from_bit // 8:to_byte], bitorder="little")) + from_bit
        skip = int(np.searchsorted(ones, self.samples[first // SAMPLE])) + first % SAMPLE
        high = ones[skip:skip + last - first] - np.arange(first, last)
        if not self.low_bits:
            return high
        bit = first * self.low_bits
        bits = np.unpackbits(self.lower[bit // 8:-(-last * self.low_bits // 8)], bitorder="little")
        low = bits[bit % 8:bit % 8 + (last - first) * self.low_bits].reshape(-1, self.low_bits)
        return (high << self.low_bits) | (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
