"""A wavelet matrix over unsigned integers: succinct bit planes that support access, counting and lookup.

Plane 0 holds the highest bit of every value in order.  Each further plane holds the next bit after all values
with a 0 in the plane before moved, in order, ahead of those with a 1.  With the number of ones before each
block of ``BLOCK`` bits, ``rank`` reads one count and at most one block; ``select`` searches the counts.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096  #: bits between stored counts


class WaveletMatrix:
    def __init__(self, planes: list[bytes], counts: list[bytes], length: int):
        self.bits = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, "<i8") for c in counts]
        self.length = length
        self.zeros = [length - int(c[-1]) for c in self.counts]

    @staticmethod
    def pack(values: np.ndarray, width: int) -> tuple[list[bytes], list[bytes]]:
        """Planes and counts of ``values``, all below ``2 ** width``."""
        planes, counts = [], []
        values = values.astype(np.uint16 if width <= 16 else np.uint32)
        for shift in range(width - 1, -1, -1):
            ones = (values >> shift) & 1 != 0
            starts = np.arange(0, len(values), BLOCK)
            per_block = np.add.reduceat(ones, starts, dtype=np.int64) if len(values) else np.zeros(0, np.int64)
            planes.append(np.packbits(ones, bitorder="little").tobytes())
            counts.append(np.concatenate([[0], np.cumsum(per_block)]).astype("<i8").tobytes())
            values = np.concatenate([values[~ones], values[ones]])
        return planes, counts

    def unpack(self) -> np.ndarray:
        """All values in order."""
        kind = np.uint16 if len(self.bits) <= 16 else np.uint32
        values = np.zeros(self.length, kind)
        for level in range(len(self.bits) - 1, -1, -1):
            ones = np.unpackbits(self.bits[level], count=self.length, bitorder="little").astype(bool)
            before = np.empty_like(values)
            before[~ones] = values[: self.zeros[level]]
            before[ones] = values[self.zeros[level] :] | kind(1 << (len(self.bits) - 1 - level))
            values = before
        return values

    def rank(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // BLOCK
        part = np.unpackbits(self.bits[level][block * BLOCK // 8 : (end + 7) // 8], count=end - block * BLOCK, bitorder="little")
        return int(self.counts[level][block]) + int(part.sum())

    def select(self, level: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) bit with this value in a plane."""
        ones = self.counts[level]
        seen = ones if bit else np.minimum(np.arange(len(ones)) * BLOCK, self.length) - ones
        block = int(np.searchsorted(seen, nth, side="right")) - 1
        size = min(BLOCK, self.length - block * BLOCK)
        part = np.unpackbits(self.bits[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], count=size, bitorder="little")
        return block * BLOCK + int(np.flatnonzero(part == bit)[nth - int(seen[block])])

    def access(self, position: int) -> int:
        value = 0
        for level, bits in enumerate(self.bits):
            bit = int(bits[position // 8]) >> (position % 8) & 1
            ones = self.rank(level, position)
            position = self.zeros[level] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for level in range(len(self.bits)):
            a, b = self.rank(level, start), self.rank(level, end)
            if value >> (len(self.bits) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` among the first ``end`` values."""
        start, stop = self._range(value, self.length if end is None else end)
        return stop - start

    def find(self, value: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) occurrence of ``value``."""
        position = self._range(value, self.length)[0] + nth
        for level in range(len(self.bits) - 1, -1, -1):
            bit = value >> (len(self.bits) - 1 - level) & 1
            position = self.select(level, bit, position - (self.zeros[level] if bit else 0))
        return position
