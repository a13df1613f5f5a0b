"""A wavelet matrix: a sequence of token ids that is searchable while it stays small.

Each level holds one bit of every id, highest first, and passes those with a 0
on before those with a 1, otherwise in order.  Counts of ones at fixed steps
make ``rank`` a matter of one word of bits; ``select`` goes by bisection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Bits between two stored counts.
STEP = 512


@dataclass
class WaveletMatrix:
    """``planes`` has a row of 64-bit words and ``ranks`` one of counts for each level."""

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max(initial=0)).bit_length())
        now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        steps = len(ids) // STEP + 1
        planes = np.zeros((levels, steps * STEP // 8), np.uint8)
        for level in range(levels):
            bits = (now >> (levels - 1 - level)) & 1 != 0
            planes[level, :(len(ids) + 7) // 8] = np.packbits(bits, bitorder="little")
            now = np.concatenate([now[np.flatnonzero(~bits)], now[np.flatnonzero(bits)]])
        words = planes.view("<u8")
        ones = np.bitwise_count(words).reshape(levels, steps, -1).sum(-1, dtype=np.uint32)
        return cls(len(ids), words, np.cumsum(ones, 1, dtype=np.uint32) - ones)

    @classmethod
    def load(cls, length: int, levels: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        return cls(length, np.frombuffer(planes, "<u8").reshape(levels, -1), np.frombuffer(ranks, "<u4").reshape(levels, -1))

    @property
    def levels(self) -> int:
        return len(self.planes)

    @cached_property
    def zeros(self) -> np.ndarray:
        """How many ids have a 0 at each level; those with a 1 follow them on the next."""
        last = self.ranks[:, -1] + np.bitwise_count(self.planes[:, -STEP // 64:]).sum(1)
        return self.length - last.astype(np.int64)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level].view(np.uint8), count=self.length, bitorder="little").view(bool)

    def rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """How many ones a level has before each position."""
        at = np.asarray(at, np.int64)
        word, step = np.minimum(at // 64, self.planes.shape[1] - 1), np.minimum(at // STEP, self.ranks.shape[1] - 1)
        count = self.ranks[level][step].astype(np.int64)
        for back in range(STEP // 64):
            whole = step * (STEP // 64) + back
            count += np.where(whole < word, np.bitwise_count(self.planes[level][np.minimum(whole, word)]), 0)
        left = (at - 64 * word).astype(np.uint64)
        mask = np.where(left < 64, (np.uint64(1) << (left & np.uint64(63))) - np.uint64(1), ~np.uint64(0))
        return count + np.bitwise_count(self.planes[level][word] & mask)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        at, found = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for level in range(self.levels):
            one = (self.planes[level][at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) != 0
            ones = self.rank(level, at)
            found = found << np.uint32(1) | one
            at = np.where(one, self.zeros[level] + ones, at - ones)
        return found

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the id's occurrences between two positions lie below the last level."""
        if token < 0 or token >> self.levels:
            return 0, 0
        for level in range(self.levels):
            low, high = self.rank(level, np.array([start, stop])).tolist()
            if token >> (self.levels - 1 - level) & 1:
                start, stop = int(self.zeros[level]) + low, int(self.zeros[level]) + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        low, high = self._range(token, start, self.length if stop is None else stop)
        return high - low

    def select(self, level: int, bit: int, number: np.ndarray) -> np.ndarray:
        """The positions of the numbered (from 0) ones or zeros of a level."""
        low, high = np.zeros(len(number), np.int64), np.full(len(number), self.length, np.int64)
        while np.any(high - low > 1):
            middle = (low + high) // 2
            ones = self.rank(level, middle)
            before = (ones if bit else middle - ones) <= number
            low, high = np.where(before, middle, low), np.where(before, high, middle)
        return low

    def positions(self, token: int) -> np.ndarray:
        """All positions of an id, ascending."""
        low, high = self._range(token, 0, self.length)
        at = np.arange(low, high)
        for level in reversed(range(self.levels)):
            bit = token >> (self.levels - 1 - level) & 1
            at = self.select(level, bit, at - self.zeros[level] if bit else at) if len(at) else at
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, put together from the last level up."""
        now = np.zeros(self.length, np.uint16 if self.levels <= 16 else np.uint32)
        for level in reversed(range(self.levels)):
            bits, above = self._bits(level), np.empty_like(now)
            above[np.flatnonzero(~bits)] = now[:self.zeros[level]]
            above[np.flatnonzero(bits)] = now[self.zeros[level]:] | now.dtype.type(1 << (self.levels - 1 - level))
            now = above
        return now.astype("<u4")
