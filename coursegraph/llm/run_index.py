"""Run-length index of a group of texts: where does a string of a given length occur again?

Suffixes are sorted by prefix doubling, and the Burrows-Wheeler transform (the
symbol before each suffix, in sorted order) is kept as runs of equal symbols.
Inside a run, a suffix matches its neighbour one symbol less than the suffix
one place earlier in the text does. So matches are compared at the ends of runs
only, where the suffix positions are sampled, and then streamed through the
text: each position takes the sampled match before it, less the distance.
Texts that repeat each other have few runs.
"""

from __future__ import annotations

import numpy as np

MAX_SYMBOLS = (1 << 21) - 1  # two ranks and a position share one 64-bit sort key


class RunIndex:
    """Index over ``texts`` (byte arrays), each closed by a symbol that no text holds."""

    def __init__(self, texts: list[np.ndarray]):
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        n = int((self.lengths + 1).sum())
        if n > MAX_SYMBOLS:
            raise ValueError("too many texts for one index")
        self.symbols = np.ones(n, np.int64)
        for start, text in zip(self.starts.tolist(), texts, strict=True):
            self.symbols[start:start + len(text)] = text
            self.symbols[start:start + len(text)] += 2  # 0 stands for the end of all, 1 for that of a text
        order = self._sort()
        # The transform; position 0 has no symbol before it and always ends a run.
        before = np.where(order > 0, self.symbols[order - 1], -1)
        ends = np.flatnonzero(before[1:] != before[:-1])
        self.n_runs = len(ends) + 1
        self.longest = np.maximum(self._streamed(order[ends + 1], order[ends], order[0]),
                                  self._streamed(order[ends], order[ends + 1], order[-1]))

    def _sort(self) -> np.ndarray:
        """The suffix order; ``ranks`` keeps the ranks by 4, 8, 16 ... symbols."""
        n = len(self.symbols)
        position = np.arange(n)
        padded = np.concatenate([self.symbols, np.zeros(3, np.int64)])
        key = padded[:n] << 27 | padded[1:n + 1] << 18 | padded[2:n + 2] << 9 | padded[3:]
        self.ranks: list[np.ndarray] = []
        width = 4
        while True:
            ordered = np.sort(key << 21 | position)
            order = ordered & MAX_SYMBOLS
            ordered >>= 21
            rank = np.zeros(n, np.int32)
            rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
            self.ranks.append(rank)
            if rank[order[-1]] == n - 1:
                return order
            key = rank.astype(np.int64) << 21
            key[:max(0, n - width)] |= rank[width:].astype(np.int64) + 1
            width *= 2

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``."""
        n, total = len(self.symbols), np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            x, y = a + total, b + total
            inside = (x < n) & (y < n)
            same = inside & (self.ranks[level][np.where(inside, x, 0)] == self.ranks[level][np.where(inside, y, 0)])
            total += same * (4 << level)
        for _ in range(3):
            x, y = a + total, b + total
            inside = (x < n) & (y < n)
            total += inside & (self.symbols[np.where(inside, x, 0)] == self.symbols[np.where(inside, y, 0)])
        return total

    def _streamed(self, sampled: np.ndarray, neighbour: np.ndarray, alone: int) -> np.ndarray:
        """Match of every position with its neighbour in suffix order, from the positions sampled at run ends."""
        n = len(self.symbols)
        length, last = np.zeros(n, np.int64), np.full(n, -1)
        length[sampled] = self._common(sampled, neighbour)
        last[sampled] = sampled
        last[alone] = alone  # the first or last suffix has no neighbour on this side
        last = np.maximum.accumulate(last)
        return np.where(last >= 0, np.maximum(length[last] - (np.arange(n) - last), 0), 0)

    def repeated(self, length: int) -> list[np.ndarray]:
        """For every text, whether the ``length`` bytes from each position lie in it and occur anywhere else."""
        long_enough = self.longest >= length
        return [long_enough[start:start + max(0, size - length + 1)]
                for start, size in zip(self.starts.tolist(), self.lengths.tolist(), strict=True)]
