"""How many words two places of a sequence have in common, answered from a sample of its suffixes.

A difference cover D of a period v is a small set of places below v such that
every distance is, modulo v, a difference of two of them. Only suffixes that
start at a place of D (modulo v) are sorted. From any two places, fewer than v
further words lead to two sampled suffixes, whose common length is the least of
the neighbouring ones between them in sorted order: a range minimum.
"""

from __future__ import annotations

import numpy as np


def difference_cover(size: int) -> tuple[int, np.ndarray]:
    """Period and places of a difference cover, with about 1.2 * sqrt(period) places; larger for a larger ``size``."""
    r = size
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.concatenate([[0], np.cumsum(steps)])


class CommonWords:
    """Common lengths of the suffixes of ``words`` (64-bit values), whose last value must occur nowhere else.

    Longer sequences use a longer period, so that the sorted sample grows more
    slowly than the sequence.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.period, cover = difference_cover(1 + int((len(words) / 4_000_000) ** 0.5))
        self.width = len(cover)
        covered = np.zeros(self.period, bool)
        covered[cover] = True
        self.place = np.cumsum(covered) - 1  # of a covered place among all of them
        self.partner = np.zeros(self.period, np.int64)  # for a distance, the covered place from which it leads to another
        for place in cover:
            self.partner[(cover - place) % self.period] = place
        samples = (np.arange(0, len(words), self.period)[:, None] + cover).ravel()
        self._sort(samples[samples < len(words)])

    def _sort(self, samples: np.ndarray) -> None:
        padded = np.concatenate([self.words, np.zeros(self.period, np.uint64)])
        blocks = np.zeros(len(samples), np.uint64)
        factors = np.random.Generator(np.random.PCG64(21)).integers(1, 2**63, self.period, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for i, factor in enumerate(factors):
            blocks += padded[samples + i] * factor
        # ranks[t] orders the samples by their next 2^t blocks of one period each.
        ranks, step = [np.unique(blocks, return_inverse=True)[1]], self.width
        while ranks[-1].max() + 1 < len(samples):
            following = np.zeros(len(samples), np.int64)
            following[:-step] = ranks[-1][step:] + 1
            ranks.append(np.unique(ranks[-1] * (len(samples) + 1) + following, return_inverse=True)[1])
            step *= 2
        self.rank = ranks.pop()
        order = np.argsort(self.rank)
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), np.int32)
        while ranks:
            step //= 2
            inside = np.flatnonzero(np.maximum(left, right) < len(samples))
            same = inside[ranks[-1][left[inside]] == ranks[-1][right[inside]]]
            common[same] += step // self.width
            left[same] += step
            right[same] += step
            ranks.pop()
        self.least = [common]  # least[t][i]: the smallest of 2^t common lengths from i on
        while 2 ** len(self.least) <= len(common):
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _equal(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, compared one by one up to ``limit``."""
        equal, left, step = limit.copy(), np.flatnonzero(limit > 0), 0
        while len(left):
            differ = self.words[a[left] + step] != self.words[b[left] + step]
            equal[left[differ]] = step
            step += 1
            left = left[~differ]
            left = left[limit[left] > step]
        return equal

    def _equal_blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal blocks of one period from the sampled places ``a`` and ``b`` on."""
        a, b = (self.rank[x // self.period * self.width + self.place[x % self.period]] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.zeros(len(a), np.int64)
        for t in np.unique(level):
            at = np.flatnonzero(level == t)
            blocks[at] = np.minimum(self.least[t][low[at]], self.least[t][high[at] - 2 ** t])
        return blocks

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places: the number of words that are equal from there on."""
        to_sample = (self.partner[(b - a) % self.period] - a) % self.period
        equal = self._equal(a, b, to_sample)
        far = np.flatnonzero(equal == to_sample)
        a, b = a[far] + to_sample[far], b[far] + to_sample[far]
        skipped = self._equal_blocks(a, b) * self.period
        equal[far] += skipped + self._equal(a + skipped, b + skipped, np.full(len(far), self.period))
        return equal
