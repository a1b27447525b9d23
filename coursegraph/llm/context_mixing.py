"""Bit-by-bit text model: hashed context predictors, mixed by gated weights and refined.

A text is its words and an end mark. A frequent word is one symbol; any other
is an escape symbol followed by its bytes. Every symbol is a path of yes/no
decisions through a code tree. For each decision, the tree's own frequencies
make one prediction and tables that count outcomes in hashed contexts make
others. They are mixed in the logistic domain with weights picked by how much
each context has been seen, and the result is refined by how often such mixed
predictions came true.

Learning is online: a block of decisions is predicted first, then it updates
weights, refinement and counts. Models learned on parts of a corpus are added up.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from coursegraph.llm.text_arrays import Texts, mix

TABLES = 2
TABLE_BITS = 20  # contexts each table can tell apart, as a power of two
GATES = 2 * 4**TABLES  # kind of symbol, and four levels of experience for every table
LETTERS = (2, 4)  # letters before the next one that each table's context holds
BUCKETS = 33  # levels of a mixed prediction that are refined on their own
RATE = 1.0  # how fast the weights follow the errors
BLOCK_TOKENS = 5_000  # tokens or letters that are predicted before the model learns from them
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
LEVELS = np.array([0, 1, 1, *[2] * 13, 3], np.int16)  # experience of a context seen 0, 1, 2 ... times


def _short(values: np.ndarray) -> np.ndarray:
    return mix(values).astype(np.uint32)


class Codes:
    """A code tree: for each symbol the decisions that lead to it, shorter for larger ``counts``."""

    def __init__(self, counts: np.ndarray, first_node: int):
        n = len(counts)
        heap = [(int(c), i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        parent, side = np.zeros(2 * n, np.int64), np.zeros(2 * n, bool)
        odds = np.zeros(n, np.float32)
        for node in range(n, 2 * n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[left] = parent[right] = node
            side[right] = True
            odds[node - n] = np.log((b + 0.5) / (a + 0.5))
            heapq.heappush(heap, (a + b, node))
        # All symbols climb to the root together: once to measure their paths, once to note them, last decision first.
        self.length = np.zeros(n, np.int32)
        at = np.arange(n)
        while (below := at != 2 * n - 2).any():
            self.length += below
            at = np.where(below, parent[at], at)
        self.first = (np.cumsum(self.length) - self.length).astype(np.int32)
        self.nodes, self.bits = np.zeros(int(self.length.sum()), np.uint32), np.zeros(int(self.length.sum()), bool)
        at, place = np.arange(n), self.first + self.length
        while len(at):
            place = place - 1
            self.nodes[place], self.bits[place] = parent[at] - n + first_node, side[at]
            at = parent[at]
            below = at != 2 * n - 2
            at, place = at[below], place[below]
        self.odds = odds[self.nodes - np.uint32(first_node)]


@dataclass
class Learned:
    """What a model has gathered."""

    seen: np.ndarray  # TABLES x (2 * slots): how often each table slot was followed by 0 and by 1
    weights: np.ndarray  # GATES x (1 + TABLES), times visits
    visits: np.ndarray  # GATES
    refined: np.ndarray  # (GATES * BUCKETS) x 2 outcomes by mixed prediction

    @staticmethod
    def empty() -> Learned:
        return Learned(np.zeros((TABLES, 2 << TABLE_BITS), np.uint32), np.zeros((GATES, 1 + TABLES)), np.zeros(GATES),
                       np.zeros((GATES * BUCKETS, 2)))


class Model:
    """``vocabulary``: hashes of the frequent words with their counts; ``others`` and ``texts``: count of all other words and of texts."""

    def __init__(self, vocabulary: np.ndarray, counts: np.ndarray, others: int, texts: int, byte_counts: np.ndarray):
        order = np.argsort(vocabulary)
        self.vocabulary = vocabulary[order]
        self.words = Codes(np.concatenate([counts[order], [others + 1, texts + 1]]), 1)
        letters = np.concatenate([byte_counts + 1, [byte_counts.sum() // 8 + 1]])  # the last one ends the word
        self.letters = Codes(letters, len(self.words.length) + 1)
        self.learned = Learned.empty()
        self.weights = np.tile([1.0, *[0.2] * TABLES], (GATES, 1))
        self.ready = None

    def merge(self, learned: Learned) -> None:
        """Take over what has been learned elsewhere and prepare for scoring."""
        self.learned = None
        seen = learned.seen.reshape(TABLES, -1, 2).astype(np.float32)
        experience = LEVELS[np.minimum(seen.sum(axis=2), 16).astype(np.int64)]
        self.ready = np.log((seen[:, :, 1] + np.float32(0.4)) / (seen[:, :, 0] + np.float32(0.4))), experience
        visited = learned.visits > 0
        self.weights[visited] = learned.weights[visited] / learned.visits[visited, None]
        middle = 1 / (1 + np.exp(-(np.arange(BUCKETS) - BUCKETS // 2) / 2))
        total = learned.refined.sum(axis=1) + 20
        self.refinement = ((learned.refined[:, 1] + 20 * np.tile(middle, GATES)) / total).astype(np.float32)

    def _decide(self, codes: Codes, kind: int, symbols: np.ndarray, contexts: list[np.ndarray], learn: bool) -> np.ndarray:
        """Natural log probability of every symbol."""
        length = codes.length[symbols]
        begins = np.cumsum(length, dtype=np.int32) - length
        step = np.repeat(codes.first[symbols] - begins, length)
        step += np.arange(len(step), dtype=np.int32)
        nodes, bits = codes.nodes.take(step) * np.uint32(0x9E3779B1), codes.bits.take(step)
        stretched, slots, gate = [codes.odds.take(step)], [], np.full(len(step), kind, np.intp)
        for k, context in enumerate(contexts):
            slot = np.repeat(context, length)
            slot ^= nodes
            slot *= np.uint32(0x85EBCA6B)
            slot >>= np.uint32(32 - TABLE_BITS)
            slot = slot.astype(np.intp)
            if self.ready is None:
                slot *= 2
                zeros = self.learned.seen[k].take(slot)
                ones = self.learned.seen[k].take(slot + 1)
                level = LEVELS.take(np.minimum(zeros + ones, 16))
                stretched.append(np.log((ones.astype(np.float32) + np.float32(0.4)) / (zeros.astype(np.float32) + np.float32(0.4))))
            else:
                level = self.ready[1][k].take(slot)
                stretched.append(self.ready[0][k].take(slot))
            gate *= 4
            gate += level
            slots.append(slot)
        weights = self.weights.astype(np.float32)
        total = weights[:, 0].take(gate) * stretched[0]
        for k in range(1, 1 + TABLES):
            total += weights[:, k].take(gate) * stretched[k]
        np.clip(total, -8, 8, out=total)
        bucket = (total * 2 + np.float32(BUCKETS // 2 + 0.5)).astype(np.intp)
        bucket += gate * BUCKETS
        mixed = 1 / (1 + np.exp(-total))
        if learn:
            self._learn(bits, mixed, stretched, gate, bucket, slots)
            return np.zeros(0)
        one = (mixed + self.refinement.take(bucket)) / 2
        return np.add.reduceat(np.log(np.where(bits, one, 1 - one)), begins)

    def _learn(self, bits: np.ndarray, mixed: np.ndarray, stretched: list, gate: np.ndarray, bucket: np.ndarray, slots: list) -> None:
        learned, error = self.learned, bits - mixed
        visits = np.bincount(gate, minlength=GATES)
        for k in range(1 + TABLES):
            self.weights[:, k] += RATE * np.bincount(gate, error * stretched[k], GATES) / (visits + 50)
        for k in range(TABLES):
            np.add.at(learned.seen[k], slots[k] + bits, np.uint32(1))
        learned.visits += visits
        learned.weights = self.weights * learned.visits[:, None]
        learned.refined += np.bincount(bucket * 2 + bits, minlength=2 * GATES * BUCKETS).reshape(-1, 2)

    def read(self, texts: Texts, words: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray],
             learn: bool = False) -> np.ndarray:
        """Learn from a group of texts, or return the natural log probability of each.

        ``words``: start, end, text and lower-case hash of every word.
        """
        starts, ends, owner, hashes = words
        # Tokens: the words of each text and then its end mark.
        place = np.arange(len(owner)) + owner
        tokens = np.full(len(owner) + texts.n, END)
        tokens[place] = hashes
        text = np.repeat(np.arange(texts.n), np.bincount(owner, minlength=texts.n) + 1)
        before, first = [], np.concatenate([[True], text[1:] != text[:-1]])
        previous = tokens
        for _ in range(2):
            previous = np.concatenate([[START], previous[:-1]])
            previous[first] = START
            before.append(previous)
        n = len(self.vocabulary)
        symbols = np.full(len(tokens), n + 1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), max(n - 1, 0))
        known = self.vocabulary[at] == hashes if n else np.zeros(len(hashes), bool)
        symbols[place] = np.where(known, at, n)
        contexts = [_short(before[0]), _short(mix(before[0]) + before[1])]
        scores = np.zeros(texts.n)
        self._blocks(self.words, 0, symbols, contexts, text, scores, learn)

        spelled = np.flatnonzero(~known)
        uses = owner[spelled]
        if not learn:  # each different word is spelled once
            _, first, which = np.unique(hashes[spelled], return_index=True, return_inverse=True)
            spelled = spelled[first]
        size = ends[spelled] - starts[spelled] + 1
        begin = np.cumsum(size) - size
        letters = np.full(int(size.sum()), 256)
        inside = np.ones(len(letters), bool)
        inside[begin + size - 1] = False
        letter = np.arange(len(letters)) + np.repeat(starts[spelled] - begin, size)
        letters[inside] = texts.data[letter[inside]]
        letters[(letters >= 65) & (letters <= 90)] += 32
        contexts, context, previous = [], np.ones(len(letters), np.uint64), letters
        for size_before in range(1, max(LETTERS) + 1):
            previous = np.concatenate([[257], previous[:-1]])
            previous[begin] = 257
            context = context * np.uint64(259) + previous.astype(np.uint64)
            if size_before in LETTERS:
                contexts.append(_short(context))
        spelling = np.zeros(len(spelled))
        self._blocks(self.letters, 1, letters, contexts, np.repeat(np.arange(len(spelled)), size), spelling, learn)
        return scores if learn else scores + np.bincount(uses, spelling[which], texts.n)

    def _blocks(self, codes: Codes, kind: int, symbols: np.ndarray, contexts: list, text: np.ndarray, scores: np.ndarray, learn: bool) -> None:
        for start in range(0, len(symbols), BLOCK_TOKENS):
            part = slice(start, start + BLOCK_TOKENS)
            found = self._decide(codes, kind, symbols[part], [c[part] for c in contexts], learn)
            if not learn:
                first = text[start]  # ascending
                sums = np.bincount(text[part] - first, found)
                scores[first:first + len(sums)] += sums
