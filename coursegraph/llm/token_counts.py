"""Count greedy word pieces in one pass over each word.

A word is cut into the longest piece of the vocabulary that it starts with,
then the longest that the rest starts with, and so on. Trying lengths one after
another reads letters many times. Here the vocabulary is a trie whose nodes also
know what to do when no branch fits the next letter: how many pieces the letters
read so far are sure to give (``popped``) and the node for what is left of them
(``fail``). So every letter is read once, and only numbers of pieces are kept.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from coursegraph.llm.text_arrays import Texts, add_text_columns

DEAD = -1  # fail link of a node whose letters no pieces can cover


class PieceCounter:
    """``pieces``: byte strings; those that begin a word start with a space."""

    def __init__(self, pieces: Iterable[bytes]):
        self.branch: dict[int, int] = {}  # node * 256 + byte: next node
        self.fail, self.popped = [DEAD], [0]
        letters, parents, whole = [0], [0], {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                edge = node << 8 | byte
                node = self.branch.get(edge, 0)
                if not node:
                    node = self.branch[edge] = len(parents)
                    parents.append(edge >> 8)
                    letters.append(byte)
            whole[node] = node > 0
        depth = [0] * len(parents)
        for node in range(1, len(parents)):
            depth[node] = depth[parents[node]] + 1
        self.fail, self.popped = [DEAD] * len(parents), [0] * len(parents)
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            if whole.get(node):
                self.fail[node], self.popped[node] = 0, 1
            else:
                parent = parents[node]
                self.fail[node], self.popped[node] = self._step(self.fail[parent], letters[node], self.popped[parent])

    def _step(self, node: int, byte: int, count: int) -> tuple[int, int]:
        """Node after ``byte``, and ``count`` with the pieces that are certain by then."""
        while node != DEAD:
            after = self.branch.get(node << 8 | byte)
            if after is not None:
                return after, count
            count += self.popped[node]
            node = self.fail[node]
        return DEAD, count

    def count(self, word: bytes) -> int:
        """Number of pieces of a word; 1 (unknown) if the pieces cannot cover it."""
        branch, node, count = self.branch, 0, 0
        for byte in word:
            after = branch.get(node << 8 | byte)
            if after is None:
                after, count = self._step(node, byte, count)
                if after == DEAD:
                    return 1
            node = after
        while node > 0:
            count += self.popped[node]
            node = self.fail[node]
        return count if node == 0 else 1


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 string and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, counter: PieceCounter, text_col: str = "text") -> DataFrame:
    """``doc`` (the input row), ``n_words`` and ``n_tokens`` of every text.

    Words are runs of anything but ASCII white space, each read with one space
    before it. Null texts and texts without words have no tokens. Every row is
    counted by itself, repeated or not.
    """
    def work(texts: Texts) -> dict:
        starts, ends, owner = texts.words()
        # Each different word is counted once for the whole group of texts.
        _, first, same = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        data = texts.data.tobytes()
        counts = np.array([counter.count(b" " + data[a:b]) for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)], float)
        return {"n_words": np.bincount(owner, minlength=texts.n),
                "n_tokens": np.bincount(owner, counts[same], texts.n).astype(np.int64)}

    return add_text_columns(docs, text_col, work, "n_words long, n_tokens long")
