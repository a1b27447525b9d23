"""Stretches of a text that repeat the same few words over and over, found and collapsed.

A run is a stretch of words with a smallest period q, at least MIN_POWER * q words
long, that no neighbouring word continues. The first whole period in it that
starts at a multiple of q begins with a word that comes back after q, 2q and 3q
words. So for every q only the multiples of q are looked at, n / q places of n,
and the few that pass are extended both ways by the number of words that the
places i and i + q have in common.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from coursegraph.llm.text_arrays import Texts, add_text_columns
from coursegraph.llm.word_matches import CommonWords

MIN_POWER = 4  # periods in a run; the search relies on four
MIN_LENGTH = 6  # words in a run
HITS_AT_ONCE = 500_000  # places that are extended together


def _shortest_periods(runs: np.ndarray) -> np.ndarray:
    """Of rows (start, length, period) that cover the same words, the one with the smallest period, in order of start."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of every run in ``words``, in order of start and period.

    ``words`` are 64-bit values. The first and the last occur nowhere else, nor
    do those between two texts, so that no run crosses them; ``longest`` is the
    number of words of the longest text.
    """
    runs, hits, waiting = np.zeros((0, 3), np.int64), [], 0
    ahead = behind = None
    for period in range(1, longest // MIN_POWER + 1):
        grid = words[::period]
        same = grid[1:] == grid[:-1]
        at = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(at):
            hits.append(np.stack([at * period, np.full(len(at), period)]))
            waiting += len(at)
        if waiting >= HITS_AT_ONCE or (hits and period == longest // MIN_POWER):
            if ahead is None:
                ahead, behind = CommonWords(words), CommonWords(words[::-1].copy())
            place, step = np.concatenate(hits, axis=1)
            before = behind(len(words) - place, len(words) - place - step)
            length = before + ahead(place, place + step) + step
            found = np.stack([place - before, length, step], axis=1)
            found = found[(length >= MIN_POWER * step) & (length >= MIN_LENGTH)]
            runs, hits, waiting = _shortest_periods(np.concatenate([runs, found])), [], 0
    return runs


def _collapse(texts: Texts) -> dict:
    """The runs of each text, and its words joined by single spaces without all but the first period of every run."""
    starts, ends, owner = texts.words()
    n_words = np.bincount(owner, minlength=texts.n)
    first = np.cumsum(n_words) - n_words
    # Between any two texts, and at both ends, stands a value that no word has.
    words = np.arange(len(starts) + texts.n + 1, dtype=np.uint64)
    words[np.arange(len(starts)) + owner + 1] = texts.hashes(starts, ends)
    runs = find_runs(words, int(n_words.max(initial=0)))
    place = first + np.arange(texts.n) + 1  # of each text's first word in ``words``
    text = np.searchsorted(place, runs[:, 0], "right") - 1
    spans = [[] for _ in range(texts.n)]
    for i, start, length, period in zip(text.tolist(), (runs[:, 0] - place[text]).tolist(), runs[:, 1].tolist(), runs[:, 2].tolist(), strict=True):
        spans[i].append({"start": start, "length": length, "period": period})

    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(covered)[np.arange(len(starts)) + owner + 1] == 0
    # A kept word is copied with the white space before it, which becomes a space; a text's first word is always kept.
    opening = np.zeros(len(starts), bool)
    opening[first[n_words > 0]] = True
    data, edges = texts.data.copy(), np.zeros(len(texts.data) + 1, np.int8)
    data[starts[~opening] - 1] = 32
    edges[(starts - ~opening)[kept]] += 1
    edges[ends[kept]] -= 1
    copied = np.cumsum(edges[:-1], dtype=np.int8) > 0
    sizes = np.concatenate([[0], np.cumsum(copied)])[texts.offsets]
    left = data[copied].tobytes()
    return {"runs": spans, "collapsed": [left[a:b] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist(), strict=True)]}


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every document with its periodic runs, and its text with each run cut down to one period.

    Returns ``doc`` (the input row), ``runs`` (``start`` as a word number from 0,
    ``length`` and ``period`` in words; by start, then period) and ``collapsed``
    (the words left, joined by single spaces). Words are compared exactly, case
    included. Null texts, and texts of white space only, have no runs and an
    empty ``collapsed``. Rows are judged one by one, so repeated rows, other
    columns and their names do not matter.
    """
    return add_text_columns(docs, text_col, _collapse, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
