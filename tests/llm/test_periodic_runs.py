"""Periodic runs against trying every start and period; common word counts against comparing word by word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from coursegraph.llm import periodic_runs as module
from coursegraph.llm.periodic_runs import periodic_runs
from coursegraph.llm.word_matches import CommonWords, difference_cover


def plain_runs(words):
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                runs.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("size", [0, 1, 2, 5])
def test_cover_reaches_every_distance(size):
    period, cover = difference_cover(size)
    assert {(a - b) % period for a in cover.tolist() for b in cover.tolist()} == set(range(period))


def test_common_words_match_comparing_one_by_one():
    rng = np.random.default_rng(5)
    words = np.concatenate([rng.integers(0, 2, 500), np.tile(rng.integers(0, 3, 7), 100), np.zeros(400, int), [9]]).astype(np.uint64)
    common = CommonWords(words)
    a, b = rng.integers(0, len(words), (2, 4000))
    a, b = a[a != b], b[a != b]
    plain = [next(k for k in range(len(words)) if max(i, j) + k == len(words) or words[i + k] != words[j + k]) for i, j in zip(a, b)]
    assert common(a, b).tolist() == plain


def test_matches_trying_every_period(spark, monkeypatch):
    monkeypatch.setattr(module, "HITS_AT_ONCE", 50)
    rng = random.Random(4)
    texts = {0: None, 1: "", 2: " \n ", 3: "a a a a a", 4: "a a a a a a", 5: "A a A a A a A a", 6: "a " * 3000, 7: "é ü\t" * 40}
    for i in range(10, 250):  # made-up texts of few different words, with repeated stretches inside
        words = rng.choices("abcd", k=rng.randrange(40))
        for _ in range(rng.randrange(4)):
            words += rng.choices("abcdefgh", k=rng.randint(1, 12)) * rng.randint(1, 9) + rng.choices("ab", k=rng.randrange(9))
        texts[i] = rng.choice([" ", "\n ", "\t"]).join(words)
    docs = spark.createDataFrame([*texts.items(), (None, texts[6])], "doc_id long, text string").selectExpr("*", "1 as runs", "2 as doc")
    got = periodic_runs(docs).select("doc.doc_id", "runs", "collapsed").collect()
    assert len(got) == len(texts) + 1
    for row in got:
        words = (texts[6 if row.doc_id is None else row.doc_id] or "").split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == sorted(runs, key=lambda r: (r[0], r[2])), row.doc_id
        assert row.collapsed == collapsed(words, runs), row.doc_id
    assert periodic_runs(docs.limit(0)).count() == 0
