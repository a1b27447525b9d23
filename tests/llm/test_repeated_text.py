"""Removal of repeated passages against a count of every string; crowded keys, odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from coursegraph.llm import repeated_text


def brute(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        covered = set()
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                covered.update(range(i, i + length))
        left = bytes(c for i, c in enumerate(text) if i not in covered)
        out.append((len(text), len(covered), sum(i - 1 not in covered for i in covered), left))
    return Counter(out)


@pytest.mark.parametrize("index_bytes", [1_000_000, 2_000])
def test_matches_counting_every_string(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(repeated_text, "INDEX_BYTES", index_bytes)
    rng = random.Random(8)
    some = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [some(n) for n in (39, 60, 100, 300)]
    texts = [some(rng.randint(0, 120)) + rng.choice(passages) + some(rng.randint(0, 120)) for _ in range(80)]
    texts += [None, "", "short", "a" * 500, "ab" * 100, texts[0], passages[3] + passages[3], some(3000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as row", "'x' as runs", "2 as n_bytes")
    got = repeated_text.remove_repeats(docs, length=40)
    assert Counter(tuple(r) for r in got.select("n_bytes", "n_removed", "n_spans", "kept_text").toLocalIterator()) == brute(
        [(t or "").encode() for _, t in rows], 40)
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0
