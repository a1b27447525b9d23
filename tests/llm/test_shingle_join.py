"""Linked documents against comparing all pairs of shingle sets, with few and with many sets below the boundary."""

from __future__ import annotations

import itertools
import random

import pytest

from coursegraph.llm import shingle_join as module
from coursegraph.llm.shingle_join import linked_documents


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def plain_groups(texts, percent):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {n: new if r == old else r for n, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: chains of edited copies, forms with short own parts, one large group, and odd ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = {}
    for i in range(0, 210, 3):
        base = [word() for _ in range(rng.randint(5, 150))]
        texts[i] = " ".join(base)
        for copy in (1, 2):  # copies drift away from each other
            for _ in range(rng.randint(0, max(1, len(base) // 35))):
                base[rng.randrange(len(base))] = word()
            base += [word() for _ in range(rng.randint(0, 4))]
            texts[i + copy] = "\n".join(base).upper() if copy == 2 else " ".join(base)
    texts |= {500: None, 501: "", 502: "  ", 503: "Two words", 504: "two\tWORDS", 505: "É x", 506: "é x", 507: word() * 30_000,
              508: " ".join("ab cd ef gh".split() * 2), 509: " ".join(("ab cd ef gh".split() * 3)[:9])}
    common, form = [word() for _ in range(100)], [word() for _ in range(90)]
    for i in range(600, 700):  # copies of one text, each with one other word
        at = rng.randrange(100)
        texts[i] = " ".join(common[:at] + [word()] + common[at:])
    for i in range(700, 800):  # forms: most pairs are just below or above the threshold
        texts[i] = " ".join(form + [word() for _ in range(rng.randint(6, 14))])
    return texts


@pytest.mark.parametrize("percent, boundary", [(80, None), (80, 60), (65, 0)])
def test_matches_all_pairs(spark, monkeypatch, texts, percent, boundary):
    if boundary is not None:
        monkeypatch.setattr(module, "_boundary", lambda fronts: boundary)
    docs = spark.createDataFrame([*texts.items(), (0, texts[0]), (None, texts[0]), (None, "alone"), (None, None)], "doc_id long, text string")
    got = linked_documents(docs.selectExpr("*", "1 as set", "2 as root"), percent).collect()
    assert len(got) == len(texts) + 4
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == plain_groups(texts, percent)
    assert sorted(r.component_id for r in got if r.doc_id is None and r.component_id is not None) == [0]


def test_empty_table(spark):
    assert linked_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
