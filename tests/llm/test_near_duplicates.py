"""Near-duplicate groups against comparing all pairs of shingle sets; components against a plain search."""

from __future__ import annotations

import itertools
import random

from coursegraph.llm import near_duplicates as module
from coursegraph.llm.components import components
from coursegraph.llm.near_duplicates import near_duplicates


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def groups(nodes, links):
    root = {n: n for n in nodes}
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {n: new if r == old else r for n, r in root.items()}
    return root


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = {}
    for i in range(0, 150, 3):
        base = [word() for _ in range(rng.randint(5, 150))]
        texts[i] = " ".join(base)
        for copy in (1, 2):  # copies drift away from each other through changed words
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                base[rng.randrange(len(base))] = word()
            texts[i + copy] = "\n".join(base).upper() if copy == 2 else " ".join(base)
    texts |= {500: None, 501: "", 502: "  ", 503: "Two words", 504: "two\tWORDS", 505: "É x", 506: "é x", 507: word() * 30_000}
    common = [word() for _ in range(100)]
    for i in range(600, 900):  # one large group of near copies
        texts[i] = " ".join(common[:50] + [word()] + common[50:])
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(texts, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups(texts, links)
    docs = spark.createDataFrame([*texts.items(), (0, texts[0]), (None, texts[0]), (None, "alone")], "doc_id long, text string")
    got = near_duplicates(docs.selectExpr("*", "1 as class", "2 as root")).collect()
    assert len(got) == len(texts) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in texts}
    assert sorted((r.component_id, r.kept) for r in got if r.doc_id is None and r.component_id is not None) == [(0, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_in_a_crowd_of_texts_just_below_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(module, "WINDOW", 3)
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    form = [word() for _ in range(120)]
    texts = {}
    for i in range(0, 400, 2):  # made-up forms: any two are alike by 0.72, the two of a pair by 0.8
        shared = [word() for _ in range(8)]
        for k in (i, i + 1):
            texts[k] = " ".join(form + shared + [word() for _ in range(14)])
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(texts, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(links) == 200
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == groups(texts, links)


def test_rows_that_repeat_an_id_with_other_texts(spark):
    words = [f"w{i}" for i in range(100)]
    near = " ".join(words), " ".join(words[:-2])
    # Made-up tables in which every id comes with a second text, before and after the one that has a near copy.
    rows = [(1, "quite another text than the rest"), (1, near[0]), (2, near[1]), (2, "and one more that is like none")]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string").coalesce(1)
        got = {(r.doc_id, r.n_shingles): r.component_id for r in near_duplicates(docs).collect()}
        assert got == {(1, 2): 1, (1, 96): 1, (2, 94): 1, (2, 3): 2}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(400)] + [(1000, i) for i in range(1001, 1300)] + [(2000, 2000)]
    links += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a != b]
    expected = groups({n for link in real for n in link}, real)
    assert got.keys() == expected.keys()
    assert len(set(got.values())) == len(set(expected.values())) == len({(got[n], expected[n]) for n in got})
