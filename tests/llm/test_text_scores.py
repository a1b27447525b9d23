"""Text scores: counts against brute force, a proper distribution, and gains on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursegraph.llm import text_scores
from coursegraph.llm.context_mixing import Learned, Model


def sentences(rng, n):
    """Made-up prose in which each word depends on the one before it."""
    words = [f"w{i}é" for i in range(60)]
    follow = {w: rng.choices(words, k=3) for w in words}
    out = []
    for _ in range(n):
        word, text = rng.choice(words), []
        for _ in range(rng.randint(5, 120)):
            text.append(word)
            word = rng.choice(follow[word])
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("frequent", [8_000_000, 20])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(text_scores, "FREQUENT", frequent)
    texts = sentences(random.Random(5), 300)
    texts += [None, "", " \n", "W1é w1É unseen", "never-read " * 50, "x" * 100_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    rows = text_scores.score_texts(docs, F.col("doc_id") % 5 == 3).select("doc.*", "*").drop("doc").toDF(
        "doc_id", "text", "own", "held_out", "n_tokens", "n_known", "train_tokens", "base", "score", "bits").collect()
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
              for i, t in enumerate(texts)}
    seen = Counter(w for i, words in tokens.items() if i % 5 != 3 for w in words)
    total = seen.total()
    assert len(rows) == len(texts)
    for row in rows:
        words = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id % 5 == 3, len(words), total)
        assert row.n_known == sum(w in seen for w in words)
        assert row.base == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words))
        assert row.score < 0 and math.isfinite(row.score) and math.isfinite(row.bits)
    held = [r for r in rows if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > 0.8 * sum(r.base for r in held)


def test_score_is_the_same_however_many_words_are_joined(spark, monkeypatch):
    texts = sentences(random.Random(6), 40) + ["w1é never-read w2é", "all new here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for frequent in (8_000_000, 20):
        monkeypatch.setattr(text_scores, "FREQUENT", frequent)
        rows = text_scores.score_texts(docs, F.col("doc_id") >= 30).collect()
        found.append({r.doc.doc_id: r.score for r in rows})
        for r in rows:  # the whole text, spelling included
            assert r.score == pytest.approx(-r.bits_per_byte * len(r.doc.text.encode()) / math.log2(10))
    assert found[0] == pytest.approx(found[1])


def test_scores_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(text_scores, "LEARN_BYTES", 9_000)
    monkeypatch.setattr(text_scores, "GROUP_BYTES", 2_000)
    texts = sentences(random.Random(8), 400)
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)] + [(1, texts[1])] * 3 + [(2, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [sorted((r.doc.text or "", r.score) for r in text_scores.score_texts(docs.repartition(n), F.col("doc_id") % 5 == 3).collect())
             for n in (1, 8)]
    assert [t for t, _ in found[0]] == [t for t, _ in found[1]]
    assert [x for _, x in found[0]] == pytest.approx([x for _, x in found[1]], rel=1e-6)


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = text_scores.score_texts(docs, F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in rows] == [(0, 0, 0.0)] * 2
    assert text_scores.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_probabilities_of_all_symbols_add_up_to_one():
    rng = np.random.default_rng(1)
    model = Model(rng.integers(0, 1 << 60, 50).astype(np.uint64), rng.integers(1, 99, 50), 5, 9, np.ones(256, np.int64))
    context = [np.full(52, 77, np.uint32), np.full(52, 99, np.uint32)]
    for _ in range(3):
        model._decide(model.words, 0, rng.integers(0, 9, 52), context, learn=True)
    learned: Learned = model.learned
    model.merge(learned)
    assert np.exp(model._decide(model.words, 0, np.arange(52), context, learn=False)).sum() == pytest.approx(1, abs=1e-3)
