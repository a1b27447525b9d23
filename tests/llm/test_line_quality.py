"""Quality rules: counts against plain Python, exact decoding, verdicts on constructed documents."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from coursegraph.llm import line_quality as lq
from coursegraph.llm.text_arrays import text_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = (text or "").split("\n")
    dup = sum(1 for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated)


@given(st.lists(st.none() | st.text(st.sampled_from("ab #|é\U0001f600\n\t\x0b\x1f A"), max_size=60), max_size=8))
def test_counts_match_plain_python(texts):
    got = []
    for _, group in text_groups(pa.array(texts, pa.string()), 40):
        made, _, _, _ = lq.measure(group)
        got += zip(*(made[k].tolist() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), strict=True)
    assert got == [plain_counts(t) for t in texts]


@given(st.lists(st.floats(-3, 3), min_size=1, max_size=8), st.floats(0, 2))
def test_decoding_finds_the_best_labels(content, keep):
    value = lambda labels: sum(c for c, y in zip(content, labels, strict=True) if y) + keep * sum(
        a == b for a, b in zip(labels, labels[1:], strict=False))
    best = max(map(value, itertools.product([True, False], repeat=len(content))))
    assert abs(value(lq.decode(content, keep)) - best) < 1e-9


def test_labeller_learns_and_judges_held_out_documents(spark):
    words = np.random.default_rng(5)
    line = lambda: " ".join("".join(words.choice(list("abcdefg"), 5)) for _ in range(15)) + "."
    junk = lambda: " | ".join("".join(words.choice(list("abcdefg"), 5)) for _ in range(15))
    rows = [(i, "\n".join((junk if i % 2 else line)() for _ in range(6))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "short text"), (903, "same three words " * 40), (903, "same three words " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)] + [(5, None)], "doc_id long, quality int")
    weights = lq.fit_on_labels(docs, labels)
    got = lq.judge(docs.selectExpr("*", "'x' as kept", "1 as n_words"), weights)
    kept = {r.doc_id: r.kept for r in got.select("doc.doc_id", "kept").collect()}
    assert all(kept[i] == (i % 2 == 0) for i in range(200))
    assert not any(kept[i] for i in (900, 901, 902, 903))
    assert got.count() == len(rows) and lq.judge(docs.limit(0), weights).count() == 0
    assert lq.fit_on_labels(docs, labels.limit(0))[0] == 1.0


def test_long_documents_serve_as_samples(spark):
    good, bad = "the quiet river runs past the old mill and on to the sea", "A | B | C | 1 | 2 | 3"
    rows = [(i, "\n".join([bad if i % 2 else good] * (lq.SAMPLE_LINES + 1 + 40 * i))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(20)], "doc_id long, quality int")
    weights = lq.fit_on_labels(docs, labels)
    share = {r.doc_id: r.content_share for r in lq.judge(docs, weights).select("doc.doc_id", "content_share").collect()}
    assert all(share[i] == (i % 2 == 0) for i in range(20))
