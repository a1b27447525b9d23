"""The run-length index against comparing every pair of positions."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from coursegraph.llm.run_index import RunIndex


def brute(texts, length):
    seen = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    return [[seen[t[i:i + length]] > 1 for i in range(len(t) - length + 1)] for t in texts]


@settings(max_examples=300)
@given(st.lists(st.text("ab\0\xff", max_size=40).map(lambda t: t.encode("latin-1")), min_size=1, max_size=6), st.integers(1, 12))
def test_marks_every_repeated_string(texts, length):
    index = RunIndex([np.frombuffer(t, np.uint8) for t in texts])
    assert [m.tolist() for m in index.repeated(length)] == brute(texts, length)


def test_long_copies_and_few_runs():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 256, 500, np.uint8)
    texts = [np.concatenate([rng.integers(0, 256, 40, np.uint8), passage]) for _ in range(200)]
    index = RunIndex(texts)
    marks = index.repeated(400)
    assert all(m[40:].all() and not m[:38].any() for m in marks)
    assert index.n_runs < len(index.symbols) / 8
