"""Every stage on a small corpus that the test builds: copies, shared passages, junk and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, doc string, key int, row int, kept int"


@pytest.fixture()
def corpus(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n)) + "."
    texts = [prose(rng.randint(60, 200)) for _ in range(60)]
    passage = prose(90)
    texts += [prose(80) + " " + passage + " " + prose(80), prose(90) + "\n" + passage]  # 60, 61 share a passage
    texts += [texts[0], texts[1] + " more", texts[1] + " more"]  # 62-64 are copies of 0 and 1
    texts += ["too short", "spam " * 300, "", None]  # 65-68 are junk
    rows = [(i, t, "en", "abc"[i % 3] if i % 7 else None, len(t or ""), "x", 1, 2, 3) for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(100), None, "a", None, None, None, None, None), (None, texts[0], None, None, 1, "x", 1, 2, 3)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 65), 0) for i in range(69)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), texts, passage


def test_stages_take_effect(spark, corpus):
    folder, texts, passage = corpus
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        results[name] = docs.collect()
        assert name == "encode" or [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in columns]
    ids = {name: Counter(r.doc_id for r in rows) for name, rows in results.items()}
    assert ids["quality"] == Counter([*range(65), 5, None, None])
    assert ids["near_copies"] == Counter([*range(62), None])
    assert ids["repeated_passages"] == ids["near_copies"]
    for row in results["repeated_passages"]:
        if row.doc_id in (60, 61):
            assert passage[10:60] not in row.text and row.text[:400] == texts[row.doc_id][:400] and row.n_chars == len(row.text)
        elif row.doc_id is not None:
            assert row.text == texts[row.doc_id]
    assert set(ids["mix"]) <= set(ids["near_copies"]) and max(ids["mix"][i] for i in range(62)) <= 2
    sizes = [sum(len(r.text.split()) for r in results[name]) for name in ("repeated_passages", "mix")]
    assert 1.3 * sizes[0] < sizes[1] <= 1.5 * sizes[0]
    assert ids["encode"] == ids["mix"] and all(r.round_trip and r.n_tokens == len(r.ids) for r in results["encode"])


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
