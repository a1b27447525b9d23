"""SentencePiece encoding against the library, for whole texts and odd ones, and exact decoding."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from coursegraph.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("frequent", [3_000_000, 40])
def test_same_ids_as_the_library(spark, monkeypatch, frequent):
    monkeypatch.setattr(pieces, "FREQUENT_PARTS", frequent)
    rng = random.Random(6)
    alphabet = "aaeeiotnsr theTHE  ,.!'$%0123\n\téüß漢字한\U0001f600́()=#"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(300)]
    texts += ["Hello  world", " a", "a ", "\n", "   ", " " * 41, "<s>x</s>", "\0a", "unbelievably-long_identifier.name()", "a" * 3000,
              "".join(rng.choices("etaoinshrdlu", k=5000)), "the " * 20_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", texts[0]])], "doc_id long, text string")
    vocabulary = pieces.Vocabulary(MODEL)
    got = pieces.decode(pieces.encode(docs.selectExpr("*", "1 as ids", "'x' as part"), vocabulary), vocabulary)
    library = SentencePieceProcessor(model_file=MODEL)
    for row in got.select("doc.text", "ids", "decoded").collect():
        assert row.ids == library.encode(row.text or ""), row.text
        assert row.decoded == (row.text or "")
    assert got.count() == len(texts) + 3
    at_once = pieces.encode(docs, vocabulary, decoded=True).where("decoded = coalesce(doc.text, '')")
    assert at_once.count() == len(texts) + 3
    assert pieces.encode(docs.limit(0), vocabulary).count() == 0


def test_the_models_own_space_mark_reads_as_a_space(spark):
    vocabulary = pieces.Vocabulary(MODEL)
    docs = spark.createDataFrame([("a▁b",)], "text string")
    row = pieces.decode(pieces.encode(docs, vocabulary), vocabulary).first()
    assert row.ids == SentencePieceProcessor(model_file=MODEL).encode("a▁b") and row.decoded == "a b"


def test_decoding_ids_that_no_text_has(spark):
    vocabulary = pieces.Vocabulary(MODEL)
    half = vocabulary.byte_ids["é".encode()[0]]
    space = vocabulary.pieces[" "]
    lists = spark.createDataFrame([(1, [space, half]), (2, None), (3, []), (4, [space, vocabulary.pieces["a"]])], "n int, ids array<int>")
    assert {r.n: r.decoded for r in pieces.decode(lists, vocabulary).collect()} == {1: "\ufffd", 2: None, 3: "", 4: "a"}
