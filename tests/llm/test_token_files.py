"""Token-id files: exact round trip with the tokenizer itself, boundaries and odd rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coursegraph.llm import token_files
from coursegraph.llm.elias_fano import EliasFano

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.lists(st.integers(0, 10**7), max_size=1500), st.data())
def test_elias_fano_returns_any_stretch(values, data):
    values = np.cumsum(values) if len(values) % 2 else np.sort(np.array(values, np.int64))
    coded = EliasFano(EliasFano.encode(values))
    first = data.draw(st.integers(0, len(values)))
    last = data.draw(st.integers(first, len(values)))
    assert coded.select(first, last).tolist() == values[first:last].tolist()


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 1000, 100_000))
    assert len(EliasFano.encode(ends)) * 8 / len(ends) < 2.5 + np.log2(ends[-1] / len(ends))


@pytest.mark.parametrize("ids_per_file", [8_000_000, 50])
def test_round_trip(documents, monkeypatch, ids_per_file):
    monkeypatch.setattr(token_files, "IDS_PER_FILE", ids_per_file)
    texts = {5: "Hello,  World!\n it's 2024", -3: "", 9: None, 7: "été   　 <|endoftext|> x<|endoftext|>y",
             1: "long " * 5000, 12: "́ lone accent", 2: "ΟΔΟΣ \U0001f600\x1c\x85z"}
    docs = documents([(i, t, "s") for i, t in texts.items()])
    folder = token_files.token_folder(docs)
    got = token_files.read_token_files(token_files.write_token_files(docs, VOCABULARY, 2, folder), folder)
    library = Tokenizer.from_file(VOCABULARY)
    expected, start = [], 0
    for i in sorted(texts):
        ids = np.array(library.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got.collect())) == expected


def test_null_ids_come_last_and_empty_tables_write_nothing(documents):
    docs = documents([(None, "a b", "s"), (4, "c", "s"), (4, "c", "s")])
    folder = token_files.token_folder(docs)
    got = token_files.read_token_files(token_files.write_token_files(docs, VOCABULARY, 2, folder), folder).collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in sorted(got, key=lambda r: r.start)] == [(4, 0, 2), (4, 2, 2), (None, 4, 3)]
    folder = token_files.token_folder(docs)
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), VOCABULARY, 2, folder), folder).count() == 0


def test_capitals_and_marks_encode_like_the_library():
    rng = random.Random(9)
    letters = ["T", "t", "İ", "ı", "É", "e", "ß", "ẞ", "Σ", "ς", "ǅ", "ﬁ", "̈", "́", "̧", ".", ",", "'", "!", "1", "_", " ", " ", "　"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(9))) for _ in range(20_000)] + ["İ.", "T̈", "I'LL", "Don't."]
    library = Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)
    encoded = token_files.WordEncoder(VOCABULARY).encode([t.encode() for t in texts])
    assert [np.frombuffer(e, "<u2").tolist() for e in encoded] == [x.ids for x in library]
