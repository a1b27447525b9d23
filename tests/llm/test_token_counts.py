"""Token counts against greedy matching by trial, and against the tokenizers library."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer, models

from coursegraph.llm.token_counts import PieceCounter, count_tokens, read_ranks


def by_trial(word: bytes, pieces: set[bytes]) -> int:
    count, at = 0, 0
    while at < len(word):
        fits = [end for end in range(at + 1, len(word) + 1) if word[at:end] in pieces]
        if not fits:
            return 1
        count, at = count + 1, fits[-1]
    return count


def test_counts_equal_greedy_matching():
    rng = random.Random(3)
    for _ in range(300):
        some = lambda n: bytes(rng.choices(b"abc", k=rng.randint(1, n)))
        pieces = {some(6) for _ in range(rng.randint(0, 14))} | {b" " + some(4) for _ in range(6)}
        if rng.random() < 0.5:
            pieces |= {b"a", b"b", b"c", b" "}
        counter = PieceCounter(pieces)
        for _ in range(40):
            word = b" " + some(12)
            assert counter.count(word) == by_trial(word, pieces), (word, pieces)


def test_counts_equal_the_librarys_word_pieces(spark):
    pieces = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # One character for each byte, as the library matches characters.
    vocabulary = {piece.decode("latin-1"): i for i, piece in enumerate(pieces)}
    library = Tokenizer(models.WordPiece(vocabulary, unk_token="a", max_input_chars_per_word=10**6, continuing_subword_prefix=""))
    texts = ["The quick brown fox, unbelievably quick!", "  två\tord\n漢字 \U0001f600 ", "x" * 1000, "word " * 30_000, "", None, " \n ", "a", "a"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = count_tokens(docs, PieceCounter(pieces))
    rows = got.select("doc.text", "n_words", got["n_tokens"]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (row.text or "").encode().split()
        assert row.n_words == len(words)
        known = {w: len(library.encode(" " + w.decode("latin-1")).ids) for w in set(words)}
        assert row.n_tokens == sum(known[w] for w in words)
    counter = PieceCounter(pieces)
    assert counter.count(b"x" * 400_000) > 1000
    assert count_tokens(docs.limit(0), counter).count() == 0
