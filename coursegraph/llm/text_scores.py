"""Score texts with a mixing model and with plain word frequencies, both learned from a corpus.

Word counts are gathered over all training texts. The mixing model learns from
groups of texts that are dealt by a hash, always from the same start, and what
the groups have learned is added up. So a text's score depends on the corpus
alone and not on how Spark divides it into tasks. The model's tables have the
same size for every corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegraph.llm.context_mixing import BUCKETS, GATES, TABLES, Learned, Model
from coursegraph.llm.tables import map_batches, small, stored
from coursegraph.llm.text_arrays import Texts, add_text_columns, text_groups

VOCABULARY = 200_000  # frequent words that are symbols of their own
FREQUENT = 8_000_000  # counts of the most frequent words that are sent to all tasks, 12 bytes each; others are joined
SLOTS_PER_ROW = 4096
GROUP_BYTES = 1_000_000
LEARN_BYTES = 8_000_000  # training texts that one start of the model learns from, on average


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, owner = texts.words()
    return starts, ends, owner, texts.hashes(starts, ends, lower=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Counts of word hashes, and (``letter`` true) of the bytes in words."""
    for batch in batches:
        for _, texts in text_groups(batch.column(0), 3_000_000):
            starts, ends, _, hashes = _words(texts)
            keys, n = np.unique(hashes, return_counts=True)
            used = np.bincount(texts.data, minlength=256)
            used[97:123] += used[65:91]
            used[[*range(9, 14), 32, *range(65, 91)]] = 0
            yield {"letter": np.arange(len(keys) + 256) >= len(keys), "key": np.concatenate([keys.view(np.int64), np.arange(256)]),
                   "n": np.concatenate([n, used])}


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Sum the arrays of each ``part``, which arrive in order of it and then of their group."""
    part, total = None, None
    for batch in batches:
        for new, data in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
            data = data.as_buffer()
            values = np.frombuffer(data) if new < 0 else np.frombuffer(data, f"u{data.size // SLOTS_PER_ROW}").astype(np.uint32)
            if new != part:
                if part is not None:
                    yield {"part": [part], "data": [total.tobytes()]}
                part, total = new, np.zeros_like(values)
            total = total + values
    if part is not None:
        yield {"part": [part], "data": [total.tobytes()]}


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Texts]]:
    """Texts of one group at a time, some ``GROUP_BYTES`` together wherever Spark's batches begin and end."""
    group, held, size = None, [], 0

    def texts() -> Texts:
        return Texts(np.frombuffer(b"".join(held), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in held])]))

    for batch in batches:
        for new, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if held and (new != group or size >= GROUP_BYTES):
                yield group, texts()
                held, size = [], 0
            group = new
            held.append(text.as_buffer().to_pybytes())
            size += len(held[-1])
    if held:
        yield group, texts()


def learn_model(texts: DataFrame, n_groups: int, model: Model) -> Model:
    """Learn from each of ``n_groups`` groups of ``texts`` (columns ``key``, a hash, and ``text``) on its own, and add the results up."""
    start, model.learned = model.weights.copy(), None  # the empty tables are made by the tasks, not sent to them

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        model.learned, model.weights = Learned.empty(), start.copy()
        seen = np.zeros_like(model.learned.seen)

        def finish(group: int) -> dict:
            learned = model.learned
            np.add(seen, learned.seen, out=seen)
            rest = np.concatenate([x.ravel() for x in (learned.weights, learned.visits, learned.refined)])
            model.learned, model.weights = Learned.empty(), start.copy()
            return {"part": [-1], "group": [group], "data": [rest.tobytes()]}

        group = None
        for new, some in _stretches(batches):
            if group is not None and new != group:
                yield finish(group)
            group = new
            model.read(some, _words(some), learn=True)
        if group is None:
            return
        yield finish(group)
        rows = seen.reshape(-1, SLOTS_PER_ROW)
        full = np.flatnonzero(rows.any(axis=1))
        for i in range(0, len(full), 100):
            yield {"part": full[i:i + 100], "group": np.zeros(len(full[i:i + 100]), int),
                   "data": [rows[k].astype(np.min_scalar_type(rows[k].max())).tobytes() for k in full[i:i + 100]]}

    dealt = texts.select(F.pmod("key", F.lit(n_groups)).alias("group"), "key", "text").repartition("group").sortWithinPartitions("group", "key")
    parts = map_batches(dealt.select("group", "text"), learn, "part int, group long, data binary")
    parts = parts.repartition("part").sortWithinPartitions("part", "group")
    learned = Learned.empty()
    seen = learned.seen.reshape(-1, SLOTS_PER_ROW)
    # At most one row for each stretch of the tables, whatever the corpus.
    for row in map_batches(parts, _add_up, "part int, data binary").collect():
        if row.part >= 0:
            seen[row.part] = np.frombuffer(row.data, np.uint32)
        else:
            weights, visits, refined = np.split(np.frombuffer(row.data), np.cumsum([GATES * (1 + TABLES), GATES]))
            learned.weights, learned.visits = weights.reshape(GATES, 1 + TABLES), visits
            learned.refined = refined.reshape(GATES * BUCKETS, 2)
    model.merge(learned)
    return model


def score_texts(docs: DataFrame, held_out: F.Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Log10 probability of every text, learned from the texts that are not ``held_out``.

    Returns ``doc`` (the input row), ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens of the training texts), ``train_tokens``,
    ``base_score`` (word frequencies with one added to each count), ``score``
    (the mixing model) and ``bits_per_byte`` (the same per byte of text). ``score``
    is for the whole text, with rare and new words spelled out; for ``base_score``,
    all words that the training texts lack are one outcome. Letters A-Z count as
    lower case. Null texts are empty: they have only their end. A null
    ``held_out`` counts as false, and repeated rows all count. Words are told
    apart by a 64-bit hash. ``id_col`` helps to deal the training texts into
    groups, so that copies of a text do not all meet in one; ids may be null
    or repeated.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    training = docs.where(~F.coalesce(held_out, F.lit(False))).select(
        F.xxhash64(F.col(f"`{id_col}`"), text).alias("key"), text.alias("text"))
    counts = stored(map_batches(training.select("text"), _count, "letter boolean, key long, n long").groupBy("letter", "key").agg(F.sum("n").alias("n")),
                    "word-counts")
    words = counts.where("not letter")
    n_texts, n_bytes = training.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    distinct, n_words = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    train_tokens = n_words + n_texts
    choices = np.log10(train_tokens + distinct + (n_texts > 0) + 1)

    def table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.select("key", "n").toArrow()
        return rows["key"].to_numpy(), rows["n"].to_numpy()

    by_count = words.orderBy(F.col("n").desc(), "key")
    vocabulary, n = table(by_count.limit(VOCABULARY))
    letters, n_letters = table(counts.where("letter"))
    # Words seen once tell how often new ones are to be expected.
    others = n_words - int(n.sum()) + words.where("n = 1").count()
    byte_counts = np.zeros(256, np.int64)
    byte_counts[letters] = n_letters
    model = learn_model(training, 1 + n_bytes // LEARN_BYTES, Model(vocabulary.view(np.uint64), n, others, n_texts, byte_counts))

    keys, n = table(by_count.limit(FREQUENT) if distinct > FREQUENT else words)
    order = np.argsort(keys)
    keys, n = keys[order], n[order].astype(np.float32 if distinct and int(n.max()) < 1 << 24 else np.float64)

    def counted(hashes: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, n[at], 0).astype(np.float64)

    def score(texts: Texts) -> dict:
        groups = _words(texts)
        owner, seen = groups[2], counted(groups[3].view(np.int64))
        n_tokens = np.bincount(owner, minlength=texts.n) + 1
        base = np.bincount(owner, np.log10(seen + 1), texts.n) + np.log10(n_texts + 1) - n_tokens * choices
        scores = model.read(texts, groups) / np.log(10)
        return {"n_tokens": n_tokens, "n_known": np.bincount(owner, seen > 0, texts.n).astype(np.int64) + (n_texts > 0),
                "train_tokens": np.full(texts.n, train_tokens), "base_score": base, "score": scores,
                "bits_per_byte": -scores * np.log2(10) / np.maximum(np.diff(texts.offsets), 1)}

    scored = add_text_columns(docs.withColumn("held_out of the text", F.coalesce(held_out, F.lit(False))), text_col, score,
                              "n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
    doc = F.struct(*[F.col("doc")[c].alias(c) for c in docs.columns]).alias("doc")
    scored = scored.select(doc, F.col("doc")["held_out of the text"].alias("held_out"), *scored.columns[1:])
    if distinct <= FREQUENT:
        return scored

    def rarer(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for row, texts in text_groups(batch.column(1), GROUP_BYTES):
                _, _, owner, hashes = _words(texts)
                hashes = hashes.view(np.int64)
                new = counted(hashes) == 0
                yield {"row": rows[row + owner[new]], "key": hashes[new]}

    row = F.xxhash64(text)
    uses = map_batches(docs.select(row.alias("row"), text.alias("text")).dropDuplicates(["row"]), rarer, "row long, key long")
    found = uses.join(words, "key").groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    found = small(stored(found, "rare-words"), 1_000_000)
    scored = scored.withColumn("row", F.xxhash64(F.coalesce(F.col("doc")[text_col], F.lit("")))).join(found, "row", "left")
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return scored.withColumn("n_known", F.col("n_known") + more).withColumn("base_score", F.col("base_score") + gain).drop("row", "more", "gain")
