"""Quality rules: counted base rules, then a line labeller that tells content from boilerplate.

Each line with a word is described by a few shares and counts. A linear-chain
conditional random field, fitted on a bounded sample of labelled documents,
gives every line a content score and every pair of neighbours a score for
keeping or changing the label; Viterbi decoding finds the best labels of the
whole text. A document is kept if enough of its words lie in content lines.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegraph.llm.text_arrays import Texts, add_text_columns, mix

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_DOCS = 3000  # labelled documents that the model is fitted on, at most
SAMPLE_LINES = 64  # of a longer document, a stretch of so many lines serves as its sample
FEATURES = 9
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


def _repeats(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their text, and which of them occurred before."""
    key = mix(values + mix(owner.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    twice, again = np.zeros(len(key), bool), np.zeros(len(key), bool)
    twice[order] = same[:-1] | same[1:]
    again[order] = same[:-1]
    return twice, again


def measure(texts: Texts) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text, and the features, word count and text of every line with a word."""
    starts, ends, owner = texts.words()
    hashes = texts.hashes(starts, ends)
    per_text = lambda of, weights=None: np.bincount(of, weights, texts.n).astype(np.int64)
    chars = ~_table(bytes(range(0x80, 0xC0)))  # continuation bytes add no code point
    n_chars = texts.counts(chars, starts, ends)

    window = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, int)
    triples = mix(mix(hashes[window] + np.uint64(1)) + hashes[window + 1]) + hashes[window + 2]
    twice, _ = _repeats(owner[window], triples)
    repeated = np.zeros(len(starts) + 2, bool)
    for i in range(3):
        repeated[window[twice] + i] = True

    line_starts, line_ends, line_owner = texts.lines()
    first_word, last_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = np.flatnonzero(last_word > first_word)
    line_starts, line_ends, line_owner = line_starts[full], line_ends[full], line_owner[full]
    n_words = (last_word - first_word)[full]
    _, again = _repeats(line_owner, texts.hashes(line_starts, line_ends))

    made = {
        "n_words": per_text(owner), "word_chars": per_text(owner, n_chars),
        "n_symbols": texts.counts(_table(SYMBOLS.encode()), texts.offsets[:-1], texts.offsets[1:]),
        "n_dup_lines": per_text(line_owner[again]), "n_repeat_words": per_text(owner, repeated[:len(starts)]),
    }
    share = lambda table: texts.counts(table, line_starts, line_ends) / size
    size = texts.counts(chars, line_starts, line_ends)
    same_again = np.zeros(len(starts), bool)
    same_again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    same_total = np.concatenate([[0], np.cumsum(same_again)])
    short_total = np.concatenate([[0], np.cumsum(n_chars == 1)])
    per_line = lambda total: (total[last_word[full]] - total[first_word[full]]) / n_words
    features = np.column_stack([
        np.ones(len(full)), np.minimum(5 * share(_table(SYMBOLS.encode())), 1), share(_table(bytes(range(65, 91)))),
        share(_table(b"0123456789")), np.minimum(5 * share(_table(b"!?;:/\\=_{}[]()@~^+")), 1), size / n_words / 10,
        np.log1p(n_words) / 5, per_line(same_total), per_line(short_total),
    ]) if len(full) else np.zeros((0, FEATURES))
    return made, features, n_words, line_owner


def line_features(texts: Texts) -> dict:
    _, features, _, owner = measure(texts)
    return {"lines": np.split(features.ravel(), np.cumsum(np.bincount(owner, minlength=texts.n))[:-1] * FEATURES)}


def fit(sequences: list[np.ndarray], labels: list[int], steps: int = 300, rate: float = 0.1) -> np.ndarray:
    """Weights of the labeller: one per feature, for content against boilerplate, and one for keeping the label.

    Maximises the penalised likelihood of the label sequences by gradient
    steps with momentum (Adam). All lines of a document carry its label, which
    says little about changes inside one, so the weight for keeping the label
    is held back more than the others.
    Without documents of both kinds all lines count as content.
    """
    weights = np.zeros(FEATURES + 1)
    decay = np.append(np.full(FEATURES, 1e-3), 0.3)
    if len(set(labels)) < 2:
        weights[0] = 1.0
        return weights
    n, longest = len(sequences), max(map(len, sequences))
    x, real = np.zeros((n, longest, FEATURES)), np.zeros((n, longest), bool)
    for i, s in enumerate(sequences):
        x[i, :len(s)], real[i, :len(s)] = s, True
    y = np.array(labels, float)[:, None]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))[:, 0] / n
    pairs = real[:, 1:].sum(axis=1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        content = x @ weights[:-1]
        change = np.exp(-weights[-1])
        # Messages are ratios of content to boilerplate, kept as logarithms.
        forward, backward = np.zeros((n, longest)), np.zeros((n, longest))
        passed = lambda m: np.log((np.exp(m) + change) / (1 + change * np.exp(m)))
        for t in range(1, longest):
            forward[:, t] = passed(np.clip(forward[:, t - 1] + content[:, t - 1], -30, 30))
        for t in range(longest - 2, -1, -1):
            after = passed(np.clip(backward[:, t + 1] + content[:, t + 1], -30, 30))
            backward[:, t] = np.where(real[:, t + 1], after, 0)
        odds = np.clip(forward + backward + content, -30, 30)
        error = np.where(real, y - 1 / (1 + np.exp(-odds)), 0)
        left = np.clip(forward + content, -30, 30)[:, :-1]
        right = np.clip(backward + content, -30, 30)[:, 1:]
        same, differ = 1 + np.exp(left + right), change * (np.exp(left) + np.exp(right))
        kept = np.where(real[:, 1:], same / (same + differ), 0).sum(axis=1)
        gradient = np.append(np.einsum("i,it,itf->f", balance, error, x), balance @ (pairs - kept)) - decay * weights
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        weights = weights + rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


def decode(content: list[float], keep: float) -> list[bool]:
    """Best labels of the lines of one text, by Viterbi: True for content."""
    yes, no = content[0], 0.0
    came = []
    for score in content[1:]:
        yes_from_yes, no_from_no = yes + keep >= no, no + keep >= yes
        came.append((yes_from_yes, not no_from_no))
        yes, no = (yes + keep if yes_from_yes else no) + score, no + keep if no_from_no else yes
    label = yes >= no
    labels = [label]
    for if_yes, if_no in reversed(came):
        label = if_yes if label else if_no
        labels.append(label)
    return labels[::-1]


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Fit the labeller on at most SAMPLE_DOCS labelled documents, picked by a hash of their id.

    A document of more than SAMPLE_LINES lines gives a stretch of so many, which starts
    anywhere in it, so that beginnings, middles and ends all serve.
    """
    marked = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").alias("id"), "quality")
    picked = marked.distinct().orderBy(F.xxhash64("id"), "quality").limit(SAMPLE_DOCS)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sample = add_text_columns(texts.join(F.broadcast(picked), "id"), "text", line_features, "lines array<double>")
    start = F.pmod(F.xxhash64("doc.id", F.lit(1)), F.greatest(F.size("lines") / FEATURES - SAMPLE_LINES + 1, F.lit(1)).cast("long"))
    stretch = F.slice("lines", (start * FEATURES + 1).cast("int"), SAMPLE_LINES * FEATURES)
    usable = sample.where(F.size("lines") > 0).select("doc.id", "doc.quality", stretch.alias("lines"))
    # A repeated document adds nothing, and the bound holds for repeated ids too.
    rows = usable.dropDuplicates(["id", "quality"]).orderBy(F.xxhash64("id"), "quality").limit(SAMPLE_DOCS).collect()
    return fit([np.array(r.lines).reshape(-1, FEATURES) for r in rows], [int(r.quality > 0) for r in rows])


def judge(docs: DataFrame, weights: np.ndarray, min_content: float = 0.5, text_col: str = "text") -> DataFrame:
    """``doc`` (the input row), its counts, ``content_share``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than MIN_WORDS words, or if more
    than MAX_REPEAT_PERCENT percent of its words lie in repeated three-word
    windows. Null and empty texts have no words and fail. Every row is judged
    by itself, so repeated rows get the same verdict.
    """
    def work(texts: Texts) -> dict:
        made, features, n_words, owner = measure(texts)
        scores = (features @ weights[:-1]).tolist()
        ends = np.cumsum(np.bincount(owner, minlength=texts.n)).tolist()
        labels, start = [], 0
        for end in ends:
            if end > start:
                labels += decode(scores[start:end], weights[-1])
            start = end
        content = np.bincount(owner, n_words * np.array(labels, float), texts.n)
        made["content_share"] = content / np.maximum(made["n_words"], 1)
        made["base_failed"] = (made["n_words"] < MIN_WORDS) | (100 * made["n_repeat_words"] > MAX_REPEAT_PERCENT * made["n_words"])
        made["kept"] = ~made["base_failed"] & (made["content_share"] >= min_content)
        return made

    return add_text_columns(docs, text_col, work, MEASURES + ", content_share double, base_failed boolean, kept boolean")
