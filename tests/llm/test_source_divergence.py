"""Divergence of sources and their typical terms against adding up every term in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from coursegraph.llm.source_divergence import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, ranks):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = []
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= 3}
        groups = {s: {t: c[t] for t in kept} for (name, s), c in counts.items() if name == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}
        share = lambda group, t: 1 + 1_000_000_000 * (group[t] + 1) // (sum(group.values()) + len(kept))
        apart = lambda p, q: (p - q) ** 2 // q
        for source, group in groups.items():
            pairs = [(-sum(apart(share(group, t), share(other, t)) for t in kept), name.encode())
                     for name, other in groups.items() if name != source]
            terms = [(-apart(share(group, t), share(whole, t)), t.encode())
                     for t in kept if group[t] and share(group, t) > share(whole, t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:ranks])):
                out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(out)


def test_matches_adding_up_every_term(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 3))) for _ in range(80)] + ["\U0001F600", "￮", "Ab", "ÀB", "don't", "x1y"]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "de", None, ""]), rng.choice(["web", "news", "é", None, "\U0001F600"])
        seen = words[:60] if source == "web" else words[20:]
        rows.append((i, rng.choice([None, "", "12 34", " ".join(rng.choices(seen, k=rng.randrange(30)))]), lang, source))
    rows += [(900, "alone", "fr", "web"), (901, None, "fr", "news"), (902, "long " * 50_000, "en", "web"), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as term", "2 as n")
    for ranks in (200, 7):
        assert sorted(map(tuple, source_divergence(docs, ranks=ranks).collect())) == plain(rows, ranks)
    assert source_divergence(docs.limit(0)).count() == 0
