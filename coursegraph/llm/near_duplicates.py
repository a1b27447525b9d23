"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its five-word shingles. Its MinHash values, read from
different starting points, are its keys in several trees. Each tree is kept as
a sorted order, so documents with a long common prefix are neighbours; a
document is compared with all that share at least MIN_DEPTH values with it.

Equal sets are one class from the start. A first pass over few trees and a
second over all join near copies with their next neighbours; the last pass
compares whole neighbourhoods, but only documents that are not joined yet, so
large groups of copies never give all their pairs. Where a neighbourhood holds
more than WINDOW others, its documents are searched exactly instead: two sets that
are alike enough must share one of their rarest shingles. Every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegraph.llm.components import components
from coursegraph.llm.tables import map_batches, small, stored
from coursegraph.llm.text_arrays import Texts, add_text_columns, mix
from coursegraph.operators.relational import spread_join

SHINGLE = 5
VALUES = 128  # MinHash values of a document
TREES = 24
DEPTH = 6  # values in a tree's key
MIN_DEPTH = 2  # values that neighbours must share
WINDOW = 24  # neighbours on either side that a document is compared with, per tree; where there are more, the search is exact
FIRST_TREES = 8  # trees of the first pass, which compares direct neighbours only
# Rows carry four bits of every MinHash value. Of these, pairs of similarity s agree in s + (1 - s) / 16 on average;
# pairs that agree in fewer by this many standard deviations are not confirmed.
DEVIATIONS = 4.5


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and the number in each text."""
    starts, ends, owner = texts.words()
    words = texts.hashes(starts, ends, lower=True)
    n_words = np.bincount(owner, minlength=texts.n)
    first = np.cumsum(n_words) - n_words
    heads = np.flatnonzero(owner[SHINGLE - 1:] == owner[:len(owner) - SHINGLE + 1]) if len(owner) >= SHINGLE else np.zeros(0, int)
    hashes = np.zeros(len(heads), np.uint64)
    for i in range(SHINGLE):
        hashes = mix(hashes + words[heads + i] + np.uint64(i + 1))
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE - 1):
        has = np.flatnonzero(n_words[short] > i)
        whole[has] = mix(whole[has] + words[first[short[has]] + i] + np.uint64(100 + i))
    owner, hashes = np.concatenate([owner[heads], short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=texts.n)


def set_hashes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes of every set; 0 for empty ones."""
    full = np.flatnonzero(sizes)
    set_hash = np.zeros((2, len(sizes)), np.uint64)
    if len(full):
        starts = (np.cumsum(sizes) - sizes)[full]
        for i in range(2):
            set_hash[i, full] = np.add.reduceat(mix(hashes + np.uint64(i + 1)), starts)
    return set_hash.view(np.int64)


def _signatures(texts: Texts) -> dict:
    hashes, sizes = shingle_sets(texts)
    full = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[full]
    values = np.zeros((len(full), VALUES), np.uint32)
    if len(full):
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        factors = np.random.Generator(np.random.PCG64(7)).integers(0, 2**31, (VALUES, 2)).astype(np.uint32)
        for i, (factor, shift) in enumerate(factors):
            values[:, i] = np.minimum.reduceat((low ^ shift) * (factor * np.uint32(2) + np.uint32(1)), starts)
    signatures = np.full(texts.n, None, object)
    signatures[full] = [row.tobytes() for row in values.astype(">u4")]
    set_a, set_b = set_hashes(hashes, sizes)
    return {"n_shingles": sizes, "set_a": set_a, "set_b": set_b, "signature": signatures.tolist()}


def _sets(texts: Texts) -> dict:
    hashes, sizes = shingle_sets(texts)
    ends = np.cumsum(sizes).tolist()
    found_a, found_b = set_hashes(hashes, sizes)
    return {"found_a": found_a, "found_b": found_b, "shingles": [hashes[end - size:end].tobytes() for end, size in zip(ends, sizes.tolist(), strict=True)]}


def _tree_rows(trees: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]:
    """The row of every class in each tree: its key there, and what neighbours need to know of it."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.frombuffer(b"".join(batch.column(3).to_pylist()), ">u4").reshape(-1, VALUES)
            bits = (mix(values.astype(np.uint64)) & np.uint64(15)).astype(np.uint8)
            bits = [row.tobytes() for row in bits[:, ::2] << 4 | bits[:, 1::2]]
            for tree in range(trees):
                columns = (tree * VALUES // TREES + np.arange(DEPTH)) % VALUES
                keys = [bytes([tree]) + row.tobytes() for row in values[:, columns]]
                yield {"key": keys, "class": batch.column(0), "root": batch.column(1), "n": batch.column(2), "bits": bits}
    return work


def _neighbours(window: int, threshold: float, whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]:
    """Likely pairs among rows at most ``window`` apart in the sorted order that are not joined yet.

    With ``whole``, a row that has neighbours further away is returned as a pair
    with itself, and pairs of two such rows are left to the exact search.
    """
    differing = np.array([(i > 15) + (i % 16 > 0) for i in range(256)], np.uint8)  # of the two values in a byte
    prefix = 1 + 4 * MIN_DEPTH
    agreement = threshold + (1 - threshold) / 16
    most_different = int(VALUES * (1 - agreement + DEVIATIONS * np.sqrt(agreement * (1 - agreement) / VALUES)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        kept = None  # the last rows before this batch, whose neighbours are still to come
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, 1 + 4 * DEPTH)[:, :prefix]
            bits = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, VALUES // 2)
            rows = [keys, *(batch.column(i).to_numpy() for i in (1, 2, 3)), bits, np.zeros(len(keys), bool)]
            old = 0
            if kept is not None:
                old = len(kept[0])
                rows = [np.concatenate(p) for p in zip(kept, rows, strict=True)]
            keys, classes, roots, sizes, bits, crowded = rows
            runs = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])
            found = []
            if whole:
                far = np.flatnonzero(runs[window + 1:] == runs[:-window - 1])
                known = crowded.copy()
                crowded[far] = crowded[far + window + 1] = True
                found.append(np.tile(np.flatnonzero(crowded & ~known), (2, 1)))
            for step in range(1, min(window, len(runs) - 1) + 1):
                left = np.arange(max(0, old - step), len(runs) - step)
                left = left[(runs[left] == runs[left + step]) & (roots[left] != roots[left + step]) & ~(crowded[left] & crowded[left + step])]
                small, large = np.sort([sizes[left], sizes[left + step]], axis=0)
                different = differing[bits[left] ^ bits[left + step]].sum(axis=1)
                left = left[(different <= most_different) & (small >= threshold * large)]
                found.append(np.stack([left, left + step]))
            if found:
                pairs = np.concatenate(found, axis=1)
                first = classes[pairs[0]] < classes[pairs[1]]
                a, b = np.where(first, pairs, pairs[::-1])
                yield {"a": classes[a], "b": classes[b], "root_a": roots[a], "root_b": roots[b]}
            kept = [r[-window - 1:] for r in rows]
    return work


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i, data in enumerate(batch.column(2)):
            shingles = np.frombuffer(data.as_buffer(), np.int64)
            for start in range(0, len(shingles), 100_000):
                part = shingles[start:start + 100_000]
                yield {"class": np.full(len(part), batch.column(0)[i].as_py()), "root": np.full(len(part), batch.column(1)[i].as_py()),
                       "n": np.full(len(part), len(shingles)), "shingle": part}


def _sharing_rare(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``sets`` (``class``, ``root``, ``shingles``) with different roots that can be alike enough.

    Shingles are ordered from rare to common. From the first one that two sets
    share, both must have as many left as the pair needs in common, so only the
    rarest shingles of a set can be that one.
    """
    rows = stored(map_batches(sets, _single_shingles, "class long, root long, n long, shingle long"), "single-shingles")
    uses = rows.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("uses")).groupBy("shingle").agg(
        F.sum("uses").alias("uses"), F.max(F.struct("uses", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("roots"))
    from_common = Window.partitionBy("class").orderBy(F.desc("uses"), "shingle")
    rows = rows.join(uses.where("uses > 1"), "shingle").withColumn("left", F.row_number().over(from_common))
    rows = stored(rows.where(f"roots > 1 and 100 * left >= {percent} * n").select(
        "shingle", "class", "root", "n", "left", (F.col("root") == F.col("main")).alias("in_main")), "rare-shingles")
    # Rows of the root that most users of a shingle belong to meet only those of other roots.
    smaller = rows.where(f"({100 + percent}) * left >= {2 * percent} * n").select(
        "shingle", F.col("class").alias("a"), F.col("root").alias("root_a"), F.col("n").alias("n_a"), F.col("left").alias("left_a"),
        F.explode(F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("in_main"))
    larger = rows.toDF("shingle", "b", "root_b", "n_b", "left_b", "in_main")
    pairs = spread_join(smaller, larger, ["shingle", "in_main"], "a").where("root_a <> root_b and (n_a < n_b or n_a = n_b and a < b)")
    return pairs.where(f"{100 + percent} * least(left_a, left_b) >= {percent} * (n_a + n_b)").select("a", "b", "root_a", "root_b").distinct()


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            good = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                common = len(np.intersect1d(left, right, assume_unique=True))
                good.append(100 * common >= percent * (len(left) + len(right) - common))
            good = pa.array(good, pa.bool_())
            yield {"a": batch.column(0).filter(good), "b": batch.column(1).filter(good)}
    return work


def _links(texts: DataFrame, classes: DataFrame, trees: int, window: int, percent: int, whole: bool) -> DataFrame:
    """Confirmed links between roots of ``classes`` (``class``, ``root``, ``n``, ``signature``, ``id``); with ``whole``, all there are."""
    rows = map_batches(classes.select("class", "root", "n", "signature"), _tree_rows(trees),
                       "key binary, class long, root long, n long, bits binary")
    ordered = rows.repartitionByRange("key", "class").sortWithinPartitions("key", "class")
    near = map_batches(ordered, _neighbours(window, percent / 100, whole), "a long, b long, root_a long, root_b long")
    pairs = stored(near.distinct(), "pairs")

    asked = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "class", "left_semi")
    asked = small(stored(asked.select("class", "id", "set_a", "set_b"), "asked"), 1_000_000)
    sets = add_text_columns(texts.join(asked, "id"), "text", _sets, "found_a long, found_b long, shingles binary")
    # Where an id comes back with other texts, only the text of this class counts.
    sets = sets.where("found_a = doc.set_a and found_b = doc.set_b")
    sets = stored(sets.groupBy("doc.class").agg(F.first("shingles").alias("shingles")), "shingles")
    if whole:
        crowded = pairs.where("a = b").select(F.col("a").alias("class"), F.col("root_a").alias("root"))
        pairs = stored(pairs.where("a <> b").unionByName(_sharing_rare(crowded.join(sets, "class"), percent)), "pairs")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return stored(map_batches(both.select("root_a", "root_b", "left", "right"), _confirm(percent), "a long, b long"), "confirmed")


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by 100 * intersection >= ``percent`` * union of their shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (the document is that one). Letters A-Z count
    as lower case; a text of fewer than five words is one shingle; null texts
    and texts without words are linked with nothing. Ids are expected to be
    unique: rows that repeat an id with the same text all get the same answer,
    and a row without an id only joins the group of its exact copies.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    signed = add_text_columns(texts, "text", _signatures, "n_shingles long, set_a long, set_b long, signature binary")
    signed = stored(signed.select("doc.id", "n_shingles", "set_a", "set_b", "signature"), "signatures")

    # Documents with equal sets are one class, told by 128 bits of hash over the set.
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"))
    classes = stored(classes.withColumn("class", F.monotonically_increasing_id()).withColumn("root", F.col("class")), "classes")
    searched = classes.where("id is not null")
    for trees, window, whole in ((FIRST_TREES, 1, False), (TREES, 2, False), (TREES, WINDOW, True)):
        joined = components(_links(texts, searched, trees, window, percent, whole)).select(F.col("id").alias("root"), F.col("root").alias("new"))
        searched = stored(searched.join(joined, "root", "left").withColumn("root", F.coalesce("new", "root")).drop("new"), "classes")

    names = searched.groupBy("root").agg(F.min("id").alias("component_id"))
    named = searched.join(names, "root").select("set_a", "set_b", "component_id")
    own = F.coalesce("component_id", "id")
    return signed.join(named, ["set_a", "set_b"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles", own.alias("component_id"), F.coalesce(F.col("id") == own, F.lit(False)).alias("kept"))
