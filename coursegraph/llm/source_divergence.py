"""How the sources of each language differ in their words, and the terms that set a source apart.

Within a language, a source gives every term a share p, and a comparison gives
it a share q; their divergence is the sum of (p - q)^2 / q over all terms. It
depends on two counts only, so terms with the same counts form one cell, and
each cell is judged once. Cells hold few terms at the top of a ranking and
very many at its end, where most terms are rare: cells are ranked by adding up
their sizes, and only those that reach the wanted ranks are turned into terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursegraph.llm.tables import map_batches, stored
from coursegraph.llm.text_arrays import mix, slices, text_groups

# A term is a run of ASCII letters and characters beyond ASCII, whose bytes in UTF-8 are all 128 or more.
TERM_BYTES = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
TEXT_BYTES = 4_000_000  # a task counts terms over about this much text before they are shuffled
SCALE = 1_000_000_000  # shares are whole numbers of this fraction


def share(count: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exact for counts of any size."""
    exact = f"(cast({count} + 1 as decimal(19, 0)) * {SCALE}) div cast({total} + {terms} as decimal(19, 0))"
    # Up to 9 billion occurrences the product fits a long, which is much faster.
    return F.expr(f"1 + if({count} < 9000000000, (cast({count} as long) + 1) * {SCALE} div ({total} + {terms}), {exact})")


def divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Occurrences of every term in the texts of each source, and the texts that hold it, for some texts at a time."""
    for batch in batches:
        names = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"]).to_pylist()
        known = {}
        group = np.array([known.setdefault((n["lang"], n["source"]), len(known)) for n in names], np.uint64)
        for row, texts in text_groups(batch.column(2), TEXT_BYTES):
            starts, ends, owner = texts.words(TERM_BYTES)
            if not len(starts):
                continue
            key = mix(texts.hashes(starts, ends, lower=True) + group[row + owner] * np.uint64(2**32 + 1))
            order = np.argsort(key, kind="stable")  # texts stay in order within a key
            key, owner = key[order], owner[order]
            new = np.concatenate([[True], key[1:] != key[:-1]])
            first = np.flatnonzero(new)
            in_text = np.add.reduceat(new | np.concatenate([[True], owner[1:] != owner[:-1]]), first, dtype=np.int64)
            at, row_of = order[first], row + owner[first]
            yield {"lang": batch.column(0).take(pa.array(row_of)), "source": batch.column(1).take(pa.array(row_of)),
                   "term": slices(LOWER[texts.data], starts[at], ends[at]), "n": np.diff(np.append(first, len(key))), "docs": in_text}


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Terms of each ``lang`` in at least ``min_docs`` rows: ``lang_count``, and ``counts`` with their ``source`` and ``n``."""
    rows = map_batches(docs.select("lang", "source", "text"), _count, "lang string, source string, term string, n long, docs long")
    # Dealt by language and term, both aggregations find their rows in place.
    by_source = rows.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_lang = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_count"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
    return by_lang.where(F.col("docs") >= min_docs).select("lang", "term", "lang_count", "counts")


def _ranked_terms(terms: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    """The terms that each source uses more than its language does, up to ``ranks``."""
    used = terms.select("lang", "term", "lang_count", F.inline("counts"))
    cells = used.groupBy("lang", "source", "n", "lang_count").agg(F.count(F.lit(1)).alias("size")).join(groups, ["lang", "source"])
    cells = cells.withColumn("p", share("n", "total", "terms")).withColumn("q", share("lang_count", "lang_total", "terms"))
    cells = stored(cells.where("p > q").select("lang", "source", "n", "lang_count", "size", divergence("p", "q").alias("value")), "cells")
    # Every value stands for one term at least, so no more values than ranks are needed.
    group = Window.partitionBy("lang", "source")
    falling = group.orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size"))
    values = values.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= ranks)
    before = F.sum("size").over(falling) - F.col("size")
    reached = values.withColumn("before", before).where(F.col("before") < ranks).select("lang", "source", "value")
    top = cells.join(reached, ["lang", "source", "value"]).select("lang", "source", "n", "lang_count", "value")
    rank = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    items = used.join(top, ["lang", "source", "n", "lang_count"]).select("lang", "source", F.col("term").alias("item"), "value")
    return items.withColumn("rank", rank).where(F.col("rank") <= ranks)


def _ranked_sources(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every source of a language from each other one.

    Were no term used by both, each source's own terms and all others could be
    added up apart. Cells of terms used by both then correct that sum.
    """
    counts = terms.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("size"))
    one = groups.select("lang", F.col("source").alias("a"), F.col("total").alias("total_a"), F.col("used").alias("used_a"), "terms")
    other = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"), F.col("used").alias("used_b"))
    pairs = one.join(other, "lang").where("a <> b")

    both = counts.select("lang", "size", "counts", F.explode("counts").alias("one")).select(
        "lang", "size", "one", F.explode("counts").alias("other")).where("one.source < other.source")
    both = both.groupBy("lang", F.col("one.source").alias("a"), F.col("other.source").alias("b"),
                        F.col("one.n").alias("n_a"), F.col("other.n").alias("n_b")).agg(F.sum("size").alias("size"))
    both = stored(both, "shared-terms")
    both = both.unionByName(both.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b"), "size"))
    own = counts.select("lang", "size", F.inline("counts")).groupBy("lang", "source", "n").agg(F.sum("size").alias("size"))
    cells = reduce(DataFrame.unionByName, [
        both.withColumn("kind", F.lit("both")).join(pairs, ["lang", "a", "b"]),
        own.select("lang", F.col("source").alias("a"), F.col("n").alias("n_a"), F.lit(0).alias("n_b"), "size", F.lit("one").alias("kind"))
           .join(pairs, ["lang", "a"]),
        own.select("lang", F.col("source").alias("b"), F.lit(0).alias("n_a"), F.col("n").alias("n_b"), "size", F.lit("one").alias("kind"))
           .join(pairs, ["lang", "b"]),
        pairs.select("*", F.lit(0).alias("n_a"), F.lit(0).alias("n_b"), (F.col("terms") - F.col("used_a") - F.col("used_b")).alias("size"),
                     F.lit("one").alias("kind")),
    ])
    for name, count, total in (("p", "n_a", "total_a"), ("q", "n_b", "total_b"), ("p0", "0", "total_a"), ("q0", "0", "total_b")):
        cells = cells.withColumn(name, F.when(F.col("terms") > 0, share(count, total, "terms")))
    # A term used by both was counted once with each source and taken from the unused ones twice.
    value = F.when(F.col("kind") == "one", divergence("p", "q")).otherwise(
        divergence("p", "q") - divergence("p", "q0") - divergence("p0", "q") + divergence("p0", "q0"))
    sums = cells.groupBy("lang", F.col("a").alias("source"), F.col("b").alias("item")).agg(
        F.coalesce(F.sum(value * F.col("size").cast("decimal(19, 0)")), F.lit(0)).cast("long").alias("value"))
    return sums.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def source_divergence(docs: DataFrame, min_docs: int = 3, ranks: int = 200, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source") -> DataFrame:
    """For each language and source: how far every other source is from it, and its ``ranks`` most typical terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    part ``pair`` the item is another source of the language, in part ``term`` a
    term that the source uses more than the language as a whole; ties go by the
    item's UTF-8 bytes. Terms in fewer than ``min_docs`` rows of a language are
    left out. Null texts, languages and sources count as empty ones, and a
    source without terms still takes part. A repeated row counts each time.
    """
    docs = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name)
                         for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    terms = stored(term_counts(docs, min_docs), "terms")
    langs = terms.groupBy("lang").agg(F.sum("lang_count").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    totals = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("used"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = stored(groups.na.fill(0), "groups")
    parts = {"pair": _ranked_sources(terms, groups), "term": _ranked_terms(terms, groups, ranks)}
    return reduce(DataFrame.unionByName, [
        df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.col("rank").cast("int").alias("rank"))
        for part, df in parts.items()])
