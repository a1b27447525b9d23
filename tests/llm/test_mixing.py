"""Source mixing: targets, nearness, repeats, odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from coursegraph.llm.mixing import mix_sources, repeat_taken, source_targets


def test_targets_fill_up_and_reshare(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 900), ("c", 1000), (None, 10)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    # a stops at 200 and null at 20; b and c share the remaining 2795 as 2 to 1 until b stops at 1800.
    assert got["a"] == 200 and got[None] == 20 and got["b"] == 1800
    assert abs(got["c"] - 995) < 1e-6


def test_mix_comes_near_targets_and_reruns_agree(documents):
    docs = documents([(i, "w " * (1 + i % 7), "hot" if i % 3 else f"s{i % 4}") for i in range(3000)])
    mixed = mix_sources(docs).select("doc.doc_id", "doc.source", "size", "target", "copies").collect()
    again = mix_sources(docs.repartition(5)).select("doc.doc_id", "doc.source", "size", "target", "copies").collect()
    assert sorted(mixed) == sorted(again)
    taken = {}
    for r in mixed:
        taken.setdefault(r.source, [r.target, 0])[1] += r["size"] * r.copies
    assert all(abs(target - words) <= 14 for target, words in taken.values())
    assert {r.copies for r in mixed} <= {0, 1, 2}


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, None), (2, "", "a"), (3, "x y z", "a"), (3, "x y z", "a"), (None, "lost id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("own")).withColumn(
        "target", F.lit(1)).withColumn("lane", F.lit(2)).withColumn("odd.name", F.lit(3))
    mixed = mix_sources(docs)
    assert sorted(r["size"] for r in mixed.collect()) == [0, 0, 2, 2, 2]
    assert repeat_taken(mixed).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0
