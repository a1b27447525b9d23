"""Chained path patterns against listing every choice of edges in plain Python."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

from pyspark.sql import functions as F

from coursegraph.plans.analytics import Step, match_path, peer_helpers
from tests.helpers import rows_of


def test_chained_hops_and_grouped_counts_match_listing_all_paths(spark):
    rng = random.Random(6)
    # Made-up edges: parallel ones differ in recency only, and some learners both suspended and completed a course.
    enrolled = sorted({(rng.randrange(14), rng.randrange(4), rng.choice([1, 2, 2, 3, 3]), rng.randrange(7, 10)) for _ in range(120)})
    speaks = sorted({(rng.randrange(14), rng.choice("xyz")) for _ in range(26)})
    paths = [(a[0], a[1], b[0]) for a, b, s, t in itertools.product(enrolled, enrolled, speaks, speaks)
             if a[2] == 3 and b[2] == 2 and a[1] == b[1] and s[0] == b[0] and t[0] == a[0] and s[1] == t[1] and s != t]
    found = defaultdict(list)
    for u, c, v in paths:
        found[u, c].append(v)
    want = rows_of((f"User:t:{u}", f"Course:t:{c}", len(set(v)), len(v)) for (u, c), v in found.items())

    edges = spark.createDataFrame(enrolled, "user_id long, item_id long, status int, recency int").withColumn("customer_name", F.lit("t"))
    langs = spark.createDataFrame(speaks, "user_id long, user_language string").withColumn("customer_name", F.lit("t"))
    repeated = edges.unionByName(edges.limit(20))
    assert rows_of(peer_helpers(repeated, langs).collect()) == want

    ends = lambda df, far: df.select(F.concat(F.lit("User:t:"), "user_id").alias("near"), far.alias("far"), *[c for c in ("status", "recency") if c in df.columns])
    taken, spoken = ends(edges, F.concat(F.lit("Course:t:"), "item_id")), ends(langs, F.col("user_language"))
    users = spark.range(14).select(F.concat(F.lit("User:t:"), "id").alias("id"))
    listed = match_path(users, "u", [
        Step("a", taken, "c", edge_filter=F.col("status") == 3, kind="enrolled"),
        Step("b", taken, "v", edge_filter=F.col("status") == 2, start="c", reverse=True, kind="enrolled"),
        Step("s", spoken, "l", start="v", kind="speaks"),
        Step("t", spoken, "l", kind="speaks"),
    ])
    counted = listed.groupBy("u__id", "a__far").agg(F.count_distinct("b__near"), F.count(F.lit(1)))
    assert rows_of(counted.collect()) == want
