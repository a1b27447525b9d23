"""Merge laws: idempotent, nothing deleted, incoming wins by key; match-all keeps versions."""

from __future__ import annotations

from coursegraph.operators.graph_merge import merge_edges, merge_nodes
from tests.helpers import rows_of

SCHEMA = "id string, user_id long, valid int, recency int, customer_name string"


def test_merge_by_key(spark):
    existing = spark.createDataFrame([("User:c1:1", 1, 1, 5, "c1"), ("User:c1:2", 2, 0, 3, "c1")], SCHEMA)
    incoming = spark.createDataFrame([("User:c1:2", 2, 1, 9, "c1"), ("User:c1:2", 2, 0, 9, "c1"),
                                      ("User:c1:3", 3, None, 9, "c1")], SCHEMA)
    once = merge_nodes(existing, incoming)
    assert rows_of(once.collect()) == rows_of([("User:c1:1", 1, 1, 5, "c1"), ("User:c1:2", 2, 1, 9, "c1"),
                                              ("User:c1:3", 3, None, 9, "c1")])
    assert rows_of(merge_nodes(once, incoming).collect()) == rows_of(once.collect())


def test_merge_match_all_keeps_changed_versions(spark):
    existing = spark.createDataFrame([("User:c1:1", 1, 1, 5, "c1")], SCHEMA)
    incoming = spark.createDataFrame([("User:c1:1", 1, 1, 9, "c1"), ("User:c1:1", 1, None, 9, "c1")], SCHEMA)
    once = merge_nodes(existing, incoming, match="all")
    rows = once.collect()
    assert len(rows) == 3 and len({r.id for r in rows}) == 3
    assert all(r.id.startswith("User:c1:1") for r in rows)
    assert rows_of(merge_nodes(once, incoming, match="all").collect()) == rows_of(rows)


def test_versions_tell_apart_which_value_is_missing(spark):
    rows = [("User:c#1:1", 1, 1, None, "c#1"), ("User:c#1:1", 1, None, 1, "c#1")]
    merged = merge_nodes(spark.createDataFrame(rows[:1], SCHEMA), spark.createDataFrame(rows[1:], SCHEMA), match="all").collect()
    assert len({r.id for r in merged}) == 2 and all(r.id.startswith("User:c#1:1#") for r in merged)


def test_merge_edges(spark):
    schema = "src string, dst string, rel_type string, recency int"
    existing = spark.createDataFrame([("u", "a", "HAS_WATCHED", 7)], schema)
    incoming = spark.createDataFrame([("u", "a", "HAS_WATCHED", 6), ("u", "a", "HAS_WATCHED", 7)], schema)
    once = merge_edges(existing, incoming)
    assert once.count() == 2
    assert rows_of(merge_edges(once, incoming).collect()) == rows_of(once.collect())
