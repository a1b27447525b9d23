"""Hand-made tenants exercising bucket boundaries, NULLs, duplicates, missing tables,
ids shared between tenants and dangling references."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coursegraph.functions.recency import clock_seconds, recency_from_age
from coursegraph.plans import graph as g
from coursegraph.plans import models as m
from coursegraph.sources.tables import TENANTS_SCHEMA, source_schema

CLOCK = "2024-02-01 00:00:00"
CLOCK_S = clock_seconds(CLOCK)
DAY = 86400


def ms(days: float) -> int:
    """Epoch milliseconds ``days`` before the clock."""
    return int((CLOCK_S - days * DAY) * 1000)


def ts(days: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(CLOCK_S - days * DAY, tz=dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize(
    "age,score",
    [(None, 1), (-1, 9), (0, 9), (604799, 9), (604800, 8), (1209600, 8), (1209601, 7), (2419200, 7), (2419201, 6),
     (4838400, 6), (4838401, 5), (9676800, 5), (9676801, 4), (19353600, 4), (19353601, 3), (38707200, 3),
     (38707201, 2), (77414400, 2), (77414401, 1)],
)
def test_recency_boundaries(spark, age, score):
    df = spark.createDataFrame([(age,)], "age long")
    assert df.select(recency_from_age(F.col("age"))).first()[0] == score


@pytest.fixture()
def two_tenants(spark):
    """Two small tenants; c1 has no asset tables and c2 no course ratings."""
    rows = {
        "core_user": [("c1", 1, 1, 1, ts(3)), ("c1", 1, 1, 1, ts(3)), ("c1", 2, 0, 1, ts(20)), ("c1", 3, 0, 0, None),
                      ("c2", 1, 0, 1, ts(100)), ("c2", 2, 0, 1, ts(1000))],
        "core_setting_user": [("c1", 1, "ui.language", "English"), ("c1", 1, "ui.language", "ENGLISH"),
                              ("c1", 1, "ui.theme", "dark"), ("c1", 2, "ui.language", None),
                              ("c2", 1, "ui.language", "Italian")],
        "learning_course": [("c1", 10, "A", 1, "english", "elearning", "easy", 2, ms(5)),
                            ("c1", 10, "A", 1, "english", "webinar", "easy", 2, ms(5)),
                            ("c1", 11, "B", None, "english", "classroom", "medium", 0, ms(50)),
                            ("c2", 10, "C", 2, "italian", "elearning", "easy", 2, ms(5))],
        "learning_courseuser": [("c1", 1, 10, 1, ms(1)), ("c1", 1, 10, 1, ms(1)), ("c1", 1, 11, 2, ms(10)),
                                ("c1", 2, 10, 0, ms(30)), ("c1", 3, 10, 1, ms(1)), ("c1", 3, 11, 1, ms(1)),
                                ("c2", 2, 10, 2, ms(60))],
        "learning_course_rating_vote": [("c1", 1, 10, 5), ("c1", 1, 10, 4), ("c1", 2, 11, None), ("c1", 1, 99, 3)],
        "app7020_content": [("c2", 100, ms(2), 1), ("c2", 101, ms(2), None), ("c2", 102, ms(2), 8)],
        "app7020_content_history": [("c2", 1, 100, ms(1)), ("c2", 1, 100, ms(2)), ("c2", 1, 100, ms(20)),
                                    ("c2", 1, 101, ms(1)), ("c2", 2, 100, ms(1)), ("c2", 2, 100, ms(1)),
                                    ("c2", None, 100, ms(1)), ("c2", None, 100, ms(2))],
        "app7020_content_rating": [("c2", 1, 100, 5), ("c2", 1, 100, 5)],
    }
    frames = {kind: spark.createDataFrame(r, source_schema(kind)) for kind, r in rows.items()}
    tenants = spark.createDataFrame([("c1", "Tenant 1", "north", "mid", "health"),
                                     ("c2", "Tenant 2", "west", "mid", "retail")], TENANTS_SCHEMA)
    return frames, tenants


def _models(frames, id_scope="tenant"):
    return {
        "user_user_details": m.user_user_details(frames["core_user"], CLOCK),
        "user_user_language": m.user_user_language(frames["core_setting_user"]),
        "course_content_details": m.course_content_details(frames["learning_course"], CLOCK),
        "asset_content_details": m.asset_content_details(frames["app7020_content"], CLOCK),
        "course_content_history": m.course_content_history(frames["learning_courseuser"], CLOCK, id_scope),
        "asset_content_history": m.asset_content_history(frames["app7020_content_history"], CLOCK, id_scope),
        "course_rating": m.course_rating(frames["learning_course_rating_vote"]),
        "asset_rating": m.asset_rating(frames["app7020_content_rating"]),
    }


def test_model_rows(two_tenants):
    frames, _ = two_tenants
    built = _models(frames)
    counts = {name: df.count() for name, df in built.items()}
    assert counts == {
        "user_user_details": 4, "user_user_language": 3, "course_content_details": 4, "asset_content_details": 2,
        "course_content_history": 4, "asset_content_history": 4, "course_rating": 4, "asset_rating": 1,
    }
    scores = sorted(r.recency for r in built["user_user_details"].collect())
    assert scores == [1, 5, 7, 9]
    assert _models(frames, "global")["course_content_history"].count() == 6


def test_legacy_scale_scores_everyone_one(two_tenants):
    frames, _ = two_tenants
    legacy = m.user_user_details(frames["core_user"], CLOCK, legacy_scale=True)
    assert {r.recency for r in legacy.collect()} == {1}


def test_graph_rows(two_tenants):
    frames, tenants = two_tenants
    graph = g.build_graph(_models(frames), tenants)
    nodes = {label: df.count() for label, df in graph.nodes.items()}
    assert nodes == {"Customer": 2, "User": 4, "UserLanguage": 2, "Course": 3, "Asset": 2}
    edges = {target: df.count() for target, df in graph.edges.items()}
    assert edges == {"WORKS_AT": 4, "SPEAKS": 2, "IS_ENROLLED": 2, "HAS_WATCHED": 2, "HAS_RATED_COURSE": 2,
                     "HAS_RATED_ASSET": 1}
    assert sorted(r.recency for r in graph.edges["HAS_WATCHED"].collect()) == [7, 9]
    reasons = {(r.target, r.src_key, r.dst_key, r.reason) for r in graph.rejects.collect()}
    assert ("HAS_RATED", 2, "11", "null_property") in reasons
    assert ("HAS_RATED", 1, "99", "missing_dst") in reasons
    assert ("SPEAKS", 2, None, "null_key") in reasons
    assert ("IS_ENROLLED", 3, "10", "missing_src") in reasons
    assert ("HAS_WATCHED", 1, "101", "missing_dst") in reasons


def test_every_edge_has_both_endpoints(two_tenants):
    frames, tenants = two_tenants
    graph = g.build_graph(_models(frames), tenants)
    ids = {r.id for r in g.vertices(graph.nodes).collect()}
    for e in g.all_edges(graph.edges).collect():
        assert e.src in ids and e.dst in ids


def test_global_matching(two_tenants):
    frames, tenants = two_tenants
    built = _models(frames)
    users = g.nodes_user(built["user_user_details"])
    assert g.edges_works_at_global(built["user_user_details"], users, g.nodes_customer(tenants)).count() == 8
    courses = g.nodes_course(built["course_content_details"])
    assert g.edges_rated_course_global(built["course_rating"], users, courses).count() == 8


def test_missing_kind_gives_empty_model(spark):
    empty = m.asset_rating(None)
    assert empty.count() == 0
    assert empty.columns == ["user_id", "item_id", "rating", "customer_name"]


def test_adding_a_tenant_changes_no_other_tenant(spark, two_tenants):
    frames, _ = two_tenants
    before = {tuple(r) for r in m.course_content_history(frames["learning_courseuser"], CLOCK).collect()}
    extra = spark.createDataFrame([("c3", 1, 10, 1, ms(1)), ("c3", 2, 10, 1, ms(2))], source_schema("learning_courseuser"))
    after = m.course_content_history(frames["learning_courseuser"].unionByName(extra), CLOCK)
    assert {tuple(r) for r in after.where(F.col("customer_name") != "c3").collect()} == before


def test_recency_never_rises_with_age(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.integers(min_value=-10**9, max_value=10**10), min_size=1, max_size=200))
    def check(ages):
        df = spark.createDataFrame([(a,) for a in sorted(ages)], "age long")
        scores = [r[0] for r in df.select(recency_from_age(F.col("age"))).collect()]
        assert all(1 <= s <= 9 for s in scores)
        assert all(a >= b for a, b in zip(scores, scores[1:]))

    check()
