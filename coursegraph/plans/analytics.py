"""Queries over the knowledge graph: degrees, tenant comparison, path patterns,
co-enrolment, similarity and recommendations.

They work on keyed edge rows (tenant, user id, item id) rather than on parsed
node ids, and reduce edges to distinct pairs before any self-join. The
co-occurrence self-joins are keyed by (tenant, user), so their cost is the sum
over users of (items per user)^2; a user with very many items is split across
tasks by adaptive skew-join handling, and every aggregation after the join is
partial, so a hub item (a mandatory course) is pre-aggregated on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursegraph.functions.recency import EXPORT_CLOCK, recency_from_millis
from coursegraph.operators.item_scores import likeliest_new_items
from coursegraph.operators.relational import spread_join
from coursegraph.plans import graph
from coursegraph.session import fresh_dir
from coursegraph.sources.sinks import write_table
from coursegraph.sources.tables import TENANT


def _pairs(keyed: DataFrame, item_col: str = "item_id") -> DataFrame:
    """Distinct (tenant, user, item) pairs of keyed edge rows."""
    return keyed.select(TENANT, "user_id", F.col(item_col).alias("item_id")).distinct()


def _stored_pairs(keyed: DataFrame) -> DataFrame:
    """Distinct pairs stored in the shared folder.

    Co-occurrence queries read the pairs several times (both sides of the
    self-join, the key counts that decide splitting, the held items); storing
    them once keeps the models and endpoint checks behind them from being
    recomputed for every read.
    """
    return write_table(_pairs(keyed), fresh_dir(keyed.sparkSession, "pairs"), partition_by=None)


# --- degrees ----------------------------------------------------------------------------------


def out_degrees(nodes: DataFrame, key: str, keyed_edges: DataFrame, edge_key: str, other_key: str, props: Sequence[str]) -> DataFrame:
    """Edges and distinct neighbours per node, 0 for nodes without edges.

    ``keyed_edges`` holds one row per edge row; edges are distinct over
    (tenant, ``edge_key``, ``other_key``, props), and neighbours count distinct
    ``other_key`` values.
    """
    distinct_edges = keyed_edges.select(TENANT, edge_key, other_key, *props).distinct()
    per_node = distinct_edges.groupBy(TENANT, F.col(edge_key).alias(key)).agg(
        F.count(F.lit(1)).alias("edges"), F.count_distinct(other_key).alias("neighbours")
    )
    return nodes.select("id", TENANT, key).join(per_node, [TENANT, key], "left").select(
        "id",
        F.coalesce(F.col("edges"), F.lit(0)).cast("long").alias("edges"),
        F.coalesce(F.col("neighbours"), F.lit(0)).cast("long").alias("neighbours"),
    )


def user_activity_degrees(user_nodes: DataFrame, watched: DataFrame) -> DataFrame:
    """HAS_WATCHED edges out of every User node and the distinct assets they reach."""
    return out_degrees(user_nodes, "user_id", watched, "user_id", "item_id", ["recency"])


def item_popularity_degrees(course_nodes: DataFrame, enrolled: DataFrame) -> DataFrame:
    """IS_ENROLLED edges into every Course node and the distinct learners they come from."""
    return out_degrees(course_nodes, "course_id", enrolled.withColumnRenamed("item_id", "course_id"), "course_id", "user_id",
                       ["status", "recency"])


# --- tenant comparison --------------------------------------------------------------------------


def tenant_behaviour(user_nodes: DataFrame, enrolled: DataFrame, watched: DataFrame, rated: Sequence[DataFrame],
                     completed_status: int = 2) -> DataFrame:
    """Users, enrolled and completed pairs, watched pairs and mean rating, per tenant and overall.

    Each measure is reduced to additive per-tenant parts, stacked, and summed
    with ``rollup``, which adds the overall row (tenant NULL) in the same pass.
    """
    zero = F.lit(0).cast("long")
    users = user_nodes.groupBy(TENANT).agg(F.count(F.lit(1)).alias("users"))
    pairs = (
        enrolled.groupBy(TENANT, "user_id", "item_id")
        .agg(F.max((F.col("status") == completed_status).cast("int")).alias("done"))
        .groupBy(TENANT)
        .agg(F.count(F.lit(1)).alias("enrolled_pairs"), F.sum("done").cast("long").alias("completed_pairs"))
    )
    watched_pairs = _pairs(watched).groupBy(TENANT).agg(F.count(F.lit(1)).alias("watched_pairs"))
    ratings = reduce(
        lambda a, b: a.unionByName(b),
        [r.select(TENANT, "user_id", "item_id", "rating").distinct() for r in rated],
    ).groupBy(TENANT).agg(F.sum("rating").cast("long").alias("rating_sum"), F.count(F.lit(1)).alias("rating_n"))
    cols = ["users", "enrolled_pairs", "completed_pairs", "watched_pairs", "rating_sum", "rating_n"]

    def padded(df: DataFrame) -> DataFrame:
        return df.select(TENANT, *[F.col(c).cast("long").alias(c) if c in df.columns else zero.alias(c) for c in cols])

    stacked = reduce(lambda a, b: a.unionByName(b), [padded(d) for d in (users, pairs, watched_pairs, ratings)])
    totals = stacked.rollup(TENANT).agg(*[F.sum(c).alias(c) for c in cols])
    return totals.select(
        TENANT,
        F.col("users").cast("long").alias("users"),
        F.col("enrolled_pairs").cast("long").alias("enrolled_pairs"),
        F.when(F.col("enrolled_pairs") > 0, F.col("completed_pairs") / F.col("enrolled_pairs")).alias("completed_share"),
        F.col("watched_pairs").cast("long").alias("watched_pairs"),
        F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n")).alias("mean_rating"),
    )


# --- path patterns ------------------------------------------------------------------------------


@dataclass(frozen=True)
class Step:
    """One hop of a path pattern: an edge set and the node table at its far end.

    ``edges`` has columns ``near``, ``far`` and edge properties; ``nodes`` has
    ``id`` and node properties. ``edge_filter`` and ``node_filter`` are applied
    before the join, so hubs are crossed only by matching edges.

    A hop leaves the node variable ``start`` (the pattern's first, by default),
    against the edges' direction with ``reverse``. If ``node_name`` is already
    part of the pattern, the hop must end at that same node. Two hops of the
    same ``kind`` never use the same edge.
    """

    name: str
    edges: DataFrame
    node_name: str
    nodes: DataFrame | None = None
    edge_filter: Column | None = None
    node_filter: Column | None = None
    start: str | None = None
    reverse: bool = False
    kind: str | None = None


def match_path(start: DataFrame, start_name: str, steps: Sequence[Step], where: Column | None = None) -> DataFrame:
    """Fixed-length path pattern as one equi-join per hop.

    Every column is prefixed with its variable name (``u__id``, ``e__status``).
    ``where`` relates variables, for example a node property to another
    node's property; Catalyst turns such equalities into join keys.
    """

    def prefixed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(f"`{c}`").alias(f"{name}__{c}") for c in df.columns])

    out = prefixed(start, start_name)
    ids = {start_name: f"{start_name}__id"}  # the column that holds each node variable's id
    for i, step in enumerate(steps):
        edges = step.edges if step.edge_filter is None else step.edges.where(step.edge_filter)
        e = prefixed(edges, step.name)
        near, far = ("far", "near") if step.reverse else ("near", "far")
        on = out[ids[step.start or start_name]] == e[f"{step.name}__{near}"]
        if step.node_name in ids:
            on = on & (out[ids[step.node_name]] == e[f"{step.name}__{far}"])
        out = out.join(e, on)
        for other in steps[:i]:
            if step.kind is not None and other.kind == step.kind:
                same = [F.col(f"{other.name}__{c}").eqNullSafe(F.col(f"{step.name}__{c}")) for c in step.edges.columns]
                out = out.where(~reduce(lambda a, b: a & b, same))
        if step.node_name in ids:
            continue
        ids[step.node_name] = f"{step.name}__{far}"
        if step.nodes is not None:
            nodes = step.nodes if step.node_filter is None else step.nodes.where(step.node_filter)
            n = prefixed(nodes, step.node_name)
            out = out.join(n, out[f"{step.name}__{far}"] == n[f"{step.node_name}__id"])
    return out if where is None else out.where(where)


def language_completions(user_nodes: DataFrame, speaks: DataFrame, enrolled: DataFrame, courses: DataFrame,
                         completed_status: int = 2) -> DataFrame:
    """(l:UserLanguage)<-[:SPEAKS]-(u:User)-[e:IS_ENROLLED]->(c:Course), e completed, c.lang_code = l.lang_code.

    Language is matched exactly. The SPEAKS hop ends at a language node whose
    ``lang_code`` is the id's suffix, so it needs no node lookup.
    """
    speaks_e = speaks.select(F.col("src").alias("near"), F.col("dst").alias("far"),
                             F.substr(F.col("dst"), F.lit(len("UserLanguage:") + 1)).alias("lang_code"))
    enrolled_e = enrolled.select(F.col("src").alias("near"), F.col("dst").alias("far"), "status", "recency")
    # The filtered enrolment hop comes first, so the language hop joins on (user, language).
    steps = [
        Step("e", enrolled_e, "c", courses.select("id", "lang_code"), edge_filter=F.col("status") == completed_status),
        Step("s", speaks_e, "l"),
    ]
    matched = match_path(user_nodes.select("id"), "u", steps, where=F.col("c__lang_code") == F.col("s__lang_code"))
    return matched.select(
        F.col("u__id").alias("user_node"),
        F.col("s__lang_code").alias("language"),
        F.col("e__far").alias("course_node"),
        F.col("e__recency").alias("recency"),
    )


def peer_helpers(enrolled: DataFrame, speaks: DataFrame, asking_status: int = 3, helping_status: int = 2) -> DataFrame:
    """(u)-[a:IS_ENROLLED]->(c)<-[b:IS_ENROLLED]-(v)-[s:SPEAKS]->(l)<-[t:SPEAKS]-(u): per u and c, the distinct v and all paths.

    ``a`` has ``asking_status``, ``b`` ``helping_status``, and no edge is used twice,
    so v is never u. ``enrolled`` and ``speaks`` are keyed edge rows. Paths are counted, not listed: the
    helpers of a course are grouped by the set of languages they speak, which
    takes few groups however many helpers there are; what a learner would add
    as their own helper is taken off again.
    """
    languages = speaks.groupBy(TENANT, "user_id").agg(F.sort_array(F.collect_set("user_language")).alias("languages"))
    edges = enrolled.select(TENANT, "user_id", "item_id", "status", "recency").distinct().groupBy(TENANT, "user_id", "item_id").agg(
        F.count_if(F.col("status") == asking_status).alias("asking"), F.count_if(F.col("status") == helping_status).alias("helping"))
    edges = edges.where("asking > 0 or helping > 0").join(languages, [TENANT, "user_id"])
    helpers = edges.where("helping > 0").groupBy(TENANT, "item_id", F.col("languages").alias("spoken")).agg(
        F.count(F.lit(1)).alias("helpers"), F.sum("helping").alias("helping"))
    asked = edges.where("asking > 0").select(TENANT, "item_id", "languages").distinct().join(helpers, [TENANT, "item_id"])
    shared = F.size(F.array_intersect("languages", "spoken"))
    totals = asked.where(shared > 0).groupBy(TENANT, "item_id", "languages").agg(
        F.sum("helpers").alias("all_helpers"), F.sum(F.col("helping") * shared).alias("all_paths"))
    found = edges.where("asking > 0").join(totals, [TENANT, "item_id", "languages"]).select(
        graph.keyed_id("User", F.col(TENANT), F.col("user_id")).alias("user_node"),
        graph.keyed_id("Course", F.col(TENANT), F.col("item_id")).alias("course_node"),
        (F.col("all_helpers") - (F.col("helping") > 0).cast("long")).alias("helpers"),
        (F.col("asking") * (F.col("all_paths") - F.col("helping") * F.size("languages"))).alias("paths"))
    return found.where("helpers > 0")


# --- co-occurrence ------------------------------------------------------------------------------


def co_occurrence(pairs: DataFrame, ordered: bool = False) -> DataFrame:
    """Items of one tenant held by the same users, with the number of such users.

    ``pairs`` are distinct (tenant, user_id, item_id). With ``ordered`` every
    pair appears in both directions (``item_a``, ``item_b``); otherwise once
    with ``item_a < item_b``.
    """
    a = pairs.select(TENANT, "user_id", F.col("item_id").alias("item_a"))
    b = pairs.select(TENANT, "user_id", F.col("item_id").alias("item_b"))
    counted = spread_join(a, b, [TENANT, "user_id"], split_by="item_a").where("item_a < item_b").groupBy(
        TENANT, "item_a", "item_b"
    ).agg(F.count(F.lit(1)).alias("shared_users"))
    return both_ways(counted) if ordered else counted


def both_ways(counted: DataFrame) -> DataFrame:
    """Counted pairs of items in both directions; each is counted once and turned round afterwards."""
    turned = F.array(F.struct("item_a", "item_b"), F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b")))
    return counted.select(TENANT, "shared_users", F.inline(turned)).select(TENANT, "item_a", "item_b", "shared_users")


def course_co_enrolment(enrolled: DataFrame) -> DataFrame:
    """Unordered pairs of courses of one tenant with the number of learners enrolled in both."""
    return co_occurrence(_stored_pairs(enrolled)).select(
        TENANT, F.col("item_a").alias("course_a"), F.col("item_b").alias("course_b"), "shared_users"
    )


def top_k_per(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows per key in ``order``, with ``rank`` 1..k.

    ``row_number`` with a rank filter lets Spark keep only ``k`` rows per key
    on each map task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def jaccard_similarity(pairs: DataFrame, k: int = 10) -> DataFrame:
    """For every item, the ``k`` items of its tenant whose holder sets overlap most (Jaccard).

    Ties go to the smaller item id. Only items sharing at least one holder are scored.
    """
    sizes = pairs.groupBy(TENANT, "item_id").agg(F.count(F.lit(1)).alias("n"))
    co = co_occurrence(pairs, ordered=True)
    sa = sizes.select(TENANT, F.col("item_id").alias("item_a"), F.col("n").alias("n_a"))
    sb = sizes.select(TENANT, F.col("item_id").alias("item_b"), F.col("n").alias("n_b"))
    scored = co.join(sa, [TENANT, "item_a"]).join(sb, [TENANT, "item_b"]).select(
        TENANT, "item_a", "item_b",
        (F.col("shared_users") / (F.col("n_a") + F.col("n_b") - F.col("shared_users"))).alias("similarity"),
    )
    return top_k_per(scored, [TENANT, "item_a"], [F.col("similarity").desc(), F.col("item_b").asc()], k)


def item_similarity_jaccard(enrolled: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` most similar courses of the same tenant for every course, by shared learners."""
    return jaccard_similarity(_stored_pairs(enrolled), k).select(
        TENANT, F.col("item_a").alias("course_id"), F.col("item_b").alias("similar_course_id"), "similarity", "rank"
    )


def recommend(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` items each user lacks, scored by summed co-occurrence with the user's own items.

    score(u, j) = sum over i in I(u) of c(i, j), for j not in I(u); ties go to
    the smaller item id; no cap on items per user.
    """
    counts = write_table(co_occurrence(pairs), fresh_dir(pairs.sparkSession, "shared-users"), partition_by=None)
    found = likeliest_new_items(pairs, both_ways(counts), k)
    return top_k_per(found, [TENANT, "user_id"], [F.col("score").desc(), F.col("item_id").asc()], k)


def recommend_courses(enrolled: DataFrame, k: int = 10) -> DataFrame:
    """Courses to recommend to each learner from co-enrolment within the tenant."""
    return recommend(_stored_pairs(enrolled), k).select(TENANT, "user_id", F.col("item_id").alias("course_id"), "score", "rank")


def recommend_assets(watched: DataFrame, k: int = 10) -> DataFrame:
    """Assets to recommend to each viewer from co-viewing within the tenant."""
    return recommend(_stored_pairs(watched), k).select(TENANT, "user_id", F.col("item_id").alias("asset_id"), "score", "rank")


# --- activity per user node -----------------------------------------------------------------------


def isolated_users(user_nodes: DataFrame, activity: Sequence[DataFrame]) -> DataFrame:
    """User nodes with no enrolment, view or rating edge."""
    active = reduce(lambda a, b: a.unionByName(b), [e.select(TENANT, "user_id") for e in activity])
    return user_nodes.join(active, [TENANT, "user_id"], "left_anti").select("id", TENANT, "user_id")


def user_last_activity(user_nodes: DataFrame, enrolments: DataFrame, views: DataFrame, as_of=EXPORT_CLOCK) -> DataFrame:
    """Distinct enrolment and view rows per User node, the latest of their times, and its recency."""
    e = enrolments.select(TENANT, F.col("idUser").alias("user_id"), "idCourse", "status", "last_update").distinct().select(
        TENANT, "user_id", F.col("last_update").alias("t")
    )
    v = views.select(TENANT, F.col("idUser").alias("user_id"), "idContent", "viewed").distinct().select(
        TENANT, "user_id", F.col("viewed").alias("t")
    )
    per_user = e.unionByName(v).where(F.col("user_id").isNotNull()).groupBy(TENANT, "user_id").agg(
        F.count(F.lit(1)).alias("activity_rows"), F.max("t").alias("last_activity")
    )
    return user_nodes.select("id", TENANT, "user_id").join(per_user, [TENANT, "user_id"], "left").select(
        "id",
        F.coalesce(F.col("activity_rows"), F.lit(0)).cast("long").alias("activity_rows"),
        "last_activity",
        recency_from_millis(F.col("last_activity"), as_of).alias("recency"),
    )


# --- SQL statements of the same queries at the export clock, for cross-checks in other engines.


def _sql():
    from coursegraph.functions.recency import recency_sql
    from coursegraph.plans.graph import GRAPH_CTES_SQL as G

    enrolled_pairs = ("SELECT DISTINCT h.customer_name, h.user_id, h.item_id FROM course_content_history h "
                      "JOIN user_nodes u ON u.customer_name = h.customer_name AND u.user_id = h.user_id "
                      "JOIN course_nodes c ON c.customer_name = h.customer_name AND c.course_id = h.item_id "
                      "WHERE h.status IS NOT NULL")
    watched_pairs = ("SELECT DISTINCT h.customer_name, h.user_id, h.item_id FROM asset_content_history h "
                     "JOIN user_nodes u ON u.customer_name = h.customer_name AND u.user_id = h.user_id "
                     "JOIN asset_nodes a ON a.customer_name = h.customer_name AND a.asset_id = h.item_id")
    co = """co AS (SELECT a.customer_name, a.item_id AS item_a, b.item_id AS item_b, count(*) AS shared
      FROM p a JOIN p b ON a.customer_name = b.customer_name AND a.user_id = b.user_id AND a.item_id <> b.item_id
      GROUP BY 1, 2, 3)"""

    def recommend_sql(pairs: str, item: str) -> str:
        return f"""{G}, p AS ({pairs}), {co},
s AS (SELECT h.customer_name, h.user_id, co.item_b AS item_id, sum(co.shared) AS score
      FROM p h JOIN co ON co.customer_name = h.customer_name AND co.item_a = h.item_id GROUP BY 1, 2, 3),
f AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.customer_name = s.customer_name
      AND p.user_id = s.user_id AND p.item_id = s.item_id))
SELECT customer_name, user_id, item_id AS {item}, CAST(score AS BIGINT) AS score, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_name, user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank
  FROM f) WHERE rank <= 10"""

    last = recency_sql("1706745600 - CAST(floor(last_activity / 1000.0) AS BIGINT)")
    return {
        "USER_ACTIVITY_DEGREES_SQL": f"""{G}
SELECT u.id, coalesce(d.edges, 0) AS edges, coalesce(d.neighbours, 0) AS neighbours FROM user_nodes u LEFT JOIN (
  SELECT src, count(*) AS edges, count(DISTINCT dst) AS neighbours FROM e_watched GROUP BY src) d ON d.src = u.id""",
        "ITEM_POPULARITY_DEGREES_SQL": f"""{G}
SELECT c.id, coalesce(d.edges, 0) AS edges, coalesce(d.neighbours, 0) AS neighbours FROM course_nodes c LEFT JOIN (
  SELECT dst, count(*) AS edges, count(DISTINCT src) AS neighbours FROM e_enrolled GROUP BY dst) d ON d.dst = c.id""",
        "TENANT_BEHAVIOUR_SQL": f"""{G},
ep AS (SELECT u.customer_name, e.src, e.dst, max(CASE WHEN e.status = 2 THEN 1 ELSE 0 END) AS done
       FROM e_enrolled e JOIN user_nodes u ON u.id = e.src GROUP BY 1, 2, 3),
wp AS (SELECT DISTINCT u.customer_name, e.src, e.dst FROM e_watched e JOIN user_nodes u ON u.id = e.src),
rt AS (SELECT u.customer_name, e.rating FROM (SELECT * FROM e_rated_course UNION ALL SELECT * FROM e_rated_asset) e
       JOIN user_nodes u ON u.id = e.src),
per AS (
  SELECT customer_name, count(*) AS users, 0 AS ep, 0 AS cp, 0 AS wp, 0 AS rs, 0 AS rn FROM user_nodes GROUP BY 1
  UNION ALL SELECT customer_name, 0, count(*), sum(done), 0, 0, 0 FROM ep GROUP BY 1
  UNION ALL SELECT customer_name, 0, 0, 0, count(*), 0, 0 FROM wp GROUP BY 1
  UNION ALL SELECT customer_name, 0, 0, 0, 0, sum(rating), count(*) FROM rt GROUP BY 1)
SELECT customer_name, CAST(sum(users) AS BIGINT) AS users, CAST(sum(ep) AS BIGINT) AS enrolled_pairs,
       CASE WHEN sum(ep) > 0 THEN sum(cp) / sum(ep) END AS completed_share, CAST(sum(wp) AS BIGINT) AS watched_pairs,
       CASE WHEN sum(rn) > 0 THEN sum(rs) / sum(rn) END AS mean_rating
FROM per GROUP BY ROLLUP (customer_name)""",
        "MATCH_PATH_LANGUAGE_COMPLETIONS_SQL": f"""{G}
SELECT e.src AS user_node, l.lang_code AS language, e.dst AS course_node, e.recency
FROM user_nodes u JOIN e_enrolled e ON e.src = u.id AND e.status = 2 JOIN course_nodes c ON c.id = e.dst
JOIN e_speaks s ON s.src = u.id JOIN language_nodes l ON l.id = s.dst AND l.lang_code = c.lang_code""",
        "MATCH_PATH_PEER_HELPERS_SQL": f"""{G}
SELECT a.src AS user_node, a.dst AS course_node, count(DISTINCT b.src) AS helpers, count(*) AS paths
FROM e_enrolled a JOIN e_enrolled b ON b.dst = a.dst AND b.status = 2 AND b.src <> a.src
JOIN e_speaks s ON s.src = b.src JOIN e_speaks t ON t.src = a.src AND t.dst = s.dst WHERE a.status = 3 GROUP BY 1, 2""",
        "COURSE_CO_ENROLMENT_SQL": f"""{G}, p AS ({enrolled_pairs})
SELECT a.customer_name, a.item_id AS course_a, b.item_id AS course_b, count(*) AS shared_users
FROM p a JOIN p b ON a.customer_name = b.customer_name AND a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2, 3""",
        "ITEM_SIMILARITY_JACCARD_SQL": f"""{G}, p AS ({enrolled_pairs}), {co},
n AS (SELECT customer_name, item_id, count(*) AS n FROM p GROUP BY 1, 2),
s AS (SELECT co.customer_name, co.item_a, co.item_b, co.shared / (na.n + nb.n - co.shared) AS similarity
      FROM co JOIN n na ON na.customer_name = co.customer_name AND na.item_id = co.item_a
      JOIN n nb ON nb.customer_name = co.customer_name AND nb.item_id = co.item_b)
SELECT customer_name, item_a AS course_id, item_b AS similar_course_id, similarity, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_name, item_a ORDER BY similarity DESC, item_b) AS INTEGER) AS rank
  FROM s) WHERE rank <= 10""",
        "RECOMMEND_COURSES_SQL": recommend_sql(enrolled_pairs, "course_id"),
        "RECOMMEND_ASSETS_SQL": recommend_sql(watched_pairs, "asset_id"),
        "ISOLATED_USERS_SQL": f"""{G}
SELECT id, customer_name, user_id FROM user_nodes u WHERE NOT EXISTS (
  SELECT 1 FROM all_edges e WHERE e.src = u.id AND e.rel_type IN ('IS_ENROLLED', 'HAS_WATCHED', 'HAS_RATED'))""",
        "USER_LAST_ACTIVITY_SQL": f"""{G},
act AS (SELECT customer_name, idUser AS user_id, last_update AS t
        FROM (SELECT DISTINCT customer_name, idUser, idCourse, status, last_update FROM learning_courseuser)
        UNION ALL
        SELECT customer_name, idUser, viewed FROM (SELECT DISTINCT customer_name, idUser, idContent, viewed
                                                   FROM app7020_content_history)),
per AS (SELECT customer_name, user_id, count(*) AS n, max(t) AS last_activity FROM act GROUP BY 1, 2)
SELECT u.id, coalesce(per.n, 0) AS activity_rows, per.last_activity, {last} AS recency
FROM user_nodes u LEFT JOIN per ON per.customer_name = u.customer_name AND per.user_id = u.user_id""",
    }


_SQL = _sql()
USER_ACTIVITY_DEGREES_SQL = _SQL["USER_ACTIVITY_DEGREES_SQL"]
ITEM_POPULARITY_DEGREES_SQL = _SQL["ITEM_POPULARITY_DEGREES_SQL"]
TENANT_BEHAVIOUR_SQL = _SQL["TENANT_BEHAVIOUR_SQL"]
MATCH_PATH_LANGUAGE_COMPLETIONS_SQL = _SQL["MATCH_PATH_LANGUAGE_COMPLETIONS_SQL"]
MATCH_PATH_PEER_HELPERS_SQL = _SQL["MATCH_PATH_PEER_HELPERS_SQL"]
COURSE_CO_ENROLMENT_SQL = _SQL["COURSE_CO_ENROLMENT_SQL"]
ITEM_SIMILARITY_JACCARD_SQL = _SQL["ITEM_SIMILARITY_JACCARD_SQL"]
RECOMMEND_COURSES_SQL = _SQL["RECOMMEND_COURSES_SQL"]
RECOMMEND_ASSETS_SQL = _SQL["RECOMMEND_ASSETS_SQL"]
ISOLATED_USERS_SQL = _SQL["ISOLATED_USERS_SQL"]
USER_LAST_ACTIVITY_SQL = _SQL["USER_LAST_ACTIVITY_SQL"]


# --- whole-graph algorithms ----------------------------------------------------------------------


def _node_ids(nodes: dict[str, DataFrame], labels: Sequence[str]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [nodes[label].select("id") for label in labels])


def _links(edges: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [e.select("src", "dst") for e in edges]).distinct()


def learner_components(nodes: dict[str, DataFrame], edges: Sequence[DataFrame]) -> DataFrame:
    """Connected groups of users, courses and assets linked by learning activity edges (undirected)."""
    from coursegraph.operators.graph_algorithms import connected_components

    return connected_components(_node_ids(nodes, ["User", "Course", "Asset"]), _links(edges))


def course_pagerank(nodes: dict[str, DataFrame], enrolled: DataFrame) -> DataFrame:
    """PageRank of Course nodes over the learner-course enrolment graph (links in both directions)."""
    from coursegraph.operators.graph_algorithms import pagerank

    ranks = pagerank(_node_ids(nodes, ["User", "Course"]), _links([enrolled]))
    return ranks.join(nodes["Course"].select("id"), "id", "left_semi")


def community_labels(nodes: dict[str, DataFrame], edges: Sequence[DataFrame]) -> DataFrame:
    """Communities of learners and items by label propagation over enrolments and views."""
    from coursegraph.operators.graph_algorithms import label_propagation

    return label_propagation(_node_ids(nodes, ["User", "Course", "Asset"]), _links(edges))
