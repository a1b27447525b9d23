"""The learning knowledge graph as node and edge DataFrames.

Nodes carry a readable, stable ``id`` (``User:c1:42``, ``Course:c2:7``,
``UserLanguage:english``, ``Customer:c3``) so that edges can be written as
``(src, dst)`` pairs without a lookup table and the graph rebuilds identically.

Every edge starts at a User node. In the default tenant scope an endpoint is
found by ``(customer_name, id)``; the ``*_global`` builders reproduce matching
on the id alone, where shared ids link users of other tenants.

A model row that cannot become a node or an edge is rejected with the first
reason that applies: ``null_key`` (an endpoint key is NULL), ``null_property``
(an edge property is NULL), ``missing_src`` or ``missing_dst`` (no node has
that key). Endpoint checks are semi-joins for edges and flagged left joins for
rejects; both shuffle on the endpoint key, and adaptive execution broadcasts
the key sets when they are measured small or splits the partitions of a hot
item (a mandatory course, an onboarding video).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegraph.functions.text import timestamp_text
from coursegraph.operators.relational import broadcast_if_small, greatest_per_key
from coursegraph.sources.tables import TENANT

EDGE_TARGETS = (
    "WORKS_AT",
    "SPEAKS",
    "IS_ENROLLED",
    "HAS_WATCHED",
    "HAS_RATED_COURSE",
    "HAS_RATED_ASSET",
)
EDGE_PROPERTIES = ("status", "recency", "rating")

def keyed_id(label: str, tenant: Column, key: Column) -> Column:
    """Node id ``<label>:<tenant>:<key>``."""
    return F.concat(F.lit(f"{label}:"), tenant, F.lit(":"), key.cast("string"))


def user_id_col(tenant: Column | None = None, user: Column | None = None) -> Column:
    """User node id from the tenant and user id columns (``customer_name`` and ``user_id`` by default)."""
    tenant = F.col(TENANT) if tenant is None else tenant
    user = F.col("user_id") if user is None else user
    return keyed_id("User", tenant, user)


def tenant_of_user(user_node: Column) -> Column:
    """The tenant in a User node's id, which ends in the user's number; a tenant's name may hold colons."""
    return F.regexp_extract(user_node, r"(?s)^User:(.*):-?\d+$", 1)


def customer_id_col(customer: Column) -> Column:
    return F.concat(F.lit("Customer:"), customer)


def language_id_col(lang: Column) -> Column:
    return F.concat(F.lit("UserLanguage:"), lang)


# --- nodes ------------------------------------------------------------------------------------


def nodes_customer(tenants: DataFrame) -> DataFrame:
    """One Customer node per listed tenant."""
    return tenants.select(
        customer_id_col(F.col("customer_id")).alias("id"), "customer_id", "name", "region_name", "size", "category"
    )


def nodes_user(user_details: DataFrame) -> DataFrame:
    """One User node per tenant and user id; of rows sharing a key the greatest properties win."""
    rows = user_details.where(F.col("user_id").isNotNull()).select(
        TENANT,
        "user_id",
        F.col("can_manage_subordinates").alias("is_manager"),
        "valid",
        timestamp_text(F.col("registration_date")).alias("registration_date"),
        "recency",
    )
    best = greatest_per_key(rows, [TENANT, "user_id"], ["is_manager", "valid", "registration_date", "recency"])
    return best.select(
        user_id_col().alias("id"), "user_id", "is_manager", "valid", "registration_date", "recency", TENANT
    )


def nodes_language(user_language: DataFrame) -> DataFrame:
    """One UserLanguage node per distinct language value over all tenants."""
    langs = user_language.where(F.col("user_language").isNotNull()).select(F.col("user_language").alias("lang_code")).distinct()
    return langs.select(language_id_col(F.col("lang_code")).alias("id"), "lang_code")


def nodes_course(course_details: DataFrame) -> DataFrame:
    """One Course node per tenant and course id; NULL properties are kept."""
    props = ["create_date", "recency", "name", "category_id", "lang_code", "status"]
    rows = course_details.where(F.col("item_id").isNotNull()).select(
        TENANT, F.col("item_id").alias("course_id"), *props
    )
    best = greatest_per_key(rows, [TENANT, "course_id"], props)
    return best.select(
        keyed_id("Course", F.col(TENANT), F.col("course_id")).alias("id"), "course_id", *props, TENANT
    )


def nodes_asset(asset_details: DataFrame) -> DataFrame:
    """One Asset node per tenant and asset id."""
    props = ["creation_date", "content_type", "recency"]
    rows = asset_details.where(F.col("item_id").isNotNull()).select(TENANT, F.col("item_id").alias("asset_id"), *props)
    best = greatest_per_key(rows, [TENANT, "asset_id"], props)
    return best.select(keyed_id("Asset", F.col(TENANT), F.col("asset_id")).alias("id"), "asset_id", *props, TENANT)


def node_keys(nodes: DataFrame, key: str) -> DataFrame:
    """Endpoint key set ``(customer_name, <key>)`` of a node table."""
    return nodes.select(TENANT, key)


# --- edges ------------------------------------------------------------------------------------


@dataclass(frozen=True)
class EdgeSet:
    """How one model feeds one edge set."""

    target: str
    rel_type: str
    model: str
    dst_label: str  # 'Customer', 'UserLanguage', 'Course' or 'Asset'
    dst_key: str  # model column holding the destination key
    properties: tuple[str, ...] = ()


WORKS_AT = EdgeSet("WORKS_AT", "WORKS_AT", "user_user_details", "Customer", TENANT)
SPEAKS = EdgeSet("SPEAKS", "SPEAKS", "user_user_language", "UserLanguage", "user_language")
IS_ENROLLED = EdgeSet("IS_ENROLLED", "IS_ENROLLED", "course_content_history", "Course", "item_id", ("status", "recency"))
HAS_WATCHED = EdgeSet("HAS_WATCHED", "HAS_WATCHED", "asset_content_history", "Asset", "item_id", ("recency",))
HAS_RATED_COURSE = EdgeSet("HAS_RATED_COURSE", "HAS_RATED", "course_rating", "Course", "item_id", ("rating",))
HAS_RATED_ASSET = EdgeSet("HAS_RATED_ASSET", "HAS_RATED", "asset_rating", "Asset", "item_id", ("rating",))


def _dst_id(spec: EdgeSet) -> Column:
    if spec.dst_label == "Customer":
        return customer_id_col(F.col(TENANT))
    if spec.dst_label == "UserLanguage":
        return language_id_col(F.col(spec.dst_key))
    return keyed_id(spec.dst_label, F.col(TENANT), F.col(spec.dst_key))


def _customer_keys(customers: DataFrame) -> DataFrame:
    """Tenant keys of the Customer nodes; the tenant list is small and fixed, so it is broadcast after a size check."""
    return broadcast_if_small(customers.select(F.col("customer_id").alias(TENANT)))


def edge_rows(
    rows: DataFrame,
    spec: EdgeSet,
    user_keys: DataFrame | None,
    dst_keys: DataFrame | None,
) -> DataFrame:
    """Model rows of one edge set that make an edge, still keyed by tenant, user and destination key.

    ``user_keys`` is the ``(customer_name, user_id)`` set of User nodes, or
    None when every row's user is known to have a node; ``dst_keys`` is the
    ``(customer_name, <dst_key>)`` set of destination nodes, or None when the
    destination node exists for every non-NULL key. Rows are not yet distinct.
    """
    cond = F.col("user_id").isNotNull() & F.col(spec.dst_key).isNotNull()
    for p in spec.properties:
        cond = cond & F.col(p).isNotNull()
    key_cols = [TENANT, "user_id"] + ([spec.dst_key] if spec.dst_key != TENANT else [])
    cand = rows.where(cond).select(*key_cols, *spec.properties)
    if user_keys is not None:
        cand = cand.join(user_keys, [TENANT, "user_id"], "left_semi")
    if dst_keys is not None:
        cand = cand.join(dst_keys, [TENANT, spec.dst_key] if spec.dst_key != TENANT else [TENANT], "left_semi")
    return cand


def as_edges(cand: DataFrame, spec: EdgeSet) -> DataFrame:
    """Turn keyed edge rows into ``(src, dst, rel_type, properties)``, one row per distinct edge."""
    return cand.select(
        user_id_col().alias("src"), _dst_id(spec).alias("dst"), F.lit(spec.rel_type).alias("rel_type"), *spec.properties
    ).distinct()


def build_edges(
    rows: DataFrame,
    spec: EdgeSet,
    user_keys: DataFrame | None,
    dst_keys: DataFrame | None,
) -> DataFrame:
    """Edges of one set: one row per distinct ``(src, dst, properties)`` whose endpoints exist."""
    return as_edges(edge_rows(rows, spec, user_keys, dst_keys), spec)


def edge_rejects(
    rows: DataFrame,
    spec: EdgeSet,
    user_keys: DataFrame | None,
    dst_keys: DataFrame | None,
) -> DataFrame:
    """Model rows of one edge set that make no edge, with the first reason that applies."""
    df = rows.select(TENANT, "user_id", spec.dst_key, *spec.properties) if spec.dst_key != TENANT else rows.select(
        TENANT, "user_id", *spec.properties
    )
    src_ok = F.lit(True)
    dst_ok = F.lit(True)
    if user_keys is not None:
        df = df.join(user_keys.withColumn("_src_ok", F.lit(True)), [TENANT, "user_id"], "left")
        src_ok = F.col("_src_ok").isNotNull()
    if dst_keys is not None:
        on = [TENANT, spec.dst_key] if spec.dst_key != TENANT else [TENANT]
        df = df.join(dst_keys.withColumn("_dst_ok", F.lit(True)), on, "left")
        dst_ok = F.col("_dst_ok").isNotNull()
    null_key = F.col("user_id").isNull() | F.col(spec.dst_key).isNull()
    null_prop = reduce(lambda a, b: a | b, [F.col(p).isNull() for p in spec.properties], F.lit(False))
    reason = (
        F.when(null_key, F.lit("null_key"))
        .when(null_prop, F.lit("null_property"))
        .when(~src_ok, F.lit("missing_src"))
        .when(~dst_ok, F.lit("missing_dst"))
    )
    return df.select(
        F.lit(spec.model).alias("model"),
        F.lit(spec.rel_type).alias("target"),
        TENANT,
        F.col("user_id").alias("src_key"),
        F.col(spec.dst_key).cast("string").alias("dst_key"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def node_rejects(rows: DataFrame, model: str, label: str, key: str) -> DataFrame:
    """Model rows that make no node because their key is NULL."""
    return rows.where(F.col(key).isNull()).select(
        F.lit(model).alias("model"),
        F.lit(label).alias("target"),
        TENANT,
        F.col(key).cast("long").alias("src_key"),
        F.lit(None).cast("string").alias("dst_key"),
        F.lit("null_key").alias("reason"),
    )


@dataclass
class Graph:
    """Node tables by label, edge tables by target, and the rejects."""

    nodes: dict[str, DataFrame]
    edges: dict[str, DataFrame]
    rejects: DataFrame


def _edge_inputs(models: dict[str, DataFrame], nodes: dict[str, DataFrame]):
    users = node_keys(nodes["User"], "user_id")
    courses = nodes["Course"].select(TENANT, F.col("course_id").alias("item_id"))
    assets = nodes["Asset"].select(TENANT, F.col("asset_id").alias("item_id"))
    customers = _customer_keys(nodes["Customer"])
    return {
        # a non-NULL user of the user model always has a node, so only the customer is looked up
        "WORKS_AT": (WORKS_AT, models["user_user_details"], None, customers),
        # language nodes come from the same rows, so only the user is looked up
        "SPEAKS": (SPEAKS, models["user_user_language"], users, None),
        "IS_ENROLLED": (IS_ENROLLED, models["course_content_history"], users, courses),
        "HAS_WATCHED": (HAS_WATCHED, models["asset_content_history"], users, assets),
        "HAS_RATED_COURSE": (HAS_RATED_COURSE, models["course_rating"], users, courses),
        "HAS_RATED_ASSET": (HAS_RATED_ASSET, models["asset_rating"], users, assets),
    }


def build_nodes(models: dict[str, DataFrame], tenants: DataFrame) -> dict[str, DataFrame]:
    return {
        "Customer": nodes_customer(tenants),
        "User": nodes_user(models["user_user_details"]),
        "UserLanguage": nodes_language(models["user_user_language"]),
        "Course": nodes_course(models["course_content_details"]),
        "Asset": nodes_asset(models["asset_content_details"]),
    }


def edge_set(models: dict[str, DataFrame], nodes: dict[str, DataFrame], target: str) -> DataFrame:
    """One edge table of the graph."""
    spec, rows, users, dst = _edge_inputs(models, nodes)[target]
    return build_edges(rows, spec, users, dst)


def keyed_edge_set(models: dict[str, DataFrame], nodes: dict[str, DataFrame], target: str) -> DataFrame:
    """Rows of one edge set keyed by tenant, user id and destination key (not yet distinct)."""
    spec, rows, users, dst = _edge_inputs(models, nodes)[target]
    return edge_rows(rows, spec, users, dst)


def build_graph(models: dict[str, DataFrame], tenants: DataFrame) -> Graph:
    """The whole graph (tenant scope) from the eight models and the tenant list."""
    return connect_nodes(models, build_nodes(models, tenants))


def connect_nodes(models: dict[str, DataFrame], nodes: dict[str, DataFrame]) -> Graph:
    """Edges and rejects of the eight models against given node tables."""
    inputs = _edge_inputs(models, nodes)
    edges = {target: build_edges(rows, spec, users, dst) for target, (spec, rows, users, dst) in inputs.items()}
    rejects = [
        node_rejects(models["user_user_details"], "user_user_details", "User", "user_id"),
        node_rejects(models["course_content_details"], "course_content_details", "Course", "item_id"),
        node_rejects(models["asset_content_details"], "asset_content_details", "Asset", "item_id"),
    ] + [edge_rejects(rows, spec, users, dst) for spec, rows, users, dst in inputs.values()]
    return Graph(nodes, edges, reduce(lambda a, b: a.unionByName(b), rejects))


def vertices(nodes: dict[str, DataFrame]) -> DataFrame:
    """All nodes in one table: id, label and tenant (a Customer's own id; NULL for languages)."""
    parts = [
        nodes["Customer"].select("id", F.lit("Customer").alias("label"), F.col("customer_id").alias(TENANT)),
        nodes["User"].select("id", F.lit("User").alias("label"), TENANT),
        nodes["UserLanguage"].select("id", F.lit("UserLanguage").alias("label"), F.lit(None).cast("string").alias(TENANT)),
        nodes["Course"].select("id", F.lit("Course").alias("label"), TENANT),
        nodes["Asset"].select("id", F.lit("Asset").alias("label"), TENANT),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def all_edges(edges: dict[str, DataFrame]) -> DataFrame:
    """All edges in one table with ``status``, ``recency`` and ``rating`` (NULL where a type has none)."""
    parts = []
    for df in edges.values():
        cols = [F.col(p) if p in df.columns else F.lit(None).cast("int").alias(p) for p in EDGE_PROPERTIES]
        parts.append(df.select("src", "dst", "rel_type", *cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


# --- matching on the id alone -------------------------------------------------------------------


def edges_works_at_global(user_details: DataFrame, user_nodes: DataFrame, customers: DataFrame) -> DataFrame:
    """WORKS_AT matched on the user id alone: every user sharing the id links to the row's customer."""
    rows = (
        user_details.where(F.col("user_id").isNotNull())
        .select("user_id", F.col(TENANT).alias("_row_tenant"))
        .distinct()
        .join(_customer_keys(customers).withColumnRenamed(TENANT, "_row_tenant"), "_row_tenant", "left_semi")
    )
    matched = rows.join(user_nodes.select("user_id", TENANT), "user_id")
    return matched.select(
        user_id_col().alias("src"), customer_id_col(F.col("_row_tenant")).alias("dst"), F.lit("WORKS_AT").alias("rel_type")
    ).distinct()


def edges_rated_course_global(ratings: DataFrame, user_nodes: DataFrame, course_nodes: DataFrame) -> DataFrame:
    """HAS_RATED to courses matched on the ids alone: each rating links every user and course sharing the ids."""
    rows = (
        ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull())
        .select("user_id", "item_id", "rating")
        .distinct()
    )
    users = user_nodes.select("user_id", F.col(TENANT).alias("_user_tenant"))
    courses = course_nodes.select(F.col("course_id").alias("item_id"), F.col(TENANT).alias("_course_tenant"))
    matched = rows.join(users, "user_id").join(courses, "item_id")
    return matched.select(
        user_id_col(F.col("_user_tenant")).alias("src"),
        keyed_id("Course", F.col("_course_tenant"), F.col("item_id")).alias("dst"),
        F.lit("HAS_RATED").alias("rel_type"),
        "rating",
    ).distinct()


# --- SQL statements of the same graph at the export clock, for cross-checks in other engines.


def _models_sql():
    from coursegraph.plans import models as m

    return {
        "user_user_details": m.USER_DETAILS_SQL,
        "user_user_language": m.USER_LANGUAGE_SQL,
        "course_content_details": m.COURSE_DETAILS_SQL,
        "asset_content_details": m.ASSET_DETAILS_SQL,
        "course_content_history": m.COURSE_HISTORY_SQL,
        "asset_content_history": m.ASSET_HISTORY_SQL,
        "course_rating": m.COURSE_RATING_SQL,
        "asset_rating": m.ASSET_RATING_SQL,
    }


_M = _models_sql()
_WITH_MODELS = "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in _M.items())

_NODE_CTES = """,
user_nodes AS (
  SELECT 'User:' || customer_name || ':' || CAST(user_id AS VARCHAR) AS id, user_id, is_manager, valid,
         registration_date, recency, customer_name
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_name, user_id ORDER BY is_manager DESC NULLS LAST,
               valid DESC NULLS LAST, registration_date DESC NULLS LAST, recency DESC NULLS LAST) AS rn
        FROM (SELECT customer_name, user_id, can_manage_subordinates AS is_manager, valid,
                     strftime(registration_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS registration_date, recency
              FROM user_user_details WHERE user_id IS NOT NULL))
  WHERE rn = 1),
course_nodes AS (
  SELECT 'Course:' || customer_name || ':' || CAST(course_id AS VARCHAR) AS id, course_id, create_date, recency, name,
         category_id, lang_code, status, customer_name
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_name, course_id ORDER BY create_date DESC NULLS LAST,
               recency DESC NULLS LAST, name DESC NULLS LAST, category_id DESC NULLS LAST, lang_code DESC NULLS LAST,
               status DESC NULLS LAST) AS rn
        FROM (SELECT customer_name, item_id AS course_id, create_date, recency, name, category_id, lang_code, status
              FROM course_content_details WHERE item_id IS NOT NULL))
  WHERE rn = 1),
asset_nodes AS (
  SELECT 'Asset:' || customer_name || ':' || CAST(asset_id AS VARCHAR) AS id, asset_id, creation_date, content_type,
         recency, customer_name
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_name, asset_id ORDER BY creation_date DESC NULLS LAST,
               content_type DESC NULLS LAST, recency DESC NULLS LAST) AS rn
        FROM (SELECT customer_name, item_id AS asset_id, creation_date, content_type, recency
              FROM asset_content_details WHERE item_id IS NOT NULL))
  WHERE rn = 1),
language_nodes AS (
  SELECT DISTINCT 'UserLanguage:' || user_language AS id, user_language AS lang_code
  FROM user_user_language WHERE user_language IS NOT NULL),
customer_nodes AS (
  SELECT 'Customer:' || customer_id AS id, customer_id, name, region_name, size, category FROM tenants)"""

_EDGE_CTES = """,
e_works_at AS (
  SELECT DISTINCT 'User:' || customer_name || ':' || CAST(user_id AS VARCHAR) AS src, 'Customer:' || customer_name AS dst,
         'WORKS_AT' AS rel_type
  FROM user_user_details WHERE user_id IS NOT NULL AND customer_name IN (SELECT customer_id FROM tenants)),
e_speaks AS (
  SELECT DISTINCT 'User:' || l.customer_name || ':' || CAST(l.user_id AS VARCHAR) AS src,
         'UserLanguage:' || l.user_language AS dst, 'SPEAKS' AS rel_type
  FROM user_user_language l JOIN user_nodes u ON u.customer_name = l.customer_name AND u.user_id = l.user_id
  WHERE l.user_language IS NOT NULL),
e_enrolled AS (
  SELECT DISTINCT 'User:' || h.customer_name || ':' || CAST(h.user_id AS VARCHAR) AS src,
         'Course:' || h.customer_name || ':' || CAST(h.item_id AS VARCHAR) AS dst, 'IS_ENROLLED' AS rel_type,
         h.status, h.recency
  FROM course_content_history h
  JOIN user_nodes u ON u.customer_name = h.customer_name AND u.user_id = h.user_id
  JOIN course_nodes c ON c.customer_name = h.customer_name AND c.course_id = h.item_id
  WHERE h.status IS NOT NULL),
e_watched AS (
  SELECT DISTINCT 'User:' || h.customer_name || ':' || CAST(h.user_id AS VARCHAR) AS src,
         'Asset:' || h.customer_name || ':' || CAST(h.item_id AS VARCHAR) AS dst, 'HAS_WATCHED' AS rel_type, h.recency
  FROM asset_content_history h
  JOIN user_nodes u ON u.customer_name = h.customer_name AND u.user_id = h.user_id
  JOIN asset_nodes a ON a.customer_name = h.customer_name AND a.asset_id = h.item_id),
e_rated_course AS (
  SELECT DISTINCT 'User:' || r.customer_name || ':' || CAST(r.user_id AS VARCHAR) AS src,
         'Course:' || r.customer_name || ':' || CAST(r.item_id AS VARCHAR) AS dst, 'HAS_RATED' AS rel_type, r.rating
  FROM course_rating r
  JOIN user_nodes u ON u.customer_name = r.customer_name AND u.user_id = r.user_id
  JOIN course_nodes c ON c.customer_name = r.customer_name AND c.course_id = r.item_id
  WHERE r.rating IS NOT NULL),
e_rated_asset AS (
  SELECT DISTINCT 'User:' || r.customer_name || ':' || CAST(r.user_id AS VARCHAR) AS src,
         'Asset:' || r.customer_name || ':' || CAST(r.item_id AS VARCHAR) AS dst, 'HAS_RATED' AS rel_type, r.rating
  FROM asset_rating r
  JOIN user_nodes u ON u.customer_name = r.customer_name AND u.user_id = r.user_id
  JOIN asset_nodes a ON a.customer_name = r.customer_name AND a.asset_id = r.item_id
  WHERE r.rating IS NOT NULL),
all_edges AS (
  SELECT src, dst, rel_type, NULL::INTEGER AS status, NULL::INTEGER AS recency, NULL::INTEGER AS rating FROM e_works_at
  UNION ALL SELECT src, dst, rel_type, NULL, NULL, NULL FROM e_speaks
  UNION ALL SELECT src, dst, rel_type, status, recency, NULL FROM e_enrolled
  UNION ALL SELECT src, dst, rel_type, NULL, recency, NULL FROM e_watched
  UNION ALL SELECT src, dst, rel_type, NULL, NULL, rating FROM e_rated_course
  UNION ALL SELECT src, dst, rel_type, NULL, NULL, rating FROM e_rated_asset),
vertices AS (
  SELECT id, 'Customer' AS label, customer_id AS customer_name FROM customer_nodes
  UNION ALL SELECT id, 'User', customer_name FROM user_nodes
  UNION ALL SELECT id, 'UserLanguage', NULL FROM language_nodes
  UNION ALL SELECT id, 'Course', customer_name FROM course_nodes
  UNION ALL SELECT id, 'Asset', customer_name FROM asset_nodes)"""

GRAPH_CTES_SQL = _WITH_MODELS + _NODE_CTES + _EDGE_CTES


def _graph_sql(select: str) -> str:
    return f"{GRAPH_CTES_SQL}\n{select}"


NODES_CUSTOMER_SQL = _graph_sql("SELECT * FROM customer_nodes")
NODES_USER_SQL = _graph_sql("SELECT * FROM user_nodes")
NODES_LANGUAGE_SQL = _graph_sql("SELECT * FROM language_nodes")
NODES_COURSE_SQL = _graph_sql("SELECT * FROM course_nodes")
NODES_ASSET_SQL = _graph_sql("SELECT * FROM asset_nodes")
EDGES_WORKS_AT_SQL = _graph_sql("SELECT * FROM e_works_at")
EDGES_SPEAKS_SQL = _graph_sql("SELECT * FROM e_speaks")
EDGES_ENROLLED_SQL = _graph_sql("SELECT * FROM e_enrolled")
EDGES_WATCHED_SQL = _graph_sql("SELECT * FROM e_watched")
EDGES_RATED_COURSE_SQL = _graph_sql("SELECT * FROM e_rated_course")
EDGES_RATED_ASSET_SQL = _graph_sql("SELECT * FROM e_rated_asset")
GRAPH_VERTICES_SQL = _graph_sql("SELECT * FROM vertices")
GRAPH_EDGES_SQL = _graph_sql("SELECT * FROM all_edges")

EDGES_WORKS_AT_GLOBAL_SQL = _graph_sql("""
SELECT DISTINCT 'User:' || u.customer_name || ':' || CAST(u.user_id AS VARCHAR) AS src, 'Customer:' || d.customer_name AS dst,
       'WORKS_AT' AS rel_type
FROM user_user_details d JOIN user_nodes u ON u.user_id = d.user_id
WHERE d.customer_name IN (SELECT customer_id FROM tenants)""")

EDGES_RATED_COURSE_GLOBAL_SQL = _graph_sql("""
SELECT DISTINCT 'User:' || u.customer_name || ':' || CAST(u.user_id AS VARCHAR) AS src,
       'Course:' || c.customer_name || ':' || CAST(c.course_id AS VARCHAR) AS dst, 'HAS_RATED' AS rel_type, r.rating
FROM course_rating r JOIN user_nodes u ON u.user_id = r.user_id JOIN course_nodes c ON c.course_id = r.item_id
WHERE r.rating IS NOT NULL""")


def _edge_reject_sql(model: str, rel: str, dst_key: str, props: list[str], user_check: bool, dst_nodes: str | None,
                     dst_node_key: str | None) -> str:
    null_prop = " OR ".join(f"m.{p} IS NULL" for p in props) or "FALSE"
    src_missing = (
        "NOT EXISTS (SELECT 1 FROM user_nodes u WHERE u.customer_name = m.customer_name AND u.user_id = m.user_id)"
        if user_check else "FALSE"
    )
    if dst_nodes == "tenants":
        dst_missing = "m.customer_name NOT IN (SELECT customer_id FROM tenants)"
    elif dst_nodes:
        dst_missing = (f"NOT EXISTS (SELECT 1 FROM {dst_nodes} n WHERE n.customer_name = m.customer_name "
                       f"AND n.{dst_node_key} = m.{dst_key})")
    else:
        dst_missing = "FALSE"
    return f"""
SELECT '{model}' AS model, '{rel}' AS target, m.customer_name, m.user_id AS src_key,
       CAST(m.{dst_key} AS VARCHAR) AS dst_key,
       CASE WHEN m.user_id IS NULL OR m.{dst_key} IS NULL THEN 'null_key'
            WHEN {null_prop} THEN 'null_property'
            WHEN {src_missing} THEN 'missing_src'
            WHEN {dst_missing} THEN 'missing_dst' END AS reason
FROM {model} m"""


_REJECT_PARTS = [
    "SELECT 'user_user_details' AS model, 'User' AS target, customer_name, user_id AS src_key, NULL::VARCHAR AS dst_key, "
    "'null_key' AS reason FROM user_user_details WHERE user_id IS NULL",
    "SELECT 'course_content_details', 'Course', customer_name, item_id, NULL::VARCHAR, 'null_key' "
    "FROM course_content_details WHERE item_id IS NULL",
    "SELECT 'asset_content_details', 'Asset', customer_name, item_id, NULL::VARCHAR, 'null_key' "
    "FROM asset_content_details WHERE item_id IS NULL",
    _edge_reject_sql("user_user_details", "WORKS_AT", "customer_name", [], False, "tenants", None),
    _edge_reject_sql("user_user_language", "SPEAKS", "user_language", [], True, None, None),
    _edge_reject_sql("course_content_history", "IS_ENROLLED", "item_id", ["status", "recency"], True, "course_nodes",
                     "course_id"),
    _edge_reject_sql("asset_content_history", "HAS_WATCHED", "item_id", ["recency"], True, "asset_nodes", "asset_id"),
    _edge_reject_sql("course_rating", "HAS_RATED", "item_id", ["rating"], True, "course_nodes", "course_id"),
    _edge_reject_sql("asset_rating", "HAS_RATED", "item_id", ["rating"], True, "asset_nodes", "asset_id"),
]

GRAPH_REJECTS_SQL = _graph_sql(
    "SELECT * FROM (" + "\nUNION ALL ".join(f"SELECT * FROM ({p})" for p in _REJECT_PARTS) + ") WHERE reason IS NOT NULL"
)
