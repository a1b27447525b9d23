"""Nodes and edges whose recency bucket differs between two clocks: what a refresh at the later one rewrites.

A bucket changes for times in a few short ranges only: those that cross a bucket
limit between the clocks. The ranges are plain comparisons, which Parquet scans
use to skip whole row groups.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegraph.functions.recency import (
    RECENCY_BELOW_ONE_WEEK,
    RECENCY_BOUNDS,
    clock_seconds,
    recency_from_millis,
    recency_from_timestamp,
    recency_sql,
)
from coursegraph.operators.relational import distinct_rows, repeat_user_keys
from coursegraph.plans import graph, models
from coursegraph.sources.tables import TENANT, Exports


def crossing_seconds(first, second) -> list[tuple[int, int]]:
    """Ranges of epoch seconds (both ends included) whose score at the clock ``first`` differs from that at ``second``."""
    start, end = clock_seconds(first), clock_seconds(second)
    limits = [RECENCY_BELOW_ONE_WEEK - 1, *[bound for bound, _ in RECENCY_BOUNDS]]  # greatest age within each bucket
    return [(start - limit, end - limit - 1) for limit in limits]


def millis_cross(column: str, first, second) -> Column:
    return reduce(lambda a, b: a | b, [F.col(column).between(a * 1000, b * 1000 + 999) for a, b in crossing_seconds(first, second)])


def timestamp_crosses(column: str, first, second) -> Column:
    moment = lambda seconds: F.timestamp_seconds(F.lit(seconds))
    return reduce(lambda a, b: a | b, [(F.col(column) >= moment(a)) & (F.col(column) < moment(b + 1)) for a, b in crossing_seconds(first, second)])


def _shifted_nodes(label: str, nodes: DataFrame, new: Column) -> DataFrame:
    none = F.lit(None)
    return nodes.withColumn("new_recency", new).where("recency <> new_recency").select(
        F.lit(label).alias("target"), F.col("id").alias("src"), none.cast("string").alias("dst"), none.cast("int").alias("status"),
        F.col("recency").alias("old_recency"), "new_recency")


def _with_crossing_rows(table: DataFrame, key: str, crossing: Column) -> DataFrame:
    """All rows of the ids of which some row crosses a limit; a node's properties come from the greatest of its rows."""
    return table.join(table.where(crossing).select(TENANT, key).distinct(), [TENANT, key], "left_semi")


def _shifted_edges(spec: graph.EdgeSet, table: DataFrame, columns: dict[str, str], users: DataFrame, items: DataFrame, first, second) -> DataFrame:
    rows = table.select(*[F.col(old).alias(new) for new, old in columns.items()], TENANT)
    crossing = distinct_rows(rows.where(millis_cross("timestamp", first, second)))
    # Only users with such a row need their rows counted.
    counted = distinct_rows(rows.join(crossing.select(TENANT, "user_id").distinct(), [TENANT, "user_id"], "left_semi"))
    kept = crossing.join(repeat_user_keys(counted, "user_id").select(TENANT, "user_id"), [TENANT, "user_id"], "left_semi")
    scored = kept.withColumn("old_recency", recency_from_millis(F.col("timestamp"), first)).withColumn(
        "new_recency", recency_from_millis(F.col("timestamp"), second))
    properties = tuple(p for p in spec.properties if p != "recency") + ("old_recency", "new_recency")
    edges = graph.build_edges(scored, replace(spec, properties=properties), users, items)
    status = F.col("status") if "status" in edges.columns else F.lit(None).cast("int")
    return edges.select(F.col("rel_type").alias("target"), "src", "dst", status.alias("status"), "old_recency", "new_recency")


def recency_shift(exports: Exports, first, second) -> DataFrame:
    """Users, courses, assets, enrolments and views that score differently at the clocks ``first`` and ``second``."""
    users, courses, assets = (exports.table(k) for k in ("core_user", "learning_course", "app7020_content"))
    moved = {
        "User": graph.nodes_user(models.user_user_details(_with_crossing_rows(
            users, "idst", timestamp_crosses("register_date", first, second)), first)),
        "Course": graph.nodes_course(models.course_content_details(_with_crossing_rows(
            courses, "idCourse", millis_cross("create_date", first, second)), first)),
        "Asset": graph.nodes_asset(models.asset_content_details(_with_crossing_rows(
            assets, "id", millis_cross("created", first, second)), first)),
    }
    user_keys = users.where("idst is not null and register_date is not null").select(TENANT, F.col("idst").alias("user_id"))
    course_keys = courses.where("idCourse is not null").select(TENANT, F.col("idCourse").alias("item_id"))
    asset_keys = assets.where("id is not null and contenttype is not null").select(TENANT, F.col("id").alias("item_id"))
    return reduce(DataFrame.unionByName, [
        _shifted_nodes("User", moved["User"], recency_from_timestamp(F.to_timestamp("registration_date"), second)),
        _shifted_nodes("Course", moved["Course"], recency_from_millis(F.col("create_date"), second)),
        _shifted_nodes("Asset", moved["Asset"], recency_from_millis(F.col("creation_date"), second)),
        _shifted_edges(graph.IS_ENROLLED, exports.table("learning_courseuser"),
                       {"user_id": "idUser", "item_id": "idCourse", "status": "status", "timestamp": "last_update"}, user_keys, course_keys, first, second),
        _shifted_edges(graph.HAS_WATCHED, exports.table("app7020_content_history"),
                       {"user_id": "idUser", "item_id": "idContent", "timestamp": "viewed"}, user_keys, asset_keys, first, second),
    ])


def _shift_sql() -> str:
    def score(column: str) -> str:
        return recency_sql(f"{clock_seconds('2024-01-31 00:00:00')} - CAST(floor({column}) AS BIGINT)")

    nodes = " UNION ALL ".join(
        f"SELECT '{label}' AS target, id AS src, NULL AS dst, NULL AS status, {score(time)} AS old_recency, recency AS new_recency FROM {table}"
        for label, table, time in (("User", "user_nodes", "epoch(CAST(registration_date AS TIMESTAMP))"), ("Course", "course_nodes", "create_date / 1000.0"),
                                   ("Asset", "asset_nodes", "creation_date / 1000.0")))
    edges = " UNION ALL ".join(
        f"SELECT DISTINCT '{rel}', u.id, i.id, {status}, {score('h.timestamp / 1000.0')}, h.recency FROM {history} h "
        f"JOIN user_nodes u ON u.customer_name = h.customer_name AND u.user_id = h.user_id "
        f"JOIN {items} i ON i.customer_name = h.customer_name AND i.{key} = h.item_id WHERE {status} IS NOT NULL OR '{rel}' = 'HAS_WATCHED'"
        for rel, history, items, key, status in (("IS_ENROLLED", "course_content_history", "course_nodes", "course_id", "h.status"),
                                                 ("HAS_WATCHED", "asset_content_history", "asset_nodes", "asset_id", "NULL")))
    return f"{graph.GRAPH_CTES_SQL} SELECT * FROM ({nodes} UNION ALL {edges}) WHERE old_recency <> new_recency"


# Shifts from 2024-01-31 to 2024-02-01, by scoring everything at both clocks.
RECENCY_SHIFT_SQL = _shift_sql()
