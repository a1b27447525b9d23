"""Runs that store results: the model build, the graph load and the graph export.

Each run writes into a folder of its own (never over a folder it reads) and
reports counts that Spark computes from what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegraph.functions.recency import EXPORT_CLOCK
from coursegraph.functions.text import stringify_timestamps
from coursegraph.plans import graph as g
from coursegraph.plans import models as m
from coursegraph.sources.sinks import (
    BatchWriter,
    define_view,
    delivery_report,
    export_batches,
    write_table,
)
from coursegraph.sources.tables import TENANT, Exports


def build_conformed_models(exports: Exports, out_dir: str, as_of=EXPORT_CLOCK, id_scope: str = "tenant",
                           view_prefix: str = "") -> tuple[dict[str, DataFrame], DataFrame]:
    """Build all eight models at one clock: detail models as tables partitioned by tenant, interaction models as views.

    Returns the models (tables read back, views by name) and the rows per model and tenant.
    """
    built = m.build_models(exports, as_of, id_scope)
    stored: dict[str, DataFrame] = {}
    for name in m.DETAIL_MODELS:
        stored[name] = write_table(built[name], f"{out_dir}/{name}", partition_by=TENANT)
    for name in m.INTERACTION_MODELS:
        stored[name] = define_view(built[name], f"{view_prefix}{name}")
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [
            df.groupBy(TENANT).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("model"), TENANT, "n_rows")
            for name, df in stored.items()
        ],
    )
    return stored, counts


# Load order of node labels: customers first, then the rest.
NODE_ORDER = ("Customer", "User", "UserLanguage", "Course", "Asset")
TARGET_MODEL = {
    "User": "user_user_details",
    "UserLanguage": "user_user_language",
    "Course": "course_content_details",
    "Asset": "asset_content_details",
    "WORKS_AT": "user_user_details",
    "SPEAKS": "user_user_language",
    "IS_ENROLLED": "course_content_history",
    "HAS_WATCHED": "asset_content_history",
    "HAS_RATED_COURSE": "course_rating",
    "HAS_RATED_ASSET": "asset_rating",
}


def reject_target():
    """Target each reject row counts against: the two HAS_RATED edge sets are told apart by model."""
    return F.when(
        F.col("target") == "HAS_RATED",
        F.when(F.col("model") == "course_rating", F.lit("HAS_RATED_COURSE")).otherwise(F.lit("HAS_RATED_ASSET")),
    ).otherwise(F.col("target"))


def load_knowledge_graph(models: dict[str, DataFrame], tenants: DataFrame, out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write node tables (customers first), edge tables and the rejects; report counts per target.

    Fails before writing anything when one of the eight models is missing.
    The models are stored once under ``out_dir/models`` so that nodes, edges,
    rejects and counts all read the same rows without recomputing them.
    Returns the written tables by target (plus ``rejects``) and the report
    ``(target, incoming, written, rejected)``.
    """
    missing = [n for n in m.MODEL_NAMES if n not in models]
    if missing:
        raise LookupError(f"models missing: {', '.join(missing)}")
    stored = {name: write_table(models[name], f"{out_dir}/models/{name}", partition_by=TENANT) for name in m.MODEL_NAMES}

    written: dict[str, DataFrame] = {}
    nodes = g.build_nodes(stored, tenants)
    for label in NODE_ORDER:
        written[label] = write_table(nodes[label], f"{out_dir}/nodes/{label}", partition_by=None)
    # Edges and rejects are resolved against the stored node tables.
    graph = g.connect_nodes(stored, {label: written[label] for label in NODE_ORDER})
    for target in g.EDGE_TARGETS:
        written[target] = write_table(graph.edges[target], f"{out_dir}/edges/{target}", partition_by=None)
    rejects = write_table(graph.rejects, f"{out_dir}/rejects", partition_by=None)
    written["rejects"] = rejects

    parts = [rejects.select(reject_target().alias("target"), F.lit(0).alias("incoming"), F.lit(0).alias("written"),
                            F.lit(1).alias("rejected"))]
    for target in NODE_ORDER + g.EDGE_TARGETS:
        incoming = tenants if target == "Customer" else stored[TARGET_MODEL[target]]
        parts.append(incoming.select(F.lit(target).alias("target"), F.lit(1).alias("incoming"), F.lit(0).alias("written"),
                                     F.lit(0).alias("rejected")))
        parts.append(written[target].select(F.lit(target).alias("target"), F.lit(0).alias("incoming"),
                                            F.lit(1).alias("written"), F.lit(0).alias("rejected")))
    sums = reduce(lambda a, b: a.unionByName(b), parts).groupBy("target").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("incoming", "written", "rejected")]
    )
    targets = tenants.sparkSession.createDataFrame([(t,) for t in NODE_ORDER + g.EDGE_TARGETS], "target string")
    report = targets.join(sums, "target", "left").select(
        "target", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("incoming", "written", "rejected")]
    )
    return written, report


def rows_per_tenant(tables: dict[str, DataFrame], exports: dict[str, int]) -> DataFrame:
    """Nodes, edges and rejects of each tenant in ``exports`` (its number of export tables), 0 where there are none.

    An edge belongs to the tenant of the user it starts from.
    """
    spark = tables["rejects"].sparkSession
    owners = {
        "nodes": g.vertices({label: tables[label] for label in NODE_ORDER}).select(TENANT),
        "edges": reduce(DataFrame.unionByName, [tables[t].select(g.tenant_of_user(F.col("src")).alias(TENANT)) for t in g.EDGE_TARGETS]),
        "rejects": tables["rejects"].select(TENANT),
    }
    counts = reduce(DataFrame.unionByName, [df.select(TENANT, F.lit(kind).alias("kind")) for kind, df in owners.items()])
    counts = counts.groupBy(TENANT).agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in owners])
    listed = spark.createDataFrame(list(exports.items()), f"{TENANT} string, exports int")
    return listed.join(counts, TENANT, "left").select(
        TENANT, "exports", *[F.coalesce(F.col(kind), F.lit(0)).cast("long").alias(kind) for kind in owners])


EXPORT_ORDER = NODE_ORDER + g.EDGE_TARGETS


def export_graph(tables: dict[str, DataFrame], writer: BatchWriter, stats_dir: str, batch_rows: int = 200) -> DataFrame:
    """Deliver node tables (customers first), then edge tables, to ``writer`` in bounded batches.

    Timestamp columns are handed over as text; epoch-millisecond columns stay numbers.

    Returns rows delivered, writer calls and largest batch per target.
    """
    stats = [export_batches(stringify_timestamps(tables[t]), t, writer, f"{stats_dir}/{t}", batch_rows) for t in EXPORT_ORDER]
    report = delivery_report(reduce(lambda a, b: a.unionByName(b), stats))
    # Targets whose table is empty get no writer call, but still a row.
    targets = tables["Customer"].sparkSession.createDataFrame([(t,) for t in EXPORT_ORDER], "target string")
    return targets.join(report, "target", "left").select(
        "target",
        F.coalesce(F.col("rows_delivered"), F.lit(0)).cast("long").alias("rows_delivered"),
        F.coalesce(F.col("batches"), F.lit(0)).cast("long").alias("batches"),
        F.coalesce(F.col("max_batch_rows"), F.lit(0)).cast("long").alias("max_batch_rows"),
    )


def merge_node_snapshot(existing: DataFrame, incoming: DataFrame, out_path: str, key=("id",), match: str = "key") -> DataFrame:
    """Merge incoming nodes into an existing snapshot and write the result as a new table."""
    from coursegraph.operators.graph_merge import merge_nodes

    return write_table(merge_nodes(existing, incoming, key, match), out_path, partition_by=None)


def merge_edge_snapshot(existing: DataFrame, incoming: DataFrame, out_path: str) -> DataFrame:
    """Add incoming edges to an existing edge snapshot and write the result as a new table."""
    from coursegraph.operators.graph_merge import merge_edges

    return write_table(merge_edges(existing, incoming), out_path, partition_by=None)
