"""Successive full deliveries of tenants' exports: what each changes in the graph, and how data quality moves.

The archive holds the rows of all deliveries: ``customer_name``, ``delivered_at``
(epoch milliseconds), ``source_table``, then the columns of every export kind.

``replay`` takes up each tenant's deliveries in order of arrival. One step handles
the next delivery of every tenant that has one waiting, stores the edges of the
tenant's new graph and what differs from the one before, and then enters the
deliveries in a log. A step cut short is not in the log: the next run takes it
up again in a folder of its own, so no delivery is lost or counted twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursegraph.functions.recency import floor_div
from coursegraph.plans import graph, models, quality
from coursegraph.sources.sinks import write_table
from coursegraph.sources.tables import SOURCE_KINDS, TENANT, Exports, conform, try_read_parquet

LOG_SCHEMA = f"{TENANT} string, delivered_at long, step string"
CHANGES_SCHEMA = f"{TENANT} string, delivered_at long, rel_type string, added long, removed long, kept long"
EDGE = ["src", "dst", "rel_type", *graph.EDGE_PROPERTIES]


def _log(spark: SparkSession, state_dir: str) -> list:
    """Deliveries taken up so far: their tenant, time and step."""
    if try_read_parquet(spark, f"{state_dir}/log") is None:
        return []
    return spark.read.schema(LOG_SCHEMA).parquet(f"{state_dir}/log").collect()


def _by_tenant(values: dict[str, int]) -> Column:
    """The value of the row's tenant."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col(TENANT)]


def _edges(spark: SparkSession, steps: dict[str, str], state_dir: str) -> DataFrame:
    """Edges of the tenants' graphs, each from the step named for it."""
    schema = f"{', '.join(f'{c} string' for c in EDGE[:3])}, {', '.join(f'{c} int' for c in EDGE[3:])}, {TENANT} string"
    parts = [spark.createDataFrame([], schema)]
    for step in sorted(set(steps.values())):
        tenants = [t for t, s in steps.items() if s == step]
        parts.append(spark.read.schema(schema).parquet(f"{state_dir}/steps/{step}/edges").where(F.col(TENANT).isin(tenants)))
    return reduce(DataFrame.unionByName, parts)


def _take_up(archive: DataFrame, tenants: DataFrame, state_dir: str, step: str, times: dict[str, int], before: dict[str, str]) -> None:
    """Build and store the graphs of one delivery per tenant, and how they differ from the tenants' graphs before."""
    folder = f"{state_dir}/steps/{step}"
    rows = archive.where(F.col("delivered_at").isin(sorted(set(times.values()))) & F.col(TENANT).isin(list(times)))
    rows = write_table(rows.where(F.col("delivered_at") == _by_tenant(times)), f"{folder}/rows", partition_by="source_table")
    tables = {kind: conform(rows.where(F.col("source_table") == kind), kind) for kind in SOURCE_KINDS}
    exports = Exports(archive.sparkSession, folders={}, overrides=tables, tenants=tenants)
    built = graph.build_graph(models.build_models(exports, floor_div(_by_tenant(times), 1000)), tenants)
    edges = graph.all_edges(built.edges).withColumn(TENANT, graph.tenant_of_user(F.col("src")))
    new = write_table(edges, f"{folder}/edges", partition_by=TENANT).withColumn("new", F.lit(True))
    old = _edges(archive.sparkSession, before, state_dir).withColumn("new", F.lit(False))
    both = new.unionByName(old).groupBy(TENANT, *EDGE).agg(F.bool_or("new").alias("now"), F.bool_or(~F.col("new")).alias("then"))
    changes = both.groupBy(TENANT, "rel_type").agg(
        F.count_if(F.col("now") & ~F.col("then")).alias("added"),
        F.count_if(~F.col("now") & F.col("then")).alias("removed"),
        F.count_if(F.col("now") & F.col("then")).alias("kept"))
    changes.select(TENANT, _by_tenant(times).alias("delivered_at"), "rel_type", "added", "removed", "kept").write.parquet(f"{folder}/changes")


def replay(archive: DataFrame, tenants: DataFrame, state_dir: str, max_steps: int | None = None) -> DataFrame:
    """Take up all deliveries that ``state_dir`` does not know yet; added, removed and kept edges of every delivery so far.

    Edges are equal if their ends, type and properties are. Recency is scored at
    each delivery's own time. ``max_steps`` ends the run earlier; the next one goes on from there. A delivery older than
    one already taken up for its tenant is refused, as later graphs were compared without it.
    """
    spark = archive.sparkSession
    done = {(r[TENANT], r.delivered_at): r.step for r in _log(spark, state_dir)}
    last = {tenant: (time, step) for (tenant, time), step in sorted(done.items())}
    arrived = sorted(tuple(r) for r in archive.select(TENANT, "delivered_at").distinct().collect())  # names of deliveries, no rows
    waiting: dict[str, list[int]] = {}
    for tenant, time in arrived:
        if (tenant, time) not in done:
            if tenant in last and time < last[tenant][0]:
                raise ValueError(f"the delivery of {tenant} at {time} came after a later one; replay into a new folder")
            waiting.setdefault(tenant, []).append(time)
    steps = max((len(times) for times in waiting.values()), default=0)
    for number in range(steps if max_steps is None else min(steps, max_steps)):
        times = {tenant: ahead[number] for tenant, ahead in waiting.items() if number < len(ahead)}
        step = uuid.uuid4().hex
        _take_up(archive, tenants, state_dir, step, times, {t: last[t][1] for t in times if t in last})
        entries = [(tenant, time, step) for tenant, time in times.items()]
        # One file, which is there as a whole or not at all.
        spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state_dir}/log")
        done |= {(tenant, time): step for tenant, time, _ in entries}
        last |= {tenant: (time, step) for tenant, time, _ in entries}
    if not done:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    return spark.read.schema(CHANGES_SCHEMA).parquet(*[f"{state_dir}/steps/{s}/changes" for s in sorted(set(done.values()))])


def current_edges(spark: SparkSession, state_dir: str) -> DataFrame:
    """The edges of every tenant's graph after its latest delivery."""
    last = {r[TENANT]: r.step for r in sorted(_log(spark, state_dir), key=lambda r: r.delivered_at)}
    return _edges(spark, last, state_dir)


def check_trend(archive: DataFrame) -> DataFrame:
    """Failures of every declared rule in every delivery, beside those of the tenant's delivery before.

    Every delivery is checked as if it were a tenant of its own, so one pass
    over the archive covers all of them.
    """
    delivery = F.concat_ws(":", "delivered_at", TENANT)
    named = archive.withColumn(TENANT, delivery)
    report = quality.check_source_quality({kind: conform(named.where(F.col("source_table") == kind), kind) for kind in SOURCE_KINDS})
    sizes = named.groupBy(TENANT, F.col("source_table").alias("table_name")).agg(F.count(F.lit(1)).alias("n_rows"))
    rule = Window.partitionBy(TENANT, "table_name", "column_name", "check_name").orderBy("delivered_at")
    change = F.col("failures") - F.col("previous_failures")
    return report.join(sizes, [TENANT, "table_name"], "left").select(
        F.regexp_extract(TENANT, r"(?s)^-?\d+:(.*)$", 1).alias(TENANT), F.substring_index(TENANT, ":", 1).cast("long").alias("delivered_at"),
        "table_name", "column_name", "check_name", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "failures", "status",
    ).withColumn("previous_failures", F.lag("failures").over(rule)).withColumn(
        "trend", F.when(change < 0, "better").when(change > 0, "worse").when(change == 0, "same"))
