"""Conformed models under lasting catalog names, and the graph load that reads them there.

A transform run stores the detail models as tables, scored at its own clock, and
defines the interaction models as views over the exports. Another session then
loads the graph from these eight names. Details keep the recency of the run that
stored them; interactions are scored when they are read: at the current time by
the views themselves, or at the clock that a reader gives ``read_models``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegraph.functions.recency import EXPORT_CLOCK, recency_from_millis, recency_sql
from coursegraph.plans import models as m
from coursegraph.sources.catalog import quoted, source_sql
from coursegraph.sources.sinks import scan_models, write_table
from coursegraph.sources.tables import TENANT, Exports

# Export columns behind the columns of each interaction model.
INTERACTION_COLUMNS = {
    "course_content_history": {"user_id": "idUser", "item_id": "idCourse", "status": "status", "timestamp": "last_update"},
    "asset_content_history": {"user_id": "idUser", "item_id": "idContent", "timestamp": "viewed"},
    "course_rating": {"user_id": "idUser", "item_id": "idCourse", "rating": "rating"},
    "asset_rating": {"user_id": "idUser", "item_id": "idContent", "rating": "rating"},
}
SCORED_ON_READ = ("course_content_history", "asset_content_history")


def interaction_sql(exports: Exports, name: str, min_rows: int = 2) -> str:
    """The view of one interaction model: distinct rows, for histories only those of repeat users, scored at the current time."""
    columns = INTERACTION_COLUMNS[name]
    rows = (f"SELECT DISTINCT {', '.join(f'{old} AS {new}' for new, old in columns.items())}, {TENANT} "
            f"FROM ({source_sql(exports, m.MODEL_SOURCES[name])})")
    if name not in SCORED_ON_READ:
        return rows
    age = "unix_seconds(current_timestamp()) - CAST(floor(timestamp / 1000) AS BIGINT)"
    return (f"WITH rows AS ({rows}), repeaters AS (SELECT {TENANT}, user_id FROM rows WHERE user_id IS NOT NULL "
            f"GROUP BY {TENANT}, user_id HAVING count(*) >= {min_rows}) "
            f"SELECT {', '.join(columns)}, {recency_sql(age)} AS recency, {TENANT} FROM rows LEFT SEMI JOIN repeaters USING ({TENANT}, user_id)")


def _name_table(spark: SparkSession, name: str, path: str, df: DataFrame) -> None:
    """Point the catalog name at the table stored under ``path``, in place of the one it stood for."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not a stored model; it is left as it is")
        spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({TENANT}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)


def store_models(exports: Exports, database: str, out_dir: str, as_of=EXPORT_CLOCK) -> dict[str, DataFrame]:
    """Store all eight models in ``database`` and return them by name.

    The new tables are written in full before any name changes, so readers
    find the earlier run's models until then.
    """
    spark = exports.spark
    built = m.build_models(exports, as_of)
    stored = {name: write_table(built[name], f"{out_dir}/{name}", partition_by=TENANT) for name in m.DETAIL_MODELS}
    views = {name: interaction_sql(exports, name) for name in m.INTERACTION_MODELS}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name, df in stored.items():
        _name_table(spark, f"{quoted(database)}.{name}", f"{out_dir}/{name}", df)
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{name} AS {query}")
    return {name: spark.table(f"{quoted(database)}.{name}") for name in m.MODEL_NAMES}


def read_models(spark: SparkSession, database: str, as_of=EXPORT_CLOCK) -> dict[str, DataFrame]:
    """The eight stored models, with interactions scored at ``as_of``; stops if the database or a model is missing."""
    if not spark.catalog.databaseExists(quoted(database)):
        raise LookupError(f"no database {database}; store the models first")
    names = {name: f"{quoted(database)}.{name}" for name in m.MODEL_NAMES}
    found = scan_models(spark, list(names.values()))
    models = {name: found[full] for name, full in names.items()}
    for name in SCORED_ON_READ:
        models[name] = models[name].withColumn("recency", recency_from_millis(F.col("timestamp"), as_of))
    return models


def recency_of_targets(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of every node and edge table by recency (NULL for tables without one): ``target``, ``recency``, ``n_rows``."""
    parts = [df.select(F.lit(target).alias("target"), F.col("recency") if "recency" in df.columns else F.lit(None).cast("int").alias("recency"))
             for target, df in tables.items() if target != "rejects"]
    return reduce(DataFrame.unionByName, parts).groupBy("target", "recency").agg(F.count(F.lit(1)).alias("n_rows"))
