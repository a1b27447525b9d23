"""Current state of every enrolment, maintained while enrolment updates stream in.

Distinct update rows are kept by Spark's streaming de-duplication state, and
a streaming aggregation per (tenant, user, course) carries the latest update
(greatest ``last_update``, ties to the greater status, NULL lowest) and the
number of distinct updates. In update mode each micro-batch emits only the
keys it changed, with their complete new values; those rows are merged into
the state table by key, so a late row with an older time never overwrites a
newer state and a duplicate arriving later changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursegraph.sources.tables import TENANT
from coursegraph.streaming.source import export_stream, latest_per_key, read_batches, run_until_caught_up, write_batch

STATE_KEYS = [TENANT, "user_id", "course_id"]
STATE_SCHEMA = T.StructType(
    [
        T.StructField(TENANT, T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("course_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("last_update", T.LongType()),
        T.StructField("n_updates", T.LongType()),
    ]
)


def enrolment_updates(enrolments: DataFrame) -> DataFrame:
    """Per-key latest state of a (streaming or static) enrolment frame."""
    rows = (
        enrolments.where(F.col("idUser").isNotNull() & F.col("idCourse").isNotNull())
        .select(TENANT, F.col("idUser").alias("user_id"), F.col("idCourse").alias("course_id"), "status", "last_update")
        .dropDuplicates()
    )
    return rows.groupBy(*STATE_KEYS).agg(
        F.max(F.struct("last_update", "status")).alias("_latest"), F.count(F.lit(1)).alias("n_updates")
    ).select(*STATE_KEYS, F.col("_latest.status").alias("status"), F.col("_latest.last_update").alias("last_update"),
             "n_updates")


def current_enrolments(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state table: for each key the values written by the latest batch that changed it."""
    return latest_per_key(read_batches(spark, state_dir, STATE_SCHEMA), STATE_KEYS).select(*STATE_SCHEMA.fieldNames())


def upsert_enrolments(spark: SparkSession, location: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every arrived enrolment file into the state table under ``out_dir`` and return the current state."""
    state_dir = f"{out_dir}/state"
    updates = enrolment_updates(export_stream(spark, location, "learning_courseuser", max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*STATE_SCHEMA.fieldNames()), state_dir, batch_id)

    run_until_caught_up(updates, merge, checkpoint, output_mode="update")
    return current_enrolments(spark, state_dir)


def compact(spark: SparkSession, state_dir: str, out_path: str) -> DataFrame:
    """Write the current state as one plain table (for readers that do not merge batches)."""
    current_enrolments(spark, state_dir).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
