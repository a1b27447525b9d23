"""Writing results: partitioned tables, views, and bounded-batch delivery to outside stores.

Tables are always written to a new folder and read back from it, so a job
never overwrites a path it is reading. Partitioned writes are rebalanced on
the partition column first: adaptive execution then splits a tenant that
holds a large share of the rows over several tasks instead of one, while
keeping the number of files per tenant bounded.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursegraph.sources.tables import TENANT

# Largest number of rows handed to an outside writer in one call.
DEFAULT_BATCH_ROWS = 200


def write_table(df: DataFrame, path: str, partition_by: str | None = TENANT) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` (partitioned by ``partition_by``) and read it back."""
    spark = df.sparkSession
    writer_df = df.hint("rebalance", partition_by) if partition_by else df
    writer = writer_df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    # The known schema keeps tenant names text and lets tables without rows be read.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a view recomputed on every read, and return it by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def scan_models(spark: SparkSession, names: list[str]) -> dict[str, DataFrame]:
    """Read whole models back by name, failing before anything is read if one is missing."""
    missing = [n for n in names if not spark.catalog.tableExists(n)]
    if missing:
        raise LookupError(f"models missing from the catalog: {', '.join(missing)}")
    return {n: spark.table(n) for n in names}


BatchWriter = Callable[[str, str, list[dict]], None]

DELIVERY_SCHEMA = T.StructType([T.StructField("target", T.StringType()), T.StructField("rows", T.LongType())])


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder given as a plain path, a ``file:`` URI or another URI."""
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), os.path.abspath(folder)


class JsonLinesWriter:
    """Idempotent writer of row batches as JSON-lines files ``<folder>/<target>/<batch_id>.jsonl``.

    ``folder`` may be a local path or any URI Arrow's file systems understand
    (``file:``, ``hdfs://``, ``s3://``); it must be reachable from every
    executor. A batch is written under a temporary name and moved into place,
    and a retried task rewrites the same file, so each row is stored exactly once.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, target: str, batch_id: str, rows: list[dict]) -> None:
        fs, base = _filesystem(self.folder)
        directory = f"{base.rstrip('/')}/{target}"
        fs.create_dir(directory, recursive=True)
        final = f"{directory}/{batch_id}.jsonl"
        partial = f"{final}.partial"
        payload = "".join(json.dumps(row, default=str, ensure_ascii=False) + "\n" for row in rows)
        with fs.open_output_stream(partial) as out:
            out.write(payload.encode("utf-8"))
        fs.move(partial, final)


def _ship_by_value(obj) -> None:
    """Send this package's writer classes to Python workers by value.

    Workers then need no copy of the package on their path; writers from
    other modules are shipped as the caller arranged.
    """
    module = sys.modules.get(type(obj).__module__)
    if module is not None and module.__name__.startswith("coursegraph."):
        cloudpickle.register_pickle_by_value(module)


def export_batches(df: DataFrame, target: str, writer: BatchWriter, stats_path: str,
                   batch_rows: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Hand every row of ``df`` to ``writer`` in batches of at most ``batch_rows``, from the executors.

    Each task slices its Arrow batches into bounded chunks and calls
    ``writer(target, batch_id, rows)``; batch ids are stable per partition
    and chunk, so a retried task repeats the same calls and an idempotent
    writer stores each row once. One ``(target, rows)`` record per call is
    written to ``stats_path`` and returned; nothing passes through the driver.
    """

    _ship_by_value(writer)

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        n = 0
        for rb in batches:
            for offset in range(0, rb.num_rows, batch_rows):
                chunk = rb.slice(offset, batch_rows)
                writer(target, f"{part:05d}-{n:06d}", chunk.to_pylist())
                n += 1
                yield pa.RecordBatch.from_pydict(
                    {"target": [target], "rows": [chunk.num_rows]},
                    schema=pa.schema([("target", pa.string()), ("rows", pa.int64())]),
                )

    df.mapInArrow(deliver, DELIVERY_SCHEMA).write.mode("errorifexists").parquet(stats_path)
    return df.sparkSession.read.parquet(stats_path)


def delivery_report(stats: DataFrame) -> DataFrame:
    """Rows delivered, writer calls and largest batch per target."""
    return stats.groupBy("target").agg(
        F.sum("rows").cast("long").alias("rows_delivered"),
        F.count(F.lit(1)).alias("batches"),
        F.max("rows").cast("long").alias("max_batch_rows"),
    )
