"""Round trips of the writers, the catalog registration and the graph export."""

from __future__ import annotations

import json
import os

import pytest

from pyspark.sql import functions as F

from coursegraph import jobs
from coursegraph.plans.materialize import EXPORT_ORDER, NODE_ORDER
from coursegraph.sources.sinks import JsonLinesWriter, delivery_report, export_batches, scan_models, write_table
from coursegraph.sources.tables import SOURCE_KINDS, TENANT, Exports
from tests.conftest import data
from tests.helpers import rows_of


def test_export_delivers_every_row_once_in_bounded_batches(spark, scratch_dir):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("k")).repartition(3)
    stats = export_batches(df, "Thing", JsonLinesWriter(f"{scratch_dir}/out"), f"{scratch_dir}/stats", batch_rows=64)
    report = delivery_report(stats).first()
    assert report.rows_delivered == 1000 and report.max_batch_rows <= 64
    delivered = []
    folder = f"{scratch_dir}/out/Thing"
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            delivered += [json.loads(line)["id"] for line in fh]
    assert sorted(delivered) == list(range(1000))
    assert report.batches == len(os.listdir(folder))


def test_writer_accepts_file_uris(spark, scratch_dir):
    writer = JsonLinesWriter(f"file:{scratch_dir}/uri")
    writer("Thing", "00000-000000", [{"id": 1}, {"id": 2}])
    with open(f"{scratch_dir}/uri/Thing/00000-000000.jsonl", encoding="utf-8") as fh:
        assert [json.loads(line)["id"] for line in fh] == [1, 2]


def test_scan_models_stops_when_one_is_missing(spark):
    spark.range(3).createOrReplaceTempView("model_present")
    with pytest.raises(LookupError):
        scan_models(spark, ["model_present", "model_absent"])
    assert scan_models(spark, ["model_present"])["model_present"].count() == 3


def test_partitioned_table_reads_back(spark, scratch_dir):
    src = Exports(spark, data("sf0.001")).table("core_user")
    back = write_table(src, f"{scratch_dir}/users", partition_by=TENANT)
    assert rows_of(back.collect()) == rows_of(src.collect())


def test_tenant_folders_equal_combined_layout(spark, scratch_dir):
    root = data("sf0.001")
    combined = Exports(spark, root)
    tenants = [r[0] for r in combined.table("core_user").select(TENANT).distinct().collect()]
    folders = {}
    for t in tenants:
        folders[t] = f"{scratch_dir}/customer_{t}"
        for kind in SOURCE_KINDS:
            part = combined.table(kind).where(F.col(TENANT) == t).drop(TENANT)
            if part.count():
                part.write.parquet(f"{folders[t]}/{kind}.parquet")
    split = Exports(spark, folders=folders)
    for kind in SOURCE_KINDS:
        assert rows_of(split.table(kind).collect()) == rows_of(combined.table(kind).collect())


def test_graph_export_stores_each_row_once_after_repeated_tasks(spark, scratch_dir):
    class InterruptedWriter(JsonLinesWriter):
        """Delivers every batch twice, as when a task dies halfway through a batch and is run again."""

        def __call__(self, target, batch_id, rows):
            super().__call__(target, batch_id, rows[: len(rows) // 2])
            super().__call__(target, batch_id, rows)

    report = {r.target: r for r in jobs.export_graph_batches(
        spark, data("sf0.001"), out_dir=scratch_dir, writer=InterruptedWriter(f"{scratch_dir}/store"), batch_rows=50).collect()}
    assert list(report) and set(report) == set(EXPORT_ORDER)
    for target in EXPORT_ORDER:
        kind = "nodes" if target in NODE_ORDER else "edges"
        table = spark.read.parquet(f"{scratch_dir}/graph/{kind}/{target}")
        key = "id" if kind == "nodes" else "src"
        stored = [r[0] for r in spark.read.json(f"{scratch_dir}/store/{target}").select(key).collect()]
        assert sorted(stored) == sorted(r[0] for r in table.select(key).collect()), target
        assert report[target].rows_delivered == len(stored) and report[target].max_batch_rows <= 50
        assert report[target].batches == len(os.listdir(f"{scratch_dir}/store/{target}"))
