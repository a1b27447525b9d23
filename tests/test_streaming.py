"""Streams fed file by file, stopped and restarted, end equal to the batch answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from coursegraph.plans import activity
from coursegraph.sources.tables import Exports
from coursegraph.streaming import enrolment_state
from tests.conftest import data
from tests.helpers import rows_of


def _arrive(df, folder: str, kind: str, parts: int, start: int = 0) -> None:
    """Write ``df`` as ``parts`` files named in arrival order into ``folder/<kind>.parquet``."""
    target = f"{folder}/{kind}.parquet"
    os.makedirs(target, exist_ok=True)
    ordered = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp-{kind}-{start + i}")
        produced = [f for f in os.listdir(f"{folder}/tmp-{kind}-{start + i}") if f.endswith(".parquet")]
        for name in produced:
            os.replace(f"{folder}/tmp-{kind}-{start + i}/{name}", f"{target}/{start + i:04d}-{name}")


def test_enrolment_upsert_survives_restart_and_late_duplicates(spark, scratch_dir):
    src = Exports(spark, data("sf0.001"))
    rows = src.table("learning_courseuser")
    arrivals, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _arrive(rows, arrivals, "learning_courseuser", 3)
    enrolment_state.upsert_enrolments(spark, arrivals, out, ck, max_files_per_trigger=1)
    # later: the same rows arrive again (duplicates) plus nothing new; a restart must change nothing
    _arrive(rows.limit(50), arrivals, "learning_courseuser", 1, start=3)
    final = enrolment_state.upsert_enrolments(spark, arrivals, out, ck, max_files_per_trigger=1)
    assert rows_of(final.collect()) == rows_of(activity.latest_enrolments(rows).collect())
