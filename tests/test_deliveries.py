"""Successive deliveries: replaying them with stops in between, and the trend of the declared checks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from coursegraph import jobs
from coursegraph.plans import deliveries, graph, models, quality
from coursegraph.sources.tables import SOURCE_KINDS, TENANT, Exports, conform
from tests.conftest import data
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def archive(spark):
    """All deliveries of three tenants; c9 delivers twice in a day."""
    rows = jobs._archive(spark, data("sf0.001"))
    return rows.where(F.col(TENANT).isin("c2", "c9", "c12")).repartition(4).cache()


@pytest.fixture(scope="module")
def tenants(spark):
    return jobs.exports(spark, data("sf0.001")).tenants()


def one_delivery(archive, tenant, time):
    rows = archive.where((F.col(TENANT) == tenant) & (F.col("delivered_at") == time))
    return {kind: conform(rows.where(F.col("source_table") == kind), kind) for kind in SOURCE_KINDS}


def test_replay_equals_comparing_separate_graphs_and_survives_stops(spark, archive, tenants, scratch_dir, monkeypatch):
    whole = deliveries.replay(archive, tenants, f"{scratch_dir}/whole").collect()

    state = f"{scratch_dir}/stopped"
    early = archive.where("delivered_at < 1700000000000")  # what had arrived by then
    deliveries.replay(early, tenants, state, max_steps=1)
    take_up = deliveries._take_up

    def cut_short(*args):
        take_up(*args)
        raise RuntimeError("stopped before the delivery was entered")

    monkeypatch.setattr(deliveries, "_take_up", cut_short)
    with pytest.raises(RuntimeError):
        deliveries.replay(archive, tenants, state)
    monkeypatch.undo()
    resumed = deliveries.replay(archive, tenants, state)
    assert rows_of(resumed.collect()) == rows_of(whole)
    assert rows_of(deliveries.replay(archive, tenants, state).collect()) == rows_of(whole)

    times = sorted(r.delivered_at for r in archive.where(F.col(TENANT) == "c9").select("delivered_at").distinct().collect())
    before, want = Counter(), []
    for time in times:
        exports = Exports(spark, folders={}, overrides=one_delivery(archive, "c9", time), tenants=tenants)
        edges = graph.all_edges(graph.build_graph(models.build_models(exports, time // 1000), tenants).edges)
        now = rows_of(edges.collect())
        for kind in {e[2] for e in now | before}:
            count = lambda edges: sum(e[2] == kind for e in edges)
            want.append(("c9", time, kind, count(now - before), count(before - now), count(now & before)))
        before = now
    assert rows_of(r for r in whole if r[TENANT] == "c9") == rows_of(want)
    current = deliveries.current_edges(spark, state).where(F.col(TENANT) == "c9").drop(TENANT)
    assert rows_of(current.collect()) == before


def test_delivery_older_than_the_last_is_refused(spark, archive, tenants, scratch_dir):
    last = archive.where(F.col(TENANT) == "c12").agg(F.max("delivered_at")).first()[0]
    one = archive.where(F.col(TENANT) == "c12")
    deliveries.replay(one.where(F.col("delivered_at") == last), tenants, scratch_dir)
    with pytest.raises(ValueError, match="c12"):
        deliveries.replay(one, tenants, scratch_dir)


def test_trend_equals_checking_each_delivery(spark, archive):
    got = deliveries.check_trend(archive).collect()
    before, want, last = {}, [], None
    for tenant, time in sorted(tuple(r) for r in archive.select(TENANT, "delivered_at").distinct().collect()):
        if tenant == "c2":
            continue
        before, last = (before if tenant == last else {}), tenant
        tables = one_delivery(archive, tenant, time)
        sizes = {kind: df.count() for kind, df in tables.items()}
        found = {}
        for r in quality.check_source_quality(tables).collect():
            rule = (r.table_name, r.column_name, r.check_name)
            found[rule], old = r.failures, before.get(rule)
            trend = None if old is None or r.failures is None else "same" if r.failures == old else "better" if r.failures < old else "worse"
            want.append((tenant, time, *rule, sizes[r.table_name], r.failures, r.status, old, trend))
        before = found
    assert rows_of(r for r in got if r[TENANT] != "c2") == rows_of(want)
    assert {r.trend for r in got} >= {None, "same", "worse"}
