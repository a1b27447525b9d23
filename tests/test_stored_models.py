"""Models under lasting names, the load from them, and the load from tenant folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from coursegraph import jobs
from coursegraph.plans import stored_models
from coursegraph.plans.models import INTERACTION_MODELS, MODEL_NAMES, build_models
from coursegraph.sources.tables import TENANT
from tests.conftest import data
from tests.helpers import rows_of

JANUARY, FEBRUARY = "2024-01-01 00:00:00", "2024-02-01 00:00:00"


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_second_session_reads_details_as_stored_and_interactions_at_its_own_clock(spark, scratch_dir, dataset):
    src = jobs.exports(spark, data(dataset))
    stored_models.store_models(src, "models_a", f"{scratch_dir}/models", JANUARY)
    other = spark.newSession()
    got = stored_models.read_models(other, "models_a", FEBRUARY)
    january, february = build_models(src, JANUARY), build_models(src, FEBRUARY)
    for name in MODEL_NAMES:
        want = february[name] if name in INTERACTION_MODELS else january[name]
        assert got[name].columns == want.columns
        assert rows_of(got[name].collect()) == rows_of(want.collect()), name
    assert set(other.table("models_a.course_content_history").select("recency").distinct().toPandas().recency) <= set(range(1, 10))


def test_load_keeps_each_clock(spark):
    root = data("sf0.001")
    got = {(r.target, r.recency): r.n_rows for r in jobs.load_from_stored_models(spark, root, "models_b").collect()}
    want = {}
    for clock, targets in ((JANUARY, {"User": jobs.nodes_user, "Course": jobs.nodes_course, "Asset": jobs.nodes_asset}),
                           (FEBRUARY, {"IS_ENROLLED": jobs.edges_enrolled, "HAS_WATCHED": jobs.edges_watched})):
        for target, query in targets.items():
            want |= {(target, r.recency): r["count"] for r in query(spark, root, clock).groupBy("recency").count().collect()}
    assert {k: v for k, v in got.items() if k[1] is not None} == want
    assert {k[0] for k in got if k[1] is None} == {"Customer", "UserLanguage", "WORKS_AT", "SPEAKS", "HAS_RATED_COURSE", "HAS_RATED_ASSET"}


def test_missing_model_stops_the_load_before_it_writes(spark, scratch_dir):
    root = data("sf0.001")
    with pytest.raises(LookupError):
        jobs.load_stored_graph(spark, root, "models_absent", out_dir=f"{scratch_dir}/graph")
    stored_models.store_models(jobs.exports(spark, root), "models_c", f"{scratch_dir}/models")
    spark.sql("DROP VIEW models_c.asset_rating")
    with pytest.raises(LookupError, match="asset_rating"):
        jobs.load_stored_graph(spark, root, "models_c", out_dir=f"{scratch_dir}/graph")
    assert not os.path.exists(f"{scratch_dir}/graph")


def test_storing_again_replaces_models_but_no_other_table(spark, scratch_dir):
    src = jobs.exports(spark, data("sf0.001"))
    for run, clock in enumerate((FEBRUARY, JANUARY)):
        stored_models.store_models(src, "models_d", f"{scratch_dir}/{run}", clock)
    got = stored_models.read_models(spark, "models_d")["user_user_details"]
    assert rows_of(got.collect()) == rows_of(build_models(src, JANUARY)["user_user_details"].collect())
    spark.sql("DROP TABLE models_d.user_user_details")
    spark.range(3).write.saveAsTable("models_d.user_user_details")
    with pytest.raises(ValueError):
        stored_models.store_models(src, "models_d", f"{scratch_dir}/2")
    assert spark.table("models_d.user_user_details").count() == 3


@pytest.fixture()
def folders(spark, scratch_dir):
    """Made-up tenants: one named by digits, one with capitals, one with a partitioned table, one without users."""
    made = {"007": [(1, 1), (2, 0)], "Acme": [(1, 0)], "parts": [(5, 0), (6, 1)]}
    for tenant, rows in made.items():
        df = spark.createDataFrame([(i, m, 1) for i, m in rows], "idst long, can_manage_subordinates int, valid int").withColumn(
            "register_date", F.lit(JANUARY).cast("timestamp"))
        writer = df.write.partitionBy("valid") if tenant == "parts" else df.write
        writer.parquet(f"{scratch_dir}/{tenant}/core_user.parquet")
    views = spark.createDataFrame([(1, 9, 1), (1, 9, 2), (None, 9, 3)], "idUser long, idContent long, viewed long")
    for tenant in ("007", "bare"):
        views.write.parquet(f"{scratch_dir}/{tenant}/app7020_content_history.parquet")
    return {t: f"{scratch_dir}/{t}" for t in ("007", "Acme", "parts", "bare")}


def test_tenant_folders_load_on_their_own(spark, folders):
    tenants = spark.createDataFrame([("007", "a"), ("Acme", "b"), ("idle", "c")], "customer_id string, name string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in ("region_name", "size", "category")])
    rows = lambda found: {r[TENANT]: tuple(r)[1:] for r in jobs.load_tenant_folders(spark, found, tenants, env="t").collect()}
    got = rows(folders)
    # 007: a customer and two users; its views reach no asset, or have no user and are dropped as not repeated.
    assert got == {"007": (2, 3, 2, 2), "Acme": (1, 2, 1, 0), "parts": (1, 2, 0, 2), "bare": (1, 0, 0, 2)}
    assert spark.table("`Acme_t_core_user_parquet`").count() == 1
    assert sorted(r.idst for r in spark.table("parts_t_core_user_parquet").collect()) == [5, 6]
    fewer = rows({t: f for t, f in folders.items() if t != "parts"})
    assert fewer == {t: r for t, r in got.items() if t != "parts"}
    with open(f"{folders['bare']}/core_user.parquet", "w") as damaged:
        damaged.write("not a table")
    with pytest.raises(Exception):
        rows(folders)
