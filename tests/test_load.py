"""The storing runs: the graph load agrees with the graph queries and reruns identically."""

from __future__ import annotations

from pyspark.sql import functions as F

from coursegraph import jobs
from coursegraph.plans import materialize, models
from coursegraph.sources.tables import Exports
from tests.conftest import data
from tests.helpers import rows_of

QUERY_OF_TARGET = {
    "Customer": jobs.nodes_customer, "User": jobs.nodes_user, "UserLanguage": jobs.nodes_language,
    "Course": jobs.nodes_course, "Asset": jobs.nodes_asset, "WORKS_AT": jobs.edges_works_at,
    "SPEAKS": jobs.edges_speaks, "IS_ENROLLED": jobs.edges_enrolled, "HAS_WATCHED": jobs.edges_watched,
    "HAS_RATED_COURSE": jobs.edges_rated_course, "HAS_RATED_ASSET": jobs.edges_rated_asset,
}


def test_load_report_matches_graph_queries(spark, scratch_dir):
    root = data("odd")
    report = {r.target: r for r in jobs.load_knowledge_graph(spark, root, out_dir=f"{scratch_dir}/g").collect()}
    assert set(report) == set(QUERY_OF_TARGET)
    rejects = jobs.graph_rejects(spark, root, out_dir=f"{scratch_dir}/r")
    assert rows_of(spark.read.parquet(f"{scratch_dir}/r/rejects").collect()) == rows_of(rejects.collect())
    assert spark.read.parquet(f"{scratch_dir}/r/nodes/User").count() == report["User"].written
    rejects = rejects.select(materialize.reject_target().alias("target"))
    rejected = {r.target: r["count"] for r in rejects.groupBy("target").count().collect()}
    for target, query in QUERY_OF_TARGET.items():
        assert report[target].written == query(spark, root).count(), target
        assert report[target].rejected == rejected.get(target, 0), target


def test_second_load_writes_the_same_tables(spark, scratch_dir):
    src = Exports(spark, data("sf0.001"))
    first, _ = materialize.load_knowledge_graph(models.build_models(src), src.tenants(), f"{scratch_dir}/one")
    second, _ = materialize.load_knowledge_graph(models.build_models(src), src.tenants(), f"{scratch_dir}/two")
    for target in first:
        assert rows_of(first[target].collect()) == rows_of(second[target].collect()), target


def test_model_build_counts_rows_per_tenant(spark, scratch_dir):
    src = Exports(spark, data("sf0.001"))
    stored, counts = materialize.build_conformed_models(src, f"{scratch_dir}/m", view_prefix="case_")
    got = {(r.model, r.customer_name): r.n_rows for r in counts.collect()}
    for name in models.MODEL_NAMES:
        per_tenant = stored[name].groupBy("customer_name").count().collect()
        assert {(name, r.customer_name): r["count"] for r in per_tenant} == {k: v for k, v in got.items() if k[0] == name}
    assert spark.table("case_course_rating").count() == stored["course_rating"].count()
    assert stored["user_user_details"].where(F.col("customer_name").isNull()).count() == 0


def test_tables_that_no_tenant_has_add_nothing(spark, scratch_dir):
    src = Exports(spark, data("sf0.001"))
    for kind in ("core_user", "core_setting_user", "learning_course"):
        renamed = src.table(kind).withColumn("customer_name", F.regexp_replace("customer_name", "^c2$", "007"))
        renamed.write.parquet(f"{scratch_dir}/{kind}.parquet")
    src.tenants().write.parquet(f"{scratch_dir}/tenants.parquet")
    report = {r.target: r.written for r in jobs.load_knowledge_graph(spark, scratch_dir).collect()}
    assert report["User"] > 0 and report["Asset"] == report["IS_ENROLLED"] == 0
    assert jobs.latest_enrolments(spark, scratch_dir).count() == 0
    users = jobs.user_user_details(spark, scratch_dir)
    assert users.where("customer_name = '007'").count() > 0 and users.schema["customer_name"].dataType.typeName() == "string"


def test_estimated_viewers_are_close_for_every_asset(spark):
    root = data("sf0.1")
    exact = Exports(spark, root).table("app7020_content_history").groupBy("customer_name", F.col("idContent").alias("asset_id")).agg(
        F.count_distinct("idUser").alias("exact"))
    both = jobs.approx_distinct_viewers(spark, root).join(exact, ["customer_name", "asset_id"])
    assert both.count() > 0 and both.where("abs(viewers - exact) > 0.1 * exact").count() == 0
