"""The rating model beats the mean on held-out pairs when ratings carry a signal."""

from __future__ import annotations

from pyspark.sql import functions as F

from coursegraph.plans import rating_model
from coursegraph.sources.tables import source_schema


def test_learns_signal(spark):
    # Made-up ratings: users who complete courses rate higher; a few votes are out of range or NULL.
    users = spark.range(400).select(F.col("id").alias("idUser"), (F.col("id") % 2).alias("completer"))
    items = spark.range(30).select(F.col("id").alias("idCourse"))
    pairs = users.join(items, F.pmod(F.col("idUser") + F.col("idCourse"), F.lit(3)) == 0)
    votes = pairs.select(
        F.lit("c1").alias("customer_name"), "idUser", "idCourse",
        F.when(F.col("idUser") == 7, F.lit(None)).otherwise(
            (F.lit(2) + F.col("completer") * 2 + F.pmod(F.col("idCourse"), F.lit(2))).cast("int")).alias("rating"),
    )
    enrol = pairs.select(F.lit("c1").alias("customer_name"), "idUser", "idCourse",
                         F.when(F.col("completer") == 1, F.lit(2)).otherwise(F.lit(1)).cast("int").alias("status"),
                         F.lit(1700000000000).alias("last_update"))
    no_assets = spark.createDataFrame([], source_schema("app7020_content_rating"))
    no_views = spark.createDataFrame([], source_schema("app7020_content_history"))
    report = {r.model: r for r in rating_model.evaluate(votes, no_assets, enrol, no_views).collect()}
    assert report["linear_regression"].rmse < 0.7 * report["training_mean"].rmse
    assert report["linear_regression"].n_test > 0


def test_features_are_built_once(spark, monkeypatch):
    # Made-up ratings of twenty users for ten courses.
    votes = spark.createDataFrame([("c1", u, i, 1 + (u + i) % 5) for u in range(20) for i in range(10)],
                                  "customer_name string, idUser long, idCourse long, rating int")
    empty = [spark.createDataFrame([], source_schema(kind))
             for kind in ("app7020_content_rating", "learning_courseuser", "app7020_content_history")]
    trained_on, fit = [], rating_model.fit
    monkeypatch.setattr(rating_model, "fit", lambda described: trained_on.append(described) or fit(described))
    report = rating_model.evaluate(votes, *empty).collect()
    assert {r.n_train + r.n_test for r in report} == {200}
    plan = trained_on[0]._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
