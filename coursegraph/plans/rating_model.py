"""A learned model of how a user rates a course or an asset, to rank recommendations.

Examples are the valid ratings (1 to 5) of courses and assets, one per
(tenant, user, item) with repeated votes averaged. A fixed hash of the pair
puts it in the training or the held-out split, so the split is reproducible
and needs no shuffle. Features come from all interaction tables:

* user and item rating means and counts, from training ratings only;
* user activity: enrolments, completions, distinct views;
* item popularity: learners or viewers;
* the pair's own history: enrolled, completed, number of views.

Features are built with joins and partial aggregations; Spark ML's
regularised linear regression trains on them in parallel. The report compares
its held-out error with predicting the training mean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegraph.session import fresh_dir
from coursegraph.sources.sinks import write_table
from coursegraph.sources.tables import TENANT

PAIR = [TENANT, "kind", "user_id", "item_id"]
FEATURES = [
    "is_course", "user_mean", "user_n", "item_mean", "item_n", "user_enrolments", "user_completions", "user_views",
    "item_learners", "item_viewers", "pair_enrolled", "pair_completed", "pair_views",
]


def rating_examples(course_votes: DataFrame, asset_votes: DataFrame) -> DataFrame:
    """Valid ratings per (tenant, kind, user, item), repeated votes averaged."""
    parts = [
        course_votes.select(TENANT, F.lit("course").alias("kind"), F.col("idUser").alias("user_id"),
                            F.col("idCourse").alias("item_id"), "rating"),
        asset_votes.select(TENANT, F.lit("asset").alias("kind"), F.col("idUser").alias("user_id"),
                           F.col("idContent").alias("item_id"), "rating"),
    ]
    votes = reduce(lambda a, b: a.unionByName(b), parts).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").between(1, 5)
    ).distinct()
    return votes.groupBy(*PAIR).agg(F.avg("rating").alias("label"))


def in_training(held_out_percent: int = 20) -> Column:
    """Whether a pair is used for training, by a reproducible hash of the pair."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in PAIR]), F.lit(100)) >= held_out_percent


def split(examples: DataFrame, held_out_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Reproducible train / held-out split by a hash of the pair."""
    return examples.where(in_training(held_out_percent)), examples.where(~in_training(held_out_percent))


def features(pairs: DataFrame, train: DataFrame, enrolments: DataFrame, views: DataFrame,
             leave_one_out: Column) -> DataFrame:
    """Feature columns for (tenant, kind, user, item) pairs; rating statistics come from ``train`` only.

    Where ``leave_one_out`` holds (for the training pairs themselves) each pair's own
    rating is taken out of its user and item means, so the model never sees
    its label among its features.
    """
    own = F.when(leave_one_out, F.col("label")).otherwise(0.0)
    one = leave_one_out.cast("int")
    user_sums = train.groupBy(TENANT, "user_id").agg(F.sum("label").alias("_us"), F.count(F.lit(1)).alias("_un"))
    item_sums = train.groupBy(TENANT, "kind", "item_id").agg(F.sum("label").alias("_is"), F.count(F.lit(1)).alias("_in"))
    enrol = enrolments.where(F.col("idUser").isNotNull() & F.col("idCourse").isNotNull()).select(
        TENANT, F.col("idUser").alias("user_id"), F.col("idCourse").alias("item_id"), "status"
    )
    pair_enrol = enrol.groupBy(TENANT, "user_id", "item_id").agg(
        F.lit(1.0).alias("pair_enrolled"), F.max((F.col("status") == 2).cast("double")).alias("pair_completed")
    ).withColumn("kind", F.lit("course"))
    user_enrol = pair_enrol.groupBy(TENANT, "user_id").agg(
        F.count(F.lit(1)).alias("user_enrolments"), F.sum("pair_completed").alias("user_completions")
    )
    item_learners = pair_enrol.groupBy(TENANT, "kind", "item_id").agg(F.count(F.lit(1)).alias("item_learners"))
    view = views.where(F.col("idUser").isNotNull() & F.col("idContent").isNotNull()).select(
        TENANT, F.col("idUser").alias("user_id"), F.col("idContent").alias("item_id"), "viewed"
    ).distinct()
    pair_views = view.groupBy(TENANT, "user_id", "item_id").agg(F.count(F.lit(1)).alias("pair_views")).withColumn(
        "kind", F.lit("asset")
    )
    user_views = pair_views.groupBy(TENANT, "user_id").agg(F.sum("pair_views").alias("user_views"))
    item_viewers = pair_views.groupBy(TENANT, "kind", "item_id").agg(F.count(F.lit(1)).alias("item_viewers"))
    global_mean = train.agg(F.avg("label")).first()[0] or 3.0
    out = (
        pairs.join(user_sums, [TENANT, "user_id"], "left")
        .join(item_sums, [TENANT, "kind", "item_id"], "left")
        .withColumn("user_n", F.col("_un") - one)
        .withColumn("user_mean", F.when(F.col("user_n") > 0, (F.col("_us") - own) / F.col("user_n")))
        .withColumn("item_n", F.col("_in") - one)
        .withColumn("item_mean", F.when(F.col("item_n") > 0, (F.col("_is") - own) / F.col("item_n")))
        .join(user_enrol, [TENANT, "user_id"], "left")
        .join(user_views, [TENANT, "user_id"], "left")
        .join(item_learners, [TENANT, "kind", "item_id"], "left")
        .join(item_viewers, [TENANT, "kind", "item_id"], "left")
        .join(pair_enrol, [TENANT, "kind", "user_id", "item_id"], "left")
        .join(pair_views, [TENANT, "kind", "user_id", "item_id"], "left")
    )
    fills = {c: 0.0 for c in FEATURES}
    fills.update(user_mean=global_mean, item_mean=global_mean)
    return out.withColumn("is_course", (F.col("kind") == "course").cast("double")).select(
        *pairs.columns, *[F.coalesce(F.col(c).cast("double"), F.lit(fills[c])).alias(c) for c in FEATURES]
    )


def fit(train_features: DataFrame, reg_param: float = 0.05, elastic_net: float = 0.5) -> PipelineModel:
    """Regularised linear regression over the feature columns, predicting ``label``.

    The penalty keeps weights of uninformative features near zero, so on
    noisy ratings the model falls back towards the mean instead of fitting noise.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=elastic_net,
                           standardization=True)
    return Pipeline(stages=[assembler, reg]).fit(train_features)


def evaluate(course_votes: DataFrame, asset_votes: DataFrame, enrolments: DataFrame, views: DataFrame,
             held_out_percent: int = 20) -> DataFrame:
    """Train on one split and report held-out RMSE and MAE of the model and of the training-mean baseline.

    Examples and features are stored once: training and every error measure read them again.
    """
    stored = lambda df, name: write_table(df, fresh_dir(df.sparkSession, name), partition_by=None)
    examples = stored(rating_examples(course_votes, asset_votes), "rating-examples")
    train, test = split(examples, held_out_percent)
    described = features(examples, train, enrolments, views, leave_one_out=in_training(held_out_percent))
    train_f, test_f = split(stored(described, "rating-features"), held_out_percent)
    model = fit(train_f)
    mean = train.agg(F.avg("label")).first()[0]
    predicted = model.transform(test_f).select("label", F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("prediction"))
    baseline = test_f.select("label", F.lit(float(mean)).alias("prediction"))
    n_train, n_test = train.count(), test.count()
    rows = []
    for name, df in [("linear_regression", predicted), ("training_mean", baseline)]:
        rmse = RegressionEvaluator(metricName="rmse").evaluate(df)
        mae = RegressionEvaluator(metricName="mae").evaluate(df)
        rows.append((name, n_train, n_test, rmse, mae))
    return examples.sparkSession.createDataFrame(rows, "model string, n_train long, n_test long, rmse double, mae double")
