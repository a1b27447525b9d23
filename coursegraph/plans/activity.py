"""Reports over the conformed models and the raw exports: recency mixes, repeat users,
completion, ratings, engagement and the other per-tenant summaries.

All reports are aggregations that Spark combines partially before shuffling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegraph.functions.recency import EXPORT_CLOCK, recency_from_millis
from coursegraph.operators.relational import distinct_rows, repeat_user_keys
from coursegraph.sources.tables import TENANT


def recency_counts(model: DataFrame) -> DataFrame:
    """Rows of a scored model by tenant and recency score."""
    return model.groupBy(TENANT, "recency").agg(F.count(F.lit(1)).alias("n_rows"))


def recency_distribution(models: dict[str, DataFrame]) -> DataFrame:
    """Rows of several scored models by model, tenant and recency score."""
    parts = [
        recency_counts(df).select(F.lit(name).alias("model"), TENANT, "recency", "n_rows")
        for name, df in models.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def repeat_users(enrolments: DataFrame | None, views: DataFrame | None, min_rows: int = 2) -> DataFrame:
    """Users with at least ``min_rows`` distinct enrolment rows, or distinct view rows, in their tenant."""
    parts = []
    if enrolments is not None:
        rows = distinct_rows(enrolments.select(TENANT, F.col("idUser").alias("user_id"), "idCourse", "status", "last_update"))
        parts.append(repeat_user_keys(rows, "user_id", "tenant", min_rows).select(F.lit("course").alias("source"), TENANT, "user_id", "n_rows"))
    if views is not None:
        rows = distinct_rows(views.select(TENANT, F.col("idUser").alias("user_id"), "idContent", "viewed"))
        parts.append(repeat_user_keys(rows, "user_id", "tenant", min_rows).select(F.lit("asset").alias("source"), TENANT, "user_id", "n_rows"))
    return reduce(lambda a, b: a.unionByName(b), parts)


# Names of the declared enrolment status codes.
ENROLMENT_STATUS_LABELS = {
    -2: "waiting_list",
    -1: "to_confirm",
    0: "not_begun",
    1: "in_progress",
    2: "completed",
    3: "suspended",
    4: "overbooked",
}


def status_label(status) -> F.Column:
    expr = F.when(status.isNull(), F.lit("missing"))
    for code, label in ENROLMENT_STATUS_LABELS.items():
        expr = expr.when(status == code, F.lit(label))
    return expr.otherwise(F.lit("undeclared"))


def enrolment_status_mix(enrolments: DataFrame) -> DataFrame:
    """Distinct enrolment rows by tenant and status code, with the code's name."""
    rows = distinct_rows(enrolments.select(TENANT, "idUser", "idCourse", "status", "last_update"))
    return rows.groupBy(TENANT, "status").agg(F.count(F.lit(1)).alias("n_rows")).select(
        TENANT, "status", status_label(F.col("status")).alias("status_label"), "n_rows"
    )


def course_completion_rates(enrolments: DataFrame, completed_status: int = 2) -> DataFrame:
    """Distinct learners and completers per enrolled course, and their ratio.

    A learner counts as completed with any row of the completed status. The
    per-learner flag is computed first (one partial aggregation per course and
    user), so a course that most learners take is still pre-aggregated.
    """
    per_user = (
        enrolments.where(F.col("idCourse").isNotNull() & F.col("idUser").isNotNull())
        .groupBy(TENANT, "idCourse", "idUser")
        .agg(F.max((F.col("status") == completed_status).cast("int")).alias("done"))
    )
    return per_user.groupBy(TENANT, F.col("idCourse").alias("course_id")).agg(
        F.count(F.lit(1)).alias("enrolled_users"),
        F.sum(F.coalesce(F.col("done"), F.lit(0))).cast("long").alias("completed_users"),
    ).select(
        TENANT,
        "course_id",
        "enrolled_users",
        "completed_users",
        (F.col("completed_users") / F.col("enrolled_users")).alias("completion_rate"),
    )


def course_rating_summary(votes: DataFrame, low: int = 1, high: int = 5) -> DataFrame:
    """Valid votes (``low`` to ``high``), their mean, and invalid votes per course."""
    rows = distinct_rows(votes.select(TENANT, "idUser", "idCourse", "rating")).where(F.col("idCourse").isNotNull())
    valid = F.col("rating").between(low, high)
    return rows.groupBy(TENANT, F.col("idCourse").alias("course_id")).agg(
        F.count(F.when(valid, F.lit(1))).alias("n_valid"),
        F.avg(F.when(valid, F.col("rating"))).alias("mean_rating"),
        F.count(F.when(~valid | F.col("rating").isNull(), F.lit(1))).alias("n_invalid"),
    )


def asset_engagement(views: DataFrame, as_of=EXPORT_CLOCK) -> DataFrame:
    """Views, distinct viewers and the last view per asset, with its recency."""
    rows = distinct_rows(views.select(TENANT, "idUser", "idContent", "viewed")).where(F.col("idContent").isNotNull())
    agg = rows.groupBy(TENANT, F.col("idContent").alias("asset_id")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("idUser").alias("viewers"),
        F.max("viewed").alias("last_viewed"),
    )
    return agg.select(
        TENANT, "asset_id", "views", "viewers", "last_viewed",
        recency_from_millis(F.col("last_viewed"), as_of).alias("last_recency"),
    )


def top_courses_per_tenant(courses: DataFrame, enrolments: DataFrame, k: int = 10) -> DataFrame:
    """Each tenant's ``k`` catalogue courses with the most distinct learners (ties: smaller id)."""
    catalogue = courses.where(F.col("idCourse").isNotNull()).select(TENANT, F.col("idCourse").alias("course_id")).distinct()
    learners = (
        enrolments.where(F.col("idUser").isNotNull() & F.col("idCourse").isNotNull())
        .select(TENANT, F.col("idCourse").alias("course_id"), "idUser")
        .distinct()
        .groupBy(TENANT, "course_id")
        .agg(F.count(F.lit(1)).alias("learners"))
    )
    ranked = learners.join(catalogue, [TENANT, "course_id"], "left_semi").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(TENANT).orderBy(F.col("learners").desc(), F.col("course_id").asc())),
    )
    return ranked.where(F.col("rank") <= k).select(TENANT, F.col("rank").cast("int"), "course_id", "learners")


def latest_enrolments(enrolments: DataFrame) -> DataFrame:
    """Current state of each enrolment: the latest update wins, ties to the greater status.

    ``n_updates`` counts distinct rows of the key. Both are partial
    aggregations over the key, so input order and late rows do not matter.
    """
    rows = distinct_rows(
        enrolments.where(F.col("idUser").isNotNull() & F.col("idCourse").isNotNull()).select(
            TENANT, F.col("idUser").alias("user_id"), F.col("idCourse").alias("course_id"), "status", "last_update"
        )
    )
    return rows.groupBy(TENANT, "user_id", "course_id").agg(
        F.max(F.struct("last_update", "status")).alias("_latest"),
        F.count(F.lit(1)).alias("n_updates"),
    ).select(
        TENANT, "user_id", "course_id",
        F.col("_latest.status").alias("status"),
        F.col("_latest.last_update").alias("last_update"),
        "n_updates",
    )


def user_language_conflicts(languages: DataFrame) -> DataFrame:
    """Users whose language setting yields more than one language after case folding.

    The language lists are bounded by the number of distinct languages a user has set.
    """
    rows = languages.where(F.col("user_id").isNotNull() & F.col("user_language").isNotNull()).select(
        TENANT, "user_id", "user_language"
    ).distinct()
    return (
        rows.groupBy(TENANT, "user_id")
        .agg(F.sort_array(F.collect_list("user_language")).alias("languages"))
        .select(TENANT, "user_id", "languages", F.size("languages").cast("int").alias("n_languages"))
        .where(F.col("n_languages") >= 2)
    )


def language_mix_by_tenant(languages: DataFrame) -> DataFrame:
    """Users per language and their share of the tenant's users that have a language."""
    rows = languages.where(F.col("user_id").isNotNull() & F.col("user_language").isNotNull()).select(
        TENANT, "user_id", "user_language"
    ).distinct()
    per_language = rows.groupBy(TENANT, "user_language").agg(F.count(F.lit(1)).alias("users"))
    per_tenant = rows.select(TENANT, "user_id").distinct().groupBy(TENANT).agg(F.count(F.lit(1)).alias("_total"))
    return per_language.join(per_tenant, TENANT).select(
        TENANT, "user_language", "users", (F.col("users") / F.col("_total")).alias("share")
    )


def id_collisions(entities: dict[str, DataFrame]) -> DataFrame:
    """Per entity: distinct ids, ids found in more than one tenant, and the most tenants sharing one id.

    ``entities`` maps an entity name to a frame with columns ``customer_name`` and ``id``.
    """
    parts = []
    for name, df in entities.items():
        per_id = (
            df.where(F.col("id").isNotNull()).select(TENANT, "id").distinct()
            .groupBy("id").agg(F.count(F.lit(1)).alias("tenants"))
        )
        parts.append(
            per_id.agg(
                F.count(F.lit(1)).alias("distinct_ids"),
                F.count(F.when(F.col("tenants") > 1, F.lit(1))).alias("colliding_ids"),
                F.coalesce(F.max("tenants"), F.lit(1)).cast("int").alias("max_tenants"),
            ).select(F.lit(name).alias("entity"), "distinct_ids", "colliding_ids", "max_tenants")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


# --- SQL statements of the same reports at the export clock, for cross-checks in other engines.


def _sql():
    from coursegraph.functions.recency import recency_sql
    from coursegraph.plans import models as m

    recency_last = recency_sql("1706745600 - CAST(floor(last_viewed / 1000.0) AS BIGINT)")
    labels = " ".join(f"WHEN {code} THEN '{label}'" for code, label in ENROLMENT_STATUS_LABELS.items())
    return {
        "RECENCY_DISTRIBUTION_SQL": " UNION ALL ".join(
            f"SELECT '{name}' AS model, customer_name, recency, count(*) AS n_rows FROM ({sql}) GROUP BY customer_name, recency"
            for name, sql in [
                ("user_user_details", m.USER_DETAILS_SQL),
                ("course_content_details", m.COURSE_DETAILS_SQL),
                ("asset_content_details", m.ASSET_DETAILS_SQL),
                ("course_content_history", m.COURSE_HISTORY_SQL),
                ("asset_content_history", m.ASSET_HISTORY_SQL),
            ]
        ),
        "REPEAT_USERS_SQL": """
SELECT 'course' AS source, customer_name, idUser AS user_id, count(*) AS n_rows
FROM (SELECT DISTINCT customer_name, idUser, idCourse, status, last_update FROM learning_courseuser)
WHERE idUser IS NOT NULL GROUP BY customer_name, idUser HAVING count(*) >= 2
UNION ALL
SELECT 'asset', customer_name, idUser, count(*)
FROM (SELECT DISTINCT customer_name, idUser, idContent, viewed FROM app7020_content_history)
WHERE idUser IS NOT NULL GROUP BY customer_name, idUser HAVING count(*) >= 2""",
        "ENROLMENT_STATUS_MIX_SQL": f"""
SELECT customer_name, status,
       CASE WHEN status IS NULL THEN 'missing' ELSE coalesce(CASE status {labels} END, 'undeclared') END AS status_label,
       count(*) AS n_rows
FROM (SELECT DISTINCT customer_name, idUser, idCourse, status, last_update FROM learning_courseuser)
GROUP BY customer_name, status""",
        "COURSE_COMPLETION_RATES_SQL": """
SELECT customer_name, idCourse AS course_id, count(DISTINCT idUser) AS enrolled_users,
       count(DISTINCT idUser) FILTER (WHERE status = 2) AS completed_users,
       count(DISTINCT idUser) FILTER (WHERE status = 2) / count(DISTINCT idUser) AS completion_rate
FROM learning_courseuser WHERE idCourse IS NOT NULL AND idUser IS NOT NULL GROUP BY customer_name, idCourse""",
        "COURSE_RATING_SUMMARY_SQL": """
SELECT customer_name, idCourse AS course_id, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_valid,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating,
       count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS n_invalid
FROM (SELECT DISTINCT customer_name, idUser, idCourse, rating FROM learning_course_rating_vote)
WHERE idCourse IS NOT NULL GROUP BY customer_name, idCourse""",
        "ASSET_ENGAGEMENT_SQL": f"""
SELECT customer_name, asset_id, views, viewers, last_viewed, {recency_last} AS last_recency
FROM (SELECT customer_name, idContent AS asset_id, count(*) AS views, count(DISTINCT idUser) AS viewers,
             max(viewed) AS last_viewed
      FROM (SELECT DISTINCT customer_name, idUser, idContent, viewed FROM app7020_content_history)
      WHERE idContent IS NOT NULL GROUP BY customer_name, idContent)""",
        "TOP_COURSES_PER_TENANT_SQL": """
SELECT customer_name, rank, course_id, learners FROM (
  SELECT customer_name, course_id, learners,
         CAST(row_number() OVER (PARTITION BY customer_name ORDER BY learners DESC, course_id) AS INTEGER) AS rank
  FROM (SELECT e.customer_name, e.idCourse AS course_id, count(DISTINCT e.idUser) AS learners
        FROM learning_courseuser e
        WHERE e.idUser IS NOT NULL AND e.idCourse IS NOT NULL
          AND EXISTS (SELECT 1 FROM learning_course c WHERE c.customer_name = e.customer_name AND c.idCourse = e.idCourse)
        GROUP BY e.customer_name, e.idCourse))
WHERE rank <= 10""",
        "LATEST_ENROLMENTS_SQL": """
SELECT customer_name, user_id, course_id, status, last_update, n_updates FROM (
  SELECT customer_name, idUser AS user_id, idCourse AS course_id, status, last_update,
         row_number() OVER (PARTITION BY customer_name, idUser, idCourse
                            ORDER BY last_update DESC NULLS LAST, status DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY customer_name, idUser, idCourse) AS n_updates
  FROM (SELECT DISTINCT customer_name, idUser, idCourse, status, last_update FROM learning_courseuser
        WHERE idUser IS NOT NULL AND idCourse IS NOT NULL))
WHERE rn = 1""",
        "USER_LANGUAGE_CONFLICTS_SQL": f"""
SELECT customer_name, user_id, list_sort(list(user_language)) AS languages, CAST(count(*) AS INTEGER) AS n_languages
FROM (SELECT DISTINCT customer_name, user_id, user_language FROM ({m.USER_LANGUAGE_SQL})
      WHERE user_id IS NOT NULL AND user_language IS NOT NULL)
GROUP BY customer_name, user_id HAVING count(*) >= 2""",
        "LANGUAGE_MIX_BY_TENANT_SQL": f"""
WITH l AS (SELECT DISTINCT customer_name, user_id, user_language FROM ({m.USER_LANGUAGE_SQL})
           WHERE user_id IS NOT NULL AND user_language IS NOT NULL),
t AS (SELECT customer_name, count(DISTINCT user_id) AS total FROM l GROUP BY customer_name)
SELECT l.customer_name, l.user_language, count(*) AS users, count(*) / any_value(t.total) AS share
FROM l JOIN t USING (customer_name) GROUP BY l.customer_name, l.user_language""",
        "DAILY_VIEWS_SQL": """
SELECT customer_name, CAST(make_timestamp(viewed * 1000) AS DATE) AS view_date, count(*) AS views,
       count(DISTINCT idUser) AS viewers
FROM (SELECT DISTINCT customer_name, idUser, idContent, viewed FROM app7020_content_history WHERE viewed IS NOT NULL)
GROUP BY 1, 2""",
        "ID_COLLISIONS_SQL": " UNION ALL ".join(
            f"""SELECT '{entity}' AS entity, count(*) AS distinct_ids, count(*) FILTER (WHERE n > 1) AS colliding_ids,
       CAST(coalesce(max(n), 1) AS INTEGER) AS max_tenants
FROM (SELECT {col} AS id, count(DISTINCT customer_name) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY {col})"""
            for entity, table, col in [("user", "core_user", "idst"), ("course", "learning_course", "idCourse"),
                                       ("asset", "app7020_content", "id")]
        ),
    }


_SQL = _sql()
RECENCY_DISTRIBUTION_SQL = _SQL["RECENCY_DISTRIBUTION_SQL"]
REPEAT_USERS_SQL = _SQL["REPEAT_USERS_SQL"]
ENROLMENT_STATUS_MIX_SQL = _SQL["ENROLMENT_STATUS_MIX_SQL"]
COURSE_COMPLETION_RATES_SQL = _SQL["COURSE_COMPLETION_RATES_SQL"]
COURSE_RATING_SUMMARY_SQL = _SQL["COURSE_RATING_SUMMARY_SQL"]
ASSET_ENGAGEMENT_SQL = _SQL["ASSET_ENGAGEMENT_SQL"]
TOP_COURSES_PER_TENANT_SQL = _SQL["TOP_COURSES_PER_TENANT_SQL"]
LATEST_ENROLMENTS_SQL = _SQL["LATEST_ENROLMENTS_SQL"]
USER_LANGUAGE_CONFLICTS_SQL = _SQL["USER_LANGUAGE_CONFLICTS_SQL"]
LANGUAGE_MIX_BY_TENANT_SQL = _SQL["LANGUAGE_MIX_BY_TENANT_SQL"]
ID_COLLISIONS_SQL = _SQL["ID_COLLISIONS_SQL"]
DAILY_VIEWS_SQL = _SQL["DAILY_VIEWS_SQL"]


# --- approximate dashboards -------------------------------------------------------------------------


def approx_distinct_viewers(views: DataFrame, precision: int = 12) -> DataFrame:
    """Estimated distinct viewers per asset with a HyperLogLog sketch of ``2**precision`` counters.

    The sketch is built per map task and merged, so the hottest asset costs
    one small sketch per task; duplicate rows never change the estimate.
    """
    return views.where(F.col("idContent").isNotNull()).groupBy(TENANT, F.col("idContent").alias("asset_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("idUser", precision)).cast("long").alias("viewers")
    )


def approx_view_age_quantiles(views: DataFrame, as_of_millis: int = 1706745600000, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of view age in days per tenant.

    Exact duplicate rows count once. ``percentile_approx`` keeps a bounded
    summary per task (rank error about 1/``accuracy``).
    """
    rows = distinct_rows(views.select(TENANT, "idUser", "idContent", "viewed")).where(F.col("viewed").isNotNull())
    age = (F.lit(as_of_millis) - F.col("viewed")) / F.lit(86400000.0)
    q = F.percentile_approx(age, [0.5, 0.9], accuracy)
    return rows.groupBy(TENANT).agg(q.alias("_q")).select(
        TENANT, F.col("_q")[0].alias("p50_age_days"), F.col("_q")[1].alias("p90_age_days")
    )
