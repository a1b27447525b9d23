"""How learners move on: from course to course, and from month to month; and courses that tenants share by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursegraph.sources.tables import TENANT

COMPLETED = 2


def course_transitions(enrolments: DataFrame) -> DataFrame:
    """Which courses learners complete next after each course, and the share of those who go on.

    A course is completed at its first completed row. Courses completed at the
    same time follow the same course together, and none of them follows another.
    """
    done = enrolments.where((F.col("status") == COMPLETED) & F.col("idUser").isNotNull() & F.col("idCourse").isNotNull()
                            & F.col("last_update").isNotNull())
    first = done.groupBy(TENANT, "idUser", "idCourse").agg(F.min("last_update").alias("time"))
    # One row per user and time, so the next row is the next time.
    at_once = first.groupBy(TENANT, "idUser", "time").agg(F.collect_list("idCourse").alias("courses"))
    following = F.lead("courses").over(Window.partitionBy(TENANT, "idUser").orderBy("time"))
    moves = at_once.select(TENANT, "courses", following.alias("following")).where("following is not null").select(
        TENANT, F.explode("courses").alias("course_id"), "following")
    pairs = moves.select(TENANT, "course_id", F.explode(F.concat(F.array(F.lit(None).cast("long")), "following")).alias("next_course_id"))
    counts = pairs.groupBy(TENANT, "course_id", "next_course_id").agg(F.count(F.lit(1)).alias("learners"))
    # The row without a next course counts each learner who goes on once.
    going_on = F.max(F.when(F.col("next_course_id").isNull(), F.col("learners"))).over(Window.partitionBy(TENANT, "course_id"))
    return counts.withColumn("share", F.col("learners") / going_on).where("next_course_id is not null")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def learner_retention(user_nodes: DataFrame, enrolments: DataFrame, views: DataFrame) -> DataFrame:
    """Users of each registration month who are still active some months later, and their share of all of that month."""
    users = user_nodes.select(TENANT, "user_id", F.trunc(F.to_date(F.substring("registration_date", 1, 10)), "month").alias("cohort_month"))
    times = enrolments.select(TENANT, F.col("idUser").alias("user_id"), F.col("last_update").alias("time")).unionByName(
        views.select(TENANT, F.col("idUser").alias("user_id"), F.col("viewed").alias("time")))
    # A user's activity shrinks to a set of months before it is shuffled.
    months = times.where("user_id is not null and time is not null").groupBy(TENANT, "user_id").agg(
        F.collect_set(_month_number(F.timestamp_millis("time"))).alias("months"))
    active = users.join(months, [TENANT, "user_id"]).select(
        TENANT, "cohort_month", F.explode("months").alias("month")).withColumn("months_after", F.col("month") - _month_number(F.col("cohort_month")))
    counts = active.where("months_after >= 0").groupBy(TENANT, "cohort_month", "months_after").agg(F.count(F.lit(1)).alias("active_users"))
    cohorts = users.groupBy(TENANT, "cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(cohorts, [TENANT, "cohort_month"]).select(
        TENANT, "cohort_month", F.col("months_after").cast("int").alias("months_after"), "active_users", "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"))


def shared_course_names(courses: DataFrame) -> DataFrame:
    """Courses whose names, without regard to case and spacing, are found at several tenants."""
    name = F.btrim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    named = courses.where(F.col("idCourse").isNotNull()).select(name.alias("shared_name"), TENANT, F.col("idCourse").alias("course_id"))
    named = named.where("shared_name <> ''").distinct()
    per_tenant = named.groupBy("shared_name", TENANT).agg(F.count(F.lit(1)).alias("tenant_courses"))
    shared = per_tenant.groupBy("shared_name").agg(F.count(F.lit(1)).alias("tenants")).where("tenants > 1")
    return named.join(per_tenant.join(shared, "shared_name"), ["shared_name", TENANT]).select(
        "shared_name", TENANT, "course_id", "tenants", "tenant_courses")


# --- SQL statements of the same queries, for cross-checks in other engines.

COURSE_TRANSITIONS_SQL = """
WITH c AS (SELECT customer_name, idUser, idCourse, min(last_update) AS t FROM learning_courseuser
           WHERE status = 2 AND idUser IS NOT NULL AND idCourse IS NOT NULL AND last_update IS NOT NULL GROUP BY ALL),
n AS (SELECT a.customer_name, a.idUser, a.idCourse, min(b.t) AS t FROM c a
      JOIN c b ON b.customer_name = a.customer_name AND b.idUser = a.idUser AND b.t > a.t GROUP BY ALL),
per AS (SELECT customer_name, idCourse, count(*) AS going_on FROM n GROUP BY ALL)
SELECT n.customer_name, n.idCourse AS course_id, c.idCourse AS next_course_id, count(*) AS learners, count(*) / any_value(going_on) AS share
FROM n JOIN c ON c.customer_name = n.customer_name AND c.idUser = n.idUser AND c.t = n.t
JOIN per ON per.customer_name = n.customer_name AND per.idCourse = n.idCourse GROUP BY ALL
"""


def _retention_sql() -> str:
    from coursegraph.plans.graph import GRAPH_CTES_SQL

    return f"""{GRAPH_CTES_SQL},
u AS (SELECT customer_name, user_id, date_trunc('month', CAST(registration_date AS TIMESTAMP))::DATE AS m FROM user_nodes),
act AS (SELECT customer_name, idUser AS user_id, date_trunc('month', epoch_ms(last_update))::DATE AS a FROM learning_courseuser
        UNION SELECT customer_name, idUser, date_trunc('month', epoch_ms(viewed))::DATE FROM app7020_content_history),
size AS (SELECT customer_name, m, count(*) AS n FROM u GROUP BY ALL)
SELECT u.customer_name, u.m AS cohort_month, CAST(date_diff('month', u.m, a) AS INTEGER) AS months_after, count(*) AS active_users,
       any_value(n) AS cohort_users, count(*) / any_value(n) AS share
FROM u JOIN act ON act.customer_name = u.customer_name AND act.user_id = u.user_id AND a >= u.m
JOIN size ON size.customer_name = u.customer_name AND size.m = u.m GROUP BY ALL"""


LEARNER_RETENTION_SQL = _retention_sql()

SHARED_COURSE_NAMES_SQL = r"""
WITH n AS (SELECT DISTINCT trim(regexp_replace(lower(name), '[\s\p{Z}]+', ' ', 'g')) AS shared_name, customer_name, idCourse AS course_id
           FROM learning_course WHERE name IS NOT NULL AND idCourse IS NOT NULL)
SELECT shared_name, customer_name, course_id, tenants, tenant_courses FROM (
  SELECT *, count(*) OVER (PARTITION BY shared_name, customer_name) AS tenant_courses FROM n WHERE shared_name <> '')
JOIN (SELECT shared_name, count(DISTINCT customer_name) AS tenants FROM n GROUP BY 1) USING (shared_name) WHERE tenants > 1
"""
