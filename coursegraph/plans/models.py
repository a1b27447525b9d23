"""The eight conformed models built from tenant exports.

Every model renames export columns to shared names (``user_id``, ``item_id``,
``timestamp``), removes exact duplicates within a tenant and ends with
``customer_name``. Because the tenant is part of every row, one ``distinct``
over the stacked exports equals de-duplicating each tenant and unioning the
results, and costs a single shuffle. Scored models add ``recency`` at one
fixed clock per run. Interaction models keep only repeat users: users with at
least two distinct rows, counted within their tenant by default or on the id
alone across tenants with ``id_scope="global"``.

Each builder accepts the conformed export (see ``coursegraph.sources``) or
None when no tenant exports that kind, in which case the model is empty with
its usual columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursegraph.functions.recency import (
    EXPORT_CLOCK,
    recency_from_millis,
    recency_from_timestamp,
    recency_sql,
)
from coursegraph.functions.text import normalize_language
from coursegraph.operators.relational import distinct_rows, keep_repeat_users
from coursegraph.sources.tables import TENANT

MODEL_SCHEMAS: dict[str, T.StructType] = {
    "user_user_details": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("can_manage_subordinates", T.IntegerType()),
            T.StructField("valid", T.IntegerType()),
            T.StructField("registration_date", T.TimestampType()),
            T.StructField("recency", T.IntegerType()),
            T.StructField(TENANT, T.StringType()),
        ]
    ),
    "user_user_language": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("user_language", T.StringType()),
            T.StructField(TENANT, T.StringType()),
        ]
    ),
    "course_content_details": T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("category_id", T.LongType()),
            T.StructField("lang_code", T.StringType()),
            T.StructField("difficult", T.StringType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("create_date", T.LongType()),
            T.StructField("recency", T.IntegerType()),
            T.StructField(TENANT, T.StringType()),
        ]
    ),
    "asset_content_details": T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("creation_date", T.LongType()),
            T.StructField("content_type", T.IntegerType()),
            T.StructField("recency", T.IntegerType()),
            T.StructField(TENANT, T.StringType()),
        ]
    ),
    "course_content_history": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("timestamp", T.LongType()),
            T.StructField("recency", T.IntegerType()),
            T.StructField(TENANT, T.StringType()),
        ]
    ),
    "asset_content_history": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("timestamp", T.LongType()),
            T.StructField("recency", T.IntegerType()),
            T.StructField(TENANT, T.StringType()),
        ]
    ),
    "course_rating": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("rating", T.IntegerType()),
            T.StructField(TENANT, T.StringType()),
        ]
    ),
    "asset_rating": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("rating", T.IntegerType()),
            T.StructField(TENANT, T.StringType()),
        ]
    ),
}

# Detail models are stored as tables; interaction models are views recomputed on read.
DETAIL_MODELS = ("user_user_details", "user_user_language", "course_content_details", "asset_content_details")
INTERACTION_MODELS = ("course_content_history", "asset_content_history", "course_rating", "asset_rating")
MODEL_NAMES = DETAIL_MODELS + INTERACTION_MODELS

# Export kind each model is built from.
MODEL_SOURCES = {
    "user_user_details": "core_user",
    "user_user_language": "core_setting_user",
    "course_content_details": "learning_course",
    "asset_content_details": "app7020_content",
    "course_content_history": "learning_courseuser",
    "asset_content_history": "app7020_content_history",
    "course_rating": "learning_course_rating_vote",
    "asset_rating": "app7020_content_rating",
}

# The setting key that holds a user's interface language (compared exactly).
LANGUAGE_SETTING = "ui.language"


def empty_model(name: str) -> DataFrame:
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([], MODEL_SCHEMAS[name])


def user_user_details(core_user: DataFrame | None, as_of=EXPORT_CLOCK, legacy_scale: bool = False) -> DataFrame:
    """Distinct users with a registration date, scored by how recently they registered.

    ``legacy_scale`` reproduces the original scoring, which divided unix seconds by 1000.
    """
    if core_user is None:
        return empty_model("user_user_details")
    rows = distinct_rows(
        core_user.where(F.col("register_date").isNotNull()).select(
            F.col("idst").alias("user_id"),
            "can_manage_subordinates",
            "valid",
            F.col("register_date").alias("registration_date"),
            TENANT,
        )
    )
    return rows.select(
        "user_id",
        "can_manage_subordinates",
        "valid",
        "registration_date",
        recency_from_timestamp(F.col("registration_date"), as_of, legacy_scale).alias("recency"),
        TENANT,
    )


def user_user_language(core_setting_user: DataFrame | None) -> DataFrame:
    """Each user's interface-language setting, lower-cased; several languages per user stay."""
    if core_setting_user is None:
        return empty_model("user_user_language")
    return distinct_rows(
        core_setting_user.where(F.col("path_name") == LANGUAGE_SETTING).select(
            F.col("id_user").alias("user_id"),
            normalize_language(F.col("value")).alias("user_language"),
            TENANT,
        )
    )


def course_content_details(learning_course: DataFrame | None, as_of=EXPORT_CLOCK) -> DataFrame:
    """The course catalogue scored by creation time.

    Duplicates are removed while ``course_type`` is still present and it is
    dropped afterwards, so courses differing only in type stay as identical rows.
    """
    if learning_course is None:
        return empty_model("course_content_details")
    rows = distinct_rows(
        learning_course.select(
            F.col("idCourse").alias("item_id"),
            "name",
            F.col("idCategory").alias("category_id"),
            "lang_code",
            "course_type",
            "difficult",
            "status",
            "create_date",
            TENANT,
        )
    )
    return rows.select(
        "item_id",
        "name",
        "category_id",
        "lang_code",
        "difficult",
        "status",
        "create_date",
        recency_from_millis(F.col("create_date"), as_of).alias("recency"),
        TENANT,
    )


def asset_content_details(app7020_content: DataFrame | None, as_of=EXPORT_CLOCK) -> DataFrame:
    """Typed assets scored by creation time; undeclared type codes stay."""
    if app7020_content is None:
        return empty_model("asset_content_details")
    rows = distinct_rows(
        app7020_content.where(F.col("contenttype").isNotNull()).select(
            F.col("id").alias("item_id"),
            F.col("created").alias("creation_date"),
            F.col("contenttype").alias("content_type"),
            TENANT,
        )
    )
    return rows.select(
        "item_id",
        "creation_date",
        "content_type",
        recency_from_millis(F.col("creation_date"), as_of).alias("recency"),
        TENANT,
    )


def course_content_history(
    learning_courseuser: DataFrame | None, as_of=EXPORT_CLOCK, id_scope: str = "tenant", min_rows: int = 2
) -> DataFrame:
    """Enrolment rows of repeat learners, scored by their last update."""
    if learning_courseuser is None:
        return empty_model("course_content_history")
    rows = distinct_rows(
        learning_courseuser.select(
            F.col("idUser").alias("user_id"),
            F.col("idCourse").alias("item_id"),
            "status",
            F.col("last_update").alias("timestamp"),
            TENANT,
        )
    )
    kept = keep_repeat_users(rows, "user_id", id_scope, min_rows)
    return kept.select(
        "user_id",
        "item_id",
        "status",
        "timestamp",
        recency_from_millis(F.col("timestamp"), as_of).alias("recency"),
        TENANT,
    )


def asset_content_history(
    app7020_content_history: DataFrame | None, as_of=EXPORT_CLOCK, id_scope: str = "tenant", min_rows: int = 2
) -> DataFrame:
    """Asset views of repeat viewers, scored by view time."""
    if app7020_content_history is None:
        return empty_model("asset_content_history")
    rows = distinct_rows(
        app7020_content_history.select(
            F.col("idUser").alias("user_id"),
            F.col("idContent").alias("item_id"),
            F.col("viewed").alias("timestamp"),
            TENANT,
        )
    )
    kept = keep_repeat_users(rows, "user_id", id_scope, min_rows)
    return kept.select(
        "user_id",
        "item_id",
        "timestamp",
        recency_from_millis(F.col("timestamp"), as_of).alias("recency"),
        TENANT,
    )


def _ratings(votes: DataFrame | None, item_col: str, name: str) -> DataFrame:
    if votes is None:
        return empty_model(name)
    return distinct_rows(
        votes.select(
            F.col("idUser").alias("user_id"),
            F.col(item_col).alias("item_id"),
            "rating",
            TENANT,
        )
    )


def course_rating(learning_course_rating_vote: DataFrame | None) -> DataFrame:
    """Course ratings, unfiltered; only exact duplicates within a tenant collapse."""
    return _ratings(learning_course_rating_vote, "idCourse", "course_rating")


def asset_rating(app7020_content_rating: DataFrame | None) -> DataFrame:
    """Asset ratings, unfiltered; only exact duplicates within a tenant collapse."""
    return _ratings(app7020_content_rating, "idContent", "asset_rating")


def build_models(exports, as_of=EXPORT_CLOCK, id_scope: str = "tenant") -> dict[str, DataFrame]:
    """All eight models of one run, from an ``Exports`` object, at one clock."""
    return {
        "user_user_details": user_user_details(exports.get("core_user"), as_of),
        "user_user_language": user_user_language(exports.get("core_setting_user")),
        "course_content_details": course_content_details(exports.get("learning_course"), as_of),
        "asset_content_details": asset_content_details(exports.get("app7020_content"), as_of),
        "course_content_history": course_content_history(exports.get("learning_courseuser"), as_of, id_scope),
        "asset_content_history": asset_content_history(exports.get("app7020_content_history"), as_of, id_scope),
        "course_rating": course_rating(exports.get("learning_course_rating_vote")),
        "asset_rating": asset_rating(exports.get("app7020_content_rating")),
    }


# --- SQL statements of the same models at the export clock, for cross-checks in other engines.

_CLOCK = 1706745600


def _recency_ms(column: str) -> str:
    return recency_sql(f"{_CLOCK} - CAST(floor({column} / 1000.0) AS BIGINT)")


USER_DETAILS_SQL = f"""
SELECT user_id, can_manage_subordinates, valid, registration_date,
       {recency_sql(f"{_CLOCK} - CAST(floor(epoch(registration_date)) AS BIGINT)")} AS recency, customer_name
FROM (SELECT DISTINCT idst AS user_id, can_manage_subordinates, valid, register_date AS registration_date, customer_name
      FROM core_user WHERE register_date IS NOT NULL)
"""

USER_DETAILS_LEGACY_SQL = f"""
SELECT user_id, can_manage_subordinates, valid, registration_date,
       {recency_sql(f"{_CLOCK} - CAST(floor(floor(epoch(registration_date)) / 1000) AS BIGINT)")} AS recency,
       customer_name
FROM (SELECT DISTINCT idst AS user_id, can_manage_subordinates, valid, register_date AS registration_date, customer_name
      FROM core_user WHERE register_date IS NOT NULL)
"""

USER_LANGUAGE_SQL = """
SELECT DISTINCT id_user AS user_id, lower(value) AS user_language, customer_name
FROM core_setting_user WHERE path_name = 'ui.language'
"""

COURSE_DETAILS_SQL = f"""
SELECT item_id, name, category_id, lang_code, difficult, status, create_date,
       {_recency_ms("create_date")} AS recency, customer_name
FROM (SELECT DISTINCT idCourse AS item_id, name, idCategory AS category_id, lang_code, course_type, difficult,
             status, create_date, customer_name FROM learning_course)
"""

ASSET_DETAILS_SQL = f"""
SELECT item_id, creation_date, content_type, {_recency_ms("creation_date")} AS recency, customer_name
FROM (SELECT DISTINCT id AS item_id, created AS creation_date, contenttype AS content_type, customer_name
      FROM app7020_content WHERE contenttype IS NOT NULL)
"""


def _history_sql(select_cols: str, source: str, user_keys: str) -> str:
    match = " AND ".join(f"r.{k.strip()} = t.{k.strip()}" for k in user_keys.split(","))
    return f"""
WITH t AS (SELECT DISTINCT {select_cols}, customer_name FROM {source}),
repeaters AS (SELECT {user_keys} FROM t WHERE user_id IS NOT NULL GROUP BY {user_keys} HAVING count(*) >= 2)
SELECT t.*, {_recency_ms("t.timestamp")} AS recency
FROM t WHERE EXISTS (SELECT 1 FROM repeaters r WHERE {match})
"""


_COURSE_HISTORY_COLS = "idUser AS user_id, idCourse AS item_id, status, last_update AS timestamp"
_ASSET_HISTORY_COLS = "idUser AS user_id, idContent AS item_id, viewed AS timestamp"

COURSE_HISTORY_SQL = f"""
SELECT user_id, item_id, status, timestamp, recency, customer_name FROM (
{_history_sql(_COURSE_HISTORY_COLS, "learning_courseuser", "customer_name, user_id")})
"""
COURSE_HISTORY_GLOBAL_SQL = f"""
SELECT user_id, item_id, status, timestamp, recency, customer_name FROM (
{_history_sql(_COURSE_HISTORY_COLS, "learning_courseuser", "user_id")})
"""
ASSET_HISTORY_SQL = f"""
SELECT user_id, item_id, timestamp, recency, customer_name FROM (
{_history_sql(_ASSET_HISTORY_COLS, "app7020_content_history", "customer_name, user_id")})
"""
ASSET_HISTORY_GLOBAL_SQL = f"""
SELECT user_id, item_id, timestamp, recency, customer_name FROM (
{_history_sql(_ASSET_HISTORY_COLS, "app7020_content_history", "user_id")})
"""

COURSE_RATING_SQL = """
SELECT DISTINCT idUser AS user_id, idCourse AS item_id, rating, customer_name FROM learning_course_rating_vote
"""
ASSET_RATING_SQL = """
SELECT DISTINCT idUser AS user_id, idContent AS item_id, rating, customer_name FROM app7020_content_rating
"""

REPEAT_LEARNER_RECENCY_SQL = f"""
SELECT customer_name, recency, count(*) AS n_rows FROM ({COURSE_HISTORY_SQL}) GROUP BY customer_name, recency
"""
