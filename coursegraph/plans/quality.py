"""The declared checks of the tenant exports and the reports built from them.

44 rules apply to every tenant: 12 ``unique`` (each column of a composite
key on its own, as declared), 27 ``not_null`` and 5 ``accepted_values``.
A tenant that lacks a table has its rules on that table reported as
``skipped``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegraph.operators.quality import (
    accepted_values_violations,
    composite_key_violations,
    not_null_violations,
    rule_failures,
    unique_violations,
)
from coursegraph.sources.tables import TENANT

# Columns declared unique, each on its own.
UNIQUE_RULES = {
    "core_user": ["idst"],
    "core_setting_user": ["id_user"],
    "learning_course": ["idCourse"],
    "learning_courseuser": ["idUser", "idCourse"],
    "learning_course_rating_vote": ["idUser", "idCourse"],
    "app7020_content": ["id"],
    "app7020_content_history": ["idUser", "idContent"],
    "app7020_content_rating": ["idUser", "idContent"],
}

# Columns declared not NULL.
NOT_NULL_RULES = {
    "core_user": ["idst", "can_manage_subordinates", "valid", "register_date"],
    "core_setting_user": ["id_user", "value"],
    "learning_course": ["idCourse", "name", "idCategory", "lang_code", "course_type", "difficult", "status", "create_date"],
    "learning_courseuser": ["idUser", "idCourse", "status", "last_update"],
    "learning_course_rating_vote": ["idUser", "idCourse"],
    "app7020_content": ["id", "created"],
    "app7020_content_history": ["idUser", "idContent", "viewed"],
    "app7020_content_rating": ["idUser", "idContent"],
}

# Declared codes of the coded columns (text compares exactly).
ACCEPTED_VALUES = {
    "learning_course": [
        ("course_type", ["elearning", "classroom", "webinar"]),
        ("difficult", ["veryeasy", "easy", "medium", "difficult", "verydifficult"]),
        ("status", [0, 2]),
    ],
    "learning_courseuser": [
        ("status", [-2, -1, 0, 1, 2, 3, 4]),
    ],
    "app7020_content": [
        ("contenttype", [1, 2, 3, 4, 5, 6, 7, 10, 12, 13, 15, 16, 17, 18, 19, 20, 21, 22]),
    ],
}

# Natural keys of the interaction and setting tables.
COMPOSITE_KEYS = {
    "core_setting_user": ["id_user", "path_name"],
    "learning_courseuser": ["idUser", "idCourse"],
    "learning_course_rating_vote": ["idUser", "idCourse"],
    "app7020_content_rating": ["idUser", "idContent"],
}

TABLES = tuple(NOT_NULL_RULES)

def all_rules() -> list[tuple[str, str, str]]:
    """Every declared rule as (table, column, check); 44 in all."""
    rules = []
    for table in TABLES:
        rules += [(table, c, "unique") for c in UNIQUE_RULES.get(table, [])]
        rules += [(table, c, "not_null") for c in NOT_NULL_RULES.get(table, [])]
        rules += [(table, c, "accepted_values") for c, _ in ACCEPTED_VALUES.get(table, [])]
    return rules


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_unique(sources: dict[str, DataFrame | None]) -> DataFrame:
    """Repeated values of every declared unique column, per tenant."""
    return _union([unique_violations(df, t, UNIQUE_RULES[t]) for t, df in sources.items() if df is not None and t in UNIQUE_RULES])


def check_not_null(sources: dict[str, DataFrame | None]) -> DataFrame:
    """NULL counts of every declared not-null column, where above zero."""
    return _union([not_null_violations(df, t, NOT_NULL_RULES[t]) for t, df in sources.items() if df is not None and t in NOT_NULL_RULES])


def check_accepted_values(sources: dict[str, DataFrame | None]) -> DataFrame:
    """Undeclared codes of the coded columns, per tenant."""
    parts = [
        accepted_values_violations(df, t, column, values)
        for t, df in sources.items()
        if df is not None
        for column, values in ACCEPTED_VALUES.get(t, [])
    ]
    return _union(parts)


def check_unique_composite(sources: dict[str, DataFrame | None]) -> DataFrame:
    """Repeated composite keys per tenant and table."""
    return _union(
        [composite_key_violations(df, t, COMPOSITE_KEYS[t]) for t, df in sources.items() if df is not None and t in COMPOSITE_KEYS]
    )


def check_source_quality(sources: dict[str, DataFrame | None], tenants: DataFrame | None = None) -> DataFrame:
    """Every rule for every tenant: failures and pass, fail or skipped.

    Tenants are every ``customer_name`` in a source and every listed tenant.
    The rule list is attached to each tenant with ``explode`` (it is a fixed
    44-entry literal), then failures are joined on by tenant and rule; a rule
    with no computed failures belongs to a table the tenant lacks.
    """
    failures = _union(
        [
            rule_failures(df, t, UNIQUE_RULES.get(t, []), NOT_NULL_RULES.get(t, []), ACCEPTED_VALUES.get(t, []))
            for t, df in sources.items()
            if df is not None
        ]
    )
    # Every tenant with rows in a table has failure rows for it, so the failures list the tenants.
    present = [failures.select(TENANT)]
    if tenants is not None:
        present.append(tenants.select(F.col("customer_id").alias(TENANT)))
    universe = _union(present).distinct()
    rules = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(k).alias("check_name"))
                      for t, c, k in all_rules()])
    grid = universe.select(TENANT, F.explode(rules).alias("_r")).select(TENANT, "_r.*")
    joined = grid.join(failures, [TENANT, "table_name", "column_name", "check_name"], "left")
    status = F.when(F.col("failures").isNull(), F.lit("skipped")).when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return joined.select(TENANT, "table_name", "column_name", "check_name", "failures", status.alias("status"))


# --- SQL statements of the same checks, for cross-checks in other engines.


def _sql_unique(table: str, column: str) -> str:
    return (f"SELECT customer_name, '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS BIGINT) AS value, "
            f"count(*) AS n_records FROM {table} WHERE {column} IS NOT NULL GROUP BY customer_name, {column} HAVING count(*) > 1")


def _sql_not_null(table: str, column: str) -> str:
    return (f"SELECT customer_name, '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_records "
            f"FROM {table} WHERE {column} IS NULL GROUP BY customer_name")


def _sql_literal(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


def _sql_accepted(table: str, column: str, values) -> str:
    inlist = ", ".join(_sql_literal(v) for v in values)
    return (f"SELECT customer_name, '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
            f"count(*) AS n_records FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({inlist}) "
            f"GROUP BY customer_name, {column}")


def _sql_composite(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return f"""SELECT customer_name, '{table}' AS table_name, '{",".join(keys)}' AS key_columns,
  count(*) FILTER (WHERE ok AND n > 1) AS violating_keys, coalesce(sum(n) FILTER (WHERE ok AND n > 1), 0) AS violating_rows
FROM (SELECT customer_name, {k}, ({complete}) AS ok, count(*) AS n FROM {table} GROUP BY customer_name, {k})
GROUP BY customer_name"""


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_sql_unique(t, c) for t, cols in UNIQUE_RULES.items() for c in cols)
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(_sql_not_null(t, c) for t, cols in NOT_NULL_RULES.items() for c in cols)
CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    _sql_accepted(t, c, v) for t, rules in ACCEPTED_VALUES.items() for c, v in rules
)
CHECK_UNIQUE_COMPOSITE_SQL = "\nUNION ALL\n".join(_sql_composite(t, k) for t, k in COMPOSITE_KEYS.items())


def _sql_failures(table: str) -> str:
    parts = []
    for c in UNIQUE_RULES.get(table, []):
        parts.append(f"""SELECT customer_name, '{c}' AS column_name, 'unique' AS check_name,
  count(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS failures
FROM (SELECT customer_name, {c} AS v, count(*) AS n FROM {table} GROUP BY customer_name, {c}) GROUP BY customer_name""")
    for c in NOT_NULL_RULES.get(table, []):
        parts.append(f"SELECT customer_name, '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM {table} GROUP BY customer_name")
    for c, v in ACCEPTED_VALUES.get(table, []):
        inlist = ", ".join(_sql_literal(x) for x in v)
        parts.append(f"SELECT customer_name, '{c}', 'accepted_values', count(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({inlist})) "
                     f"FROM {table} GROUP BY customer_name")
    return "\nUNION ALL\n".join(f"SELECT customer_name, '{table}' AS table_name, * EXCLUDE (customer_name) FROM ({p})" for p in parts)


_RULES_VALUES = ", ".join(f"('{t}', '{c}', '{k}')" for t, c, k in all_rules())

CHECK_SOURCE_QUALITY_SQL = f"""
WITH tenants_all AS (
  {" UNION ".join(f"SELECT customer_name FROM {t}" for t in TABLES)} UNION SELECT customer_id FROM tenants),
rules(table_name, column_name, check_name) AS (VALUES {_RULES_VALUES}),
failures AS ({" UNION ALL ".join(f"SELECT * FROM ({_sql_failures(t)})" for t in TABLES)})
SELECT t.customer_name, r.table_name, r.column_name, r.check_name, f.failures,
       CASE WHEN f.failures IS NULL THEN 'skipped' WHEN f.failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM tenants_all t CROSS JOIN rules r
LEFT JOIN failures f ON f.customer_name = t.customer_name AND f.table_name = r.table_name
  AND f.column_name = r.column_name AND f.check_name = r.check_name
"""
