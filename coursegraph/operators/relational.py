"""Relational building blocks shared by the models, the graph and the reports.

Each operator is a composition of built-in DataFrame operations. Aggregations
are chosen so that Spark can combine partially before shuffling (counts,
min/max of structs), which keeps a key that holds a large share of all rows
from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegraph.sources.tables import TENANT

# Largest row count of a side that joins may broadcast explicitly; beyond it
# the join is left to the planner (sort-merge, or a runtime broadcast when
# adaptive execution measures the side as small).
BROADCAST_ROW_LIMIT = 100_000


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates collapse; rows differing in any column stay."""
    return df.distinct()


def scope_keys(user_col: str, id_scope: str) -> list[str]:
    """Key columns that identify a user: tenant and id, or (``global``) the id alone."""
    if id_scope == "tenant":
        return [TENANT, user_col]
    if id_scope == "global":
        return [user_col]
    raise ValueError(f"id_scope must be 'tenant' or 'global', not {id_scope!r}")


def repeat_user_keys(rows: DataFrame, user_col: str, id_scope: str = "tenant", min_rows: int = 2) -> DataFrame:
    """Keys of users with at least ``min_rows`` rows in ``rows`` (NULL users never qualify).

    Counting is a partial aggregation, so a very active user is pre-counted
    on every map task before the shuffle.
    """
    keys = scope_keys(user_col, id_scope)
    return (
        rows.where(F.col(user_col).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= min_rows)
    )


def keep_repeat_users(rows: DataFrame, user_col: str, id_scope: str = "tenant", min_rows: int = 2) -> DataFrame:
    """Every row of users with at least ``min_rows`` rows; a semi-join, so rows are never multiplied.

    Adaptive execution splits a skewed user's partition of the probe side.
    """
    keys = scope_keys(user_col, id_scope)
    qualified = repeat_user_keys(rows, user_col, id_scope, min_rows).select(*keys)
    return rows.join(qualified, on=keys, how="left_semi")


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns, compared left to right with NULL lowest, are greatest.

    Implemented as ``max(struct(...))``, a partial aggregation with no window
    and no sort of a whole group.
    """
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*keys).agg(F.max(packed).alias("_best")).select(
        *[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in order + rest]
    )


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``limit`` rows.

    Counting is a cheap job on the small tables this is meant for (tenant
    lists); a larger side is returned unmarked and joined by shuffle.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


# Joined rows one task should produce at most for a single key before the key is split.
ROWS_PER_SPLIT = 2_000_000


def spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str], split_by: str,
                rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Inner equi-join that splits keys whose output would be large over several tasks.

    A key's output is (left rows) x (right rows). Adaptive skew handling only
    splits partitions that are large in bytes, so a key with few input rows
    but a large product (a popular item joined to its many co-items) would
    otherwise be produced by one task. Here each key gets
    ``ceil(product / rows_per_split)`` salts: the left
    row goes to the salt given by a hash of ``split_by``, and the right rows
    are copied to every salt of their key, so each output row is made exactly
    once. Keys with a small product keep one salt and join as usual.
    """
    keys = list(keys)
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lc"))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rc"))
    splits = lc.join(rc, keys).select(
        *keys,
        F.greatest(F.lit(1), F.ceil(F.col("_lc") * F.col("_rc") / F.lit(rows_per_split)))
        .cast("int").alias("_n"),
    )
    salted_left = left.join(splits, keys).withColumn("_salt", F.pmod(F.xxhash64(F.col(split_by)), F.col("_n")).cast("int"))
    salted_right = right.join(splits, keys).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    return salted_left.drop("_n").join(salted_right.drop("_n"), keys + ["_salt"]).drop("_salt")
