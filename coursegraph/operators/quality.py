"""Data checks over tenant exports. Checks report violations; they never filter data.

Each check reads a table once: several columns of one table are unpivoted
into ``(column_name, value)`` rows or aggregated side by side, so a table
costs one scan and one shuffle whatever the number of rules on it.
Counting is partial-aggregated, so a value shared by a large share of rows
(a hot asset id) is pre-counted on every map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegraph.sources.tables import TENANT


def unique_violations(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Non-NULL values that occur in more than one row of a tenant's table, each column on its own.

    Columns: customer_name, table_name, column_name, value (long), n_records.
    """
    long_form = df.select(TENANT, *[F.col(c).cast("long").alias(c) for c in columns]).unpivot(
        [TENANT], list(columns), "column_name", "value"
    )
    return (
        long_form.where(F.col("value").isNotNull())
        .groupBy(TENANT, "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select(TENANT, F.lit(table).alias("table_name"), "column_name", "value", "n_records")
    )


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL rows per tenant and column, zero counts included.

    Columns: customer_name, table_name, column_name, n_records.
    """
    wide = df.groupBy(TENANT).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([TENANT], list(columns), "column_name", "n_records").select(
        TENANT, F.lit(table).alias("table_name"), "column_name", "n_records"
    )


def not_null_violations(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Tenant and column pairs with at least one NULL, with the number of such rows."""
    return null_counts(df, table, columns).where(F.col("n_records") > 0)


def _value_text(column: str):
    return F.col(column).cast("string")


def accepted_values_violations(df: DataFrame, table: str, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``, as text, with their row counts. NULL passes.

    Columns: customer_name, table_name, column_name, value (string), n_records.
    """
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(TENANT, _value_text(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(TENANT, F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_records")
    )


def composite_key_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Per tenant with rows: keys in more than one row and the rows carrying them (NULL keys ignored).

    Columns: customer_name, table_name, key_columns, violating_keys, violating_rows.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    per_key = df.groupBy(TENANT, *keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_bad", complete & (F.col("_n") > 1))
    return per_key.groupBy(TENANT).agg(
        F.count_if(F.col("_bad")).alias("violating_keys"),
        F.coalesce(F.sum(F.when(F.col("_bad"), F.col("_n"))), F.lit(0)).cast("long").alias("violating_rows"),
    ).select(TENANT, F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
             "violating_keys", "violating_rows")


def rule_failures(df: DataFrame, table: str, unique: Sequence[str], not_null: Sequence[str],
                  accepted: Sequence[tuple[str, Sequence]]) -> DataFrame:
    """Failure counts of every rule on one table, per tenant with rows in it.

    unique: non-NULL values occurring more than once; not_null: NULL rows;
    accepted_values: distinct non-NULL values outside the list.
    Columns: customer_name, table_name, column_name, check_name, failures.
    """
    parts = []
    if unique:
        per_value = (
            df.select(TENANT, *[F.col(c).cast("long").alias(c) for c in unique])
            .unpivot([TENANT], list(unique), "column_name", "value")
            .groupBy(TENANT, "column_name", "value")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        parts.append(
            per_value.groupBy(TENANT, "column_name")
            .agg(F.count_if(F.col("value").isNotNull() & (F.col("_n") > 1)).alias("failures"))
            .select(TENANT, "column_name", F.lit("unique").alias("check_name"), "failures")
        )
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn__{c}") for c in not_null]
    aggs += [
        F.count_distinct(F.when(~F.col(c).isin(list(v)), F.col(c))).alias(f"av__{c}") for c, v in accepted
    ]
    if aggs:
        wide = df.groupBy(TENANT).agg(*aggs)
        cols = [f"nn__{c}" for c in not_null] + [f"av__{c}" for c, _ in accepted]
        long_form = wide.unpivot([TENANT], cols, "_rule", "failures")
        parts.append(
            long_form.select(
                TENANT,
                F.split_part(F.col("_rule"), F.lit("__"), F.lit(2)).alias("column_name"),
                F.when(F.col("_rule").startswith("nn__"), F.lit("not_null")).otherwise(F.lit("accepted_values")).alias(
                    "check_name"
                ),
                F.col("failures").cast("long").alias("failures"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(TENANT, F.lit(table).alias("table_name"), "column_name", "check_name", "failures")
