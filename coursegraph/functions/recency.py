"""Recency scoring: how long ago something happened, as a score from 9 (this week) to 1.

All scores are built from Spark column expressions, so they run inside
whole-stage code generation. The clock is an explicit whole-second ``as_of``
fixed once per run, so every model of one run agrees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The scoring clock of the bundled export snapshot (2024-02-01 00:00:00 UTC).
EXPORT_CLOCK = "2024-02-01 00:00:00"

# Age buckets in seconds: an age below 604800 (7 days) scores 9; otherwise the
# first inclusive upper bound that holds the age gives the score; older ages,
# and unknown times, score 1. Bounds are 14, 28, 56, 112, 224, 448 and 896 days.
RECENCY_BELOW_ONE_WEEK = 604800
RECENCY_BOUNDS = [
    (1209600, 8),
    (2419200, 7),
    (4838400, 6),
    (9676800, 5),
    (19353600, 4),
    (38707200, 3),
    (77414400, 2),
]


def clock_seconds(as_of: str | dt.datetime | int | Column) -> int | Column:
    """Whole epoch seconds of a clock given as 'yyyy-MM-dd HH:mm:ss' UTC text, datetime or seconds.

    A column of seconds gives every row a clock of its own.
    """
    if isinstance(as_of, (int, Column)):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return int(as_of.timestamp())


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a long column."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def age_seconds_from_millis(millis: Column, as_of: str | dt.datetime | int) -> Column:
    """Clock seconds minus whole seconds of an epoch-millisecond time."""
    return F.lit(clock_seconds(as_of)) - floor_div(millis.cast("long"), 1000)


def age_seconds_from_timestamp(ts: Column, as_of: str | dt.datetime | int, legacy_scale: bool = False) -> Column:
    """Clock seconds minus whole unix seconds of a timestamp.

    ``legacy_scale`` divides the unix seconds by 1000 first, which is how the
    original timestamp scoring behaved; it places every real date in January
    1970, so every row scores 1.
    """
    seconds = F.unix_seconds(ts.cast("timestamp"))
    if legacy_scale:
        seconds = floor_div(seconds, 1000)
    return F.lit(clock_seconds(as_of)) - seconds


def recency_from_age(age: Column) -> Column:
    """Score an age in seconds (NULL scores 1)."""
    expr = F.when(age.isNull(), F.lit(1)).when(age < RECENCY_BELOW_ONE_WEEK, F.lit(9))
    for bound, score in RECENCY_BOUNDS:
        expr = expr.when(age <= bound, F.lit(score))
    return expr.otherwise(F.lit(1)).cast("int")


def recency_from_millis(millis: Column, as_of: str | dt.datetime | int) -> Column:
    """Recency score of an epoch-millisecond time."""
    return recency_from_age(age_seconds_from_millis(millis, as_of))


def recency_from_timestamp(ts: Column, as_of: str | dt.datetime | int, legacy_scale: bool = False) -> Column:
    """Recency score of a timestamp."""
    return recency_from_age(age_seconds_from_timestamp(ts, as_of, legacy_scale))


def recency_sql(age_sql: str) -> str:
    """The same scoring as a SQL CASE over an age expression (for SQL checks)."""
    parts = [f"WHEN ({age_sql}) IS NULL THEN 1", f"WHEN ({age_sql}) < {RECENCY_BELOW_ONE_WEEK} THEN 9"]
    parts += [f"WHEN ({age_sql}) <= {bound} THEN {score}" for bound, score in RECENCY_BOUNDS]
    return "CASE " + " ".join(parts) + " ELSE 1 END"
