"""Small column functions for text values and for handing tables to outside stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text form of timestamps handed to the graph store.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def normalize_language(value: Column) -> Column:
    """Lower-case a language setting by Unicode rules; no trimming; NULL stays NULL."""
    return F.lower(value)


def timestamp_text(ts: Column, fmt: str = TIMESTAMP_TEXT_FORMAT) -> Column:
    """A timestamp as text in the session time zone (UTC in every job)."""
    return F.date_format(ts, fmt)


def stringify_timestamps(df: DataFrame, fmt: str = TIMESTAMP_TEXT_FORMAT) -> DataFrame:
    """Turn every timestamp column into text; epoch-millisecond longs stay numeric."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = timestamp_text(c, fmt).alias(field.name)
        cols.append(c)
    return df.select(*cols)
