"""Merging new nodes and edges into an earlier graph snapshot.

``merge_nodes(match="key")`` is an upsert: incoming nodes replace existing
ones with the same key, conflicts inside the incoming set go to the greatest
properties, and no node is deleted. ``merge_nodes(match="all")`` keeps a
node unless another has the same label and every property, so a node whose
properties changed (a new recency bucket) appears twice; each such version
gets its own id. Edges merge as a distinct union: different properties give
parallel edges and nothing is updated. All three are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegraph.operators.relational import greatest_per_key


def merge_nodes(existing: DataFrame, incoming: DataFrame, key: Sequence[str] = ("id",), match: str = "key") -> DataFrame:
    """Merge ``incoming`` node rows into ``existing`` (same columns)."""
    key = list(key)
    if match == "key":
        props = [c for c in incoming.columns if c not in key]
        winners = greatest_per_key(incoming, key, props).select(*incoming.columns)
        kept = existing.join(winners.select(*key), key, "left_anti")
        return kept.unionByName(winners)
    if match == "all":
        # One row per distinct property set (grouping treats NULLs as equal); its id is the
        # node's own id without an earlier version mark, then a hash of all its properties.
        props = [c for c in incoming.columns if c not in key]
        both = existing.unionByName(incoming.select(*existing.columns))
        base = F.regexp_replace(F.col(key[0]), "#[0-9a-f]{16}$", "")
        grouped = both.groupBy(*props).agg(F.min(base).alias("_base"))
        # The hash skips NULLs, so it also gets to know where they are.
        hashed = F.xxhash64(*[x for c in props for x in (F.col(c).isNull(), F.col(c))])
        version = F.lpad(F.lower(F.hex(hashed)), 16, "0")
        return grouped.select(F.concat(F.col("_base"), F.lit("#"), version).alias(key[0]), *props).select(*incoming.columns)
    raise ValueError(f"match must be 'key' or 'all', not {match!r}")


def merge_edges(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct union of two edge sets; existing edges are never removed or changed."""
    return existing.unionByName(incoming.select(*existing.columns)).distinct()
