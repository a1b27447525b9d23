"""Connected components by contraction, for links of any number.

Every round gives each node a random priority and merges it into the
neighbour with the lowest one, if that is lower than its own. The merged graph
is smaller by a constant factor on average, whatever its shape, so a few rounds
leave no link. Names are then resolved backwards through the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegraph.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` of every node of ``links`` (``a``, ``b``, longs); one root per component, itself a node of it."""
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    merges = []
    while not links.isEmpty():
        priority = lambda c: F.xxhash64(F.lit(len(merges)), F.col(c))
        sides = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = sides.groupBy(F.col("a").alias("id")).agg(F.min(F.struct(priority("b").alias("order"), "b")).alias("next"))
        into = stored(lowest.select("id", F.when(F.col("next.order") < priority("id"), F.col("next.b"))
                                    .otherwise(F.col("id")).alias("into")), "merged")
        merges.append(into)
        left = into.select(F.col("id").alias("a"), F.col("into").alias("new_a"))
        right = into.select(F.col("id").alias("b"), F.col("into").alias("new_b"))
        merged = links.join(left, "a").join(right, "b").where("new_a <> new_b")
        links = stored(merged.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
    if not merges:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    roots = merges.pop().select("id", F.col("into").alias("root"))
    while merges:
        later = roots.select(F.col("id").alias("into"), "root")
        # A node that lost all its links in a round is its own root from then on.
        roots = merges.pop().join(later, "into", "left").select("id", F.coalesce("root", "into").alias("root"))
    return stored(roots, "roots")
