"""Exact top-k inner products by the threshold algorithm.

Vectors are dealt into blocks. In a block, every dimension has a list of the
vectors sorted by that component. A query reads all lists in step, from the
end that its own sign favours, and scores each vector when it first appears.
No unread vector can score more than the sum of the next unread components,
so reading stops as soon as that bound falls below the query's k-th result, or
when every vector has appeared.
Each block gives at most k results a query; the best k of these are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
FIRST_DEPTH = 8  # list entries read in the first step; every step doubles the depth


def quantized(df: DataFrame, id_col: str, vec_col: str, scale: int) -> DataFrame:
    """``id`` and integer components floor(scale * x); vectors that are null or hold a null or non-finite x are left out."""
    x = F.transform(F.col(vec_col), lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (df.where(F.col(vec_col).isNotNull() & ~F.coalesce(bad, F.lit(True)))
            .select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("x")))


def exact_type(*matrices: np.ndarray) -> type:
    """The fastest number type in which products of rows of two whole-number matrices come out exact."""
    most = float(matrices[0].shape[1]) * np.prod([float(np.abs(m).max(initial=0)) for m in matrices])
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


class SortedLists:
    """One block of vectors with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")  # so that a smaller row number means a smaller id
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own, ties to the smaller id."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        unread = self.ids != query_id
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        start, end = 0, min(FIRST_DEPTH, n)
        if not len(up) and not len(down):  # every vector scores 0
            rows = np.flatnonzero(unread)[:k]
            return self.ids[rows], np.zeros(len(rows), np.int64)
        while True:
            seen = np.zeros(n, bool)
            seen[self.order[n - end:n - start, up]] = True
            seen[self.order[start:end, down]] = True
            new = np.flatnonzero(seen & unread)
            unread[new] = False
            found = self.vectors[new] @ query
            if len(scores) == k:  # most vectors cannot enter the k best and need no sorting
                good = found >= scores[-1]
                new, found = new[good], found[good]
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, found.astype(np.int64)])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            if end == n or not unread.any():
                break
            bound = self.values[n - end - 1, up] @ query[up] + self.values[end, down] @ query[down]
            if len(scores) == k and scores[-1] > bound:
                break
            start, end = end, min(2 * end, n)
        return self.ids[rows], scores


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, x in zip(out, vectors, strict=True):
        row[:len(x)] = x
    return out


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k largest inner products of every query with all vectors but its own.

    Both tables have ``id`` (long) and ``x`` (array of long); a shorter vector
    counts as ending in zeros. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer than k
    candidates gets all of them. Repeated vectors each take a rank. Queries that
    share an id but not a vector get a list each, under the same id; repeated
    queries get one. Empty tables give no rows. Components up to 2**28 keep scores
    inside a long.
    """
    queries = queries.select("id", "x", F.xxhash64("x").alias("asked")).distinct()
    n_vectors, n_queries = vectors.count(), queries.count()
    blocks = max(1, -(-n_vectors // VECTORS_PER_BLOCK))
    query_blocks = max(1, -(-n_queries // QUERIES_PER_BLOCK))

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.select("id", "x", "asked", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"),
                          every(blocks).alias("block"))
    right = vectors.select("id", "x", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
                           every(query_blocks).alias("query_block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            width = max(map(len, [*held["x"], *asked["x"]]))
            vectors, wanted = _matrix(held["x"], width), _matrix(asked["x"], width)
            number = exact_type(vectors, wanted)
            lists = SortedLists(held["id"].to_numpy(), vectors.astype(number))
            for query_id, query, x in zip(asked["id"], asked["asked"], wanted.astype(number), strict=True):
                ids, scores = lists.top(query_id, x, k)
                found.append(np.column_stack([np.full(len(ids), query_id), np.full(len(ids), query), ids, scores]))
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 4), np.int64), columns=["query_id", "asked", "vec_id", "score"])

    found = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInPandas(
        search, "query_id long, asked long, vec_id long, score long")
    best = Window.partitionBy("query_id", "asked").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
