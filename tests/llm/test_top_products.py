"""Top-k inner products against brute force."""

from __future__ import annotations

import numpy as np

from coursegraph.llm import top_products as tp


def brute(queries, vectors, k):
    return {(q, rank, j, score) for q, x in queries for rank, (score, j) in enumerate(
        sorted(((int(np.dot(x, y)), j) for j, y in vectors if j != q), key=lambda p: (-p[0], p[1]))[:k], 1)}


def test_matches_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(tp, "VECTORS_PER_BLOCK", 60)
    monkeypatch.setattr(tp, "QUERIES_PER_BLOCK", 10)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 4, 5).tolist()) for i in range(300)]
    rows += [(i, [1, 0, 2, 0, 0]) for i in range(300, 400)] + [(400, [0] * 5)]
    table = spark.createDataFrame(rows, "id long, x array<long>")
    queries = [r for r in rows if r[0] % 20 == 0]
    got = tp.top_products(spark.createDataFrame(queries, table.schema), table, 5)
    assert set(map(tuple, got.collect())) == brute(queries, rows, 5)


def test_reading_stops_before_the_end():
    ids = np.arange(5000)
    vectors = np.zeros((5000, 3), np.int64)
    vectors[:, 0] = ids
    lists = tp.SortedLists(ids, vectors)
    read = []
    lists.vectors = type("Spy", (), {"__getitem__": lambda self, rows: read.append(len(rows)) or vectors[rows]})()
    found, scores = lists.top(4999, np.array([2, 0, 0]), 3)
    assert found.tolist() == [4998, 4997, 4996] and scores.tolist() == [9996, 9994, 9992]
    assert sum(read) < 50


def test_bad_vectors_take_no_part(spark):
    rows = [(0, [0.5, -0.001]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0, 1.0]), (6, [2.0])]
    got = tp.quantized(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v", 256)
    assert {r.id: r.x for r in got.collect()} == {0: [128, -1], 5: [256, 256], 6: [512]}
    assert [tuple(r) for r in tp.top_products(got.where("id = 0"), got, 5).orderBy("rank").collect()] == [
        (0, 1, 6, 65536), (0, 2, 5, 32512)]
    assert tp.top_products(got.limit(0), got.limit(0), 5).count() == 0


def test_queries_that_share_an_id_get_a_list_each(spark):
    table = spark.createDataFrame([(0, [1, 0]), (0, [0, 1]), (0, [0, 1]), (1, [5, 2]), (2, [3, 4])], "id long, x array<long>")
    got = tp.top_products(table.where("id = 0"), table, 1)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 5), (0, 1, 2, 4)]


def test_large_components_stay_exact(spark):
    rng = np.random.default_rng(8)
    for size in (2**9, 2**20, 2**28):
        rows = [(i, rng.integers(-size, size, 6).tolist()) for i in range(80)]
        table = spark.createDataFrame(rows, "id long, x array<long>")
        assert set(map(tuple, tp.top_products(table.where("id < 9"), table, 4).collect())) == brute(rows[:9], rows, 4)
