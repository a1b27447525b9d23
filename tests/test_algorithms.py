"""Graph algorithms against brute-force answers on small made-up graphs."""

from __future__ import annotations

import numpy as np

import pytest

VERTICES = ["a", "b", "c", "d", "e", "f", "g", "h", "lonely"]
LINKS = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a"), ("e", "f"), ("f", "g"), ("g", "h"), ("h", "e"), ("a", "a")]


def _frames(spark, vertices, links):
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    e = spark.createDataFrame(links, "src string, dst string")
    return v, e


def test_jobs_on_bundled_tables_match_brute_force(spark):
    from coursegraph import jobs
    from coursegraph.plans import graph as g
    from tests.conftest import data
    from tests.helpers import duck

    root = data("sf0.001")
    con = duck(root)
    vertices = [r[0] for r in con.execute(g._graph_sql("SELECT id FROM vertices WHERE label IN ('User','Course','Asset')")).fetchall()]
    links = con.execute(g._graph_sql(
        "SELECT DISTINCT src, dst FROM all_edges WHERE rel_type IN ('IS_ENROLLED','HAS_WATCHED','HAS_RATED')")).fetchall()
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    sizes = {}
    for v in vertices:
        sizes[find(v)] = sizes.get(find(v), 0) + 1
    got = {r.id: (r.component, r.size) for r in jobs.learner_components(spark, root).collect()}
    assert got == {v: (find(v), sizes[find(v)]) for v in vertices}

    nodes = [r[0] for r in con.execute(g._graph_sql("SELECT id FROM vertices WHERE label IN ('User','Course')")).fetchall()]
    pairs = con.execute(g._graph_sql("SELECT DISTINCT src, dst FROM e_enrolled")).fetchall()
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    src = np.array([idx[a] for a, b in pairs] + [idx[b] for a, b in pairs], dtype=int)
    dst = np.array([idx[b] for a, b in pairs] + [idx[a] for a, b in pairs], dtype=int)
    deg = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        recv = np.zeros(n)
        np.add.at(recv, dst, r[src] / deg[src])
        r = 0.15 / n + 0.85 * recv + 0.85 * r[deg == 0].sum() / n
    ranks = {row.id: row.rank for row in jobs.course_pagerank(spark, root).collect()}
    assert set(ranks) == {v for v in nodes if v.startswith("Course:")}
    for v, rank in ranks.items():
        assert abs(rank - r[idx[v]]) / r[idx[v]] < 1e-3


def test_community_job_matches_plain_label_propagation(spark):
    from collections import Counter

    from coursegraph import jobs
    from coursegraph.plans import graph as g
    from tests.conftest import data
    from tests.helpers import duck

    root = data("sf0.001")
    con = duck(root)
    vertices = [r[0] for r in con.execute(g._graph_sql("SELECT id FROM vertices WHERE label IN ('User','Course','Asset')")).fetchall()]
    links = con.execute(g._graph_sql(
        "SELECT DISTINCT src, dst FROM all_edges WHERE rel_type IN ('IS_ENROLLED','HAS_WATCHED')")).fetchall()
    neighbours = {v: set() for v in vertices}
    for a, b in links:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    label = {v: v for v in vertices}
    seen = set()
    while tuple(label.values()) not in seen:
        seen.add(tuple(label.values()))
        new = {}
        for v in vertices:
            votes = Counter(label[w] for w in neighbours[v])
            votes[label[v]] += 1
            top = max(votes.values())
            new[v] = min(x for x, c in votes.items() if c == top)
        label = new
    sizes = Counter(label.values())
    got = {r.id: (r.community, r.size) for r in jobs.community_labels(spark, root).collect()}
    assert got == {v: (label[v], sizes[label[v]]) for v in vertices}
