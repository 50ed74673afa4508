"""PageRank on small hand-built graphs against a dense power iteration."""

from __future__ import annotations

import numpy as np
import pytest

from tierlake.functions.joins import fits_broadcast
from tierlake.operators import graph

# Made up for the test: node 4 has no out-edges, node 5 has no in-edges, 1 loops to itself.
EDGES = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 4, 5.0), (5, 3, 1.0), (1, 1, 1.0), (1, 2, 1.0)]


def dense_pagerank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    W = np.zeros((n, n))
    for u, v, w in edges:
        W[idx[u], idx[v]] += w
    out = W.sum(axis=1)
    P = np.divide(W, out[:, None], out=np.zeros_like(W), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        nxt = (1 - d) / n + d * (r @ P + r[out == 0].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            return dict(zip(nodes, nxt))
        r = nxt
    return dict(zip(nodes, r))


@pytest.mark.parametrize("most_broadcast_bytes", [1_000_000, 0])
def test_pagerank_matches_dense_iteration(spark, most_broadcast_bytes):
    edges = spark.createDataFrame(EDGES, "src int, dst int, weight double")
    got = {r.node: r.rank for r in graph.pagerank(edges, most_broadcast_bytes=most_broadcast_bytes).collect()}
    expected = dense_pagerank(EDGES)
    assert got.keys() == expected.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[k] - expected[k]) < 1e-8 for k in got)


def test_pagerank_of_no_edges_is_empty(spark):
    edges = spark.createDataFrame([], "src int, dst int, weight double")
    assert graph.pagerank(edges).collect() == []


def test_lookup_size_is_counted_in_bytes(spark):
    rows = spark.createDataFrame([(i, "é" * 50) for i in range(100)], "id int, name string")  # 116 bytes each
    assert fits_broadcast(rows, 11_600) and not fits_broadcast(rows, 11_599) and not fits_broadcast(rows, 0)
    assert fits_broadcast(rows.limit(0), 0)
