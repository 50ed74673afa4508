"""Top-k search against brute force."""

from __future__ import annotations

import math

import numpy as np

from tierlake.llm import search


def brute(vectors, k=5):
    whole = {i: np.array([math.floor(256 * float(np.float32(x))) for x in v], object) for i, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in whole:
        if q % 50 == 0:
            score = lambda v: min(max(int(whole[q] @ v), -(1 << 63)), (1 << 63) - 1)
            best = sorted((-score(v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:k]
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


def run(spark, vectors, monkeypatch=None):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    rows = search.quantise(table)
    return sorted(map(tuple, search.top_k(rows, rows.where("id % 50 = 0")).collect()))


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", 300)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 10)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(i, (centres[i % 12] + 0.3 * rng.normal(size=16)).astype(np.float32).tolist()) for i in range(900)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(200)]  # many ties
    vectors += [(2000, None), (2050, [1.0] * 15 + [None]), (2100, [float("nan")] * 16), (2150, [float("inf")] * 16), (2200, [0.0] * 16)]
    assert run(spark, vectors) == brute(vectors)


def test_few_rows(spark):
    assert run(spark, [(50, [1.0, 2.0])]) == []
    assert run(spark, [(50, [1.0, 2.0]), (51, [-1.0, 0.5]), (52, [1.0, 2.0])]) == [(50, 1, 52, 327680), (50, 2, 51, 0)]
    assert run(spark, []) == []


def test_large_components(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(i, (rng.normal(size=8) * scale).astype(np.float32).tolist()) for i, scale in enumerate([1e5, 1e8, 1e8, 1e9, 1e12], 1000)]
    vectors += [(1050, vectors[301][1]), (1100, [1e5] + [0.0] * 7), (1101, [3e9] + [1.0] * 7)]
    assert run(spark, vectors) == brute(vectors)


def test_lengths_and_repeated_ids(spark):
    vectors = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [5.0]), (50, [3.0]), (51, [1.0, 1.0])]
    assert run(spark, vectors) == brute(vectors)
    repeated = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0])]
    assert run(spark, repeated) == sorted([(0, rank, 1, score) for rank in (1, 2) for score in (65536, 131072)])
