"""Eigenvectors against known ones, and whitened tables against plain numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tierlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("gaps", [[5, 4, 3, 2, 1], [1, 1, 1, 1, 1], [3, 3 - 1e-9, 3 - 2e-9, 1, 1 - 1e-12], [7, 0, 0, 0, 0], [1e12, 1e-3, 1e-3 - 1e-9, 1e-7, 0]])
def test_eigenvectors_to_double_precision(gaps):
    rng = np.random.default_rng(1)
    basis = rng.normal(size=(5, 5)).astype(np.longdouble)
    for k in range(5):  # orthonormal in higher precision; twice is enough
        for _ in range(2):
            basis[:, k] -= basis[:, :k] @ (basis[:, :k].T @ basis[:, k])
        basis[:, k] /= np.sqrt(basis[:, k] @ basis[:, k])
    exact = np.array(gaps, np.longdouble)
    matrix = (basis * exact) @ basis.T
    values, vectors = whitening.eigenvectors(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * values).max() < 4e-16 * gaps[0]
    assert np.abs(values - exact).max() < 4e-16 * gaps[0]
    if len(set(gaps)) == 5 and gaps[0] < 10:
        gap = min(-np.diff(gaps))
        assert np.abs(np.abs((basis * vectors).sum(0)) - 1).max() < 1e-15 / gap


def reference(rows):
    """Ids, whole-number vectors and the covariance of the distinct ones, of vectors that take part."""
    known = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([np.floor(64 * np.array(v, np.float32).astype(float)) + 1_000_000 for _, v in known]).astype(int)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(0)
    return [i for i, _ in known], x, distinct, centred.T @ centred / len(distinct)


def check(spark, rows, components=16):
    vectors = whitening.quantise(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS deviation", "5 AS n").repartition(3))
    learned = whitening.fit(vectors, components)
    got = whitening.apply(vectors, learned).collect()
    ids, x, distinct, covariance = reference(rows)
    assert sorted(r.vec_id for r in got) == sorted(ids) and learned.n == len(distinct)
    assert learned.identity_error < 1e-10 and math.isclose(learned.total, np.trace(covariance), rel_tol=1e-12)
    values = np.linalg.eigvalsh(covariance)[::-1][: len(learned.values)]
    assert np.allclose(learned.values, values, rtol=1e-9)
    sums = [int(s) for s in distinct.sum(0)]
    exact = {i: sum((len(distinct) * int(c) - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in zip(ids, x, strict=True)}
    white = (x - distinct.mean(0)) @ learned.components / np.sqrt(learned.values)
    for r in got:
        assert r.deviation == (exact[r.vec_id] if exact[r.vec_id] < 1 << 63 else None) and r.n == 5
        assert np.allclose(r.whitened, white[ids.index(r.vec_id)], atol=1e-7)
    return learned


def test_matches_numpy(spark):
    rng = np.random.default_rng(2)
    made = (rng.normal(size=(400, 20)) * rng.uniform(0.1, 1, 20)).astype(np.float32).tolist()
    rows = list(enumerate([*made, made[0], made[0], made[1]]))
    odd = [None, [], [1.0, None] * 10, [math.nan] * 20, [math.inf] * 20]
    assert check(spark, rows + [(1000 + i, v) for i, v in enumerate(odd)]).components.shape == (20, 16)


def test_large_values_and_few_vectors(spark):
    assert check(spark, [(1, [1e8, 0.0, 1.0]), (2, [0.0, 1.0, 1.0]), (3, [-1e8, 5.0, 1.0]), (4, [3.0, 9.0, 1.0])]).components.shape == (3, 2)
    assert check(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]).components.shape == (2, 0)


def test_lengths_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0]), (3, [3.0, 2.0]), (4, [1e30, 1.0]), (None, [0.0, 0.0])], SCHEMA)
    assert {r.vec_id for r in whitening.quantise(rows).collect()} == {2, 3, None}
    none = whitening.quantise(rows.limit(0))
    assert whitening.apply(none, whitening.fit(none)).collect() == []
