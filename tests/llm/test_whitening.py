"""Whitening against a full eigendecomposition, and exact deviations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from dispensary.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def steps(vectors):
    return np.floor(256 * np.asarray(vectors, dtype=np.float32).astype(float)).astype(int)


@pytest.mark.parametrize("width", [3, 40, 150])
def test_equals_full_decomposition(spark, width):
    rng = np.random.default_rng(width)
    own = rng.standard_normal((600, width)) * np.linspace(1, 0.2, width) + 3  # a mean far from 0
    vectors = np.vstack([own, np.repeat(own[:1], 300, axis=0)])  # copies count once
    rows, fitted = whiten(table(spark, vectors))
    x = np.unique(steps(vectors), axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    k = min(4, width)
    assert fitted.n == len(x) == 600 and len(fitted.values) == k
    assert np.allclose(fitted.values, values[::-1][:k], rtol=1e-11)
    assert np.allclose(np.abs(np.diag(fitted.vectors.T @ directions[:, ::-1][:, :k])), 1, atol=1e-12)
    assert np.allclose(fitted.explained, values[::-1][:k] / values.sum(), rtol=1e-11)
    got = {r.vec_id: r for r in rows.collect()}
    white = np.array([got[i].whitened for i in range(600)])
    assert len(got) == 900 and np.allclose(np.cov(white.T, bias=True), np.eye(k), atol=1e-9) and fitted.identity_error < 1e-9
    total = x.sum(axis=0).tolist()
    for i in (0, 7, 899):
        assert got[i].deviation == sum((600 * int(a) - s) ** 2 for a, s in zip(steps(vectors)[i], total))


def test_close_eigenvalues_are_certified(spark):
    """Directions of nearly equal variance, as embeddings without structure have them."""
    vectors = np.random.default_rng(5).standard_normal((3000, 200))
    fitted = whiten(table(spark, vectors))[1]
    v = np.cov(steps(vectors).T, bias=True)
    assert np.linalg.norm(v @ fitted.vectors - fitted.vectors * fitted.values, axis=0).max() < 1e-10 * fitted.values[0]
    assert np.allclose(fitted.values, np.linalg.eigvalsh(v)[::-1][:4], rtol=1e-11)


def test_odd_vectors(spark):
    bad = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf, 0.0]]
    good = [[0.0, 1.0], [0.0, 3.0], [0.0, 3.0], [0.0], [0.0, 1e30]]
    docs = table(spark, bad + good).selectExpr("*", "1 as x", "2 as deviation", "3 as whitened")
    rows, fitted = whiten(docs)
    got = {r.vec_id: r for r in rows.collect()}
    assert set(got) == {5, 6, 7, 8, 9} and fitted.n == 4 and len(fitted.values) == 1  # one direction has variance
    assert got[9].deviation is None and got[6].whitened == got[7].whitened


def test_missing_ids_keep_the_others_exact(spark):
    rows = [(None, [1.0, 2.0], 0), (2**60 + 1, [2.0, 1.0], 0), (2**60 + 1, [5.0, 1.0], 0)]
    found, _ = whiten(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.vec_id or 0 for r in found.collect()) == [0, 2**60 + 1, 2**60 + 1]


def test_too_few_vectors(spark):
    rows, fitted = whiten(table(spark, []))
    assert rows.count() == 0 and fitted.n == 0
    rows, fitted = whiten(table(spark, [[1.0, 2.0], [1.0, 2.0]]))
    assert [r.whitened for r in rows.collect()] == [[], []] and fitted.n == 1
    assert fit_whitening(spark.createDataFrame([([],), ([],)], "x array<bigint>")).n == 0
