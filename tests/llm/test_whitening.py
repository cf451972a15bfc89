"""Whitening against a dense eigendecomposition, and the incremental steps on their own."""

from __future__ import annotations

import numpy as np
import pytest

from marthouse.llm import whitening
from marthouse.llm.whitening import Spectrum


def scatter(x: np.ndarray) -> np.ndarray:
    away = x - x.mean(axis=0)
    return away.T @ away


@pytest.mark.parametrize("size, n", [(1, 9), (3, 2), (6, 80), (24, 400)])
def test_rank_one_updates_and_merges_follow_the_scatter(size, n):
    rng = np.random.default_rng(size)
    x = 1e6 + np.floor(rng.standard_normal((n, size)) * np.linspace(1, 9, size))
    x[n // 2] = x[0]
    x[:, size // 2] = x[:, 0]  # a direction without variance
    parts = [Spectrum(size) for _ in range(3)]
    for k, row in enumerate(x):
        parts[k * 2 // n].add(row)
    for other in parts[1:]:
        parts[0].merge(other)
    found, want = parts[0], scatter(x)
    assert found.n == n and np.allclose(found.mean, x.mean(axis=0), rtol=0, atol=1e-7)
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(size), atol=1e-10)
    assert np.allclose(found.vectors * found.values @ found.vectors.T, want, atol=1e-6 * max(1, np.abs(want).max()))


def test_whitening_matches_a_dense_decomposition(spark):
    rng = np.random.default_rng(1)
    x = 1e5 + rng.standard_normal((300, 8)) @ rng.standard_normal((8, 8)) * 3
    x[10:14] = x[9]
    odd = [None, [], [1.0], [None] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7]
    rows = [(k, v) for k, v in enumerate([*x.tolist(), *odd])] + [(None, x[0].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(40)
    usable = whitening.usable_vectors(df)
    assert usable.count() == 301
    model = whitening.fit(usable, most=5)
    x = np.vstack([x, x[0]])
    values, vectors = np.linalg.eigh(scatter(x) / len(x))
    assert np.allclose(model.values, values[::-1][:5], rtol=1e-9) and model.error < 1e-9
    assert np.allclose(model.shares, values[::-1][:5] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs((vectors[:, ::-1][:, :5] * model.components).sum(axis=0)), 1, atol=1e-12)
    white = {r.vec_id: r.whitened for r in whitening.whiten(usable, model, df.vec_id).collect()}
    want = (x - x.mean(axis=0)) @ model.components / np.sqrt(model.values)
    assert all(np.allclose(white[k], want[k], atol=1e-8) for k in range(300))


def test_vectors_without_variance_or_rows(spark):
    df = spark.createDataFrame([(k, [2.0, 3.0]) for k in range(5)], "vec_id long, embedding array<double>")
    model = whitening.fit(df)
    assert len(model.values) == 0 and whitening.whiten(df, model, df.vec_id).first().whitened == []
    line = spark.createDataFrame([(k, [float(k), 2.0 * k]) for k in range(5)], "vec_id long, embedding array<double>")
    assert len(whitening.fit(line).values) == 1
    assert whitening.fit(whitening.usable_vectors(df.limit(0))) is None
