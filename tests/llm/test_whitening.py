"""Whitening against numpy's own decomposition, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlens.llm import queries, whitening

VECTORS = "vec_id long, vector array<long>, whitened string"


@pytest.mark.parametrize("values", [[5, 3, 2, 1], [1e9, 1, 1e-3, 0], [2, 2, 2, 1], [1, 1, 1, 1], [-3, -1, 0, 4]])
def test_eigen_system_of_known_matrices(values):
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((4, 4)))[0]
    matrix = axes * np.array(values, float) @ axes.T
    found, vectors = whitening.eigen_system((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-14 * max(map(abs, values)))
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-14 * max(map(abs, values)))


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((500, 6)) @ draw.standard_normal((6, 6)) * 300).astype(int) + 100_000
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(900, None, ""), (901, [1, 2], ""), (3, vectors[3].tolist(), "clash")]
    table = spark.createDataFrame(rows, VECTORS).repartition(4)
    fitted = whitening.fit_whitening(table, 4)
    assert whitening.identity_error(table, fitted) < 1e-10
    result = sorted(whitening.whiten_vectors(table, fitted).collect())
    assert [r.vec_id for r in result] == sorted([*range(500), 3])
    used = np.vstack([vectors, vectors[3]])
    values, axes = np.linalg.eigh(np.cov(used.T, bias=True))
    expected = (used - used.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    by_id = {r.vec_id: r for r in result}
    for i, row in enumerate(expected[:500]):
        assert np.allclose(np.abs(by_id[i].whitened), np.abs(row), atol=1e-9)
        assert by_id[i].deviation == sum((501 * int(x) - int(s)) ** 2 for x, s in zip(vectors[i], used.sum(axis=0), strict=True))


def test_vectors_without_variance_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [7, i % 2], "") for i in range(4)], VECTORS)
    fitted = whitening.fit_whitening(same, 8)
    assert {tuple(map(abs, r.whitened)) for r in whitening.whiten_vectors(same, fitted).collect()} == {(1.0, 0.0)}
    assert whitening.identity_error(same, fitted) == 0
    none = spark.createDataFrame([(1, None, "")], VECTORS)
    assert whitening.fit_whitening(none, 8) is None
    assert whitening.whiten_vectors(none, None).collect() == []


def test_query_whitens_the_embeddings(spark, small_dir):
    rows = queries.whitened_vectors(spark, small_dir).collect()
    table = pq.read_table(f"{small_dir}/embeddings.parquet")
    x = np.floor(1024 * np.array(table.column("embedding").to_pylist(), dtype=np.float64)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = np.abs((x - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    places = {v: i for i, v in enumerate(table.column("vec_id").to_pylist())}
    assert sorted((r.vec_id, r.component) for r in rows) == sorted((v, c) for v in places for c in range(1, 9))
    for r in rows:
        assert r.n == n and r.identity_error < 1e-8
        assert r.deviation == int(((n * x[places[r.vec_id]] - sums) ** 2).sum())
        assert math.isclose(abs(r.whitened), expected[places[r.vec_id], r.component - 1], abs_tol=1e-8)
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
