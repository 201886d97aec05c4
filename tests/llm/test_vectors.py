"""Clustering and whitening of vectors against plain numpy.  All vectors are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatledger.llm import centroid_clusters, eigenpairs, whitening

VECTORS = "vec_id long, embedding array<float>, cluster string, x string"


def vectors(n: int, length: int = 6) -> list[tuple]:
    """Two loose groups, copies of one vector, a far-off one, and rows to leave out."""
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=length) + (i % 2)).astype(np.float32).tolist(), "mine", None) for i in range(n)]
    rows += [(n + i, rows[0][1], "mine", "") for i in range(n // 3)]
    rows += [(9000, [50.0] * length, None, None), (9000, [50.0] * length, None, None)]
    odd = [None, [], [1.0], [None] * length, [float("nan")] * length, [float("inf")] + [0.0] * (length - 1)]
    return rows + [(9100 + i, v, None, None) for i, v in enumerate(odd)]


def used(rows: list[tuple], length: int = 6) -> list[tuple]:
    return [r for r in rows if r[1] and len(r[1]) == length and None not in r[1] and np.isfinite(r[1]).all()]


def brute_force_clusters(ids: list[int], x: np.ndarray, k: int, rounds: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:k]]
    nearest = lambda: ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(rounds):
        found = nearest()
        centroids = np.array([x[found == c].sum(0) // (found == c).sum() if (found == c).any() else centroids[c] for c in range(len(centroids))])
    return nearest(), centroids


@pytest.mark.parametrize("bits", [1, 3, 6, 8])
def test_clusters_equal_brute_force(spark, bits):
    rows = vectors(300)
    found, centroids = centroid_clusters.cluster(
        spark, spark.createDataFrame(rows, VECTORS).repartition(3), length=6, k=5, rounds=4, seed=3, scale=64, bits=bits
    )
    kept = used(rows)
    x = np.floor(np.array([r[1] for r in kept]) * 64).astype(int)
    expected, expected_centroids = brute_force_clusters([r[0] for r in kept], x, 5, 4, 3)
    assert (centroids == expected_centroids).all()
    distance = ((x - centroids[expected]) ** 2).sum(axis=1)
    assert sorted(map(tuple, found.collect())) == sorted(zip((r[0] for r in kept), expected.tolist(), distance.tolist()))


def test_bounds_settle_most_vectors_of_clear_clusters():
    rng = np.random.default_rng(2)
    middle = rng.integers(-900, 900, (4, 16))
    x = middle[rng.integers(0, 4, 2000)] + rng.integers(-50, 50, (2000, 16))
    cells = centroid_clusters.Cells.fitted(6, x.min(0), x.max(0), x.mean(0), x.std(0))
    packed = cells.pack(cells.of(x))
    assert packed.shape[1] == 12 and (cells.unpack(packed) == cells.of(x)).all()
    fetched = []
    fetch = lambda rows: fetched.extend(rows) or x[rows]
    found = centroid_clusters.assign(cells.of(x), cells.tables(middle), middle, fetch)
    assert (found == centroid_clusters.exact(x, middle).argmin(axis=1)).all()
    assert len(fetched) < 100


def test_few_or_no_vectors_to_cluster(spark):
    none = spark.createDataFrame([(1, None, None, None)], VECTORS)
    assert centroid_clusters.cluster(spark, none, length=6)[0].collect() == []
    two = spark.createDataFrame([(1, [0.0, 0.0], None, None), (2, [1.0, 0.0], None, None), (None, [1.0, 0.5], None, None)], VECTORS)
    found, centroids = centroid_clusters.cluster(spark, two, length=2, scale=8)
    assert len(centroids) == 3 and {r["distance"] for r in found.collect()} == {0}


def test_too_large_components_fail(spark):
    rows = spark.createDataFrame([(1, [1e30, 0.0], None, None)], VECTORS)
    with pytest.raises(Exception, match="component is beyond"):
        centroid_clusters.cluster(spark, rows, length=2)


def test_whitening_equals_a_full_eigendecomposition(spark):
    rows = vectors(200)
    white = whitening.whiten(spark, spark.createDataFrame(rows, VECTORS).repartition(3), k=4, scale=256).collect()
    kept = used(rows)
    x = np.floor(np.array([r[1] for r in kept], dtype=float) * 256).astype(int)
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    covariance = np.cov(different.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    assert len(white) == 4 * len(kept) and {r["n"] for r in white} == {n}
    sign = {}
    by_id = {r[0]: i for i, r in enumerate(kept)}
    for r in white:
        i, c = by_id[r["id"]], r["component"] - 1
        assert int(r["deviation"]) == int(((n * x[i] - sums) ** 2).sum())
        assert r["explained"] == pytest.approx(values[c] / np.trace(covariance), rel=1e-9)
        assert abs(r["whitened"]) == pytest.approx(abs(expected[i, c]), abs=1e-9)
        if abs(expected[i, c]) > 1e-6:
            assert sign.setdefault(c, np.sign(r["whitened"] * expected[i, c])) == np.sign(r["whitened"] * expected[i, c])
    assert max(r["identity_error"] for r in white) < 1e-9


def test_large_deviations_stay_exact():
    x = np.array([[3, -70000], [12345, 9]])
    sums = np.array([-123456789012, 98765432109])
    model = whitening.Whitening(10**9, sums, np.zeros((2, 1)), np.zeros(1), 0.0)
    assert model.deviation(x) == [sum((10**9 * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]


def test_whitening_without_variance_or_vectors(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], None, None) for i in range(5)], VECTORS)
    assert whitening.whiten(spark, same).collect() == []
    assert whitening.whiten(spark, same.where("vec_id < 0")).collect() == []
    line = spark.createDataFrame([(i, [float(i), 0.0, 2.0 * i], None, None) for i in range(5)], VECTORS)
    assert {r["component"] for r in whitening.whiten(spark, line).collect()} == {1}


@pytest.mark.parametrize("n,rows", [(1, 10), (7, 4), (30, 200), (64, 3000)])
def test_contour_integration_finds_the_largest_eigenpairs(n, rows):
    x = np.random.default_rng(n).normal(size=(rows, n))
    a = np.cov(x.T, bias=True).reshape(n, n)
    values, vectors = eigenpairs.largest_eigenpairs(a, 4)
    expected = np.linalg.eigvalsh(a)[::-1]
    assert len(values) == min(4, n, rows - 1)
    assert values == pytest.approx(expected[: len(values)], rel=1e-10)
    assert np.abs(a @ vectors - vectors * values).max() < 1e-12 * n
    middle = expected.mean()
    assert eigenpairs.count_above(eigenpairs.tridiagonal(a), middle) == (expected > middle).sum()


def test_equal_eigenvalues_are_all_found():
    assert eigenpairs.largest_eigenpairs(np.diag([5.0] * 5 + [1.0, 0.0]), 4)[0] == pytest.approx([5.0] * 4)
