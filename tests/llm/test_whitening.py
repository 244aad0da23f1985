"""Whitened vectors against numpy's own eigenvalues."""

from decimal import Decimal

import numpy as np
import pytest

from plantpulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, n string"


def spectrum(values, seed=0):
    axes, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return axes @ np.diag(values) @ axes.T


@pytest.mark.parametrize("values", [
    np.geomspace(1e6, 1e-3, 20), np.linspace(5, 4.999, 30), np.array([3.0, 3.0, 3.0, 2.0, 2.0, 1.0]),
    np.array([7.0, 1.0, 0.0, 0.0]), np.array([4.0]), np.zeros(5), np.array([1e9, *np.ones(11)]),
])
def test_leading_components_are_numbered_by_counts(values):
    matrix = spectrum(values)
    for shift in (-1.0, 0.5, 2.5, 1e5):
        assert whitening.eigenvalues_above(matrix, shift) == np.sum(values > shift)
    found, axes = whitening.leading_components(matrix, 8)
    expected = np.sort(values)[::-1][:8]
    expected = expected[expected > 0]
    assert np.allclose(found, expected, rtol=1e-8, atol=1e-9 * values.max(initial=0))
    assert np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-10)
    assert np.allclose(matrix @ axes.T, axes.T * found, atol=1e-8 * max(values.max(initial=0), 1))


def test_whitened_vectors_have_unit_covariance(spark):
    r = np.random.default_rng(1)
    vectors = (r.standard_normal((500, 12)) @ np.diag(np.geomspace(3, 0.01, 12)) + 5).astype(np.float32)
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [], [1.0] * 3, [3e38] + [0.0] * 11]
    rows = [(i, v.tolist(), "mine", None) for i, v in enumerate([*vectors, vectors[0]])] + [(900 + i, v, None, None) for i, v in enumerate(odd)]
    frame, explained = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {row["vec_id"]: row for row in frame.collect()}
    kept = np.vstack([vectors, vectors[:1]])
    assert sorted(found) == list(range(len(kept)))

    x = np.floor(1024 * kept.astype(float)).astype(int) + 100000
    total, n = x.sum(axis=0), len(x)
    assert [found[i]["deviation"] for i in range(n)] == [Decimal(int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total)))) for row in x]
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert np.allclose(explained, values[::-1][:8] / np.trace(covariance), rtol=1e-9)
    expected = (x - total / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    white = np.array([found[i]["whitened"] for i in range(n)])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-7)
    assert np.allclose(np.sign((white * expected).sum(axis=0)) * white, expected, atol=1e-7)
    assert whitening.identity_error(frame, 8) < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, None, None, None)], [(1, [1.0, 2.0], None, None)] * 3):
        frame, explained = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
        assert len(explained) == 0 and frame.count() == (3 if len(rows) == 3 else 0)
