"""Whitening against a dense eigensolver, on made-up vectors with copies, nulls, gaps and other lengths."""

import math

import numpy as np
import pytest

from panelcast.llm import whitening
from panelcast.llm.spectrum import count_below, leading_eigenpairs

SCHEMA = "vec_id long, embedding array<float>, component string, note string"


@pytest.mark.parametrize("spectrum", [
    np.linspace(0, 1, 30) ** 3, np.r_[np.full(6, 2.0), np.ones(10)], np.r_[1, 1 + 1e-9, 1 + 2e-9, 0.5, 0.1],
    np.r_[3.0, 2.0, np.zeros(9)], np.ones(1), np.zeros(4),
])
def test_eigenpairs(spectrum):
    q, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(spectrum),) * 2))
    a = (q * spectrum) @ q.T
    a = (a + a.T) / 2
    values, vectors = leading_eigenpairs(a, 8)
    expected = np.sort(spectrum)[::-1][: min(8, (spectrum > 0).sum())]
    np.testing.assert_allclose(values, expected, atol=1e-13)
    np.testing.assert_allclose(a @ vectors, vectors * values, atol=1e-13)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert count_below(a, 0.7) == (spectrum < 0.7).sum()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    x = (rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.5, 0.2]).astype(np.float32).tolist()
    rows = [(i, v, "x", "kept") for i, v in enumerate(x)] + [(1, x[0], "x", None)] * 150
    short = [(900, x[5][:4], "x", "short"), (901, [], "x", "none")]
    bad = [(902, None, "x", ""), (903, [1.0, None] * 3, "x", ""), (904, [math.nan] * 6, "x", ""), (905, [math.inf] * 6, "x", "")]
    got = whitening.whiten(spark.createDataFrame(rows + short + bad, SCHEMA).repartition(6), components=5).collect()
    grid = {r[0]: [math.floor(64 * c) + 1_000_000 for c in [*r[1], 0, 0, 0, 0, 0, 0][:6]] for r in rows[:300] + short}
    fit = np.array(sorted(set(map(tuple, grid.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    assert len(got) == 5 * (len(rows) + len(short)) and {r["vec_id"] for r in got}.isdisjoint({902, 903, 904, 905})
    by_vector = {}
    for r in got:
        copies = by_vector.setdefault(tuple(grid[0 if r["note"] is None else r["vec_id"]]), {})
        assert copies.setdefault(r["component"], r["whitened"]) == r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-10
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-10)
        key = grid[0 if r["note"] is None else r["vec_id"]]
        assert r["deviation"] == sum((n * v - int(s)) ** 2 for v, s in zip(key, sums))
    white = np.array([[by_vector[tuple(v)][k] for k in range(1, 6)] for v in fit.tolist()])
    np.testing.assert_allclose(white.T @ white / n, np.eye(5), atol=1e-10)
    # White and aligned: each column's covariance with the vectors is an eigenvector times the root of its eigenvalue.
    loads = centred.T @ white / n
    np.testing.assert_allclose(loads.T @ loads, np.diag(values[:5]), atol=1e-8)


def test_large_deviations_are_exact_or_null():
    x = np.array([[2**40, 0], [3, 4]])
    assert whitening._deviations(x, 2**20, np.array([0, 0])) == [None, 25 * 2**40]


@pytest.mark.parametrize("rows", [[], [(1, None, "", "")], [(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")]])
def test_nothing_to_tell_apart(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
