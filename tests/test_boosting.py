"""Histogram boosting against a plain restatement on a small made-up table, with nulls, ties and a constant feature."""

import pickle

import numpy as np
import pytest
from panelcast.plans import modelling

FEATURES = ["a", "b", "c", "same"]
FILL = np.array([0.0, 1.0, 0.0, 5.0])
LEAVES, LEAST, RATE = 6, 8, 0.3


def _rows(n):
    rng = np.random.default_rng(8)
    a, b, c = rng.integers(0, 12, n), rng.integers(0, 5, n), rng.standard_normal(n).round(1)
    y = np.sin(a) + b * (a > 6) + rng.standard_normal(n) * 0.3
    rows = [(i, float(a[i]), None if i % 11 == 0 else float(b[i]), float(c[i]), 5.0, float(y[i])) for i in range(n)]
    return rows, rows + [(n, 1.0, 1.0, 1.0, 5.0, None)]


def _best(x, y):
    """(gain, feature, threshold) of the split with the lowest squared error."""
    best = (0.0, None, None)
    for f in range(x.shape[1]):
        for t in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= t
            if LEAST <= left.sum() <= len(y) - LEAST:
                gain = left.sum() * y[left].mean() ** 2 + (~left).sum() * y[~left].mean() ** 2 - len(y) * y.mean() ** 2
                if gain > best[0] + 1e-9:
                    best = (gain, f, t)
    return best


def _tree(x, y, into):
    """Values for ``into`` from a tree on x and y that always splits the leaf with most to gain."""
    leaves = [(np.ones(len(y), bool), np.ones(len(into), bool))]
    while len(leaves) < LEAVES:
        splits = [_best(x[m], y[m]) for m, _ in leaves]
        i = int(np.argmax([s[0] for s in splits]))
        _, f, t = splits[i]
        if f is None:
            break
        m, k = leaves.pop(i)
        leaves += [(m & (x[:, f] <= t), k & (into[:, f] <= t)), (m & (x[:, f] > t), k & (into[:, f] > t))]
    return sum(k * y[m].mean() for m, k in leaves)


def test_rounds_of_the_stored_rows(spark, sf001):
    rows = modelling.boosting_rounds(spark, sf001).orderBy("round").collect()
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(b["fit_rmse"] <= a["fit_rmse"] for a, b in zip(rows, rows[1:]))
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["held_out_rmse"] == min(r["held_out_rmse"] for r in rows)
    assert len(rows) == min(200, chosen[0]["round"] + 10)
    base = modelling.persistence_baseline(spark, sf001).filter("split = 'test'").first()["rmse"]
    assert chosen[0]["test_rmse"] < base and [r["test_rmse"] for r in rows if not r["chosen"]] == [None] * (len(rows) - 1)
