"""Forests that grow together against forests that grow alone, on a small made-up table with nulls and ties."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.plans import modelling
from panelcast.plans.common import saved_rows, train_test, train_with_folds

FEATURES = ["a", "b", "same"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 30, 600), rng.standard_normal(600).round(1)
    y = a * (b > 0) + rng.standard_normal(600)
    data = [(i, None if i % 9 == 0 else float(a[i]), float(b[i]), 1.0, i % 3, float(y[i])) for i in range(600)] + [(600, 1.0, 1.0, 1.0, 0, None)]
    return spark.createDataFrame(data, "id int, a double, b double, same double, fold int, y double")


def _shape(trees):
    return [(t.feature, t.cut, t.left, np.round(t.value, 9).tolist()) for t in trees]


def test_grid_search_of_the_stored_rows(spark, sf001):
    grid = {(r["max_depth"], r["min_leaf"]): r for r in modelling.forest_grid_search(spark, sf001, n_trees=10).collect()}
    assert set(grid) == set(modelling.FOREST_GRID)
    best = min(grid, key=lambda p: (grid[p]["cv_rmse"], p))
    assert [p for p, r in grid.items() if r["chosen"]] == [best]
    train = train_with_folds(train_test(saved_rows(spark, sf001))[0])
    floor = train.select(F.sqrt(F.avg((F.col("target") - F.col("sym_mean")) ** 2))).first()[0]
    assert max(r["cv_rmse"] for r in grid.values()) < floor
