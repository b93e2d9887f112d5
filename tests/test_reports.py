"""Reports, screening snapshot and model choice against NumPy and pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from panelcast import spec
from panelcast.plans import modelling, screening
from tests.reference_models import load_rows, ridge_predict, rmse, split


@pytest.fixture(scope="module")
def parts(spark, sf0001):
    return split(load_rows(spark, sf0001))


def _values(report):
    return {(r["section"], r["key"], r["metric"]): r["value"] for r in report.collect()}


def test_screening_snapshot(spark, sf0001, parts):
    train = parts[0]
    features = train[list(spec.MODEL)].astype(float)
    got = {(r["item"], r["rank"]): (r["name"], r["value"]) for r in screening.screening_snapshot(spark, sf0001).collect()}
    assert got["target_skew", 1][1] == pytest.approx(train["target"].skew(), abs=1e-8)
    r = features.corrwith(train["target"])
    assert got["top_predictor", 1] == (r.abs().idxmax(), pytest.approx(r[r.abs().idxmax()], abs=1e-8))
    missing = sorted(((-100 * share, name) for name, share in features.isna().mean().items() if share))[:3]
    assert [got["most_missing", i + 1] for i in range(len(missing))] == [(name, pytest.approx(-pct)) for pct, name in missing]


def test_missingness_sample(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "feature_rows.parquet")).toPandas().set_index(["user_id", "date"])
    got = screening.missingness_sample(spark, sf0001, n=50).toPandas().set_index(["user_id", "date"])
    assert len(got) == 50 and got.index.is_unique
    pd.testing.assert_frame_equal(got, rows.loc[got.index, got.columns].isna())
    again = screening.missingness_sample(spark, sf0001, n=50).toPandas().set_index(["user_id", "date"])
    assert set(again.index) == set(got.index)
    assert len(screening.missingness_sample(spark, sf0001, n=10**6).toPandas()) == len(rows)


def test_forest_grid_and_model_choice(spark, sf0001, parts):
    train, test = parts
    grid = modelling.forest_grid_search(spark, sf0001, n_trees=1).toPandas()
    assert set(zip(grid["max_depth"], grid["min_leaf"])) == {(10, 20), (10, 50), (16, 20), (16, 50)}
    assert grid["chosen"].sum() == 1 and grid["cv_rmse"][grid["chosen"]].iloc[0] == grid["cv_rmse"].min()
    folds = modelling.group_folds(spark, sf0001).toPandas()
    t = train.merge(folds[["user_id", "fold"]], on="user_id")
    errors = [
        rmse(t["target"][t["fold"] == f], ridge_predict(t[t["fold"] != f], t[t["fold"] == f], spec.MODEL, 1.0)[0]) for f in range(5)
    ]
    board = modelling.model_leaderboard(spark, sf0001, n_trees=1).toPandas().set_index("model")
    assert set(board.index) == {"ols", "ridge", "lasso", "forest", "persistence"}
    assert board["cv_rmse"]["ridge"] == pytest.approx(np.mean(errors), abs=1e-8)
    assert board["cv_rmse"]["persistence"] == pytest.approx(rmse(train["target"], train["sym_mean"]), abs=1e-9)
    best = modelling.select_best_model(spark, sf0001, n_trees=1).first()
    assert round(best["cv_rmse"], 3) == board["cv_rmse"].drop("persistence").round(3).min()
    if best["model"] == "ridge":
        assert best["test_rmse"] == pytest.approx(rmse(test["target"], ridge_predict(train, test, spec.MODEL, 1.0)[0]), abs=1e-8)
