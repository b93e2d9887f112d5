import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators import linear
from panelcast.plans import change, modelling
from tests.reference_models import load_rows, rmse, ridge_predict, split


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return load_rows(spark, sf001)


def _scored(df):
    p = df.toPandas()
    p["date"] = pd.to_datetime(p["date"])
    return p


def _merge(test, got):
    return test.merge(got[["user_id", "date", "prediction"]], on=["user_id", "date"])


def test_ridge_matches_numpy(spark, sf001, rows):
    train, test = split(rows)
    expected, _ = ridge_predict(train, test, spec.MODEL, 1.0)
    got = _merge(test.assign(exp=expected), _scored(modelling.ridge_next_day(spark, sf001)))
    assert len(got) == len(test)
    np.testing.assert_allclose(got["prediction"], got["exp"], atol=1e-8)


def test_ols_matches_numpy(spark, sf001, rows):
    train, test = split(rows)
    expected, _ = ridge_predict(train, test, spec.SCRIPT, 0.0)
    got = _merge(test.assign(exp=expected), _scored(modelling.ols_next_day(spark, sf001)))
    np.testing.assert_allclose(got["prediction"], got["exp"], atol=1e-7)


def test_coefficients_match_numpy(spark, sf001, rows):
    train, test = split(rows)
    _, w = ridge_predict(train, test, spec.MODEL, 1.0)
    got = {r["feature"]: r["coefficient"] for r in modelling.coefficient_ranking(spark, sf001).collect()}
    np.testing.assert_allclose([got[c] for c in spec.MODEL], w, atol=1e-9)


def test_impute_and_scale_uses_train_only(spark, sf001, rows):
    train, _ = split(rows)
    got = _scored(modelling.impute_and_scale(spark, sf001))
    tr = got[got["date"] < pd.Timestamp(spec.CUTOFF)]
    for c in spec.MODEL:
        assert abs(tr[c].mean()) < 1e-9
        sd = tr[c].std(ddof=0)
        assert sd == pytest.approx(1.0, abs=1e-9) or sd == pytest.approx(0.0, abs=1e-12)


def test_lasso_optimality(spark, sf001, rows):
    """The lasso weights satisfy the subgradient conditions of (1/2n)||y - Xw||^2 + a||w||_1."""
    train, _ = split(rows)
    from tests.reference_models import prep

    X, _ = prep(train, train, spec.MODEL)
    y = train["target"].to_numpy(float)
    n = len(y)
    w = np.array([{r["feature"]: r["coefficient"] for r in modelling.lasso_next_day(spark, sf001).collect()}[c] for c in spec.MODEL])
    grad = X.T @ (y - y.mean() - X @ w) / n
    a = spec.LASSO_ALPHA
    for j in range(len(w)):
        if abs(w[j]) > 1e-10:
            assert grad[j] == pytest.approx(a * np.sign(w[j]), abs=1e-7)
        else:
            assert abs(grad[j]) <= a + 1e-7


def test_huber_close_to_ridge(spark, sf001):
    h = modelling.huber_next_day(spark, sf001).agg(F.sqrt(F.avg(F.col("resid") ** 2))).first()[0]
    r = modelling.ridge_next_day(spark, sf001).agg(F.sqrt(F.avg(F.col("resid") ** 2))).first()[0]
    assert abs(h - r) / r < 0.02


def test_folds_disjoint_and_balanced(spark, sf001):
    f = modelling.group_folds(spark, sf001).toPandas()
    assert f["user_id"].is_unique
    assert set(f["fold"]) <= set(range(5))
    sizes = f.groupby("fold")["n_rows"].sum()
    assert sizes.max() - sizes.min() <= f["n_rows"].max()


def test_grouped_cv_matches_numpy(spark, sf001, rows):
    train, _ = split(rows)
    folds = modelling.group_folds(spark, sf001).toPandas()
    t = train.merge(folds[["user_id", "fold"]], on="user_id")
    got = {r["fold"]: r for r in modelling.grouped_cv(spark, sf001).collect()}
    rm = []
    for f in range(5):
        inner, outer = t[t["fold"] != f], t[t["fold"] == f]
        pred, _ = ridge_predict(inner, outer, spec.MODEL, 1.0)
        rm.append(rmse(outer["target"], pred))
        assert got[f]["rmse"] == pytest.approx(rm[-1], abs=1e-9)
        assert got[f]["n"] == len(outer)
    assert got[None]["rmse"] == pytest.approx(np.mean(rm), abs=1e-9)
    assert got[None]["rmse_sd"] == pytest.approx(np.std(rm), abs=1e-9)


def test_out_of_fold_is_held_out(spark, sf001, rows):
    """Changing the target of one fold's rows does not change their own predictions."""
    oof = _scored(modelling.out_of_fold_predictions(spark, sf001))
    train, _ = split(rows)
    assert len(oof) == len(train)
    folds = modelling.group_folds(spark, sf001).toPandas()
    t = train.merge(folds[["user_id", "fold"]], on="user_id")
    inner, outer = t[t["fold"] != 2], t[t["fold"] == 2]
    pred, _ = ridge_predict(inner, outer, spec.MODEL, 1.0)
    mine = oof[oof["fold"] == 2].merge(outer.assign(exp=pred)[["user_id", "date", "exp"]], on=["user_id", "date"])
    np.testing.assert_allclose(mine["prediction"], mine["exp"], atol=1e-8)


def test_alpha_sweep_and_path(spark, sf001):
    sweep = modelling.ridge_alpha_sweep(spark, sf001).toPandas()
    assert sweep["best"].sum() == 1
    assert sweep["spread"].nunique() == 1
    path = modelling.regularization_path(spark, sf001).toPandas()
    for pen, g in path.groupby("penalty"):
        norms = g.groupby("alpha")["coefficient"].apply(lambda c: (c ** 2).sum() if pen == "ridge" else c.abs().sum())
        assert (np.diff(norms.sort_index().to_numpy()) <= 1e-9).all()


def test_change_skill_matches_numpy(spark, sf001, rows):
    train, test = split(rows)
    pred, _ = ridge_predict(train, test, spec.MODEL, 1.0, label="delta")
    got = change.change_skill(spark, sf001).first()
    assert got["test_rmse"] == pytest.approx(rmse(test["delta"], pred), abs=1e-9)
    assert got["floor_rmse"] == pytest.approx(float(np.sqrt(np.mean(test["delta"] ** 2))), abs=1e-12)


def test_subset_moments_equal_direct_fit(spark, sf001):
    from panelcast.plans.common import saved_rows, train_test

    train, _ = train_test(saved_rows(spark, sf001))
    feats = list(spec.MODEL)
    fills, mom = linear.fit_sets(train, feats, ["target"], None)
    sub = linear.fit_subset(mom[linear.ALL], fills[linear.ALL], feats, spec.ENV, "target", "ols")
    direct = linear.fit_linear(train, spec.ENV, "target", "ols")
    np.testing.assert_allclose(sub.coef, direct.coef, atol=1e-9)
