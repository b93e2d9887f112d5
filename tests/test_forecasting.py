"""Forecasts, backtest, comparisons and change study against NumPy and pandas."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from panelcast import spec
from panelcast.operators.compare import compare_rows
from panelcast.plans import audits, change, modelling
from panelcast.sources.io import read_event_log
from tests.reference_models import load_rows, ridge_predict, rmse, split


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return load_rows(spark, sf001)


@pytest.fixture(scope="module")
def folded(spark, sf001, rows):
    folds = modelling.group_folds(spark, sf001).toPandas()
    return split(rows)[0].merge(folds[["user_id", "fold"]], on="user_id")


def _r2(y, p):
    return 1 - np.mean((y - p) ** 2) / np.var(y)


def _held_out(t, cols, alpha, label="target"):
    """Out-of-fold predictions in the order of t's rows."""
    out = pd.Series(index=t.index, dtype=float)
    for f in range(5):
        out[t["fold"] == f] = ridge_predict(t[t["fold"] != f], t[t["fold"] == f], cols, alpha, label)[0]
    return out.to_numpy()


def _fold_rmse(t, pred):
    return [rmse(t["target"][t["fold"] == f], pred[t["fold"] == f]) for f in range(5)]


@pytest.mark.parametrize("job,history,alpha", [("history_vs_weather", spec.HIST_ROLL, 0.0), ("block_cv_with_sd", spec.HIST4, 1.0)])
def test_history_against_weather(spark, sf001, folded, job, history, alpha):
    got = {r["block"]: r for r in getattr(modelling, job)(spark, sf001).collect()}
    for block, cols in (("history", history), ("weather", spec.ENV)):
        errors = _fold_rmse(folded, _held_out(folded, cols, alpha))
        assert got[block]["cv_rmse"] == pytest.approx(np.mean(errors), abs=1e-8)
        assert got[block]["cv_sd"] == pytest.approx(np.std(errors), abs=1e-8)
        assert got[block]["history_wins"]


def test_overfit_gap_and_skill(spark, sf001, rows, folded):
    train, test = split(rows)
    got = {r["model"]: r for r in modelling.overfit_gap(spark, sf001).collect()}
    fitted = rmse(train["target"], ridge_predict(train, train, spec.MODEL, 1.0)[0])
    assert got["ridge"]["train_rmse"] == pytest.approx(fitted, abs=1e-8)
    assert got["ridge"]["gap"] == pytest.approx(np.mean(_fold_rmse(folded, _held_out(folded, spec.MODEL, 1.0))) - fitted, abs=1e-8)
    skill = modelling.skill_vs_baseline(spark, sf001).first()
    assert skill["model_rmse"] == pytest.approx(rmse(test["target"], ridge_predict(train, test, spec.SCRIPT, 0.0)[0]), abs=1e-7)
    assert skill["baseline_rmse"] == pytest.approx(rmse(test["target"], test["sym_mean"]), abs=1e-9)


def test_change_study(spark, sf001, rows, folded):
    r = change.level_vs_change(spark, sf001).first()
    level, delta = (_held_out(folded, spec.MODEL, 1.0, label) for label in ("target", "delta"))
    assert r["r2_level"] == pytest.approx(_r2(folded["target"], level), abs=1e-8)
    assert r["r2_change"] == pytest.approx(_r2(folded["delta"], delta), abs=1e-8)
    blocks = {x["block"]: x for x in change.change_block_ablation(spark, sf001).collect()}
    for name in ("history", "environment"):
        expected = _held_out(folded, spec.CHANGE_BLOCKS[name], 0.0, "delta")
        assert blocks[name]["rmse"] == pytest.approx(rmse(folded["delta"], expected), abs=1e-7)
    train, test = split(rows)
    pred = ridge_predict(train, test, spec.MODEL, 1.0, "delta")[0]
    edges = np.unique(np.quantile(test["sym_mean"], [0, 1 / 3, 2 / 3, 1]))
    bins = np.searchsorted(edges[1:-1], test["sym_mean"])
    for x in change.change_by_level(spark, sf001).collect():
        at = bins == x["bin"]
        assert x["n"] == at.sum()
        assert x["r2"] == pytest.approx(_r2(test["delta"][at], pred[at]), abs=1e-8)
    edges = np.quantile(pred, np.arange(11) / 10)
    bins = np.searchsorted(edges[1:-1], pred)
    for x in change.decile_lift(spark, sf001).collect():
        assert x["actual_mean"] == pytest.approx(test["delta"][bins == x["bin"]].mean(), abs=1e-8)


def test_compare_rows(spark):
    schema = "k int, b double, a string"
    rebuilt = spark.createDataFrame([(1, 1.0, "x"), (2, 1.0, None), (3, 1.0, "x"), (4, None, "x"), (4, None, "x")], schema)
    saved = spark.createDataFrame([(1, 1.0 + 1e-12, "x"), (2, 2.0, "y"), (4, 0.0, "x"), (5, 1.0, "x")], schema)
    got = {r["k"]: (r["status"], r["changed_columns"]) for r in compare_rows(rebuilt, saved, ["k"]).collect()}
    assert got == {1: ("same", None), 2: ("changed", "a,b"), 3: ("missing", None), 4: ("changed", "b"), 5: ("extra", None)}


def test_audits_store_their_counts(spark, sf0001, scratch):
    for i, job in enumerate((audits.stored_panel_audit, audits.feature_rows_from_panel_equivalence)):
        out = os.path.join(scratch, str(i))
        differing = job(spark, sf0001, out).count()
        counts = dict(spark.read.json(f"{out}/agreement").select("name", "n").collect())
        assert counts["same"] > 0 and counts["missing"] + counts["extra"] + counts["changed"] == differing


def test_export_with_quotes_and_line_breaks(spark, scratch):
    # Made-up records, written by hand to hold every character that needs care.
    header = ",".join(spec.RAW_COLUMNS)
    files = {"a.csv": ['u1,,female,NA,2019-01-01,1,Tag,"bad ""day"", really",'], "b.csv": ['u2,30,"",US,2019-01-02,2,Tag,"two\r\nlines \\", 3 ', "u3,,,,,,,é,"]}
    for name, records in files.items():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write("\n".join([header, *records]) + "\n")
    got = [tuple(r) for r in read_event_log(spark, scratch).orderBy("seq").collect()]
    assert got == [
        (1, "u1", None, "female", "NA", "2019-01-01", "1", "Tag", 'bad "day", really', None),
        (2, "u2", "30", None, "US", "2019-01-02", "2", "Tag", "two\r\nlines \\", " 3 "),
        (3, "u3", None, None, None, None, None, None, "é", None),
    ]
