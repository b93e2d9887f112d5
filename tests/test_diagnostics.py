"""Diagnostics checked against brute-force pandas versions on the same scored rows."""

import numpy as np
import pandas as pd
import pytest
import statistics

from panelcast import spec
from panelcast.operators import diagnostics
from panelcast.operators.ranking import global_positions
from panelcast.plans import change, evaluation, modelling
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return modelling.final_model_scores(spark, sf001).cache()


@pytest.fixture(scope="module")
def pdf(scored):
    p = scored.toPandas()
    p["date"] = pd.to_datetime(p["date"]).dt.date
    return p


def test_global_positions_brute_force(spark):
    # Many ties on the value, broken by a unique id; several input partitions.
    rows = [(float(i % 7 == 0) * 3.0, i) for i in range(500)]
    df = spark.createDataFrame(rows, "v double, id int").repartition(7)
    got = {r["id"]: r["pos"] for r in global_positions(df, [F.col("v"), F.col("id")], "pos").collect()}
    expected = {id_: k + 1 for k, (_, id_) in enumerate(sorted(rows))}
    assert got == expected


def test_residual_summary(scored, pdf):
    r = diagnostics.residual_summary(scored).first()
    e = pdf["resid"].to_numpy()
    m2 = np.mean((e - e.mean()) ** 2)
    assert r["mean"] == pytest.approx(e.mean(), abs=1e-12)
    assert r["sd"] == pytest.approx(np.sqrt(m2), abs=1e-12)
    assert r["skew"] == pytest.approx(np.mean((e - e.mean()) ** 3) / m2 ** 1.5, abs=1e-9)
    assert r["excess_kurtosis"] == pytest.approx(np.mean((e - e.mean()) ** 4) / m2 ** 2 - 3, abs=1e-9)
    assert r["pct_abs_gt_1"] == pytest.approx(100 * np.mean(np.abs(e) > 1), abs=1e-9)


def test_residual_qq(scored, pdf):
    got = diagnostics.residual_qq(scored).toPandas().sort_values("i")
    n = len(pdf)
    e = np.sort(pdf["resid"].to_numpy())
    np.testing.assert_allclose(got["resid"], e, atol=0)
    mn = 0.5 ** (1 / n)
    m = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    m[0], m[-1] = 1 - mn, mn
    th = np.array([statistics.NormalDist().inv_cdf(p) for p in m])
    np.testing.assert_allclose(got["theoretical"], th, atol=1e-8)
    slope, intercept = np.polyfit(th, e, 1)
    assert got["slope"].iloc[0] == pytest.approx(slope, abs=1e-7)
    assert got["intercept"].iloc[0] == pytest.approx(intercept, abs=1e-7)


def test_worst_misses(scored, pdf):
    got = diagnostics.worst_misses(scored, 5).toPandas()
    exp = pdf.assign(a=pdf["resid"].abs()).sort_values(["a", "user_id", "date"], ascending=[False, True, True]).head(5)
    assert list(got["user_id"]) == list(exp["user_id"]) and list(got["rank"]) == [1, 2, 3, 4, 5]


def test_representative_rows(scored, pdf):
    got = {r["band"]: r for r in diagnostics.representative_rows(scored).collect()}
    for name, lo, hi in spec.SEVERITY_BANDS:
        b = pdf[(pdf["target"] > lo) & (pdf["target"] <= hi)].assign(a=lambda d: d["resid"].abs())
        if b.empty:
            assert name not in got
            continue
        pick = b.sort_values(["a", "user_id", "date"]).iloc[len(b) // 2]
        assert (got[name]["user_id"], got[name]["date"]) == (pick["user_id"], pick["date"])


def test_calibration_and_density(scored, pdf):
    cal = diagnostics.calibration_table(scored).toPandas()
    t = pdf["target"]
    inside = pdf[(t >= 0) & (t <= 4)]
    assert cal["n"].sum() == len(inside)
    b0 = inside[(inside["target"] <= 0.5)]
    row = cal[cal["band"] == 0].iloc[0]
    assert row["n"] == len(b0)
    assert row["pred_q1"] == pytest.approx(np.quantile(b0["prediction"], 0.25), abs=1e-12)
    dens = diagnostics.prediction_density(scored).toPandas()
    assert dens["n"].sum() == len(pdf)
    assert dens["ix"].between(0, 31).all() and dens["iy"].between(0, 31).all()


def test_residual_spread(scored, pdf):
    got = diagnostics.residual_spread(scored, 3).toPandas().sort_values("bin")
    edges = np.unique(np.quantile(pdf["prediction"], [0, 1 / 3, 2 / 3, 1]))
    b = np.searchsorted(edges[1:-1], pdf["prediction"], side="left")
    for k, g in pdf.groupby(b):
        row = got[got["bin"] == k].iloc[0]
        assert row["n"] == len(g)
        assert row["resid_sd"] == pytest.approx(g["resid"].std(ddof=1), abs=1e-12)


def test_direction_and_deciles(spark, sf001):
    s = change.change_scores(spark, sf001).toPandas()
    d = lambda x: np.where(x > 0.25, 1, np.where(x < -0.25, -1, 0))
    a, p = d(s["delta"]), d(s["prediction"])
    recalls = {c: float(np.mean(p[a == c] == c)) for c in np.unique(a)}
    got = {r["direction"]: r for r in change.direction_accuracy(spark, sf001).collect()}
    for c, rv in recalls.items():
        assert got[int(c)]["recall"] == pytest.approx(rv, abs=1e-12)
    assert got[None]["recall"] == pytest.approx(np.mean(list(recalls.values())), abs=1e-12)
    assert got[None]["n"] == len(s)
    lift = change.decile_lift(spark, sf001).toPandas()
    assert lift["n"].sum() == len(s)
    assert lift["base_mean"].iloc[0] == pytest.approx(s["delta"].mean(), abs=1e-12)


def test_subgroup_has_overall(spark, sf001):
    g = evaluation.subgroup_metrics(spark, sf001).toPandas()
    assert g["grp"].iloc[-1] == "overall"
    groups = g[g["grp"] != "overall"]
    assert groups["n"].sum() == g[g["grp"] == "overall"]["n"].iloc[0]
    assert list(groups["n"]) == sorted(groups["n"], reverse=True)
