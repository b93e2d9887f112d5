import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.plans import modelling, profiling
from panelcast.sources.io import read_checkins


def _rmse(df):
    return df.agg(F.sqrt(F.avg(F.col("resid") ** 2))).first()[0]


def _persistence_test_rmse(spark, data_dir):
    return modelling.persistence_baseline(spark, data_dir).filter("split = 'test'").first()["rmse"]


def test_forest_beats_persistence(spark, sf001):
    out = modelling.random_forest_next_day(spark, sf001)
    assert _rmse(out) < _persistence_test_rmse(spark, sf001)
    rng = modelling.saved_rows(spark, sf001).filter(F.col("split") == "train").agg(F.min("target"), F.max("target")).first()
    p = out.agg(F.min("prediction"), F.max("prediction")).first()
    assert rng[0] <= p[0] and p[1] <= rng[1]


def test_boosting_beats_persistence(spark, sf001):
    assert _rmse(modelling.boosted_trees_next_day(spark, sf001)) < _persistence_test_rmse(spark, sf001)


def test_importances(spark, sf001):
    imp = {r["feature"]: r["importance"] for r in modelling.forest_importances(spark, sf001).collect()}
    assert set(imp) == set(spec.MODEL)
    assert min(imp.values()) >= 0 and sum(imp.values()) == pytest.approx(1.0, abs=1e-9)
    assert max(imp, key=imp.get) == "sym_mean"


def test_cooccurrence_brute_force(spark, sf001):
    log = read_checkins(spark, sf001).filter(F.col("trackable_type") == "Condition").select("user_id", "trackable_name").toPandas()
    top = [r["trackable_name"] for r in profiling.condition_prevalence(spark, sf001).collect()]
    sets = log[log["trackable_name"].isin(top)].groupby("user_id")["trackable_name"].apply(set)
    counts = {}
    for s in sets:
        for a, b in itertools.combinations(sorted(s), 2):
            counts[f"{a} + {b}"] = counts.get(f"{a} + {b}", 0) + 1
    exp = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
    got = [(r["pair"], r["n_users"]) for r in profiling.condition_cooccurrence(spark, sf001).orderBy("rank").collect()]
    assert got == exp


def test_approx_monthly_active_users(spark, sf001):
    from panelcast.functions.parse import parse_day

    log = read_checkins(spark, sf001).select(parse_day("checkin_date").alias("d"), "user_id").filter("d is not null")
    exact = {r[0]: r[1] for r in log.groupBy(F.date_format("d", "yyyy-MM")).agg(F.count_distinct("user_id")).collect()}
    got = {r["month"]: r["active_users"] for r in profiling.approx_monthly_active_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        if n < 100:
            assert got[m] == n
        else:
            assert abs(got[m] - n) <= 0.05 * n


def test_approx_severity_quantiles(spark, sf001):
    from panelcast.sources.io import read_panel

    p = read_panel(spark, sf001).filter("sym_mean is not null").select(F.date_format("date", "yyyy-MM").alias("m"), "sym_mean").toPandas()
    got = {r["month"]: r for r in profiling.approx_severity_quantiles(spark, sf001).collect()}
    for m, g in p.groupby("m"):
        v = np.sort(g["sym_mean"].to_numpy())
        n = len(v)
        assert got[m]["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            x = got[m][col]
            assert x in set(v)
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
