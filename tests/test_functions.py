import datetime as dt
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.bins import distinct_edges, quantile_bin
from panelcast.functions.normal import normal_quantile
from panelcast.functions.parse import parse_day, parse_number
from panelcast.functions.stats import adjusted_skew, pearson
from panelcast.operators.features import weekday


def test_number_parse(spark):
    vals = [" 3 ", "1e2", ".5", "200mg", "1d", "2f", "NaN", "1,000", "", None, "-1", "5."]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [3.0, 100.0, 0.5, None, None, None, None, None, None, None, -1.0, 5.0]


def test_day_parse(spark):
    vals = ["2019-01-02", "2019-1-2", "2019-02-30", "2019", "2019-01-02 junk", "31/12/2018", "", "not-a-date"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_day("s")).collect()]
    assert got == [dt.date(2019, 1, 2), dt.date(2019, 1, 2)] + [None] * 6


def test_weekday_monday_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")
    assert df.select(weekday("d")).first()[0] == 0


def test_skew_and_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = df.agg(adjusted_skew("x").alias("s"), F.skewness("x").alias("g1"), F.kurtosis("x").alias("k"),
               F.percentile("x", F.lit(0.5)).alias("m"), F.stddev_pop("x").alias("sd")).first()
    assert r["s"] == pytest.approx(1.763633, abs=1e-6)
    assert r["g1"] == pytest.approx(1.018234, abs=1e-6)
    assert r["k"] == pytest.approx(-0.7696, abs=1e-6)
    assert r["m"] == 2.5 and r["sd"] == pytest.approx(3.535534, abs=1e-6)
    const = spark.createDataFrame([(2.0,)] * 5, "x double").agg(adjusted_skew("x")).first()[0]
    assert const == 0.0
    short = spark.createDataFrame([(2.0,), (3.0,)], "x double").agg(adjusted_skew("x")).first()[0]
    assert short is None


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, None, 1.0), (3.0, 1.0, 1.0), (10.0, 7.0, 1.0), (None, 5.0, 1.0)],
                               "x double, y double, c double")
    r = df.agg(pearson("x", "y").alias("r"), pearson("x", "c").alias("rc")).first()
    assert r["r"] == pytest.approx(0.932547, abs=1e-6)
    assert r["rc"] is None


def test_quantile_bins(spark):
    vals = [0, 0, 0, 0, 1, 1, 2, 3]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    edges = distinct_edges(df.agg(F.percentile("x", F.expr("array(0, 0.25, 0.5, 0.75, 1)"))).first()[0])
    assert edges == [0.0, 0.5, 1.25, 3.0]
    got = [r[0] for r in df.select(quantile_bin("x", edges)).collect()]
    assert got == [0, 0, 0, 0, 1, 1, 2, 2]


def test_normal_quantile_matches_python(spark):
    ps = [1e-9, 1e-4, 0.01, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.9, 0.97575, 0.99, 0.9999, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, z in zip(ps, got):
        exact = statistics.NormalDist().inv_cdf(p)
        assert abs(z - exact) <= 1e-8 * max(1.0, abs(exact)), (p, z, exact)
    assert df.select(normal_quantile(F.lit(0.0))).first()[0] is None
    assert not any(math.isnan(z) for z in got)
    assert np.all(np.diff(got) > 0)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_crossproduct_correlation_matches_aggregate(spark, seed):
    from panelcast.operators.crossprod import pairwise_correlation

    rng = np.random.default_rng(seed)
    n = 300
    a = rng.normal(1000, 5, n)
    b = 0.5 * a + rng.normal(0, 1, n)
    c = np.full(n, 3.3)                      # constant everywhere
    d = np.where(np.arange(n) < 150, 7.1, rng.normal(0, 1, n))  # constant where e is present
    e = rng.normal(0, 1, n)
    cols = {"a": a, "b": b, "c": c, "d": d, "e": e}
    for k, v in cols.items():
        v[rng.random(n) < 0.2] = np.nan
    cols["e"][150:] = np.nan
    cols["f"] = np.full(n, np.nan)           # never present
    rows = [tuple(None if np.isnan(cols[k][i]) else float(cols[k][i]) for k in cols) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{k} double" for k in cols)).repartition(4)
    got = {(r["a"], r["b"]): r["r"] for r in pairwise_correlation(df, list(cols)).collect()}
    names = list(cols)
    agg = df.agg(*[pearson(x, y).alias(f"{x}_{y}") for x in names for y in names]).first()
    for x in names:
        for y in names:
            m = ~np.isnan(cols[x]) & ~np.isnan(cols[y])
            u, v = cols[x][m], cols[y][m]
            if m.sum() < 2 or np.ptp(u) == 0 or np.ptp(v) == 0:
                assert got[(x, y)] is None and agg[f"{x}_{y}"] is None, (x, y)
            else:
                exp = float(np.corrcoef(u, v)[0, 1])
                assert got[(x, y)] == pytest.approx(exp, abs=1e-9), (x, y)
                assert agg[f"{x}_{y}"] == pytest.approx(exp, abs=1e-9), (x, y)


def test_materialise_round_trip_in_fresh_folders(spark):
    import datetime as _dt

    from panelcast.session import checkpoint_root, materialise

    df = spark.createDataFrame(
        [("a", _dt.date(2019, 1, 1), None, 1), ("b", None, 2.5, None), ("a", _dt.date(2019, 1, 1), None, 1)],
        "user_id string, date date, x double, n int",
    )
    first = materialise(df, "round-trip")
    second = materialise(df, "round-trip")
    assert first.schema == df.schema
    assert sorted(first.collect(), key=str) == sorted(df.collect(), key=str)
    paths = [f.inputFiles()[0].rsplit("/", 1)[0] for f in (first, second)]
    assert paths[0] != paths[1]
    root = checkpoint_root(spark)
    assert all(root.rstrip("/").split("/")[-1] in p for p in paths)
