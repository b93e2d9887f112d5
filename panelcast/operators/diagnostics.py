"""Diagnostics of scored rows: residual shape, bins of predictions or actuals, examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.bins import distinct_edges, fixed_bin, grid_cell, quantile_bin
from panelcast.functions.normal import normal_quantile
from panelcast.functions.stats import pearson, r_squared, sample_sd
from panelcast.operators.features import direction_label
from panelcast.operators.ranking import global_positions, ranked_quantiles


def quantile_edges(df: DataFrame, col: str, q: int) -> list[float]:
    """Interpolated quantiles at 0, 1/q, ..., 1 with repeated edges dropped."""
    return distinct_edges(ranked_quantiles(df, F.col(col), [i / q for i in range(q + 1)]).get(0, []))


def with_quantile_bins(df: DataFrame, col: str, q: int, name: str = "bin") -> tuple[DataFrame, list[float]]:
    """Right-closed quantile bins of a column (lowest value in bin 0), with their edges."""
    edges = quantile_edges(df, col, q)
    if not edges:
        return df.withColumn(name, F.lit(None).cast("int")), edges
    return df.withColumn(name, quantile_bin(col, edges)), edges


def _edge_lookup(edges: list[float | None], idx: Column, offset: int) -> Column:
    arr = F.array(*[F.lit(e).cast("double") for e in edges])
    return F.try_element_at(arr, idx + F.lit(1 + offset))


def _bin_bounds(edges: list[float], idx: Column) -> tuple[Column, Column]:
    """Lower and upper edge of a bin; a single edge gives a zero-width bin."""
    los = edges[:-1] or edges[:1]
    his = edges[1:] or edges[:1]
    return _edge_lookup(los, idx, 0), _edge_lookup(his, idx, 0)


def residual_summary(scored: DataFrame, resid: str = "resid") -> DataFrame:
    """Mean, population sd, unadjusted skew and excess kurtosis, and percent of |resid| > 1."""
    r = F.col(resid)
    return scored.agg(
        F.avg(r).alias("mean"),
        F.stddev_pop(r).alias("sd"),
        F.skewness(r).alias("skew"),
        F.kurtosis(r).alias("excess_kurtosis"),
        (F.lit(100.0) * F.avg(F.when(F.abs(r) > 1, 1.0).otherwise(0.0))).alias("pct_abs_gt_1"),
    )


def residual_qq(scored: DataFrame, resid: str = "resid", keys=("user_id", "date")) -> DataFrame:
    """Ordered residuals against normal quantiles at Filliben's plotting positions, with a fitted line."""
    n = scored.count()
    if n == 0:
        return scored.sparkSession.createDataFrame([], "i bigint, theoretical double, resid double, slope double, intercept double")
    pos = global_positions(scored.select(F.col(resid).alias("resid"), *keys), [F.col("resid"), *[F.col(k) for k in keys]], "i")
    mn = 0.5 ** (1.0 / n)
    i = F.col("i").cast("double")
    m = (
        F.when(F.col("i") == n, F.lit(mn))
        .when(F.col("i") == 1, F.lit(1.0 - mn))
        .otherwise((i - F.lit(0.3175)) / F.lit(n + 0.365))
    )
    pts = pos.select(F.col("i").cast("long"), normal_quantile(m).alias("theoretical"), "resid")
    line = pts.agg(F.regr_slope("resid", "theoretical").alias("slope"), F.regr_intercept("resid", "theoretical").alias("intercept")).first()
    return pts.select("i", "theoretical", "resid", F.lit(line["slope"]).cast("double").alias("slope"),
                      F.lit(line["intercept"]).cast("double").alias("intercept"))


def residual_spread(scored: DataFrame, q: int = 3) -> DataFrame:
    """Sample sd of residuals within quantile bins of the prediction, with bin edges."""
    binned, edges = with_quantile_bins(scored, "prediction", q)
    if not edges:
        return scored.sparkSession.createDataFrame([], "bin int, lo double, hi double, n bigint, resid_sd double")
    lo, hi = _bin_bounds(edges, F.col("bin"))
    return (
        binned.groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"), sample_sd("resid").alias("resid_sd"))
        .select("bin", lo.alias("lo"), hi.alias("hi"), "n", "resid_sd")
        .orderBy("bin")
    )


def subgroup_metrics(scored: DataFrame, col: str = "sex", missing: str = "missing") -> DataFrame:
    """n, RMSE, MAE and mean target per group (null shown as ``missing``) plus an overall row."""
    g = F.coalesce(F.col(col), F.lit(missing))
    e = F.col("target") - F.col("prediction")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg("target").alias("target_mean"),
    ]
    groups = scored.groupBy(g.alias("grp")).agg(*aggs).orderBy(F.col("n").desc(), "grp")
    overall = scored.agg(*aggs).select(F.lit("overall").alias("grp"), "n", "rmse", "mae", "target_mean")
    return groups.unionByName(overall)


def calibration_table(scored: DataFrame, edges=tuple(x / 2 for x in range(9))) -> DataFrame:
    """Mean and interpolated quartiles of predictions within right-closed bands of the actual value."""
    b = fixed_bin("target", edges, include_lowest=True)
    quartiles = ranked_quantiles(scored, F.col("prediction"), [0.25, 0.75], b)
    q1, q3 = ([quartiles.get(i, (None, None))[j] for i in range(len(edges) - 1)] for j in (0, 1))
    return (
        scored.withColumn("band", b)
        .filter(F.col("band").isNotNull())
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("prediction").alias("pred_mean"),
        )
        .select(
            F.col("band").cast("int"),
            _edge_lookup(list(edges), F.col("band"), 0).alias("lo"),
            _edge_lookup(list(edges), F.col("band"), 1).alias("hi"),
            "n",
            "pred_mean",
            _edge_lookup(q1, F.col("band"), 0).alias("pred_q1"),
            _edge_lookup(q3, F.col("band"), 0).alias("pred_q3"),
        )
        .orderBy("band")
    )


def prediction_density(scored: DataFrame, x: str = "target", y: str = "prediction", grid: int = 32) -> DataFrame:
    """Counts in non-empty cells of an equal-width grid over the ranges of x and y."""
    r = scored.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    if r["x0"] is None:
        return scored.sparkSession.createDataFrame([], "ix int, iy int, n bigint")
    return (
        scored.select(grid_cell(x, r["x0"], r["x1"], grid).alias("ix"), grid_cell(y, r["y0"], r["y1"], grid).alias("iy"))
        .groupBy("ix", "iy")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def worst_misses(scored: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the largest absolute residual, ties by user_id then date."""
    top = scored.orderBy(F.abs("resid").desc(), "user_id", "date").limit(k)
    w = Window.orderBy(F.abs("resid").desc(), "user_id", "date")
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "user_id", "date", "target", "prediction", "resid", "sym_mean", "sym_count", "cond_mean"
    )


def representative_rows(scored: DataFrame, bands=spec.SEVERITY_BANDS) -> DataFrame:
    """Per band of the actual value, the row at position floor(n/2) by absolute error.

    Rows are globally ordered by (band, |resid|, user_id, date) with a distributed
    position; each band's start comes from the band counts, so no band is sorted in a
    single task.
    """
    label = None
    for name, lo, hi in bands:
        cond = (F.col("target") > lo) & (F.col("target") <= hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    order_of = {name: i for i, (name, _, _) in enumerate(bands)}
    idx = None
    for name, i in order_of.items():
        cond = F.col("band") == name
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    tagged = scored.withColumn("band", label).filter(F.col("band").isNotNull()).withColumn("band_idx", idx)
    counts = {r["band"]: r["n"] for r in tagged.groupBy("band").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return scored.sparkSession.createDataFrame([], "band string, user_id string, date date, sym_mean double, roll3_sym double, prediction double, target double")
    start, run = {}, 0
    for name, _, _ in bands:
        start[name] = run
        run += counts.get(name, 0)
    pos = global_positions(
        tagged.select("band", "band_idx", "user_id", "date", "sym_mean", "roll3_sym", "prediction", "target", F.abs("resid").alias("abs_resid")),
        [F.col("band_idx"), F.col("abs_resid"), F.col("user_id"), F.col("date")],
        "pos",
    )
    want = None
    for name, n in counts.items():
        cond = F.col("band") == name
        v = F.lit(start[name] + n // 2 + 1)
        want = F.when(cond, v) if want is None else want.when(cond, v)
    return pos.filter(F.col("pos") == want).orderBy("band_idx").select(
        "band", "user_id", "date", "sym_mean", "roll3_sym", "prediction", "target"
    )


def mean_reversion(rows: DataFrame, q: int = 12) -> DataFrame:
    """Mean of today's value and of the change per quantile bin of today's value, with their correlation."""
    d = rows.withColumn("delta", F.col("target") - F.col("sym_mean"))
    binned, edges = with_quantile_bins(d, "sym_mean", q)
    corr = d.agg(pearson("sym_mean", "delta").alias("c")).first()["c"]
    return (
        binned.groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("sym_mean").alias("today_mean"), F.avg("delta").alias("delta_mean"))
        .select("bin", "n", "today_mean", "delta_mean", F.lit(corr).cast("double").alias("corr"))
        .orderBy("bin")
    )


def direction_accuracy(scored: DataFrame, actual: str = "delta", pred: str = "prediction", band: float = spec.DIRECTION_BAND) -> DataFrame:
    """Recall per actual direction class and, on a row with direction null, the balanced accuracy."""
    a = direction_label(F.col(actual), band)
    p = direction_label(F.col(pred), band)
    per = scored.groupBy(a.alias("direction")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.when(a == p, 1.0).otherwise(0.0)).alias("recall")
    )
    classes = per.collect()
    total = sum(r["n"] for r in classes)
    bal = sum(r["recall"] for r in classes) / len(classes) if classes else None
    summary = scored.sparkSession.createDataFrame([(None, int(total), bal)], "direction int, n bigint, recall double")
    return per.select(F.col("direction").cast("int"), "n", "recall").unionByName(summary)


def decile_lift(scored: DataFrame, actual: str = "delta", pred: str = "prediction", q: int = 10) -> DataFrame:
    """Mean predicted and actual change per quantile bin of the prediction, against the base rate."""
    binned, _ = with_quantile_bins(scored, pred, q)
    base = scored.agg(F.avg(actual).alias("b")).first()["b"]
    return (
        binned.groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(pred).alias("pred_mean"), F.avg(actual).alias("actual_mean"))
        .select("bin", "n", "pred_mean", "actual_mean", F.lit(base).cast("double").alias("base_mean"))
        .orderBy("bin")
    )


def change_by_level(scored: DataFrame, actual: str = "delta", pred: str = "prediction", level: str = "sym_mean", q: int = 3) -> DataFrame:
    """Per quantile bin of today's value: rows, mean actual change and R-squared within the bin."""
    binned, _ = with_quantile_bins(scored, level, q)
    return (
        binned.groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(actual).alias("delta_mean"),
            r_squared(actual, pred).alias("r2"),
        )
        .orderBy("bin")
    )
