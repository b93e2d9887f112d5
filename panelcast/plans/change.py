"""Jobs about the day-to-day change: skill left once persistence is removed, and which inputs carry it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.stats import pearson, r_squared
from panelcast.operators import diagnostics, linear, validation
from panelcast.plans.common import saved_rows, scored, train_test, train_with_folds


def change_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with Ridge-predicted change (prediction) against the actual change (delta)."""
    train, test = train_test(saved_rows(spark, data_dir))
    fit = linear.fit_linear(train, spec.MODEL, "delta", "ridge", spec.RIDGE_ALPHA)
    return scored(test, fit, "delta")


def change_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge forecast of tomorrow's change against the no-change floor on test rows."""
    s = change_scores(spark, data_dir)
    e = F.col("delta") - F.col("prediction")
    r = s.agg(
        F.sqrt(F.avg(e * e)).alias("test_rmse"),
        r_squared("delta", "prediction").alias("test_r2"),
        F.sqrt(F.avg(F.col("delta") * F.col("delta"))).alias("floor_rmse"),
    )
    return r.select("test_rmse", "test_r2", "floor_rmse",
                    F.try_divide(F.lit(100.0) * (F.col("floor_rmse") - F.col("test_rmse")), F.col("floor_rmse")).alias("pct_better"))


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of worsen / stable / improve calls and their balanced accuracy."""
    return diagnostics.direction_accuracy(change_scores(spark, data_dir), "delta", "prediction", spec.DIRECTION_BAND)


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual change within deciles of predicted change."""
    return diagnostics.decile_lift(change_scores(spark, data_dir), "delta", "prediction", 10)


def change_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-model rows, mean change and R-squared within tertiles of today's severity."""
    return diagnostics.change_by_level(change_scores(spark, data_dir), "delta", "prediction", "sym_mean", 3)


def level_vs_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled out-of-fold Ridge R-squared on the level and on the change, with the no-change floor."""
    train, _ = train_test(saved_rows(spark, data_dir))
    train_f = train_with_folds(train)
    fits = validation.cv_linear_fits(train_f, spec.MODEL, ["target", "delta"], {"ridge": ("ridge", spec.RIDGE_ALPHA)})
    p_level = linear.fold_prediction(fits["ridge"]["target"])
    p_change = linear.fold_prediction(fits["ridge"]["delta"])
    y, d = F.col("target"), F.col("delta")
    e2 = d - p_change
    r = train_f.agg(
        r_squared(y, p_level).alias("r2_level"),
        r_squared(d, p_change).alias("r2_change"),
        F.sqrt(F.avg(d * d)).alias("floor_rmse"),
        F.sqrt(F.avg(e2 * e2)).alias("change_rmse"),
        pearson("sym_mean", "delta").alias("corr_today_delta"),
        (F.lit(100.0) * F.avg(F.when(d != 0, 1.0).otherwise(0.0))).alias("pct_nonzero_delta"),
    )
    return r.select(
        "r2_level", "r2_change",
        F.try_divide(F.col("r2_level") - F.col("r2_change"), F.col("r2_level")).alias("persistence_share"),
        "floor_rmse",
        F.try_divide(F.lit(100.0) * (F.col("floor_rmse") - F.col("change_rmse")), F.col("floor_rmse")).alias("pct_below_floor"),
        "corr_today_delta", "pct_nonzero_delta",
    )


def _oof_block_scores(train_f: DataFrame, blocks: dict, label: str = "delta") -> dict:
    """Pooled out-of-fold OLS RMSE and R-squared per feature block, from one moments pass."""
    feats = list(dict.fromkeys(c for cols in blocks.values() for c in cols))
    fills, mom = linear.fit_sets(train_f, feats, [label], "fold", spec.N_FOLDS, include_all=False)
    y = F.col(label)
    aggs = [F.sqrt(F.avg(y * y)).alias("floor")]
    for i, (name, cols) in enumerate(blocks.items()):
        fits = {t: linear.fit_subset(m, fills[t], feats, cols, label, "ols") for t, m in mom.items()}
        p = linear.fold_prediction(fits)
        e = y - p
        aggs += [F.sqrt(F.avg(e * e)).alias(f"rmse{i}"),
                 r_squared(y, p).alias(f"r2{i}")]
    r = train_f.agg(*aggs).first()
    out = {"floor": r["floor"]}
    for i, name in enumerate(blocks):
        out[name] = (r[f"rmse{i}"], r[f"r2{i}"])
    return out


def change_block_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feature blocks predict the change: pooled out-of-fold OLS per block."""
    train, _ = train_test(saved_rows(spark, data_dir))
    train_f = train_with_folds(train)
    res = _oof_block_scores(train_f, {k: list(v) for k, v in spec.CHANGE_BLOCKS.items()})
    floor = res["floor"]
    data = []
    for name in spec.CHANGE_BLOCKS:
        rmse, r2 = res[name]
        pct = 100.0 * (floor - rmse) / floor if floor else None
        data.append((name, r2, rmse, pct))
    return spark.createDataFrame(data, "block string, r2 double, rmse double, pct_below_floor double")


def incremental_weather_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does weather add to history for the change, on rows where weather was observed?"""
    train, _ = train_test(saved_rows(spark, data_dir))
    n_train = train.count()
    obs = train.filter(F.col("temperature_max").isNotNull())
    train_f = train_with_folds(obs)
    blocks = {"weather": list(spec.ENV), "history": list(spec.HIST_TREND), "both": list(spec.HIST_TREND) + list(spec.ENV)}
    res = _oof_block_scores(train_f, blocks)
    n_obs = obs.count()
    n_users = obs.select("user_id").distinct().count()
    h, b = res["history"][0], res["both"][0]
    row = (
        100.0 * n_obs / n_train if n_train else None,
        int(n_users),
        res["floor"],
        res["weather"][0],
        h,
        b,
        (h - b) if h is not None and b is not None else None,
    )
    return spark.createDataFrame([row], "coverage_pct double, n_users bigint, floor_rmse double, weather_rmse double, history_rmse double, both_rmse double, gain double")
