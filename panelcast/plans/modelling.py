"""Modelling jobs: splits, baselines, linear and tree fits, grouped cross-validation, selection."""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.stats import r_squared, sample_sd
from panelcast.operators import boosting, features, forest, huber, linear, metrics, validation
from panelcast.operators.tree_growth import Ensemble
from panelcast.plans.common import output_folder, report_counts, saved_rows, scored, train_test, train_with_folds
from panelcast.plans.sqltext import PANEL_ROWS_CTE, SAVED_CTE
from panelcast.session import materialise
from panelcast.sources.io import FEATURE_ROWS_SCHEMA, json_report, read_feature_rows, read_panel, read_table, write_table

KEYS = ["user_id", "date"]
SCORED_COLUMNS = ["user_id", "date", "target", "prediction", "resid"]
FOREST_GRID = ((10, 20), (10, 50), (16, 20), (16, 50))
LINEAR_SPECS = {
    "ols": ("ols", 0.0),
    "ridge": ("ridge", spec.RIDGE_ALPHA),
    "lasso": ("lasso", spec.LASSO_ALPHA),
}


# ---------------------------------------------------------------- splits and baselines

def make_feature_splits(spark: SparkSession, data_dir: str, cutoff: _dt.date = spec.CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Next-day modelling rows from the stored panel, labelled train or test at the cutoff.

    Stores both sides, and how many days gave no row, under ``out_dir``.
    """
    return store_splits(read_panel(spark, data_dir), output_folder(spark, "feature-splits", out_dir), cutoff)


def store_splits(panel: DataFrame, out_dir: str, cutoff: _dt.date = spec.CUTOFF, fmt: str = "csv") -> DataFrame:
    """One computation of the rows feeds both outputs.

    They are compressed text with headers in the folders train and test, or with ``fmt``
    "parquet" the two sides of the table modelling-rows.
    """
    rows = materialise(features.modelling_rows(panel, cutoff), "modelling-rows")
    for split in ("train", "test"):
        side = rows.filter(F.col("split") == split).drop("split")
        if fmt == "csv":
            _save_text(side, f"{out_dir}/{split}")
        else:
            write_table(side, f"{out_dir}/modelling-rows/split={split}", fmt=fmt)
    days, kept = panel.distinct().count(), rows.count()
    report_counts(panel.sparkSession, {"days": days, "modelling_rows": kept, "dropped": days - kept}, f"{out_dir}/dropped")
    return rows


def _save_text(rows: DataFrame, path: str, order_by: list[str] | None = None) -> DataFrame:
    return write_table(rows, path, fmt="csv", order_by=order_by, compression="gzip")


def splits_via_saved_files(spark: SparkSession, data_dir: str, cutoff: _dt.date = spec.CUTOFF, out_dir: str | None = None) -> DataFrame:
    """The stages' hand-over by files: the panel saved as text, modelling rows built from what is read back, and these saved likewise."""
    out_dir = output_folder(spark, "saved-files", out_dir)
    panel = _save_text(read_panel(spark, data_dir).distinct(), f"{out_dir}/panel", KEYS)
    store_splits(panel, out_dir, cutoff)
    read = lambda split: read_table(spark, f"{out_dir}/{split}", FEATURE_ROWS_SCHEMA, "csv").withColumn("split", F.lit(split))
    return read("train").unionByName(read("test")).select(*KEYS, "split", *spec.FEATURE_ROW_COLUMNS[2:])


def load_saved_splits(spark: SparkSession, data_dir: str, cutoff: _dt.date = spec.CUTOFF) -> DataFrame:
    """Saved rows with split, trend, log count, change and direction."""
    return saved_rows(spark, data_dir, cutoff).select(
        "user_id", "date", "split", "sym_trend", "log1p_sym_count", "delta", "direction"
    )


def split_summary(spark: SparkSession, data_dir: str, cutoff: _dt.date = spec.CUTOFF) -> DataFrame:
    """Per side of the split: size, people, date range, target mean and sd, repeated rows."""
    rows = read_feature_rows(spark, data_dir).withColumn("split", features.split_label(cutoff))
    stats = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg("target").alias("target_mean"),
        sample_sd("target").alias("target_sd"),
    )
    distinct = rows.distinct().groupBy("split").agg(F.count(F.lit(1)).alias("n_distinct"))
    return stats.join(distinct, "split").select(
        "split", "n_rows", "n_users", "first_date", "last_date", "target_mean", "target_sd",
        (F.col("n_rows") - F.col("n_distinct")).alias("dup_rows"),
        (F.col("n_rows") > 100).alias("enough"),
    )


def persistence_baseline(spark: SparkSession, data_dir: str, cutoff: _dt.date = spec.CUTOFF) -> DataFrame:
    """Scores of 'tomorrow equals today' on train and test rows."""
    rows = read_feature_rows(spark, data_dir).withColumn("split", features.split_label(cutoff))
    return metrics.persistence_scores(rows, ["split"]).select("split", "n", "rmse", "mae", "r2")


# ---------------------------------------------------------------- single fits

def _fit_and_score(spark, data_dir, cols, kind, alpha, label="target", cutoff=spec.CUTOFF):
    rows = saved_rows(spark, data_dir, cutoff)
    train, test = train_test(rows, cutoff)
    fit = linear.fit_linear(train, cols, label, kind, alpha)
    return fit, train, test


def ols_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS on the seventeen script features, fitted on train, applied to test."""
    fit, _, test = _fit_and_score(spark, data_dir, spec.SCRIPT, "ols", 0.0)
    return scored(test, fit).select(*SCORED_COLUMNS)


def ridge_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (alpha 1) on the seventeen model features: the final model, scored on test."""
    fit, _, test = _fit_and_score(spark, data_dir, spec.MODEL, "ridge", spec.RIDGE_ALPHA)
    return scored(test, fit).select(*SCORED_COLUMNS)


def final_model_scores(spark: SparkSession, data_dir: str, label: str = "target") -> DataFrame:
    """All test-row columns with the final Ridge's prediction and residual."""
    fit, _, test = _fit_and_score(spark, data_dir, spec.MODEL, "ridge", spec.RIDGE_ALPHA, label)
    return scored(test, fit, label)


def lasso_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (alpha 0.001) coefficients on the scaled model features and which it drops."""
    fit, _, _ = _fit_and_score(spark, data_dir, spec.MODEL, "lasso", spec.LASSO_ALPHA)
    data = [(f, float(c), bool(abs(c) < 1e-8)) for f, c in zip(fit.features, fit.coef)]
    return spark.createDataFrame(data, "feature string, coefficient double, dropped boolean")


def huber_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Huber regression (epsilon 1.35, joint scale) on the scaled model features, scored on test."""
    rows = saved_rows(spark, data_dir)
    train, test = train_test(rows)
    base = linear.fit_linear(train, spec.MODEL, "target", "ridge", spec.RIDGE_ALPHA)
    fit = huber.huber_fit(train, base)
    return scored(test, fit).select(*SCORED_COLUMNS)


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows with the model features filled by train medians and standardised by train moments."""
    rows = saved_rows(spark, data_dir)
    train, _ = train_test(rows)
    fit = linear.fit_linear(train, spec.MODEL, "target", "ridge", spec.RIDGE_ALPHA)
    return rows.select(*KEYS, *[fit.scaled(i).alias(c) for i, c in enumerate(fit.features)])


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final Ridge coefficients on the scaled features, ranked by absolute size."""
    fit, _, _ = _fit_and_score(spark, data_dir, spec.MODEL, "ridge", spec.RIDGE_ALPHA)
    order = sorted(range(len(fit.features)), key=lambda i: (-abs(fit.coef[i]), fit.features[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    data = [(f, float(fit.coef[i]), rank[i], rank[i] <= 6) for i, f in enumerate(fit.features)]
    return spark.createDataFrame(data, "feature string, coefficient double, rank int, top6 boolean")


def regularization_path(spark: SparkSession, data_dir: str, n_alphas: int = 20) -> DataFrame:
    """Ridge and lasso coefficients at log-spaced penalties, all solved from one set of moments."""
    rows = saved_rows(spark, data_dir)
    train, _ = train_test(rows)
    feats = list(spec.MODEL)
    fills, mom = linear.fit_sets(train, feats, ["target"], None)
    m, fill = mom[linear.ALL], fills[linear.ALL]
    data = []
    for penalty, kind, lo, hi in (("ridge", "ridge", -2.0, 3.0), ("lasso", "lasso", -4.0, 0.0)):
        for a in np.logspace(lo, hi, n_alphas):
            fit = linear.fit_from_moments(m, fill, feats, "target", kind, float(a))
            data += [(penalty, float(a), f, float(c)) for f, c in zip(feats, fit.coef)]
    return spark.createDataFrame(data, "penalty string, alpha double, feature string, coefficient double")


# ---------------------------------------------------------------- folds and cross-validation

def group_folds(spark: SparkSession, data_dir: str, k: int = spec.N_FOLDS) -> DataFrame:
    """Training people dealt into k folds of similar size."""
    train, _ = train_test(read_feature_rows(spark, data_dir))
    return validation.group_folds(train, "user_id", k)


def _cv(train_f, feats, labels, specs, include_all=False):
    return validation.cv_linear_fits(train_f, feats, labels, specs, spec.N_FOLDS, include_all)


def grouped_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold and mean scores of the final Ridge, refitted fold by fold."""
    train, _ = train_test(saved_rows(spark, data_dir))
    train_f = train_with_folds(train)
    fits = _cv(train_f, spec.MODEL, ["target"], {"ridge": LINEAR_SPECS["ridge"]})
    sc = validation.score_by_fold(train_f, F.col("target"), {"ridge": linear.fold_prediction(fits["ridge"]["target"])})
    return spark.createDataFrame(
        validation.summary_rows(sc["ridge"]), "fold int, n bigint, rmse double, mae double, r2 double, rmse_sd double"
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One held-out Ridge prediction per training row from the person-grouped folds."""
    train, _ = train_test(saved_rows(spark, data_dir))
    train_f = train_with_folds(train)
    fits = _cv(train_f, spec.MODEL, ["target"], {"ridge": LINEAR_SPECS["ridge"]})
    return train_f.select("user_id", "date", "fold", "target", linear.fold_prediction(fits["ridge"]["target"]).alias("prediction"))


def ridge_alpha_sweep(spark: SparkSession, data_dir: str, alphas=spec.RIDGE_SWEEP) -> DataFrame:
    """Grouped-CV Ridge error per penalty; every penalty is solved from the same fold moments."""
    train, _ = train_test(saved_rows(spark, data_dir))
    train_f = train_with_folds(train)
    specs = {f"a{i}": ("ridge", float(a)) for i, a in enumerate(alphas)}
    fits = _cv(train_f, spec.MODEL, ["target"], specs)
    sc = validation.score_by_fold(train_f, F.col("target"), {n: linear.fold_prediction(fits[n]["target"]) for n in specs})
    cv = [sc[f"a{i}"].mean("rmse") for i in range(len(alphas))]
    sds = [sc[f"a{i}"].rmse_sd for i in range(len(alphas))]
    known = None not in cv  # without training rows there is nothing to choose
    rounded = [round(v, 4) for v in cv] if known else []
    best = rounded.index(min(rounded)) if known else None
    spread = max(cv) - min(cv) if known else None
    data = [(float(a), cv[i], sds[i], i == best, spread) for i, a in enumerate(alphas)]
    return spark.createDataFrame(data, "alpha double, cv_rmse double, cv_sd double, best boolean, spread double")


def history_vs_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped-CV OLS error of symptom history against weather: hypothesis H2."""
    return _history_and_weather(spark, data_dir, spec.HIST_ROLL, "ols", 0.0)


def block_cv_with_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same question for the final report's Ridge, with history as today's severity and its lags."""
    return _history_and_weather(spark, data_dir, spec.HIST4, "ridge", spec.RIDGE_ALPHA)


def _history_and_weather(spark, data_dir, history, kind, alpha):
    train, _ = train_test(saved_rows(spark, data_dir))
    train_f = train_with_folds(train)
    blocks = {"history": list(history), "weather": list(spec.ENV)}
    feats = blocks["history"] + blocks["weather"]
    fills, mom = linear.fit_sets(train_f, feats, ["target"], "fold", spec.N_FOLDS, include_all=False)
    preds = {}
    for name, cols in blocks.items():
        fits = {t: linear.fit_subset(m, fills[t], feats, cols, "target", kind, alpha) for t, m in mom.items()}
        preds[name] = linear.fold_prediction(fits)
    sc = validation.score_by_fold(train_f, F.col("target"), preds)
    h, w = sc["history"].mean("rmse"), sc["weather"].mean("rmse")
    wins = h is not None and w is not None and h < w
    data = [("history", h, sc["history"].rmse_sd, wins), ("weather", w, sc["weather"].rmse_sd, wins)]
    return spark.createDataFrame(data, "block string, cv_rmse double, cv_sd double, history_wins boolean")


# ---------------------------------------------------------------- trees

def random_forest_next_day(spark: SparkSession, data_dir: str, n_trees: int = 150, depth: int = 12, min_leaf: int = 20) -> DataFrame:
    """Random forest on median-filled model features, fitted on train, applied to test."""
    train, test = train_test(saved_rows(spark, data_dir))
    feats = list(spec.MODEL)
    grown = forest.fit_forests(train, feats, linear.fill_values(train, feats), n_trees, depth, (min_leaf,))
    out = grown.scored(test, {"prediction": (min_leaf, depth)})
    return out.withColumn("resid", F.col("target") - F.col("prediction")).select(*SCORED_COLUMNS)


def fit_boosted(train: DataFrame, feats, fill, rounds: int = 200) -> tuple[Ensemble, list[boosting.Round]]:
    """Boosted trees on median-filled features; a seeded tenth of the rows decides how many."""
    tenth = F.pmod(F.xxhash64(F.lit(spec.SEED), *KEYS), F.lit(10)) == 0
    return boosting.boost(train, feats, fill, tenth, keys=tuple(KEYS), rounds=rounds)


def _boosted(spark: SparkSession, data_dir: str, rounds: int):
    train, test = train_test(saved_rows(spark, data_dir))
    feats = list(spec.SCRIPT)
    model, history = fit_boosted(train, feats, linear.fill_values(train, feats)[linear.ALL], rounds)
    return model, history, test.withColumn("prediction", model.prediction())


def boosted_trees_next_day(spark: SparkSession, data_dir: str, rounds: int = 200) -> DataFrame:
    """Gradient-boosted trees on the median-filled, unscaled script features, fitted on every training row."""
    _, _, scored_test = _boosted(spark, data_dir, rounds)
    return scored_test.withColumn("resid", F.col("target") - F.col("prediction")).select(*SCORED_COLUMNS)


def boosting_rounds(spark: SparkSession, data_dir: str, rounds: int = 200) -> DataFrame:
    """Error after each boosting round on fitted and held-out rows, and the hold-out score of the chosen number of rounds."""
    _, history, scored_test = _boosted(spark, data_dir, rounds)
    test_rmse = metrics.regression_metrics(scored_test).first()["rmse"]
    data = [(r.round, r.fit_rmse, r.held_out_rmse, r.chosen, test_rmse if r.chosen else None) for r in history]
    return spark.createDataFrame(data, "round int, fit_rmse double, held_out_rmse double, chosen boolean, test_rmse double")


def forest_grid(train_f: DataFrame, feats, n_trees: int = 150) -> tuple[forest.Forests, dict[tuple[int, int], validation.FoldScores]]:
    """Forests for every fold and for all training rows, grown together, and the fold scores of each grid point."""
    fills = linear.fill_values(train_f, feats, linear.fold_complements("fold", spec.N_FOLDS))
    leaves = tuple(dict.fromkeys(leaf for _, leaf in FOREST_GRID))
    grown = forest.fit_forests(train_f, feats, fills, n_trees, max(d for d, _ in FOREST_GRID), leaves, "fold")
    names = {point: f"depth{point[0]}_leaf{point[1]}" for point in FOREST_GRID}
    held_out = grown.scored(train_f, {name: (leaf, depth) for (depth, leaf), name in names.items()}, "fold")
    return grown, validation.score_by_fold(held_out, F.col("target"), {point: F.col(name) for point, name in names.items()})


def best_point(results):
    """The grid point with the lowest mean error; ties go to the smaller depth, then the smaller leaf."""
    return min(results, key=lambda p: (results[p].mean("rmse"), p[0], p[1]))


def forest_grid_search(spark: SparkSession, data_dir: str, n_trees: int = 150) -> DataFrame:
    """Grouped-CV RMSE of the forest over depth {10, 16} x min leaf {20, 50}; the best is marked."""
    train, _ = train_test(saved_rows(spark, data_dir))
    train_f = train_with_folds(train)
    _, res = forest_grid(train_f, list(spec.MODEL), n_trees)
    best = best_point(res)
    data = [(d, l, res[(d, l)].mean("rmse"), (d, l) == best) for d, l in FOREST_GRID]
    return spark.createDataFrame(data, "max_depth int, min_leaf int, cv_rmse double, chosen boolean")


def forest_importances(spark: SparkSession, data_dir: str, n_trees: int = 150) -> DataFrame:
    """Impurity importances of the tuned forest refitted on all training rows."""
    train, _ = train_test(saved_rows(spark, data_dir))
    train_f = train_with_folds(train)
    feats = list(spec.MODEL)
    grown, res = forest_grid(train_f, feats, n_trees)
    depth, leaf = best_point(res)
    imp = grown.importances(leaf, depth)
    return spark.createDataFrame([(f, float(v)) for f, v in zip(feats, imp)], "feature string, importance double")


# ---------------------------------------------------------------- comparison and selection

def _linear_cv_scores(train_f, feats, specs, label="target"):
    fits = _cv(train_f, feats, [label], specs, include_all=True)
    preds = {n: linear.fold_prediction(fits[n][label]) for n in specs}
    return fits, validation.score_by_fold(train_f, F.col(label), preds)


def model_leaderboard(spark: SparkSession, data_dir: str, n_trees: int = 150) -> DataFrame:
    """Grouped-CV scores of OLS, Ridge, Lasso, the tuned forest and persistence on the model features."""
    return _leaderboard(spark, data_dir, n_trees)[0]


def _leaderboard(spark, data_dir, n_trees=150):
    train, test = train_test(saved_rows(spark, data_dir))
    train_f = train_with_folds(train)
    feats = list(spec.MODEL)
    fits, sc = _linear_cv_scores(train_f, feats, LINEAR_SPECS)
    grown, grid = forest_grid(train_f, feats, n_trees)
    best = best_point(grid)
    tuned = grid[best]
    data = [(n, sc[n].mean("rmse"), sc[n].mean("mae"), sc[n].mean("r2"), sc[n].rmse_sd) for n in LINEAR_SPECS]
    data.append(("forest", tuned.mean("rmse"), tuned.mean("mae"), tuned.mean("r2"), tuned.rmse_sd))
    p = metrics.persistence_scores(train).first()
    data.append(("persistence", p["rmse"], p["mae"], p["r2"], None))
    df = spark.createDataFrame(data, "model string, cv_rmse double, cv_mae double, cv_r2 double, rmse_sd double")
    return df, data, fits, lambda rows: grown.scored(rows, {"prediction": (best[1], best[0])}), test


def select_best_model(spark: SparkSession, data_dir: str, n_trees: int = 150) -> DataFrame:
    """Refit the model with the lowest grouped-CV RMSE (3 decimals) on all train rows and score test."""
    _, data, fits, tuned, test = _leaderboard(spark, data_dir, n_trees)
    order = ["ols", "ridge", "lasso", "forest"]
    cands = [r for r in data if r[0] in order]
    chosen = min(cands, key=lambda r: (round(r[1], 3), order.index(r[0])))
    name = chosen[0]
    if name == "forest":
        sc_test = tuned(test)
    else:
        sc_test = scored(test, fits[name]["target"][linear.ALL])
    m = metrics.regression_metrics(sc_test).first()
    return spark.createDataFrame([(name, chosen[1], m["rmse"], m["mae"], m["r2"])],
                                 "model string, cv_rmse double, test_rmse double, test_mae double, test_r2 double")


def holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of persistence, OLS on base features, the final Ridge and Huber."""
    train, test = train_test(saved_rows(spark, data_dir))
    feats = list(dict.fromkeys(list(spec.MODEL) + list(spec.BASE)))
    fills, mom = linear.fit_sets(train, feats, ["target"], None)
    m, fill = mom[linear.ALL], fills[linear.ALL]
    ols_base = linear.fit_subset(m, fill, feats, spec.BASE, "target", "ols")
    ridge = linear.fit_subset(m, fill, feats, spec.MODEL, "target", "ridge", spec.RIDGE_ALPHA)
    robust = huber.huber_fit(train, ridge)
    preds = {
        "persistence": F.col("sym_mean"),
        "ols_base": ols_base.prediction(),
        "ridge_model": ridge.prediction(),
        "huber_model": robust.prediction(),
    }
    y = F.col("target")
    aggs = []
    for i, (_, p) in enumerate(preds.items()):
        e = y - p
        aggs += [F.sqrt(F.avg(e * e)).alias(f"rmse{i}"), F.avg(F.abs(e)).alias(f"mae{i}"),
                 r_squared(y, p).alias(f"r2{i}")]
    r = test.agg(*aggs).first()
    data = [(n, r[f"rmse{i}"], r[f"mae{i}"], r[f"r2{i}"]) for i, n in enumerate(preds)]
    return spark.createDataFrame(data, "spec string, test_rmse double, test_mae double, test_r2 double")


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE against grouped-CV RMSE for OLS, Ridge and Lasso."""
    train, _ = train_test(saved_rows(spark, data_dir))
    train_f = train_with_folds(train)
    fits, sc = _linear_cv_scores(train_f, list(spec.MODEL), LINEAR_SPECS)
    y = F.col("target")
    aggs = [F.sqrt(F.avg((y - fits[n]["target"][linear.ALL].prediction()) ** 2)).alias(n) for n in LINEAR_SPECS]
    tr = train.agg(*aggs).first()
    data = [(n, tr[n], sc[n].mean("rmse"), None if tr[n] is None else sc[n].mean("rmse") - tr[n]) for n in LINEAR_SPECS]
    return spark.createDataFrame(data, "model string, train_rmse double, cv_rmse double, gap double")


def skill_vs_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hypothesis H1: test RMSE of the script OLS against 'tomorrow equals today', stored as a report under ``out_dir``."""
    fit, _, test = _fit_and_score(spark, data_dir, spec.SCRIPT, "ols", 0.0)
    y = F.col("target")
    e_m, e_b = y - fit.prediction(), y - F.col("sym_mean")
    r = test.agg(
        F.sqrt(F.avg(e_m * e_m)).alias("model_rmse"),
        F.sqrt(F.avg(e_b * e_b)).alias("baseline_rmse"),
        F.avg(F.abs(e_m)).alias("model_mae"),
        F.avg(F.abs(e_b)).alias("baseline_mae"),
    )
    verdict = r.select(
        "model_rmse", "baseline_rmse",
        F.try_divide(F.lit(100.0) * (F.col("baseline_rmse") - F.col("model_rmse")), F.col("baseline_rmse")).alias("improvement_pct"),
        "model_mae", "baseline_mae",
        (F.col("model_rmse") < F.col("baseline_rmse")).alias("beats_baseline"),
    )
    return json_report(verdict, f"{output_folder(spark, 'skill', out_dir)}/verdict")


# ---------------------------------------------------------------- the same rules in DuckDB SQL

MAKE_FEATURE_SPLITS_SQL = f"""
WITH {PANEL_ROWS_CTE}
SELECT user_id, date, split, target, sym_mean, lag1_sym, lag2_sym, lag3_sym, roll3_sym, sym_count, cond_mean,
       treat_count, food_count, tag_count, temperature_max, temperature_min, humidity, pressure, precip_intensity, age, dow
FROM mr"""

LOAD_SAVED_SPLITS_SQL = f"""
WITH {SAVED_CTE}
SELECT user_id, date, split, sym_trend, log1p_sym_count, delta,
       CAST(CASE WHEN delta > 0.25 THEN 1 WHEN delta < -0.25 THEN -1 ELSE 0 END AS INTEGER) AS direction
FROM fr"""

SPLIT_SUMMARY_SQL = f"""
WITH {SAVED_CTE},
d AS (SELECT split, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM feature_rows) x
      JOIN (SELECT DISTINCT user_id, date, split FROM fr) y USING (user_id, date) GROUP BY split)
SELECT fr.split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, min(date) AS first_date, max(date) AS last_date,
       avg(target) AS target_mean, CASE WHEN count(target) >= 2 THEN stddev_samp(target) END AS target_sd,
       count(*) - any_value(d.n_distinct) AS dup_rows, count(*) > 100 AS enough
FROM fr JOIN d USING (split) GROUP BY fr.split"""

PERSISTENCE_BASELINE_SQL = f"""
WITH {SAVED_CTE}
SELECT split, count(*) AS n, sqrt(avg((target - sym_mean) ^ 2)) AS rmse, avg(abs(target - sym_mean)) AS mae,
       CASE WHEN var_pop(target) > 0 THEN 1 - avg((target - sym_mean) ^ 2) / var_pop(target) END AS r2
FROM fr GROUP BY split"""

GROUP_FOLDS_SQL = f"""
WITH {SAVED_CTE},
u AS (SELECT user_id, count(*) AS n_rows FROM tr GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n_rows DESC, user_id) - 1 AS p FROM u)
SELECT user_id,
       CAST(CASE WHEN (p // 5) % 2 = 0 THEN p % 5 ELSE 4 - p % 5 END AS INTEGER) AS fold, n_rows
FROM r"""
