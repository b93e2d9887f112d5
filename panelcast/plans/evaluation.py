"""Evaluation jobs on the final model's test rows: residuals, calibration, subgroups, examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators import diagnostics, linear
from panelcast.plans.common import panel_rows, scored, train_test
from panelcast.plans.sqltext import SAVED_CTE, corr_expr
from panelcast.plans.modelling import final_model_scores


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre, spread, skew, tails and large-miss share of the final model's test residuals."""
    return diagnostics.residual_summary(final_model_scores(spark, data_dir))


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal quantile plot points of the test residuals with a fitted line."""
    return diagnostics.residual_qq(final_model_scores(spark, data_dir))


def residual_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual sd within tertiles of the prediction."""
    return diagnostics.residual_spread(final_model_scores(spark, data_dir), 3)


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model test error by sex (missing as its own group) and overall, on panel-built rows."""
    rows = panel_rows(spark, data_dir)
    train, test = train_test(rows)
    fit = linear.fit_linear(train, spec.MODEL, "target", "ridge", spec.RIDGE_ALPHA)
    return diagnostics.subgroup_metrics(scored(test, fit), "sex")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction mean and quartiles within half-point bands of the actual severity."""
    return diagnostics.calibration_table(final_model_scores(spark, data_dir))


def prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """32 x 32 density grid of actual against predicted severity."""
    return diagnostics.prediction_density(final_model_scores(spark, data_dir))


def worst_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five test rows with the largest absolute residual."""
    return diagnostics.worst_misses(final_model_scores(spark, data_dir))


def representative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typical row per severity band."""
    return diagnostics.representative_rows(final_model_scores(spark, data_dir))


def mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean next-day change per twelfth of today's severity on test rows."""
    from panelcast.plans.common import saved_rows

    _, test = train_test(saved_rows(spark, data_dir))
    return diagnostics.mean_reversion(test, 12)


# ---------------------------------------------------------------- the same rules in DuckDB SQL

_PROBS = ", ".join(repr(i / 12) for i in range(13))
MEAN_REVERSION_SQL = f"""
WITH {SAVED_CTE}, te AS (SELECT * FROM fr WHERE split = 'test'),
e AS (SELECT list_sort(list_distinct(quantile_cont(sym_mean, [{_PROBS}]))) AS edges FROM te),
b AS (SELECT te.*, CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: x < sym_mean)) AS INTEGER) AS bin FROM te, e)
SELECT bin, count(*) AS n, avg(sym_mean) AS today_mean, avg(delta) AS delta_mean,
       (SELECT {corr_expr('sym_mean', 'delta')} FROM te) AS corr
FROM b GROUP BY bin ORDER BY bin"""
