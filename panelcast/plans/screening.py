"""Feature screening jobs on the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators import screening
from panelcast.plans.common import panel_rows, saved_rows, train_test
from panelcast.plans.sqltext import PANEL_ROWS_CTE, SAVED_CTE, adjusted_skew_expr, corr_expr
from panelcast.sources.io import read_feature_notes, read_feature_rows, read_panel

DESCRIBED = list(spec.MODEL) + ["target"]
MISSINGNESS_COLUMNS = ["lag1_sym", "lag2_sym", "lag3_sym", "roll3_sym", "cond_mean", *spec.ENV, "age"]


def _train(spark, data_dir):
    return train_test(saved_rows(spark, data_dir))[0]


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of each model feature and the target."""
    return screening.describe_numeric(_train(spark, data_dir), DESCRIBED)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing share, distinct values, description and zero-variance flag of each base feature."""
    rows = read_feature_rows(spark, data_dir)
    train, _ = train_test(rows)
    return screening.feature_summary(rows, train, list(spec.BASE), read_feature_notes(spark, data_dir))


def weather_co_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the weather columns' null indicators on the panel."""
    return screening.co_missingness(read_panel(spark, data_dir), list(spec.PANEL_WEATHER_ORDER))


def skew_ranking(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The most skewed model features and target by adjusted sample skewness."""
    return screening.skew_ranking(_train(spark, data_dir), DESCRIBED, k)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms: 20 bins per model feature, 30 for the target."""
    bins = {c: 20 for c in spec.MODEL}
    bins["target"] = 30
    return screening.histograms(_train(spark, data_dir), bins)


def target_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outside counts of the target."""
    return screening.box_summary(_train(spark, data_dir), "target")


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete correlation of each model feature with the target."""
    return screening.target_correlation(_train(spark, data_dir), list(spec.MODEL))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete correlation matrix of the model features."""
    return screening.correlation_matrix(_train(spark, data_dir), list(spec.MODEL))


def collinear_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Feature pairs with |r| above the threshold."""
    m = screening.correlation_matrix(_train(spark, data_dir), list(spec.MODEL))
    return screening.collinear_pairs(m, list(spec.MODEL), threshold)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of values outside the 1.5 IQR fences per model feature."""
    return screening.iqr_outliers(_train(spark, data_dir), list(spec.MODEL))


def target_by_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mean target per sex and per country on training rows rebuilt from the panel."""
    train = panel_rows(spark, data_dir).filter(F.col("split") == "train")
    return screening.target_by_category(train, list(spec.CATEGORICAL), "target", k)


def preprocessing_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based advice per feature from training-row statistics."""
    train = panel_rows(spark, data_dir).filter(F.col("split") == "train")
    return screening.preprocessing_recipe(train, list(spec.MODEL), list(spec.CATEGORICAL), "target")


def missingness_sample(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = spec.SEED) -> DataFrame:
    """Null mask of a seeded sample of modelling rows."""
    return screening.missingness_sample(read_feature_rows(spark, data_dir), ["user_id", "date"], MISSINGNESS_COLUMNS, n, seed)


def screening_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline findings: target skew, top predictor, most-missing columns, most collinear pairs."""
    train = _train(spark, data_dir)
    feats = list(spec.MODEL)
    skew = screening.skewness_table(train, ["target"]).select(
        F.lit("target_skew").alias("item"), F.lit(1).alias("rank"), F.col("feature").alias("name"), F.col("skew").alias("value")
    )
    top = screening.target_correlation(train, feats).filter((F.col("rank") == 1) & F.col("r").isNotNull()).select(
        F.lit("top_predictor").alias("item"), F.col("rank"), F.col("feature").alias("name"), F.col("r").alias("value")
    )
    miss = (
        screening.missing_percent(train, feats)
        .filter(F.col("pct") > 0)
        .orderBy(F.col("pct").desc(), "feature")
        .limit(3)
    )
    from pyspark.sql import Window

    w = Window.orderBy(F.col("pct").desc(), "feature")
    miss = miss.select(F.lit("most_missing").alias("item"), F.row_number().over(w).alias("rank"), F.col("feature").alias("name"), F.col("pct").alias("value"))
    pairs = screening.collinear_pairs(screening.correlation_matrix(train, feats), feats).limit(3)
    wp = Window.orderBy(F.col("abs_r").desc(), "a", "b")
    pairs = pairs.select(F.lit("collinear").alias("item"), F.row_number().over(wp).alias("rank"),
                         F.concat_ws(" + ", "a", "b").alias("name"), F.col("abs_r").alias("value"))
    out = skew.unionByName(top).unionByName(miss).unionByName(pairs)
    return out.select("item", F.col("rank").cast("int"), "name", "value")


# ---------------------------------------------------------------- the same rules in DuckDB SQL

def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


DESCRIBE_FEATURES_SQL = f"WITH {SAVED_CTE}\n" + _union([
    f"SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS sd, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM tr"
    for c in DESCRIBED
])

FEATURE_SUMMARY_SQL = f"WITH {SAVED_CTE}\n" + _union([
    f"SELECT '{c}' AS feature, '{'bigint' if c.endswith('_count') else 'double'}' AS dtype, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_pct, count(DISTINCT {c}) AS n_distinct, "
    f"(SELECT description FROM feature_notes WHERE feature = '{c}') AS description, "
    f"(SELECT count(DISTINCT {c}) FROM tr) <= 1 AS zero_variance FROM feature_rows"
    for c in spec.BASE
])

_W = list(spec.PANEL_WEATHER_ORDER)
WEATHER_CO_MISSINGNESS_SQL = (
    "WITH ind AS (SELECT " + ", ".join(f"CAST({c} IS NULL AS DOUBLE) AS {c}" for c in _W) + " FROM user_days)\n"
    + _union([f"SELECT '{a}' AS a, '{b}' AS b, {corr_expr(a, b)} AS r FROM ind" for a in _W for b in _W])
)

SKEW_RANKING_SQL = (
    f"WITH {SAVED_CTE}, s AS (\n"
    + _union([f"SELECT '{c}' AS feature, {adjusted_skew_expr(c)} AS skew FROM tr" for c in DESCRIBED])
    + "\n) SELECT CAST(rk AS INTEGER) AS rank, feature, skew FROM "
    "(SELECT *, row_number() OVER (ORDER BY abs(skew) DESC NULLS LAST, feature) AS rk FROM s) WHERE rk <= 6"
)


def _hist_sql(c: str, k: int) -> str:
    return f"""
SELECT '{c}' AS feature, CAST(g.b AS INTEGER) AS bin, r.lo + g.b * r.w AS bin_lo,
       CASE WHEN g.b = {k - 1} THEN r.hi ELSE r.lo + (g.b + 1) * r.w END AS bin_hi,
       (SELECT count(*) FROM tr WHERE CASE WHEN r.w = 0 THEN {c} IS NOT NULL AND g.b = 0
          ELSE {c} >= r.lo + g.b * r.w AND (g.b = {k - 1} OR {c} < r.lo + (g.b + 1) * r.w) END) AS n
FROM (SELECT lo, hi, (hi - lo) / {k} AS w FROM (SELECT CAST(min({c}) AS DOUBLE) AS lo, CAST(max({c}) AS DOUBLE) AS hi FROM tr)) r,
     range({k}) g(b)
WHERE r.lo IS NOT NULL"""


FEATURE_HISTOGRAMS_SQL = f"WITH {SAVED_CTE}\n" + _union(
    [_hist_sql(c, 20) for c in spec.MODEL] + [_hist_sql("target", 30)]
)

TARGET_BOX_SUMMARY_SQL = f"""
WITH {SAVED_CTE},
q AS (SELECT quantile_cont(target, 0.25) AS q1, quantile_cont(target, 0.5) AS median, quantile_cont(target, 0.75) AS q3 FROM tr),
w AS (SELECT q.*, (SELECT min(target) FROM tr WHERE target >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(target) FROM tr WHERE target <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM q)
SELECT q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM tr WHERE target < lower_whisker) AS n_low,
       (SELECT count(*) FROM tr WHERE target > upper_whisker) AS n_high
FROM w"""

TARGET_CORRELATION_SQL = (
    f"WITH {SAVED_CTE}, c AS (\n"
    + _union([f"SELECT '{c}' AS feature, {corr_expr(c, 'target')} AS r, regr_count(target, {c}) AS n_pairs FROM tr" for c in spec.MODEL])
    + "\n) SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank, feature, r, n_pairs FROM c"
)

CORRELATION_MATRIX_SQL = f"WITH {SAVED_CTE}\n" + _union(
    [f"SELECT '{a}' AS a, '{b}' AS b, {corr_expr(a, b)} AS r FROM tr" for a in spec.MODEL for b in spec.MODEL]
)

COLLINEAR_PAIRS_SQL = (
    f"WITH {SAVED_CTE}, m AS (\n"
    + _union([
        f"SELECT '{a}' AS a, '{b}' AS b, {corr_expr(a, b)} AS r FROM tr"
        for i, a in enumerate(spec.MODEL) for b in spec.MODEL[i + 1:]
    ])
    + "\n) SELECT a, b, abs(r) AS abs_r FROM m WHERE abs(r) > 0.8 ORDER BY abs_r DESC, a, b"
)

IQR_OUTLIERS_SQL = f"WITH {SAVED_CTE}\n" + _union([
    f"""SELECT '{c}' AS feature, CASE WHEN count({c}) = 0 THEN NULL WHEN q.q3 = q.q1 THEN 0.0 ELSE
       100.0 * count(*) FILTER (WHERE {c} < q.q1 - 1.5 * (q.q3 - q.q1) OR {c} > q.q3 + 1.5 * (q.q3 - q.q1)) / count({c}) END AS outlier_pct
FROM tr, (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM tr) q GROUP BY q.q1, q.q3"""
    for c in spec.MODEL
])

TARGET_BY_CATEGORY_SQL = f"""
WITH {PANEL_ROWS_CTE}, t AS (SELECT * FROM mr WHERE split = 'train'),
s AS (SELECT 'sex' AS column_name, sex AS value, count(*) AS n, avg(target) AS target_mean,
             (SELECT count(DISTINCT sex) FROM t) AS cardinality FROM t WHERE sex IS NOT NULL GROUP BY sex
      ORDER BY n DESC, value LIMIT 10),
c AS (SELECT 'country' AS column_name, country AS value, count(*) AS n, avg(target) AS target_mean,
             (SELECT count(DISTINCT country) FROM t) AS cardinality FROM t WHERE country IS NOT NULL GROUP BY country
      ORDER BY n DESC, value LIMIT 10)
SELECT * FROM s UNION ALL SELECT * FROM c"""


def _recipe_numeric(c: str) -> str:
    r = corr_expr(c, "target")
    s = adjusted_skew_expr(c)
    frac = f"(count(*) FILTER (WHERE {c} IS NULL) * 1.0 / count(*))"
    return f"""SELECT '{c}' AS feature, '{'bigint' if c.endswith('_count') and c != 'log1p_sym_count' else 'double'}' AS dtype,
  100.0 * {frac} AS missing_pct, {r} AS corr_with_target,
  CASE WHEN {frac} = 0 THEN 'None' WHEN {frac} < 0.05 THEN 'Median' WHEN {frac} <= 0.5 THEN 'Advanced' ELSE 'Remove' END AS missing_strategy,
  CASE WHEN abs({s}) > 2 AND NOT coalesce(min({c}) < 0, false) THEN 'Log' WHEN abs({s}) > 1 THEN 'Scale' ELSE 'None' END AS transform,
  'None (numeric)' AS encoding,
  CASE WHEN abs({r}) > 0.5 THEN 'High' WHEN abs({r}) >= 0.3 THEN 'Medium' ELSE 'Low' END AS priority
FROM t"""


def _recipe_categorical(c: str) -> str:
    return f"""SELECT '{c}', 'string', 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), CAST(NULL AS DOUBLE), 'Mode', 'None',
  CASE WHEN count(DISTINCT {c}) <= 15 THEN 'One-hot' ELSE 'Target/Frequency' END, 'Low' FROM t"""


PREPROCESSING_RECIPE_SQL = (
    f"WITH {PANEL_ROWS_CTE}, t AS (SELECT * FROM mr WHERE split = 'train')\n"
    + _union([_recipe_numeric(c) for c in spec.MODEL] + [_recipe_categorical(c) for c in spec.CATEGORICAL])
)
