"""Jobs that profile the raw log and the stored panel before modelling."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.parse import parse_day
from panelcast.operators import log_profile, profile
from panelcast.operators.combine import one_row
from panelcast.plans.common import output_folder
from panelcast.plans.sqltext import day, num, trunc_long
from panelcast.sources.io import json_report, read_checkins, read_panel


def log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct people and distinct countries of the raw log."""
    return profile.log_overview(read_checkins(spark, data_dir))


def log_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (or empty) count and percent for each raw column."""
    return profile.null_profile(read_checkins(spark, data_dir), spec.RAW_COLUMNS, empty_is_null=True)


def panel_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel columns that have nulls, most-missing first."""
    p = read_panel(spark, data_dir)
    return profile.null_profile(p, p.columns, only_missing=True)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per entry type and per sex."""
    return profile.category_counts(read_checkins(spark, data_dir))


def age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank summary of the raw age truncated to whole years."""
    out = profile.age_summary(read_checkins(spark, data_dir))
    return out.select(
        "n", *[F.col(c).cast("long").alias(c) for c in ("min", "p5", "p25", "median", "p75", "p95", "max")], "mean"
    )


def symptom_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank summary of numeric symptom severities."""
    out = profile.symptom_value_summary(read_checkins(spark, data_dir))
    return out.select(
        "n", *[F.col(c).cast("double").alias(c) for c in ("min", "p5", "p25", "median", "p75", "p95", "max")], "mean"
    )


def age_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an age above 120, below 0, or at most 1."""
    return profile.age_range_violations(read_checkins(spark, data_dir))


def panel_age_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, out-of-range rows and null rows of the cleaned panel age."""
    return profile.panel_age_check(read_panel(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str, as_of: _dt.date = spec.PROFILE_AS_OF) -> DataFrame:
    """First and last day, rows after ``as_of`` and active months."""
    return profile.date_coverage(read_checkins(spark, data_dir), as_of)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the first six and last six months of the log."""
    return profile.monthly_volume(read_checkins(spark, data_dir))


def panel_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-days per month of the panel."""
    return profile.month_counts(read_panel(spark, data_dir), "date").orderBy("month")


def symptom_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per symptom value rounded to two decimals."""
    return profile.value_frequencies(read_checkins(spark, data_dir))


def numeric_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, statistics of values that parse as numbers."""
    return profile.numeric_stats_by_type(read_checkins(spark, data_dir))


def non_numeric_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type, present values that are not numbers."""
    return profile.non_numeric_by_type(read_checkins(spark, data_dir))


def name_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct names per type."""
    return profile.name_cardinality(read_checkins(spark, data_dir))


def condition_prevalence(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The conditions logged by the most people, and people with any condition."""
    return profile.item_prevalence(read_checkins(spark, data_dir), spec.CONDITION, k)


def condition_cooccurrence(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Pairs among the most prevalent conditions logged by the same people."""
    log = read_checkins(spark, data_dir)
    top = [r["trackable_name"] for r in profile.item_prevalence(log, spec.CONDITION, k).collect()]
    return profile.item_cooccurrence(log, top, spec.CONDITION, k)


def top_countries(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The countries with most rows."""
    return profile.top_values(read_checkins(spark, data_dir), "country", k, "n_rows")


def top_names_by_type(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The most-logged names within each main entry type."""
    return profile.top_names_by_type(read_checkins(spark, data_dir), spec.MAIN_TYPES, k)


def approx_monthly_active_users(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct people per month from mergeable HLL sketches.

    The sketch is exact while a month holds few people and keeps a relative error
    of about 1.04/sqrt(2^lg_k) beyond that, in fixed memory per month.
    """
    log = read_checkins(spark, data_dir)
    d = parse_day("checkin_date")
    return (
        log.select(d.alias("d"), "user_id")
        .filter(F.col("d").isNotNull())
        .groupBy(F.date_format("d", "yyyy-MM").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("active_users"))
        .orderBy("month")
    )


def approx_severity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily mean severity per month, with exact counts."""
    p = read_panel(spark, data_dir).filter(F.col("sym_mean").isNotNull())
    return (
        p.groupBy(F.date_format("date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("sym_mean", [0.1, 0.5, 0.9], accuracy).alias("q"),
        )
        .select("month", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
        .orderBy("month")
    )


def profile_log(spark: SparkSession, data_dir: str, as_of: _dt.date = spec.PROFILE_AS_OF, k: int = 15) -> DataFrame:
    """The whole profile as one tidy report: (section, key, metric, value, text).

    Sections: overview, nulls, categories, age and symptom summaries, age violations,
    date coverage, monthly volume, symptom frequencies, per-type numeric statistics,
    non-numeric counts, name cardinality, top countries, top names, condition
    prevalence and co-occurrence. The log is read and shuffled once, into a
    grouping-sets table that every section then queries.
    """
    return profile_of(read_checkins(spark, data_dir), as_of, k)


def profile_of(log: DataFrame, as_of: _dt.date = spec.PROFILE_AS_OF, k: int = 15) -> DataFrame:
    """The profile of any check-in log."""
    counts = log_profile.materialised_counts(log, as_of)
    sec = log_profile.sections(counts, k)
    melt = log_profile.melt
    cov = sec["date_coverage"]
    text = [
        F.struct(F.lit("date_coverage").alias("section"), F.lit(None).cast("string").alias("key"),
                 F.lit(m).alias("metric"), F.lit(None).cast("double").alias("value"),
                 F.date_format(m, "yyyy-MM-dd").alias("text"))
        for m in ("first_date", "last_date")
    ]
    parts = [
        melt(sec["overview"], "overview", None, ["n_rows", "n_users", "n_countries"]),
        melt(sec["nulls"], "nulls", F.col("column_name"), ["null_count", "null_pct"]),
        melt(sec["categories"], "categories", F.concat_ws(":", "column_name", "value"), ["n"]),
        melt(sec["age_summary"], "age_summary", None, ["n", "min", "p5", "p25", "median", "p75", "p95", "max", "mean"]),
        melt(sec["symptom_value_summary"], "symptom_value_summary", None,
             ["n", "min", "p5", "p25", "median", "p75", "p95", "max", "mean"]),
        melt(sec["age_violations"], "age_violations", None, ["over_120", "negative", "at_most_1"]),
        melt(cov, "date_coverage", None, ["future_rows", "active_months"]),
        cov.select(F.inline(F.array(*text))),
        melt(sec["monthly_volume"], "monthly_volume", F.col("month"), ["n_rows"]),
        melt(sec["symptom_values"], "symptom_values", F.col("value"), ["n"]),
        melt(sec["numeric_by_type"], "numeric_by_type", F.col("trackable_type"),
             ["n", "min", "max", "negatives", "zeros", "above_4", "mean"]),
        melt(sec["non_numeric_by_type"], "non_numeric_by_type", F.col("trackable_type"), ["n"]),
        melt(sec["name_cardinality"], "name_cardinality", F.col("trackable_type"), ["n_names"]),
        melt(sec["top_countries"], "top_countries", F.col("country"), ["n_rows"]),
        melt(sec["top_names"], "top_names", F.concat_ws(":", "trackable_type", "trackable_name"), ["n_rows"]),
        melt(sec["condition_prevalence"], "condition_prevalence", F.col("trackable_name"), ["n_users", "users_any"]),
        melt(sec["condition_pairs"], "condition_pairs", F.col("pair"), ["n_users"]),
    ]
    # Every part has the same five columns in the same order, so a positional union is exact.
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


_SUMMARY = "n bigint, min {0}, p5 {0}, p25 {0}, median {0}, p75 {0}, p95 {0}, max {0}, mean double"

#: Parts of the nested profile: name, section, fields, and whether it is one row. A list's key comes first in its fields.
DOCUMENT = [
    ("log_overview", "overview", "n_rows bigint, n_users bigint, n_countries bigint", True),
    ("age_summary", "age_summary", _SUMMARY.format("bigint"), True),
    ("age_range_violations", "age_violations", "over_120 bigint, negative bigint, at_most_1 bigint", True),
    ("date_coverage", "date_coverage", "first_date date, last_date date, future_rows bigint, active_months bigint", True),
    ("symptom_value_summary", "symptom_value_summary", _SUMMARY.format("double"), True),
    ("log_null_profile", "nulls", "column_name string, null_count bigint, null_pct double", False),
    ("category_counts", "categories", "column_name string, value string, n bigint", False),
    ("top_countries", "top_countries", "country string, n_rows bigint", False),
    ("monthly_volume", "monthly_volume", "month string, n_rows bigint", False),
    ("symptom_value_frequencies", "symptom_values", "value double, n bigint", False),
    ("numeric_stats_by_type", "numeric_by_type",
     "trackable_type string, n bigint, min double, max double, negatives bigint, zeros bigint, above_4 bigint, mean double", False),
    ("non_numeric_by_type", "non_numeric_by_type", "trackable_type string, n bigint", False),
    ("name_cardinality", "name_cardinality", "trackable_type string, n_names bigint", False),
    ("top_names_by_type", "top_names", "trackable_type string, rank int, trackable_name string, n_rows bigint", False),
    ("condition_prevalence", "condition_prevalence", "rank int, trackable_name string, n_users bigint, users_any bigint", False),
    ("condition_cooccurrence", "condition_pairs", "rank int, pair string, n_users bigint", False),
]


def profile_document(log: DataFrame, as_of: _dt.date = spec.PROFILE_AS_OF, k: int = 15) -> DataFrame:
    """The profile of a check-in log as one nested row: a struct for each single figure's part, a sorted list for each table."""
    sections = log_profile.sections(log_profile.materialised_counts(log, as_of), k)
    parts = []
    for name, section, fields, single in DOCUMENT:
        names = [f.split()[0] for f in fields.split(", ")]
        row = F.struct(*[F.col(c) for c in names]).cast(f"struct<{fields}>")
        # A part of one row goes through a list too, so that a missing row gives a null.
        rows = F.array_sort(F.collect_list(row))
        parts.append(sections[section].agg((F.get(rows, F.lit(0)) if single else rows).alias(name)))
    return one_row(*parts)


def nested_profile_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole profile stored under ``out_dir`` as one JSON document, and read back with its declared types."""
    return json_report(profile_document(read_checkins(spark, data_dir)), f"{output_folder(spark, 'profile', out_dir)}/document")


# ---------------------------------------------------------------- the same rules in DuckDB SQL

LOG_OVERVIEW_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT country) AS n_countries FROM checkins"""

LOG_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL OR {c} = '') / count(*) AS null_pct FROM checkins"
    for c in spec.RAW_COLUMNS
)

_PANEL_COLS = list(spec.PANEL_COLUMNS)
PANEL_NULL_PROFILE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM user_days"
    for c in _PANEL_COLS
) + "\n) WHERE null_count > 0 ORDER BY null_pct DESC, column_name"

CATEGORY_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'trackable_type' AS column_name, trackable_type AS value, count(*) AS n FROM checkins WHERE trackable_type IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'sex', sex, count(*) FROM checkins WHERE sex IS NOT NULL GROUP BY 2
) ORDER BY column_name, n DESC, value"""


def _discrete_sql(values_sql: str, cast: str) -> str:
    qs = ", ".join(
        f"CAST(quantile_disc(v, {p}) AS {cast}) AS {n}"
        for p, n in ((0.05, "p5"), (0.25, "p25"), (0.5, "median"), (0.75, "p75"), (0.95, "p95"))
    )
    return (
        f"SELECT count(v) AS n, CAST(min(v) AS {cast}) AS min, {qs}, CAST(max(v) AS {cast}) AS max, avg(v) AS mean "
        f"FROM ({values_sql}) WHERE v IS NOT NULL"
    )


AGE_SUMMARY_SQL = _discrete_sql(f"SELECT {trunc_long(num('age'))} AS v FROM checkins", "BIGINT")
SYMPTOM_VALUE_SUMMARY_SQL = _discrete_sql(
    f"SELECT {num('trackable_value')} AS v FROM checkins WHERE trackable_type = 'Symptom'", "DOUBLE"
)

AGE_RANGE_VIOLATIONS_SQL = f"""
SELECT count(*) FILTER (WHERE a > 120) AS over_120, count(*) FILTER (WHERE a < 0) AS negative,
       count(*) FILTER (WHERE a <= 1) AS at_most_1
FROM (SELECT {trunc_long(num('age'))} AS a FROM checkins)"""

PANEL_AGE_CHECK_SQL = """
SELECT min(age) AS min_age, max(age) AS max_age,
       count(*) FILTER (WHERE age < 5 OR age > 120) AS outside_rows, count(*) FILTER (WHERE age IS NULL) AS null_rows
FROM user_days"""

DATE_COVERAGE_SQL = f"""
SELECT min(d) AS first_date, max(d) AS last_date, count(*) FILTER (WHERE d > DATE '2019-12-31') AS future_rows,
       count(DISTINCT strftime(d, '%Y-%m')) AS active_months
FROM (SELECT {day('checkin_date')} AS d FROM checkins) WHERE d IS NOT NULL"""

MONTHLY_VOLUME_SQL = f"""
WITH m AS (
  SELECT strftime(d, '%Y-%m') AS month, count(*) AS n_rows
  FROM (SELECT {day('checkin_date')} AS d FROM checkins) WHERE d IS NOT NULL GROUP BY 1
), r AS (SELECT *, row_number() OVER (ORDER BY month) AS a, row_number() OVER (ORDER BY month DESC) AS b FROM m)
SELECT month, n_rows FROM r WHERE a <= 6 OR b <= 6 ORDER BY month"""

PANEL_MONTHLY_VOLUME_SQL = """
SELECT strftime(date, '%Y-%m') AS month, count(*) AS n_rows FROM user_days GROUP BY 1 ORDER BY 1"""

SYMPTOM_VALUE_FREQUENCIES_SQL = f"""
SELECT round_even(v, 2) AS value, count(*) AS n
FROM (SELECT {num('trackable_value')} AS v FROM checkins WHERE trackable_type = 'Symptom')
WHERE v IS NOT NULL GROUP BY 1 ORDER BY 1"""

NUMERIC_STATS_BY_TYPE_SQL = f"""
SELECT coalesce(trackable_type, '<null>') AS trackable_type, count(*) AS n, min(v) AS min, max(v) AS max,
       count(*) FILTER (WHERE v < 0) AS negatives, count(*) FILTER (WHERE v = 0) AS zeros,
       count(*) FILTER (WHERE v > 4) AS above_4, avg(v) AS mean
FROM (SELECT trackable_type, {num('trackable_value')} AS v FROM checkins) WHERE v IS NOT NULL GROUP BY 1"""

NON_NUMERIC_BY_TYPE_SQL = f"""
SELECT coalesce(trackable_type, '<null>') AS trackable_type, count(*) AS n FROM checkins
WHERE trackable_value IS NOT NULL AND trackable_value <> '' AND {num('trackable_value')} IS NULL GROUP BY 1"""

NAME_CARDINALITY_SQL = """
SELECT trackable_type, count(DISTINCT trackable_name) AS n_names FROM checkins WHERE trackable_type IS NOT NULL GROUP BY 1"""

CONDITION_PREVALENCE_SQL = """
WITH c AS (SELECT * FROM checkins WHERE trackable_type = 'Condition'),
t AS (SELECT trackable_name, count(DISTINCT user_id) AS n_users FROM c GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_users DESC, trackable_name) AS INTEGER) AS rank, trackable_name, n_users,
       (SELECT count(DISTINCT user_id) FROM c) AS users_any
FROM t ORDER BY n_users DESC, trackable_name LIMIT 15"""

CONDITION_COOCCURRENCE_SQL = """
WITH c AS (SELECT * FROM checkins WHERE trackable_type = 'Condition'),
t AS (SELECT trackable_name, count(DISTINCT user_id) AS n_users FROM c GROUP BY 1 ORDER BY n_users DESC, trackable_name LIMIT 15),
s AS (SELECT DISTINCT user_id, trackable_name AS name FROM c WHERE trackable_name IN (SELECT trackable_name FROM t)),
p AS (SELECT a.name || ' + ' || b.name AS pair, count(*) AS n_users FROM s a JOIN s b ON a.user_id = b.user_id AND a.name < b.name GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_users DESC, pair) AS INTEGER) AS rank, pair, n_users
FROM p ORDER BY n_users DESC, pair LIMIT 15"""

TOP_COUNTRIES_SQL = """
SELECT country, count(*) AS n_rows FROM checkins WHERE country IS NOT NULL GROUP BY 1 ORDER BY n_rows DESC, country LIMIT 20"""

TOP_NAMES_BY_TYPE_SQL = """
WITH c AS (
  SELECT trackable_type, trackable_name, count(*) AS n_rows FROM checkins
  WHERE trackable_type IN ('Symptom', 'Condition', 'Treatment', 'Food', 'Tag', 'Weather') GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY trackable_type ORDER BY n_rows DESC, trackable_name) AS rk FROM c)
SELECT trackable_type, CAST(rk AS INTEGER) AS rank, trackable_name, n_rows FROM r WHERE rk <= 15"""
