"""Building blocks of the DuckDB statements that restate the jobs as plain SQL.

The statements are independent checks of the Spark jobs: the same rules written a
second time, in another engine's dialect, over the same tables.
"""

from __future__ import annotations

NUMBER_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
DAY_RE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def num(col: str) -> str:
    """A text column as a number when it is plain number text, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({col}), '{NUMBER_RE}') THEN TRY_CAST(trim({col}) AS DOUBLE) END)"


def day(col: str) -> str:
    """A text column as a DATE when the whole text is a real yyyy-M-d day, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '{DAY_RE}') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"


def trunc_long(expr: str) -> str:
    return f"CAST(CASE WHEN {expr} > 9.2e18 THEN 9.2e18 WHEN {expr} < -9.2e18 THEN -9.2e18 ELSE trunc({expr}) END AS BIGINT)"


KEPT_CTES = f"""
groups AS (
  SELECT user_id, age, sex, country, checkin_date, trackable_type, trackable_name, trackable_value,
         min(seq) AS seq, count(*) AS copies
  FROM checkins
  GROUP BY user_id, age, sex, country, checkin_date, trackable_type, trackable_name, trackable_value
), kept AS (
  SELECT *, {day('checkin_date')} AS date, {num('trackable_value')} AS value_num
  FROM groups WHERE {day('checkin_date')} IS NOT NULL
)"""

ATTRS_CTE = f"""
picked AS (
  SELECT user_id,
         arg_min(age, seq) FILTER (WHERE age IS NOT NULL) AS age_raw,
         arg_min(sex, seq) FILTER (WHERE sex IS NOT NULL) AS sex,
         arg_min(country, seq) FILTER (WHERE country IS NOT NULL) AS country
  FROM kept GROUP BY user_id
), attrs AS (
  SELECT user_id,
         CASE WHEN {num('age_raw')} BETWEEN 5 AND 120 THEN {num('age_raw')} END AS age,
         sex, country, {num('age_raw')} AS age_picked
  FROM picked
)"""


def _mean(t: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE trackable_type = '{t}') > 0 THEN "
        f"coalesce(sum(value_num) FILTER (WHERE trackable_type = '{t}'), 0) / count(*) FILTER (WHERE trackable_type = '{t}') END"
    )


def _weather(name: str) -> str:
    return f"avg(value_num) FILTER (WHERE trackable_type = 'Weather' AND trackable_name = '{name}') AS {name}"


MEASURES_CTE = f"""
measures AS (
  SELECT user_id, date,
    count(*) FILTER (WHERE trackable_type = 'Symptom') AS sym_count,
    {_mean('Symptom')} AS sym_mean,
    max(value_num) FILTER (WHERE trackable_type = 'Symptom') AS sym_max,
    count(*) FILTER (WHERE trackable_type = 'Condition') AS cond_count,
    {_mean('Condition')} AS cond_mean,
    count(*) FILTER (WHERE trackable_type = 'Treatment') AS treat_count,
    count(*) FILTER (WHERE trackable_type = 'Food') AS food_count,
    count(*) FILTER (WHERE trackable_type = 'Tag') AS tag_count,
    {_weather('humidity')}, {_weather('precip_intensity')}, {_weather('pressure')},
    {_weather('temperature_max')}, {_weather('temperature_min')}
  FROM kept WHERE trackable_type IS NOT NULL
  GROUP BY user_id, date
)"""

PANEL_SELECT = """
SELECT m.user_id, m.date, m.sym_count, m.sym_mean, m.sym_max, m.cond_count, m.cond_mean,
       m.treat_count, m.food_count, m.tag_count, m.humidity, m.precip_intensity, m.pressure,
       m.temperature_max, m.temperature_min, a.age, a.sex, a.country
FROM measures m LEFT JOIN attrs a USING (user_id)"""

# Modelling rows rebuilt from the stored panel (exact repeats once), with derived columns.
PANEL_ROWS_CTE = """
p AS (SELECT DISTINCT * FROM user_days),
w AS (
  SELECT p.*,
    CASE WHEN lead(date) OVER u = date + 1 THEN lead(sym_mean) OVER u END AS target,
    lag(sym_mean, 1) OVER u AS lag1_sym, lag(sym_mean, 2) OVER u AS lag2_sym, lag(sym_mean, 3) OVER u AS lag3_sym,
    avg(sym_mean) OVER (u ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll3_sym,
    CAST(isodow(date) - 1 AS INTEGER) AS dow
  FROM p WINDOW u AS (PARTITION BY user_id ORDER BY date)
), mr AS (
  SELECT *, CASE WHEN date < DATE '2019-01-01' THEN 'train' ELSE 'test' END AS split,
         lag1_sym - lag2_sym AS sym_trend, ln(1 + sym_count) AS log1p_sym_count
  FROM w WHERE target IS NOT NULL AND sym_mean IS NOT NULL
)"""

SAVED_CTE = """
fr AS (
  SELECT *, CASE WHEN date < DATE '2019-01-01' THEN 'train' ELSE 'test' END AS split,
         lag1_sym - lag2_sym AS sym_trend, ln(1 + sym_count) AS log1p_sym_count,
         target - sym_mean AS delta
  FROM feature_rows
), tr AS (SELECT * FROM fr WHERE split = 'train')"""


def corr_expr(a: str, b: str) -> str:
    """Pairwise-complete Pearson r, NULL when undefined."""
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    varies = (
        f"min({a}) FILTER (WHERE {both}) < max({a}) FILTER (WHERE {both}) AND "
        f"min({b}) FILTER (WHERE {both}) < max({b}) FILTER (WHERE {both})"
    )
    return (
        f"CASE WHEN regr_count({b}, {a}) >= 2 AND {varies} "
        f"THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END"
    )


def adjusted_skew_expr(x: str) -> str:
    return f"CASE WHEN count({x}) < 3 THEN NULL WHEN stddev_pop({x}) = 0 THEN 0.0 ELSE skewness({x}) END"
