"""Profiling the raw log before any cleaning: sizes, nulls, categories, distributions and names."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.parse import null_or_empty, parse_day, parse_number, truncate_to_long


def log_overview(log: DataFrame) -> DataFrame:
    """Rows, distinct people and distinct countries (exact text)."""
    return log.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("country").alias("n_countries"),
    )


def null_profile(df: DataFrame, columns, empty_is_null: bool = False, only_missing: bool = False) -> DataFrame:
    """Null count and percentage per column from one aggregate, as (column_name, null_count, null_pct)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        cond = null_or_empty(c) if empty_is_null else F.col(c).isNull()
        aggs.append(F.count_if(cond).alias(c))
    wide = df.agg(*aggs)
    long = wide.unpivot(["_n"], list(columns), "column_name", "null_count")
    out = long.select(
        "column_name",
        F.col("null_count").cast("long"),
        F.when(F.col("_n") > 0, F.lit(100.0) * F.col("null_count") / F.col("_n")).alias("null_pct"),
    )
    if only_missing:
        out = out.filter(F.col("null_count") > 0).orderBy(F.col("null_pct").desc(), F.col("column_name"))
    return out


def category_counts(df: DataFrame, columns=("trackable_type", "sex")) -> DataFrame:
    """Rows per non-null value of each column, most frequent first within each column."""
    parts = [
        df.filter(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(c).alias("column_name"), "value", "n")
        for c in columns
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("column_name", F.col("n").desc(), "value")


def discrete_summary(values: DataFrame, col: str = "v") -> DataFrame:
    """n, min, p5, p25, median, p75, p95, max and mean of one column.

    A quantile is the smallest value whose cumulative count reaches p times n, which is
    percentile_disc.
    """
    x = F.col(col)
    return values.filter(x.isNotNull()).agg(
        F.count(x).alias("n"),
        F.min(x).alias("min"),
        *[F.expr(f"percentile_disc({p}) within group (order by {col})").alias(name)
          for p, name in ((0.05, "p5"), (0.25, "p25"), (0.5, "median"), (0.75, "p75"), (0.95, "p95"))],
        F.max(x).alias("max"),
        F.avg(x).alias("mean"),
    ).select("n", "min", "p5", "p25", "median", "p75", "p95", "max", "mean")


def age_summary(log: DataFrame) -> DataFrame:
    """Discrete summary of the raw age, truncated toward zero."""
    v = log.select(truncate_to_long(parse_number("age")).alias("v"))
    return discrete_summary(v, "v")


def symptom_value_summary(log: DataFrame) -> DataFrame:
    """Discrete summary of the numeric Symptom values."""
    v = log.filter(F.col("trackable_type") == spec.SYMPTOM).select(parse_number("trackable_value").alias("v"))
    return discrete_summary(v, "v")


def age_range_violations(log: DataFrame) -> DataFrame:
    """Rows whose truncated age is above 120, negative, or at most 1 (negatives included)."""
    a = truncate_to_long(parse_number("age"))
    return log.agg(
        F.count_if(a > 120).alias("over_120"),
        F.count_if(a < 0).alias("negative"),
        F.count_if(a <= 1).alias("at_most_1"),
    )


def panel_age_check(panel: DataFrame, lo: float = spec.AGE_LO, hi: float = spec.AGE_HI) -> DataFrame:
    """Range of the cleaned age, rows outside the bounds and rows without an age."""
    a = F.col("age")
    return panel.agg(
        F.min(a).alias("min_age"),
        F.max(a).alias("max_age"),
        F.count_if((a < lo) | (a > hi)).alias("outside_rows"),
        F.count_if(a.isNull()).alias("null_rows"),
    )


def date_coverage(log: DataFrame, as_of: _dt.date = spec.PROFILE_AS_OF) -> DataFrame:
    """First and last parsed day, rows after ``as_of`` and distinct active months."""
    d = parse_day("checkin_date")
    dated = log.select(d.alias("d")).filter(F.col("d").isNotNull())
    return dated.agg(
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count_if(F.col("d") > F.lit(as_of)).alias("future_rows"),
        F.count_distinct(F.date_format("d", "yyyy-MM")).alias("active_months"),
    )


def month_counts(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Rows per 'yyyy-MM' month of a date column; months without rows are absent."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (
        df.select(d.alias("d"))
        .filter(F.col("d").isNotNull())
        .groupBy(F.date_format("d", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def monthly_volume(log: DataFrame, edge: int = 6) -> DataFrame:
    """The first and last ``edge`` months of the log with their row counts."""
    months = month_counts(log, parse_day("checkin_date"))
    # The month table has one row per calendar month, so ranking it is cheap.
    w_first = Window.orderBy("month")
    w_last = Window.orderBy(F.col("month").desc())
    ranked = months.withColumn("a", F.row_number().over(w_first)).withColumn("b", F.row_number().over(w_last))
    return ranked.filter((F.col("a") <= edge) | (F.col("b") <= edge)).select("month", "n_rows").orderBy("month")


def value_frequencies(log: DataFrame, type_name: str = spec.SYMPTOM) -> DataFrame:
    """Rows per numeric value rounded half-to-even to two decimals, for one entry type."""
    v = F.bround(parse_number("trackable_value"), 2)
    return (
        log.filter(F.col("trackable_type") == type_name)
        .select(v.alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("value")
    )


def _type_label():
    return F.coalesce(F.col("trackable_type"), F.lit("<null>")).alias("trackable_type")


def numeric_stats_by_type(log: DataFrame) -> DataFrame:
    """Per type (null labelled '<null>'), statistics over the values that parse as numbers."""
    v = parse_number("trackable_value")
    return (
        log.select(_type_label(), v.alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("trackable_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("v").alias("min"),
            F.max("v").alias("max"),
            F.count_if(F.col("v") < 0).alias("negatives"),
            F.count_if(F.col("v") == 0).alias("zeros"),
            F.count_if(F.col("v") > 4).alias("above_4"),
            F.avg("v").alias("mean"),
        )
    )


def non_numeric_by_type(log: DataFrame) -> DataFrame:
    """Per type, values that are present (non-null, non-empty) but do not parse as numbers."""
    raw = F.col("trackable_value")
    cond = raw.isNotNull() & (raw != F.lit("")) & parse_number(raw).isNull()
    return (
        log.filter(cond)
        .groupBy(_type_label())
        .agg(F.count(F.lit(1)).alias("n"))
    )


def name_cardinality(log: DataFrame) -> DataFrame:
    """Exact number of distinct item names per (non-null) type, with no cap."""
    return (
        log.filter(F.col("trackable_type").isNotNull())
        .groupBy("trackable_type")
        .agg(F.count_distinct("trackable_name").alias("n_names"))
    )


def top_values(df: DataFrame, col: str, k: int = 20, count_name: str = "n_rows") -> DataFrame:
    """The k most frequent non-null values of a column, ties by value."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(col))
        .limit(k)
    )


def top_names_by_type(log: DataFrame, types=spec.MAIN_TYPES, k: int = 15) -> DataFrame:
    """The k most-logged names within each type; a per-type limit that Spark applies map-side too."""
    counts = (
        log.filter(F.col("trackable_type").isin(*types))
        .groupBy("trackable_type", "trackable_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    w = Window.partitionBy("trackable_type").orderBy(F.col("n_rows").desc(), F.col("trackable_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("trackable_type", F.col("rank").cast("int"), "trackable_name", "n_rows")
    )


def item_prevalence(log: DataFrame, type_name: str = spec.CONDITION, k: int = 15) -> DataFrame:
    """The k names held by the most distinct people, and the people with any such item."""
    rows = log.filter(F.col("trackable_type") == type_name)
    per_name = (
        rows.groupBy("trackable_name")
        .agg(F.count_distinct("user_id").alias("n_users"))
        .orderBy(F.col("n_users").desc(), F.col("trackable_name"))
        .limit(k)
    )
    w = Window.orderBy(F.col("n_users").desc(), F.col("trackable_name"))
    any_users = rows.agg(F.count_distinct("user_id").alias("users_any"))
    ranked = per_name.withColumn("rank", F.row_number().over(w).cast("int"))
    users_any = any_users.first()["users_any"]
    return ranked.select("rank", "trackable_name", "n_users", F.lit(users_any).cast("long").alias("users_any"))


def item_cooccurrence(log: DataFrame, top_names: list[str], type_name: str = spec.CONDITION, k: int = 15) -> DataFrame:
    """Among the given names, people who logged both of a pair; the k largest pairs.

    Each person's set of top names becomes a bit mask (one OR-aggregate per person),
    masks are counted, and every pair's count is a masked sum over at most 2^len(names)
    mask rows. No pairs are generated per person and nothing is self-joined.
    """
    names = sorted(top_names)
    if len(names) < 2:
        spark = log.sparkSession
        return spark.createDataFrame([], "rank int, pair string, n_users bigint")
    pos = F.call_function("array_position", F.array(*[F.lit(nm) for nm in names]), F.col("trackable_name"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (pos - 1).cast("int"))
    masks = (
        log.filter((F.col("trackable_type") == type_name) & F.col("trackable_name").isin(*names))
        .groupBy("user_id")
        .agg(F.bit_or(bit).alias("mask"))
        .groupBy("mask")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1, len(names))]
    # One aggregate: an array of masked sums, one per pair, in pair order. The pair
    # labels stay out of the SQL text and are attached through a small keyed table.
    sums = ", ".join(f"coalesce(sum(if((mask & {(1 << i) | (1 << j)}) = {(1 << i) | (1 << j)}, n, 0)), 0)" for i, j in pairs)
    wide = masks.agg(F.expr(f"array({sums})").alias("c"))
    spark = log.sparkSession
    labels = spark.createDataFrame(
        [(idx, f"{names[i]} + {names[j]}") for idx, (i, j) in enumerate(pairs)], "idx int, pair string"
    )
    long = (
        wide.select(F.posexplode("c").alias("idx", "n_users"))
        .join(F.broadcast(labels), "idx")
        .select("pair", "n_users")
        .filter(F.col("n_users") > 0)
    )
    w = Window.orderBy(F.col("n_users").desc(), F.col("pair"))
    return (
        long.orderBy(F.col("n_users").desc(), F.col("pair"))
        .limit(k)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("rank", "pair", F.col("n_users").cast("long"))
    )
