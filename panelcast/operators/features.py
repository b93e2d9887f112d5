"""Next-day modelling rows: lags over recorded days, a calendar-exact target and derived columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import spec


def _by_user():
    return Window.partitionBy("user_id").orderBy("date")


def lag_features(panel: DataFrame, value: str = "sym_mean", lags=(1, 2, 3)) -> DataFrame:
    """Value k recorded rows back for the same person; days without a value still take a slot."""
    w = _by_user()
    out = panel
    for k in lags:
        out = out.withColumn(f"lag{k}_sym", F.lag(value, k).over(w))
    return out


def trailing_mean(panel: DataFrame, value: str = "sym_mean", n: int = 3, name: str = "roll3_sym") -> DataFrame:
    """Mean of the non-null values among the previous n rows of the person, today excluded."""
    return panel.withColumn(name, F.avg(value).over(_by_user().rowsBetween(-n, -1)))


def weekday(c: str | Column = "date") -> Column:
    """Day of week with Monday = 0."""
    return F.weekday(F.col(c) if isinstance(c, str) else c)


def split_label(cutoff: _dt.date = spec.CUTOFF, date_col: str = "date") -> Column:
    """'train' before the cutoff day, 'test' on and after it."""
    return F.when(F.col(date_col) < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))


def modelling_rows(panel: DataFrame, cutoff: _dt.date = spec.CUTOFF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows of the days with both today's severity and tomorrow's target.

    That filter runs after the windows of ``day_features``, so that dropped days still
    fill lag slots.
    """
    return day_features(panel, cutoff, keep).filter(F.col("target").isNotNull() & F.col("sym_mean").isNotNull())


def day_features(panel: DataFrame, cutoff: _dt.date = spec.CUTOFF, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every day of a panel with its lags, trailing mean, weekday and next-day target (null if unknown).

    Exact repeated panel rows count once. Lags, the trailing mean and the target share
    one window (partitioned by person, ordered by day), so the panel is shuffled and
    sorted once.
    """
    w = _by_user()
    nxt = F.lead("date", 1).over(w)
    # Hash-partitioning by person satisfies both the exact-repeat removal and the
    # window, so the panel is shuffled once. A person holds at most a few rows per day.
    rows = panel.repartition("user_id").distinct().select(
        "*",
        F.when(nxt == F.date_add(F.col("date"), 1), F.lead("sym_mean", 1).over(w)).alias("target"),
        F.lag("sym_mean", 1).over(w).alias("lag1_sym"),
        F.lag("sym_mean", 2).over(w).alias("lag2_sym"),
        F.lag("sym_mean", 3).over(w).alias("lag3_sym"),
        F.avg("sym_mean").over(w.rowsBetween(-3, -1)).alias("roll3_sym"),
        weekday("date").alias("dow"),
    )
    return rows.select(
        "user_id", "date", split_label(cutoff).alias("split"), "target", "sym_mean",
        "lag1_sym", "lag2_sym", "lag3_sym", "roll3_sym", "sym_count", "cond_mean",
        "treat_count", "food_count", "tag_count", *spec.ENV, "age", "dow", *keep,
    )


def add_derived(rows: DataFrame, cutoff: _dt.date = spec.CUTOFF, band: float = spec.DIRECTION_BAND) -> DataFrame:
    """Add split, sym_trend, log1p_sym_count, delta and direction to modelling rows."""
    delta = F.col("target") - F.col("sym_mean")
    out = rows
    if "split" not in rows.columns:
        out = out.withColumn("split", split_label(cutoff))
    return (
        out.withColumn("sym_trend", F.col("lag1_sym") - F.col("lag2_sym"))
        .withColumn("log1p_sym_count", F.log1p(F.col("sym_count").cast("double")))
        .withColumn("delta", delta)
        .withColumn("direction", direction_label(delta, band))
    )


def direction_label(c: Column, band: float = spec.DIRECTION_BAND) -> Column:
    """1 above the band, -1 below minus the band, else 0 (the band edges and null give 0)."""
    return (
        F.when(c > F.lit(band), F.lit(1))
        .when(c < F.lit(-band), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def train_rows(rows: DataFrame, cutoff: _dt.date = spec.CUTOFF) -> DataFrame:
    """Rows dated before the cutoff."""
    return rows.filter(F.col("date") < F.lit(cutoff))


def test_rows(rows: DataFrame, cutoff: _dt.date = spec.CUTOFF) -> DataFrame:
    """Rows dated on or after the cutoff."""
    return rows.filter(F.col("date") >= F.lit(cutoff))
