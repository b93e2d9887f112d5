"""Person-grouped folds and cross-validation of the linear models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.stats import r_squared
from panelcast.operators import linear
from panelcast.operators.ranking import global_positions


def group_folds(rows: DataFrame, group: str = "user_id", k: int = 5) -> DataFrame:
    """Deal people into k folds of similar size; nobody is split across folds.

    People are ranked by row count (descending, then id) and dealt 0..k-1, then
    k-1..0, and so on. The rank is a distributed global position, not a window over
    one partition.
    """
    per = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = global_positions(per, [F.col("n_rows").desc(), F.col(group).asc()], "pos")
    p = F.col("pos") - 1
    r = F.pmod(p, F.lit(k))
    c = F.floor(p / k)
    fold = F.when(F.pmod(c, F.lit(2)) == 0, r).otherwise(F.lit(k - 1) - r)
    return ranked.select(group, fold.cast("int").alias("fold"), F.col("n_rows").cast("long"))


def with_folds(rows: DataFrame, folds: DataFrame, group: str = "user_id") -> DataFrame:
    """Attach each row's fold through its person.

    Both sides grow with the people, so they merge: a broadcast would take all rows
    through the driver as long as their files are small.
    """
    return rows.join(folds.select(group, "fold").hint("merge"), group, "inner")


@dataclass
class FoldScores:
    """Per-fold scores of one model and their summary."""

    folds: list[dict]

    @property
    def rmse(self) -> np.ndarray:
        return np.array([f["rmse"] for f in self.folds], dtype=float)

    def mean(self, key: str) -> float | None:
        vals = [f[key] for f in self.folds if f[key] is not None]
        return float(np.mean(vals)) if vals else None

    @property
    def rmse_sd(self) -> float:
        return float(np.std(self.rmse))


def score_by_fold(rows: DataFrame, actual: Column, preds: dict[str, Column], fold_col: str = "fold") -> dict[str, FoldScores]:
    """Score several prediction columns per fold in a single aggregate pass."""
    # Predictions become plain columns first, so each appears once in the plan.
    rows = rows.select(fold_col, actual.alias("_y"), *[p.alias(f"_p{i}") for i, p in enumerate(preds.values())])
    actual = F.col("_y")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(preds)):
        e = actual - F.col(f"_p{i}")
        aggs += [
            F.sqrt(F.avg(e * e)).alias(f"rmse{i}"),
            F.avg(F.abs(e)).alias(f"mae{i}"),
            r_squared(actual, f"_p{i}").alias(f"r2{i}"),
        ]
    # One row per fold comes back; ordering them here avoids a sort job in Spark.
    res = sorted(rows.groupBy(fold_col).agg(*aggs).collect(), key=lambda r: (r[fold_col] is None, r[fold_col]))
    out = {}
    for i, name in enumerate(preds):
        out[name] = FoldScores(
            [
                {"fold": r[fold_col], "n": r["n"], "rmse": r[f"rmse{i}"], "mae": r[f"mae{i}"], "r2": r[f"r2{i}"]}
                for r in res
            ]
        )
    return out


def cv_linear_fits(
    rows: DataFrame,
    features,
    labels: list[str],
    specs: dict[str, tuple[str, float]],
    k: int = 5,
    include_all: bool = False,
    fold_col: str = "fold",
) -> dict[str, dict[str, dict[int, linear.LinearFit]]]:
    """Fit every (model spec, label) on each fold's complement from one pair of passes.

    Returns fits[spec][label][training set]; set ALL is the fit on all rows when
    ``include_all`` is set.
    """
    features = list(features)
    fills, mom = linear.fit_sets(rows, features, labels, fold_col, k, include_all)
    fits: dict = {}
    for name, (kind, alpha) in specs.items():
        fits[name] = {}
        for lb in labels:
            fits[name][lb] = {t: linear.fit_from_moments(m, fills[t], features, lb, kind, alpha) for t, m in mom.items()}
    return fits


def summary_rows(scores: FoldScores) -> list[tuple]:
    """Fold rows plus a summary row with fold null: means and the population sd of RMSE."""
    out = [(f["fold"], f["n"], f["rmse"], f["mae"], f["r2"], None) for f in scores.folds]
    n_total = int(sum(f["n"] for f in scores.folds))
    out.append((None, n_total, scores.mean("rmse"), scores.mean("mae"), scores.mean("r2"), scores.rmse_sd))
    return out
