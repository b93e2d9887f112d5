"""Linear regression from distributed moments: median filling, standardising, OLS, Ridge, Lasso.

Imputing and scaling act column by column, and the least-squares objectives depend on
the data only through first and second moments of the filled features. So every fit
here takes two aggregate passes over the rows, whatever the number of models:

1. exact train medians per training set (the fill values);
2. products of the features, of the marks that say which are present, and of the labels.

Training sets that overlap (a fold's complement, all days before a month) are unions of
disjoint pieces of the rows. The second pass sums each row once, into its piece; a set's
moments are the sum over its pieces, moved to the set's own fill values afterwards.
The driver then solves systems of at most (features x features) - model-sized state -
and predictions are plain column expressions evaluated by the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = -1  # training-set id of "all training rows"


@dataclass(frozen=True)
class TrainingSets:
    """Training sets as unions of disjoint pieces of the rows: ``members`` lists each set's pieces."""

    piece: Column
    members: dict[int, list[int]]


def all_rows() -> TrainingSets:
    """One training set, ALL, that holds every row."""
    return TrainingSets(F.lit(0), {ALL: [0]})


def fold_complements(fold_col: str = "fold", k: int = 5, include_all: bool = True) -> TrainingSets:
    """Set f holds the rows outside fold f; set ALL, if wanted, holds every row."""
    members = {f: [g for g in range(k) if g != f] for f in range(k)}
    return TrainingSets(F.col(fold_col), ({ALL: list(range(k))} if include_all else {}) | members)


def fill_values(rows: DataFrame, features: list[str], sets: TrainingSets | None = None, accuracy: int | None = None) -> dict[int, np.ndarray]:
    """Per training set, the median of each feature over its non-null values (0 when all are null).

    Exact, linearly interpolated medians by default; with ``accuracy`` an approximate
    percentile of bounded memory is used instead.
    """
    sets = sets or all_rows()

    def med(c, pieces):
        x = F.when(F.col("piece").isin(pieces), F.col(c))
        return F.percentile_approx(x, 0.5, accuracy) if accuracy else F.percentile(x, F.lit(0.5))

    values = rows.select(sets.piece.alias("piece"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)])
    row = values.agg(
        *[med(f"x{i}", pieces).alias(f"m{t}_{i}") for t, pieces in sets.members.items() for i in range(len(features))]
    ).first()
    return {t: np.array([row[f"m{t}_{i}"] or 0.0 for i in range(len(features))]) for t in sets.members}


@dataclass
class Moments:
    """First and second moments of filled, median-centred features z and labels y over a training set."""

    n: float
    sz: np.ndarray
    szz: np.ndarray
    szy: dict[str, np.ndarray]
    sy: dict[str, float]
    syy: dict[str, float]


def _piece_products(values: DataFrame, p: int, n_labels: int, centre: np.ndarray) -> dict[int, np.ndarray]:
    """Per piece, the sum over its rows of v v' for v = (centred features, presence marks, labels, 1).

    Each task multiplies whole Arrow batches and hands on one matrix per piece.
    """
    size = 2 * p + n_labels + 1

    def products(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            data = batch.to_numpy(dtype=float, na_value=np.nan)
            x, present = data[:, 1:p + 1], ~np.isnan(data[:, 1:p + 1])
            v = np.hstack([np.where(present, x - centre, 0.0), present, np.nan_to_num(data[:, p + 1:]), np.ones((len(data), 1))])
            for piece in np.unique(data[:, 0]):
                part = v[data[:, 0] == piece]
                total[int(piece)] = total.get(int(piece), 0.0) + part.T @ part
        for piece, m in total.items():
            yield pd.DataFrame({"piece": piece, "cell": np.arange(size * size), "v": m.ravel()})

    out: dict[int, np.ndarray] = {}
    summed = values.mapInPandas(products, "piece int, cell int, v double").groupBy("piece", "cell").agg(F.sum("v").alias("v"))
    for r in summed.collect():
        out.setdefault(r["piece"], np.zeros(size * size))[r["cell"]] = r["v"]
    return {piece: m.reshape(size, size) for piece, m in out.items()}


def moments(rows: DataFrame, features: list[str], labels: list[str], fills: dict[int, np.ndarray], sets: TrainingSets | None = None) -> dict[int, Moments]:
    """Moments of every training set from one pass that sums each row once."""
    sets = sets or all_rows()
    p, n_labels = len(features), len(labels)
    centre = next(iter(fills.values()))
    columns = [F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate([*features, *labels])]
    pieces = _piece_products(rows.select(sets.piece.alias("piece"), *columns), p, n_labels, centre)
    size = 2 * p + n_labels + 1
    out = {}
    for t, members in sets.members.items():
        total = sum((pieces[m] for m in members if m in pieces), np.zeros((size, size)))
        # A present value less the set's own fill value; a missing one stays 0.
        move = np.zeros((p + n_labels + 1, size))
        move[:p, :p] = np.eye(p)
        move[:p, p:2 * p] = -np.diag(fills[t] - centre)
        move[p:, 2 * p:] = np.eye(n_labels + 1)
        m = move @ total @ move.T
        # A feature that equals its fill value throughout has sums of 0; moving leaves rounding errors.
        squares = np.diag(total)[:p] + (fills[t] - centre) ** 2 * np.diag(total)[p:2 * p]
        constant = np.flatnonzero(np.diag(m)[:p] <= 1e-14 * squares)
        m[constant, :] = m[:, constant] = 0.0
        out[t] = Moments(
            float(m[-1, -1]), m[:p, -1], m[:p, :p],
            {lb: m[:p, p + j] for j, lb in enumerate(labels)},
            {lb: float(m[p + j, -1]) for j, lb in enumerate(labels)},
            {lb: float(m[p + j, p + j]) for j, lb in enumerate(labels)},
        )
    return out


def subset_moments(m: Moments, idx: list[int]) -> Moments:
    """Moments of a subset of the features (filling is per feature, so subsets are exact)."""
    ix = np.array(idx, dtype=int)
    return Moments(
        m.n,
        m.sz[ix],
        m.szz[np.ix_(ix, ix)],
        {k: v[ix] for k, v in m.szy.items()},
        dict(m.sy),
        dict(m.syy),
    )


@dataclass
class LinearFit:
    """A fitted linear model on standardised, median-filled features."""

    features: list[str]
    fill: np.ndarray
    mean: np.ndarray  # mean of the filled, median-centred feature on train
    scale: np.ndarray  # population sd of the filled feature (1 where it is 0)
    coef: np.ndarray  # weights on the standardised features
    intercept: float
    kind: str = "ridge"
    alpha: float = 0.0
    extra: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        """The model's prediction as a column expression over the raw feature columns."""
        w = self.coef / self.scale
        b = self.intercept - float(np.dot(w, self.mean))
        expr = F.lit(b)
        for i, c in enumerate(self.features):
            if w[i] != 0.0:
                z = F.coalesce(F.col(c).cast("double") - F.lit(float(self.fill[i])), F.lit(0.0))
                expr = expr + F.lit(float(w[i])) * z
        return expr

    def scaled(self, i: int) -> Column:
        """Standardised value of feature i, as the model sees it."""
        c = self.features[i]
        z = F.coalesce(F.col(c).cast("double") - F.lit(float(self.fill[i])), F.lit(0.0))
        return (z - F.lit(float(self.mean[i]))) / F.lit(float(self.scale[i]))


def standardised_system(m: Moments, label: str):
    """Centred, standardised normal equations: S'S, S'y, and the scaling used; all zero without rows."""
    n = max(m.n, 1.0)
    mu = m.sz / n
    cov = m.szz / n - np.outer(mu, mu)
    var = np.clip(np.diag(cov).copy(), 0.0, None)
    sd = np.sqrt(var)
    sd[sd == 0.0] = 1.0
    ybar = m.sy[label] / n
    sxx = (cov * n) / np.outer(sd, sd)
    sxy = (m.szy[label] - mu * m.sy[label]) / sd
    return sxx, sxy, mu, sd, ybar


def solve_ridge(sxx: np.ndarray, sxy: np.ndarray, alpha: float) -> np.ndarray:
    """argmin ||y - Sw||^2 + alpha ||w||^2 on centred data."""
    p = sxx.shape[0]
    if alpha > 0:
        return np.linalg.solve(sxx + alpha * np.eye(p), sxy)
    return solve_ols(sxx, sxy)


def solve_ols(sxx: np.ndarray, sxy: np.ndarray) -> np.ndarray:
    """Least-squares weights; the minimum-norm solution when the design is singular."""
    w, *_ = np.linalg.lstsq(sxx, sxy, rcond=1e-11)
    return w


def solve_lasso(sxx: np.ndarray, sxy: np.ndarray, n: float, alpha: float, tol: float = 1e-13, max_iter: int = 200000) -> np.ndarray:
    """argmin (1/2n)||y - Sw||^2 + alpha ||w||_1 by cyclic coordinate descent on the Gram matrix."""
    g = sxx / n
    c = sxy / n
    p = len(c)
    w = np.zeros(p)
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(p):
            if g[j, j] <= 0.0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / g[j, j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    return w


def fit_from_moments(m: Moments, fill: np.ndarray, features: list[str], label: str, kind: str, alpha: float = 0.0) -> LinearFit:
    """Solve one model (ols, ridge or lasso) from a training set's moments."""
    sxx, sxy, mu, sd, ybar = standardised_system(m, label)
    if kind == "ols":
        w = solve_ols(sxx, sxy)
    elif kind == "ridge":
        w = solve_ridge(sxx, sxy, alpha)
    elif kind == "lasso":
        w = solve_lasso(sxx, sxy, m.n, alpha)
    else:
        raise ValueError(f"unknown linear model {kind!r}")
    return LinearFit(list(features), fill, mu, sd, w, ybar, kind, alpha)


def fit_subset(m: Moments, fill: np.ndarray, all_features: list[str], features, label: str, kind: str, alpha: float = 0.0) -> LinearFit:
    """Fit a model on a subset of the features whose moments were computed together."""
    idx = [list(all_features).index(c) for c in features]
    return fit_from_moments(subset_moments(m, idx), fill[np.array(idx, dtype=int)], list(features), label, kind, alpha)


def fit_sets(
    rows: DataFrame,
    features: list[str],
    labels: list[str],
    fold_col: str | None = None,
    k: int = 5,
    include_all: bool = True,
    accuracy: int | None = None,
):
    """Fill values and moments of every training set (all rows and each fold's complement)."""
    return fit_training_sets(rows, features, labels, fold_complements(fold_col, k, include_all) if fold_col else all_rows(), accuracy)


def fit_training_sets(rows: DataFrame, features: list[str], labels: list[str], sets: TrainingSets, accuracy: int | None = None):
    """Fill values and moments of the given training sets."""
    fills = fill_values(rows, features, sets, accuracy)
    return fills, moments(rows, features, labels, fills, sets)


def fit_linear(rows: DataFrame, features, label: str, kind: str = "ridge", alpha: float = 0.0, accuracy: int | None = None) -> LinearFit:
    """Impute with train medians, standardise, and fit one linear model on all given rows."""
    features = list(features)
    fills, mom = fit_sets(rows, features, [label], None, accuracy=accuracy)
    return fit_from_moments(mom[ALL], fills[ALL], features, label, kind, alpha)


def _by_fold(values: list[float | None], fold: Column) -> Column:
    """The entry of a small per-fold constant array at the row's fold (null when absent)."""
    arr = F.array(*[F.lit(None).cast("double") if v is None else F.lit(float(v)) for v in values])
    return F.element_at(arr, fold + F.lit(1))


def fold_prediction(fits: dict[int, LinearFit], fold_col: str = "fold") -> Column:
    """Out-of-fold prediction: each row scored by the model fitted without its fold.

    The fold's fill values, weights and intercept are looked up from constant arrays
    indexed by the row's fold, so the expression grows with the features, not with
    features times folds.
    """
    folds = sorted(f for f in fits if f != ALL)
    if not folds:
        return F.lit(None).cast("double")
    size = max(folds) + 1
    fold = F.col(fold_col)
    ok = (fold >= F.lit(0)) & (fold < F.lit(size))
    first = fits[folds[0]]
    table = {f: (fits[f].coef / fits[f].scale, fits[f]) for f in folds}

    def per_fold(get) -> list[float | None]:
        return [float(get(*table[f])) if f in table else None for f in range(size)]

    expr = _by_fold(per_fold(lambda w, fit: fit.intercept - float(np.dot(w, fit.mean))), fold)
    for i, c in enumerate(first.features):
        weights = per_fold(lambda w, fit: w[i])
        if all(v == 0.0 for v in weights if v is not None):
            continue
        z = F.coalesce(F.col(c).cast("double") - _by_fold(per_fold(lambda w, fit: fit.fill[i]), fold), F.lit(0.0))
        expr = expr + _by_fold(weights, fold) * z
    return F.when(ok, expr)
