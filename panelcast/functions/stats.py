"""Statistics as aggregate expressions that never raise on constant or tiny inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pairwise-complete Pearson r; null when either side is constant or fewer than two pairs.

    Constancy is tested exactly (minimum equals maximum on the pair's rows), because
    the running sums of squares of a constant such as 3.3 are not exactly zero.
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((F.regr_count(y, x) >= 2) & varies, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def r_squared(actual: str | Column, predicted: str | Column) -> Column:
    """1 - SSE/SST around the scored rows' own mean; null when all actual values are equal, tested exactly as in ``pearson``."""
    y = _col(actual)
    e = y - _col(predicted)
    return F.when(F.min(y) < F.max(y), F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(y)))


def pair_count(x: str | Column, y: str | Column) -> Column:
    """Rows where both values are present."""
    return F.regr_count(_col(y), _col(x))


def adjusted_skew(c: str | Column) -> Column:
    """Bias-adjusted sample skewness G1 = g1 * sqrt(n(n-1))/(n-2); 0 for a constant column, null when n < 3."""
    x = _col(c)
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.min(x) == F.max(x), F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def sample_sd(c: str | Column) -> Column:
    """Sample standard deviation, null for fewer than two values."""
    x = _col(c)
    return F.when(F.count(x) >= 2, F.stddev_samp(x))
