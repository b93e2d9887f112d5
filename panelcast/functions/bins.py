"""Right-closed binning, as pandas' cut and qcut define it, expressed as Spark columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_bin(c: str | Column, edges: Sequence[float], include_lowest: bool = True) -> Column:
    """0-based index of the right-closed bin (e_i, e_i+1] holding the value; null outside the edges.

    With include_lowest the first bin also holds a value equal to the first edge.
    """
    x = _col(c)
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = float(edges[i]), float(edges[i + 1])
        cond = ((x > lo) | (x == lo)) if (include_lowest and i == 0) else (x > lo)
        cond = cond & (x <= hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr if expr is not None else F.lit(None).cast("int")


def distinct_edges(values: Sequence[float]) -> list[float]:
    """Quantile edges with repeated values dropped, in ascending order."""
    out: list[float] = []
    for v in values:
        if v is None:
            continue
        if not out or v != out[-1]:
            out.append(float(v))
    return out


def quantile_bin(c: str | Column, edges: Sequence[float]) -> Column:
    """Bin index for quantile edges: right-closed bins, the lowest value in bin 0.

    The index is the number of inner edges strictly below the value, which equals the
    right-closed bin for values inside [first edge, last edge].
    """
    x = _col(c)
    inner = list(edges)[1:-1]
    idx = F.lit(0)
    for e in inner:
        idx = idx + F.when(x > F.lit(float(e)), 1).otherwise(0)
    return F.when(x.isNotNull(), idx.cast("int"))


def equal_width_bin(c: str | Column, lo: float, hi: float, k: int) -> Column:
    """Equal-width bin over [lo, hi] with k left-closed bins, the last also holding hi; 0 when lo = hi.

    Bin i starts at lo + i * (hi - lo) / k as computed in doubles. Division alone can put a
    value at an edge one bin off, so the quotient is corrected by the edges themselves.
    """
    x = _col(c)
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    w = (hi - lo) / k
    near = F.floor((x - F.lit(lo)) / F.lit(w)).cast("int")
    start = lambda i: F.lit(lo) + i * F.lit(w)
    raw = F.when(x < start(near), near - 1).when(x >= start(near + 1), near + 1).otherwise(near)
    return F.when(x.isNotNull(), F.least(F.greatest(raw, F.lit(0)), F.lit(k - 1)))


def grid_cell(c: str | Column, lo: float, hi: float, k: int) -> Column:
    """Cell index floor(k (v - lo)/(hi - lo)) capped at k - 1; 0 when hi = lo."""
    x = _col(c)
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    raw = F.floor(F.lit(float(k)) * (x - F.lit(lo)) / F.lit(hi - lo)).cast("int")
    return F.when(x.isNotNull(), F.least(raw, F.lit(k - 1)))
