"""Pairwise-complete second moments from per-partition matrix products.

A pairwise-complete correlation matrix over p columns needs, for every pair, sums
over the rows where both values are present. As Spark aggregates that is about
3p^2 separate accumulators per row. Here each partition instead turns its Arrow
batches into NumPy arrays and accumulates four p x p products (counts, sums, sums of
squares and cross-products, all under the pair's presence mask); the partial matrices
are summed by a small grouped aggregate, so only p x p numbers reach the driver.

Values are shifted by each column's mean first, which keeps the sums well conditioned.
Whether a column is constant on a pair's rows is read from its minimum and maximum there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def masked_moments(df: DataFrame, cols: list[str]) -> dict[str, np.ndarray]:
    """N, SA, SAA, SAB, LO and HI (each p x p) over pair-complete rows of the shifted columns.

    N[a, b]   rows with both a and b present
    SA[a, b]  sum of a over those rows
    SAA[a, b] sum of a^2 over those rows
    SAB[a, b] sum of a*b over those rows
    LO, HI    smallest and largest a over those rows
    """
    p = len(cols)
    mean = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([mean[f"c{i}"] or 0.0 for i in range(p)])
    names = [f"c{i}" for i in range(p)]
    values = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(cols, names)])

    def partials(batches):
        n = np.zeros((p, p))
        sa = np.zeros((p, p))
        saa = np.zeros((p, p))
        sab = np.zeros((p, p))
        lo, hi = np.full((p, p), np.inf), np.full((p, p), -np.inf)
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float, na_value=np.nan)
            m = ~np.isnan(x)
            z = np.where(m, x - shift, 0.0)
            mf = m.astype(float)
            n += mf.T @ mf
            sa += z.T @ mf
            saa += (z * z).T @ mf
            sab += z.T @ z
            for b in range(p):
                both = m & m[:, b:b + 1]
                lo[:, b] = np.minimum(lo[:, b], np.where(both, z, np.inf).min(axis=0, initial=np.inf))
                hi[:, b] = np.maximum(hi[:, b], np.where(both, z, -np.inf).max(axis=0, initial=-np.inf))
        flat = np.concatenate([x.ravel() for x in (n, sa, saa, sab, lo, hi)])
        yield pd.DataFrame({"k": np.arange(flat.size, dtype=np.int32), "v": flat})

    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.DoubleType())])
    total = np.zeros(6 * p * p)
    merged = F.when(F.col("k") < 4 * p * p, F.sum("v")).when(F.col("k") < 5 * p * p, F.min("v")).otherwise(F.max("v"))
    for r in values.mapInPandas(partials, schema).groupBy("k").agg(merged.alias("v")).collect():
        total[r["k"]] = r["v"]
    return {name: m.reshape(p, p) for name, m in zip(("N", "SA", "SAA", "SAB", "LO", "HI"), np.split(total, 6))}


def correlation_from_moments(mom: dict[str, np.ndarray]) -> np.ndarray:
    """Pearson r per pair (NaN where undefined: fewer than two rows or a constant side)."""
    n, sa, saa, sab = mom["N"], mom["SA"], mom["SAA"], mom["SAB"]
    with np.errstate(divide="ignore", invalid="ignore"):
        va = n * saa - sa * sa  # variance term of a on the pair's rows, times n^2
        vb = va.T
        cov = n * sab - sa * sa.T
        varies = mom["LO"] < mom["HI"]
        ok = (n >= 2) & varies & varies.T & (va > 0) & (vb > 0)
        r = np.where(ok, cov / np.sqrt(va * vb), np.nan)
    r = np.clip(r, -1.0, 1.0)
    return np.where(np.isnan(r), np.nan, r)


def pairwise_correlation(df: DataFrame, cols) -> DataFrame:
    """Pairwise-complete Pearson matrix as (a, b, r), diagonal included; r null where undefined."""
    cols = list(cols)
    r = correlation_from_moments(masked_moments(df, cols))
    rows = [
        (a, b, None if np.isnan(r[i, j]) else float(r[i, j]))
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
    ]
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double")
