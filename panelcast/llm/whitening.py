"""Whitens embeddings: projects them on the leading components of their covariance, each scaled to unit variance.

Vectors are first rounded down to steps of a grid, as whole numbers. Every distinct
vector counts once in all statistics, so a vector with a million copies has no more
weight than another. Sums are exact; cross-products are of centred values. Tasks send
sums by dimension or by pair of dimensions, never vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.spectrum import leading_eigenpairs
from panelcast.llm.text import without
from panelcast.session import materialise
from panelcast.sources.io import table_path

STEPS = 64
OFFSET = 1_000_000
#: Grid values are held between minus and plus this, far outside what embeddings reach.
_FARTHEST = 2**40

_RESULTS = ("component", "n", "deviation", "whitened", "explained", "identity_error")


def on_grid(vectors: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows of floor(STEPS * c) + OFFSET, and which of them are whole; short ones are filled up with 0."""
    sizes = np.asarray(vectors.value_lengths().fill_null(0)).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    full = np.zeros((len(sizes), width))
    full[row, np.arange(len(values)) - np.repeat(first, sizes)] = values
    whole = np.isfinite(full).all(axis=1) & np.asarray(vectors.is_valid())
    steps = np.floor(STEPS * np.where(whole[:, None], full, 0))
    return np.clip(steps, -_FARTHEST, _FARTHEST).astype(np.int64) + OFFSET, whole


def _packed(x: np.ndarray) -> list[bytes]:
    """Each row with its bytes of like weight side by side: most of them are equal, and compress."""
    planes = np.ascontiguousarray(x).view(np.uint8).reshape(*x.shape, 8).transpose(0, 2, 1)
    return [p.tobytes() for p in planes]


def _unpacked(packed: pa.Array, width: int) -> np.ndarray:
    raw = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(len(packed), 8, width)
    return np.ascontiguousarray(raw.transpose(0, 2, 1)).view(np.int64).reshape(len(packed), width)


def _sums(fit: DataFrame, width: int, size: int, kind: str, add) -> np.ndarray:
    """Sum over all distinct vectors of ``add(x)``, an array of ``size`` numbers for a block of rows."""

    def partial(batches):
        total = 0
        for b in batches:
            if len(b):
                total = total + add(_unpacked(b.column(0), width))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["i", "v"])

    rows = fit.mapInArrow(partial, f"i long, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).collect()
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for r in rows:
        out[r["i"]] = r["v"]
    return out


def _covariance(fit: DataFrame, width: int, n: int, of, size: int) -> np.ndarray:
    """Covariance (divisor ``n``) of ``of(x)``, which has ``size`` columns of mean 0."""
    upper = np.triu_indices(size)

    def add(x):
        z = of(x)
        return (z.T @ z)[upper]

    out = np.zeros((size, size))
    out[upper] = _sums(fit, width, len(upper[0]), "double", add) / max(n, 1)
    return np.triu(out) + np.triu(out, 1).T


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over dimensions of (n x - S)^2, exactly; null where 64 bits don't hold it."""
    rough = ((n * x.astype(float) - sums) ** 2).sum(axis=1)
    if n * float(np.abs(x).max(initial=0)) < 2**62 and rough.max(initial=0) < 2**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = [sum((n * v - s) ** 2 for v, s in zip(row, sums.tolist())) for row in x.tolist()]
    return [e if e < 2**63 else None for e in exact]


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 16) -> DataFrame:
    """One row for each vector and component, with the other columns of its row.

    Added are ``component`` (from 1, by falling eigenvalue), ``n`` (distinct vectors),
    ``deviation``, ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error`` (how far the covariance of all whitened vectors is from the
    identity). Rows whose vector is null or holds null or non-finite entries go. Vectors
    shorter than the longest are filled up with 0. Directions without variance are no
    components, so a table of equal vectors gives no rows. Input columns named like the
    results are replaced.
    """
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0
    width = max(width, 1)

    def coded(arrays: pa.Array) -> pa.Array:
        x, whole = on_grid(arrays, width)
        return pa.array([p if ok else None for p, ok in zip(_packed(x), whole)], pa.binary())

    rows = without(vectors, *_RESULTS, "_x", "_w").withColumn("_x", F.arrow_udf(coded, "binary")(F.col(column)))
    fit = materialise(rows.select("_x").filter("_x IS NOT NULL").distinct(), "distinct-vectors")
    n = fit.count()
    sums = _sums(fit, width, width, "long", lambda x: x.sum(axis=0))
    mean = sums / max(n, 1)
    covariance = _covariance(fit, width, n, lambda x: x - mean, width)
    values, axes = leading_eigenpairs(covariance, components)
    scaled = axes / np.sqrt(values)
    found = len(values)
    check = _covariance(fit, width, n, lambda x: (x - mean) @ scaled, found) if found else np.empty((0, 0))
    error = float(np.abs(check - np.eye(found)).max(initial=0))
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)

    def project(packed: pa.Array) -> pa.Array:
        x = _unpacked(packed, width)
        flat = pa.array(((x - mean) @ scaled).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * found), flat)
        return pa.StructArray.from_arrays([pa.array(_deviations(x, n, sums), pa.int64()), lists], ["deviation", "whitened"])

    projected = F.arrow_udf(project, "deviation long, whitened array<double>")("_x")
    kept = [F.col(f"`{c}`") for c in rows.columns if c != "_x"]
    out = rows.filter("_x IS NOT NULL").withColumn("_w", projected)
    out = out.select(*kept, F.col("_w.deviation").alias("deviation"), F.posexplode("_w.whitened").alias("_x", "whitened"))
    share = F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>")
    return out.select(
        *kept, (F.col("_x") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("_x")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding of the whole table on its sixteen leading components."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    return whiten(vectors).drop("embedding")
