"""Distributed global positions in a total order, without a single-partition window."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import materialise


def global_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in the given total order.

    The rows are range-partitioned and sorted by the order (ties must be broken by a
    unique key, so a hot value spreads over many range partitions). Each row's index
    inside its partition comes from the increasing id, whose upper bits are the
    partition; a per-partition count - one small row per partition - gives the offsets,
    joined back by broadcast (one row per partition). The sorted, tagged rows are
    written once to the checkpoint folder first, so that both uses read the same ids
    even if tasks are retried.
    """
    spark = df.sparkSession
    tagged = materialise(
        df.orderBy(*order).select(
            "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
        ),
        "positions",
    )
    counts = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, run = [], 0
    for pid, n in counts:
        offsets.append((int(pid), int(run)))
        run += int(n)
    off_df = spark.createDataFrame(
        offsets, T.StructType([T.StructField("_pid", T.IntegerType()), T.StructField("_off", T.LongType())])
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(off_df), "_pid")
        .withColumn(name, F.col("_off") + local + F.lit(1))
        .drop("_pid", "_mid", "_off")
    )


def ranked_quantiles(df: DataFrame, value: Column, probs: list[float], group: Column | None = None, ties=("user_id", "date")) -> dict:
    """Exact, linearly interpolated quantiles of the non-null values, per group: {group: [quantile, ...]}.

    For values that are nearly all distinct, such as predictions. The rows are sorted over
    all tasks, and only those at the wanted ranks are read, so no task holds a whole group's
    values. ``ties`` names columns that spread equal values. Groups are few (bands, bins).
    """
    key = F.lit(0) if group is None else group
    rows = df.select(key.alias("g"), value.cast("double").alias("v"), *[c for c in ties if c in df.columns]).dropna(subset=["g", "v"])
    ranked = global_positions(rows, [F.col(c) for c in rows.columns])
    groups = sorted((r["g"], r["first"], r["n"]) for r in ranked.groupBy("g").agg(F.min("pos").alias("first"), F.count("*").alias("n")).collect())
    ranks = {g: [first + p * (n - 1) for p in probs] for g, first, n in groups}
    wanted = {int(edge) for at in ranks.values() for r in at for edge in (math.floor(r), math.ceil(r))}
    found = {r["pos"]: r["v"] for r in ranked.filter(F.col("pos").isin(list(wanted))).select("pos", "v").collect()} if wanted else {}

    def between(rank: float) -> float:
        lo, hi = found[math.floor(rank)], found[math.ceil(rank)]
        return lo if lo == hi else (math.ceil(rank) - rank) * lo + (rank - math.floor(rank)) * hi

    return {g: [between(r) for r in at] for g, at in ranks.items()}
