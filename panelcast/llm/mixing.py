"""Mixes sources to target weights: each document is repeated, kept once or left out.

A source's repetition rate is its target share of words over its own words. Every
document is emitted floor(rate) times, plus once more with a probability equal to the
fraction, drawn from a hash of its id, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.text import without, word_count
from panelcast.operators.ranking import global_positions
from panelcast.session import materialise
from panelcast.sources.io import table_path

#: The extra copies of a source are cut off at one of so many steps of the draw.
DRAW_STEPS = 1 << 16


def allot(sources: DataFrame, most: float) -> DataFrame:
    """Add ``target`` to sources (``source_size``, ``weight``): shares of the total by weight, none above ``most`` times its size.

    Sources that reach their limit keep it, and what is left is shared again by weight
    among the others, until none is above. Each turn is one aggregate over the sources.
    """
    limit = F.col("source_size") * F.lit(float(most))
    per_weight = None
    while True:
        full = F.lit(False) if per_weight is None else F.col("weight") * per_weight >= limit
        s = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, limit)).alias("fixed"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
            F.sum(F.when(full, 1).otherwise(0)).alias("n_full"),
        ).first()
        if per_weight is not None and s["n_full"] == n_full:
            break
        n_full = s["n_full"]
        if not s["weight"]:
            break
        per_weight = ((s["total"] or 0) - (s["fixed"] or 0.0)) / s["weight"]
    share = F.col("weight") * F.lit(float(per_weight or 0.0))
    return sources.withColumn("target", F.least(share, limit).cast("double"))


def _draw(key: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("extra copy"), key), F.lit(DRAW_STEPS))


def copies(
    docs: DataFrame, weights: list[float], most: float = 3.0, key: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to each document.

    Sources take the weights in turn, in the order of their names by code point with
    the null source last. A source's extra copies go to the documents whose draw lies
    below its cut. The cut is the step at which the words drawn come nearest to the
    missing ones: the fraction, corrected for documents of very unequal length. It is
    found from sums by step, so no source is ever gathered in one task. Sources without
    words get a target of 0 and no copies, and an empty table stays empty.
    """
    docs = without(docs, "size", "source_size", "target", "copies", "_draw", "_cut", "_once")
    sized = docs.withColumn("size", word_count(F.col(text))).withColumn("_draw", _draw(F.col(key)))
    steps = materialise(sized.groupBy(F.col(source).alias("_source"), "_draw").agg(F.sum("size").alias("words")), "mix-steps")
    totals = steps.groupBy("_source").agg(F.sum("words").alias("source_size"))
    ranked = global_positions(totals, [F.col("_source").asc_nulls_last()])
    turn = F.pmod(F.col("pos") - 1, F.lit(len(weights))) + 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    sources = allot(materialise(ranked.withColumn("weight", weight).drop("pos"), "mix-sources"), most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("_once", F.floor(rate + F.lit(1e-9)).cast("long")).withColumn(
        "_missing", F.greatest(F.col("target") - F.col("_once") * F.col("source_size"), F.lit(0.0))
    )
    # Of one source at most DRAW_STEPS sums; the running total is taken within the source.
    running = F.expr("sum(words) OVER (PARTITION BY _source ORDER BY _draw)")
    same = F.col("s._source").eqNullSafe(F.col("t._source"))
    cuts = (
        steps.withColumn("upto", running).alias("s").join(sources.alias("t"), same)
        .groupBy(F.col("t._source").alias("_source"))
        .agg(F.min_by(F.col("_draw"), F.struct(F.abs(F.col("upto") - F.col("_missing")), F.col("_draw"))).alias("_at"),
             F.min(F.abs(F.col("upto") - F.col("_missing"))).alias("_off"))
    )
    plan = sources.alias("a").join(cuts.alias("b"), F.col("a._source").eqNullSafe(F.col("b._source"))).select(
        "a._source", "source_size", "target", "_once",
        F.when(F.col("_missing") <= F.col("_off"), F.lit(-1)).otherwise(F.col("_at")).alias("_cut"),
    )
    plan = materialise(plan, "mix-plan")
    out = sized.alias("d").join(plan.alias("p"), F.col(f"d.{source}").eqNullSafe(F.col("p._source")))
    n = F.col("_once") + F.when(F.col("_draw") <= F.col("_cut"), 1).otherwise(0)
    return out.select(*[F.col(f"d.`{c}`") for c in docs.columns], "size", "source_size", "target", n.cast("long").alias("copies"))


def mix(docs: DataFrame, weights: list[float], most: float = 3.0, **columns: str) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, with ``copy`` counting from 1."""
    planned = copies(without(docs, "copy"), weights, most, **columns).filter("copies > 0")
    return planned.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        *[c for c in without(docs, "copy", "size", "source_size", "target", "copies").columns], "copy"
    )


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document of the whole table, at weights 5, 2, 1 in turn."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    return copies(docs, [5, 2, 1]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
