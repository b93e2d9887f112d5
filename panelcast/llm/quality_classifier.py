"""A text quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: bad texts need no examples. With the share of good texts
known, the risk on bad ones is that on unlabelled texts less what the good ones among
them add; it is kept from going below zero, where a model would only be learning noise.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import without
from panelcast.session import materialise
from panelcast.sources.io import table_path

#: Most texts of each kind that the model is fitted on, the first by a hash of the id.
FITTED_ON = 20_000

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = b"#*$%&|<>{}[]=+~^\\@_"
_SPACES = b" \t\n\v\f\r"
N_FEATURES = 12


def describe(text: bytes | None) -> list[float]:
    """Twelve figures on a text's form, most of them shares; all 0 but the last for a text without words."""
    text = text or b""
    words = text.split()
    n, size = len(words), len(text)
    if not n:
        return [0.0] * (N_FEATURES - 1) + [1.0]
    share = lambda chars: (size - len(text.translate(None, chars))) / size
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct = len(set(words))
    upper, lower = share(_UPPER), share(_LOWER)
    return [
        upper / (upper + lower + 1e-9), share(_DIGITS), min(share(_SYMBOLS) * 5, 1.0), min(share(b"!?") * 5, 1.0),
        share(_SPACES), sum(map(eq, words, words[1:])) / n, distinct / n, distinct / n**0.8,
        1 - len(set(lines)) / len(lines), min(size / n / 20, 2.0), float(np.log10(n)), 0.0,
    ]


def features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``features`` to each document, from its whole text."""

    def described(texts: pa.Array) -> pa.Array:
        return pa.array([describe(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return without(docs, "features").withColumn("features", F.arrow_udf(described, "array<double>")(F.col(text).cast("binary")))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800, rate: float = 0.05) -> np.ndarray:
    """Weights of a logistic model that minimise the non-negative unbiased risk; the last is the bias.

    When the estimated risk on bad texts is below zero, the step goes the other way for
    that part alone. Steps are by Adam over all rows at once.
    """
    x, u = np.c_[good, np.ones(len(good))], np.c_[unlabelled, np.ones(len(unlabelled))]
    w, m, v = np.zeros(x.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        px, pu = _sigmoid(x @ w), _sigmoid(u @ w)
        # Gradients of log(1 + e^-z) on good texts taken as good, and of log(1 + e^z) on texts taken as bad.
        as_good = prior * x.T @ (px - 1) / len(x)
        as_bad = u.T @ pu / len(u) - prior * x.T @ px / len(x)
        risk = -np.log(1 - pu + 1e-12).mean() + prior * np.log(1 - px + 1e-12).mean()
        g = as_good + as_bad + 1e-4 * w if risk >= 0 else -as_bad
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good, to each document; the text is dropped.

    ``labels`` has the key and ``good``: true for trusted good texts, false for bad ones.
    Their mean estimates the share of good texts; bad texts are used for nothing else.
    At most ``FITTED_ON`` good and as many unlabelled texts are fitted on. Without any
    good texts there is nothing to learn from, and every score is the estimated share,
    or a half. Texts are read once and never moved: labels meet their features.
    """
    rows = materialise(features(without(docs, "score"), text).drop(text), "quality-features")
    known = rows.select(key, "features").join(labels.select(key, "good"), key)
    prior = known.agg(F.avg(F.col("good").cast("double")).alias("p")).first()["p"]
    first = lambda df: np.array([r["features"] for r in df.orderBy(F.xxhash64(key), key).limit(FITTED_ON).select("features").collect()])
    trusted, unlabelled = first(known.filter("good")), first(rows)
    if not len(trusted):
        return rows.drop("features").withColumn("score", F.lit(0.5 if prior is None else float(prior)))
    mean, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    weights = fit((trusted - mean) / spread, (unlabelled - mean) / spread, min(float(prior), 0.999))
    slopes = weights[:-1] / spread
    z = F.lit(float(weights[-1] - slopes @ mean))
    for i, slope in enumerate(slopes):
        z = z + F.col("features")[i] * F.lit(float(slope))
    return rows.withColumn("score", 1 / (1 + F.exp(-z))).drop("features")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the whole table; a third of them, by a hash of the id, is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", held_out.alias("held_out"), "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out)
    scored = score_quality(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
