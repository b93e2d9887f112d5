"""Draws the documents of a corpus that look most like a target set, by importance resampling on hashed features.

A feature is a run of consecutive words. Features are counted by bucket of their CRC-32,
once over the whole corpus and once over the target. A bucket's gain says how much
likelier it is in the target; a document's weight is the mean gain of its features. To
each weight comes seeded noise (Gumbel), so that the highest sums are a draw without
replacement in proportion to the importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.crc import span_crcs
from panelcast.llm.text import without
from panelcast.operators.ranking import global_positions
from panelcast.session import materialise
from panelcast.sources.io import table_path

N_BUCKETS = 10_000
#: Bytes of text that are cut into words at once; a longer text is taken alone.
_CHUNK = 4 << 20

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a blank.
_FOLD = bytes(c if c >= 128 or chr(c).isdigit() else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))

_RESULTS = ("n_words", "n_features", "weight", "score", "rank")


class Hashed:
    """Feature buckets of some texts: for each length in words the buckets in order, and how many each text has."""

    def __init__(self, texts: list[bytes | None], longest: int, n_buckets: int) -> None:
        joined = b" ".join([b"", *[t or b"" for t in texts], b""]).translate(_FOLD)
        ends = np.cumsum([len(t or b"") + 1 for t in texts])
        raw = np.frombuffer(joined, np.uint8)
        inside = raw != 32
        begins = inside[1:] & ~inside[:-1]
        text_of = np.searchsorted(ends, np.flatnonzero(begins) + 1)
        # Words joined by one blank: every word's characters, and the blank before it.
        data = raw[np.append(inside[:-1] | begins, False)]
        blanks = np.append(np.flatnonzero(data == 32), len(data))
        first, last = blanks[:-1] + 1, blanks[1:]
        self.n_words = np.bincount(text_of, minlength=len(texts))
        self.by_length: list[tuple[np.ndarray, np.ndarray]] = []
        for k in range(1, longest + 1):
            whole = np.flatnonzero(text_of[k - 1 :] == text_of[: len(text_of) - k + 1])
            crc = span_crcs(data, first[whole], last[whole + k - 1] - first[whole])
            self.by_length.append((crc % n_buckets, np.maximum(self.n_words - k + 1, 0)))

    @property
    def n_features(self) -> np.ndarray:
        return sum(n for _, n in self.by_length)

    def totals(self, gains: np.ndarray) -> np.ndarray:
        """Sum of the gains of each text's features."""
        total = 0
        for buckets, n in self.by_length:
            running = np.append(0, np.cumsum(gains[buckets]))
            ends = np.cumsum(n)
            total = total + running[ends] - running[ends - n]
        return total


def _chunks(texts: pa.Array, longest: int, n_buckets: int) -> Iterator[Hashed]:
    some, size = [], 0
    for t in texts:
        t = t.as_py()
        some.append(t)
        size += len(t or b"")
        if size >= _CHUNK:
            yield Hashed(some, longest, n_buckets)
            some, size = [], 0
    if some:
        yield Hashed(some, longest, n_buckets)


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends its sums, never its features."""

    def count(batches):
        n = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for h in _chunks(batch.column(0), longest, n_buckets):
                for buckets, _ in h.by_length:
                    n += np.bincount(buckets, minlength=n_buckets)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["bucket", "n"])

    sums = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(n_buckets, np.int64)
    for r in sums.collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in the target over that in the corpus, each count one up; rounded down."""
    n, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def seeded_noise(key: Column, seed: int) -> Column:
    """1000 times standard Gumbel noise, rounded down, from a hash of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def importance_scores(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
    longest: int = 1, n_buckets: int = N_BUCKETS, seed: int = 2024,
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` (all BIGINT) to each document.

    Features are all runs of 1 to ``longest`` words. Null and blank texts have none and
    weigh 0; a null key counts as empty text. Rows with equal keys get equal noise. Input
    columns named like the results are replaced.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, text, longest, n_buckets), bucket_counts(target, target_text, longest, n_buckets))
    )
    schema = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def weigh(texts: pa.Array) -> pa.Array:
        parts = [np.empty((3, 0), np.int64)]
        for h in _chunks(texts, longest, n_buckets):
            parts.append(np.array([h.n_words, h.n_features, h.totals(gains.value) // np.maximum(h.n_features, 1)]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], fields=list(schema))

    weighed = F.arrow_udf(weigh, "n_words long, n_features long, weight long")(F.col(text).cast("binary"))
    out = without(docs, *_RESULTS, "_weighed").withColumn("_weighed", weighed)
    return out.select("*", "_weighed.*").drop("_weighed").withColumn("score", F.col("weight") + seeded_noise(F.col(key), seed))


def draw(scored: DataFrame, per_cent: int, least_words: int = 20, key: str = "doc_id") -> DataFrame:
    """Add ``rank`` (1 is the highest score; ties to the smaller key) to the drawn documents; null for all others.

    Drawn are ``per_cent`` of the documents with at least ``least_words`` words, rounded
    down. The rows are sorted over all tasks with all their columns, so leave out texts.
    """
    scored = materialise(without(scored, "rank"), "importance-scores")
    fit = F.col("n_words") >= least_words
    n = scored.filter(fit).count() * per_cent // 100
    placed = global_positions(scored, [fit.desc(), F.col("score").desc(), F.col(key).asc()], "rank")
    return placed.withColumn("rank", F.when(fit & (F.col("rank") <= n), F.col("rank")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to be like the benchmark; every document with its weight, score and rank."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    scored = importance_scores(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).drop("text")
    return draw(scored, 10).select("doc_id", "n_features", "weight", "score", "rank")
