"""Finds passages of a benchmark inside training documents by Wu-Manber multi-pattern search.

Every ten consecutive words of a benchmark item make a pattern. Texts are brought into
one form (lower case, words parted by single blanks), so that patterns can be compared
as bytes. The search reads one block of bytes at a time: a shift table tells how far it
can jump where no pattern can end, a table by suffix gives the patterns to try where
one can, and a direct comparison decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import text_bytes, without
from panelcast.session import materialise
from panelcast.sources.io import table_path

WINDOW_WORDS = 10
BLOCK_BYTES = 8

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a blank.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)

_HITS = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def fold(text: bytes | None) -> bytes:
    """The words of a text, each with a blank on both sides; empty if there are none."""
    found = (text or b"").translate(_FOLD).split()
    return b" " + b" ".join(found) + b" " if found else b""


def item_windows(text: bytes | None, size: int = WINDOW_WORDS) -> set[bytes]:
    """The patterns of one benchmark item: its windows, or all of it if it is shorter than one."""
    found = fold(text).split()
    return {b" " + b" ".join(found[i : i + size]) + b" " for i in range(max(1, len(found) - size + 1))} if found else set()


class WuManber:
    """Shift and suffix tables over patterns of like length."""

    def __init__(self, patterns: Iterable[bytes]) -> None:
        patterns = list(patterns)
        self.least = min(map(len, patterns))
        self.block = min(BLOCK_BYTES, self.least)
        self.shift: dict[bytes, int] = {}
        self.ending: dict[bytes, list[bytes]] = defaultdict(list)
        for p in patterns:
            for end in range(self.block, self.least + 1):
                piece = p[end - self.block : end]
                self.shift[piece] = min(self.shift.get(piece, self.least), self.least - end)
            self.ending[p[: self.least]].append(p)

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every (start, pattern) at which a pattern occurs."""
        least, block, shift, ending = self.least, self.block, self.shift.get, self.ending.get
        free = least - block + 1
        end, size = least, len(text)
        while end <= size:
            step = shift(text[end - block : end], free)
            if step:
                end += step
                continue
            start = end - least
            for p in ending(text[start:end], ()):
                if text.startswith(p, start):
                    yield start, p
            end += 1


class PassageIndex:
    """Patterns of some benchmark items, in groups of like length, with the items that each belongs to."""

    def __init__(self, items: Iterable[tuple[str, bytes | None]]) -> None:
        self.owners: dict[bytes, list[str]] = defaultdict(list)
        for item_id, text in items:
            for p in item_windows(text):
                self.owners[p].append(item_id)
        groups = defaultdict(list)
        for p in self.owners:
            # A few short items must not shorten the jumps for all others.
            full = p.count(b" ") > WINDOW_WORDS
            groups["full" if full else len(p).bit_length()].append(p)
        self.tables = [WuManber(g) for g in groups.values()]

    def hits(self, text: bytes | None) -> dict:
        """Number of words, spans of words inside occurrences (first and last, merged), and the items found."""
        folded = fold(text)
        found = [(start, p) for t in self.tables for start, p in t.search(folded)]
        out = {"n_words": max(0, folded.count(b" ") - 1), "spans": [], "items": []}
        if found:
            blanks = np.flatnonzero(np.frombuffer(folded, np.uint8) == 32)
            first = np.searchsorted(blanks, [s for s, _ in found])
            for a, (_, p) in sorted(zip(first.tolist(), found)):
                b = a + p.count(b" ") - 2
                if out["spans"] and a <= out["spans"][-1]["last"] + 1:
                    out["spans"][-1]["last"] = max(b, out["spans"][-1]["last"])
                else:
                    out["spans"].append({"first": a, "last": b})
            out["items"] = sorted({i for _, p in found for i in self.owners[p]})
        return out


def _search_udf(index):
    schema = pa.struct([
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ])

    def search(texts: pa.Array) -> pa.Array:
        look = index.value.hits
        return pa.array([look(t) for t in texts.to_pylist()], schema)

    return F.arrow_udf(search, f"struct<{_HITS}>")


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add to each document ``n_words``, ``spans`` (words inside benchmark passages) and ``items``.

    The benchmark is searched for in blocks of about ``block_bytes`` of its text, each
    broadcast as one set of tables; a benchmark of several blocks takes as many passes
    over the documents, so memory stays the same whatever its size. Null and blank
    documents have no words and no hits; null and blank items and an empty benchmark
    match nothing. Input columns named like the results are replaced.
    """
    spark = docs.sparkSession
    n = max(1, -(-text_bytes(benchmark, item_text) // block_bytes))
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).cast("binary").alias("text")
    ).withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n)))
    out = without(docs, "n_words", "spans", "items", "_hits")
    found = []
    for k in range(n):
        rows = items.filter(F.col("block") == k).select("id", "text").collect()
        index = spark.sparkContext.broadcast(PassageIndex((r["id"], bytes(r["text"]) if r["text"] is not None else None) for r in rows))
        found.append(f"_hits{k}")
        out = out.withColumn(found[-1], _search_udf(index)(F.col(text).cast("binary")))
        if n > 1:
            out = materialise(out, "benchmark-hits")
    together = lambda field: F.flatten(F.array(*[F.col(h)[field] for h in found]))
    return out.select(
        *[c for c in out.columns if c not in found],
        F.col(found[0])["n_words"].alias("n_words"),
        together("spans").alias("spans"),
        F.array_sort(F.array_distinct(together("items"))).alias("items"),
    )


def words_hit(spans) -> "F.Column":
    """Number of different words inside the spans."""
    each = F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))
    return F.size(F.array_distinct(F.flatten(each))).cast("long")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the whole table: how many words lie in benchmark passages, and of which items."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    hits = find_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return hits.select(
        "doc_id", "n_words", words_hit(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
