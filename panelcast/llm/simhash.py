"""SimHash fingerprints and the groups of documents whose fingerprints differ in few bits.

Near pairs are found by pigeonring filtering. A fingerprint is a ring of seven segments.
If two differ in at most four bits, then from some segment on, every chain of
consecutive segments stays within its share of those four bits: the first one is equal,
the first two differ in one bit at most, the first four in two, and so on. The segments
that must be equal under these budgets make the join keys; the chain is then checked bit by bit, and
only what is left gets the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected
from panelcast.llm.text import LOWER_ASCII, without
from panelcast.session import materialise
from panelcast.sources.io import table_path

SEGMENTS = 7
#: Shingles whose bits are counted at once, which bounds memory on very long texts.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased; repeated shingles count each time; a text shorter than a
    shingle is one shingle; a text without words gives 0.
    """
    found = (text or b"").translate(LOWER_ASCII).split()
    if not found:
        return 0
    size = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    n = len(found) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, COUNTED_AT_ONCE):
        part = hashes[i : i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """Add ``bits``, the fingerprint as a signed BIGINT, to each row (0 for null and blank texts)."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return without(docs, "bits").withColumn("bits", F.arrow_udf(hashed, "long")(F.col(text).cast("binary")))


def _segment_masks() -> list[int]:
    edges = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def chain_budgets(most_bits: int) -> list[int]:
    """Bits that the first 1, 2, ... segments of a chain may differ in."""
    return [n * most_bits // SEGMENTS for n in range(1, SEGMENTS + 1)]


def ring_keys(most_bits: int) -> list[tuple[int, int]]:
    """(start segment, mask): the segments that are equal in some chain within budget from that start."""
    masks, budgets = _segment_masks(), chain_budgets(most_bits)
    unequal = {
        u for n in range(SEGMENTS) for u in combinations(range(SEGMENTS), n)
        if all(sum(x < k + 1 for x in u) <= budgets[k] for k in range(SEGMENTS))
    }
    widest = [u for u in unequal if not any(set(u) < set(v) for v in unequal)]
    seen, keys = set(), []
    for start in range(SEGMENTS):
        for u in sorted(widest):
            mask = sum(masks[(start + k) % SEGMENTS] for k in range(SEGMENTS) if k not in u)
            if mask not in seen:
                seen.add(mask)
                keys.append((start, mask))
    return keys


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _keyed(nodes: DataFrame, most_bits: int) -> DataFrame:
    """One row per fingerprint and ring key: ``k`` numbers the key, ``part`` is what must be equal."""
    parts = [
        F.struct(F.lit(k).alias("k"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("part"))
        for k, (_, mask) in enumerate(ring_keys(most_bits))
    ]
    return nodes.select("*", F.explode(F.array(*parts)).alias("key")).select("*", "key.k", "key.part").drop("key")


def _within(a: Column, b: Column, most_bits: int) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= most_bits


def _chained(a: Column, b: Column, most_bits: int) -> Column:
    """Whether some start has all its chains within budget."""
    masks, budgets, x = _segment_masks(), chain_budgets(most_bits), a.bitwiseXOR(b)
    starts = F.lit(False)
    for start in range(SEGMENTS):
        good = F.lit(True)
        for n in range(1, SEGMENTS):
            chain = sum(masks[(start + k) % SEGMENTS] for k in range(n))
            good = good & (F.bit_count(x.bitwiseAND(F.lit(_signed(chain)))) <= budgets[n - 1])
        starts = starts | good
    return starts


def _neighbours(most_bits: int):
    """Link rows that follow each other under one key in sorted order, if they are near: a few links for any group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            k, part, bits = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("k", "part", "bits"))
            if tail is not None:
                k, part, bits = (np.concatenate(x) for x in zip(tail, (k, part, bits)))
            a, b = [], []
            starts = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]) | (part[1:] != part[:-1])]) if len(k) else np.zeros(0, int)
            first = np.repeat(starts, np.diff(np.r_[starts, len(k)]))
            for other in (first, *(np.maximum(np.arange(len(k)) - s, first) for s in (1, 2, 4))):
                near = (other != np.arange(len(k))) & (np.bitwise_count((bits ^ bits[other]).view(np.uint64)) <= most_bits)
                a.append(bits[near])
                b.append(bits[other[near]])
            pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
            tail = k[-4:], part[-4:], bits[-4:]

    return link


def near_groups(bits: DataFrame, most_bits: int = 4) -> DataFrame:
    """Map each different fingerprint ``bits`` to ``root``, one fingerprint of its group.

    A group holds what can be reached over links of at most ``most_bits`` bits. No link
    between groups is missed and no group is compared with itself pair by pair:

    1. Fingerprints are sorted under every ring key and linked to near ones beside
       them, which already joins dense groups of copies. The sort is by range, so one
       key's rows may spread over many tasks.
    2. Under each key that still holds several groups, all but the largest are joined
       with the rest of the key, and links between different groups are added.

    All these tables grow with the documents, so their joins merge: none is broadcast,
    which would take it through the driver.
    """
    nodes = materialise(bits.select("bits").distinct(), "simhash-nodes")
    sorted_keys = _keyed(nodes, most_bits).repartitionByRange("k", "part", "bits").sortWithinPartitions("k", "part", "bits")
    beside = sorted_keys.mapInArrow(_neighbours(most_bits), "a long, b long").distinct()
    groups = connected(beside, "simhash-links")

    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    member = groups.join(sizes.hint("merge"), "root").withColumnRenamed("a", "bits")
    grouped = materialise(
        nodes.join(member.hint("merge"), "bits", "left").select("bits", F.coalesce("root", "bits").alias("root"), F.coalesce("size", F.lit(0)).alias("size")),
        "simhash-groups",
    )
    keyed = _keyed(grouped, most_bits)
    mixed = keyed.groupBy("k", "part").agg(
        F.max_by("root", F.struct("size", "root")).alias("main"), F.min("root").alias("lo"), F.max("root").alias("hi")
    ).filter("lo <> hi").select("k", "part", "main")
    held = materialise(keyed.join(mixed.hint("merge"), ["k", "part"]).select("k", "part", "bits", "root", "main"), "simhash-mixed")
    x, y = held.filter("root <> main").alias("x"), held.alias("y")
    near = (
        (F.col("x.k") == F.col("y.k")) & (F.col("x.part") == F.col("y.part")) & (F.col("x.root") != F.col("y.root"))
        & _within(F.col("x.bits"), F.col("y.bits"), most_bits) & _chained(F.col("x.bits"), F.col("y.bits"), most_bits)
    )
    across = x.join(y.hint("merge"), near).select(F.col("x.root").alias("a"), F.col("y.root").alias("b")).distinct()
    merged = connected(across, "simhash-merged").select(F.col("a").alias("root"), F.col("root").alias("top"))
    return grouped.join(merged.hint("merge"), "root", "left").select("bits", F.coalesce("top", "root").alias("root"))


def near_duplicates(
    docs: DataFrame, most_bits: int = 4, shingle_words: int = 4, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Per document: its id, ``bits`` and ``component_id``, the smallest id in its group.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits.
    Equal fingerprints are one node, so copies cost nothing; texts without words share
    fingerprint 0. Null ids are never a group's name unless it has no other.
    """
    hashed = materialise(fingerprints(docs.select(key, text), text, shingle_words).select(key, "bits"), "simhash-bits")
    groups = near_groups(hashed, most_bits)
    nodes = hashed.groupBy("bits").agg(F.min(key).alias("least")).join(groups.hint("merge"), "bits")
    names = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = nodes.join(names.hint("merge"), "root").select("bits", "component_id")
    return hashed.join(named.hint("merge"), "bits").select(key, "bits", "component_id")


def keep_one_of_each(
    docs: DataFrame, most_bits: int = 4, shingle_words: int = 4, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row of each group of near duplicates, with its columns as they were: that with the smallest id.

    Rows are told apart by a number of their own, written with them, because ids may be
    null or repeat: of copies under one id one stays, and different texts under one id
    are judged each by itself. Null ids come last.
    """
    whole = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    numbered = materialise(whole, "simhash-rows")
    own = F.col("document")
    name = F.struct(own[key].isNull().alias("unnamed"), own[key].alias("id"), "row")
    named = numbered.select(name.alias("name"), own[text].alias("text"))
    groups = near_duplicates(named, most_bits, shingle_words, "name")
    first = groups.filter(F.col("name.row") == F.col("component_id.row")).select("name.row")
    return numbered.join(first.hint("merge"), "row", "left_semi").select("document.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the whole table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
