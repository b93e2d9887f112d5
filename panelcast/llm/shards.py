"""Corpus-wide lookups without a row per word: shards of documents ask the owners of hash ranges.

Documents are dealt into shards of bounded size. A shard sends the 64-bit hashes that it
wants to know about, each once and sorted, packed into one row per range of hashes. The
task that owns a range sees what all shards sent and answers each in the order of its hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import text_bytes

SHARD_BYTES = 8 << 20


def in_shards(docs: DataFrame, key: str, text: str, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """Add ``shard``, a hash of the id, so that each holds about ``shard_bytes`` of text; and the number of shards."""
    n = max(1, -(-text_bytes(docs, text) // shard_bytes))
    return docs.withColumn("shard", F.pmod(F.xxhash64(F.lit("shard"), F.col(key)), F.lit(n)).cast("int")), n


def binary(column: pa.ChunkedArray) -> list[bytes | None]:
    """The texts of a string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def ranges(hashes: np.ndarray, n: int) -> list[tuple[int, int, int]]:
    """(range, start, end) of the sorted hashes that fall into each of ``n`` equal ranges; none that is empty."""
    at = np.searchsorted(hashes, np.array([(k << 64) // n for k in range(n)], np.uint64)).tolist() + [len(hashes)]
    return [(k, a, b) for k, (a, b) in enumerate(zip(at, at[1:])) if a < b]


def pack(hashes: np.ndarray) -> bytes:
    """Hashes with their bytes of like weight side by side: the leading ones are nearly equal, and compress."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The hashes that ``pack`` packed."""
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
