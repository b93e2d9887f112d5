"""Removes passages that recur anywhere in a corpus, word for word.

Documents are dealt into shards of bounded size.

1. Every shard hashes all its windows of 35 words and sends each different hash once,
   packed with many others, to the task that owns its range of hashes. That task sees
   which ones several shards hold, or one shard holds twice, and answers with one bit each.
2. Runs of recurring windows are a shard's recurring passages. The shard compiles them
   into Aho-Corasick automata and streams its documents through them; every word inside
   an occurrence is removed.

A passage that a third of all documents share is one hash per shard in step 1, and one
path of an automaton in step 2.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.shards import SHARD_BYTES, binary, in_shards, pack, ranges, unpack
from panelcast.llm.text import WORD, without, words
from panelcast.sources.io import table_path

WINDOW_WORDS = 35
#: Words of the passages that go into one automaton, which bounds its memory.
AUTOMATON_WORDS = 1 << 19
#: Longer passages are cut into overlapping pieces.
PIECE_WORDS = 4096

_WORD = re.compile(WORD.encode())
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def window_hashes(found: list[bytes], size: int = WINDOW_WORDS) -> np.ndarray:
    """64-bit hashes of all windows of ``size`` words, in order: differences of one running sum."""
    n = len(found)
    if n < size:
        return np.empty(0, np.uint64)
    words = np.fromiter(map(zlib.crc32, found), np.uint64, n) + np.uint64(1)
    words *= np.uint64(0xD6E8FEB86659FD93)
    words ^= words >> np.uint64(32)
    words *= np.uint64(0xD6E8FEB86659FD93)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * _powers(_STEP, n), dtype=np.uint64, out=sums[1:])
    return (sums[size:] - sums[:-size]) * _powers(_UNSTEP, n - size + 1)


def _split(text: bytes | None) -> list[bytes]:
    return (text or b"").split()


def _shard_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The different window hashes of a shard, sorted, and how often each is found there."""
    every = [window_hashes(_split(t)) for t in texts]
    return np.unique(np.concatenate([np.empty(0, np.uint64), *every]), return_counts=True)


def _send(text: str, n_ranges: int):
    """A shard's hashes by range, with a bit for those that it holds twice."""

    def send(shard: pa.Table) -> pa.Table:
        hashes, counts = _shard_hashes(binary(shard.column(text)))
        parts = ranges(hashes, n_ranges)
        return pa.table({
            "shard": pa.array([shard.column("shard")[0].as_py()] * len(parts), pa.int32()),
            "part": pa.array([k for k, _, _ in parts], pa.int32()),
            "hashes": pa.array([pack(hashes[a:b]) for _, a, b in parts], pa.binary()),
            "twice": pa.array([np.packbits(counts[a:b] > 1).tobytes() for _, a, b in parts], pa.binary()),
        })

    return send


def _answer(part: pa.Table) -> pa.Table:
    """For each shard's hashes of one range: a bit that tells whether the hash recurs anywhere."""
    sent = [unpack(h) for h in part.column("hashes").to_pylist()]
    twice = [np.unpackbits(np.frombuffer(t, np.uint8), count=len(h)) for t, h in zip(part.column("twice").to_pylist(), sent)]
    _, where, shards = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    recurs = shards > 1
    recurs[where[np.concatenate(twice) > 0]] = True
    cuts = np.cumsum([len(h) for h in sent])[:-1]
    bits = [np.packbits(x).tobytes() for x in np.split(recurs[where], cuts)]
    sizes = pa.array([len(h) for h in sent], pa.int32())
    return pa.table({"shard": part.column("shard"), "part": part.column("part"), "n": sizes, "recurs": pa.array(bits, pa.binary())})


def _runs(windows: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first word, end) of each run of true windows."""
    edges = np.flatnonzero(np.diff(np.r_[False, windows, False]))
    return ((a, b - 1 + WINDOW_WORDS) for a, b in edges.reshape(-1, 2).tolist())


def _pieces(first: int, end: int) -> Iterator[tuple[int, int]]:
    """A passage in pieces that overlap by all but one word of a window, so that none is shorter than a window."""
    step = PIECE_WORDS - (WINDOW_WORDS - 1)
    while end - first > PIECE_WORDS:
        yield first, first + PIECE_WORDS
        first += step
    yield first, end


def locate(texts: list[list[bytes]], passages: set[tuple[bytes, ...]]) -> list[np.ndarray]:
    """For each text, which words lie inside an occurrence of a passage.

    Each different word of the passages becomes one character, so that an automaton has
    one state per word. The passages are dealt over as many automata as bound their size.
    """
    inside = [np.zeros(len(t), bool) for t in texts]
    left = sorted(passages, key=len)
    while left:
        automaton, codes, size = ahocorasick.Automaton(), {}, 0
        while left and (not size or size + len(left[-1]) <= AUTOMATON_WORDS):
            passage = left.pop()
            size += len(passage)
            # Characters from 0x10000 on lie above those that stand for no text by themselves.
            automaton.add_word("".join(codes.setdefault(w, chr(0x10000 + len(codes))) for w in passage), len(passage))
        automaton.make_automaton()
        for text, marks in zip(texts, inside):
            ends = {}
            for end, length in automaton.iter("".join([codes.get(w, " ") for w in text])):
                if length > (ends.get(end) or 0):
                    ends[end] = length
            for end, length in ends.items():
                marks[end - length + 1 : end + 1] = True
    return inside


def _without_words(text: bytes, gone: np.ndarray) -> bytes:
    """Cut words out of a text, each with the white space after it."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.r_[False, ~gone, False])).reshape(-1, 2).tolist()
    return b"".join(text[starts[a] : starts[b]] for a, b in edges)


def _remove(text: str):
    """Remove from a shard's documents the passages that recur, given the answers for its hashes."""

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        raw = binary(docs.column(text))
        texts = [_split(t) for t in raw]
        windows = [window_hashes(t) for t in texts]
        hashes = np.unique(np.concatenate([np.empty(0, np.uint64), *windows]))
        answers = answers.sort_by("part")
        recurs = [np.unpackbits(np.frombuffer(r, np.uint8), count=n)
                  for r, n in zip(answers.column("recurs").to_pylist(), answers.column("n").to_pylist())]
        recurring = hashes[np.concatenate([np.empty(0, np.uint8), *recurs]) > 0]
        passages = set()
        if len(recurring):
            for found, own in zip(texts, windows):
                at = np.minimum(np.searchsorted(recurring, own), len(recurring) - 1)
                for run in _runs(recurring[at] == own):
                    passages.update(tuple(found[a:b]) for a, b in _pieces(*run))
        inside = locate(texts, passages)
        kept = [_without_words(t, gone) if gone.any() else t for t, gone in zip(raw, inside)]
        at = docs.column_names.index(text)
        out = docs.set_column(at, text, pa.array(kept, pa.binary()).cast(docs.schema.field(text).type))
        out = out.drop_columns(["shard"])
        out = out.append_column("n_words", pa.array([len(t) for t in texts], pa.int64()))
        return out.append_column("n_removed", pa.array([int(gone.sum()) for gone in inside], pa.int64()))

    return remove


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Cut recurring passages out of the texts, and add ``n_words`` (before) and ``n_removed``.

    A word is removed if a window of 35 words that covers it is found anywhere else,
    in the same document too; it goes with the white space after it, and the rest of
    the text stays as it was. Null, blank and shorter texts lose nothing. Input columns
    named like the results are replaced. Windows are told apart by 64-bit hashes.
    """
    docs, n = in_shards(without(docs, "n_words", "n_removed", "shard"), key, text, shard_bytes)
    asked = docs.groupBy("shard").applyInArrow(_send(text, -(-n // 2)), "shard int, part int, hashes binary, twice binary")
    answers = asked.groupBy("part").applyInArrow(_answer, "shard int, part int, n int, recurs binary")
    fields = [f for f in docs.schema.fields if f.name != "shard"]
    schema = T.StructType(fields).add("n_words", "long").add("n_removed", "long")
    return docs.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(_remove(text), schema)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document of the whole table recur in passages, and a digest of what is left."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256")
    )
