"""Importance resampling against a plain restatement, on made-up rows with nulls, blanks, ties and very long words."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from panelcast.llm import importance
from panelcast.llm.crc import span_crcs
from tests.llm.brute import LOWER

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_crcs_of_spans():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 200_000, dtype=np.uint8)
    sizes = np.r_[np.arange(300), 4095, 4096, 4097, 100_000, rng.integers(1, 20, 500)]
    starts = rng.integers(0, len(data) - sizes)
    assert span_crcs(data, starts, sizes).tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, sizes)]
    assert span_crcs(data, [], []).tolist() == []


def _features(text, longest):
    found = WORD.findall((text or "").translate(LOWER))
    return [" ".join(found[i : i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1)], len(found)


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_scores_and_ranks(spark, longest):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcXYZé7") for _ in range(rng.randint(1, 6)))
    vocabulary = [word() for _ in range(200)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    texts = [None, "", " .,\n", "one", "x" * 70_000, text(20_000), "same text " * 15] + [text(rng.randint(10, 60)) for _ in range(60)]
    rows = [(i if i != 9 else None, t, "x") for i, t in enumerate(texts)] + [(6, "same text " * 15, "x")]
    target = [text(30), None, "one", ""]
    counts = lambda ts: Counter(zlib.crc32(f.encode()) % 10_000 for t in ts for f in _features(t, longest)[0])
    s, t = counts([r[1] for r in rows]), counts(target)
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    expected = []
    for key, body, _ in rows:
        found, n_words = _features(body, longest)
        weight = sum(gain(zlib.crc32(f.encode()) % 10_000) for f in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        expected.append((key, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, Rank string").repartition(5)
    scored = importance.importance_scores(docs, spark.createDataFrame([(x,) for x in target], "text string"), longest=longest)
    got = importance.draw(scored.drop("text"), 30).collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted([tuple(r)[:5] for r in got], key=key) == sorted(expected, key=key)
    fit = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = sorted((r["rank"], r["doc_id"]) for r in got if r["rank"] is not None)
    assert drawn == [(i + 1, r[0]) for i, r in enumerate(fit[: len(fit) * 30 // 100])]


def test_nothing_to_draw_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw(importance.importance_scores(none, none).drop("text"), 10).collect() == []
