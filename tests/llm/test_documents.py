"""Operators on documents against plain restatements, on made-up rows with nulls, blanks, copies and a long text."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from panelcast.llm import (
    decontamination, language_model, mixing, quality_classifier, quality_rules, repeated_passages, simhash,
)
from tests.llm.brute import LOWER, groups, in_repeats, windows, words

UPPER = str.maketrans({c + 32: c for c in range(65, 91)})

SCHEMA = "doc_id long, text string, source string, n_words string, bits string, shard string, score string, size string"


def _texts():
    # Made-up words; the passages below are planted on purpose.
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, base, item = text(60), text(200), text(25)
    near = base.split(" ")
    near[100] = "changed"
    return item, [
        None, "", " \n\t ", "one", "One two\x0bTHREE", "wort " * 50, text(34), text(35),
        text(30) + "\n" + shared + "\n\n" + text(40), shared.upper(), text(10) + " " + shared, base, base, " ".join(near),
        text(50) + " " + item.translate(UPPER) + ". " + text(5), "!!! ### $$$ " * 30, "line a b\nline a b\n \nline a b\n" * 4,
        text(20_000), "a b   c", shared + " " + text(3) + " " + shared,
    ]


ITEM, TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like results hold text that results must replace; sources include a null."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "x", "x", "x", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_measurements(docs):
    for r in quality_rules.ledger(docs).collect():
        found = words(r["text"])
        lines = [x for x in (r["text"] or "").split("\n") if words(x)]
        assert r["n_words"] == len(found)
        assert r["word_chars"] == sum(map(len, found))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == sum(in_repeats(found, 8, windows(found, 8)))
        assert r["n_adjacent_repeats"] == sum(a == b for a, b in zip(found, found[1:]))
        assert bool(r["failed_rules"] & 1) == (len(found) < 20)


def test_ablation_counts_each_rule_alone(docs):
    rows = quality_rules.ledger(docs)
    masks = [r["failed_rules"] & quality_rules.policy_mask("base") for r in rows.select("failed_rules").collect()]
    got = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in quality_rules.ablation(rows, "base").collect()}
    assert got == {
        r.name: (sum(m & r.mask > 0 for m in masks), sum(m == r.mask for m in masks))
        for r in quality_rules.RULES if r.name in quality_rules.POLICIES["base"]
    }


@pytest.mark.parametrize("shard_bytes", [1 << 23, 2000])
def test_repeated_passages(docs, shard_bytes):
    counts = sum((windows(words(t), 35) for t in TEXTS), Counter())
    for r in repeated_passages.remove_repeated_passages(docs, shard_bytes=shard_bytes).collect():
        found = words(TEXTS[r["doc_id"]])
        marks = in_repeats(found, 35, counts)
        assert (r["n_words"], r["n_removed"]) == (len(found), sum(marks))
        assert words(r["text"]) == [w for w, gone in zip(found, marks) if not gone]
        assert any(marks) or r["text"] == TEXTS[r["doc_id"]]


def test_long_passages_are_cut_into_overlapping_pieces():
    pieces = list(repeated_passages._pieces(5, 5 + 3 * repeated_passages.PIECE_WORDS))
    assert pieces[0][0] == 5 and pieces[-1][1] == 5 + 3 * repeated_passages.PIECE_WORDS
    assert all(b - c == 34 for (_, b), (c, _) in zip(pieces, pieces[1:]))
    assert all(b - a >= 35 for a, b in pieces)


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([("a", ITEM), ("b", None), ("c", " ,. "), ("d", "changed"), ("e", ITEM)], "item_id string, text string")
    for blocks in (1 << 20, 100):
        got = {r["doc_id"]: r for r in decontamination.find_passages(docs, items, block_bytes=blocks).withColumn(
            "hit", decontamination.words_hit(F.col("spans"))).collect()}
        assert {i for i, r in got.items() if r["spans"]} == {13, 14}
        assert got[14]["items"] == ["a", "e"] and got[14]["hit"] == 25
        assert got[13]["items"] == ["d"] and got[13]["hit"] == 1
        assert got[0]["n_words"] == 0 and got[18]["n_words"] == 3


def test_wu_manber_finds_every_occurrence():
    rng = random.Random(1)
    text = "".join(rng.choice("ab") for _ in range(3000)).encode()
    patterns = {text[i : i + rng.randint(9, 14)] for i in range(0, 2900, 97)} | {b"abababababab"}
    expected = {(i, p) for p in patterns for i in range(len(text)) if text.startswith(p, i)}
    assert set(decontamination.WuManber(patterns).search(text)) == expected


def _fingerprint(text):
    found = words((text or "").translate(LOWER))
    size = min(4, len(found))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + size]), 42) for i in range(len(found) - size + 1)] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    prints = {i: _fingerprint(t) for i, t in enumerate(TEXTS)}
    expected = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["bits"] & (1 << 64) - 1 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == expected


def test_one_row_stays_of_each_group(spark):
    """Ids repeat and are missing; other columns keep their values, whatever their names."""
    a, b, c = "first text of five words", "another one that differs much", "third and last of them all"
    rows = [(2, a, "k"), (1, a, "l"), (1, a, "l"), (1, b, "m"), (None, a, "n"), (None, c, "o"), (None, c, "o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string").repartition(3)
    got = simhash.keep_one_of_each(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, a, "l"), (1, b, "m"), (None, c, "o")], key=str)


def test_kept_documents_are_unchanged(docs):
    got = {tuple(r) for r in quality_rules.keep(docs, "base").collect()}
    failed = {r["doc_id"] for r in quality_rules.ledger(docs).filter(~quality_rules.passes("base")).collect()}
    assert got == {tuple(r) for r in docs.collect() if r["doc_id"] not in failed}


def test_dense_groups_of_fingerprints(spark):
    """Chains and clouds of fingerprints, some only linked over others."""
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(25):
            values.add(x)
            for _ in range(rng.choice([1, 2, 4, 5])):
                x ^= 1 << rng.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    expected = groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    got = {r["bits"]: r["root"] for r in simhash.near_groups(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()}
    parts = lambda m: {frozenset(k for k in m if m[k] == root) for root in set(m.values())}
    assert parts(got) == parts(expected)


def test_mix_reaches_its_targets(docs):
    rows = mixing.copies(docs, [5, 2, 1]).collect()
    again = mixing.copies(docs.repartition(5), [5, 2, 1]).collect()
    assert {r["doc_id"]: r["copies"] for r in rows} == {r["doc_id"]: r["copies"] for r in again}
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for t, s in targets.values()) and all(0 <= r["copies"] <= 3 for r in rows)
    mixed = mixing.mix(docs, [5, 2, 1]).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in mixed} == {r["doc_id"]: r["copies"] for r in rows if r["copies"]}


def test_less_frequent_words_have_a_context_of_their_own(spark):
    # Made-up words of one ending and one count: half of them follow "alpha", the others "beta".
    pairs = [f"{before} {start}{i}zz" for before, start in (("alpha", "x"), ("beta", "y")) for i in range(40)]
    filler = " ".join(f"common{i}" for i in range(200))
    texts = [" ".join(random.Random(i).sample(pairs, 80)) for i in range(600)] + [filler] * 700
    asked = ["alpha x7zz", "alpha y7zz", "beta y7zz", "beta x7zz"]
    docs = spark.createDataFrame(list(enumerate(asked + texts)), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, F.col("doc_id") > 3).filter("doc_id < 4").collect()}
    assert score[0] > score[1] + 0.1 and score[2] > score[3] + 0.1


def test_words_of_a_class_share_its_probability():
    rng = np.random.default_rng(2)
    hashes, counts = rng.integers(0, 1 << 63, 900).astype(np.uint64), np.sort(rng.integers(2, 3000, 900))[::-1]
    size = len(language_model.BANDS) * language_model.ENDINGS
    tree = language_model.WordTree.of(hashes, counts, np.full(size, 10**6))
    group = language_model._band(counts) * language_model.ENDINGS + (hashes % np.uint64(language_model.ENDINGS)).astype(np.int64)
    words = language_model.WordVectors(tree, language_model.LogBilinear.start(np.full(256, 1 / 256)))
    words.weights = rng.normal(0, 1, words.weights.shape).astype(np.float32)
    # Each class's words with vectors, and one that stands for its others.
    held = np.unique(group)
    steps = np.c_[tree.steps(hashes, group, counts)[0], [tree.rest[held], np.full(len(held), -1)]]
    at = np.full(steps.shape[1], 5)
    assert np.bincount(np.r_[group, held], 10 ** words.scores(steps, at, at))[held] == pytest.approx(1, abs=1e-4)


def test_language_model_is_normalised_and_beats_word_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    held_out = F.col("doc_id") % 5 == 0
    rows = language_model.score_documents(docs.withColumn("held_out", held_out), ~F.col("held_out")).collect()
    tests = [r for r in rows if r["held_out"]]
    assert len(rows) == docs.count()
    assert sum(r["score"] for r in tests) > 0.95 * sum(r["base_score"] for r in tests)
    table = language_model.LogBilinear.start(np.full(256, 1 / 256)).table()
    assert (10 ** table.astype(float)).sum(-1) == pytest.approx(1, abs=1e-4)


def test_word_count_scores(docs):
    tokens = {i: words((t or "").translate(LOWER)) + ["\n"] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, t in tokens.items() if i % 2 for w in t)
    n = sum(counts.values())
    for r in language_model.score_documents(docs, F.col("doc_id") % 2 == 1, shard_bytes=20_000).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own))
        assert r["score"] < 0


def test_quality_classifier_on_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    rows = quality_classifier.score_quality(docs, labels.filter("doc_id % 3 <> 1")).collect()
    good = {r["doc_id"]: r["good"] for r in labels.filter("doc_id % 3 = 1").collect()}
    tests = [r for r in rows if r["doc_id"] in good]
    assert sum((r["score"] >= 0.5) == good[r["doc_id"]] for r in tests) >= 0.95 * len(tests)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.ledger(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert decontamination.find_passages(none, benchmark).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix(none, [5, 2, 1]).count() == 0
    assert language_model.score_documents(none, F.lit(True)).count() == 0
    assert quality_classifier.score_quality(none, none.select("doc_id", F.lit(True).alias("good"))).count() == 0
    assert {r["spans"] is not None and len(r["spans"]) for r in decontamination.find_passages(docs, benchmark).collect()} == {0}


def test_cleaned_digest_of_queries(spark, odd_dir):
    rows = repeated_passages.passages_removed(spark, odd_dir).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    whole = [r for r in rows if not r["n_removed"]]
    assert whole and all(r["kept_sha256"] == hashlib.sha256(" ".join(words(texts[r["doc_id"]])).encode()).hexdigest() for r in whole)
