"""Licence detection against a plain restatement, on made-up texts around well-known notices."""

import re

from pyspark.sql import functions as F

from panelcast.llm import license_scan
from panelcast.llm.license_rules import PHRASES, SIGNATURES
from tests.llm.brute import LOWER

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTICE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"

TEXTS = [
    None, "", " .,\n", "word", "Released under the MIT License.", "UNDER the\tMIT-license under the mit license",
    "Licensed under the Apache License, Version 2.0.", "licensed under cc by-nc 4.0. CC BY-NC-SA", "Übung mit. Licht mit, Lizenz",
    "This work is licensed under the GNU General Public License, version 3.", "All rights reserved.", NOTICE, NOTICE + ", version 3",
    "SPDX-License-Identifier: GPL-2.0-or-later", "the BSD 3-clause license; BSD license", "ünder the mit license é" * 3,
    "under the mit license " * 3000 + "word " * 30_000, "apache license version 20", "creative commons attribution noncommercial license",
]


LABELS = {
    4: "mit", 6: "apache-2", 7: "cc-by-nc,cc-by-nc-sa", 8: "", 9: "gpl-3", 10: "all-rights-reserved", 11: "gpl", 13: "gpl-2", 17: "apache",
}


def _brute(text):
    found = WORD.findall((text or "").translate(LOWER))
    joined, hits = " " + " ".join(found) + " ", []
    for s in SIGNATURES:
        for m in re.finditer(f" (?:{s.pattern})(?= )", joined):
            first = joined.count(" ", 0, m.start())
            hits.append((first, first + m[0].count(" ") - 1, s))
    kept = [
        (a, b, s) for a, b, s in hits
        if s.pinned or not any(
            c <= a and b <= d and t.priority <= s.priority and (-(d - c), t.priority, t.label) < (-(b - a), s.priority, s.label)
            for c, d, t in hits
        )
    ]
    return len(found), {(a, b, s.label) for a, b, s in kept}


def test_detections(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(4)
    for r in license_scan.scan(docs).withColumn("labels", license_scan.labels(F.col("detections"))).collect():
        assert r["labels"] == LABELS.get(r["doc_id"], r["labels"])
        if len(r["text"] or "") < 10_000:
            assert (r["n_words"], {(d["first"], d["last"], d["label"]) for d in r["detections"]}) == _brute(r["text"]), r["text"]
        else:
            assert sum(d["pinned"] for d in r["detections"]) == 3000 and r["n_words"] == 42_000


def test_job(spark, sf0001):
    import pandas as pd

    docs = pd.read_parquet(f"{sf0001}/documents.parquet").set_index("doc_id")["text"]
    rows = license_scan.document_licenses(spark, sf0001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs.index)
    for r in rows:
        found = WORD.findall((docs[r["doc_id"]] or "").translate(LOWER))
        at = [(i, p.label) for p in PHRASES for n in [len(p.pattern.split())] for i in range(len(found)) if found[i : i + n] == p.pattern.split()]
        places = [i for i, _ in at]
        assert (r["n_words"], r["n_base"]) == (len(found), len(at))
        assert (r["first_word"], r["last_word"]) == ((min(places), max(places)) if at else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in at}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
        assert (r["score"] > 0) == (r["labels"] != "")


def test_patterns_bound_their_matches():
    assert not [s for s in SIGNATURES if re.search(r"[*+{]", s.pattern)]
