"""Quoted records against Python's csv reader, with files cut into many parts. All values are made up."""

import csv
import io
import os
import random

import pytest

from panelcast import spec
from panelcast.sources.io import RAW_CSV_SCHEMA, read_event_log
from panelcast.sources.quoted_text import read_quoted_csv

VALUES = [None, "NA", "a,b", 'say "hi"', "two\nlines", "cr\r\nlf", "\n\n", '"', '""\n"', " spaced ", "back\\slash", "ünï", "x" * 300, "\\", "a\n" * 40]


def _write(folder, files, end):
    rng = random.Random(6)
    expected = []
    for name, n in files:
        out = io.StringIO()
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(spec.RAW_COLUMNS)
        rows = [[rng.choice(VALUES) for _ in spec.RAW_COLUMNS] for _ in range(n)]
        writer.writerows(rows)
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            f.write(out.getvalue())
        expected += [tuple(r) for r in rows]
    return expected


@pytest.mark.parametrize("part_bytes", ["128m", "700"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_across_parts(spark, scratch, part_bytes, end):
    rows = _write(scratch, [("b.csv", 120), ("a.csv", 1), ("c.csv", 0), ("d.csv", 60)], end)
    rows = rows[120:121] + rows[:120] + rows[121:]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "1" if part_bytes == "700" else old[1])
        got = read_event_log(spark, scratch).orderBy("seq").collect()
        parts = spark.read.text(scratch).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old[0])
        spark.conf.set("spark.sql.files.openCostInBytes", old[1])
    assert part_bytes != "700" or parts > 50
    assert [r["seq"] for r in got] == list(range(1, len(rows) + 1))
    assert [tuple(r)[1:] for r in got] == rows


def test_only_a_header(spark, scratch):
    _write(scratch, [("a.csv", 0)], "\n")
    assert read_quoted_csv(spark, scratch, RAW_CSV_SCHEMA).collect() == []
