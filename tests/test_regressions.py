"""Behaviour at sizes and in file layouts that the small stored tables don't reach."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from panelcast.functions.bins import equal_width_bin
from panelcast.functions.parse import parse_number
from panelcast.operators import profile
from panelcast.operators.crossprod import pairwise_correlation


def test_number_text_with_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("3\n",), (" 3 ",)], "v string")
    assert [r[0] for r in rows.select(parse_number("v")).collect()] == [None, 3.0]


def test_local_session_without_a_checkpoint_folder_gets_one():
    code = "from panelcast.session import build_session, checkpoint_root as c; s = build_session('local[1]'); assert c(s) and c(s)"
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)


def test_ages_beyond_the_long_range_count_and_missing_ones_do_not(spark):
    log = spark.createDataFrame([("1e30",), ("-1e30",), ("40",), (None,), ("old",)], "age string")
    assert tuple(profile.age_range_violations(log).first()) == (1, 1, 1)


def test_correlation_of_columns_with_a_small_spread(spark):
    df = spark.range(100).select((F.lit(1e9) + F.col("id") * 1e-3).alias("a"), F.col("id").alias("b"), F.lit(3.3).alias("c"))
    r = {(x["a"], x["b"]): x["r"] for x in pairwise_correlation(df, ["a", "b", "c"]).collect()}
    assert abs(r["a", "b"] - 1) < 1e-6 and r["a", "c"] is None and r["c", "c"] is None


def test_bins_agree_with_their_edges(spark):
    lo, hi, k = 0.0, 4.0, 20
    w = (hi - lo) / k
    df = spark.createDataFrame([(i / 10,) for i in range(41)], "v double")
    for v, b in df.select("v", equal_width_bin("v", lo, hi, k)).collect():
        assert lo + b * w <= v and (v < lo + (b + 1) * w or b == k - 1)
