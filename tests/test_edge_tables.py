"""Constant columns in several partitions, and modelling rows without a train or test side or without any change."""

import os

import pytest
from pyspark.sql import functions as F
from panelcast.plans import change, modelling
from panelcast.sources.io import read_feature_rows


@pytest.fixture(scope="module")
def store(spark, sf0001, tmp_path_factory):
    def save(change_rows):
        folder = str(tmp_path_factory.mktemp("rows"))
        change_rows(read_feature_rows(spark, sf0001)).write.parquet(os.path.join(folder, "feature_rows.parquet"))
        return folder

    return save


def test_without_train_rows(spark, store):
    folder = store(lambda df: df.filter("date >= '2019-01-01'"))
    sweep = modelling.ridge_alpha_sweep(spark, folder).collect()
    assert len(sweep) == 7 and not any(r["best"] for r in sweep)
    assert [r["gap"] for r in modelling.overfit_gap(spark, folder).collect()] == [None] * 3


def test_tomorrow_always_equals_today(spark, store):
    folder = store(lambda df: df.withColumn("target", F.col("sym_mean")))
    assert modelling.skill_vs_baseline(spark, folder).first()["improvement_pct"] is None
    skill = change.change_skill(spark, folder).first()
    assert skill["pct_better"] is None and skill["test_r2"] is None
    assert change.level_vs_change(spark, folder).first()["pct_below_floor"] is None
