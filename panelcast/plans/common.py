"""Shared preparation of modelling rows for the modelling, screening and report jobs."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.operators import features, linear, validation
from panelcast.session import materialise, scratch_path
from panelcast.sources.io import json_report, read_feature_rows, read_panel

LOG = logging.getLogger(__name__)


def saved_rows(spark: SparkSession, data_dir: str, cutoff: _dt.date = spec.CUTOFF, name: str = "feature_rows") -> DataFrame:
    """Saved modelling rows with split, sym_trend, log1p_sym_count, delta and direction."""
    return features.add_derived(read_feature_rows(spark, data_dir, name), cutoff)


def panel_rows(spark: SparkSession, data_dir: str, cutoff: _dt.date = spec.CUTOFF, keep=("sex", "country")) -> DataFrame:
    """Modelling rows rebuilt from the stored panel, with derived columns, materialised once.

    The rows come out of a shuffle and a window over the panel; jobs read them several
    times, so they are written once to the checkpoint folder rather than recomputed for
    every pass.
    """
    rows = features.modelling_rows(read_panel(spark, data_dir), cutoff, keep=tuple(keep))
    return materialise(features.add_derived(rows, cutoff), "modelling-rows")


def train_test(rows: DataFrame, cutoff: _dt.date = spec.CUTOFF) -> tuple[DataFrame, DataFrame]:
    return features.train_rows(rows, cutoff), features.test_rows(rows, cutoff)


def train_with_folds(train: DataFrame, k: int = spec.N_FOLDS) -> DataFrame:
    """Training rows with their person-grouped fold, materialised once.

    Cross-validation reads these rows several times (medians, moments, scores), so
    they are written to the cluster's checkpoint folder: later passes read the
    stored rows instead of redoing the fold assignment, and lineage stays short.
    """
    return materialise(validation.with_folds(train, validation.group_folds(train, "user_id", k)), "train-folds")


def scored(rows: DataFrame, fit: linear.LinearFit, label: str = "target") -> DataFrame:
    """Rows with the model's prediction and resid = label - prediction."""
    pred = fit.prediction()
    return rows.withColumn("prediction", pred).withColumn("resid", F.col(label) - pred)


def output_folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """Where a job stores what it produces: the caller's folder, or a new one under the checkpoint folder."""
    return out_dir or scratch_path(spark, name)


def report_counts(spark: SparkSession, counts: dict, path: str) -> None:
    """Log a job's counts and store them as a JSON report."""
    LOG.info("%s: %s", path, counts)
    json_report(spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "name string, n bigint").coalesce(1), path)
