"""Audits of stored tables: do they still equal what their source gives today?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast import spec
from panelcast.operators.compare import compare_rows
from panelcast.operators.features import modelling_rows
from panelcast.operators.panel import daily_panel
from panelcast.plans.common import output_folder, report_counts
from panelcast.session import materialise
from panelcast.sources.io import read_checkins, read_feature_rows, read_panel

KEYS = ["user_id", "date"]


def stored_panel_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Person-days on which the stored cohort panel and the cohort's log disagree."""
    rebuilt = daily_panel(read_checkins(spark, data_dir, "cohort_checkins"))
    return _disagreements(rebuilt, read_panel(spark, data_dir, "cohort_days"), out_dir)


def feature_rows_from_panel_equivalence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Modelling rows on which the saved cohort rows and the stored cohort panel disagree."""
    rebuilt = modelling_rows(read_panel(spark, data_dir, "cohort_days")).select(*spec.FEATURE_ROW_COLUMNS)
    return _disagreements(rebuilt, read_feature_rows(spark, data_dir, "cohort_rows"), out_dir)


def _disagreements(rebuilt: DataFrame, saved: DataFrame, out_dir: str | None) -> DataFrame:
    """Rows that differ; how many agree, are missing, extra and changed is stored under ``out_dir``."""
    spark = rebuilt.sparkSession
    compared = materialise(compare_rows(rebuilt, saved, KEYS), "compared")
    counts = dict.fromkeys(("same", "missing", "extra", "changed"), 0) | dict(compared.groupBy("status").count().collect())
    report_counts(spark, counts, f"{output_folder(spark, 'audit', out_dir)}/agreement")
    return compared.filter("status <> 'same'")
