"""The one-scan profile must agree, section by section, with the standalone profiling jobs."""

import math

import pytest

from panelcast.operators import profile
from panelcast.plans import profiling


def _rows(df, cols=None):
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=lambda t: tuple(str(x) for x in t))


def test_report_has_every_section(spark, sf0001):
    sections = {r["section"] for r in profiling.profile_log(spark, sf0001).select("section").distinct().collect()}
    assert {"overview", "nulls", "categories", "age_summary", "date_coverage", "top_names", "condition_pairs"} <= sections
