"""Stored text files and the nested profile. Texts with quotes and line breaks are made up."""

import glob
import gzip

import pytest

from panelcast.plans import modelling, profiling
from panelcast.sources.io import read_checkins, read_table, write_table


def test_text_files_keep_every_value(spark, scratch):
    rows = [(1, None, None, 0.1 + 0.2), (2, "", 'a "b", \\', -0.0), (3, " x ", "two\r\nlines\n", 1e-300), (4, "NA", "ü", float("nan"))]
    df = spark.createDataFrame(rows, "k long, a string, b string, v double")
    got = write_table(df, f"{scratch}/t", fmt="csv", order_by=["k"], compression="gzip")
    assert got.schema == df.schema and repr([tuple(r) for r in got.orderBy("k").collect()]) == repr(rows)
    assert repr(read_table(spark, f"{scratch}/t", df.schema, "csv").orderBy("k").collect()) == repr(got.orderBy("k").collect())


def test_train_and_test_have_headers(spark, sf0001, scratch):
    modelling.make_feature_splits(spark, sf0001, out_dir=f"{scratch}/out")
    for split in ("train", "test"):
        with gzip.open(glob.glob(f"{scratch}/out/{split}/*.csv.gz")[0], "rt") as f:
            assert f.readline().startswith("user_id,date,target,sym_mean,lag1_sym")


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_nested_profile_holds_each_jobs_result(spark, request, which):
    data = request.getfixturevalue(which)
    got = profiling.nested_profile_json(spark, data).collect()
    assert len(got) == 1
    for name, _, fields, single in profiling.DOCUMENT:
        names = [f.split()[0] for f in fields.split(", ")]
        expected = [tuple(r) for r in getattr(profiling, name)(spark, data).select(*names).collect()]
        found = [tuple(got[0][name])] if single else [tuple(r) for r in got[0][name]]
        assert found == sorted(found, key=lambda r: [str(v).encode() if isinstance(v, str) else v for v in r[:2]][: 2 if name in ("category_counts", "top_names_by_type") else 1])
        close = lambda rows: sorted([tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows], key=str)
        assert close(found) == close(expected), name


def test_profile_of_an_empty_log(spark, sf0001):
    row = profiling.profile_document(read_checkins(spark, sf0001).limit(0)).first()
    assert tuple(row["log_overview"]) == (0, 0, 0) and row["top_names_by_type"] == [] and row["monthly_volume"] == []
