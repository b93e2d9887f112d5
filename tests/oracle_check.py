"""Comparing a Spark job's rows with a DuckDB statement over the same Parquet tables."""

import math

import duckdb

TABLES = ("checkins", "user_days", "feature_rows", "feature_notes", "events", "customer", "nation")


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if v is not None and not isinstance(v, (int, bool, str)) and hasattr(v, "__float__"):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def _close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    return a == b


def assert_same(df, con, sql, rel=1e-6):
    """Same columns, same row count and the same rows (as multisets, within a float tolerance)."""
    s_rows = [tuple(r) for r in df.collect()]
    rel_ = con.execute(sql)
    d_cols = [d[0] for d in rel_.description]
    d_rows = [tuple(r) for r in rel_.fetchall()]
    assert df.columns == d_cols
    assert len(s_rows) == len(d_rows)
    for a, b in zip(sorted(s_rows, key=_key), sorted(d_rows, key=_key)):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
