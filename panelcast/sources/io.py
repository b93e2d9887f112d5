"""Reading and writing the project's tables.

Every reader takes an explicit schema: the raw export is all strings (only an empty
field is null, so the country code 'NA' survives), the panel and the modelling rows
are typed. Between stages tables are Parquet; CSV is offered for interchange.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import spec
from panelcast.session import materialise
from panelcast.sources.quoted_text import read_quoted_csv

CHECKIN_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in spec.RAW_COLUMNS]
)
RAW_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in spec.RAW_COLUMNS])

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("sym_count", T.LongType(), False),
        T.StructField("sym_mean", T.DoubleType(), True),
        T.StructField("sym_max", T.DoubleType(), True),
        T.StructField("cond_count", T.LongType(), False),
        T.StructField("cond_mean", T.DoubleType(), True),
        T.StructField("treat_count", T.LongType(), False),
        T.StructField("food_count", T.LongType(), False),
        T.StructField("tag_count", T.LongType(), False),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in spec.PANEL_WEATHER_ORDER]
    + [
        T.StructField("age", T.DoubleType(), True),
        T.StructField("sex", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

_LONGS = {"sym_count", "treat_count", "food_count", "tag_count"}
FEATURE_ROWS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType(), False), T.StructField("date", T.DateType(), False)]
    + [
        T.StructField(c, T.LongType() if c in _LONGS else T.DoubleType(), True)
        for c in spec.FEATURE_ROW_COLUMNS[2:-1]
    ]
    + [T.StructField("dow", T.IntegerType(), True)]
)

FEATURE_NOTES_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType(), False),
        T.StructField("block", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # Parquet carries its own types; selecting by the declared schema keeps column
    # order and types fixed no matter how the file was written.
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_checkins(spark: SparkSession, data_dir: str, name: str = "checkins") -> DataFrame:
    """A raw check-in log as stored: seq plus nine nullable strings."""
    return _read_typed(spark, table_path(data_dir, name), CHECKIN_SCHEMA)


def read_panel(spark: SparkSession, data_dir: str, name: str = "user_days") -> DataFrame:
    """A stored daily panel, one row per person and day."""
    return _read_typed(spark, table_path(data_dir, name), PANEL_SCHEMA)


def read_feature_rows(spark: SparkSession, data_dir: str, name: str = "feature_rows") -> DataFrame:
    """Saved modelling rows (train and test together) with their typed schema."""
    return _read_typed(spark, table_path(data_dir, name), FEATURE_ROWS_SCHEMA)


def read_feature_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glossary of model inputs."""
    return _read_typed(spark, table_path(data_dir, "feature_notes"), FEATURE_NOTES_SCHEMA)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV export: nine text columns, and ``seq``, the record's place in the export from 1.

    Quoted fields may hold commas, doubled quotes and line breaks. Only an empty field is
    null. Several files are read in the order of their names, large ones by many tasks.
    """
    return read_quoted_csv(spark, path, RAW_CSV_SCHEMA, "seq")


#: Text files with a header in which only an empty field is null; an empty text is a pair of quotes.
_CSV = {"header": True, "quote": '"', "escape": '"'}
_CSV_OUT = _CSV | {"nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: On reading, an empty field and a pair of quotes differ only if null has a sign of its own.
_CSV_IN = _CSV | {"nullValue": "\0", "emptyValue": "", "multiLine": True}


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table (Parquet, or comma-separated text with a header, compressed or not) with a declared schema."""
    if fmt == "csv":
        return spark.read.options(**_CSV_IN).schema(schema).csv(path)
    return _read_typed(spark, path, schema)


def write_table(
    df: DataFrame,
    path: str,
    columns: list[str] | None = None,
    fmt: str = "parquet",
    order_by: list[str] | None = None,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a new table and return a reader of it; a path that exists already is an error.

    Ordering by range partitioning keeps the sort distributed: each task sorts its own key
    range, and the files read back in key order. The rows are stored first, because finding
    the ranges would otherwise compute them a second time.
    """
    out = df.select(*columns) if columns else df
    if order_by:
        out = materialise(out, "unordered").repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    w = out.write.partitionBy(partition_by) if partition_by else out.write
    w.format(fmt).options(**(_CSV_OUT if fmt == "csv" else {}), **({"compression": compression} if compression else {})).save(path)
    return read_table(df.sparkSession, path, out.schema, fmt).select(*out.columns)


def json_report(df: DataFrame, path: str) -> DataFrame:
    """Write a report as JSON lines to a new path and read it back with the same schema."""
    df.write.json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
