"""Comparing a stored table with the same table built anew, row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _differs(field: T.StructField, tolerance: float) -> Column:
    a, b = F.col(f"a.{field.name}"), F.col(f"b.{field.name}")
    equal = a.eqNullSafe(b)
    if isinstance(field.dataType, T.NumericType):
        equal = equal | F.coalesce(F.abs(a - b) <= tolerance, F.lit(False))
    return ~equal


def compare_rows(rebuilt: DataFrame, saved: DataFrame, keys: list[str], tolerance: float = 1e-9) -> DataFrame:
    """Per key: 'same', 'changed', 'missing' (only rebuilt) or 'extra' (only saved), and the changed columns.

    Nulls equal each other and nothing else; numbers are equal within the tolerance. Exact
    repeated rows count once. ``changed_columns`` is comma-joined in alphabetical order,
    and null unless the status is 'changed'.
    """
    a = rebuilt.distinct().withColumn("here", F.lit(True)).alias("a")
    b = saved.select(*rebuilt.columns).distinct().withColumn("here", F.lit(True)).alias("b")
    fields = sorted((f for f in rebuilt.schema.fields if f.name not in keys), key=lambda f: f.name)
    changed = F.concat_ws(",", *[F.when(_differs(f, tolerance), F.lit(f.name)) for f in fields])
    status = (
        F.when(F.col("b.here").isNull(), "missing").when(F.col("a.here").isNull(), "extra")
        .when(changed != "", "changed").otherwise("same")
    )
    return a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys], "full_outer").select(
        *[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys],
        status.alias("status"),
        F.when(status == "changed", changed).alias("changed_columns"),
    )
