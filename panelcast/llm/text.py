"""What the corpus operators share: the definition of a word and small helpers on text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: bytes.translate table that lower-cases A-Z and nothing else.
LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words as BIGINT; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop input columns that a result is about to replace, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def text_bytes(df: DataFrame, text: str = "text") -> int:
    """Total size of a text column in bytes."""
    return df.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
