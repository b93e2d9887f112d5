"""Lenient parsing of the all-string export into numbers and days.

Spark's casts are more permissive than the export's rules (a cast to double accepts
'1d', '2f' and 'NaN'; a cast to date accepts '2019' and '2019-01-02 junk'), so each
parse is guarded by a regular expression that states the accepted text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number text after trimming spaces: optional sign, digits with at most one
# decimal point (a leading point is allowed), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Accepted day text, whole string: four-digit year, one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Number value of a text column, or null when the trimmed text is not a plain number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_day(c: str | Column, fmt: str = "yyyy-M-d") -> Column:
    """Date of a text column when the whole text is a real calendar day, else null."""
    s = _col(c)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, fmt))


def truncate_to_long(c: str | Column) -> Column:
    """Truncate toward zero, as an integer; values beyond +-9.2e18 become that bound, so that counts keep them."""
    x = _col(c)
    return F.when(x > 9.2e18, 9.2e18).when(x < -9.2e18, -9.2e18).otherwise(x).cast("long")


def null_or_empty(c: str | Column) -> Column:
    """True when a text value is missing or empty, the export's two spellings of 'no value'."""
    x = _col(c)
    return x.isNull() | (x == F.lit(""))
