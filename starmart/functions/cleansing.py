"""Cleansing of raw string values: mixed-format dates and junk-tolerant numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shapes of the two date formats in the feed: month/day/year with slashes and
# day-month-year with dashes; one- or two-digit day and month, four-digit year.
SLASH_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DASH_DATE_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mixed_date(c: Column | str) -> Column:
    """Parse a raw date whose separator decides the format.

    ``1/2/2011`` (slashes) is month/day/year, ``1-2-2011`` (dashes) is
    day-month-year. Any other shape (ISO dates, blanks, both separators,
    padding spaces) and impossible dates such as ``2/30/2020`` give null.
    The shape test keeps each parse to one format, and ``try_to_date`` turns
    impossible calendar dates into null instead of failing the job.
    """
    c = _col(c)
    return (F.when(c.rlike(SLASH_DATE_SHAPE), F.try_to_date(c, "M/d/yyyy"))
            .when(c.rlike(DASH_DATE_SHAPE), F.try_to_date(c, "d-M-yyyy")))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """A plain signed decimal number (exponent allowed) or null.

    Thousands separators, currency signs, words, empty strings and values
    that overflow the type become null.
    """
    return _col(c).try_cast(T.DecimalType(precision, scale))


def to_whole_int(c: Column | str) -> Column:
    """A whole number (``3`` or ``3.0``) as an int; fractions, words and overflow give null."""
    d = _col(c).try_cast(T.DecimalType(38, 18))
    return F.when(d == F.floor(d), d.try_cast(T.IntegerType()))
