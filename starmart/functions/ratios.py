"""Ratios of aggregates.

Rounded ratios are computed in decimal: ``round`` on a decimal rounds half
away from zero, and dividing two decimals of scale 4 keeps at least 12
fractional digits, so a round to one or two places starts from the exact
ratio. Unrounded ratios are divided in double. A zero or null divisor gives
null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)


def pct(num: Column, den: Column) -> Column:
    """Unrounded ``100 * num / den`` as a double; null when den is null or 0.

    ``100 * num`` is exact in decimal; the division is done in double, whose
    result is within an ulp or so of the exact ratio (a decimal quotient
    would first be cut to 12 places).
    """
    return F.try_divide((F.lit(100) * num).cast(T.DoubleType()), den.cast(T.DoubleType()))


def pct_rounded(num: Column, den: Column, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero, as a double."""
    return F.round(_ratio(F.lit(100) * num, den), places).cast(T.DoubleType())


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero, as a double."""
    return F.round(_ratio(num, den), places).cast(T.DoubleType())


def mean_pct_rounded(total: Column, count: Column, places: int = 2) -> Column:
    """100 times a mean given as sum and count, rounded from the exact value.

    ``avg`` of a decimal keeps only a few extra digits, so the mean is taken
    as sum / count instead.
    """
    return F.round(_ratio(F.lit(100) * total, count.cast(T.DecimalType(20, 0))),
                   places).cast(T.DoubleType())
