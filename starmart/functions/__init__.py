"""Column expressions built from Spark's own functions, so they stay in generated code."""

from starmart.functions.cleansing import parse_mixed_date, to_decimal, to_whole_int
from starmart.functions.ratios import pct, pct_rounded, mean_pct_rounded, rounded_ratio

__all__ = [
    "parse_mixed_date", "to_decimal", "to_whole_int",
    "pct", "pct_rounded", "mean_pct_rounded", "rounded_ratio",
]
