"""Joins used by the star build and the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_lookup(rows: DataFrame, dim: DataFrame, on: list[str],
                     take: list[str]) -> DataFrame:
    """Left-join ``rows`` to ``dim`` on ``on`` with null equal to null.

    A plain equi-join drops rows whose key has a null part; ``<=>`` keeps
    them and still plans as a hash or sort-merge join.
    """
    renamed = dim.select(*[F.col(c).alias(f"_dim_{c}") for c in on], *take)
    cond = reduce(lambda a, b: a & b,
                  [rows[c].eqNullSafe(renamed[f"_dim_{c}"]) for c in on])
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[f"_dim_{c}" for c in on])


def calendar_join(rows: DataFrame, calendar: DataFrame, on: str = "date_key",
                  how: str = "inner") -> DataFrame:
    """Join to a calendar dimension, broadcasting it.

    A calendar holds at most one row per day of its span (a few thousand
    rows for decades), so its size is bounded regardless of the fact table.
    """
    return rows.join(F.broadcast(calendar), on=on, how=how)
