"""Pre-aggregating facts by a dimension key before joining the dimension.

Reports group facts by dimension attributes (category, segment, market...).
Joining first would shuffle every fact row to meet a dimension that grows
with the warehouse. Summing the facts by the join key first (with map-side
partial aggregation) shrinks the fact side to at most one row per key per
partition before any exchange, and a hot key collapses to one row per task.
The dimension join then sees one row per key, and the report groups those.

Sums and counts re-aggregate exactly; a dimension row present twice still
doubles the sums, as a join of raw facts would. Distinct order counts are
not additive across keys, so for those the rollup keeps ``order_id`` in the
grouping and the report counts distinct values after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partial measures kept by a rollup; reports pick what they need and Catalyst
# prunes the rest from the aggregate.
_PARTIALS = {
    "p_sales": lambda: F.sum("sales"),
    "p_profit": lambda: F.sum("profit"),
    "p_units": lambda: F.sum("quantity"),
    "p_shipping": lambda: F.sum("shipping_cost"),
    "p_discount": lambda: F.sum("discount"),
    "p_discount_n": lambda: F.count("discount"),
    "p_shipping_n": lambda: F.count("shipping_cost"),
    "p_lines": lambda: F.count(F.lit(1)),
}


def fact_rollup(fact: DataFrame, key: str, with_orders: bool = False) -> DataFrame:
    """Partial sums of the fact measures per ``key`` (and ``order_id`` if asked)."""
    keys = [key, "order_id"] if with_orders else [key]
    return fact.groupBy(*keys).agg(*[make().alias(name) for name, make in _PARTIALS.items()])


# Final measures over rolled-up rows, cast to the types of a one-level sum.
def total_sales() -> Column:
    return F.sum("p_sales").cast(T.DecimalType(22, 4))


def total_profit() -> Column:
    return F.sum("p_profit").cast(T.DecimalType(22, 4))


def total_units() -> Column:
    return F.sum("p_units").cast(T.LongType())


def total_shipping() -> Column:
    return F.sum("p_shipping").cast(T.DecimalType(20, 4))


def discount_sum() -> Column:
    return F.sum("p_discount")


def discount_count() -> Column:
    return F.sum("p_discount_n")


def shipping_count() -> Column:
    return F.sum("p_shipping_n")


def distinct_orders() -> Column:
    return F.count_distinct("order_id")
