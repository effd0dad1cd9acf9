"""A stored cube of sales and order counts by year, market, segment and category.

The store has one cell per month, market, segment and category, with exact lines and sales
and a sketch of the cell's order ids. Sketches merge, so the distinct orders of any selection
of cells follow from the store, without adding orders up that several cells share and without
reading facts again. A load writes the months of its facts; the others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookup import calendar_join
from starmart.plans.incremental import order_month
from starmart.sources.monthly import MONTH, MonthlyTables

CUBE = "order_cube"
DIMENSIONS = ["year", "market", "segment", "category"]
# Two to this power registers a sketch: a standard error of 0.4 %; small counts are exact.
SKETCH_BITS = 16


def cube_cells(fact: DataFrame, customer: DataFrame, product: DataFrame, calendar: DataFrame) -> DataFrame:
    """The cells of ``fact``; facts without a calendar day, customer or product version drop out."""
    placed = (calendar_join(fact.select("date_key", "customer_key", "product_key", "order_id", "sales"),
                            calendar.select("date_key", "year"))
              .join(product.select("product_key", "category"), "product_key")
              .join(customer.select("customer_key", "market", "segment"), "customer_key"))
    return placed.groupBy(order_month(F.col("date_key")).alias(MONTH), *DIMENSIONS).agg(
        F.count("*").alias("lines"), F.sum("sales").alias("sales"),
        F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"))


def add_to_cube(store: MonthlyTables, load_id: str, cells: DataFrame) -> None:
    """Publish ``cells``, which hold all facts of their months, unless this load was applied before."""
    if load_id not in store.loads:
        store.write(CUBE, cells)
        store.publish(load_id)


def _measures() -> list[Column]:
    return [F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,4)").alias("sales"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("orders")), F.lit(0)).alias("orders")]


def selection_totals(cells: DataFrame, **values: list) -> DataFrame:
    """Lines, sales and orders of the given values, such as ``year=[2022, 2023], market=["EU"]``.

    ``None`` among the values stands for a missing one.
    """
    for name, wanted in values.items():
        given = F.col(name).isin([v for v in wanted if v is not None])
        cells = cells.where(given | F.col(name).isNull() if None in wanted else given)
    return cells.agg(*_measures())


def order_count_cube(cells: DataFrame) -> DataFrame:
    """One row for every choice of dimensions and every combination of their values in the store.

    ``kept`` names the chosen dimensions; the others are null. Months are merged into years
    first, so what is counted in 16 ways is bounded by the dimensions, not by the facts.
    """
    yearly = cells.groupBy(*DIMENSIONS).agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"), F.hll_union_agg("orders").alias("orders"))
    kept = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    return (yearly.cube(*DIMENSIONS).agg(kept.alias("kept"), *_measures())
            .select("kept", *DIMENSIONS, "lines", "sales", "orders"))
