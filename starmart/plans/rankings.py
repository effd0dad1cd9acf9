"""Customers ranked by what they bring in, and products followed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.keys import with_dense_key
from starmart.operators.lookup import calendar_join
from starmart.session import stored

MONEY = T.DecimalType(22, 4)
# Runs of neighbouring ranks that are summed apart, whatever the number of customers.
RUNS = 1_000


def _total(column: str) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)


def customer_value_deciles(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """All customers with facts by profit, best first, with their tenth and the profit up to them.

    ``position`` runs from 1 without gaps, ties by customer key. ``decile`` 1 holds the most
    profitable; sizes differ by one at most, larger ones first. Positions come from a
    range-partitioned sort, and the running profit from sums of at most 1,000 runs of
    neighbours, so no task sees all customers.
    """
    sums = fact.groupBy("customer_key").agg(_total("sales").alias("total_sales"), _total("profit").alias("total_profit"))
    known = sums.join(customer.select("customer_key", "customer_name", "segment"), "customer_key")
    ranked = stored(with_dense_key(known, "position", [F.col("total_profit").desc(), F.col("customer_key")]), "ranked")
    count = ranked.count()
    size, larger = divmod(count, 10)
    place = F.col("position") - 1
    decile = F.when(place < larger * (size + 1), F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - larger * (size + 1)) / max(size, 1))) + 1

    run = F.floor(place / (count // RUNS + 1))
    runs = ranked.groupBy(run.alias("run")).agg(F.sum("total_profit").alias("profit"))
    before = runs.select("run", F.coalesce(F.sum("profit").over(
        Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = F.sum("total_profit").over(Window.partitionBy("run").orderBy("position"))
    return (ranked.withColumn("run", run).withColumn("inside", inside).join(F.broadcast(before), "run")
            .select("customer_key", "customer_name", "segment", "total_sales", "total_profit", "position",
                    decile.cast("int").alias("decile"), (F.col("before") + F.col("inside")).cast(MONEY).alias("running_profit")))


CUSTOMER_VALUE_DECILES_SQL = """
WITH c AS (SELECT c.customer_key, c.customer_name, c.segment, CAST(COALESCE(SUM(f.sales), 0) AS DECIMAL(22,4)) AS total_sales,
                  CAST(COALESCE(SUM(f.profit), 0) AS DECIMAL(22,4)) AS total_profit
           FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key GROUP BY ALL)
SELECT *, CAST(ROW_NUMBER() OVER w AS BIGINT) AS position, CAST(NTILE(10) OVER w AS INTEGER) AS decile,
       CAST(SUM(total_profit) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(22,4)) AS running_profit
FROM c WINDOW w AS (ORDER BY total_profit DESC, customer_key)
"""


def moving_product_sales(fact: DataFrame, product: DataFrame, calendar: DataFrame, days: int = 28) -> DataFrame:
    """Each product's sales on a day, in the 28 days up to it and in the 28 days before those.

    One row per product and day with facts. Periods count calendar days, so days without
    sales take their place in them. Facts are summed by version and day before anything is
    joined; the windows hold at most one row per day, also for a product with a tenth of all
    sales.
    """
    per_version = fact.groupBy("product_key", "date_key").agg(F.sum("sales").alias("sales"))
    per_day = (calendar_join(per_version, calendar.select("date_key", "full_date"))
               .join(product.select("product_key", "product_id"), "product_key")
               .groupBy("product_id", "full_date").agg(_total("sales").alias("sales")))
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("full_date"))

    def period(first: int, last: int) -> F.Column:
        return F.coalesce(F.sum("sales").over(by_day.rangeBetween(first, last)), F.lit(0)).cast(MONEY)

    return per_day.select("product_id", "full_date", "sales", period(1 - days, 0).alias(f"sales_{days}_days"),
                          period(1 - 2 * days, -days).alias(f"sales_{days}_days_before"))


MOVING_PRODUCT_SALES_SQL = """
WITH d AS (SELECT p.product_id, c.full_date, CAST(COALESCE(SUM(f.sales), 0) AS DECIMAL(22,4)) AS sales
           FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
           JOIN wh_calendar c ON f.date_key = c.date_key GROUP BY ALL)
SELECT a.product_id, a.full_date, a.sales,
       CAST(COALESCE(SUM(b.sales) FILTER (WHERE a.full_date - b.full_date < 28), 0) AS DECIMAL(22,4)) AS sales_28_days,
       CAST(COALESCE(SUM(b.sales) FILTER (WHERE a.full_date - b.full_date >= 28), 0) AS DECIMAL(22,4)) AS sales_28_days_before
FROM d a JOIN d b ON a.product_id = b.product_id AND b.full_date <= a.full_date AND a.full_date - b.full_date < 56
GROUP BY ALL
"""
