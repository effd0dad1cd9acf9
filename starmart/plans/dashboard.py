"""Datasets behind the sales dashboard, as DataFrames over a loaded warehouse.

Measures: ``sales``, ``profit`` and ``units`` are sums of non-null values,
``orders`` and ``customers`` are distinct counts of ``order_id`` and
``customer_key``, and ``margin_pct`` is ``100 * profit / sales`` unrounded,
null when sales are null or zero. As in the reports, facts are rolled up by
the dimension key before a growing dimension is joined, and the calendar is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import pct
from starmart.operators import rollup as R
from starmart.operators.lookup import calendar_join
from starmart.plans.reports import current_versions
from starmart.plans.sql_helpers import plain_pct

DEC = T.DecimalType(22, 4)


def _asc(cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def _by_product(fact, product, current_only=True, with_orders=False):
    dims = current_versions(product) if current_only else product
    dims = dims.select("product_key", "product_name", "category", "sub_category")
    return R.fact_rollup(fact, "product_key", with_orders).join(dims, "product_key")


def _by_customer(fact, customer, with_orders=False):
    dims = customer.select("customer_key", "customer_name", "segment", "state", "country",
                           "market", "region")
    return R.fact_rollup(fact, "customer_key", with_orders).join(dims, "customer_key")


def _sales():
    return R.total_sales().alias("sales")


def _profit():
    return R.total_profit().alias("profit")


def _units():
    return R.total_units().alias("units")


def _with_margin(df):
    return df.withColumn("margin_pct", pct(F.col("profit"), F.col("sales")))


# --- headline figures ------------------------------------------------------

def overview_kpis(fact: DataFrame) -> DataFrame:
    """One row: total sales, total profit, orders, unrounded margin, customers."""
    out = fact.agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"),
                   F.count_distinct("order_id").alias("total_orders"),
                   F.count_distinct("customer_key").alias("customers"))
    return out.select("total_sales", "total_profit", "total_orders",
                      pct(F.col("total_profit"), F.col("total_sales")).alias("margin_pct"),
                      "customers")


OVERVIEW_KPIS_SQL = f"""
SELECT CAST(SUM(sales) AS DECIMAL(22,4)) AS total_sales,
       CAST(SUM(profit) AS DECIMAL(22,4)) AS total_profit,
       COUNT(DISTINCT order_id) AS total_orders,
       {plain_pct('SUM(profit)', 'SUM(sales)')} AS margin_pct,
       COUNT(DISTINCT customer_key) AS customers
FROM wh_fact
"""


def approx_distinct(col: str, lg_k: int) -> F.Column:
    """Estimated distinct count from a mergeable HyperLogLog sketch.

    ``hll_sketch_agg`` keeps a compact binary sketch per group that merges
    across partitions, so no distinct values are shuffled. With ``lg_k`` 16
    (65,536 buckets) the relative standard error is about 0.4%, and small
    cardinalities are counted from exact hash coupons.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_overview_kpis(fact: DataFrame, lg_k: int = 16) -> DataFrame:
    """Headline figures with estimated distinct orders and customers.

    Sums and margin stay exact; the two distinct counts come from sketches,
    whose 0.4% standard error keeps the allowed 2% at five standard errors.
    """
    out = fact.agg(F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"),
                   approx_distinct("order_id", lg_k).alias("orders_estimate"),
                   approx_distinct("customer_key", lg_k).alias("customers_estimate"))
    return out.select("total_sales", "total_profit",
                      pct(F.col("total_profit"), F.col("total_sales")).alias("margin_pct"),
                      F.col("orders_estimate").cast("bigint"),
                      F.col("customers_estimate").cast("bigint"))


# --- calendar-based --------------------------------------------------------

def _dated(fact, calendar, cols):
    """Facts summed per day, joined to the calendar attributes ``cols``."""
    return calendar_join(R.fact_rollup(fact, "date_key"), calendar.select("date_key", *cols))


def yearly_trend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales and profit per year."""
    return (_dated(fact, calendar, ["year"]).groupBy("year")
            .agg(_sales(), _profit())
            .orderBy("year"))


YEARLY_TREND_SQL = """
SELECT c.year, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit
FROM wh_fact f JOIN wh_calendar c ON f.date_key = c.date_key
GROUP BY c.year ORDER BY c.year
"""


def quarterly_sales(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales per year and quarter, in time order."""
    return (_dated(fact, calendar, ["year", "quarter"]).groupBy("year", "quarter")
            .agg(_sales()).orderBy("year", "quarter"))


QUARTERLY_SALES_SQL = """
SELECT c.year, c.quarter, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales
FROM wh_fact f JOIN wh_calendar c ON f.date_key = c.date_key
GROUP BY c.year, c.quarter ORDER BY c.year, c.quarter
"""


def month_seasonality(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales per calendar month with all years pooled."""
    return (_dated(fact, calendar, ["month_name", "month"]).groupBy("month_name", "month")
            .agg(_sales()).orderBy("month"))


MONTH_SEASONALITY_SQL = """
SELECT c.month_name, c.month, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales
FROM wh_fact f JOIN wh_calendar c ON f.date_key = c.date_key
GROUP BY c.month_name, c.month ORDER BY c.month
"""


def year_quarter_pivot(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Year by quarter sales matrix; quarters without sales stay null.

    The pivot lists its four values, so it needs no pass to discover them
    and always yields the same columns.
    """
    piv = (_dated(fact, calendar, ["year", "quarter"]).groupBy("year")
           .pivot("quarter", [1, 2, 3, 4]).agg(F.sum("p_sales")))
    return piv.select("year", *[F.col(str(q)).cast(DEC).alias(f"q{q}") for q in (1, 2, 3, 4)]
                      ).orderBy("year")


YEAR_QUARTER_PIVOT_SQL = """
SELECT c.year,
       CAST(SUM(CASE WHEN c.quarter = 1 THEN f.sales END) AS DECIMAL(22,4)) AS q1,
       CAST(SUM(CASE WHEN c.quarter = 2 THEN f.sales END) AS DECIMAL(22,4)) AS q2,
       CAST(SUM(CASE WHEN c.quarter = 3 THEN f.sales END) AS DECIMAL(22,4)) AS q3,
       CAST(SUM(CASE WHEN c.quarter = 4 THEN f.sales END) AS DECIMAL(22,4)) AS q4
FROM wh_fact f JOIN wh_calendar c ON f.date_key = c.date_key
GROUP BY c.year ORDER BY c.year
"""


def ship_mode_mix(fact: DataFrame) -> DataFrame:
    """Orders and sales per ship mode, from the fact table alone."""
    return (fact.groupBy("ship_mode")
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("sales"))
            .orderBy(F.col("orders").desc(), F.col("ship_mode").asc_nulls_last()))


SHIP_MODE_MIX_SQL = """
SELECT ship_mode, COUNT(DISTINCT order_id) AS orders, CAST(SUM(sales) AS DECIMAL(22,4)) AS sales
FROM wh_fact GROUP BY ship_mode
"""


# --- product-based ---------------------------------------------------------

def top_n_products(fact: DataFrame, product: DataFrame, n: int = 15) -> DataFrame:
    """The top ``n`` current-version product groups by sales."""
    keys = ["product_name", "sub_category", "category"]
    g = _by_product(fact, product).groupBy(*keys).agg(_sales(), _profit(), _units())
    return g.orderBy(F.col("sales").desc_nulls_last(), *_asc(keys)).limit(n)


TOP_N_PRODUCTS_SQL = """
SELECT p.product_name, p.sub_category, p.category,
       CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales, CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit,
       CAST(SUM(f.quantity) AS BIGINT) AS units
FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
WHERE p.is_current
GROUP BY p.product_name, p.sub_category, p.category
ORDER BY sales DESC NULLS LAST, p.product_name NULLS LAST, p.sub_category NULLS LAST,
         p.category NULLS LAST
LIMIT 15
"""


def category_margin(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Sales, profit and margin per category over all versions, expired ones included."""
    g = _by_product(fact, product, current_only=False).groupBy("category").agg(
        _sales(), _profit())
    return _with_margin(g).orderBy(F.col("margin_pct").desc_nulls_last(),
                                   F.col("category").asc_nulls_last())


CATEGORY_MARGIN_SQL = f"""
SELECT p.category, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit,
       {plain_pct('SUM(f.profit)', 'SUM(f.sales)')} AS margin_pct
FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
GROUP BY p.category
"""


def category_tree(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Sales and profit per category and sub-category of current versions."""
    return _by_product(fact, product).groupBy("category", "sub_category").agg(
        _sales(), _profit())


CATEGORY_TREE_SQL = """
SELECT p.category, p.sub_category, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit
FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
WHERE p.is_current
GROUP BY p.category, p.sub_category
"""


def subcategory_performance(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Sales, profit and units per sub-category and category of current versions."""
    return _by_product(fact, product).groupBy("sub_category", "category").agg(
        _sales(), _profit(), _units())


SUBCATEGORY_PERFORMANCE_SQL = """
SELECT p.sub_category, p.category, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit, CAST(SUM(f.quantity) AS BIGINT) AS units
FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
WHERE p.is_current
GROUP BY p.sub_category, p.category
"""


def worst_products(fact: DataFrame, product: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` loss-making current-version product groups with the lowest profit."""
    keys = ["product_name", "category", "sub_category"]
    g = _with_margin(_by_product(fact, product).groupBy(*keys).agg(_sales(), _profit(), _units()))
    return (g.where(F.col("profit") < 0)
            .orderBy(F.col("profit").asc(), *_asc(keys)).limit(n))


WORST_PRODUCTS_SQL = f"""
SELECT p.product_name, p.category, p.sub_category,
       CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales, CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit,
       CAST(SUM(f.quantity) AS BIGINT) AS units,
       {plain_pct('SUM(f.profit)', 'SUM(f.sales)')} AS margin_pct
FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
WHERE p.is_current
GROUP BY p.product_name, p.category, p.sub_category
HAVING SUM(f.profit) < 0
ORDER BY profit, p.product_name NULLS LAST, p.category NULLS LAST, p.sub_category NULLS LAST
LIMIT 25
"""


def category_rollup(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Category subtotals over the category tree, with a sales-weighted profit value.

    Leaves are the category tree rows (``color_value`` = profit). Each
    category's parent row sums its leaves and weights the leaves' profit by
    their sales. The parents are computed from the leaves, which hold one
    row per sub-category, so this step never touches the facts again.
    """
    leaves = category_tree(fact, product)
    both = F.col("sales").isNotNull() & F.col("profit").isNotNull()
    # Money scaled to whole units of 1/10000 makes every product and sum
    # exact, so the value does not depend on how rows were partitioned.
    sales_units = (F.col("sales") * 10000).cast(T.DecimalType(38, 0))
    profit_units = (F.col("profit") * 10000).cast(T.DecimalType(38, 0))
    parents = leaves.groupBy("category").agg(
        F.sum("sales").cast(DEC).alias("sales"), F.sum("profit").cast(DEC).alias("profit"),
        F.sum(F.when(both, sales_units * profit_units)).alias("_weighted"),
        F.sum(F.when(both, sales_units)).alias("_weight"))
    color = F.try_divide(F.col("_weighted").cast("double"), F.col("_weight").cast("double")) / 10000
    parent_rows = parents.select(
        F.lit("category").alias("level"), "category",
        F.lit(None).cast("string").alias("sub_category"), "sales", "profit",
        color.alias("color_value"))
    leaf_rows = leaves.select(
        F.lit("sub_category").alias("level"), "category", "sub_category", "sales", "profit",
        F.col("profit").cast("double").alias("color_value"))
    return leaf_rows.unionByName(parent_rows)


CATEGORY_ROLLUP_SQL = """
WITH leaves AS (
  SELECT p.category, p.sub_category, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales,
         CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit
  FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
  WHERE p.is_current
  GROUP BY p.category, p.sub_category)
SELECT 'sub_category' AS level, category, sub_category, sales, profit,
       CAST(profit AS DOUBLE) AS color_value
FROM leaves
UNION ALL
SELECT 'category', category, NULL, CAST(SUM(sales) AS DECIMAL(22,4)),
       CAST(SUM(profit) AS DECIMAL(22,4)),
       CAST(SUM(CASE WHEN sales IS NOT NULL AND profit IS NOT NULL
                     THEN CAST(sales * 10000 AS HUGEINT) * CAST(profit * 10000 AS HUGEINT) END)
            AS DOUBLE)
       / NULLIF(CAST(SUM(CASE WHEN sales IS NOT NULL AND profit IS NOT NULL
                              THEN CAST(sales * 10000 AS HUGEINT) END) AS DOUBLE), 0) / 10000
FROM leaves GROUP BY category
"""


def approx_sales_quantiles_by_category(fact: DataFrame, product: DataFrame,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    partial aggregation runs before the shuffle and a hot category never
    gathers its lines in one task. With ``accuracy`` 10000 the rank error is
    at most n / 10000, well inside 1% of the group size; every returned
    value is a sales value of the group.
    """
    lines = fact.select("product_key", "sales").join(
        product.select("product_key", "category"), "product_key")
    g = lines.groupBy("category").agg(
        F.count("sales").alias("n_lines"),
        F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy).alias("q"))
    dec = T.DecimalType(12, 4)
    return g.select("category", "n_lines", F.col("q")[0].cast(dec).alias("p50"),
                    F.col("q")[1].cast(dec).alias("p90"), F.col("q")[2].cast(dec).alias("p99"))


# --- customer-based --------------------------------------------------------

def market_sales(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Sales per market, largest first."""
    return (_by_customer(fact, customer).groupBy("market").agg(_sales())
            .orderBy(F.col("sales").desc_nulls_last(), F.col("market").asc_nulls_last()))


MARKET_SALES_SQL = """
SELECT c.market, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
GROUP BY c.market
"""


def market_share(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Each market's sales and unrounded share of all markets' sales.

    The total is a window over the per-market rows (one row per market), so
    the single partition it needs holds a handful of rows.
    """
    per_market = market_sales(fact, customer)
    total = F.sum("sales").over(Window.partitionBy())
    return per_market.select("market", "sales", pct(F.col("sales"), total).alias("share_pct"))


MARKET_SHARE_SQL = """
WITH m AS (
  SELECT c.market, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales
  FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
  GROUP BY c.market)
SELECT market, sales, CAST(100 * sales / NULLIF(SUM(sales) OVER (), 0) AS DOUBLE) AS share_pct
FROM m
"""


def segment_overview(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Sales, profit, orders, customers and unrounded margin per segment."""
    g = _by_customer(fact, customer, with_orders=True).groupBy("segment").agg(
        _sales(), _profit(), R.distinct_orders().alias("orders"),
        F.count_distinct("customer_key").alias("customers"))
    return (_with_margin(g).select("segment", "sales", "profit", "orders", "customers",
                                   "margin_pct")
            .orderBy(F.col("sales").desc_nulls_last(), F.col("segment").asc_nulls_last()))


SEGMENT_OVERVIEW_SQL = f"""
SELECT c.segment, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit,
       COUNT(DISTINCT f.order_id) AS orders, COUNT(DISTINCT f.customer_key) AS customers,
       {plain_pct('SUM(f.profit)', 'SUM(f.sales)')} AS margin_pct
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
GROUP BY c.segment
"""


def top_n_customers(fact: DataFrame, customer: DataFrame, n: int = 20) -> DataFrame:
    """The top ``n`` customer groups (name, segment, market) by profit."""
    keys = ["customer_name", "segment", "market"]
    g = _by_customer(fact, customer, with_orders=True).groupBy(*keys).agg(
        _sales(), _profit(), R.distinct_orders().alias("orders"))
    return g.orderBy(F.col("profit").desc_nulls_last(), *_asc(keys)).limit(n)


TOP_N_CUSTOMERS_SQL = """
SELECT c.customer_name, c.segment, c.market, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit, COUNT(DISTINCT f.order_id) AS orders
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_name, c.segment, c.market
ORDER BY profit DESC NULLS LAST, c.customer_name NULLS LAST, c.segment NULLS LAST,
         c.market NULLS LAST
LIMIT 20
"""


def region_performance(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Sales and profit per region name, pooled across markets."""
    return (_by_customer(fact, customer).groupBy("region").agg(_sales(), _profit())
            .orderBy(F.col("sales").desc_nulls_last(), F.col("region").asc_nulls_last()))


REGION_PERFORMANCE_SQL = """
SELECT c.region, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
GROUP BY c.region
"""


def top_countries(fact: DataFrame, customer: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` countries with the highest sales, with their profit."""
    g = _by_customer(fact, customer).groupBy("country").agg(_sales(), _profit())
    return g.orderBy(F.col("sales").desc_nulls_last(), F.col("country").asc_nulls_last()).limit(n)


TOP_COUNTRIES_SQL = """
SELECT c.country, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
GROUP BY c.country
ORDER BY sales DESC NULLS LAST, c.country NULLS LAST
LIMIT 20
"""


def segment_market_sales(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Sales per customer segment and market (long form)."""
    return _by_customer(fact, customer).groupBy("segment", "market").agg(_sales())


SEGMENT_MARKET_SALES_SQL = """
SELECT c.segment, c.market, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
GROUP BY c.segment, c.market
"""

# The market columns of the segment-by-market matrix.
PIVOT_MARKETS = ["APAC", "EMEA", "LATAM", "NA"]


def segment_market_pivot(fact: DataFrame, customer: DataFrame,
                         markets: list[str] = PIVOT_MARKETS) -> DataFrame:
    """Segment by market sales matrix; empty cells are zero."""
    rows = _by_customer(fact, customer).where(F.col("market").isin(markets))
    piv = rows.groupBy("segment").pivot("market", markets).agg(R.total_sales())
    zero = F.lit(0).cast(DEC)
    return piv.select("segment", *[F.coalesce(F.col(m).cast(DEC), zero).alias(m)
                                   for m in markets])


SEGMENT_MARKET_PIVOT_SQL = """
SELECT c.segment,
       COALESCE(CAST(SUM(CASE WHEN c.market = 'APAC' THEN f.sales END) AS DECIMAL(22,4)), 0) AS "APAC",
       COALESCE(CAST(SUM(CASE WHEN c.market = 'EMEA' THEN f.sales END) AS DECIMAL(22,4)), 0) AS "EMEA",
       COALESCE(CAST(SUM(CASE WHEN c.market = 'LATAM' THEN f.sales END) AS DECIMAL(22,4)), 0) AS "LATAM",
       COALESCE(CAST(SUM(CASE WHEN c.market = 'NA' THEN f.sales END) AS DECIMAL(22,4)), 0) AS "NA"
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
WHERE c.market IN ('APAC', 'EMEA', 'LATAM', 'NA')
GROUP BY c.segment
"""


def approx_customers_by_market_year(fact: DataFrame, customer: DataFrame,
                                    calendar: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per market and year.

    One sketch per group (``lg_k`` 14: about 0.8% standard error) avoids
    shuffling distinct customer keys; it counts groups of under 100
    customers exactly.
    """
    keyed = calendar_join(fact.select("date_key", "customer_key"),
                          calendar.select("date_key", "year"))
    return (keyed.join(customer.select("customer_key", "market"), "customer_key")
            .groupBy("market", "year")
            .agg(approx_distinct("customer_key", lg_k).alias("customers_estimate")))
