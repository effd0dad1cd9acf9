"""The ten analytic reports and the three example history queries over a loaded warehouse.

Inputs are the warehouse tables as DataFrames: ``fact`` (fact_orders),
``customer`` (dim_customer), ``product`` (dim_product_scd2) and ``calendar``
(dim_date). The calendar is broadcast (its size is bounded by its date span);
customer and product dimensions grow with the warehouse, so facts are first
rolled up by the join key (see ``operators.rollup``) and adaptive execution
picks the join strategy from measured sizes.

Conventions shared by the reports: sums skip nulls and are null when every
value is null; ``total_orders`` counts distinct non-null order ids; ratios
are rounded half away from zero from the exact value and are null when the
divisor is null or zero; null group values sort last.

Reports restricted to current product versions drop sales made under expired
versions, and they group by product name, so different product ids sharing
a name merge. Their totals therefore do not add up to the overall figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import mean_pct_rounded, pct_rounded, rounded_ratio
from starmart.operators import rollup as R
from starmart.operators.lookup import calendar_join
from starmart.plans.sql_helpers import exact_round_ratio, staged_lines_sql

PRODUCT_GROUP = ["product_name", "category", "sub_category"]


def current_versions(product: DataFrame) -> DataFrame:
    """Open product versions: ``is_current`` true (false and null are left out)."""
    return product.where(F.col("is_current") == F.lit(True))


def _asc(cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def _product_rollup(fact, product, with_orders=False, current_only=True):
    dims = current_versions(product) if current_only else product
    dims = dims.select("product_key", "product_name", "category", "sub_category")
    return R.fact_rollup(fact, "product_key", with_orders).join(dims, "product_key")


def _customer_rollup(fact, customer, with_orders=False):
    dims = customer.select("customer_key", "customer_name", "segment", "state", "country",
                           "market", "region")
    return R.fact_rollup(fact, "customer_key", with_orders).join(dims, "customer_key")


def _margin():
    return pct_rounded(R.total_profit(), R.total_sales()).alias("profit_margin_pct")


def _avg_discount():
    return mean_pct_rounded(R.discount_sum(), R.discount_count()).alias("avg_discount_pct")


# --- sales_by_year ---------------------------------------------------------

def sales_by_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Yearly sales, profit, margin and distinct orders."""
    joined = calendar_join(R.fact_rollup(fact, "date_key", with_orders=True),
                           calendar.select("date_key", "year"))
    out = joined.groupBy("year").agg(
        R.total_sales().alias("total_sales"), R.total_profit().alias("total_profit"),
        R.distinct_orders().alias("total_orders"))
    return out.select(
        "year", "total_sales", "total_profit",
        pct_rounded(F.col("total_profit"), F.col("total_sales")).alias("profit_margin_pct"),
        "total_orders").orderBy("year")


SALES_BY_YEAR_SQL = f"""
SELECT c.year, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS total_sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS total_profit,
       {exact_round_ratio('SUM(f.profit)', 'SUM(f.sales)', 2, mult=100)} AS profit_margin_pct,
       COUNT(DISTINCT f.order_id) AS total_orders
FROM wh_fact f JOIN wh_calendar c ON f.date_key = c.date_key
GROUP BY c.year ORDER BY c.year
"""


# --- top_products ----------------------------------------------------------

def top_products(fact: DataFrame, product: DataFrame, n: int = 10) -> DataFrame:
    """The best-selling product groups of current versions (top ``n`` by sales)."""
    g = _product_rollup(fact, product).groupBy(*PRODUCT_GROUP).agg(
        R.total_sales().alias("total_sales"), R.total_profit().alias("total_profit"),
        R.total_units().alias("units_sold"), _margin())
    return g.orderBy(F.col("total_sales").desc_nulls_last(), *_asc(PRODUCT_GROUP)).limit(n)


TOP_PRODUCTS_SQL = f"""
SELECT p.product_name, p.category, p.sub_category,
       CAST(SUM(f.sales) AS DECIMAL(22,4)) AS total_sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS total_profit,
       CAST(SUM(f.quantity) AS BIGINT) AS units_sold,
       {exact_round_ratio('SUM(f.profit)', 'SUM(f.sales)', 2, mult=100)} AS profit_margin_pct
FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
WHERE p.is_current
GROUP BY p.product_name, p.category, p.sub_category
ORDER BY total_sales DESC NULLS LAST, p.product_name NULLS LAST, p.category NULLS LAST,
         p.sub_category NULLS LAST
LIMIT 10
"""


# --- category_breakdown ----------------------------------------------------

def category_breakdown(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Sales, profit, units, discount and margin per category and sub-category."""
    g = _product_rollup(fact, product).groupBy("category", "sub_category").agg(
        R.total_sales().alias("total_sales"), R.total_profit().alias("total_profit"),
        R.total_units().alias("units_sold"), _avg_discount(), _margin())
    return g.orderBy(F.col("category").asc_nulls_last(), F.col("total_sales").desc_nulls_last(),
                     F.col("sub_category").asc_nulls_last())


CATEGORY_BREAKDOWN_SQL = f"""
SELECT p.category, p.sub_category,
       CAST(SUM(f.sales) AS DECIMAL(22,4)) AS total_sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS total_profit,
       CAST(SUM(f.quantity) AS BIGINT) AS units_sold,
       {exact_round_ratio('SUM(f.discount)', 'COUNT(f.discount)', 2, den_scale=0, mult=100)}
           AS avg_discount_pct,
       {exact_round_ratio('SUM(f.profit)', 'SUM(f.sales)', 2, mult=100)} AS profit_margin_pct
FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
WHERE p.is_current
GROUP BY p.category, p.sub_category
"""


# --- changed_products ------------------------------------------------------

def changed_products(product: DataFrame) -> DataFrame:
    """Every version row of products with more than one row, with the count.

    The count is a window per product id, whose partitions hold one
    product's versions.
    """
    w = Window.partitionBy("product_id")
    out = product.withColumn("version_count", F.count(F.lit(1)).over(w))
    return (out.where(F.col("version_count") > 1)
            .select("product_id", "product_name", "category", "sub_category", "start_date",
                    "end_date", "is_current", "version_count")
            .orderBy(*_asc(["product_id", "start_date"])))


CHANGED_PRODUCTS_SQL = """
SELECT product_id, product_name, category, sub_category, start_date, end_date, is_current,
       version_count
FROM (SELECT *, COUNT(*) OVER (PARTITION BY product_id) AS version_count FROM wh_product)
WHERE version_count > 1
ORDER BY product_id, start_date NULLS LAST
"""


# --- segment_performance ---------------------------------------------------

def segment_performance(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Customers, orders, sales, profit, discount, margin and order value per segment."""
    g = _customer_rollup(fact, customer, with_orders=True).groupBy("segment").agg(
        F.count_distinct("customer_key").alias("customer_count"),
        R.distinct_orders().alias("total_orders"),
        R.total_sales().alias("total_sales"), R.total_profit().alias("total_profit"),
        _avg_discount(), _margin())
    return g.select(
        "segment", "customer_count", "total_orders", "total_sales", "total_profit",
        "avg_discount_pct", "profit_margin_pct",
        rounded_ratio(F.col("total_sales"), F.col("total_orders").cast("decimal(20,0)"), 2)
        .alias("avg_order_value")).orderBy(F.col("total_sales").desc_nulls_last())


SEGMENT_PERFORMANCE_SQL = f"""
SELECT c.segment, COUNT(DISTINCT f.customer_key) AS customer_count,
       COUNT(DISTINCT f.order_id) AS total_orders,
       CAST(SUM(f.sales) AS DECIMAL(22,4)) AS total_sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS total_profit,
       {exact_round_ratio('SUM(f.discount)', 'COUNT(f.discount)', 2, den_scale=0, mult=100)}
           AS avg_discount_pct,
       {exact_round_ratio('SUM(f.profit)', 'SUM(f.sales)', 2, mult=100)} AS profit_margin_pct,
       {exact_round_ratio('SUM(f.sales)', 'COUNT(DISTINCT f.order_id)', 2, den_scale=0)}
           AS avg_order_value
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
GROUP BY c.segment
"""


# --- monthly_trend ---------------------------------------------------------

def monthly_trend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly totals and the change in sales from the previous month with facts.

    The change is a ``lag`` over the monthly rows: one row per month, so the
    single-partition window is bounded by the date span.
    """
    joined = calendar_join(R.fact_rollup(fact, "date_key", with_orders=True),
                           calendar.select("date_key", "year", "month", "month_name"))
    g = joined.groupBy("year", "month", "month_name").agg(
        R.total_sales().alias("total_sales"), R.total_profit().alias("total_profit"),
        R.distinct_orders().alias("total_orders"))
    w = Window.orderBy("year", "month")
    return (g.withColumn("mom_sales_change",
                         F.col("total_sales") - F.lag("total_sales").over(w))
            .orderBy("year", "month"))


MONTHLY_TREND_SQL = """
SELECT year, month, month_name, total_sales, total_profit, total_orders,
       CAST(total_sales - LAG(total_sales) OVER (ORDER BY year, month) AS DECIMAL(23,4))
           AS mom_sales_change
FROM (SELECT c.year, c.month, c.month_name,
             CAST(SUM(f.sales) AS DECIMAL(22,4)) AS total_sales,
             CAST(SUM(f.profit) AS DECIMAL(22,4)) AS total_profit,
             COUNT(DISTINCT f.order_id) AS total_orders
      FROM wh_fact f JOIN wh_calendar c ON f.date_key = c.date_key
      GROUP BY c.year, c.month, c.month_name)
ORDER BY year, month
"""


# --- top_customers ---------------------------------------------------------

TOP_CUSTOMER_GROUP = ["customer_name", "segment", "state", "market", "region"]


def top_customers(fact: DataFrame, customer: DataFrame, n: int = 10) -> DataFrame:
    """The most profitable customers by name, segment, state, market and region."""
    g = _customer_rollup(fact, customer, with_orders=True).groupBy(*TOP_CUSTOMER_GROUP).agg(
        R.distinct_orders().alias("total_orders"),
        R.total_sales().alias("total_sales"), R.total_profit().alias("total_profit"),
        _margin())
    return g.orderBy(F.col("total_profit").desc_nulls_last(),
                     *_asc(TOP_CUSTOMER_GROUP)).limit(n)


TOP_CUSTOMERS_SQL = f"""
SELECT c.customer_name, c.segment, c.state, c.market, c.region,
       COUNT(DISTINCT f.order_id) AS total_orders,
       CAST(SUM(f.sales) AS DECIMAL(22,4)) AS total_sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS total_profit,
       {exact_round_ratio('SUM(f.profit)', 'SUM(f.sales)', 2, mult=100)} AS profit_margin_pct
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_name, c.segment, c.state, c.market, c.region
ORDER BY total_profit DESC NULLS LAST, c.customer_name NULLS LAST, c.segment NULLS LAST,
         c.state NULLS LAST, c.market NULLS LAST, c.region NULLS LAST
LIMIT 10
"""


# --- market_region_margin --------------------------------------------------

def market_region_margin(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Orders, sales, profit, shipping, discount and margin per market and region."""
    g = _customer_rollup(fact, customer, with_orders=True).groupBy("market", "region").agg(
        R.distinct_orders().alias("total_orders"),
        R.total_sales().alias("total_sales"), R.total_profit().alias("total_profit"),
        R.total_shipping().alias("total_shipping_cost"), _avg_discount(), _margin())
    return g.orderBy(F.col("profit_margin_pct").desc_nulls_last(), *_asc(["market", "region"]))


MARKET_REGION_MARGIN_SQL = f"""
SELECT c.market, c.region, COUNT(DISTINCT f.order_id) AS total_orders,
       CAST(SUM(f.sales) AS DECIMAL(22,4)) AS total_sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS total_profit,
       CAST(SUM(f.shipping_cost) AS DECIMAL(20,4)) AS total_shipping_cost,
       {exact_round_ratio('SUM(f.discount)', 'COUNT(f.discount)', 2, den_scale=0, mult=100)}
           AS avg_discount_pct,
       {exact_round_ratio('SUM(f.profit)', 'SUM(f.sales)', 2, mult=100)} AS profit_margin_pct
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key
GROUP BY c.market, c.region
"""


# --- ship_mode_analysis ----------------------------------------------------

def ship_mode_analysis(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders, sales, shipping cost and share, profit, cost per line and days to ship.

    The calendar plays two roles: the order day (inner join) and the ship
    day (left join). Days to ship is averaged over lines with both days,
    negative values included.
    """
    cal = calendar.select("date_key", "full_date")
    lines = calendar_join(fact.select("date_key", "ship_date_key", "ship_mode", "order_id",
                                      "sales", "shipping_cost", "profit"),
                          cal.withColumnRenamed("full_date", "order_day"))
    lines = calendar_join(
        lines,
        cal.select(F.col("date_key").alias("ship_date_key"), F.col("full_date").alias("ship_day")),
        on="ship_date_key", how="left")
    days = F.datediff("ship_day", "order_day")
    g = lines.groupBy("ship_mode").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("sales").alias("total_sales"),
        F.sum("shipping_cost").alias("total_shipping_cost"),
        F.sum("profit").alias("total_profit"),
        F.count("shipping_cost").alias("_ship_n"),
        F.sum(days).alias("_days"), F.count(days).alias("_days_n"))
    return g.select(
        "ship_mode", "total_orders", "total_sales", "total_shipping_cost",
        pct_rounded(F.col("total_shipping_cost"), F.col("total_sales"))
        .alias("shipping_cost_pct_of_sales"),
        "total_profit",
        rounded_ratio(F.col("total_shipping_cost"), F.col("_ship_n").cast("decimal(20,0)"), 2)
        .alias("avg_shipping_cost_per_order"),
        rounded_ratio(F.col("_days").cast("decimal(20,0)"), F.col("_days_n").cast("decimal(20,0)"),
                      1).alias("avg_days_to_ship"),
    ).orderBy(F.col("total_orders").desc(), F.col("ship_mode").asc_nulls_last())


SHIP_MODE_ANALYSIS_SQL = f"""
SELECT f.ship_mode, COUNT(DISTINCT f.order_id) AS total_orders,
       CAST(SUM(f.sales) AS DECIMAL(22,4)) AS total_sales,
       CAST(SUM(f.shipping_cost) AS DECIMAL(20,4)) AS total_shipping_cost,
       {exact_round_ratio('SUM(f.shipping_cost)', 'SUM(f.sales)', 2, mult=100)}
           AS shipping_cost_pct_of_sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS total_profit,
       {exact_round_ratio('SUM(f.shipping_cost)', 'COUNT(f.shipping_cost)', 2, den_scale=0)}
           AS avg_shipping_cost_per_order,
       {exact_round_ratio('SUM(s.full_date - o.full_date)', 'COUNT(s.full_date - o.full_date)', 1,
                          num_scale=0, den_scale=0)} AS avg_days_to_ship
FROM wh_fact f JOIN wh_calendar o ON f.date_key = o.date_key
LEFT JOIN wh_calendar s ON f.ship_date_key = s.date_key
GROUP BY f.ship_mode
"""


# --- loss_making_products --------------------------------------------------

def loss_making_products(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Every current-version product group with negative total profit, worst first."""
    g = _product_rollup(fact, product, with_orders=True).groupBy(*PRODUCT_GROUP).agg(
        R.distinct_orders().alias("total_orders"), R.total_sales().alias("total_sales"),
        R.total_units().alias("units_sold"), _avg_discount(),
        R.total_profit().alias("total_profit"))
    return (g.where(F.col("total_profit") < 0)
            .orderBy(F.col("total_profit").asc(), *_asc(PRODUCT_GROUP)))


LOSS_MAKING_PRODUCTS_SQL = f"""
SELECT p.product_name, p.category, p.sub_category,
       COUNT(DISTINCT f.order_id) AS total_orders,
       CAST(SUM(f.sales) AS DECIMAL(22,4)) AS total_sales,
       CAST(SUM(f.quantity) AS BIGINT) AS units_sold,
       {exact_round_ratio('SUM(f.discount)', 'COUNT(f.discount)', 2, den_scale=0, mult=100)}
           AS avg_discount_pct,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS total_profit
FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
WHERE p.is_current
GROUP BY p.product_name, p.category, p.sub_category
HAVING SUM(f.profit) < 0
"""


# --- history examples ------------------------------------------------------

def current_products(product: DataFrame) -> DataFrame:
    """All columns of the open product versions."""
    return current_versions(product).select(
        "product_key", "product_id", "product_name", "category", "sub_category",
        "start_date", "end_date", "is_current")


CURRENT_PRODUCTS_SQL = """
SELECT product_key, product_id, product_name, category, sub_category, start_date, end_date,
       is_current
FROM wh_product WHERE is_current
"""


def orders_as_sold(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Each fact line with the product name and category in effect when it was sold."""
    return fact.select("fact_key", "order_id", "product_key", "sales").join(
        product.select("product_key", "product_name", "category"), "product_key").select(
        "fact_key", "order_id", "product_name", "category", "sales")


ORDERS_AS_SOLD_SQL = """
SELECT f.fact_key, f.order_id, p.product_name, p.category, f.sales
FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
"""


def product_versions(product: DataFrame, product_id: str) -> DataFrame:
    """The version history of one product, by start date."""
    return (product.where(F.col("product_id") == F.lit(product_id))
            .select("product_name", "start_date", "end_date", "is_current")
            .orderBy(F.col("start_date").asc_nulls_last()))


PRODUCT_VERSIONS_SQL = """
SELECT product_name, start_date, end_date, is_current
FROM wh_product WHERE product_id = 'SKU-00000000'
ORDER BY start_date NULLS LAST
"""


def like_for_like_category_sales(fact: DataFrame, product: DataFrame, calendar: DataFrame) -> DataFrame:
    """Yearly sales and profit by the category products had when sold and by today's.

    Today's category is that of the product's current version (of several, the
    latest start); without one it is null. Facts are summed per product version
    and year before any product attribute is looked up.
    """
    sums = (calendar_join(fact.select("date_key", "product_key", "sales", "profit"),
                          calendar.select("date_key", "year"))
            .groupBy("year", "product_key").agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit")))
    current = (product.where("is_current").groupBy("product_id")
               .agg(F.max(F.struct("start_date", "product_key", "category", "sub_category")).alias("now")))
    sold = (sums.join(product.select("product_key", "product_id", "category", "sub_category"), "product_key")
            .join(current, "product_id", "left"))
    zero = F.lit(0).cast("decimal(22,4)")
    senses = F.array(
        F.struct("category", "sub_category", F.col("sales").alias("sales_as_sold"), F.col("profit").alias("profit_as_sold"),
                 F.lit(None).cast("decimal(22,4)").alias("sales_today"), F.lit(None).cast("decimal(22,4)").alias("profit_today")),
        F.struct(F.col("now.category").alias("category"), F.col("now.sub_category").alias("sub_category"),
                 F.lit(None).cast("decimal(22,4)").alias("sales_as_sold"), F.lit(None).cast("decimal(22,4)").alias("profit_as_sold"),
                 F.col("sales").alias("sales_today"), F.col("profit").alias("profit_today")))
    figures = ["sales_as_sold", "profit_as_sold", "sales_today", "profit_today"]
    return (sold.select("year", F.explode(senses).alias("s")).select("year", "s.*")
            .groupBy("year", "category", "sub_category")
            .agg(*[F.coalesce(F.sum(c).cast("decimal(22,4)"), zero).alias(c) for c in figures]))


LIKE_FOR_LIKE_CATEGORY_SALES_SQL = """
WITH now AS (SELECT product_id, category, sub_category FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY start_date DESC NULLS LAST, product_key DESC) AS n
  FROM wh_product WHERE is_current) WHERE n = 1),
f AS (SELECT d.year, p.category, p.sub_category, now.category AS category_now,
             now.sub_category AS sub_category_now, f.sales, f.profit
      FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key
      JOIN wh_calendar d ON f.date_key = d.date_key LEFT JOIN now ON p.product_id = now.product_id),
b AS (SELECT year, category, sub_category, sales AS s, profit AS p, NULL AS st, NULL AS pt FROM f
      UNION ALL SELECT year, category_now, sub_category_now, NULL, NULL, sales, profit FROM f)
SELECT year, category, sub_category, CAST(COALESCE(SUM(s), 0) AS DECIMAL(22,4)) AS sales_as_sold,
       CAST(COALESCE(SUM(p), 0) AS DECIMAL(22,4)) AS profit_as_sold,
       CAST(COALESCE(SUM(st), 0) AS DECIMAL(22,4)) AS sales_today,
       CAST(COALESCE(SUM(pt), 0) AS DECIMAL(22,4)) AS profit_today
FROM b GROUP BY ALL
"""


def _monthly_category_sales(fact: DataFrame, product: DataFrame) -> DataFrame:
    """(year, month, category, lines, sales); facts are summed per version before the category is looked up."""
    sums = (fact.where("date_key is not null")
            .groupBy(F.floor(F.col("date_key") / 100).cast("int").alias("yyyymm"), "product_key")
            .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales")))
    return (sums.join(product.select("product_key", "category"), "product_key", "left")
            .groupBy(F.floor(F.col("yyyymm") / 100).cast("smallint").alias("year"),
                     (F.col("yyyymm") % 100).cast("smallint").alias("month"), "category")
            .agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales")))


def restated_category_sales(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Monthly category sales in two publications of the warehouse, and what changed between them.

    One row per year, month and category with facts in either. A month changes because lines
    arrived late, and because late lines can move earlier sales to another product version and
    so to another category; the latter changes cancel out over all categories. Facts without
    an order date are left out; a fact without a version has no category.
    """
    sides = []
    for tables, now in ((earlier, False), (later, True)):
        side = _monthly_category_sales(tables["fact_orders"], tables["dim_product_scd2"])
        sides.append(side.withColumn("now", F.lit(now)))
    both = sides[0].unionByName(sides[1])

    def total(column: str, now: bool, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col(column))), F.lit(0)).cast(kind)

    out = both.groupBy("year", "month", "category").agg(
        total("lines", False, "bigint").alias("lines_then"), total("lines", True, "bigint").alias("lines_now"),
        total("sales", False, "decimal(22,4)").alias("sales_then"),
        total("sales", True, "decimal(22,4)").alias("sales_now"))
    return out.withColumn("change", (F.col("sales_now") - F.col("sales_then")).cast("decimal(23,4)"))


def _category_sales_until(day: str) -> str:
    """SQL for the category sales of the lines received up to a day.

    The version in effect on a line's order date has the product's attributes of that day.
    """
    return f"""
SELECT CAST(year(l.order_date) AS SMALLINT) AS year, CAST(month(l.order_date) AS SMALLINT) AS month,
       s.category, COUNT(*) AS lines, COALESCE(SUM(l.sales), 0) AS sales
FROM (SELECT * FROM lines WHERE received_at < DATE '{day}' + INTERVAL 1 DAY) l
LEFT JOIN (SELECT product_id, order_date,
                  FIRST(category ORDER BY product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST)
                      FILTER (WHERE category IS NOT NULL) AS category
           FROM lines WHERE received_at < DATE '{day}' + INTERVAL 1 DAY GROUP BY ALL) s
  ON l.product_id = s.product_id AND l.order_date = s.order_date
WHERE l.order_date IS NOT NULL GROUP BY ALL"""


RESTATED_CATEGORY_SALES_SQL = f"""
WITH lines AS ({staged_lines_sql(', received_at')}),
a AS ({_category_sales_until('2023-12-31')}), b AS ({_category_sales_until('2024-12-31')})
SELECT COALESCE(a.year, b.year) AS year, COALESCE(a.month, b.month) AS month,
       COALESCE(a.category, b.category) AS category,
       CAST(COALESCE(a.lines, 0) AS BIGINT) AS lines_then, CAST(COALESCE(b.lines, 0) AS BIGINT) AS lines_now,
       CAST(COALESCE(a.sales, 0) AS DECIMAL(22,4)) AS sales_then, CAST(COALESCE(b.sales, 0) AS DECIMAL(22,4)) AS sales_now,
       CAST(COALESCE(b.sales, 0) - COALESCE(a.sales, 0) AS DECIMAL(23,4)) AS change
FROM a FULL JOIN b ON a.year = b.year AND a.month = b.month AND a.category IS NOT DISTINCT FROM b.category
"""
