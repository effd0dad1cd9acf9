"""Building the star schema from cleansed order lines.

The staging rows feed four tables:

* ``dim_date``: every day between the earliest and latest order or ship date.
* ``dim_customer``: one row per distinct six-attribute customer, keyed in
  attribute order.
* ``dim_product_scd2``: product versions inferred from attribute changes
  across order dates (type-2 history).
* ``fact_orders``: every line with its four keys and its measures.

``build_star`` shares the daily product states between the builders (see its
docstring).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import date_key, month_name, weekday_name
from starmart.operators.asof import asof_lookup, asof_pairs
from starmart.operators.keys import with_dense_key
from starmart.operators.lookup import calendar_join, null_safe_lookup
from starmart.operators.scd2 import daily_state, number_versions, versions_from_states
from starmart.plans.sql_helpers import staged_lines_sql
from starmart.schemas import (CUSTOMER_COLUMNS, FACT_BODY_COLUMNS, FACT_SCHEMA,
                              TRACKED_PRODUCT_COLUMNS)


def dim_date(staged: DataFrame) -> DataFrame:
    """The gap-free calendar covering every order and ship date.

    One aggregate finds the bounds (``least``/``greatest`` skip nulls), then
    ``sequence`` expands them to one row per day; the output is bounded by
    the date span, not by the number of lines.
    """
    bounds = staged.agg(
        F.min(F.least("order_date", "ship_date")).alias("lo"),
        F.max(F.greatest("order_date", "ship_date")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    d = F.col("full_date")
    wd = F.weekday(d)
    return days.select(
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.month(d).cast("smallint").alias("month"),
        month_name(d).alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        wd.cast("smallint").alias("weekday"),
        weekday_name(d).alias("weekday_name"),
        (wd >= 5).alias("is_weekend"))


def dim_customer(staged: DataFrame) -> DataFrame:
    """One keyed row per distinct customer tuple, keys 1..N in tuple order (nulls last)."""
    distinct = staged.select(*CUSTOMER_COLUMNS).distinct()
    keyed = with_dense_key(distinct, "customer_key",
                           [F.col(c).asc_nulls_last() for c in CUSTOMER_COLUMNS])
    return keyed.select("customer_key", *CUSTOMER_COLUMNS)


def scd2_daily_state(staged: DataFrame) -> DataFrame:
    """One resolved attribute set per (product_id, order_date), with its line count."""
    return daily_state(staged, "product_id", "order_date", TRACKED_PRODUCT_COLUMNS)


def product_versions(states: DataFrame) -> DataFrame:
    """Keyed product versions from per-day states."""
    versions = versions_from_states(states, "product_id", "order_date",
                                    TRACKED_PRODUCT_COLUMNS)
    keyed = number_versions(versions, "product_key", "product_id")
    return keyed.select("product_key", "product_id", *TRACKED_PRODUCT_COLUMNS,
                        "start_date", "end_date", "is_current")


def dim_product_scd2(staged: DataFrame) -> DataFrame:
    """The type-2 product dimension inferred from the order lines."""
    return product_versions(scd2_daily_state(staged))


def _fact_sort_order():
    """Order date first, then the remaining columns in table order, nulls last."""
    cols = ["date_key"] + [c for c in FACT_BODY_COLUMNS if c != "date_key"]
    return [F.col(c).asc_nulls_last() for c in cols]


def fact_orders(staged: DataFrame, customers: DataFrame, products: DataFrame,
                states: DataFrame | None = None) -> DataFrame:
    """Every line with its date, ship date, customer and product-version keys.

    Date keys are computed from the dates (the calendar is built from the same
    lines and covers them all). The customer key comes from a null-safe join
    on the six attributes. The product key comes from an as-of lookup of the
    distinct (product_id, order_date) pairs, which the daily states already
    hold, joined back to the lines on both columns.
    """
    if states is None:
        states = scd2_daily_state(staged)
    pairs = states.select("product_id", "order_date")
    version_of_day = asof_pairs(pairs, products, "product_id", "order_date", "start_date",
                                ["product_key"], "product_key")
    lines = (staged
             .withColumn("date_key", date_key(F.col("order_date")))
             .withColumn("ship_date_key", date_key(F.col("ship_date"))))
    lines = null_safe_lookup(lines, customers, CUSTOMER_COLUMNS, ["customer_key"])
    lines = lines.join(version_of_day, on=["product_id", "order_date"], how="left")
    body = lines.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields
                          if f.name != "fact_key"])
    keyed = with_dense_key(body, "fact_key", _fact_sort_order())
    return keyed.select(*[f.name for f in FACT_SCHEMA.fields])


@dataclass
class Star:
    """The four star tables built from one staging input."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product_scd2: DataFrame
    fact_orders: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_customer": self.dim_customer,
                "dim_product_scd2": self.dim_product_scd2, "fact_orders": self.fact_orders}


def build_star(staged: DataFrame) -> Star:
    """Build all four tables, sharing intermediate results between them.

    The daily states (one row per product and day) feed both the versions and
    the fact lookup and are kept (memory, spilling to local disk) until those
    are materialised. The cleansed lines are not: each builder reads and parses
    only the columns it needs, which costs less than keeping all of them.
    """
    states = scd2_daily_state(staged).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        customers = dim_customer(staged)
        products = product_versions(states)
        facts = fact_orders(staged, customers, products, states)
    finally:
        states.unpersist()
    return Star(dim_date(staged), customers, products, facts)


def load_statistics(staged: DataFrame, star: Star) -> DataFrame:
    """The counts a load reports: input rows, rows per table, products, extra versions."""
    products = star.dim_product_scd2.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("product_id").alias("ids"))
    parts = [
        staged.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("staging_rows").alias("statistic"), "value"),
        star.dim_date.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("dim_date_rows").alias("statistic"), "value"),
        star.dim_customer.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("dim_customer_rows").alias("statistic"), "value"),
        products.select(F.lit("dim_product_rows").alias("statistic"), F.col("rows").alias("value")),
        products.select(F.lit("distinct_products").alias("statistic"), F.col("ids").alias("value")),
        products.select(F.lit("extra_versions").alias("statistic"),
                        (F.col("rows") - F.col("ids")).alias("value")),
        star.fact_orders.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("fact_rows").alias("statistic"), "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("statistic", F.col("value").cast("bigint"))


def date_key_lookup(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Order and ship date keys of every line, looked up in a loaded calendar."""
    cal = calendar.select("full_date", "date_key")
    lines = staged.select("row_id", "order_date", "ship_date")
    with_order = calendar_join(
        lines, cal.withColumnRenamed("full_date", "order_date"), on="order_date", how="left")
    with_ship = calendar_join(
        with_order,
        cal.withColumnRenamed("full_date", "ship_date")
           .withColumnRenamed("date_key", "ship_date_key"),
        on="ship_date", how="left")
    return with_ship.select("row_id", "order_date", "ship_date",
                            F.col("date_key").cast("int"), F.col("ship_date_key").cast("int"))


def customer_key_lookup(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer key of every line, matching all six attributes with null equal to null."""
    lines = staged.select("row_id", *CUSTOMER_COLUMNS)
    return null_safe_lookup(lines, customers, CUSTOMER_COLUMNS, ["customer_key"]).select(
        "row_id", "customer_key")


def product_asof_lookup(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """The version of each line's product in effect on its order date.

    The latest non-null start not after the order date wins, the greatest
    key breaking ties; end dates and flags play no part, so faulty version
    tables still resolve.
    """
    lines = staged.select("row_id", "product_id", "order_date")
    matched = asof_lookup(lines, versions.select("product_id", "product_key", "start_date",
                                                 "end_date"),
                          "product_id", "order_date", "start_date",
                          ["product_key", "start_date", "end_date"], "product_key")
    return matched.select("row_id", "product_id", "order_date", "product_key",
                          "start_date", "end_date")


def audit_expired_matches(matched: DataFrame) -> DataFrame:
    """Lines whose matched version ended before the order date (a warning)."""
    return matched.agg(F.count_if(
        F.col("end_date").isNotNull() & (F.col("end_date") < F.col("order_date")))
        .cast("bigint").alias("expired_matches"))


def audit_unmatched_products(matched: DataFrame) -> DataFrame:
    """Lines that found no product version (a warning)."""
    return matched.agg(F.count_if(F.col("product_key").isNull()).cast("bigint")
                       .alias("unmatched"))


# --- reference SQL ---------------------------------------------------------

STAGED_CTE = f"staged AS ({staged_lines_sql()})"

DIM_DATE_CTE = """
bounds AS (SELECT MIN(d) AS lo, MAX(d) AS hi FROM (
  SELECT order_date AS d FROM staged UNION ALL SELECT ship_date FROM staged)),
days AS (SELECT CAST(g.generate_series AS DATE) AS full_date
         FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) g
         WHERE bounds.lo IS NOT NULL)"""

DIM_DATE_SQL = f"""
WITH {STAGED_CTE}, {DIM_DATE_CTE}
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       full_date, CAST(day(full_date) AS SMALLINT) AS day, CAST(month(full_date) AS SMALLINT) AS month,
       monthname(full_date) AS month_name, CAST(quarter(full_date) AS SMALLINT) AS quarter,
       CAST(year(full_date) AS SMALLINT) AS year, CAST(isodow(full_date) - 1 AS SMALLINT) AS weekday,
       dayname(full_date) AS weekday_name, isodow(full_date) >= 6 AS is_weekend
FROM days
"""

CUSTOMERS_CTE = """
customers AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY customer_name NULLS LAST, segment NULLS LAST,
                                 state NULLS LAST, country NULLS LAST, market NULLS LAST,
                                 region NULLS LAST) AS BIGINT) AS customer_key,
         customer_name, segment, state, country, market, region
  FROM (SELECT DISTINCT customer_name, segment, state, country, market, region FROM staged))"""

DIM_CUSTOMER_SQL = f"WITH {STAGED_CTE}, {CUSTOMERS_CTE} SELECT * FROM customers"

STATES_CTE = """
states AS (
  SELECT product_id, order_date,
         MIN(product_name) AS product_name,
         FIRST(category ORDER BY product_name NULLS LAST, category NULLS LAST,
               sub_category NULLS LAST) FILTER (WHERE category IS NOT NULL) AS category,
         FIRST(sub_category ORDER BY product_name NULLS LAST, category NULLS LAST,
               sub_category NULLS LAST) FILTER (WHERE sub_category IS NOT NULL) AS sub_category,
         COUNT(*) AS n_lines
  FROM staged WHERE product_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY product_id, order_date)"""

SCD2_DAILY_STATE_SQL = f"WITH {STAGED_CTE}, {STATES_CTE} SELECT * FROM states"

VERSIONS_CTE = """
walked AS (
  SELECT *, LAG(order_date) OVER w AS prev_day,
         LAG(product_name) OVER w AS p_name, LAG(category) OVER w AS p_cat,
         LAG(sub_category) OVER w AS p_sub
  FROM states WINDOW w AS (PARTITION BY product_id ORDER BY order_date)),
opened AS (
  SELECT product_id, product_name, category, sub_category, order_date AS start_date
  FROM walked
  WHERE prev_day IS NULL OR product_name IS DISTINCT FROM p_name
     OR category IS DISTINCT FROM p_cat OR sub_category IS DISTINCT FROM p_sub),
versions AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_id, start_date) AS BIGINT) AS product_key,
         product_id, product_name, category, sub_category, start_date,
         CAST(LEAD(start_date) OVER (PARTITION BY product_id ORDER BY start_date)
              - INTERVAL 1 DAY AS DATE) AS end_date
  FROM opened)"""

DIM_PRODUCT_SCD2_SQL = f"""
WITH {STAGED_CTE}, {STATES_CTE}, {VERSIONS_CTE}
SELECT product_key, product_id, product_name, category, sub_category, start_date, end_date,
       end_date IS NULL AS is_current
FROM versions
"""

FACTS_CTE = """
facts AS (
  SELECT s.order_id,
         CAST(year(s.order_date) * 10000 + month(s.order_date) * 100 + day(s.order_date) AS INTEGER)
             AS date_key,
         CAST(year(s.ship_date) * 10000 + month(s.ship_date) * 100 + day(s.ship_date) AS INTEGER)
             AS ship_date_key,
         c.customer_key, v.product_key, s.sales, s.quantity, s.discount, s.profit,
         s.shipping_cost, s.ship_mode, s.order_priority
  FROM staged s
  LEFT JOIN customers c
    ON s.customer_name IS NOT DISTINCT FROM c.customer_name
   AND s.segment IS NOT DISTINCT FROM c.segment AND s.state IS NOT DISTINCT FROM c.state
   AND s.country IS NOT DISTINCT FROM c.country AND s.market IS NOT DISTINCT FROM c.market
   AND s.region IS NOT DISTINCT FROM c.region
  ASOF LEFT JOIN versions v ON s.product_id = v.product_id AND s.order_date >= v.start_date)"""

FACT_ORDERS_SQL = f"""
WITH {STAGED_CTE}, {CUSTOMERS_CTE}, {STATES_CTE}, {VERSIONS_CTE}, {FACTS_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date_key NULLS LAST, order_id NULLS LAST,
            ship_date_key NULLS LAST, customer_key NULLS LAST, product_key NULLS LAST,
            sales NULLS LAST, quantity NULLS LAST, discount NULLS LAST, profit NULLS LAST,
            shipping_cost NULLS LAST, ship_mode NULLS LAST, order_priority NULLS LAST) AS BIGINT)
           AS fact_key, *
FROM facts
"""

LOAD_STATISTICS_SQL = f"""
WITH {STAGED_CTE}, {DIM_DATE_CTE}, {CUSTOMERS_CTE}, {STATES_CTE}, {VERSIONS_CTE}
SELECT 'staging_rows' AS statistic, CAST(COUNT(*) AS BIGINT) AS value FROM staged
UNION ALL SELECT 'dim_date_rows', COUNT(*) FROM days
UNION ALL SELECT 'dim_customer_rows', COUNT(*) FROM customers
UNION ALL SELECT 'dim_product_rows', COUNT(*) FROM versions
UNION ALL SELECT 'distinct_products', COUNT(DISTINCT product_id) FROM versions
UNION ALL SELECT 'extra_versions', COUNT(*) - COUNT(DISTINCT product_id) FROM versions
UNION ALL SELECT 'fact_rows', COUNT(*) FROM staged
"""

DATE_KEY_LOOKUP_SQL = f"""
WITH {STAGED_CTE}
SELECT s.row_id, s.order_date, s.ship_date, o.date_key, sh.date_key AS ship_date_key
FROM staged s
LEFT JOIN wh_calendar o ON o.full_date = s.order_date
LEFT JOIN wh_calendar sh ON sh.full_date = s.ship_date
"""

CUSTOMER_KEY_LOOKUP_SQL = f"""
WITH {STAGED_CTE}, {CUSTOMERS_CTE}
SELECT s.row_id, c.customer_key
FROM staged s LEFT JOIN customers c
  ON s.customer_name IS NOT DISTINCT FROM c.customer_name
 AND s.segment IS NOT DISTINCT FROM c.segment AND s.state IS NOT DISTINCT FROM c.state
 AND s.country IS NOT DISTINCT FROM c.country AND s.market IS NOT DISTINCT FROM c.market
 AND s.region IS NOT DISTINCT FROM c.region
"""

MATCHED_CTE = """
starts AS (
  SELECT product_id, start_date, MAX(product_key) AS product_key
  FROM wh_product WHERE start_date IS NOT NULL GROUP BY product_id, start_date),
candidates AS (
  SELECT s.product_id, s.start_date, s.product_key, p.end_date
  FROM starts s JOIN wh_product p ON p.product_key = s.product_key),
matched AS (
  SELECT l.row_id, l.product_id, l.order_date, c.product_key, c.start_date, c.end_date
  FROM staged l ASOF LEFT JOIN candidates c
    ON l.product_id = c.product_id AND l.order_date >= c.start_date)"""

PRODUCT_ASOF_LOOKUP_SQL = f"WITH {STAGED_CTE}, {MATCHED_CTE} SELECT * FROM matched"

AUDIT_EXPIRED_MATCHES_SQL = f"""
WITH {STAGED_CTE}, {MATCHED_CTE}
SELECT CAST(COUNT(*) FILTER (WHERE end_date IS NOT NULL AND end_date < order_date) AS BIGINT)
           AS expired_matches
FROM matched
"""

AUDIT_UNMATCHED_PRODUCTS_SQL = f"""
WITH {STAGED_CTE}, {MATCHED_CTE}
SELECT CAST(COUNT(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS unmatched FROM matched
"""
