"""Product-history datasets over a loaded type-2 product dimension.

All of them run over every product at once; callers filter for one product
if they need to. Windows partition by ``product_id``, so each partition
holds one product's versions. Versions are numbered from 1 per product by
start date (nulls last), ties broken by ``product_key``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.lookup import calendar_join
from starmart.schemas import TRACKED_PRODUCT_COLUMNS

PRODUCT_COLUMNS = ["product_key", "product_id", "product_name", "category", "sub_category",
                   "start_date", "end_date", "is_current"]


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def version_number() -> Column:
    """1, 2, ... per product by start date (nulls last), then product key."""
    w = Window.partitionBy("product_id").orderBy(F.col("start_date").asc_nulls_last(),
                                                 F.col("product_key").asc())
    return F.row_number().over(w)


def days_active(as_of: Column) -> Column:
    """Closed versions count both ends; an open one counts up to ``as_of``, exclusive."""
    return F.when(F.col("end_date").isNotNull(),
                  F.datediff("end_date", "start_date") + 1).otherwise(
        F.datediff(as_of, "start_date")).cast("int")


def _version_counts(product: DataFrame) -> DataFrame:
    return product.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("version_count"), F.min("start_date").alias("first_seen"))


def scd2_summary(product: DataFrame) -> DataFrame:
    """One row: products, changed products, most versions, extra versions."""
    counts = _version_counts(product)
    return counts.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("version_count") > 1).cast("bigint").alias("changed_products"),
        F.max("version_count").alias("max_versions"),
        (F.sum("version_count") - F.count(F.lit(1))).alias("total_extra_versions"))


SCD2_SUMMARY_SQL = """
SELECT COUNT(*) AS total_products, COUNT(*) FILTER (WHERE version_count > 1) AS changed_products,
       MAX(version_count) AS max_versions,
       CAST(SUM(version_count) - COUNT(*) AS BIGINT) AS total_extra_versions
FROM (SELECT product_id, COUNT(*) AS version_count FROM wh_product GROUP BY product_id)
"""


def version_distribution(product: DataFrame) -> DataFrame:
    """How many products have each number of versions."""
    return (_version_counts(product).groupBy("version_count")
            .agg(F.count(F.lit(1)).alias("num_products")).orderBy("version_count"))


VERSION_DISTRIBUTION_SQL = """
SELECT version_count, COUNT(*) AS num_products
FROM (SELECT product_id, COUNT(*) AS version_count FROM wh_product GROUP BY product_id)
GROUP BY version_count ORDER BY version_count
"""


def multi_version_products(product: DataFrame) -> DataFrame:
    """Products with more than one version, their count and earliest start."""
    return (_version_counts(product).where(F.col("version_count") > 1)
            .orderBy(F.col("version_count").desc(), F.col("product_id").asc()))


MULTI_VERSION_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) AS version_count, MIN(start_date) AS first_seen
FROM wh_product GROUP BY product_id HAVING COUNT(*) > 1
ORDER BY version_count DESC, product_id
"""


def product_search(product: DataFrame, pattern: str = "", sort: str = "versions") -> DataFrame:
    """Multi-version products whose id matches ``pattern`` anywhere, ignoring case.

    An empty pattern keeps every product. ``sort`` is ``versions`` (most
    versions first) or ``alphabetical``.
    """
    rows = _version_counts(product).where(F.col("version_count") > 1)
    if pattern:
        rows = rows.where(F.col("product_id").rlike("(?i)" + pattern))
    if sort == "alphabetical":
        return rows.orderBy("product_id")
    if sort == "versions":
        return rows.orderBy(F.col("version_count").desc(), F.col("product_id").asc())
    raise ValueError(f"unknown sort {sort!r}; use 'versions' or 'alphabetical'")


PRODUCT_SEARCH_SQL = """
SELECT product_id, COUNT(*) AS version_count, MIN(start_date) AS first_seen
FROM wh_product GROUP BY product_id
HAVING COUNT(*) > 1 AND regexp_matches(product_id, 'sku-00000', 'i')
ORDER BY version_count DESC, product_id
"""


def product_history(product: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every version with the days it was or has been active as of ``as_of`` (default today)."""
    return (product.select(*PRODUCT_COLUMNS, days_active(_as_of(as_of)).alias("days_active"))
            .orderBy(F.col("product_id").asc_nulls_last(), F.col("start_date").asc_nulls_last()))


PRODUCT_HISTORY_SQL = """
SELECT product_key, product_id, product_name, category, sub_category, start_date, end_date,
       is_current,
       CAST(CASE WHEN end_date IS NOT NULL THEN end_date - start_date + 1
                 ELSE DATE '2025-06-30' - start_date END AS INTEGER) AS days_active
FROM wh_product ORDER BY product_id, start_date NULLS LAST
"""


def version_revenue(product: DataFrame, fact: DataFrame) -> DataFrame:
    """Sales, profit and orders per version; zero for versions without sales.

    Facts are aggregated by product key first (one row per key), then the
    versions are left-joined to those totals.
    """
    per_key = fact.groupBy("product_key").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"))
    zero = F.lit(0).cast(T.DecimalType(22, 4))
    return (product.select("product_key", "product_id")
            .join(per_key, "product_key", "left")
            .select("product_key", "product_id",
                    F.coalesce("sales", zero).alias("sales"),
                    F.coalesce("profit", zero).alias("profit"),
                    F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders")))


VERSION_REVENUE_SQL = """
SELECT p.product_key, p.product_id,
       CAST(COALESCE(SUM(f.sales), 0) AS DECIMAL(22,4)) AS sales,
       CAST(COALESCE(SUM(f.profit), 0) AS DECIMAL(22,4)) AS profit,
       COUNT(DISTINCT f.order_id) AS orders
FROM wh_product p LEFT JOIN wh_fact f ON f.product_key = p.product_key
GROUP BY p.product_key, p.product_id
"""


def version_monthly_sales(fact: DataFrame, product: DataFrame,
                          calendar: DataFrame) -> DataFrame:
    """Monthly sales and profit per product version, labelled ``vN (from START)``.

    Facts are summed per (product_key, year, month) right after the
    broadcast calendar join, so the product join sees one row per version
    and month.
    """
    monthly = (calendar_join(fact.select("date_key", "product_key", "sales", "profit"),
                             calendar.select("date_key", "year", "month"))
               .groupBy("product_key", "year", "month")
               .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit")))
    labelled = product.select(
        "product_key", "product_id",
        F.concat(F.lit("v"), version_number().cast("string"), F.lit(" (from "),
                 F.date_format("start_date", "yyyy-MM-dd"), F.lit(")")).alias("version"))
    out = monthly.join(labelled, "product_key")
    return out.select(
        "product_id", "year", "month", "product_key", "sales", "profit", "version",
        F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("period")
    ).orderBy(*[F.col(c).asc_nulls_last() for c in ["product_id", "year", "month",
                                                     "product_key"]])


VERSION_MONTHLY_SALES_SQL = """
WITH v AS (
  SELECT product_key, product_id,
         'v' || ROW_NUMBER() OVER (PARTITION BY product_id
                                   ORDER BY start_date NULLS LAST, product_key)
             || ' (from ' || strftime(start_date, '%Y-%m-%d') || ')' AS version
  FROM wh_product)
SELECT v.product_id, c.year, c.month, f.product_key,
       CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales, CAST(SUM(f.profit) AS DECIMAL(22,4)) AS profit,
       v.version, printf('%04d-%02d', c.year, c.month) AS period
FROM wh_fact f JOIN v ON f.product_key = v.product_key
JOIN wh_calendar c ON f.date_key = c.date_key
GROUP BY v.product_id, c.year, c.month, f.product_key, v.version
ORDER BY v.product_id, c.year, c.month, f.product_key
"""


def version_timeline(product: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One timeline row per version: label, start, shown end, attributes, status, days."""
    as_of_col = _as_of(as_of)
    return product.select(
        "product_key", "product_id",
        F.concat(F.lit("v"), version_number().cast("string")).alias("version"),
        "start_date", F.coalesce(F.col("end_date"), as_of_col).alias("end_shown"),
        "product_name", "category", "sub_category",
        F.when(F.col("is_current") == F.lit(True), F.lit("Current"))
        .otherwise(F.lit("Expired")).alias("status"),
        days_active(as_of_col).alias("days_active"))


VERSION_TIMELINE_SQL = """
SELECT product_key, product_id,
       'v' || ROW_NUMBER() OVER (PARTITION BY product_id
                                 ORDER BY start_date NULLS LAST, product_key) AS version,
       start_date, COALESCE(end_date, DATE '2025-06-30') AS end_shown,
       product_name, category, sub_category,
       CASE WHEN is_current THEN 'Current' ELSE 'Expired' END AS status,
       CAST(CASE WHEN end_date IS NOT NULL THEN end_date - start_date + 1
                 ELSE DATE '2025-06-30' - start_date END AS INTEGER) AS days_active
FROM wh_product
"""


def version_change_log(product: DataFrame) -> DataFrame:
    """Per version and tracked attribute: value, previous version's value, changed flag."""
    w = Window.partitionBy("product_id").orderBy("version_number")
    numbered = product.withColumn("version_number", version_number().cast("int"))
    numbered = numbered.select("*", *[F.lag(a).over(w).alias(f"_prev_{a}")
                                      for a in TRACKED_PRODUCT_COLUMNS])
    entries = []
    for attr in TRACKED_PRODUCT_COLUMNS:
        prev = F.col(f"_prev_{attr}")
        entries.append(F.struct(
            F.lit(attr).alias("attribute"), F.col(attr).alias("value"),
            prev.alias("previous_value"),
            F.when(F.col("version_number") == 1, F.lit(False))
            .otherwise(~F.col(attr).eqNullSafe(prev)).alias("changed")))
    exploded = numbered.select("product_key", "product_id", "version_number",
                               F.explode(F.array(*entries)).alias("e"))
    return exploded.select("product_key", "product_id", "version_number", "e.attribute",
                           "e.value", "e.previous_value", "e.changed")


VERSION_CHANGE_LOG_SQL = """
WITH n AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id
                                    ORDER BY start_date NULLS LAST, product_key) AS INTEGER) AS vn
  FROM wh_product),
l AS (
  SELECT *, LAG(product_name) OVER w AS p_name, LAG(category) OVER w AS p_cat,
         LAG(sub_category) OVER w AS p_sub
  FROM n WINDOW w AS (PARTITION BY product_id ORDER BY vn))
SELECT product_key, product_id, vn AS version_number, 'product_name' AS attribute,
       product_name AS value, p_name AS previous_value,
       CASE WHEN vn = 1 THEN false ELSE product_name IS DISTINCT FROM p_name END AS changed FROM l
UNION ALL
SELECT product_key, product_id, vn, 'category', category, p_cat,
       CASE WHEN vn = 1 THEN false ELSE category IS DISTINCT FROM p_cat END FROM l
UNION ALL
SELECT product_key, product_id, vn, 'sub_category', sub_category, p_sub,
       CASE WHEN vn = 1 THEN false ELSE sub_category IS DISTINCT FROM p_sub END FROM l
"""


def version_table(product: DataFrame) -> DataFrame:
    """History labelled ``vN`` with an open end shown as ``Present``."""
    return product.select(
        "product_key", "product_id",
        F.concat(F.lit("v"), version_number().cast("string")).alias("version"),
        "product_name", "category", "sub_category", "start_date",
        F.coalesce(F.date_format("end_date", "yyyy-MM-dd"), F.lit("Present")).alias("end_text"),
        "is_current")


VERSION_TABLE_SQL = """
SELECT product_key, product_id,
       'v' || ROW_NUMBER() OVER (PARTITION BY product_id
                                 ORDER BY start_date NULLS LAST, product_key) AS version,
       product_name, category, sub_category, start_date,
       COALESCE(strftime(end_date, '%Y-%m-%d'), 'Present') AS end_text, is_current
FROM wh_product
"""
