"""How many customers come back, and what they spend, by the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lookup import calendar_join


def customer_retention(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per month of first orders (cohort) and later month with orders of its customers.

    Facts are summed per customer and month first, so the step that finds a customer's first
    month sees one row for each month, however many orders the customer placed.
    """
    days = calendar.select("date_key", F.trunc("full_date", "month").alias("month"))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    months = (calendar_join(fact.select("date_key", "customer_key", "sales"), days)
              .groupBy("customer_key", "month").agg(F.sum("sales").alias("sales"))
              .withColumn("cohort_month", first))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (months.groupBy("cohort_month", since.cast("int").alias("months_since"))
               .agg(F.count("*").alias("customers"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales")))
    # Every customer has orders in the cohort's own month.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "customers",
        (100 * F.col("customers").cast("double") / F.col("cohort_customers")).alias("retention_pct"),
        F.col("sales").cast("decimal(22,4)").alias("sales"))


# The same by each customer's first month, from single facts.
CUSTOMER_RETENTION_SQL = """
WITH sold AS (
    SELECT f.customer_key, f.sales, CAST(date_trunc('month', c.full_date) AS DATE) AS month
    FROM wh_fact f JOIN wh_calendar c ON f.date_key = c.date_key),
started AS (SELECT customer_key, MIN(month) AS cohort_month FROM sold GROUP BY customer_key),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_customers FROM started GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_customers,
       COUNT(DISTINCT s.customer_key) AS customers,
       100.0::DOUBLE * COUNT(DISTINCT s.customer_key) / cohort_customers AS retention_pct,
       CAST(COALESCE(SUM(s.sales), 0) AS DECIMAL(22,4)) AS sales
FROM sold s JOIN started USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers
"""
