"""Whole-warehouse jobs: build and publish the star, reload it, refresh reports.

``star_build_run`` is the load: cleanse raw lines, build the four tables,
write them as one unpublished snapshot, run the five post-load checks on the
written files, and publish only when every check passes. A failing load
raises ``QualityCheckError`` and leaves the previously published snapshot in
place. Keys depend only on the input, so a rerun on the same lines writes
identical tables.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.rollup import fact_rollup
from starmart.plans import dashboard, history, quality, reports
from starmart.plans import star as star_sql
from starmart.plans.ingest import cleanse_order_lines, loadable_lines
from starmart.plans.sql_helpers import staged_lines_sql
from starmart.plans.star import build_star
from starmart.sources import warehouse
from starmart.sources.versioned import VersionedTable

REJECTED_LINES = "rejected_lines"

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("violations", T.LongType()),
])


def _snapshot_checks(snap: dict[str, DataFrame]) -> DataFrame:
    return quality.quality_report(snap["fact_orders"], snap["dim_customer"],
                                  snap["dim_product_scd2"], snap["dim_date"])


def _publish_if_sound(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                      beside: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write a snapshot, run the five checks on what was written, and publish it only if all pass."""
    snapshot_id = warehouse.write_snapshot(spark, root, tables, beside)
    rows = _snapshot_checks(warehouse.read_snapshot(spark, root, snapshot_id)).collect()  # five rows, one per check
    report = spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)
    failures = [(r["check_name"], int(r["violations"])) for r in rows if r["status"] != "PASS"]
    if failures:
        raise quality.QualityCheckError(failures, report)
    warehouse.publish(spark, root, snapshot_id)
    return report


def star_build_run(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Load raw order lines into the warehouse at ``root``; returns the check report.

    Raises ``QualityCheckError`` (with the report attached) when a check
    fails; the new snapshot then stays unpublished.
    """
    warehouse.ensure_warehouse(spark, root)
    return _publish_if_sound(spark, root, build_star(cleanse_order_lines(raw)).tables())


def clean_star_load(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Load a feed with repeated, corrected and unusable lines; returns the check report.

    Every ``row_id`` counts once, by its latest delivery. Lines without an order id, order
    date, customer or product become no facts: they are published with the warehouse, with
    the reasons, as :func:`rejected_lines`. Facts and rejected lines together are the
    different row ids of the feed, and repeated lines or another order of the input change
    neither rows nor keys. The checks and the refusal are those of :func:`star_build_run`.
    """
    warehouse.ensure_warehouse(spark, root)
    accepted, rejected = loadable_lines(raw)
    return _publish_if_sound(spark, root, build_star(accepted).tables(), {REJECTED_LINES: rejected})


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """(row_id, order_id, order_date_raw, reasons) of the lines that the published load left out."""
    return warehouse.read_beside(spark, root, REJECTED_LINES)


def warehouse_reload(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Replace the published warehouse with a fresh build; returns rows read back per table.

    The tables are created (empty) when the warehouse does not exist yet;
    the new four are then published together.
    """
    warehouse.ensure_warehouse(spark, root)
    star = build_star(cleanse_order_lines(raw))
    snapshot_id = warehouse.write_snapshot(spark, root, star.tables())
    warehouse.publish(spark, root, snapshot_id)
    return warehouse.row_counts(warehouse.read_published(spark, root))


def report_datasets(fact: DataFrame, customer: DataFrame, product: DataFrame,
                    calendar: DataFrame) -> dict[str, DataFrame]:
    """The ten analytic reports over one warehouse."""
    return {
        "sales_by_year": reports.sales_by_year(fact, calendar),
        "top_products": reports.top_products(fact, product),
        "category_breakdown": reports.category_breakdown(fact, product),
        "changed_products": reports.changed_products(product),
        "segment_performance": reports.segment_performance(fact, customer),
        "monthly_trend": reports.monthly_trend(fact, calendar),
        "top_customers": reports.top_customers(fact, customer),
        "market_region_margin": reports.market_region_margin(fact, customer),
        "ship_mode_analysis": reports.ship_mode_analysis(fact, calendar),
        "loss_making_products": reports.loss_making_products(fact, product),
    }


def dashboard_datasets(fact: DataFrame, customer: DataFrame, product: DataFrame,
                       calendar: DataFrame, as_of: str | None = None) -> dict[str, DataFrame]:
    """Every dashboard and product-history dataset over one warehouse."""
    d, h = dashboard, history
    return {
        "overview_kpis": d.overview_kpis(fact),
        "yearly_trend": d.yearly_trend(fact, calendar),
        "market_sales": d.market_sales(fact, customer),
        "market_share": d.market_share(fact, customer),
        "quarterly_sales": d.quarterly_sales(fact, calendar),
        "year_quarter_pivot": d.year_quarter_pivot(fact, calendar),
        "ship_mode_mix": d.ship_mode_mix(fact),
        "month_seasonality": d.month_seasonality(fact, calendar),
        "top_n_products": d.top_n_products(fact, product),
        "category_margin": d.category_margin(fact, product),
        "category_tree": d.category_tree(fact, product),
        "category_rollup": d.category_rollup(fact, product),
        "subcategory_performance": d.subcategory_performance(fact, product),
        "worst_products": d.worst_products(fact, product),
        "segment_overview": d.segment_overview(fact, customer),
        "top_n_customers": d.top_n_customers(fact, customer),
        "region_performance": d.region_performance(fact, customer),
        "top_countries": d.top_countries(fact, customer),
        "segment_market_sales": d.segment_market_sales(fact, customer),
        "segment_market_pivot": d.segment_market_pivot(fact, customer),
        "scd2_summary": h.scd2_summary(product),
        "version_distribution": h.version_distribution(product),
        "multi_version_products": h.multi_version_products(product),
        "product_search": h.product_search(product),
        "product_history": h.product_history(product, as_of),
        "version_revenue": h.version_revenue(product, fact),
        "version_monthly_sales": h.version_monthly_sales(fact, product, calendar),
        "version_timeline": h.version_timeline(product, as_of),
        "version_change_log": h.version_change_log(product),
        "version_table": h.version_table(product),
    }


def write_datasets(spark: SparkSession, datasets: dict[str, DataFrame], out_dir: str,
                   column: str = "dataset", parallel_jobs: int = 4) -> DataFrame:
    """Write each dataset under a new run folder of ``out_dir``; return rows read back.

    Each run writes ``out_dir/<run>/<name>`` into a folder of its own, so
    earlier results are never replaced. The writes are independent Spark
    jobs; submitting a few at once from driver threads lets the scheduler
    fill cores that one small job leaves idle. A failed write raises after
    the others finish.
    """
    run_dir = os.path.join(out_dir, dt.datetime.now(dt.timezone.utc).strftime(
        "%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8])

    def write(item):
        name, df = item
        df.write.mode("errorifexists").parquet(os.path.join(run_dir, name))

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for future in [pool.submit(write, item) for item in datasets.items()]:
            future.result()
    counts = warehouse.row_counts(
        {n: spark.read.parquet(os.path.join(run_dir, n)) for n in datasets})
    return counts.withColumnRenamed("table_name", column).withColumn(
        "path", F.concat(F.lit(run_dir + "/"), F.col(column)))


@contextmanager
def shared_rollups(fact: DataFrame):
    """Keep the fact roll-ups by product, customer and date key while a batch runs.

    Most reports and dashboard datasets start from one of six roll-ups of the
    fact table (by product, customer or date key, with or without order ids).
    Spark's cache matches identical sub-plans, so once these are persisted,
    every dataset built on the same fact DataFrame reads the cached rows
    instead of aggregating the whole fact table again.
    """
    rollups = [fact_rollup(fact, key, with_orders).persist(StorageLevel.MEMORY_AND_DISK)
               for key in ("product_key", "customer_key", "date_key")
               for with_orders in (False, True)]
    try:
        for r in rollups:
            r.count()
        yield
    finally:
        for r in rollups:
            r.unpersist()


def report_suite(spark: SparkSession, fact: DataFrame, customer: DataFrame,
                 product: DataFrame, calendar: DataFrame, out_dir: str) -> DataFrame:
    """Run the ten reports over one warehouse and write each; returns rows per report."""
    with shared_rollups(fact):
        return write_datasets(spark, report_datasets(fact, customer, product, calendar),
                              out_dir, column="report")


def dashboard_refresh(spark: SparkSession, fact: DataFrame, customer: DataFrame,
                      product: DataFrame, calendar: DataFrame, out_dir: str,
                      as_of: str | None = None) -> DataFrame:
    """Recompute and write every dashboard dataset; returns rows per dataset."""
    with shared_rollups(fact):
        return write_datasets(spark, dashboard_datasets(fact, customer, product, calendar,
                                                        as_of), out_dir)


# --- reference SQL ---------------------------------------------------------

WAREHOUSE_RELOAD_SQL = f"""
WITH {star_sql.STAGED_CTE}, {star_sql.DIM_DATE_CTE}, {star_sql.CUSTOMERS_CTE},
     {star_sql.STATES_CTE}, {star_sql.VERSIONS_CTE}
SELECT 'dim_date' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM days
UNION ALL SELECT 'dim_customer', COUNT(*) FROM customers
UNION ALL SELECT 'dim_product_scd2', COUNT(*) FROM versions
UNION ALL SELECT 'fact_orders', COUNT(*) FROM staged
"""


CLEAN_STAGED_CTE = f"""staged AS (
  SELECT * EXCLUDE (rn, source_file, received_at) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY row_id ORDER BY received_at DESC, source_file DESC) AS rn
    FROM ({staged_lines_sql(', source_file, received_at')}))
  WHERE rn = 1 AND order_id IS NOT NULL AND order_date IS NOT NULL AND customer_name IS NOT NULL
    AND product_id IS NOT NULL)"""

CLEAN_STAR_LOAD_SQL = star_sql.FACT_ORDERS_SQL.replace(star_sql.STAGED_CTE, CLEAN_STAGED_CTE)


# --- publications by load date ----------------------------------------------

def received_until(raw: DataFrame, load_date: dt.date) -> DataFrame:
    """The lines received before midnight at the end of ``load_date``."""
    arrived = F.to_timestamp_ntz(F.col("received_at").cast("string"))
    return raw.where(arrived < F.to_timestamp_ntz(F.lit(f"{load_date + dt.timedelta(days=1)} 00:00:00")))


def _day_number(load_date: dt.date) -> int:
    return int(load_date.strftime("%Y%m%d"))


def publish_products(raw: DataFrame, table: VersionedTable, load_date: dt.date) -> None:
    """Publish the product dimension as known at the end of ``load_date``.

    Each date is a version of its own, so earlier publications stay as they were.
    """
    staged = cleanse_order_lines(received_until(raw, load_date))
    table.write(star_sql.dim_product_scd2(staged), _day_number(load_date))


def products_published_on(table: VersionedTable, load_date: dt.date) -> DataFrame:
    """The product dimension that was published on ``load_date``."""
    return table.read(_day_number(load_date))


def publish_warehouse(spark: SparkSession, raw: DataFrame, root: str, load_date: dt.date) -> None:
    """Publish the whole warehouse as known at the end of ``load_date``, unless that was done before.

    Earlier dates stay readable, whatever arrives later.
    """
    if warehouse.published_snapshot(spark, root, _day_number(load_date)) is None:
        star = build_star(cleanse_order_lines(received_until(raw, load_date)))
        warehouse.publish(spark, root, warehouse.write_snapshot(spark, root, star.tables()), _day_number(load_date))


def publish_warehouses(spark: SparkSession, raw: DataFrame, root: str, load_dates: list[dt.date],
                       parallel_loads: int = 2) -> None:
    """Publish the warehouse of each load date as :func:`publish_warehouse` does, a few at once.

    A load has many short steps that leave cores idle; those of another load fill them.
    """
    with ThreadPoolExecutor(max_workers=parallel_loads) as pool:
        for future in [pool.submit(publish_warehouse, spark, raw, root, day) for day in sorted(set(load_dates))]:
            future.result()


def warehouse_published_on(spark: SparkSession, root: str, load_date: dt.date) -> dict[str, DataFrame]:
    """The star tables that were published on ``load_date``."""
    return warehouse.read_published(spark, root, _day_number(load_date))
