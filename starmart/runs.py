"""One entry point per job: ``fn(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding one ``<name>.parquet`` per table: the raw
feed ``order_lines`` and a loaded warehouse ``wh_fact``, ``wh_customer``,
``wh_product``, ``wh_calendar``. Each function reads what it needs and
returns the job's result lazily (jobs that write data return what they read
back). Parameters of the parameterised datasets are keyword arguments with
the dashboard's defaults.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from decimal import Decimal
from uuid import uuid4

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import (cube, customers, dashboard, history, incremental, ingest, loads, quality, rankings,
                            reports, retention, star)
from starmart.session import scratch_path
from starmart.sources import bucketed, warehouse
from starmart.sources.monthly import MonthlyTables
from starmart.sources.tables import TableFolder
from starmart.sources.versioned import VersionedTable
from starmart.streaming import daily_sales as stream_daily
from starmart.streaming import event_store, follow_up, visits
from starmart.streaming import ingest as stream_ingest

# Arrival time splitting the feed into an initial load and a later increment.
DEFAULT_CUTOFF = "2024-01-01 00:00:00"


def _t(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.cleanse_order_lines(_t(spark, tables_dir).order_lines)


# --- ingest ----------------------------------------------------------------

def normalize_dates(spark, tables_dir):
    return ingest.normalize_dates(_t(spark, tables_dir).order_lines)


def unparsed_date_audit(spark, tables_dir):
    return ingest.unparsed_date_audit(_t(spark, tables_dir).order_lines)


def coerce_measures(spark, tables_dir):
    return ingest.coerce_measures(_t(spark, tables_dir).order_lines)


def raw_order_ingest(spark, tables_dir):
    return _staged(spark, tables_dir)


def order_line_quarantine(spark, tables_dir, out_dir: str | None = None):
    """Write accepted lines to staging and rejected ones beside it; returns the rejected."""
    folder = out_dir or scratch_path(spark, "quarantine")
    accepted, quarantined = ingest.split_for_quarantine(_t(spark, tables_dir).order_lines)
    accepted.write.parquet(f"{folder}/accepted")
    quarantined.write.parquet(f"{folder}/quarantined")
    return spark.read.parquet(f"{folder}/quarantined")


def order_line_upsert(spark, tables_dir, table_path: str | None = None,
                      cutoffs: tuple[str, ...] = (DEFAULT_CUTOFF,)):
    """Merge the feed into a stored staging table, a batch up to each cut-off; returns the table."""
    raw = _t(spark, tables_dir).order_lines
    staged = ingest.cleanse_order_lines(raw, keep=("source_file", "received_at"))
    table = VersionedTable(spark, table_path or scratch_path(spark, "order-lines"))
    arrived = F.to_timestamp_ntz(F.col("received_at").cast("string"))
    edges = [None, *[F.to_timestamp_ntz(F.lit(c)) for c in sorted(cutoffs)], None]
    for after, until in zip(edges, edges[1:]):
        batch = staged
        if after is not None:
            batch = batch.where(arrived >= after)
        if until is not None:
            batch = batch.where(F.coalesce(arrived < until, F.lit(after is None)))
        stored = table.read()
        table.write(ingest.latest_deliveries(batch) if stored is None
                    else ingest.merge_deliveries(stored, batch))
    return table.read()


# --- star build ------------------------------------------------------------

def dim_date(spark, tables_dir):
    return star.dim_date(_staged(spark, tables_dir))


def dim_customer(spark, tables_dir):
    return star.dim_customer(_staged(spark, tables_dir))


def customer_spelling_match(spark, tables_dir):
    return customers.customer_spelling_match(_staged(spark, tables_dir))


def scd2_daily_state(spark, tables_dir):
    return star.scd2_daily_state(_staged(spark, tables_dir))


def dim_product_scd2(spark, tables_dir):
    return star.dim_product_scd2(_staged(spark, tables_dir))


def fact_orders(spark, tables_dir):
    return star.build_star(_staged(spark, tables_dir)).fact_orders


def load_statistics(spark, tables_dir):
    staged = _staged(spark, tables_dir)
    return star.load_statistics(staged, star.build_star(staged))


def date_key_lookup(spark, tables_dir):
    return star.date_key_lookup(_staged(spark, tables_dir), _t(spark, tables_dir).wh_calendar)


def customer_key_lookup(spark, tables_dir):
    staged = _staged(spark, tables_dir)
    return star.customer_key_lookup(staged, star.dim_customer(staged))


def product_asof_lookup(spark, tables_dir):
    return star.product_asof_lookup(_staged(spark, tables_dir), _t(spark, tables_dir).wh_product)


def audit_expired_matches(spark, tables_dir):
    return star.audit_expired_matches(product_asof_lookup(spark, tables_dir))


def audit_unmatched_products(spark, tables_dir):
    return star.audit_unmatched_products(product_asof_lookup(spark, tables_dir))


# --- quality ---------------------------------------------------------------

def check_duplicate_lines(spark, tables_dir):
    return quality.check_duplicate_lines(_t(spark, tables_dir).wh_fact)


def check_scd2_validity(spark, tables_dir):
    return quality.check_scd2_validity(_t(spark, tables_dir).wh_product)


def check_orphan_customers(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.check_orphan_customers(t.wh_fact, t.wh_customer)


def check_orphan_products(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.check_orphan_products(t.wh_fact, t.wh_product)


def check_orphan_dates(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.check_orphan_dates(t.wh_fact, t.wh_calendar)


def quality_report(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.quality_report(t.wh_fact, t.wh_customer, t.wh_product, t.wh_calendar)


def check_constraints(spark, tables_dir):
    t = _t(spark, tables_dir)
    return quality.check_constraints({n: t.table(n) for n in
                                      ["wh_calendar", "wh_customer", "wh_product", "wh_fact"]})


def version_overlap_audit(spark, tables_dir):
    return quality.version_overlap_audit(_t(spark, tables_dir).wh_product)


# --- reports ---------------------------------------------------------------

def sales_by_year(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.sales_by_year(t.wh_fact, t.wh_calendar)


def top_products(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.top_products(t.wh_fact, t.wh_product)


def category_breakdown(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.category_breakdown(t.wh_fact, t.wh_product)


def changed_products(spark, tables_dir):
    return reports.changed_products(_t(spark, tables_dir).wh_product)


def segment_performance(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.segment_performance(t.wh_fact, t.wh_customer)


def monthly_trend(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.monthly_trend(t.wh_fact, t.wh_calendar)


def top_customers(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.top_customers(t.wh_fact, t.wh_customer)


def market_region_margin(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.market_region_margin(t.wh_fact, t.wh_customer)


def ship_mode_analysis(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.ship_mode_analysis(t.wh_fact, t.wh_calendar)


def loss_making_products(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.loss_making_products(t.wh_fact, t.wh_product)


def current_products(spark, tables_dir):
    return reports.current_products(_t(spark, tables_dir).wh_product)


def orders_as_sold(spark, tables_dir):
    t = _t(spark, tables_dir)
    return reports.orders_as_sold(t.wh_fact, t.wh_product)


def product_versions(spark, tables_dir, product_id: str = "SKU-00000000"):
    return reports.product_versions(_t(spark, tables_dir).wh_product, product_id)


# --- dashboard -------------------------------------------------------------

def overview_kpis(spark, tables_dir):
    return dashboard.overview_kpis(_t(spark, tables_dir).wh_fact)


def approx_overview_kpis(spark, tables_dir):
    return dashboard.approx_overview_kpis(_t(spark, tables_dir).wh_fact)


def yearly_trend(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.yearly_trend(t.wh_fact, t.wh_calendar)


def market_sales(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.market_sales(t.wh_fact, t.wh_customer)


def quarterly_sales(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.quarterly_sales(t.wh_fact, t.wh_calendar)


def ship_mode_mix(spark, tables_dir):
    return dashboard.ship_mode_mix(_t(spark, tables_dir).wh_fact)


def month_seasonality(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.month_seasonality(t.wh_fact, t.wh_calendar)


def top_n_products(spark, tables_dir, n: int = 15):
    t = _t(spark, tables_dir)
    return dashboard.top_n_products(t.wh_fact, t.wh_product, n)


def category_margin(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.category_margin(t.wh_fact, t.wh_product)


def category_tree(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.category_tree(t.wh_fact, t.wh_product)


def subcategory_performance(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.subcategory_performance(t.wh_fact, t.wh_product)


def worst_products(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.worst_products(t.wh_fact, t.wh_product)


def segment_overview(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.segment_overview(t.wh_fact, t.wh_customer)


def top_n_customers(spark, tables_dir, n: int = 20):
    t = _t(spark, tables_dir)
    return dashboard.top_n_customers(t.wh_fact, t.wh_customer, n)


def region_performance(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.region_performance(t.wh_fact, t.wh_customer)


def top_countries(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.top_countries(t.wh_fact, t.wh_customer)


def segment_market_sales(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.segment_market_sales(t.wh_fact, t.wh_customer)


def year_quarter_pivot(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.year_quarter_pivot(t.wh_fact, t.wh_calendar)


def segment_market_pivot(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.segment_market_pivot(t.wh_fact, t.wh_customer)


def market_share(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.market_share(t.wh_fact, t.wh_customer)


def category_rollup(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.category_rollup(t.wh_fact, t.wh_product)


def approx_customers_by_market_year(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.approx_customers_by_market_year(t.wh_fact, t.wh_customer, t.wh_calendar)


def approx_sales_quantiles_by_category(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dashboard.approx_sales_quantiles_by_category(t.wh_fact, t.wh_product)


# --- product history -------------------------------------------------------

def scd2_summary(spark, tables_dir):
    return history.scd2_summary(_t(spark, tables_dir).wh_product)


def version_distribution(spark, tables_dir):
    return history.version_distribution(_t(spark, tables_dir).wh_product)


def multi_version_products(spark, tables_dir):
    return history.multi_version_products(_t(spark, tables_dir).wh_product)


def product_search(spark, tables_dir, pattern: str = "sku-00000", sort: str = "versions"):
    return history.product_search(_t(spark, tables_dir).wh_product, pattern, sort)


def product_history(spark, tables_dir, as_of: dt.date | str | None = "2025-06-30"):
    return history.product_history(_t(spark, tables_dir).wh_product, as_of)


def version_revenue(spark, tables_dir):
    t = _t(spark, tables_dir)
    return history.version_revenue(t.wh_product, t.wh_fact)


def version_monthly_sales(spark, tables_dir):
    t = _t(spark, tables_dir)
    return history.version_monthly_sales(t.wh_fact, t.wh_product, t.wh_calendar)


def version_timeline(spark, tables_dir, as_of: dt.date | str | None = "2025-06-30"):
    return history.version_timeline(_t(spark, tables_dir).wh_product, as_of)


def version_change_log(spark, tables_dir):
    return history.version_change_log(_t(spark, tables_dir).wh_product)


def version_table(spark, tables_dir):
    return history.version_table(_t(spark, tables_dir).wh_product)


# --- loads (results are written under the session's shared scratch folder) --

def _wh(t: TableFolder) -> tuple:
    return t.wh_fact, t.wh_customer, t.wh_product, t.wh_calendar


def star_build_run(spark, tables_dir, root: str | None = None):
    """The checked load; returns the check report even when the load is refused."""
    root = root or scratch_path(spark, "warehouse")
    try:
        return loads.star_build_run(spark, _t(spark, tables_dir).order_lines, root)
    except quality.QualityCheckError as failed:
        return failed.report


def clean_star_load(spark, tables_dir, root: str | None = None):
    """The load that sets unusable lines aside; returns the published facts, and fails if a check does."""
    root = root or scratch_path(spark, "warehouse")
    loads.clean_star_load(spark, _t(spark, tables_dir).order_lines, root)
    return warehouse.read_published(spark, root)["fact_orders"]


def warehouse_reload(spark, tables_dir, root: str | None = None):
    root = root or scratch_path(spark, "warehouse")
    return loads.warehouse_reload(spark, _t(spark, tables_dir).order_lines, root)


def report_suite(spark, tables_dir, out_dir: str | None = None):
    out_dir = out_dir or scratch_path(spark, "reports")
    return loads.report_suite(spark, *_wh(_t(spark, tables_dir)), out_dir)


def dashboard_refresh(spark, tables_dir, out_dir: str | None = None,
                      as_of: str | None = "2025-06-30"):
    out_dir = out_dir or scratch_path(spark, "dashboard")
    return loads.dashboard_refresh(spark, *_wh(_t(spark, tables_dir)), out_dir, as_of)


# --- incremental merges ----------------------------------------------------

@contextmanager
def _arrivals(spark, tables_dir, cutoff):
    """(lines before ``cutoff``, lines from it on), parsed once for the whole run."""
    staged = ingest.cleanse_order_lines(_t(spark, tables_dir).order_lines, keep=("received_at",))
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield incremental.split_by_arrival(staged, cutoff)
    finally:
        staged.unpersist()


def customer_dim_merge(spark, tables_dir, cutoff: str = DEFAULT_CUTOFF,
                       store_path: str | None = None):
    store = VersionedTable(spark, store_path or scratch_path(spark, "dim_customer"))
    with _arrivals(spark, tables_dir, cutoff) as (before, after):
        store.write(incremental.merge_customers(None, before))
        store.write(incremental.merge_customers(store.read(), after))
    return store.read()


def product_history_merge(spark, tables_dir, cutoff: str = DEFAULT_CUTOFF,
                          store_path: str | None = None):
    root = store_path or scratch_path(spark, "product_history")
    with _arrivals(spark, tables_dir, cutoff) as (before, after):
        incremental.load_history(MonthlyTables(spark, root), f"before {cutoff}", before)
        incremental.load_history(MonthlyTables(spark, root), f"from {cutoff}", after)
    return MonthlyTables(spark, root).read(incremental.VERSIONS).select(*incremental.PRODUCT_COLUMNS)


def fact_incremental_append(spark, tables_dir, cutoff: str = DEFAULT_CUTOFF,
                            store_path: str | None = None):
    """Initial load of lines before ``cutoff``, then an increment; returns the fact table."""
    root = store_path or scratch_path(spark, "star")
    with _arrivals(spark, tables_dir, cutoff) as (before, after):
        incremental.load_star(MonthlyTables(spark, root), f"before {cutoff}", before)
        incremental.load_star(MonthlyTables(spark, root), f"from {cutoff}", after)
    return MonthlyTables(spark, root).read(incremental.FACTS).drop(incremental.MONTH)


# --- streaming -------------------------------------------------------------

def order_lines_stream_ingest(spark, tables_dir, staging_path: str | None = None,
                              checkpoint_path: str | None = None):
    """Stream the order lines into staging until caught up; returns the staging table."""
    schema = _t(spark, tables_dir).order_lines.schema
    return stream_ingest.ingest_available(
        spark, tables_dir, "{order_lines.parquet}", schema,
        staging_path or scratch_path(spark, "staging"),
        checkpoint_path or scratch_path(spark, "staging-checkpoint"))


def streaming_daily_sales(spark, tables_dir, table_path: str | None = None,
                          checkpoint_path: str | None = None):
    """Maintain daily totals from the order-line stream until caught up; returns them."""
    schema = _t(spark, tables_dir).order_lines.schema
    table = VersionedTable(spark, table_path or scratch_path(spark, "daily-sales"))
    stream = stream_ingest.read_order_line_stream(spark, tables_dir, schema,
                                                  "{order_lines.parquet}")
    query = stream_daily.start_daily_sales(
        stream, table, checkpoint_path or scratch_path(spark, "daily-sales-checkpoint"))
    query.awaitTermination()
    return table.read()


def _event_stream(spark, tables_dir):
    return stream_ingest.read_order_line_stream(spark, tables_dir, _t(spark, tables_dir).table("events").schema,
                                                "{events.parquet}")


def user_sessions(spark, tables_dir, pause: dt.timedelta = dt.timedelta(hours=6), root: str | None = None,
                  checkpoint_path: str | None = None):
    """Stream the events into stored visits until caught up; returns the visits."""
    root = root or scratch_path(spark, "visits")
    visits.start_visits(_event_stream(spark, tables_dir), root,
                        checkpoint_path or scratch_path(spark, "visits-checkpoint"), pause).awaitTermination()
    return visits.read_visits(MonthlyTables(spark, root, event_store.DAY), pause)


def event_follow_up(spark, tables_dir, within: dt.timedelta = dt.timedelta(days=7), root: str | None = None,
                    checkpoint_path: str | None = None):
    """Stream the events into stored signups until caught up; returns what followed each signup."""
    root = root or scratch_path(spark, "follow-up")
    follow_up.start_follow_up(_event_stream(spark, tables_dir), root,
                              checkpoint_path or scratch_path(spark, "follow-up-checkpoint"), within).awaitTermination()
    return follow_up.read_follow_up(MonthlyTables(spark, root, event_store.DAY))


# --- arrival audits --------------------------------------------------------

def late_arrival_audit(spark, tables_dir):
    return ingest.late_arrival_audit(_t(spark, tables_dir).order_lines)


def redelivery_corrections(spark, tables_dir):
    return ingest.redelivery_corrections(_t(spark, tables_dir).order_lines)


# --- questions across loads and categories ----------------------------------

SALES_BY_PRODUCT_QUESTION = """
SELECT p.product_id, COUNT(*) AS lines, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS sales
FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_customer c ON f.customer_key = c.customer_key
JOIN dim_product_scd2 p ON f.product_key = p.product_key
WHERE d.full_date >= :since AND c.segment = :segment AND f.discount >= :discount
GROUP BY p.product_id
"""


def warehouse_sql(spark, tables_dir, query: str = SALES_BY_PRODUCT_QUESTION, args: dict | None = None):
    """Answer a SQL question on the warehouse; by default sales per product for given arguments."""
    fact, customer, product, calendar = _wh(_t(spark, tables_dir))
    tables = {"fact_orders": fact, "dim_customer": customer, "dim_product_scd2": product, "dim_date": calendar}
    defaults = {"since": dt.date(2023, 1, 1), "segment": "Business", "discount": Decimal("0.2")}
    return warehouse.query(spark, tables, query, defaults if args is None else args)


def product_history_as_of(spark, tables_dir, load_date: str = "2022-12-31",
                          load_dates: tuple[str, ...] = ("2021-12-31", "2022-12-31", "2023-12-31"),
                          table_path: str | None = None):
    """Publish the product dimension on every load date; returns the one of ``load_date``."""
    table = VersionedTable(spark, table_path or scratch_path(spark, "product-publications"))
    for day in load_dates:
        loads.publish_products(_t(spark, tables_dir).order_lines, table, dt.date.fromisoformat(day))
    return loads.products_published_on(table, dt.date.fromisoformat(load_date))


def like_for_like_category_sales(spark, tables_dir):
    fact, _, product, calendar = _wh(_t(spark, tables_dir))
    return reports.like_for_like_category_sales(fact, product, calendar)


def restated_category_sales(spark, tables_dir, earlier: str = "2023-12-31", later: str = "2024-12-31",
                            root: str | None = None):
    """Publish the warehouse of both load dates, where missing, and compare their category sales."""
    root, days = root or scratch_path(spark, "publications"), [dt.date.fromisoformat(d) for d in (earlier, later)]
    loads.publish_warehouses(spark, _t(spark, tables_dir).order_lines, root, days)
    return reports.restated_category_sales(*[loads.warehouse_published_on(spark, root, day) for day in days])


# --- rankings, the stored cube and bucketed tables ---------------------------

def customer_value_deciles(spark, tables_dir):
    t = _t(spark, tables_dir)
    return rankings.customer_value_deciles(t.wh_fact, t.wh_customer)


def customer_retention(spark, tables_dir):
    t = _t(spark, tables_dir)
    return retention.customer_retention(t.wh_fact, t.wh_calendar)


def moving_product_sales(spark, tables_dir):
    t = _t(spark, tables_dir)
    return rankings.moving_product_sales(t.wh_fact, t.wh_product, t.wh_calendar)


def order_count_cube(spark, tables_dir, store_path: str | None = None, cutoff: int = 20240101):
    """Store the facts' cells in two loads, the days before ``cutoff`` and those from it on; return the cube."""
    fact, *dimensions = _wh(_t(spark, tables_dir))
    root = store_path or scratch_path(spark, "order-cube")
    for load, part in (("before", fact.where(F.col("date_key") < cutoff)), ("from", fact.where(F.col("date_key") >= cutoff))):
        cube.add_to_cube(MonthlyTables(spark, root), f"{load} {cutoff}", cube.cube_cells(part, *dimensions))
    return cube.order_count_cube(MonthlyTables(spark, root).read(cube.CUBE))


def bucketed_warehouse(spark, tables_dir, buckets: int | None = None, folder: str | None = None):
    """Store facts and product versions in buckets, and sum sales by category from them."""
    t = _t(spark, tables_dir)
    tables = bucketed.store_bucketed(
        t.wh_fact, t.wh_product, folder or scratch_path(spark, "bucketed"), f"bucketed_{uuid4().hex}",
        buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return bucketed.category_sales(*tables)
