"""Physical plans stay JVM-side and pruned; estimates stay inside their error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from fixtures import data_root
from starmart import runs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF"]

REPORTS = ["sales_by_year", "top_products", "category_breakdown", "segment_performance",
           "monthly_trend", "top_customers", "market_region_margin", "ship_mode_analysis",
           "loss_making_products", "overview_kpis", "market_share", "category_rollup",
           "version_monthly_sales", "version_revenue", "quality_report", "check_constraints",
           "product_asof_lookup", "approx_customers_by_market_year"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_nested_loop(spark, sample, name):
    plan = _plan(getattr(runs, name)(spark, sample))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_current_filter_and_pruning_reach_the_scan(spark, sample):
    plan = _plan(runs.top_products(spark, sample))
    assert "EqualTo(is_current,true)" in plan
    fact_scans = [ln for ln in plan.splitlines() if "wh_fact" in ln and "ReadSchema" in ln]
    assert fact_scans and all("order_priority" not in ln and "ship_mode" not in ln
                              for ln in fact_scans)


def test_calendar_is_broadcast(spark, sample):
    plan = _plan(runs.sales_by_year(spark, sample))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_facts_are_rolled_up_before_dimension_join(spark, sample):
    plan = _plan(runs.segment_overview(spark, sample))
    # a partial aggregate over the fact scan sits below the customer join
    assert plan.count("HashAggregate") >= 3


def test_approx_kpis_within_bounds(spark):
    for folder in ("sf0.01", "sf0.1"):
        tables = os.path.join(data_root(), folder)
        est = runs.approx_overview_kpis(spark, tables).first()
        exact = runs.overview_kpis(spark, tables).first()
        assert est.total_sales == exact.total_sales and est.margin_pct == exact.margin_pct
        assert abs(est.orders_estimate - exact.total_orders) <= 0.02 * exact.total_orders
        assert abs(est.customers_estimate - exact.customers) <= 0.02 * exact.customers


def test_approx_customers_within_bounds(spark):
    tables = os.path.join(data_root(), "sf0.1")
    est = runs.approx_customers_by_market_year(spark, tables)
    from starmart.sources.tables import TableFolder
    t = TableFolder(spark, tables)
    exact = (t.wh_fact.join(t.wh_customer, "customer_key").join(t.wh_calendar, "date_key")
             .groupBy("market", "year").agg(F.count_distinct("customer_key").alias("n")))
    rows = est.join(exact, [est.year == exact.year, est.market.eqNullSafe(exact.market)],
                    "full").collect()
    assert rows and all(r.n is not None and r.customers_estimate is not None for r in rows)
    for r in rows:
        if r.n < 100:
            assert r.customers_estimate == r.n
        assert abs(r.customers_estimate - r.n) <= 0.05 * r.n


def test_quantiles_are_values_within_rank_error(spark):
    tables = os.path.join(data_root(), "sf0.01")
    est = {r.category: r for r in runs.approx_sales_quantiles_by_category(spark, tables).collect()}
    from starmart.sources.tables import TableFolder
    t = TableFolder(spark, tables)
    lines = t.wh_fact.join(t.wh_product, "product_key").select("category", "sales")
    by_cat = {}
    for r in lines.collect():
        by_cat.setdefault(r.category, []).append(r.sales)
    assert set(by_cat) == set(est)
    for cat, values in by_cat.items():
        vals = sorted(v for v in values if v is not None)
        got = est[cat]
        assert got.n_lines == len(vals)
        if not vals:
            assert got.p50 is None
            continue
        for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            assert v in vals
            target = max(1, -(-int(q * len(vals) * 1000) // 1000))
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(p - target) for p in positions) <= 0.01 * len(vals) + 1
