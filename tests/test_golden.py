"""The golden export through the whole build, with hand-derived results."""

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import golden_raw
from starmart.plans import dashboard, history, ingest, quality, reports, star

D = dt.date


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    raw = golden_raw(spark, str(tmp_path_factory.mktemp("golden")))
    staged = ingest.cleanse_order_lines(raw)
    built = star.build_star(staged)
    return raw, staged, built


def test_versions(golden):
    _, _, s = golden
    got = [(r.product_key, r.product_id, r.product_name, r.start_date, r.end_date, r.is_current)
           for r in s.dim_product_scd2.orderBy("product_key").collect()]
    assert got == [
        (1, "P-1", "Pad", D(2012, 12, 30), D(2013, 1, 31), False),
        (2, "P-1", "Pad XL", D(2013, 2, 1), D(2013, 4, 9), False),
        (3, "P-1", "Pad", D(2013, 4, 10), None, True),
        (4, "P-2", 'Phone 5", Black', D(2012, 12, 30), None, True),
        (5, "P-3", "Stool", D(2013, 4, 10), None, True),
    ]
    days = [r.days_active for r in history.product_history(s.dim_product_scd2, "2013-05-01")
            .orderBy("product_key").collect()]
    assert days == [33, 68, 21, 122, 21]


def test_calendar_and_customers(golden):
    _, _, s = golden
    cal = s.dim_date.orderBy("date_key").collect()
    assert len(cal) == 108
    assert (cal[0].full_date, cal[0].weekday, cal[0].weekday_name) == (D(2012, 12, 30), 6, "Sunday")
    assert cal[-1].full_date == D(2013, 4, 16)
    assert cal[0].month_name == "December" and cal[0].is_weekend
    cust = [(r.customer_key, r.customer_name, r.state)
            for r in s.dim_customer.orderBy("customer_key").collect()]
    assert cust == [(1, "Ada Ng", "Ohio"), (2, "Ada Ng", "Texas"), (3, "Bo Li", None),
                    (4, "Cy Oz", "Bavaria")]


def test_fact_keys_and_lookups(golden):
    _, _, s = golden
    # Facts carry no line number; each golden line is told apart by order id and sales.
    facts = s.fact_orders.collect()
    assert len(facts) == 8
    keyed = sorted(facts, key=lambda f: f.fact_key)
    assert [f.fact_key for f in keyed] == list(range(1, 9))
    expect = {  # (order_id, sales) -> (customer_key, product_key)
        ("O-1", Decimal("100.0000")): (1, 1), ("O-1", Decimal("200.0000")): (1, 4),
        ("O-2", Decimal("50.0000")): (2, 1), ("O-3", Decimal("80.0000")): (3, 2),
        ("O-4", Decimal("120.0000")): (3, 2), ("O-5", None): (4, 3),
        ("O-5", Decimal("0.0000")): (4, 5), ("O-6", Decimal("60.0000")): (1, 3)}
    got = {(f.order_id, f.sales): (f.customer_key, f.product_key) for f in facts}
    assert got == expect
    # fact keys follow order date
    dates = [f.date_key for f in keyed]
    assert dates == sorted(dates)


def _wh(s):
    return s.fact_orders, s.dim_customer, s.dim_product_scd2, s.dim_date


def test_reports(golden):
    _, _, s = golden
    fact, cust, prod, cal = _wh(s)
    r1 = [(r.year, r.total_sales, r.total_profit, r.profit_margin_pct, r.total_orders)
          for r in reports.sales_by_year(fact, cal).collect()]
    assert r1 == [(2012, Decimal("300.0000"), Decimal("-30.0000"), -10.0, 1),
                  (2013, Decimal("310.0000"), Decimal("85.0000"), 27.42, 5)]
    r2 = [(r.product_name, r.total_sales, r.total_profit, r.units_sold, r.profit_margin_pct)
          for r in reports.top_products(fact, prod).collect()]
    assert r2 == [('Phone 5", Black', Decimal("200.0000"), Decimal("-50.0000"), 1, -25.0),
                  ("Pad", Decimal("60.0000"), Decimal("52.0000"), 5, 86.67),
                  ("Stool", Decimal("0.0000"), Decimal("-15.0000"), 1, None)]
    r6 = [(r.year, r.month, r.total_sales, r.mom_sales_change)
          for r in reports.monthly_trend(fact, cal).collect()]
    assert r6 == [(2012, 12, Decimal("300.0000"), None),
                  (2013, 1, Decimal("50.0000"), Decimal("-250.0000")),
                  (2013, 2, Decimal("200.0000"), Decimal("150.0000")),
                  (2013, 4, Decimal("60.0000"), Decimal("-140.0000"))]
    r9 = {r.ship_mode: r.avg_days_to_ship for r in reports.ship_mode_analysis(fact, cal).collect()}
    assert r9 == {"Standard Class": 4.2, "First Class": 2.0, "Second Class": 2.0, "Same Day": 0.0}
    v17 = history.scd2_summary(prod).first()
    assert tuple(v17) == (3, 1, 3, 2)
    kpis = dashboard.overview_kpis(fact).first()
    assert (kpis.total_orders, kpis.customers) == (6, 4)


def test_checks_pass_on_golden(golden):
    _, _, s = golden
    fact, cust, prod, cal = _wh(s)
    report = quality.quality_report(fact, cust, prod, cal).collect()
    assert [r.violations for r in report] == [0, 0, 0, 0, 0]
    assert {r.status for r in report} == {"PASS"}
    tables = {"wh_fact": fact, "wh_customer": cust, "wh_product": prod, "wh_calendar": cal}
    rules = quality.check_constraints(tables).collect()
    bad = [(r.table_name, r.rule, r.violations) for r in rules if r.violations]
    # The golden star has no null required values, duplicates or orphans.
    assert bad == []


def test_orphans_injected(golden, spark):
    _, _, s = golden
    fact, cust, prod, cal = _wh(s)
    cust2 = cust.where("customer_key != 3")
    prod2 = prod.where("product_key != 1")
    cal2 = cal.where("date_key != 20130410")
    assert quality.check_orphan_customers(fact, cust2).first().violations == 2
    assert quality.check_orphan_products(fact, prod2).first().violations == 2
    assert quality.check_orphan_dates(fact, cal2).first().violations == 2
