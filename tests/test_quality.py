"""Quality checks on tables with injected faults, where the right count is known."""

import datetime as dt

import pytest

from starmart.plans import quality
from starmart.schemas import FACT_SCHEMA

D = dt.date


def _facts(spark, rows):
    schema = FACT_SCHEMA
    names = [f.name for f in schema.fields]
    base = dict(zip(names, [None] * len(names)))
    data = []
    for r in rows:
        rec = dict(base)
        rec.update(r)
        data.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(data, schema.simpleString())


def test_duplicates_count_groups(spark):
    line = {"order_id": "O-1", "date_key": 20200101, "customer_key": 1, "product_key": 1,
            "quantity": 2}
    facts = _facts(spark, [dict(line, fact_key=i) for i in (1, 2, 3)]
                   + [dict(line, fact_key=4, quantity=3)]
                   + [dict(line, fact_key=5, order_id=None), dict(line, fact_key=6, order_id=None)])
    assert quality.check_duplicate_lines(facts).first().violations == 2


def test_scd2_validity_conditions(spark):
    rows = [
        (1, "P", "a", None, None, None, D(2020, 1, 5), False),        # null start
        (2, "P", "a", None, None, D(2020, 1, 5), D(2020, 1, 1), False),  # end before start
        (3, "P", "a", None, None, D(2020, 1, 1), D(2020, 1, 9), True),   # current with an end
        (4, "P", "a", None, None, D(2020, 1, 1), None, False),           # expired without an end
        (5, "P", "a", None, None, D(2020, 1, 1), None, True),            # fine
        (6, "P", "a", None, None, None, D(2019, 1, 1), True),            # three faults, one row
    ]
    products = spark.createDataFrame(
        rows, "product_key bigint, product_id string, product_name string, category string, "
              "sub_category string, start_date date, end_date date, is_current boolean")
    assert quality.check_scd2_validity(products).first().violations == 5


def test_null_flag_meets_no_flag_rule(spark):
    products = spark.createDataFrame(
        [(1, "P", D(2020, 1, 1), None, None), (2, "P", D(2020, 1, 1), D(2020, 2, 1), None)],
        "product_key bigint, product_id string, start_date date, end_date date, "
        "is_current boolean")
    assert quality.check_scd2_validity(products).first().violations == 0


def test_null_keys_are_orphans(spark):
    facts = _facts(spark, [{"fact_key": 1, "customer_key": None}, {"fact_key": 2, "customer_key": 7},
                           {"fact_key": 3, "customer_key": 7}, {"fact_key": 4, "customer_key": 9}])
    customers = spark.createDataFrame([(7, "x"), (7, "y")], "customer_key bigint, customer_name string")
    assert quality.check_orphan_customers(facts, customers).first().violations == 2


def test_quality_report_keeps_running_and_raises(spark):
    facts = _facts(spark, [{"fact_key": 1, "order_id": "O", "date_key": 1, "customer_key": 1,
                            "product_key": 1}])
    customers = spark.createDataFrame([(1, "x")], "customer_key bigint, customer_name string")
    products = spark.createDataFrame([(2, "P", D(2020, 1, 1), None, True)],
                                     "product_key bigint, product_id string, start_date date, "
                                     "end_date date, is_current boolean")
    calendar = spark.createDataFrame([(1, D(2020, 1, 1))], "date_key int, full_date date")
    report = quality.quality_report(facts, customers, products, calendar)
    rows = report.collect()
    assert [r.status for r in rows] == ["PASS", "PASS", "PASS", "FAIL", "PASS"]
    with pytest.raises(quality.QualityCheckError) as err:
        quality.raise_on_failure(report)
    assert err.value.failures == [(quality.CHECK_ORPHAN_PRODUCTS, 1)]


def test_constraints(spark):
    cal = spark.createDataFrame([(1, D(2020, 1, 1)), (1, D(2020, 1, 2)), (None, D(2020, 1, 2))],
                                "date_key int, full_date date")
    cust = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, None, None)],
                                 "customer_key bigint, customer_name string, segment string")
    for c in ["state", "country", "market", "region"]:
        cust = cust.withColumn(c, cust.segment)
    prod = spark.createDataFrame([(1, "P", D(2020, 1, 1), True), (2, "P", D(2020, 1, 1), None)],
                                 "product_key bigint, product_id string, start_date date, "
                                 "is_current boolean")
    facts = _facts(spark, [{"fact_key": 1, "order_id": "O", "date_key": 1, "ship_date_key": 5,
                            "customer_key": 9, "product_key": 1},
                           {"fact_key": 1, "order_id": None, "date_key": None,
                            "customer_key": 1, "product_key": 2}])
    got = {(r.table_name, r.rule): r.violations for r in quality.check_constraints(
        {"wh_calendar": cal, "wh_customer": cust, "wh_product": prod, "wh_fact": facts}).collect()}
    assert got[("wh_calendar", "unique(date_key)")] == 2
    assert got[("wh_calendar", "unique(full_date)")] == 2
    assert got[("wh_calendar", "not_null(date_key)")] == 1
    assert got[("wh_customer", "unique(customer_name,segment,state,country,market,region)")] == 0
    assert got[("wh_customer", "not_null(customer_name)")] == 1
    assert got[("wh_product", "unique(product_id,start_date)")] == 2
    assert got[("wh_product", "not_null(is_current)")] == 1
    assert got[("wh_fact", "unique(fact_key)")] == 2
    assert got[("wh_fact", "not_null(order_id)")] == 1
    assert got[("wh_fact", "fk(ship_date_key)")] == 1
    assert got[("wh_fact", "fk(customer_key)")] == 1
    assert got[("wh_fact", "fk(date_key)")] == 0
