"""SQL questions on the warehouse and publications of the product dimension, with made-up rows."""

import datetime as dt
from decimal import Decimal

from fixtures import line, raw_lines, sorted_rows
from starmart.plans import loads
from starmart.sources.versioned import VersionedTable


def _tables(spark):
    return {
        "fact_orders": spark.createDataFrame(
            [(1, 20230105, 1, 1, "10"), (2, 20230106, 1, 2, "5"), (3, 20230106, 2, 1, "7"), (4, 20230107, 9, 1, "99")],
            "fact_key long, date_key int, customer_key long, product_key long, sales string").selectExpr(
                "* except (sales)", "cast(sales as decimal(12,4)) as sales", "cast(0.2 as decimal(6,4)) as discount"),
        "dim_customer": spark.createDataFrame([(1, "Business"), (2, "Business' OR '1'='1")], "customer_key long, segment string"),
        "dim_product_scd2": spark.createDataFrame([(1, "P"), (2, "Q")], "product_key long, product_id string"),
        "dim_date": spark.createDataFrame([(20230105, dt.date(2023, 1, 5)), (20230106, dt.date(2023, 1, 6))],
                                          "date_key int, full_date date")}


def test_a_later_load_changes_no_earlier_publication(spark, scratch_dir):
    table, first = VersionedTable(spark, scratch_dir), dt.date(2023, 1, 31)
    rows = [line("1/1/2023", product_name="A", received_at=dt.datetime(2023, 1, 31, 23, 59)),
            line("1/9/2023", product_name="B", received_at=dt.datetime(2023, 2, 1))]
    loads.publish_products(raw_lines(spark, rows), table, first)
    loads.publish_products(raw_lines(spark, rows), table, dt.date(2023, 2, 1))

    def versions(day):
        return sorted_rows((r.product_name, r.start_date, r.end_date, r.is_current)
                           for r in loads.products_published_on(table, day).collect())

    assert versions(first) == [("A", dt.date(2023, 1, 1), None, True)]
    assert versions(dt.date(2023, 2, 1)) == [("A", dt.date(2023, 1, 1), dt.date(2023, 1, 8), False),
                                             ("B", dt.date(2023, 1, 9), None, True)]
