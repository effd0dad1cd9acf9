"""The load that sets unusable lines aside, and the comparison of dated publications.

All lines are made up.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from fixtures import line, raw_lines, sorted_rows
from starmart.plans import ingest, loads, reports, star

DAY = dt.datetime(2023, 5, 1, 12)


def _feed():
    """Lines 1 to 7: sound, corrected, made sound and made unusable by a later delivery, and unusable ones."""
    later = {"received_at": DAY + dt.timedelta(days=3), "source_file": "b.resend"}
    first = {"received_at": DAY, "source_file": "a"}
    return [
        line("1/5/2023", row_id=1, sales="10", order_id="O1", **first),
        line("1/6/2023", row_id=2, sales="20", order_id="O1", **first),
        line("1/6/2023", row_id=2, sales="25", order_id="O1", **later),
        line("TBD", row_id=3, sales="30", order_id="O2", **first),
        line("7-1-2023", row_id=3, sales="30", order_id="O2", **later),
        line("1/8/2023", row_id=4, sales="40", order_id="O3", **first),
        line("2/30/2023", row_id=4, sales="40", order_id=None, **later),
        line("1/9/2023", row_id=5, customer_name=None, product_id=None, order_id="O4", **first),
        line("1/9/2023", row_id=6, product_name="B", sales="n/a", order_id="O4", **first),
        line("1/9/2023", row_id=7, sales="70", order_id="O4", state="Ohio", **first),
    ]


@pytest.mark.parametrize("most_ids", [0, 100])
def test_only_repeated_lines_are_merged(spark, monkeypatch, most_ids):
    feed = [*_feed(), line("1/3/2023", row_id=None, sales="1", received_at=DAY),
            line("1/4/2023", row_id=None, sales="2", received_at=DAY + dt.timedelta(days=1))]
    staged = ingest.cleanse_order_lines(raw_lines(spark, feed), keep=("source_file", "received_at"))
    plain, merged = ingest.latest_deliveries, []

    def noted(lines):
        merged.append({r.row_id for r in lines.select("row_id").collect()})
        return plain(lines)

    monkeypatch.setattr(ingest, "latest_deliveries", noted)
    got = ingest.current_deliveries(staged, most_ids)
    assert sorted_rows(got.select(*sorted(got.columns)).collect()) == sorted_rows(
        plain(staged).select(*sorted(got.columns)).collect())
    assert merged == [{2, 3, 4, None} if most_ids else {1, 2, 3, 4, 5, 6, 7, None}]


def test_clean_build_from_the_command_line(spark, scratch_dir):
    from starmart.__main__ import main
    lines, root = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "wh")
    raw_lines(spark, _feed()).write.parquet(lines)
    assert main(["build", "--lines", lines, "--warehouse", root]) == 1
    assert main(["build", "--clean", "--lines", lines, "--warehouse", root]) == 0
    assert loads.rejected_lines(spark, root).count() == 2


def test_late_lines_restate_category_sales(spark, scratch_dir):
    root = os.path.join(scratch_dir, "published")
    then, now = dt.date(2023, 5, 1), dt.date(2023, 5, 9)
    rows = [line("1/10/2023", category="Old", sales="100", received_at=DAY),
            line("3/1/2023", category="Old", sales="5", received_at=DAY),
            line("3/2/2023", category=None, product_id="Q", sales="7", received_at=DAY),
            line("junk", sales="1000", received_at=DAY),
            # Arrives later: a sale on the same day under a name that comes first, in another category.
            line("1/10/2023", product_name="0", category="New", sales="30", received_at=dt.datetime(2023, 5, 9, 23, 59, 59)),
            line("1/11/2023", product_id=None, sales="2", received_at=DAY + dt.timedelta(days=2)),
            line("1/12/2023", sales="9000", received_at=dt.datetime(2023, 5, 10))]
    for day in (then, now):
        loads.publish_warehouse(spark, raw_lines(spark, rows), root, day)
    # Publishing a day again, when more has arrived, leaves it as it was.
    loads.publish_warehouse(spark, raw_lines(spark, [*rows, line("1/1/2023", received_at=DAY)]), root, then)
    got = reports.restated_category_sales(*[loads.warehouse_published_on(spark, root, d) for d in (then, now)])
    assert sorted_rows(got.collect()) == sorted_rows([
        (year, month, category, *lines, *map(Decimal, sales)) for year, month, category, lines, sales in [
            (2023, 1, "Old", (1, 0), (100, 0, -100)), (2023, 1, "New", (0, 2), (0, 130, 130)),
            (2023, 1, None, (0, 1), (0, 2, 2)), (2023, 3, "Old", (1, 1), (5, 5, 0)),
            (2023, 3, None, (1, 1), (7, 7, 0))]])
    assert got.agg(F.sum("change")).first()[0] == 32


def test_dated_warehouses_equal_single_loads(spark, scratch_dir):
    days = [dt.date(2023, 5, 4), dt.date(2023, 5, 1), dt.date(2023, 5, 4)]
    raw, together, single = raw_lines(spark, _feed()), *[os.path.join(scratch_dir, n) for n in ("a", "b")]
    loads.publish_warehouses(spark, raw, together, days)
    for day in days:
        loads.publish_warehouse(spark, raw, single, day)
        got, want = [{n: sorted_rows(df.collect()) for n, df in loads.warehouse_published_on(spark, root, day).items()}
                     for root in (together, single)]
        assert got == want and got["fact_orders"]


def test_build_keeps_no_copy_of_the_lines(spark, monkeypatch):
    kept, persist = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    staged = ingest.cleanse_order_lines(raw_lines(spark, _feed()))
    assert star.build_star(staged).fact_orders.count() == len(_feed())
    assert kept and staged.columns not in kept
