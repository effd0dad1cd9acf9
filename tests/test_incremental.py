"""Incremental merges give the same tables as a full rebuild over all lines."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from fixtures import line, raw_lines, sorted_rows
from starmart.plans import incremental, ingest, star
from starmart.schemas import CUSTOMER_COLUMNS
from starmart.sources.monthly import MonthlyTables
from starmart.sources.versioned import VersionedTable

T0 = dt.datetime(2024, 1, 1)
CUTOFF = "2024-01-01 00:00:00"


def _feed(spark):
    """Made-up lines in two arrival waves; the second holds late lines for old days."""
    rng = random.Random(5)
    rows = []
    for i in range(240):
        late = i % 3 == 0
        day = dt.date(2023, 6, 1) + dt.timedelta(days=rng.randrange(40))
        received = T0 + dt.timedelta(hours=i) if late else T0 - dt.timedelta(days=1, hours=i)
        rows.append(line(f"{day.month}/{day.day}/{day.year}", product_id=f"P{rng.randrange(4)}",
                         product_name=rng.choice(["A", "B"]),
                         category=rng.choice(["x", "y", None]),
                         customer_name=rng.choice(["ann", "bob", None, "cy"]),
                         state=rng.choice(["s1", None]), received_at=received,
                         order_id=f"O{i // 2}", sales=str(i)))
    staged = ingest.cleanse_order_lines(raw_lines(spark, rows), keep=("received_at",))
    return staged


def _history_rows(df):
    return sorted_rows((r.product_id, r.product_name, r.category, r.sub_category, r.start_date,
                        r.end_date, r.is_current) for r in df.collect())


def test_history_merge_equals_rebuild(spark, scratch_dir):
    staged = _feed(spark)
    root = os.path.join(scratch_dir, "hist")
    before, after = incremental.split_by_arrival(staged, CUTOFF)
    for load_id, lines in (("first", before), ("late", after), ("late", after)):
        incremental.load_history(MonthlyTables(spark, root), load_id, lines)
    result = MonthlyTables(spark, root).read(incremental.VERSIONS)
    full = star.dim_product_scd2(staged.drop("received_at"))
    assert _history_rows(result) == _history_rows(full)
    keys = [r.product_key for r in result.collect()]
    assert None not in keys and len(keys) == len(set(keys))


def test_first_load_writes_facts_where_they_were_numbered(spark, scratch_dir, monkeypatch):
    hints, hint = [], DataFrame.hint
    monkeypatch.setattr(DataFrame, "hint", lambda df, *args: hints.append(df.columns) or hint(df, *args))
    tables = MonthlyTables(spark, os.path.join(scratch_dir, "star"))
    incremental.load_star(tables, "first", _feed(spark).drop("received_at"))
    assert not [columns for columns in hints if "fact_key" in columns]
    assert tables.read(incremental.FACTS).count() == 240


def test_customer_merge_keeps_keys_and_is_idempotent(spark, scratch_dir):
    staged = _feed(spark)
    before, after = incremental.split_by_arrival(staged, "2024-01-01 00:00:00")
    store = VersionedTable(spark, os.path.join(scratch_dir, "cust"))
    store.write(incremental.merge_customers(None, before))
    old = {tuple(r)[1:]: r.customer_key for r in store.read().collect()}
    store.write(incremental.merge_customers(store.read(), after))
    once = sorted_rows(store.read().collect())
    store.write(incremental.merge_customers(store.read(), after))
    assert sorted_rows(store.read().collect()) == once
    new = {r[1:]: r[0] for r in once}
    assert all(new[k] == v for k, v in old.items())
    assert sorted(new.values()) == list(range(1, len(new) + 1))
    full = star.dim_customer(staged.drop("received_at"))
    assert sorted_rows(tuple(r)[1:] for r in full.collect()) == sorted_rows(new)


def _described(facts, customers, products):
    """Fact rows with what their keys stand for, so that keys may differ."""
    c = {r.customer_key: [r[k] for k in CUSTOMER_COLUMNS] for r in customers.collect()}
    p = {r.product_key: (r.product_id, r.start_date) for r in products.collect()}
    return sorted_rows((r.order_id, r.date_key, str(c.get(r.customer_key)), p.get(r.product_key),
                        str(r.sales)) for r in facts.collect())


def _stored(spark, root):
    tables = MonthlyTables(spark, root)
    facts = tables.read(incremental.FACTS)
    keys = sorted(r.fact_key for r in facts.select("fact_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    return _described(facts, tables.read(incremental.CUSTOMERS), tables.read(incremental.VERSIONS))


def _rebuilt(staged):
    full = star.build_star(staged.drop("received_at"))
    return _described(full.fact_orders, full.dim_customer, full.dim_product_scd2)


def test_repeated_load_changes_nothing(spark, scratch_dir):
    staged, root = _feed(spark), os.path.join(scratch_dir, "star")
    before, after = incremental.split_by_arrival(staged, CUTOFF)
    for load_id, lines in (("first", before), ("late", after), ("late", after), ("first", before)):
        incremental.load_star(MonthlyTables(spark, root), load_id, lines)
    assert _stored(spark, root) == _rebuilt(staged)


@pytest.mark.parametrize("last_write", [incremental.CUSTOMERS, incremental.DAY_BUFFERS, incremental.FACTS])
def test_load_that_stopped_can_be_rerun(spark, scratch_dir, last_write):
    staged, root = _feed(spark), os.path.join(scratch_dir, "star")
    before, after = incremental.split_by_arrival(staged, CUTOFF)
    incremental.load_star(MonthlyTables(spark, root), "first", before)
    kept = _stored(spark, root)

    class Stopped(Exception):
        pass

    class StoppingTables(MonthlyTables):
        def write(self, table, rows):
            super().write(table, rows)
            if table == last_write:
                raise Stopped

    with pytest.raises(Stopped):
        incremental.load_star(StoppingTables(spark, root), "late", after)
    assert _stored(spark, root) == kept
    incremental.load_star(MonthlyTables(spark, root), "late", after)
    assert _stored(spark, root) == _rebuilt(staged)


def test_empty_loads(spark, scratch_dir):
    staged, root = _feed(spark), os.path.join(scratch_dir, "star")
    lines = staged.drop("received_at")
    for load_id, part in (("none", lines.limit(0)), ("all", lines), ("none again", lines.limit(0))):
        incremental.load_star(MonthlyTables(spark, root), load_id, part)
    assert _stored(spark, root) == _rebuilt(staged)


def test_only_touched_months_are_read_and_written(spark, scratch_dir):
    root = os.path.join(scratch_dir, "star")
    old, new = (ingest.cleanse_order_lines(raw_lines(spark, [
        line(f"{month}/1/2023", product_id=f"P{month}", product_name="A", order_id=f"O{month}")
        for month in months])) for months in ((6, 7, 8), (8,)))
    incremental.load_star(MonthlyTables(spark, root), "first", old)
    first = MonthlyTables(spark, root).folders[incremental.FACTS]
    incremental.load_star(MonthlyTables(spark, root), "second", new)
    tables = MonthlyTables(spark, root)
    second = tables.folders[incremental.FACTS]
    assert {m for m in second if second[m] != first.get(m)} == {"202308"}
    files = tables.read(incremental.FACTS, [202308]).inputFiles()
    assert files and all("/order_month=202308/" in f for f in files)
