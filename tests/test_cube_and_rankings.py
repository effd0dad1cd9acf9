"""The stored cube, bucketed tables and global ranks."""

import datetime as dt
import os
import random

from compare import duck
from fixtures import sorted_rows
from starmart import runs
from starmart.plans import cube, rankings
from starmart.sources import bucketed
from starmart.sources.monthly import MonthlyTables
from starmart.sources.tables import TableFolder

CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN GROUPING(year) = 0 THEN 'year' END, CASE WHEN GROUPING(market) = 0 THEN 'market' END,
                 CASE WHEN GROUPING(segment) = 0 THEN 'segment' END, CASE WHEN GROUPING(category) = 0 THEN 'category' END) AS kept,
       year, market, segment, category, COUNT(*) AS lines, CAST(COALESCE(SUM(sales), 0) AS DECIMAL(22,4)) AS sales,
       COUNT(DISTINCT order_id) AS orders
FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key JOIN wh_product p ON f.product_key = p.product_key
JOIN wh_calendar d ON f.date_key = d.date_key GROUP BY CUBE (year, market, segment, category)
"""


def _close(got, exact):
    return got == exact if exact < 100 else abs(got - exact) <= 0.02 * exact


def test_cube_counts_orders_of_every_choice(spark, sf001):
    got = {tuple(r[:5]): tuple(r[5:]) for r in runs.order_count_cube(spark, sf001).collect()}
    want = {tuple(r[:5]): tuple(r[5:]) for r in duck(sf001).sql(CUBE_SQL).fetchall()}
    assert got.keys() == want.keys() and len({k[0] for k in got}) == 16
    for key, (lines, sales, orders) in want.items():
        assert got[key][:2] == (lines, sales) and _close(got[key][2], orders), key


def test_selections_come_from_the_store_and_new_months_merge_in(spark, sf001, scratch_dir):
    t = TableFolder(spark, sf001)
    dims = (t.wh_customer, t.wh_product, t.wh_calendar)
    parts = [t.wh_fact.where("date_key < 20230601"), t.wh_fact.where("date_key >= 20230601")]
    for name, part in zip(("a", "b"), parts):
        for _ in range(2):  # a load that runs again changes nothing
            cube.add_to_cube(MonthlyTables(spark, scratch_dir), name, cube.cube_cells(part, *dims))
    cells = MonthlyTables(spark, scratch_dir).read(cube.CUBE)
    markets = [r.market for r in t.wh_customer.select("market").distinct().orderBy("market").limit(2).collect()]
    got = cube.selection_totals(cells, year=[2022, 2023], market=markets).first()
    lines, sales, orders = duck(sf001).sql(f"""
        SELECT COUNT(*), CAST(SUM(sales) AS DECIMAL(22,4)), COUNT(DISTINCT order_id)
        FROM wh_fact f JOIN wh_customer c ON f.customer_key = c.customer_key JOIN wh_product p ON f.product_key = p.product_key
        JOIN wh_calendar d ON f.date_key = d.date_key
        WHERE year IN (2022, 2023) AND market IN ({', '.join(f"'{m}'" for m in markets if m)})""").fetchall()[0]
    assert (got.lines, got.sales) == (lines, sales) and _close(got.orders, orders)
    some_null = cells.selectExpr("* except (segment)", "nullif(segment, 'Household') as segment")
    missing = cube.selection_totals(some_null, segment=[None]).first()
    assert missing.lines == cells.where("segment = 'Household' or segment is null").agg({"lines": "sum"}).first()[0]
    assert tuple(cube.selection_totals(cells, year=[1900]).first()) == (0, 0, 0)


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().split("Join", 1)[1].count("Exchange")


def test_bucketed_tables_join_where_they_lie(spark, sf001, scratch_dir):
    t = TableFolder(spark, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        first = bucketed.store_bucketed(t.wh_fact, t.wh_product, scratch_dir, "stored", 4)
        again = bucketed.attach_bucketed(spark, scratch_dir, "attached", 4)
        plain = t.wh_fact.join(t.wh_product.select("product_key", "category"), "product_key").groupBy("category").count()
        assert _exchanges(plain) == 2
        for tables in (first, again):
            sales = bucketed.category_sales(*tables)
            assert _exchanges(sales) == 0
            per_category = sales.groupBy("category").agg({"lines": "sum"})
            assert sorted_rows(per_category.collect()) == sorted_rows(plain.collect())
        # The busiest product is spread over buckets.
        assert first[0].where("product_key between 1 and 25").select("slice").distinct().count() == bucketed.SLICES
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for name in ("stored_fact", "stored_product", "attached_fact", "attached_product"):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert os.path.isdir(f"{scratch_dir}/fact")


def test_few_customers_have_a_tenth_each(spark):
    for n in (0, 1, 9, 10, 23):
        rng = random.Random(n)
        profit = {k: rng.choice([None, 5, -3, k % 4]) for k in rng.sample(range(10 ** 9), n)}
        fact = spark.createDataFrame([*profit.items(), (-1, 1)], "customer_key long, profit long").selectExpr(
            "customer_key", "cast(profit as decimal(12,4)) as profit", "cast(profit as decimal(12,4)) as sales")
        customer = spark.createDataFrame([(k, "c", None) for k in profit], "customer_key long, customer_name string, segment string")
        rows = sorted(rankings.customer_value_deciles(fact, customer).collect(), key=lambda r: r.position)
        order = sorted(profit, key=lambda k: (-(profit[k] or 0), k))
        assert [r.customer_key for r in rows] == order and [r.position for r in rows] == list(range(1, n + 1))
        size, larger = divmod(n, 10)
        assert [r.decile for r in rows] == [d for d in range(1, 11) for _ in range(size + (d <= larger))]
        assert [r.running_profit for r in rows] == [sum(profit[k] or 0 for k in order[:i + 1]) for i in range(n)]


def test_moving_sales_count_calendar_days(spark):
    start, rng = dt.date(2023, 1, 1), random.Random(4)
    days = [start + dt.timedelta(d) for d in range(120)]
    calendar = spark.createDataFrame([(i, d) for i, d in enumerate(days) if i % 11], "date_key int, full_date date")
    sold = [(rng.randrange(3), rng.choice(range(120)), rng.choice([None, 1, 10])) for _ in range(90)]
    fact = spark.createDataFrame(sold, "product_key long, date_key int, sales long")
    product = spark.createDataFrame([(0, "A"), (1, "A"), (2, "B")], "product_key long, product_id string")
    total = {}
    for key, day, sales in sold:
        if day % 11:
            total["AAB"[key], day] = total.get(("AAB"[key], day), 0) + (sales or 0)
    want = [(p, days[d], s, sum(total.get((p, d - i), 0) for i in range(28)), sum(total.get((p, d - i), 0) for i in range(28, 56)))
            for (p, d), s in total.items()]
    got = rankings.moving_product_sales(fact, product, calendar).collect()
    assert sorted((r[0], r[1], *map(int, r[2:])) for r in got) == sorted(want)
