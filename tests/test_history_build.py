"""Type-2 history, as-of lookups and dense keys on small built inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fixtures import line, raw_lines
from starmart.operators.keys import with_dense_key
from starmart.plans import ingest, star

D = dt.date


def _versions(spark, rows):
    staged = ingest.cleanse_order_lines(raw_lines(spark, rows))
    return [(r.product_id, r.product_name, r.category, r.start_date, r.end_date, r.is_current)
            for r in star.dim_product_scd2(staged).orderBy("product_key").collect()]


def test_rename_example(spark):
    got = _versions(spark, [line("3/1/2011", product_name="A"),
                            line("6/15/2013", product_name="B")])
    assert got == [("P", "A", "C", D(2011, 3, 1), D(2013, 6, 14), False),
                   ("P", "B", "C", D(2013, 6, 15), None, True)]


def test_same_day_conflict_with_nulls(spark):
    rows = [line("1/1/2011", product_name="a", category=None),
            line("1/1/2011", product_name="b", category="x"),
            line("1/1/2011", product_name=None, category="c")]
    staged = ingest.cleanse_order_lines(raw_lines(spark, rows))
    state = star.scd2_daily_state(staged).first()
    assert (state.product_name, state.category, state.n_lines) == ("a", "x", 3)


def test_one_day_version_and_reversion(spark):
    got = _versions(spark, [line("1/1/2011", product_name="A"), line("1/2/2011", product_name="B"),
                            line("1/3/2011", product_name="A")])
    assert [(g[1], g[3], g[4]) for g in got] == [("A", D(2011, 1, 1), D(2011, 1, 1)),
                                                ("B", D(2011, 1, 2), D(2011, 1, 2)),
                                                ("A", D(2011, 1, 3), None)]


def test_null_attribute_changes(spark):
    got = _versions(spark, [line("1/1/2011", category=None), line("1/2/2011", category=None),
                            line("1/3/2011", category="x")])
    assert [(g[2], g[3]) for g in got] == [(None, D(2011, 1, 1)), ("x", D(2011, 1, 3))]


def test_history_properties_random(spark):
    rng = random.Random(7)
    rows = []
    for p in range(6):
        for _ in range(40):
            day = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(60))
            rows.append(line(f"{day.month}/{day.day}/{day.year}", product_id=f"P{p}",
                             product_name=rng.choice(["A", "B", None]),
                             category=rng.choice(["x", "y"])))
    staged = ingest.cleanse_order_lines(raw_lines(spark, rows))
    versions = star.dim_product_scd2(staged).orderBy("product_id", "start_date").collect()
    assert [v.product_key for v in versions] == list(range(1, len(versions) + 1))
    by_product = {}
    for v in versions:
        by_product.setdefault(v.product_id, []).append(v)
    for vs in by_product.values():
        assert sum(v.is_current for v in vs) == 1 and vs[-1].is_current
        for a, b in zip(vs, vs[1:]):
            assert a.end_date == b.start_date - dt.timedelta(days=1)  # tiles time
            assert (a.product_name, a.category) != (b.product_name, b.category)
    # every line maps to exactly one version, and facts keep every line
    facts = star.build_star(staged).fact_orders
    assert facts.count() == len(rows)
    assert facts.where(F.col("product_key").isNull()).count() == 0


def _brute_asof(lines, versions):
    out = {}
    for lid, pid, day in lines:
        best = None
        for key, vpid, start, end in versions:
            if pid is None or day is None or vpid != pid or start is None or start > day:
                continue
            if best is None or (start, key) > (best[1], best[0]):
                best = (key, start, end)
        out[lid] = best
    return out


def test_dense_keys_any_partitioning(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "b", None, "é", "Z"]), rng.randrange(5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "s string, n int")
    expect = sorted(rows, key=lambda r: (r[0] is None, (r[0] or "").encode(), r[1]))
    for parts in (1, 3, 17):
        keyed = with_dense_key(df.repartition(parts), "k",
                               [F.col("s").asc_nulls_last(), F.col("n").asc()],
                               start_after=100, num_partitions=parts)
        got = [(r.s, r.n) for r in keyed.orderBy("k").collect()]
        assert got == expect
        assert sorted(r.k for r in keyed.collect()) == list(range(101, 401))
