"""Overlaps and gaps in product history against a day-by-day version. The versions are made up."""

import datetime as dt
import random

from fixtures import sorted_rows
from starmart.plans import quality

START = dt.date(2023, 1, 1)
SCHEMA = "product_id string, product_key long, start_date date, end_date date, is_current boolean"


def _versions():
    rng, rows = random.Random(2), []
    for key in rng.sample(range(10 ** 9), 400):
        start = START + dt.timedelta(days=rng.randrange(60))
        end = rng.choice([None, start + dt.timedelta(days=rng.randrange(-2, 20)), start + dt.timedelta(days=3)])
        rows.append((f"P{rng.randrange(60)}", key, rng.choice([None] + [start] * 9), end, rng.random() < .5))
    return rows


def _brute(rows):
    out = []
    sound = [r for r in rows if r[2] and (r[3] is None or r[3] >= r[2])]
    for pid, key, start, end, _ in sound:
        before = [r for r in sound if r[0] == pid and (r[2], r[1]) < (start, key)]
        if not before:
            continue
        last = max(before, key=lambda r: (r[3] or dt.date.max, -r[1]))
        until = last[3] or dt.date.max
        if start <= until:
            both = min(end or dt.date.max, until)
            both = None if both == dt.date.max else both
            out.append((pid, key, last[1], "overlap", start, both, both and (both - start).days + 1))
        elif (start - until).days > 1:
            out.append((pid, key, last[1], "gap", until + dt.timedelta(1), start - dt.timedelta(1), (start - until).days - 1))
    return out


def test_faults_equal_plain_comparison(spark):
    rows = _versions()
    got = quality.version_overlap_audit(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == ["product_id", "product_key", "other_key", "fault", "first_day", "last_day", "days"]
    assert sorted_rows(got.collect()) == sorted_rows(_brute(rows))
    assert {(r[3], r[6] is None) for r in _brute(rows)} == {("overlap", True), ("overlap", False), ("gap", False)}


def test_gap_days_are_the_days_that_no_version_covers(spark):
    rows = _versions()
    gaps = {}
    for r in quality.version_overlap_audit(spark.createDataFrame(rows, SCHEMA)).where("fault = 'gap'").collect():
        gaps[r.product_id] = gaps.get(r.product_id, 0) + r.days
    for pid in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == pid and r[2] and (r[3] is None or r[3] >= r[2])]
        if mine:
            days = range((max(r[2] for r in mine) - min(r[2] for r in mine)).days)
            first = min(r[2] for r in mine)
            bare = [d for d in days if not any(r[2] <= first + dt.timedelta(d) <= (r[3] or dt.date.max) for r in mine)]
            assert gaps.get(pid, 0) == len(bare)
