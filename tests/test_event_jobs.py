"""Visits and signups stay right with late, repeated and incomplete events, and after restarts."""

import datetime as dt
import os
import random

from fixtures import sorted_rows
from starmart.sources.monthly import MonthlyTables
from starmart.streaming import follow_up, visits
from starmart.streaming.event_store import DAY
from starmart.streaming.ingest import read_order_line_stream

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"
PAUSE, WITHIN = dt.timedelta(hours=6), dt.timedelta(days=7)


def made_up_events():
    """Events on whole hours, so that pauses and times often fall exactly on their limits."""
    rng = random.Random(5)
    start = dt.datetime(2023, 12, 25)
    rows = [(i, start + dt.timedelta(hours=rng.randrange(600)), rng.choice([1, 1, 1, 2, 3]),
             rng.choice(["signup", "purchase", "click", "Purchase", None]), None) for i in range(300)]
    rows += rows[:20]  # delivered again
    rows += [(900, None, 1, "signup", 1.0), (901, start, None, "purchase", 1.0),
             (902, dt.datetime(9999, 12, 31, 23), 4, "signup", 1.0)]
    rng.shuffle(rows)
    return rows


def usable(rows):
    return [r for r in set(rows) if r[1] is not None and r[2] is not None]


def expected_visits(rows):
    out = []
    for _, ts, user, kind, _ in sorted(usable(rows), key=lambda r: (r[2], r[1])):
        if not out or out[-1][0] != user or ts - out[-1][2] > PAUSE:
            out.append([user, ts, ts, 0, 0])
        out[-1][2] = ts
        out[-1][3] += 1
        out[-1][4] += kind == "purchase"
    return sorted_rows(out)


def expected_follow_up(rows):
    out = []
    for event, ts, user, kind, _ in usable(rows):
        if kind == "signup":
            bought = [r[1] for r in usable(rows)
                      if r[3] == "purchase" and r[2] == user and dt.timedelta() < r[1] - ts <= WITHIN]
            out.append((event, user, ts, len(bought), min(bought, default=None)))
    return sorted_rows(out)


def run_in_two_goes(spark, folder, start, rows):
    """Start the job, stop it, let more events arrive and start it again; return its tables."""
    land = os.path.join(folder, "landing")
    for go, waves in enumerate(([0, 1], [], [2])):
        for wave in waves:
            spark.createDataFrame(rows[wave::3], SCHEMA).coalesce(1).write.parquet(f"{land}/wave-{wave}")
        schema = spark.createDataFrame([], SCHEMA).schema
        stream = read_order_line_stream(spark, land, schema, "wave-*", max_files_per_trigger=1)
        query = start(stream, f"{folder}/tables", f"{folder}/checkpoint")
        query.awaitTermination()
        assert all(not p["stateOperators"] for p in query.recentProgress)
    return MonthlyTables(spark, f"{folder}/tables", DAY)


def test_visits_are_those_of_all_events(spark, scratch_dir):
    rows = made_up_events()
    tables = run_in_two_goes(spark, scratch_dir, lambda *job: visits.start_visits(*job, PAUSE), rows)
    got = visits.read_visits(tables, PAUSE)
    assert sorted_rows(got.collect()) == expected_visits(rows)
    assert any(v[1].date() != v[2].date() for v in got.select("user_id", "started_at", "ended_at").collect())


def test_follow_up_is_that_of_all_events(spark, scratch_dir):
    rows = made_up_events()
    tables = run_in_two_goes(spark, scratch_dir, lambda *job: follow_up.start_follow_up(*job, WITHIN), rows)
    assert sorted_rows(follow_up.read_follow_up(tables).collect()) == expected_follow_up(rows)


def test_a_batch_stored_twice_changes_nothing(spark, scratch_dir):
    rows = made_up_events()
    land = os.path.join(scratch_dir, "landing")
    events = spark.createDataFrame(rows, SCHEMA)
    events.write.parquet(f"{land}/wave-0")
    for checkpoint in ("first", "second"):  # a new checkpoint reads everything again
        stream = read_order_line_stream(spark, land, events.schema, "wave-*")
        visits.start_visits(stream, f"{scratch_dir}/tables", f"{scratch_dir}/{checkpoint}", PAUSE).awaitTermination()
    got = visits.read_visits(MonthlyTables(spark, f"{scratch_dir}/tables", DAY), PAUSE)
    assert sorted_rows(got.collect()) == expected_visits(rows)
