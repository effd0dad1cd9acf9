"""Visits: a user's events with no longer pause between them than a given one.

Events closer together than the pause always share a visit, so they are first summed up
in time slots of that length; a very busy user is then a few rows a day. Visits are stored
by day. One that lasts past midnight is stored as a part for each day, and its parts are
joined when visits are read, so a late event changes its own day alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.monthly import MonthlyTables
from starmart.streaming.event_store import DAY, EVENTS, start_event_job

VISITS = "visits"
VISIT_COLUMNS = ["user_id", "started_at", "ended_at", "events", "purchases"]


def join_parts(parts: DataFrame, pause: dt.timedelta, *keys: str) -> DataFrame:
    """Join parts of visits, which must not overlap, wherever no longer pause lies between them."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    begins = F.col("started_at") > F.lag("ended_at").over(in_order) + F.lit(pause)
    return (parts.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
            .withColumn("visit", F.sum("begins").over(in_order)).groupBy(*keys, "visit")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
            .drop("visit"))


def daily_visits(events: DataFrame, pause: dt.timedelta) -> DataFrame:
    """The visits within each day."""
    slot = F.window("ts", f"{pause // dt.timedelta(microseconds=1)} microseconds").start
    parts = (events.groupBy(DAY, "user_id", slot.alias("slot"))
             .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("events"),
                  F.count_if(F.col("event_type") == "purchase").alias("purchases")))
    return join_parts(parts.drop("slot"), pause, DAY, "user_id")


def start_visits(events: DataFrame, root: str, checkpoint_path: str, pause: dt.timedelta) -> StreamingQuery:
    """Add the events available now to the visits stored under ``root``."""
    def derive(tables: MonthlyTables, days: list[int]) -> None:
        tables.write(VISITS, daily_visits(tables.read(EVENTS, days), pause))

    return start_event_job(events, root, checkpoint_path, derive)


def read_visits(tables: MonthlyTables, pause: dt.timedelta) -> DataFrame | None:
    """All visits so far, those still going on included; None before the first event."""
    stored = tables.read(VISITS)
    return None if stored is None else join_parts(stored, pause, "user_id").select(*VISIT_COLUMNS)


# The visits of all events, with pauses of up to six hours.
USER_SESSIONS_SQL = """
WITH event AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN ts <= LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 6 HOUR
                   THEN 0 ELSE 1 END AS begins
    FROM event),
numbered AS (SELECT *, SUM(begins) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""
