"""What follows a signup: the user's purchases within a given time after it.

Pairing signups with purchases would grow with their product for a busy user. Purchases
are counted up to both ends of each signup's time instead, and the counts subtracted.
Counts run over a user's hours first and inside each hour after that, so no task holds
more of one user than an hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.monthly import MonthlyTables
from starmart.streaming.event_store import DAY, EVENTS, start_event_job

FOLLOW_UP = "follow_up"
FOLLOW_UP_COLUMNS = ["event_id", "user_id", "signup_at", "purchases", "first_purchase_at"]


def purchases_after(signups: DataFrame, purchases: DataFrame, within: dt.timedelta) -> DataFrame:
    """Count and first time of the purchases (user_id, ts) after each distinct signup (user_id, signup_at)."""
    times = signups.select("user_id", "signup_at").distinct()
    ends = F.array(F.struct(F.col("signup_at").alias("ts"), F.lit(-1).alias("sign")),
                   F.struct((F.col("signup_at") + F.lit(within)).alias("ts"), F.lit(1).alias("sign")))
    marks = times.select("user_id", "signup_at", F.inline(ends))
    # Sign 0 stands for a purchase.
    points = (purchases.select("user_id", "ts", F.lit(0).alias("sign")).unionByName(marks, allowMissingColumns=True)
              .withColumn("bought_at", F.when(F.col("sign") == 0, F.col("ts")))
              .withColumn("hour", F.window("ts", "1 hour").start))

    hours = Window.partitionBy("user_id")
    earlier, later = hours.orderBy("hour"), hours.orderBy(F.desc("hour"))
    by_hour = (points.groupBy("user_id", "hour").agg(F.count("bought_at").alias("n"), F.min("bought_at").alias("first"))
               .select("user_id", "hour", (F.sum("n").over(earlier) - F.col("n")).alias("before"),
                       F.min("first").over(later.rowsBetween(Window.unboundedPreceding, -1)).alias("next_hours")))

    # A purchase at the very time of a mark is counted up to it and does not come after it.
    is_mark, inside = F.col("sign") != 0, Window.partitionBy("user_id", "hour")
    counted = (points.withColumn("so_far", F.count("bought_at").over(
                   inside.orderBy("ts", is_mark).rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("next", F.min("bought_at").over(
                   inside.orderBy(F.desc("ts"), is_mark.desc()).rowsBetween(Window.unboundedPreceding, 0)))
               .where(is_mark).join(by_hour, ["user_id", "hour"]))
    first = F.min(F.when(F.col("sign") == -1, F.coalesce("next", "next_hours")))
    return (counted.groupBy("user_id", "signup_at")
            .agg(F.sum(F.col("sign") * (F.col("before") + F.col("so_far"))).alias("purchases"), first.alias("first"))
            .select("user_id", "signup_at", "purchases",
                    F.when(F.col("purchases") > 0, F.col("first")).alias("first_purchase_at")))


def follow_up(events: DataFrame, within: dt.timedelta) -> DataFrame:
    """One row per signup among stored events, followed by a purchase or not."""
    signups = events.where(F.col("event_type") == "signup").select(DAY, "event_id", "user_id",
                                                                   F.col("ts").alias("signup_at"))
    bought = events.where(F.col("event_type") == "purchase")
    return signups.join(purchases_after(signups, bought, within), ["user_id", "signup_at"])


def _days_around(days: list[int], before: int, after: int) -> list[int]:
    numbers = [dt.date(d // 10000, d // 100 % 100, d % 100).toordinal() for d in days]
    near = {n + k for n in numbers for k in range(-before, after + 1)}
    dates = [dt.date.fromordinal(n) for n in sorted(near) if 1 <= n <= dt.date.max.toordinal()]
    return [d.year * 10000 + d.month * 100 + d.day for d in dates]


def start_follow_up(events: DataFrame, root: str, checkpoint_path: str, within: dt.timedelta) -> StreamingQuery:
    """Add the events available now to the signups and purchases stored under ``root``.

    Only signups that the new events can concern are worked out again.
    """
    reach = -(-within // dt.timedelta(days=1))  # whole days, rounded up

    def derive(tables: MonthlyTables, days: list[int]) -> None:
        concerned = _days_around(days, reach, 0)
        near = tables.read(EVENTS, _days_around(concerned, 0, reach))
        tables.write(FOLLOW_UP, follow_up(near, within).where(F.col(DAY).isin(concerned)))

    return start_event_job(events, root, checkpoint_path, derive)


def read_follow_up(tables: MonthlyTables) -> DataFrame | None:
    """All signups so far; None before the first."""
    stored = tables.read(FOLLOW_UP)
    return None if stored is None else stored.select(*FOLLOW_UP_COLUMNS)


# Every signup with the purchases of the week after it.
EVENT_FOLLOW_UP_SQL = """
WITH event AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
signup AS (SELECT ROW_NUMBER() OVER () AS n, * FROM event WHERE event_type = 'signup')
SELECT s.event_id, s.user_id, s.ts AS signup_at, COUNT(p.ts) AS purchases, MIN(p.ts) AS first_purchase_at
FROM signup s LEFT JOIN event p
  ON p.event_type = 'purchase' AND p.user_id = s.user_id AND p.ts > s.ts AND p.ts <= s.ts + INTERVAL 7 DAY
GROUP BY s.n, s.event_id, s.user_id, s.ts
"""
