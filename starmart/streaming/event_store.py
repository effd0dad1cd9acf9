"""The events of a stream, each stored once and by day, with results derived from them.

A micro-batch adds its events to the days they fall on and has what depends on those
days worked out again; all is published together. An event may thus arrive however late,
and no state is held between batches. Equal rows are one event, so a batch that is
repeated after a restart changes nothing. Every batch rewrites the days it touches:
run the stream every hour or so rather than every second.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import date_key
from starmart.sources.monthly import MonthlyTables

DAY, EVENTS = "event_day", "events"


def add_events(tables: MonthlyTables, batch: DataFrame) -> list[int]:
    """Store the batch's new events; return the days (yyyymmdd) that it holds events of.

    Events without a time or a user are left out.
    """
    fresh = (batch.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
             .withColumn(DAY, date_key(F.to_date("ts"))))
    days = [r[0] for r in fresh.select(DAY).distinct().collect()]
    if days:
        stored = tables.read(EVENTS, days)
        tables.write(EVENTS, (fresh if stored is None else stored.unionByName(fresh)).distinct())
    return days


def start_event_job(events: DataFrame, root: str, checkpoint_path: str,
                    derive: Callable[[MonthlyTables, list[int]], None]) -> StreamingQuery:
    """Store all events available now under ``root``.

    ``derive`` gets the tables and the changed days, and writes what follows from them.
    """
    spark = events.sparkSession

    def add(batch: DataFrame, _: int) -> None:
        tables = MonthlyTables(spark, root, DAY)
        days = add_events(tables, batch)
        if days:
            derive(tables, days)
            tables.publish()

    return (events.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add)
            .trigger(availableNow=True).start())
