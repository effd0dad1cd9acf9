"""Streaming ingest and daily totals survive a stop and restart without loss or repeats."""

import datetime as dt
import os

from fixtures import RAW_SCHEMA, line, raw_lines, sorted_rows
from starmart.plans import ingest
from starmart.sources.versioned import VersionedTable
from starmart.streaming import daily_sales, ingest as stream_ingest


def _landing(spark, folder, waves, first=0):
    """Write each wave of made-up raw lines as its own Parquet folder of files."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(waves, start=first):
        raw_lines(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"wave={i}"))


def _waves():
    waves = []
    for w in range(4):
        rows = [line(f"1/{1 + (k % 5)}/2021", sales=str(w * 10 + k), quantity=str(k))
                for k in range(6)]
        rows.append(line("junk", sales="1"))  # no order date: staged, never counted by day
        rows.append(rows[0])  # an exact repeat stays repeated
        waves.append([dict(r, row_id=w * 100 + j) for j, r in enumerate(rows)])
    return waves


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch_dir):
    land = os.path.join(scratch_dir, "landing")
    waves = _waves()
    _landing(spark, land, waves[:2])
    staging, cp = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "cp")
    stream = stream_ingest.read_order_line_stream(spark, land, RAW_SCHEMA, "wave=*",
                                                  max_files_per_trigger=1)
    stream_ingest.start_staging_ingest(stream, staging, cp).awaitTermination()
    # Stop happened; more files arrive; restart from the same checkpoint.
    _landing(spark, land, waves[2:], first=2)
    stream = stream_ingest.read_order_line_stream(spark, land, RAW_SCHEMA, "wave=*",
                                                  max_files_per_trigger=1)
    stream_ingest.start_staging_ingest(stream, staging, cp).awaitTermination()
    got = sorted_rows(spark.read.parquet(staging).collect())
    expect = sorted_rows(ingest.cleanse_order_lines(
        raw_lines(spark, [r for w in waves for r in w])).collect())
    assert got == expect


def test_daily_totals_restart_counts_once(spark, scratch_dir):
    land = os.path.join(scratch_dir, "landing")
    waves = _waves()
    _landing(spark, land, waves[:3])
    table = VersionedTable(spark, os.path.join(scratch_dir, "daily"))
    cp = os.path.join(scratch_dir, "cp")
    for _ in range(2):  # the second run finds nothing new and must not double count
        stream = stream_ingest.read_order_line_stream(spark, land, RAW_SCHEMA, "wave=*",
                                                      max_files_per_trigger=1)
        daily_sales.start_daily_sales(stream, table, cp).awaitTermination()
    _landing(spark, land, waves[3:], first=3)
    stream = stream_ingest.read_order_line_stream(spark, land, RAW_SCHEMA, "wave=*",
                                                  max_files_per_trigger=1)
    daily_sales.start_daily_sales(stream, table, cp).awaitTermination()
    got = sorted_rows(table.read().collect())
    batch = daily_sales.daily_totals(ingest.cleanse_order_lines(
        raw_lines(spark, [r for w in waves for r in w])))
    assert got == sorted_rows(batch.collect())
    assert sum(r[1] for r in got) == sum(len(w) - 1 for w in waves)
    assert got[0][0] == dt.date(2021, 1, 1)
