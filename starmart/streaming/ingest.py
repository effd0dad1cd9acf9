"""Continuous ingest of order lines into the staging table.

Order lines arrive as Parquet (or CSV) files in a landing folder. The stream
cleanses each row exactly as the batch ingest does (a stateless projection)
and appends it to a Parquet staging table. The file sink records every
committed batch in its metadata log and the checkpoint records the source
files already taken, so a job stopped at any point and restarted from the
same checkpoint neither loses nor repeats a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.ingest import cleanse_order_lines
from starmart.plans.sql_helpers import staged_lines_sql

# Files in one micro-batch, so that a backlog is not read in one piece.
FILES_PER_TRIGGER = 1_000


def read_order_line_stream(spark: SparkSession, folder: str, schema: T.StructType,
                           pattern: str = "*", max_files_per_trigger: int = FILES_PER_TRIGGER,
                           ) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``folder`` matching ``pattern``.

    Files are taken oldest first, so lines are processed in arrival order.
    """
    reader = (spark.readStream.schema(schema).option("basePath", folder)
              .option("latestFirst", False).option("maxFilesPerTrigger", max_files_per_trigger))
    return reader.parquet(os.path.join(folder, pattern))


def start_staging_ingest(raw_stream: DataFrame, staging_path: str, checkpoint_path: str,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start appending cleansed lines to the staging table at ``staging_path``."""
    writer = (cleanse_order_lines(raw_stream).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint_path))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(staging_path)


def ingest_available(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                     staging_path: str, checkpoint_path: str,
                     max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Process every file available now, then return the staging table."""
    stream = read_order_line_stream(spark, folder, schema, pattern, max_files_per_trigger)
    query = start_staging_ingest(stream, staging_path, checkpoint_path)
    query.awaitTermination()
    return spark.read.parquet(staging_path)


# The staging table after the stream has caught up: every raw row, cleansed.
ORDER_LINES_STREAM_INGEST_SQL = staged_lines_sql()
