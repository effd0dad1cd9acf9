"""Running daily sales totals from the order-line stream.

A streaming aggregation by order date keeps each day's totals in the state
store; there is no watermark, because a line may arrive any number of days
late and must still update its day (the state holds one row per day, so it
stays small however long the stream runs). In update mode each micro-batch
emits the full new totals of the days it touched, and ``foreachBatch``
upserts them into a versioned Parquet table: the next version is the
previous one with those days replaced. A replayed batch rewrites the same
version with the same rows, so a restart from the checkpoint never counts a
line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.ingest import cleanse_order_lines
from starmart.plans.sql_helpers import staged_lines_sql
from starmart.sources.versioned import VersionedTable


def daily_totals(staged: DataFrame) -> DataFrame:
    """Lines, sales and quantity per non-null order date (batch or streaming input)."""
    return (staged.where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("total_sales"),
                 F.sum("quantity").alias("total_quantity")))


def _upsert_into(table: VersionedTable):
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        version = epoch_id + 1
        batch = batch.persist()
        try:
            before = table.latest_version(below=version)
            previous = None if before is None else table.read(before)
            if previous is None:
                merged = batch
            else:
                merged = previous.join(batch.select("order_date"), "order_date",
                                       "left_anti").unionByName(batch)
            # One small file per version; the totals keep their own partitions until then.
            table.write(merged.repartition(1), version)
        finally:
            batch.unpersist()
    return upsert


def start_daily_sales(raw_stream: DataFrame, table: VersionedTable, checkpoint_path: str,
                      available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining daily totals of a raw order-line stream in ``table``."""
    totals = daily_totals(cleanse_order_lines(raw_stream))
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_upsert_into(table)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# The daily totals once the whole stream has been read.
STREAMING_DAILY_SALES_SQL = f"""
SELECT order_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(sales) AS DECIMAL(22,4)) AS total_sales, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM ({staged_lines_sql()}) WHERE order_date IS NOT NULL
GROUP BY order_date
"""
