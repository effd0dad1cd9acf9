"""Dense surrogate keys 1..N in a sort order, computed in parallel.

A global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id`` leaves gaps. Instead the rows are
range-partitioned on the sort key and sorted inside each partition; each row
records its partition and its position there, and the result is checkpointed
so the sampled range bounds cannot move between evaluations. Row counts per
partition (one row per partition, so a bounded, broadcastable table) give
each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel

from starmart.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


# Rows per range partition when numbering: small enough for one task to sort
# in memory, large enough to keep the partition count (and the offsets table)
# modest.
ROWS_PER_PARTITION = 4_000_000


def _range_partitions(spark, rows: int) -> int:
    """At least the session's shuffle partitions, more as the input grows.

    Adaptive execution can merge small range partitions but never splits
    large ones, so the count is sized from the input's row count.
    """
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(default, -(-rows // ROWS_PER_PARTITION))


def with_dense_key(df: DataFrame, key: str, order_by: list[Column],
                   start_after: Column | int = 0,
                   num_partitions: int | None = None) -> DataFrame:
    """Return ``df`` with ``key`` numbered ``start_after + 1 ..`` in ``order_by`` order.

    Rows that tie on the whole sort order receive consecutive keys in an
    unspecified order. ``start_after`` may be a literal or a one-row column
    expression such as the maximum of an existing key.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Sampling the range bounds and writing the checkpoint both read the
    # input; keeping it for their duration computes its lineage (joins,
    # aggregations) once. A lost block is recomputed from that lineage.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = num_partitions or _range_partitions(spark, source.count())
        ranged = (source.repartitionByRange(n, *order_by)
                  .sortWithinPartitions(*order_by)
                  .withColumn("_row_id", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    finally:
        source.unpersist()
    located = (ranged
               .withColumn("_part", F.shiftright(F.col("_row_id"), _POSITION_BITS))
               .withColumn("_pos", F.col("_row_id")
                           - F.shiftleft(F.col("_part"), _POSITION_BITS)))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over it is tiny.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    numbered = located.join(F.broadcast(offsets), "_part", "left")
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (numbered
            .withColumn(key, (base + F.coalesce(F.col("_before"), F.lit(0))
                              + F.col("_pos") + 1).cast("bigint"))
            .drop("_row_id", "_part", "_pos", "_before"))
