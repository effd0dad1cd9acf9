"""Shards of bounded size by extendible hashing.

Rows are addressed by hash bits. The directory starts at the depth at which
evenly spread rows would fit, and only shards over the byte limit are split on
further bits, so a shard's name, its bit prefix, stays valid while others split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import stored

# Bits taken from the key's hash; the rest tell apart rows whose keys hash alike.
KEY_BITS, ROW_BITS = 38, 24
ADDRESS_BITS = KEY_BITS + ROW_BITS
# Further bits looked at in one pass over what is still too large.
BITS_PER_PASS = 6


def _prefix(address: str, depth: Column | int) -> Column:
    return F.expr(f"shiftrightunsigned({address}, {ADDRESS_BITS} - {depth})")


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, shard, shard_bytes): the shard of every row of ``docs``.

    ``shard`` is the shard's bit prefix written in 0s and 1s (empty when one
    shard holds everything) and ``shard_bytes`` its size; ``n_bytes`` is the
    text's UTF-8 length, 0 for null. Rows with equal keys share a shard unless
    they alone exceed ``max_bytes``; then they are told apart by their place in
    the input. A single row larger than the limit gets a shard to itself. Other
    columns are ignored.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - KEY_BITS)
    place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - ROW_BITS)
    rows = stored(docs.select(F.col(id_col).alias("doc_id"),
                              F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                              (F.shiftleft(key, ROW_BITS) + place).alias("address")), "addresses")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(ADDRESS_BITS, max(0, math.floor(math.log2(max(1, total / max_bytes)))))

    # Each pass sums sizes at the next depths and settles every shard at the first
    # depth where it fits; what remains too large goes on from the deepest one.
    open_rows, done = rows, None
    while True:
        deepest = min(ADDRESS_BITS, depth + BITS_PER_PASS)
        cells = open_rows.groupBy(_prefix("address", deepest).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
        levels = (cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
                  .withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {deepest} - depth)")))
        sizes = levels.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"),
                                                      F.sum("n_rows").alias("n_rows"))
        fits = ((F.col("shard_bytes") <= max_bytes) | (F.col("n_rows") == 1)
                | (F.col("depth") == ADDRESS_BITS))
        # Stored, so that its size is known: a small directory is broadcast, and beside a
        # large one the rows of a hot cell can be split.
        leaf = stored(levels.select("cell", "depth", "prefix").join(sizes, ["depth", "prefix"])
                      .groupBy("cell").agg(F.min(F.when(fits, F.struct("depth", "prefix", "shard_bytes")))
                                           .alias("leaf")), "directory")
        placed = stored(open_rows.withColumn("cell", _prefix("address", deepest)).join(leaf, "cell")
                        .drop("cell"), "shards")
        settled = placed.where("leaf is not null").select(
            "doc_id", "n_bytes",
            F.expr("if(leaf.depth = 0, '', lpad(bin(leaf.prefix), leaf.depth, '0'))").alias("shard"),
            F.col("leaf.shard_bytes").alias("shard_bytes"))
        done = settled if done is None else done.union(settled)
        open_rows = placed.where("leaf is null").drop("leaf")
        if deepest == ADDRESS_BITS or open_rows.isEmpty():
            return done
        depth = deepest
