"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: (node, root).

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do
    not matter, and rows with a null end are ignored. Alternates two steps that
    re-attach neighbours to the smallest node near them until the links form
    stars, which takes about as many rounds as the logarithm of the longest
    path. Only two sums per round reach the driver.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct())
        before = state
        both = pairs.union(pairs.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outward = (both.where("b > a").join(nearest, "a")
                   .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a")
        pairs = stored(inward.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                       .where("a <> b").distinct(), "links")
