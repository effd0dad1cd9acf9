"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.session import scratch_path


def stored(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to shared storage once and return it read back.

    Later steps then neither recompute it nor depend on the executors that
    made it. Rows with different values in the columns ``by`` go to different folders.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
