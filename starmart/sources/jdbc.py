"""Exporting the star tables to a relational database through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INSERT_BATCH_ROWS = 2000


def jdbc_export(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                properties: dict[str, str], max_writers: int = 8) -> DataFrame:
    """Append each table to the same-named database table and count it back.

    Rows are inserted in batches of at most 2,000. ``max_writers`` caps the
    number of concurrent connections, since a database accepts far fewer
    writers than a cluster has tasks. The connection comes from arguments;
    no credential lives in the code. Returns ``table_name``, ``rows_written``
    and ``rows_read_back`` per table.
    """
    props = dict(properties)
    props["batchsize"] = str(INSERT_BATCH_ROWS)
    props["numPartitions"] = str(max_writers)
    results = []
    for name, df in tables.items():
        written = df.count()
        df.write.jdbc(url, name, mode="append", properties=props)
        read_back = spark.read.jdbc(url, name, properties=dict(properties)).count()
        results.append((name, written, read_back))
    return spark.createDataFrame(results, "table_name string, rows_written bigint, "
                                          "rows_read_back bigint").select(
        "table_name", F.col("rows_written"), F.col("rows_read_back"))
