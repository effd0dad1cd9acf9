"""Facts and product versions stored so that joining them moves neither.

Both tables are written in the same number of buckets by product key and slice, and sorted
by them, so that Spark joins bucket with bucket. A single product can have a tenth of all
facts, and a bucket is read by one task; facts are therefore dealt out over slices, and every
product version stands once in each. Spark knows of buckets through its catalog alone: a
session with a catalog that does not last attaches the stored tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEYS = ["product_key", "slice"]
SLICES = 16


def _store(df: DataFrame, name: str, folder: str, buckets: int) -> DataFrame:
    (df.repartition(buckets, *KEYS).write.bucketBy(buckets, *KEYS).sortBy(*KEYS)
     .option("path", folder).saveAsTable(name, format="parquet"))
    return df.sparkSession.table(name)


def store_bucketed(fact: DataFrame, product: DataFrame, folder: str, name: str, buckets: int,
                   slices: int = SLICES) -> tuple[DataFrame, DataFrame]:
    """Write both tables below ``folder`` as ``<name>_fact`` and ``<name>_product``; return them.

    ``buckets`` should make a bucket of facts a few hundred megabytes.
    """
    facts = fact.withColumn("slice", F.pmod(F.xxhash64("fact_key"), F.lit(slices)).cast("int"))
    versions = product.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return (_store(facts, f"{name}_fact", f"{folder}/fact", buckets),
            _store(versions, f"{name}_product", f"{folder}/product", buckets))


def attach_bucketed(spark: SparkSession, folder: str, name: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """The tables that :func:`store_bucketed` wrote, made known to this session's catalog."""
    def attach(part: str) -> DataFrame:
        schema = spark.read.parquet(f"{folder}/{part}").schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        keys, place = ", ".join(KEYS), f"{folder}/{part}".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name}_{part} ({columns}) USING parquet "
                  f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{place}'")
        return spark.table(f"{name}_{part}")

    return attach("fact"), attach("product")


def category_sales(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines, sales and profit by the category that products had when sold, from bucketed tables."""
    money = T.DecimalType(22, 4)
    return (facts.join(versions.select(*KEYS, "category", "sub_category"), KEYS).groupBy("category", "sub_category")
            .agg(F.count("*").alias("lines"), F.sum("sales").cast(money).alias("total_sales"),
                 F.sum("profit").cast(money).alias("total_profit")))


BUCKETED_WAREHOUSE_SQL = """
SELECT p.category, p.sub_category, COUNT(*) AS lines, CAST(SUM(f.sales) AS DECIMAL(22,4)) AS total_sales,
       CAST(SUM(f.profit) AS DECIMAL(22,4)) AS total_profit
FROM wh_fact f JOIN wh_product p ON f.product_key = p.product_key GROUP BY ALL
"""
