"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import send_package
from starmart.sources.csv_records import csv_records


class TableFolder:
    """Lazily opened tables of one folder.

    Every table is read with ``spark.read.parquet`` so column pruning and
    filter pushdown reach the scan. Each ``table()`` call returns a fresh
    DataFrame; Spark reuses identical scans within one plan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.path, f"{name}.parquet"))

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def wh_fact(self) -> DataFrame:
        return self.table("wh_fact")

    @property
    def wh_customer(self) -> DataFrame:
        return self.table("wh_customer")

    @property
    def wh_product(self) -> DataFrame:
        return self.table("wh_product")

    @property
    def wh_calendar(self) -> DataFrame:
        return self.table("wh_calendar")


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = False,
                 null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed UTF-8 CSV of order lines with every column as a string.

    Quotes are escaped by doubling them, as spreadsheet exports do; a
    byte-order mark is dropped by the reader. ``null_tokens`` lists raw values
    (for example ``"NA"``) that stand for a missing value. ``multi_line`` allows
    line breaks in quoted fields; large files are still read by many tasks.
    """
    df = (spark.read.option("header", True).option("escape", '"')
          .option("inferSchema", False).option("multiLine", multi_line)
          .option("encoding", "UTF-8").csv(path))
    # Columns that come from folder names are left to Spark's reader, which takes a file per task.
    if multi_line and spark.read.text(path).columns == ["value"]:
        send_package(spark)
        records = csv_records(spark.sparkContext, path)
        if records is not None:
            df = (spark.read.schema(df.schema).option("escape", '"').option("multiLine", True)
                  .option("lineSep", "\n").csv(records))
    if null_tokens:
        tokens = list(null_tokens)
        df = df.select([
            F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            for c in df.columns])
    return df
