"""Tables that every load changes together, stored by month and published as one.

A load writes only the months it touches, each table into a new folder, and then
publishes all of them with one small pointer file that says which folder holds
which month. Readers open what the highest pointer names, so a load that stops
half-way is never seen, and running it again starts from the same tables as the
first time. The pointer also lists the loads applied so far: equal lines are
legal, so only its id tells a repeated load from new data.

Layout under the root::

    <table>/load=<id>/order_month=<yyyymm>/part-*.parquet
    published/<sequence>            (JSON)

Folders that no pointer names any more are kept; retention is left to the operator.
Tables that grow faster can be kept by day: ``period`` names the column that says which.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources import fs

LOAD, MONTH = "load", "order_month"


class MonthlyTables:
    """The published tables, plus what this instance wrote since it was opened."""

    def __init__(self, spark: SparkSession, root: str, period: str = MONTH):
        self.spark, self.root, self.period = spark, root, period
        pointers = [n for n in fs.list_names(spark, f"{root}/published") if n.isdigit()]
        self.sequence = int(pointers[-1]) if pointers else 0
        state = json.loads(fs.read_text(spark, f"{root}/published/{pointers[-1]}")) if pointers else {}
        self.loads: list[str] = state.get("loads", [])
        self.folders: dict[str, dict[str, str]] = state.get("folders", {})
        self.schemas: dict[str, dict] = state.get("schemas", {})

    def read(self, table: str, months: list[int] | None = None) -> DataFrame | None:
        """The rows of ``table`` (of ``months`` only, if given), or None before its first load."""
        if table not in self.folders:
            return None
        schema = T.StructType.fromJson(self.schemas[table])
        # Only the folders in use are listed, however many loads came before.
        paths = [f"{self.root}/{table}/{LOAD}={folder}/{self.period}={month}"
                 for month, folder in self.folders[table].items() if months is None or int(month) in months]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)
                .select(*schema.names))

    def write(self, table: str, rows: DataFrame, in_order: bool = False) -> None:
        """Write the new content of every month in ``rows``; other months stay as they are.

        A table without the period's column is replaced whole. Rows are gathered by month first,
        unless they come ``in_order`` of it, so that each task holds few months anyway.
        """
        if self.period not in rows.columns:
            rows = rows.withColumn(self.period, F.lit(0))
        elif not in_order:
            rows = rows.hint("rebalance", self.period)
        folder = f"part-{uuid.uuid4().hex}"
        path = f"{self.root}/{table}/{LOAD}={folder}"
        rows.write.partitionBy(self.period).parquet(path)
        written = [n.split("=")[1] for n in fs.list_names(self.spark, path) if n.startswith(f"{self.period}=")]
        self.folders.setdefault(table, {}).update(dict.fromkeys(written, folder))
        self.schemas[table] = rows.schema.jsonValue()

    def publish(self, load_id: str | None = None) -> None:
        """Let readers see everything written since this instance was opened.

        A load that changes nothing when it is repeated needs no id.
        """
        self.sequence += 1
        if load_id is not None:
            self.loads = [*self.loads, load_id]
        fs.write_text_new(self.spark, f"{self.root}/published/{self.sequence:012d}",
                          json.dumps({"loads": self.loads, "folders": self.folders, "schemas": self.schemas}))
