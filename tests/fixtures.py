"""Small hand-written inputs for the tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.schemas import RAW_TEXT_COLUMNS


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


# A made-up eight-line order export: both date formats, a doubled quote, a
# null state, one name in two places, a same-day conflict, an A-B-A history,
# an unparseable sale, zero sales and a month without orders.
GOLDEN_CSV = """order_id,order_date,ship_date,ship_mode,customer_name,segment,state,country,market,region,product_id,category,sub_category,product_name,sales,quantity,discount,profit,shipping_cost,order_priority
O-1,12/30/2012,02-01-2013,Standard Class,Ada Ng,Consumer,Ohio,United States,US,East,P-1,Office,Paper,Pad,100,2,0,20,5,Medium
O-1,12/30/2012,02-01-2013,Standard Class,Ada Ng,Consumer,Ohio,United States,US,East,P-2,Tech,Phones,"Phone 5"", Black",200,1,0.1,-50,10,Medium
O-2,1/5/2013,1/7/2013,First Class,Ada Ng,Consumer,Texas,United States,US,Central,P-1,Office,Paper,Pad,50,1,0,10,4,High
O-3,01-02-2013,03-02-2013,Second Class,Bo Li,Corporate,,France,EU,Central,P-1,Office,Paper,Pad XL,80,1,0.2,8,6,Low
O-4,2/1/2013,2/1/2013,Same Day,Bo Li,Corporate,,France,EU,Central,P-1,Office,Paper,Pad XXL,120,3,0,30,12,Critical
O-5,4/10/2013,4/15/2013,Standard Class,Cy Oz,Home Office,Bavaria,Germany,EU,Central,P-1,Office,Paper,Pad,"1,200",4,0,40,20,Medium
O-5,4/10/2013,4/15/2013,Standard Class,Cy Oz,Home Office,Bavaria,Germany,EU,Central,P-3,Furniture,Chairs,Stool,0,1,1,-15,3,Medium
O-6,4/11/2013,4/16/2013,Standard Class,Ada Ng,Consumer,Ohio,United States,US,East,P-1,Office,Paper,Pad,60,1,0,12,2,Low
"""

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("received_at", T.TimestampNTZType())])


def golden_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The golden export read back through the CSV reader, with a line number."""
    from pyspark.sql import functions as F
    from starmart.sources.tables import read_raw_csv
    path = os.path.join(folder, "golden.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿" + GOLDEN_CSV)
    df = read_raw_csv(spark, path)
    return df.withColumn("row_id", F.monotonically_increasing_id() + 1).coalesce(1)


def raw_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw order lines from dicts; missing columns are null."""
    data = []
    for i, r in enumerate(rows, start=1):
        rec = {"row_id": r.get("row_id", i)}
        for c in RAW_TEXT_COLUMNS + ["source_file"]:
            rec[c] = r.get(c)
        rec["received_at"] = r.get("received_at")
        data.append(tuple(rec[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(data, RAW_SCHEMA)


def line(order_date: str, product_id: str = "P", product_name: str | None = "A",
         category: str | None = "C", sub_category: str | None = "S", **extra) -> dict:
    """One raw line with the fields the history tests care about."""
    rec = {"order_id": extra.pop("order_id", "O"), "order_date": order_date,
           "product_id": product_id, "product_name": product_name, "category": category,
           "sub_category": sub_category, "customer_name": extra.pop("customer_name", "Cu"),
           "sales": extra.pop("sales", "1"), "quantity": extra.pop("quantity", "1")}
    rec.update(extra)
    return rec


def sorted_rows(rows) -> list[tuple]:
    """Rows as tuples in a total order that tolerates nulls."""
    tuples = [tuple(r) for r in rows]
    return sorted(tuples, key=lambda t: tuple((x is None, str(x)) for x in t))
