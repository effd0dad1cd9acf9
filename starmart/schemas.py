"""Declared schemas of the raw feed, the staging table and the four star tables."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_COLUMNS = ["customer_name", "segment", "state", "country", "market", "region"]
TRACKED_PRODUCT_COLUMNS = ["product_name", "category", "sub_category"]
MEASURE_COLUMNS = ["sales", "quantity", "discount", "profit", "shipping_cost"]

# Raw business columns of an order line, every value a string.
RAW_TEXT_COLUMNS = [
    "order_id", "order_date", "ship_date", "ship_mode", *CUSTOMER_COLUMNS,
    "product_id", "category", "sub_category", "product_name",
    "sales", "quantity", "discount", "profit", "shipping_cost", "order_priority",
]

STAGING_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sales", T.DecimalType(12, 4)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DecimalType(6, 4)),
    T.StructField("profit", T.DecimalType(12, 4)),
    T.StructField("shipping_cost", T.DecimalType(10, 4)),
    T.StructField("order_priority", T.StringType()),
])

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("date_key", T.IntegerType(), False),
    T.StructField("full_date", T.DateType(), False),
    T.StructField("day", T.ShortType()),
    T.StructField("month", T.ShortType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.ShortType()),
    T.StructField("year", T.ShortType()),
    T.StructField("weekday", T.ShortType()),
    T.StructField("weekday_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])

DIM_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType(), False),
    *[T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS],
])

DIM_PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_key", T.LongType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("start_date", T.DateType(), False),
    T.StructField("end_date", T.DateType()),
    T.StructField("is_current", T.BooleanType(), False),
])

FACT_SCHEMA = T.StructType([
    T.StructField("fact_key", T.LongType(), False),
    T.StructField("order_id", T.StringType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("ship_date_key", T.IntegerType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("sales", T.DecimalType(12, 4)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DecimalType(6, 4)),
    T.StructField("profit", T.DecimalType(12, 4)),
    T.StructField("shipping_cost", T.DecimalType(10, 4)),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("order_priority", T.StringType()),
])

# The fact columns other than the surrogate key, in table order.
FACT_BODY_COLUMNS = [f.name for f in FACT_SCHEMA.fields if f.name != "fact_key"]

STAR_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_product_scd2": DIM_PRODUCT_SCHEMA,
    "fact_orders": FACT_SCHEMA,
}


def ddl(schema: T.StructType) -> str:
    """Column list for ``CREATE TABLE``, e.g. ``date_key INT NOT NULL, ...``."""
    parts = []
    for field in schema.fields:
        null = "" if field.nullable else " NOT NULL"
        parts.append(f"{field.name} {field.dataType.simpleString().upper()}{null}")
    return ", ".join(parts)
