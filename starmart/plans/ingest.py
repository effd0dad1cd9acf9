"""Cleansing raw order lines into the typed staging table, and staging maintenance.

Every step is a projection or a single aggregate over the raw scan, so
Catalyst prunes the columns each one reads and the work stays in generated
code; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import parse_mixed_date, to_decimal, to_whole_int
from starmart.plans.sql_helpers import parsed_date, staged_lines_sql, whole_number
from starmart.schemas import STAGING_SCHEMA
from starmart.session import stored

DATE_COLUMNS = ["order_date", "ship_date"]


def _cleansed(field: T.StructField) -> F.Column:
    raw = F.col(field.name)
    if field.name in DATE_COLUMNS:
        expr = parse_mixed_date(raw.cast("string"))
    elif field.name == "quantity":
        expr = to_whole_int(raw.cast("string"))
    elif isinstance(field.dataType, T.DecimalType):
        expr = to_decimal(raw.cast("string"), field.dataType.precision, field.dataType.scale)
    elif field.name == "row_id":
        expr = raw.try_cast(T.LongType())
    else:
        expr = raw.cast(T.StringType())
    return expr.alias(field.name)


def with_row_id(raw: DataFrame) -> DataFrame:
    """Number the lines of an export that has no ``row_id``, in no set order."""
    if "row_id" in raw.columns:
        return raw
    return raw.withColumn("row_id", F.monotonically_increasing_id())


def cleanse_order_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows, one per raw row; columns are found by name.

    Text passes unchanged (no trimming or case folding). Dates are parsed by
    the separator rule, money and discount become decimals and quantity an
    int, junk becoming null. ``keep`` names extra raw columns to carry along
    unchanged (for example ``source_file`` and ``received_at``).
    """
    return with_row_id(raw).select(*[_cleansed(f) for f in STAGING_SCHEMA.fields], *keep)


def normalize_dates(raw: DataFrame) -> DataFrame:
    """The raw and parsed order and ship dates of every line."""
    return raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("order_date").cast("string").alias("order_date_raw"),
        F.col("ship_date").cast("string").alias("ship_date_raw"),
        parse_mixed_date(F.col("order_date").cast("string")).alias("order_date"),
        parse_mixed_date(F.col("ship_date").cast("string")).alias("ship_date"))


def unparsed_date_audit(raw: DataFrame) -> DataFrame:
    """Per raw date column, how many rows have no date after parsing.

    Both columns are counted in one pass over the data and then turned into
    one row per column.
    """
    counts = raw.agg(
        F.count_if(parse_mixed_date(F.col("order_date").cast("string")).isNull()).alias("o"),
        F.count_if(parse_mixed_date(F.col("ship_date").cast("string")).isNull()).alias("s"),
        F.count(F.lit(1)).alias("total_rows"))
    return counts.select(
        F.explode(F.array(
            F.struct(F.lit("order_date").alias("column_name"), F.col("o").alias("unparsed")),
            F.struct(F.lit("ship_date").alias("column_name"), F.col("s").alias("unparsed")),
        )).alias("c"), "total_rows"
    ).select("c.column_name", F.col("c.unparsed").cast("bigint").alias("unparsed"),
             F.col("total_rows").cast("bigint").alias("total_rows"))


def coerce_measures(raw: DataFrame) -> DataFrame:
    """The five measures of every line as typed numbers."""
    by_name = {f.name: f for f in STAGING_SCHEMA.fields}
    return raw.select(_cleansed(by_name["row_id"]),
                      *[_cleansed(by_name[c]) for c in
                        ["sales", "quantity", "discount", "profit", "shipping_cost"]])


# Rules a line must meet to become a fact, in the order they are reported.
REQUIRED_VALUE_RULES = ["order_id", "order_date", "customer_name", "product_id"]


def quarantine_reasons(staged: DataFrame) -> F.Column:
    """The names of the required-value rules a cleansed line breaks, in rule order."""
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_VALUE_RULES]))


def _with_raw_date(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleansed lines with the order date as it was delivered."""
    dated = with_row_id(raw).withColumn("_order_date_raw", F.col("order_date").cast("string"))
    return cleanse_order_lines(dated, keep=("_order_date_raw", *keep))


def _set_aside(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = staged.withColumn("_reasons", quarantine_reasons(staged))
    accepted = tagged.where(F.size("_reasons") == 0).select(*STAGING_SCHEMA.names)
    quarantined = tagged.where(F.size("_reasons") > 0).select(
        "row_id", "order_id", F.col("_order_date_raw").alias("order_date_raw"),
        F.col("_reasons").alias("reasons"))
    return accepted, quarantined


def split_for_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (accepted staging rows, quarantined rows with reasons).

    Both outputs come from one cleansing projection; the accepted rows are
    the staging schema unchanged, the quarantined rows keep the raw order
    date so it can be corrected at the source.
    """
    return _set_aside(_with_raw_date(raw))


def loadable_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest delivery of every line, split as :func:`split_for_quarantine` does.

    A line that was delivered again is judged by its latest delivery alone, and
    stands in exactly one of the two outputs. The deliveries are stored once for both.
    """
    return _set_aside(stored(current_deliveries(_with_raw_date(raw, ("source_file", "received_at"))), "lines"))


# Ids of repeated lines that every executor may hold at once: about 100 MB.
REPEATED_IDS = 2_000_000


def current_deliveries(staged: DataFrame, most_ids: int = REPEATED_IDS) -> DataFrame:
    """The rows of :func:`latest_deliveries`, without moving lines that were delivered once.

    Only the ids are counted over the whole feed; lines whose id is repeated or null are then
    merged. With more than ``most_ids`` repeated ids the whole feed is merged.
    """
    counts = staged.groupBy("row_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = stored(counts.where((F.col("n") > 1) & F.col("row_id").isNotNull())
                      .select("row_id", F.lit(True).alias("_repeated")), "repeated-ids")
    if repeated.count() > most_ids:
        return latest_deliveries(staged)
    marked = staged.join(F.broadcast(repeated), "row_id", "left")
    merge = F.col("_repeated").isNotNull() | F.col("row_id").isNull()
    return (marked.where(~merge).drop("_repeated")
            .unionByName(latest_deliveries(marked.where(merge).drop("_repeated"))))


def latest_deliveries(staged: DataFrame) -> DataFrame:
    """One row per ``row_id``: its delivery with the greatest (received_at, source_file).

    A ``max`` over a struct led by the two ordering columns keeps the whole
    winning row; it aggregates partially before the shuffle, so a line
    delivered many times never gathers in one place. Exact repeats collapse.
    """
    others = [c for c in staged.columns if c not in ("row_id", "received_at", "source_file")]
    winner = F.max(F.struct(F.col("received_at").alias("received_at"),
                            F.col("source_file").alias("source_file"),
                            *[F.col(c).alias(c) for c in others])).alias("_w")
    merged = staged.groupBy("row_id").agg(winner)
    return merged.select("row_id", *[F.col(f"_w.{c}").alias(c) for c in others],
                         F.col("_w.source_file").alias("source_file"),
                         F.col("_w.received_at").alias("received_at"))


def merge_deliveries(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of cleansed deliveries into a staging table by ``row_id``.

    The merge keeps, per ``row_id``, the latest delivery across both inputs.
    Taking a maximum is associative and idempotent, so merging batches one by
    one, in any split, gives the same table as one merge of everything.
    """
    return latest_deliveries(target.unionByName(batch))


# --- reference SQL ---------------------------------------------------------

NORMALIZE_DATES_SQL = f"""
SELECT row_id, order_date AS order_date_raw, ship_date AS ship_date_raw,
       {parsed_date('order_date')} AS order_date, {parsed_date('ship_date')} AS ship_date
FROM order_lines
"""

UNPARSED_DATE_AUDIT_SQL = f"""
SELECT 'order_date' AS column_name,
       CAST(COUNT(*) FILTER (WHERE ({parsed_date('order_date')}) IS NULL) AS BIGINT) AS unparsed,
       CAST(COUNT(*) AS BIGINT) AS total_rows FROM order_lines
UNION ALL
SELECT 'ship_date', CAST(COUNT(*) FILTER (WHERE ({parsed_date('ship_date')}) IS NULL) AS BIGINT),
       CAST(COUNT(*) AS BIGINT) FROM order_lines
"""

COERCE_MEASURES_SQL = f"""
SELECT row_id, TRY_CAST(sales AS DECIMAL(12,4)) AS sales, {whole_number('quantity')} AS quantity,
       TRY_CAST(discount AS DECIMAL(6,4)) AS discount, TRY_CAST(profit AS DECIMAL(12,4)) AS profit,
       TRY_CAST(shipping_cost AS DECIMAL(10,4)) AS shipping_cost
FROM order_lines
"""

RAW_ORDER_INGEST_SQL = staged_lines_sql()

ORDER_LINE_QUARANTINE_SQL = f"""
SELECT row_id, order_id, order_date_raw,
       list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END,
                    CASE WHEN order_date IS NULL THEN 'order_date' END,
                    CASE WHEN customer_name IS NULL THEN 'customer_name' END,
                    CASE WHEN product_id IS NULL THEN 'product_id' END], lambda x: x IS NOT NULL) AS reasons
FROM (SELECT row_id, order_id, order_date AS order_date_raw,
             {parsed_date('order_date')} AS order_date, customer_name, product_id FROM order_lines)
WHERE order_id IS NULL OR order_date IS NULL OR customer_name IS NULL OR product_id IS NULL
"""

ORDER_LINE_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY row_id ORDER BY received_at DESC, source_file DESC) AS rn
  FROM ({staged_lines_sql(', source_file, received_at')}))
WHERE rn = 1
"""


# --- arrival audits --------------------------------------------------------

# Delay bands of the arrival audit, in report order.
DELAY_BANDS = ["no order date", "before order date", "same day", "1-29 days", "30-400 days",
               "over 400 days"]


def late_arrival_audit(raw: DataFrame) -> DataFrame:
    """Lines, distinct orders and sales per arrival-delay band.

    The delay is the arrival day minus the parsed order date. Lines arriving
    30 or more days after their order date rewrite product history that
    earlier loads already published, so this shows how much of each load is
    late. One aggregate over the feed; every band is reported, empty ones
    with zero lines.
    """
    staged = cleanse_order_lines(raw, keep=("received_at",))
    delay = F.datediff(F.to_date("received_at"), F.col("order_date"))
    band = (F.when(F.col("order_date").isNull(), F.lit(DELAY_BANDS[0]))
            .when(delay < 0, F.lit(DELAY_BANDS[1]))
            .when(delay == 0, F.lit(DELAY_BANDS[2]))
            .when(delay < 30, F.lit(DELAY_BANDS[3]))
            .when(delay <= 400, F.lit(DELAY_BANDS[4]))
            .otherwise(F.lit(DELAY_BANDS[5])))
    per_band = staged.groupBy(band.alias("delay_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("sales").alias("sales"))
    bands = raw.sparkSession.createDataFrame(
        [(i, b) for i, b in enumerate(DELAY_BANDS)], "band_order int, delay_band string")
    return (F.broadcast(bands).join(per_band, "delay_band", "left")
            .select("delay_band", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "sales",
                    "band_order")
            .orderBy("band_order").drop("band_order"))


LATE_ARRIVAL_AUDIT_SQL = f"""
WITH s AS ({staged_lines_sql(', received_at')}),
b AS (SELECT CASE WHEN order_date IS NULL THEN 'no order date'
                  WHEN CAST(received_at AS DATE) - order_date < 0 THEN 'before order date'
                  WHEN CAST(received_at AS DATE) - order_date = 0 THEN 'same day'
                  WHEN CAST(received_at AS DATE) - order_date < 30 THEN '1-29 days'
                  WHEN CAST(received_at AS DATE) - order_date <= 400 THEN '30-400 days'
                  ELSE 'over 400 days' END AS delay_band, order_id, sales FROM s),
agg AS (SELECT delay_band, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
               CAST(SUM(sales) AS DECIMAL(22,4)) AS sales FROM b GROUP BY delay_band),
bands AS (SELECT * FROM (VALUES (0, 'no order date'), (1, 'before order date'), (2, 'same day'),
                                (3, '1-29 days'), (4, '30-400 days'), (5, 'over 400 days'))
          AS t(band_order, delay_band))
SELECT bands.delay_band, CAST(COALESCE(lines, 0) AS BIGINT) AS lines,
       CAST(COALESCE(orders, 0) AS BIGINT) AS orders, sales
FROM bands LEFT JOIN agg ON bands.delay_band = agg.delay_band
ORDER BY band_order
"""


def redelivery_corrections(raw: DataFrame) -> DataFrame:
    """Lines delivered more than once whose figures changed between deliveries.

    Per ``row_id``, the first and the latest delivery (by arrival time, then
    source file) are found with ``min``/``max`` over structs, which aggregate
    partially before the shuffle. A line is reported when any two of its
    deliveries differ in sales, profit or quantity (null equal to null), also
    when the latest went back to the first figures. Exact repeats and
    unchanged re-deliveries are not corrections.
    """
    staged = cleanse_order_lines(raw, keep=("source_file", "received_at"))
    body = F.struct("received_at", "source_file", "sales", "profit", "quantity")
    figures = F.struct("sales", "profit", "quantity")
    per_line = staged.groupBy("row_id").agg(F.min(body).alias("f"), F.max(body).alias("l"),
                                            F.min(figures).alias("low"), F.max(figures).alias("high"))
    return per_line.where("not low <=> high").select(
        "row_id",
        F.col("f.received_at").alias("first_received_at"),
        F.col("l.received_at").alias("last_received_at"),
        F.col("l.source_file").alias("last_source_file"),
        F.col("f.sales").alias("first_sales"), F.col("l.sales").alias("last_sales"),
        F.col("f.profit").alias("first_profit"), F.col("l.profit").alias("last_profit"),
        F.col("f.quantity").alias("first_quantity"), F.col("l.quantity").alias("last_quantity"))


REDELIVERY_CORRECTIONS_SQL = f"""
WITH s AS ({staged_lines_sql(', source_file, received_at')}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY row_id ORDER BY received_at, source_file, sales NULLS FIRST, profit NULLS FIRST, quantity NULLS FIRST) AS first_rank,
             ROW_NUMBER() OVER (PARTITION BY row_id ORDER BY received_at DESC, source_file DESC, sales DESC NULLS LAST, profit DESC NULLS LAST, quantity DESC NULLS LAST) AS last_rank
      FROM s),
f AS (SELECT * FROM r WHERE first_rank = 1),
l AS (SELECT * FROM r WHERE last_rank = 1),
c AS (SELECT row_id FROM (SELECT DISTINCT row_id, sales, profit, quantity FROM s) GROUP BY row_id HAVING COUNT(*) > 1)
SELECT f.row_id, f.received_at AS first_received_at, l.received_at AS last_received_at,
       l.source_file AS last_source_file, f.sales AS first_sales, l.sales AS last_sales,
       f.profit AS first_profit, l.profit AS last_profit, f.quantity AS first_quantity,
       l.quantity AS last_quantity
FROM f JOIN l USING (row_id) JOIN c USING (row_id)
"""
