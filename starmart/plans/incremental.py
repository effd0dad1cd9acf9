"""Incremental loads: merge newly received order lines into stored star tables.

* ``merge_customers``: new six-attribute combinations get keys after the
  stored maximum; stored keys never change. Merging the same lines twice
  changes nothing.
* ``extend_history``: next to the product versions, the mergeable per-day
  attribute buffers they were built from are stored by order month. New lines
  add their own buffers; only products that received lines are re-walked, from
  their combined buffers, so the result equals a full rebuild over all lines
  (late lines may split, shorten or add versions), and only the buffer months
  that received lines are rewritten. Versions keep their key when their
  (product_id, start_date) existed before; new ones get keys after the stored
  maximum.
* ``load_star``: one load of lines into customers, history and facts. New
  facts get keys after the stored ones, and stored facts are re-pointed where
  another version is now in effect on their order date. Only the months that
  hold such facts or receive new ones are read and rewritten.

The tables of a load are published together (``MonthlyTables``) under its load
id. A load that stopped anywhere can be run again, and a finished one is not
applied twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import date_key
from starmart.operators.asof import asof_pairs
from starmart.operators.keys import with_dense_key
from starmart.operators.lookup import null_safe_lookup
from starmart.operators.scd2 import (combine_partials, daily_state_partial,
                                     resolve_partials, versions_from_states)
from starmart.plans import star
from starmart.plans.sql_helpers import staged_lines_sql
from starmart.session import checkpoint_dir
from starmart.schemas import (CUSTOMER_COLUMNS, FACT_SCHEMA, TRACKED_PRODUCT_COLUMNS)
from starmart.sources.monthly import MONTH, MonthlyTables

KEY, DAY = "product_id", "order_date"
CUSTOMERS, VERSIONS, DAY_BUFFERS, FACTS = "dim_customer", "dim_product_scd2", "day_buffers", "fact_orders"
PRODUCT_COLUMNS = ["product_key", "product_id", *TRACKED_PRODUCT_COLUMNS,
                   "start_date", "end_date", "is_current"]


def order_month(date_key_col: F.Column) -> F.Column:
    """The ``yyyymm`` month of a ``yyyymmdd`` date key, 0 without a date."""
    return F.coalesce(F.floor(date_key_col / 100).cast("int"), F.lit(0))


def _months(df: DataFrame) -> list[int]:
    """The order months in ``df``: a few hundred numbers at most."""
    return [r[0] for r in df.select(MONTH).distinct().collect()]


def _max_key(df: DataFrame, column: str) -> int:
    """The largest existing key (one scalar), 0 for an empty table."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


# --- customers -------------------------------------------------------------

def merge_customers(stored: DataFrame | None, staged: DataFrame) -> DataFrame:
    """The customer dimension after adding combinations first seen in ``staged``."""
    if stored is None:
        return star.dim_customer(staged)
    seen = staged.select(*CUSTOMER_COLUMNS).distinct()
    cond = reduce(lambda a, b: a & b,
                  [seen[c].eqNullSafe(stored[c]) for c in CUSTOMER_COLUMNS])
    new = seen.join(stored, cond, "left_anti")
    keyed = with_dense_key(new, "customer_key",
                           [F.col(c).asc_nulls_last() for c in CUSTOMER_COLUMNS],
                           start_after=_max_key(stored, "customer_key"))
    columns = ["customer_key", *CUSTOMER_COLUMNS]
    return stored.select(*columns).unionByName(keyed.select(*columns))


# --- product history -------------------------------------------------------

def _combined(buffers: DataFrame) -> DataFrame:
    merged = combine_partials(buffers, KEY, DAY, TRACKED_PRODUCT_COLUMNS, count_col=None)
    return merged.withColumn(MONTH, order_month(date_key(F.col(DAY))))


def _day_states(buffers: DataFrame) -> DataFrame:
    return resolve_partials(buffers, KEY, DAY, TRACKED_PRODUCT_COLUMNS, count_col=None)


def _affected_buffers(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The stored and fresh buffers of all products that have fresh ones.

    A window finds them, so that the buffers are gathered by product once, for this and for
    the walk over the product's days. It holds one or two rows per product and day.
    """
    marked = stored.withColumn("_fresh", F.lit(False)).unionByName(fresh.withColumn("_fresh", F.lit(True)))
    return (marked.withColumn("_affected", F.max("_fresh").over(Window.partitionBy(KEY)))
            .where("_affected").drop("_fresh", "_affected"))


def extend_history(tables: MonthlyTables, staged: DataFrame) -> DataFrame | None:
    """Merge new lines into the stored product history, or start it.

    Returns the (product_id, order_date) pairs stored earlier for products that
    received lines, the only ones whose version may have changed; None at the start.
    """
    # No line count: the versions need none, and minimums can be merged in any order.
    fresh = daily_state_partial(staged, KEY, DAY, TRACKED_PRODUCT_COLUMNS, count_col=None)
    stored, versions = tables.read(DAY_BUFFERS), tables.read(VERSIONS)
    if stored is None:
        tables.write(DAY_BUFFERS, _combined(fresh))
        tables.write(VERSIONS, star.product_versions(_day_states(tables.read(DAY_BUFFERS))))
        return None

    checkpoint_dir(staged.sparkSession)
    fresh = _combined(fresh).checkpoint()
    affected = fresh.select(KEY).distinct()
    earlier = stored.join(affected, KEY, "left_semi")
    rewalked = versions_from_states(_day_states(_combined(_affected_buffers(stored, fresh))), KEY, DAY,
                                    TRACKED_PRODUCT_COLUMNS)
    # Read by the numbering of new versions and by the write.
    with_old = rewalked.join(versions.select(KEY, "start_date", "product_key"), [KEY, "start_date"],
                             "left").checkpoint()
    new = with_dense_key(with_old.where(F.col("product_key").isNull()).drop("product_key"),
                         "product_key", [F.col(KEY).asc(), F.col("start_date").asc()],
                         start_after=_max_key(versions, "product_key"))
    tables.write(VERSIONS, reduce(DataFrame.unionByName, [
        df.select(*PRODUCT_COLUMNS) for df in (versions.join(affected, KEY, "left_anti"),
                                               with_old.where(F.col("product_key").isNotNull()), new)]))
    tables.write(DAY_BUFFERS, _combined(tables.read(DAY_BUFFERS, _months(fresh)).unionByName(fresh)))
    return earlier.select(KEY, DAY)


def load_history(tables: MonthlyTables, load_id: str, staged: DataFrame) -> None:
    """Apply one load of lines to the stored product history, once."""
    if load_id not in tables.loads:
        extend_history(tables, staged)
        tables.publish(load_id)


# --- facts -----------------------------------------------------------------

def _version_of_day(pairs: DataFrame, versions: DataFrame) -> DataFrame:
    return asof_pairs(pairs, versions, KEY, DAY, "start_date", ["product_key"], "product_key")


def _fact_rows(staged: DataFrame, customers: DataFrame, versions: DataFrame) -> DataFrame:
    """Fact bodies (no fact key) for staged lines against the given dimensions."""
    pairs = staged.where(F.col(KEY).isNotNull() & F.col(DAY).isNotNull()).select(KEY, DAY).distinct()
    lines = (staged.withColumn("date_key", date_key(F.col("order_date")))
             .withColumn("ship_date_key", date_key(F.col("ship_date"))))
    lines = null_safe_lookup(lines, customers, CUSTOMER_COLUMNS, ["customer_key"])
    lines = lines.join(_version_of_day(pairs, versions), on=[KEY, DAY], how="left")
    return lines.select(*[F.col(f.name).cast(f.dataType) for f in FACT_SCHEMA.fields
                          if f.name != "fact_key"])


def moved_days(pairs: DataFrame, old_versions: DataFrame, new_versions: DataFrame) -> DataFrame:
    """(product_key, date_key, new_key, order_month) for product days now under another version."""
    now = _version_of_day(pairs, new_versions).withColumnRenamed("product_key", "new_key")
    return (_version_of_day(pairs, old_versions).join(now, [KEY, DAY])
            .where(F.col("product_key") != F.col("new_key"))
            .select("product_key", date_key(F.col(DAY)).alias("date_key"), "new_key")
            .withColumn(MONTH, order_month(F.col("date_key"))))


def load_star(tables: MonthlyTables, load_id: str, staged: DataFrame) -> None:
    """Apply one load of lines to the stored customers, product history and facts, once."""
    if load_id in tables.loads:
        return
    checkpoint_dir(staged.sparkSession)
    facts, old_versions = tables.read(FACTS), tables.read(VERSIONS)
    tables.write(CUSTOMERS, merge_customers(tables.read(CUSTOMERS), staged))
    earlier = extend_history(tables, staged)
    versions = tables.read(VERSIONS)

    columns = [f.name for f in FACT_SCHEMA.fields]
    order = ["date_key", *[c for c in columns if c not in ("fact_key", "date_key")]]
    # Stored keys run from 1 without gaps, so their number is also the last one.
    rows = with_dense_key(_fact_rows(staged, tables.read(CUSTOMERS), versions), "fact_key",
                          [F.col(c).asc_nulls_last() for c in order],
                          start_after=facts.count() if facts is not None else 0
                          ).select(*columns, order_month(F.col("date_key")).alias(MONTH))
    if facts is not None:
        moved = moved_days(earlier, old_versions, versions).checkpoint()
        kept = (tables.read(FACTS, _months(moved.select(MONTH).union(rows.select(MONTH))))
                .join(moved.drop(MONTH), ["product_key", "date_key"], "left")
                .withColumn("product_key", F.coalesce("new_key", "product_key")))
        rows = rows.unionByName(kept.select(*columns, MONTH))
        tables.write(FACTS, rows)
    else:
        tables.write(FACTS, rows, in_order=True)  # numbered by date
    tables.publish(load_id)


def split_by_arrival(staged: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """(lines received before ``cutoff``, lines received at or after it)."""
    ts = F.lit(cutoff).cast("timestamp_ntz")
    return (staged.where(F.col("received_at") < ts).drop("received_at"),
            staged.where(F.col("received_at") >= ts).drop("received_at"))


# --- reference SQL ---------------------------------------------------------

_SIX = "customer_name, segment, state, country, market, region"
_SIX_ORDER = ", ".join(f"{c} NULLS LAST" for c in CUSTOMER_COLUMNS)

CUSTOMER_DIM_MERGE_SQL = f"""
WITH staged AS ({staged_lines_sql(', received_at')}),
old AS (SELECT DISTINCT {_SIX} FROM staged WHERE received_at < TIMESTAMP '2024-01-01 00:00:00'),
old_keyed AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_SIX_ORDER}) AS BIGINT) AS customer_key, *
              FROM old),
new AS (SELECT DISTINCT {_SIX} FROM staged WHERE received_at >= TIMESTAMP '2024-01-01 00:00:00'
        EXCEPT SELECT {_SIX} FROM old),
new_keyed AS (SELECT CAST((SELECT COALESCE(MAX(customer_key), 0) FROM old_keyed)
                          + ROW_NUMBER() OVER (ORDER BY {_SIX_ORDER}) AS BIGINT) AS customer_key, *
              FROM new)
SELECT * FROM old_keyed UNION ALL SELECT * FROM new_keyed
"""
