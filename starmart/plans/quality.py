"""Post-load quality checks and declared-constraint validation.

Every check returns a one-row DataFrame of violations; zero passes. Orphan
checks first reduce the facts to one row per distinct key with its row count
(partial aggregation, so a hot key costs one row per task), then anti-join
that against the dimension's keys and sum the counts, rather than shuffling
every fact row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.schemas import CUSTOMER_COLUMNS, FACT_BODY_COLUMNS

# Check names as a load reports them, in the order they run.
CHECK_DUPLICATES = "No duplicate order line items"
CHECK_SCD2 = "SCD2 date validity (start/end/is_current coherence)"
CHECK_ORPHAN_CUSTOMERS = "No orphaned customer_key in fact_orders"
CHECK_ORPHAN_PRODUCTS = "No orphaned product_key in fact_orders"
CHECK_ORPHAN_DATES = "No orphaned date_key in fact_orders"


class QualityCheckError(RuntimeError):
    """Raised when a load's checks find violations; carries the report rows."""

    def __init__(self, failures: list[tuple[str, int]], report: DataFrame | None = None):
        self.failures = failures
        self.report = report
        detail = ", ".join(f"{name}: {n}" for name, n in failures)
        super().__init__(f"quality checks failed: {detail}")


def _violations(df: DataFrame, col: F.Column) -> DataFrame:
    return df.agg(col.cast("bigint").alias("violations"))


def check_duplicate_lines(fact: DataFrame) -> DataFrame:
    """Groups of fact rows identical in every column but the fact key (null equals null)."""
    groups = fact.groupBy(*FACT_BODY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return _violations(groups, F.count_if(F.col("n") > 1))


CHECK_DUPLICATE_LINES_SQL = f"""
SELECT COUNT(*) AS violations FROM (
  SELECT {', '.join(FACT_BODY_COLUMNS)} FROM wh_fact
  GROUP BY {', '.join(FACT_BODY_COLUMNS)} HAVING COUNT(*) > 1)
"""


def scd2_incoherent() -> F.Column:
    """A version whose dates and current flag disagree (a null flag meets no flag rule)."""
    start, end, cur = F.col("start_date"), F.col("end_date"), F.col("is_current")
    return (start.isNull()
            | (end.isNotNull() & (end < start))
            | ((cur == F.lit(True)) & end.isNotNull())
            | ((cur == F.lit(False)) & end.isNull()))


def check_scd2_validity(product: DataFrame) -> DataFrame:
    """Versions with a null start, an end before the start, or a flag contradicting the end."""
    return _violations(product, F.count_if(F.coalesce(scd2_incoherent(), F.lit(False))))


CHECK_SCD2_VALIDITY_SQL = """
SELECT COUNT(*) AS violations FROM wh_product
WHERE start_date IS NULL OR (end_date IS NOT NULL AND end_date < start_date)
   OR (is_current = true AND end_date IS NOT NULL) OR (is_current = false AND end_date IS NULL)
"""


def orphan_count(child: DataFrame, column: str, parent: DataFrame,
                 parent_column: str | None = None, count_null: bool = True) -> DataFrame:
    """Child rows whose ``column`` has no equal value in the parent.

    With ``count_null`` a null value is an orphan; otherwise nulls are skipped.
    """
    per_key = child.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    if not count_null:
        per_key = per_key.where(F.col(column).isNotNull())
    parents = parent.select(F.col(parent_column or column).alias(column))
    missing = per_key.join(parents, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


def check_orphan_customers(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Fact rows whose customer key resolves to no customer."""
    return orphan_count(fact, "customer_key", customer)


CHECK_ORPHAN_CUSTOMERS_SQL = """
SELECT COUNT(*) AS violations FROM wh_fact f
WHERE NOT EXISTS (SELECT 1 FROM wh_customer c WHERE c.customer_key = f.customer_key)
"""


def check_orphan_products(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Fact rows whose product key resolves to no product version."""
    return orphan_count(fact, "product_key", product)


CHECK_ORPHAN_PRODUCTS_SQL = """
SELECT COUNT(*) AS violations FROM wh_fact f
WHERE NOT EXISTS (SELECT 1 FROM wh_product p WHERE p.product_key = f.product_key)
"""


def check_orphan_dates(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows whose order date key resolves to no calendar day."""
    return orphan_count(fact, "date_key", F.broadcast(calendar.select("date_key")))


CHECK_ORPHAN_DATES_SQL = """
SELECT COUNT(*) AS violations FROM wh_fact f
WHERE NOT EXISTS (SELECT 1 FROM wh_calendar c WHERE c.date_key = f.date_key)
"""


def quality_report(fact: DataFrame, customer: DataFrame, product: DataFrame,
                   calendar: DataFrame) -> DataFrame:
    """All five post-load checks, each with PASS or FAIL and its count.

    The checks are independent parts of one plan, so none stops the others.
    """
    checks = [
        (CHECK_DUPLICATES, check_duplicate_lines(fact)),
        (CHECK_SCD2, check_scd2_validity(product)),
        (CHECK_ORPHAN_CUSTOMERS, check_orphan_customers(fact, customer)),
        (CHECK_ORPHAN_PRODUCTS, check_orphan_products(fact, product)),
        (CHECK_ORPHAN_DATES, check_orphan_dates(fact, calendar)),
    ]
    parts = [df.select(F.lit(name).alias("check_name"), "violations") for name, df in checks]
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "check_name",
        F.when(F.col("violations") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        "violations")


QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT '{CHECK_DUPLICATES}' AS check_name, (SELECT violations FROM ({CHECK_DUPLICATE_LINES_SQL})) AS violations
  UNION ALL SELECT '{CHECK_SCD2}', (SELECT violations FROM ({CHECK_SCD2_VALIDITY_SQL}))
  UNION ALL SELECT '{CHECK_ORPHAN_CUSTOMERS}', (SELECT violations FROM ({CHECK_ORPHAN_CUSTOMERS_SQL}))
  UNION ALL SELECT '{CHECK_ORPHAN_PRODUCTS}', (SELECT violations FROM ({CHECK_ORPHAN_PRODUCTS_SQL}))
  UNION ALL SELECT '{CHECK_ORPHAN_DATES}', (SELECT violations FROM ({CHECK_ORPHAN_DATES_SQL})))
SELECT check_name, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(violations AS BIGINT) AS violations FROM r
"""


def raise_on_failure(report: DataFrame) -> list[tuple[str, int]]:
    """Collect a check report (one row per check) and raise if any check failed."""
    rows = report.collect()
    failures = [(r["check_name"], int(r["violations"])) for r in rows if r["status"] != "PASS"]
    if failures:
        raise QualityCheckError(failures, report)
    return [(r["check_name"], int(r["violations"])) for r in rows]


# --- declared constraints --------------------------------------------------

# Declared constraints of the warehouse: unique keys, required columns and
# foreign keys of the fact table.
UNIQUE_RULES = {
    "wh_calendar": [["date_key"], ["full_date"]],
    "wh_customer": [["customer_key"], CUSTOMER_COLUMNS],
    "wh_product": [["product_key"], ["product_id", "start_date"]],
    "wh_fact": [["fact_key"]],
}
NOT_NULL_RULES = {
    "wh_calendar": ["date_key", "full_date"],
    "wh_customer": ["customer_key", "customer_name"],
    "wh_product": ["product_key", "product_id", "start_date", "is_current"],
    "wh_fact": ["fact_key", "order_id", "date_key", "customer_key", "product_key"],
}
FOREIGN_KEYS = [
    ("date_key", "wh_calendar", "date_key"),
    ("ship_date_key", "wh_calendar", "date_key"),
    ("customer_key", "wh_customer", "customer_key"),
    ("product_key", "wh_product", "product_key"),
]


def _unique_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    groups = complete.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                      .cast("bigint").alias("violations"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per declared rule: unique, not-null and foreign-key.

    ``tables`` maps ``wh_calendar``, ``wh_customer``, ``wh_product`` and
    ``wh_fact`` to DataFrames. Unique rules count rows whose complete value
    occurs more than once; not-null rules count null rows (all of a table's
    not-null counts come from one pass); foreign keys count non-null values
    without a parent.
    """
    parts = []
    for table, rules in UNIQUE_RULES.items():
        for cols in rules:
            parts.append(_unique_violations(tables[table], cols).select(
                F.lit(table).alias("table_name"),
                F.lit(f"unique({','.join(cols)})").alias("rule"), "violations"))
    for table, cols in NOT_NULL_RULES.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c)
                                     for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(f"not_null({c})").alias("rule"), F.col(c).alias("violations"))
            for c in cols])).alias("r"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.rule", "r.violations"))
    for column, parent, parent_column in FOREIGN_KEYS:
        parent_df = tables[parent]
        if parent == "wh_calendar":
            parent_df = F.broadcast(parent_df.select(parent_column))
        parts.append(orphan_count(tables["wh_fact"], column, parent_df, parent_column,
                                  count_null=False).select(
            F.lit("wh_fact").alias("table_name"), F.lit(f"fk({column})").alias("rule"),
            "violations"))
    return reduce(DataFrame.unionByName, parts)


def _unique_sql(table: str, cols: list[str]) -> str:
    c = ", ".join(cols)
    nn = " AND ".join(f"{x} IS NOT NULL" for x in cols)
    return (f"SELECT '{table}' AS table_name, 'unique({','.join(cols)})' AS rule, "
            f"CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations FROM "
            f"(SELECT COUNT(*) AS n FROM {table} WHERE {nn} GROUP BY {c} HAVING COUNT(*) > 1)")


def _constraints_sql() -> str:
    parts = [_unique_sql(t, cols) for t, rules in UNIQUE_RULES.items() for cols in rules]
    for t, cols in NOT_NULL_RULES.items():
        for c in cols:
            parts.append(f"SELECT '{t}', 'not_null({c})', "
                         f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {t}")
    for c, parent, pc in FOREIGN_KEYS:
        parts.append(f"SELECT 'wh_fact', 'fk({c})', CAST(COUNT(*) AS BIGINT) FROM wh_fact f "
                     f"WHERE f.{c} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{pc} = f.{c})")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _constraints_sql()


# --- overlaps and gaps in product history -----------------------------------

# Stands for the end of an open version, later than any date.
_OPEN = "9999-12-31"


def version_overlap_audit(product: DataFrame) -> DataFrame:
    """Overlaps and gaps between the versions of a product, each with the two versions at fault.

    Versions without a start, or ending before it, are left out; a null end means open.
    Versions are taken by start, then key, and each is compared with the earlier one that
    ends last (of equal ends the smallest key), near or far: one that starts by that end
    overlaps, one that starts more than a day after it leaves a gap. ``first_day`` to
    ``last_day`` are the days covered twice or not at all; both open versions overlap without
    end. The running maximum needs one pass over a product's versions and no join of
    versions with each other.
    """
    sound = product.where("start_date is not null and (end_date is null or end_date >= start_date)")
    end = F.coalesce("end_date", F.to_date(F.lit(_OPEN)))
    earlier = (Window.partitionBy("product_id").orderBy("start_date", "product_key")
               .rowsBetween(Window.unboundedPreceding, -1))
    latest = F.max(F.struct(end.alias("end"), (-F.col("product_key")).alias("key"))).over(earlier)
    compared = sound.select("product_id", "product_key", "start_date", end.alias("end"), latest.alias("other"))
    day_after = F.date_add("other.end", 1)
    fault = (F.when(F.col("start_date") <= F.col("other.end"), F.lit("overlap"))
             .when(F.col("start_date") > day_after, F.lit("gap")))
    overlap, until = F.col("fault") == "overlap", F.least("end", "other.end")
    return (compared.withColumn("fault", fault).where("fault is not null")
            .select("product_id", "product_key", (-F.col("other.key")).alias("other_key"), "fault",
                    F.when(overlap, F.col("start_date")).otherwise(day_after).alias("first_day"),
                    F.when(~overlap, F.date_sub("start_date", 1)).when(until < _OPEN, until).alias("last_day"))
            .withColumn("days", F.datediff("last_day", "first_day") + 1))


VERSION_OVERLAP_AUDIT_SQL = """
WITH v AS (SELECT product_id, product_key, start_date, COALESCE(end_date, DATE '9999-12-31') AS ends
           FROM wh_product WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
c AS (SELECT a.product_id, a.product_key, a.start_date, a.ends, b.product_key AS other_key, b.ends AS other_end,
             ROW_NUMBER() OVER (PARTITION BY a.product_key ORDER BY b.ends DESC, b.product_key) AS n
      FROM v a JOIN v b ON a.product_id = b.product_id
        AND (b.start_date < a.start_date OR (b.start_date = a.start_date AND b.product_key < a.product_key))),
f AS (SELECT product_id, product_key, other_key,
             CASE WHEN start_date <= other_end THEN 'overlap' ELSE 'gap' END AS fault,
             CASE WHEN start_date <= other_end THEN start_date ELSE CAST(other_end + INTERVAL 1 DAY AS DATE) END AS first_day,
             CASE WHEN start_date > other_end THEN CAST(start_date - INTERVAL 1 DAY AS DATE)
                  WHEN LEAST(ends, other_end) < DATE '9999-12-31' THEN LEAST(ends, other_end) END AS last_day
      FROM c WHERE n = 1 AND (start_date <= other_end OR start_date > other_end + INTERVAL 1 DAY))
SELECT *, CAST(last_day - first_day + 1 AS INTEGER) AS days FROM f
"""
