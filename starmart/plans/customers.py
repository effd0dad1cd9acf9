"""One master customer for the several spellings of a customer.

The feed has no customer id, so the customer dimension keeps every spelling apart: a name in
capitals, with a blank at the end, or with its accents written as separate characters is a
customer of its own. Counts and rankings of customers are split accordingly. The match here
leaves the dimension as it is and adds the key of the spelling that stands for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_key
from starmart.plans.sql_helpers import staged_lines_sql
from starmart.schemas import CUSTOMER_COLUMNS


def composed(text: Column) -> Column:
    """``text`` with its accents composed (Unicode's form NFC), by the ICU library that Spark ships."""
    return F.when(text.isNotNull(), F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)))


def plain_spelling(text: Column) -> Column:
    """What all spellings of a text share: case, white space at the ends and the form of accents removed."""
    return F.regexp_replace(F.lower(composed(text)), r"(?U)^\s+|\s+\z", "")


def customer_spelling_match(staged: DataFrame) -> DataFrame:
    """The customer dimension of ``staged`` with each customer's lines and master key.

    Customers are the same when all six attributes share their plain spelling; null agrees
    only with null. Of a customer's spellings the one with the most lines is the master, on a
    tie the one with the smallest key. Lines are counted per spelling before anything is
    compared, so a busy customer is no larger than another one.
    """
    counted = staged.groupBy(*CUSTOMER_COLUMNS).agg(F.count("*").alias("lines"))
    keyed = with_dense_key(counted, "customer_key", [F.col(c).asc_nulls_last() for c in CUSTOMER_COLUMNS])
    spellings = Window.partitionBy(*[plain_spelling(F.col(c)) for c in CUSTOMER_COLUMNS])
    master = F.first("customer_key").over(spellings.orderBy(F.col("lines").desc(), "customer_key"))
    return keyed.select("customer_key", *CUSTOMER_COLUMNS, "lines", master.alias("master_key"))


def _plain_sql(column: str) -> str:
    return f"regexp_replace(lower(nfc_normalize({column})), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


_SIX = ", ".join(CUSTOMER_COLUMNS)
CUSTOMER_SPELLING_MATCH_SQL = f"""
WITH c AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY {', '.join(f'{c} NULLS LAST' for c in CUSTOMER_COLUMNS)}) AS BIGINT) AS customer_key,
         {_SIX}, lines
  FROM (SELECT {_SIX}, CAST(COUNT(*) AS BIGINT) AS lines FROM ({staged_lines_sql()}) GROUP BY {_SIX}))
SELECT *, FIRST_VALUE(customer_key) OVER (
         PARTITION BY {', '.join(_plain_sql(c) for c in CUSTOMER_COLUMNS)} ORDER BY lines DESC, customer_key) AS master_key
FROM c
"""
