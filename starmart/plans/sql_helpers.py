"""Fragments for the reference SQL that states what each report returns.

The reference SQL is run by DuckDB in the tests as an independent check of
the Spark plans. DuckDB divides decimals into doubles, so to round half away
from zero from the exact ratio the fragments below scale both sides to
integers and round with integer arithmetic.
"""

from __future__ import annotations


def exact_round_ratio(num: str, den: str, places: int, num_scale: int = 4,
                      den_scale: int = 4, mult: int = 1) -> str:
    """SQL for ``round(mult * num / den, places)``, half away from zero, as DOUBLE.

    ``num`` and ``den`` are decimal expressions of the given scales (0 for
    integers). Null when ``den`` is null or zero.
    """
    exp = places + den_scale - num_scale
    a = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {mult}"
    a += f" * {10 ** exp})" if exp > 0 else ")"
    b = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    b += f" * {10 ** -exp})" if exp < 0 else ")"
    return (f"CAST(CASE WHEN {b} = 0 THEN NULL ELSE sign({a}) * sign({b}) * "
            f"((2 * abs({a}) + abs({b})) // (2 * abs({b}))) / {10 ** places}.0 END AS DOUBLE)")


def plain_pct(num: str, den: str) -> str:
    """SQL for the unrounded ``100 * num / den`` as DOUBLE, null on a zero divisor."""
    return f"CAST(100 * ({num}) / NULLIF(({den}), 0) AS DOUBLE)"


def parsed_date(col: str) -> str:
    """SQL parsing a raw date by its separator: slashes month/day/year, dashes day-month-year."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%d-%m-%Y') AS DATE) END")


def whole_number(col: str) -> str:
    """SQL for a raw whole number (``3`` or ``3.0``) as INTEGER, else null."""
    d = f"TRY_CAST({col} AS DECIMAL(38,18))"
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END"


def staged_lines_sql(extra: str = "") -> str:
    """SQL for the cleansed staging rows of ``order_lines``."""
    return f"""SELECT row_id, order_id, {parsed_date('order_date')} AS order_date,
       {parsed_date('ship_date')} AS ship_date, ship_mode, customer_name, segment, state,
       country, market, region, product_id, category, sub_category, product_name,
       TRY_CAST(sales AS DECIMAL(12,4)) AS sales, {whole_number('quantity')} AS quantity,
       TRY_CAST(discount AS DECIMAL(6,4)) AS discount, TRY_CAST(profit AS DECIMAL(12,4)) AS profit,
       TRY_CAST(shipping_cost AS DECIMAL(10,4)) AS shipping_cost, order_priority{extra}
FROM order_lines"""
