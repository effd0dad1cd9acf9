"""Properties: input order and partitioning change nothing; parsing matches a brute-force parser."""

import datetime as dt
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from fixtures import data_root, line, raw_lines, sorted_rows
from starmart.plans import ingest, star
from starmart.sources.tables import TableFolder


def test_star_ignores_input_order_and_partitioning(spark):
    raw = TableFolder(spark, os.path.join(data_root(), "sf0.001")).order_lines
    a = star.build_star(ingest.cleanse_order_lines(raw.coalesce(1)))
    b = star.build_star(ingest.cleanse_order_lines(raw.repartition(7).sortWithinPartitions("received_at")))
    for name in ("dim_date", "dim_customer", "dim_product_scd2", "fact_orders"):
        assert sorted_rows(a.tables()[name].collect()) == sorted_rows(b.tables()[name].collect()), name


def _parse(value):
    """Brute-force reading of the separator rule with Python's calendar."""
    if value is None:
        return None
    for sep, order in (("/", "mdy"), ("-", "dmy")):
        other = "-" if sep == "/" else "/"
        if sep in value and other not in value:
            m = re.fullmatch(r"(\d{1,2})" + re.escape(sep) + r"(\d{1,2})" + re.escape(sep)
                             + r"(\d{4})", value)
            if not m:
                return None
            a, b, y = (int(x) for x in m.groups())
            month, day = (a, b) if order == "mdy" else (b, a)
            try:
                return dt.date(y, month, day)
            except ValueError:
                return None
    return None


_piece = st.sampled_from(["0", "1", "01", "2", "12", "13", "29", "30", "31", "02", "7", "2020",
                          "1999", "2024", "0000", "10000", "", " ", "x"])
_sep = st.sampled_from(["/", "-", ".", ""])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_piece, _sep, _piece, _sep, _piece), min_size=1, max_size=30))
def test_dates_match_brute_force(spark, parts):
    values = ["".join(p) for p in parts]
    # Year 0 has no calendar date in Python; such values are left out of the comparison.
    values = [v for v in values if not re.search(r"(^|\D)0000$", v)]
    if not values:
        return
    rows = ingest.normalize_dates(raw_lines(spark, [line(v) for v in values])).collect()
    got = {r.order_date_raw: r.order_date for r in rows}
    for v in values:
        assert got[v] == _parse(v), v
