import datetime as dt
from decimal import Decimal

from fixtures import line, raw_lines
from starmart.plans import ingest


def test_dates_by_separator(spark):
    values = ["01/02/2011", "1/2/2011", "01-02-2011", "1-2-2011", "12/31/2020", "31-12-2020"]
    raw = raw_lines(spark, [line(v) for v in values])
    got = [r.order_date for r in ingest.normalize_dates(raw).orderBy("row_id").collect()]
    assert got == [dt.date(2011, 1, 2), dt.date(2011, 1, 2), dt.date(2011, 2, 1),
                   dt.date(2011, 2, 1), dt.date(2020, 12, 31), dt.date(2020, 12, 31)]


def test_bad_dates_are_null_and_audited(spark):
    bad = ["13/01/2011", "31-02-2011", "2011-01-02", "1/2-2011", "", " 1/2/2011", "TBD",
           "2/30/2020", None]
    raw = raw_lines(spark, [line(v, ship_date="1/1/2011") for v in bad])
    assert all(r.order_date is None for r in ingest.normalize_dates(raw).collect())
    audit = {r.column_name: (r.unparsed, r.total_rows)
             for r in ingest.unparsed_date_audit(raw).collect()}
    assert audit == {"order_date": (len(bad), len(bad)), "ship_date": (0, len(bad))}


def test_measures(spark):
    rows = [line("1/1/2011", sales=s, quantity=q) for s, q in [
        ("1,648", "3.0"), ("$5", "2.5"), ("1e3", "-1"), ("-12.5", "many"), ("", ""),
        ("n/a", None), ("#VALUE!", "7"), ("123456789.5", "99999999999")]]
    got = ingest.coerce_measures(raw_lines(spark, rows)).orderBy("row_id").collect()
    assert [r.sales for r in got] == [None, None, Decimal("1000.0000"), Decimal("-12.5000"),
                                      None, None, None, None]
    assert [r.quantity for r in got] == [3, None, -1, None, None, None, 7, None]


def test_ingest_keeps_text_and_rows(spark):
    rows = [line("1/1/2011", customer_name="  Zoë  "), line("1/1/2011", customer_name="ZOË"),
            line("1/1/2011", customer_name="  Zoë  ")]
    staged = ingest.cleanse_order_lines(raw_lines(spark, rows))
    assert staged.count() == 3
    assert sorted(r.customer_name for r in staged.collect()) == ["  Zoë  ", "  Zoë  ", "ZOË"]
    assert staged.schema["sales"].dataType.simpleString() == "decimal(12,4)"


def test_quarantine_reasons_in_rule_order(spark):
    rows = [line("1/1/2011"), line("bad", order_id=None), line("1/1/2011", product_id=None,
                                                                customer_name=None)]
    raw = raw_lines(spark, rows)
    accepted, quarantined = ingest.split_for_quarantine(raw)
    q = {r.row_id: r.reasons for r in quarantined.collect()}
    assert q == {2: ["order_id", "order_date"], 3: ["customer_name", "product_id"]}
    assert accepted.count() + quarantined.count() == raw.count()


def test_upsert_any_split_gives_same_table(spark):
    ts = dt.datetime
    # Deliveries of two made-up lines: row 1 corrected later, row 2 repeated exactly.
    rows = [
        dict(line("1/1/2011", sales="10"), row_id=1, source_file="a.csv", received_at=ts(2020, 1, 1)),
        dict(line("1/1/2011", sales="12"), row_id=1, source_file="b.csv.resend",
             received_at=ts(2020, 2, 1)),
        dict(line("1/2/2011", sales="5"), row_id=2, source_file="a.csv", received_at=ts(2020, 1, 1)),
        dict(line("1/2/2011", sales="5"), row_id=2, source_file="a.csv", received_at=ts(2020, 1, 1)),
    ]
    staged = ingest.cleanse_order_lines(raw_lines(spark, rows), keep=("source_file", "received_at"))
    once = ingest.latest_deliveries(staged)
    parts = [staged.where(f"source_file = '{f}'") for f in ("b.csv.resend", "a.csv")]
    merged = ingest.latest_deliveries(parts[0])
    merged = ingest.merge_deliveries(merged, parts[1])
    merged = ingest.merge_deliveries(merged, parts[1])
    assert sorted(once.collect()) == sorted(merged.collect())
    assert {r.row_id: r.sales for r in once.collect()} == {1: Decimal("12.0000"),
                                                            2: Decimal("5.0000")}


def test_csv_read_by_name_with_extra_columns_and_null_tokens(spark, scratch_dir):
    import os
    from starmart.sources.tables import read_raw_csv
    from starmart.schemas import RAW_TEXT_COLUMNS
    # A made-up export: reversed columns, an extra column, a quoted comma and an NA token.
    header = ["note"] + list(reversed(RAW_TEXT_COLUMNS)) + ["row_id"]
    values = {c: "" for c in RAW_TEXT_COLUMNS}
    values.update(order_id="O-9", order_date="3/4/2012", product_id="P-9",
                  product_name='"Desk, ""oak"""', sales='"1,200"', quantity="2",
                  customer_name="NA", state="")
    row = ["ignored"] + [values[c] for c in reversed(RAW_TEXT_COLUMNS)] + ["7"]
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n" + ",".join(row) + "\n")
    staged = ingest.cleanse_order_lines(read_raw_csv(spark, path, null_tokens=("NA",)))
    r = staged.first()
    assert staged.columns[0] == "row_id" and "note" not in staged.columns
    assert (r.row_id, r.order_id, r.product_name) == (7, "O-9", 'Desk, "oak"')
    assert r.order_date == dt.date(2012, 3, 4) and r.sales is None and r.quantity == 2
    assert r.customer_name is None and r.state is None
