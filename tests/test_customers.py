"""Spellings of made-up customers grouped under one master."""

import unicodedata

from fixtures import line, raw_lines
from starmart.plans import customers, ingest


def _match(spark, names):
    rows = [line("1/1/2023", **(n if isinstance(n, dict) else {"customer_name": n})) for n in names]
    staged = ingest.cleanse_order_lines(raw_lines(spark, rows))
    rows = customers.customer_spelling_match(staged).collect()
    return {r.customer_key: r for r in rows}, rows


def test_spellings_share_a_master(spark):
    accents = "Zoë Müller"
    split = unicodedata.normalize("NFD", accents)
    names = [accents] * 2 + [split] * 3 + [accents.upper(), f" \t{split} ", "Zoe Muller", "Zoë  Müller"]
    by_key, rows = _match(spark, names)
    assert sum(r.lines for r in rows) == len(names)
    master = {r.customer_name: by_key[r.master_key].customer_name for r in rows}
    assert master == {accents: split, split: split, accents.upper(): split, f" \t{split} ": split,
                      "Zoe Muller": "Zoe Muller", "Zoë  Müller": "Zoë  Müller"}
    assert all(by_key[r.master_key].master_key == r.master_key for r in rows)


def test_null_is_not_empty_and_ties_take_the_smallest_key(spark):
    names = [{"customer_name": "Ann", "state": None}, {"customer_name": "ANN", "state": ""},
             {"customer_name": "ann", "state": " "}, {"customer_name": None}, {"customer_name": None, "state": None}]
    by_key, rows = _match(spark, names)
    groups = {}
    for r in rows:
        groups.setdefault(r.master_key, set()).add((r.customer_name, r.state))
    assert sorted(map(sorted, groups.values()), key=repr) == sorted(
        [[("ANN", ""), ("ann", " ")], [("Ann", None)], [(None, None)]], key=repr)
    assert all(k == min(r.customer_key for r in rows if r.master_key == k) for k in groups)


def test_a_further_spelling_adds_no_master(spark):
    names = ["Ann Lee"] * 3 + ["Bo"]
    _, before = _match(spark, names)
    by_key, after = _match(spark, [*names, "ann lee "])
    assert len(after) == len(before) + 1
    assert {by_key[r.master_key].customer_name for r in after} == {"Ann Lee", "Bo"}
