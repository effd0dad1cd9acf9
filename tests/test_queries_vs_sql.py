"""Each job with reference SQL matches it over the sample tables and the odd tables."""

import importlib

import pytest

from compare import assert_same, duck
from starmart import runs

MODULES = ["starmart.plans.ingest", "starmart.plans.star", "starmart.plans.reports",
           "starmart.plans.dashboard", "starmart.plans.history", "starmart.plans.quality",
           "starmart.plans.customers", "starmart.plans.rankings", "starmart.plans.retention", "starmart.sources.bucketed",
           "starmart.plans.loads", "starmart.plans.incremental", "starmart.streaming.ingest",
           "starmart.streaming.daily_sales", "starmart.streaming.visits", "starmart.streaming.follow_up"]

# Jobs that write tables; they run once, on the sample, to keep the suite short.
WRITING_JOBS = {"warehouse_reload", "customer_dim_merge", "order_lines_stream_ingest",
                "streaming_daily_sales", "restated_category_sales"}


def _cases():
    cases = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(runs, attr[:-4].lower()):
                name = attr[:-4].lower()
                for folder in ("sf0.01", "odd"):
                    if folder == "odd" and name in WRITING_JOBS:
                        continue
                    cases.append((name, getattr(mod, attr), folder))
    return cases


CASES = _cases()


def test_every_case_found():
    assert len({c[0] for c in CASES}) >= 70


@pytest.mark.parametrize("name,sql,folder", CASES, ids=[f"{c[0]}-{c[2]}" for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    from fixtures import data_root
    import os
    tables = os.path.join(data_root(), folder)
    assert_same(getattr(runs, name)(spark, tables), duck(tables), sql)
