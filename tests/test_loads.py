"""Publishing, refusing and repeating whole-warehouse loads."""

import os

import pytest

from fixtures import sorted_rows
from starmart.plans import loads


def _collect(tables):
    return {n: sorted_rows(df.collect()) for n, df in tables.items()}


def test_refresh_jobs_round_trip(spark, scratch_dir):
    from fixtures import sorted_rows
    from starmart.sources.tables import TableFolder
    t = TableFolder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    wh = (t.wh_fact, t.wh_customer, t.wh_product, t.wh_calendar)
    for job, datasets in ((loads.report_suite, loads.report_datasets(*wh)),
                          (loads.dashboard_refresh, loads.dashboard_datasets(*wh, as_of="2025-06-30"))):
        out = os.path.join(scratch_dir, job.__name__)
        args = (spark, *wh, out) if job is loads.report_suite else (spark, *wh, out, "2025-06-30")
        written = {r[0]: (r[1], r[2]) for r in job(*args).collect()}
        assert set(written) == set(datasets)
        for name, df in datasets.items():
            count, path = written[name]
            back = spark.read.parquet(path)
            assert count == df.count()
            assert sorted_rows(back.collect()) == sorted_rows(df.collect()), name
        # a second run writes a new folder and leaves the first in place
        again = {r[0]: r[2] for r in job(*args).collect()}
        assert all(again[n] != written[n][1] and os.path.isdir(written[n][1]) for n in datasets)
