"""Command line: ``python -m starmart <command> ...`` (or the same through spark-submit).

Commands:

* ``build``     cleanse raw order lines, build the star, check it and publish it;
                exits with status 1, leaving the published warehouse unchanged,
                when a check fails. With ``--clean`` each line counts once, by its
                latest delivery, and unusable lines are published apart.
* ``reload``    rebuild and publish the warehouse without checks.
* ``checks``    run the post-load checks on the published warehouse.
* ``reports``   write the ten reports of the published warehouse.
* ``dashboard`` write every dashboard and product-history dataset.

The session comes from ``SparkSession.builder.getOrCreate()``, so settings
given to spark-submit apply; the recommended adaptive-execution settings are
added only where unset.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import loads, quality
from starmart.session import RECOMMENDED_CONF
from starmart.sources import warehouse
from starmart.sources.tables import read_raw_csv


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("starmart").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _raw(spark: SparkSession, path: str, fmt: str, multi_line: bool) -> DataFrame:
    if fmt == "csv":
        return read_raw_csv(spark, path, multi_line=multi_line)
    return spark.read.parquet(path)


def _published(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    t = warehouse.read_published(spark, root)
    return t["fact_orders"], t["dim_customer"], t["dim_product_scd2"], t["dim_date"]


def _print(df: DataFrame) -> None:
    for row in df.collect():  # a handful of summary rows
        print("\t".join("" if v is None else str(v) for v in row))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("build", "reload"):
        p = sub.add_parser(name)
        p.add_argument("--lines", required=True, help="raw order lines (folder or file)")
        p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        p.add_argument("--multi-line", action="store_true",
                       help="CSV values may hold line breaks (each file is then read by one task)")
        p.add_argument("--warehouse", required=True, help="warehouse root folder")
        if name == "build":
            p.add_argument("--clean", action="store_true",
                           help="keep the latest delivery of each line and set unusable lines aside")
    p = sub.add_parser("checks")
    p.add_argument("--warehouse", required=True)
    for name in ("reports", "dashboard"):
        p = sub.add_parser(name)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--out", required=True, help="folder for the written datasets")
        if name == "dashboard":
            p.add_argument("--as-of", default=None, help="day for days-active (default today)")
    args = parser.parse_args(argv)
    spark = _session()

    if args.command == "build":
        build = loads.clean_star_load if args.clean else loads.star_build_run
        try:
            report = build(spark, _raw(spark, args.lines, args.format, args.multi_line), args.warehouse)
        except quality.QualityCheckError as failed:
            _print(failed.report)
            print(f"load refused: {failed}", file=sys.stderr)
            return 1
        _print(report)
    elif args.command == "reload":
        _print(loads.warehouse_reload(spark, _raw(spark, args.lines, args.format, args.multi_line),
                                      args.warehouse))
    elif args.command == "checks":
        report = quality.quality_report(*_published(spark, args.warehouse))
        _print(report)
        if any(r["status"] != "PASS" for r in report.collect()):
            return 1
    elif args.command == "reports":
        _print(loads.report_suite(spark, *_published(spark, args.warehouse), args.out))
    elif args.command == "dashboard":
        _print(loads.dashboard_refresh(spark, *_published(spark, args.warehouse), args.out,
                                       args.as_of))
    return 0


if __name__ == "__main__":
    sys.exit(main())
