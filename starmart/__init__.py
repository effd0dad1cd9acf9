"""starmart: a retail star-schema warehouse built and queried with Spark.

The package turns raw order lines into a dimensional model (a calendar, a
customer dimension, a type-2 product dimension and a fact table), validates
and publishes it, and answers sales, profit, customer, shipping and
product-history questions as ordinary Spark DataFrames.

Layout:

* ``functions``  - column expressions: date and number cleansing, ratios.
* ``operators``  - reusable DataFrame building blocks: dense surrogate keys,
  type-2 history, as-of lookups, pre-aggregation ahead of dimension joins.
* ``sources``    - reading raw order lines and warehouse tables, writing and
  publishing snapshots, JDBC export.
* ``plans``      - the jobs themselves: ingest, star build, reports,
  dashboard datasets, product history, quality checks, incremental merges.
* ``streaming``  - Structured Streaming ingest and running daily totals.
* ``runs``       - one entry point per job taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
