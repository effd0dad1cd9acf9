"""Preparing text corpora for language-model training with Spark.

Each module holds one operation on a table of documents; :mod:`starmart.llm.jobs`
runs each over a folder of tables with its production settings.
"""
