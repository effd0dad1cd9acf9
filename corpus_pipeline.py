"""From raw documents to training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and returns
a DataFrame; ``run`` writes every stage's result to shared scratch storage and reads
it back for the next one, so a lost executor never costs more than one stage. All
stages but the last return the columns of ``documents``. Ids may be null or repeated:
what happens to a row is decided by a key that only this row has.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (decontamination, packing, quality_classifier, secret_scan, simhash)
from starmart.llm.jobs import vocabulary
from starmart.llm.scratch import free_name, stored
from starmart.session import send_package
from starmart.sources.tables import TableFolder


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells every row apart, and that column's name.

    Rows read from files are known by file and place. Others are numbered and stored, so
    that each later read sees the same numbers. A table whose rows were multiplied since they
    were read, as by exploding a list, has to be stored first.
    """
    row = free_name(docs, "row")
    try:
        place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
        return docs.select(*docs.columns, place.alias(row)), row
    except AnalysisException:  # not read from files
        return stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Each row is judged by its text alone, so null and repeated ids do not matter; without
    labels no document is rejected.
    """
    send_package(spark)
    weights = quality_classifier.train_quality(docs, TableFolder(spark, tables_dir).table("labels"))
    return quality_classifier.keep_good(docs, weights)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Of equal ids the first row stays; a null id comes after all others.
    """
    send_package(spark)
    rows, row = keyed(docs)
    ranked = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row).alias("rank"), "text")
    groups = simhash.near_duplicates(ranked, shingle_words=3, radius=2, id_col="rank")
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col(f"doc_id.{row}").alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    send_package(spark)
    rows, row = keyed(docs)
    leaks = decontamination.find_benchmark_passages(rows, TableFolder(spark, tables_dir).table("benchmark"), id_col=row)
    return rows.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace the secrets in every document by a mark; no document is dropped."""
    rows, row = keyed(docs)
    secrets = secret_scan.find_secrets(rows, id_col=row)
    return secret_scan.redact_secrets(rows, secrets, id_col=row).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into training sequences of token ids.

    Every row gives its own sequences, whatever its id; one without text gives a single
    sequence that holds the end mark alone.
    """
    send_package(spark)
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


# Columns whose values get a folder each in what a stage stores: sequences lie together by length.
FOLDERS = {"packing": ("length",)}


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = TableFolder(spark, tables_dir).table("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name, FOLDERS.get(name, ()))
    return docs
