"""One entry point per corpus job: ``fn(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents.parquet`` and, where a job needs them,
``benchmark.parquet``, ``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``. Vocabulary files are read from the
folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (capture_index, decontamination, lattice_score, packing, quality_classifier,
                          quality_rules, secret_scan, sharding, simhash, substring_dedup, toxicity, vector_codes,
                          warc)
from starmart.session import scratch_path, send_package
from starmart.sources.tables import TableFolder

SHARD_BYTES = 256 * 1024 * 1024


def _tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    send_package(spark)
    return TableFolder(spark, tables_dir)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> Column:
    """An even, lasting split of documents by id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def lattice_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document; one document in ten is held out of the training."""
    return lattice_score.score_documents(_tables(spark, tables_dir).table("documents"), _remainder(10) != 0,
                                         vocabulary("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of at most 2,048 tokens, with a checksum in place of their ids."""
    packed = packing.pack_documents(_tables(spark, tables_dir).table("documents"), vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, for shards of at most 256 MB of text."""
    return sharding.assign_shards(_tables(spark, tables_dir).table("documents"), SHARD_BYTES)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_tables(spark, tables_dir).table("documents"), shingle_words=3, radius=2)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with its number of edits."""
    tables = _tables(spark, tables_dir)
    return decontamination.find_benchmark_passages(tables.table("documents"), tables.table("benchmark"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in documents."""
    return secret_scan.find_secrets(_tables(spark, tables_dir).table("documents"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    return substring_dedup.remove_repeated_passages(_tables(spark, tables_dir).table("documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    return quality_rules.apply_quality_rules(_tables(spark, tables_dir).table("documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out of the training."""
    tables = _tables(spark, tables_dir)
    docs, held_out = tables.table("documents"), F.coalesce(_remainder(3) == 1, F.lit(False))
    weights = quality_classifier.train_quality(docs, tables.table("labels").where(~held_out))
    return quality_classifier.score_quality(docs, weights).select("doc_id", held_out.alias("held_out"),
                                                                  "score", "predicted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every document is toxic, with the probabilities of each category."""
    tables = _tables(spark, tables_dir)
    docs, targets = tables.table("documents"), toxicity.toxicity_targets()
    chain = toxicity.train_toxicity(docs, tables.table("labels").select("doc_id", "toxic"), targets)
    scores = toxicity.score_toxicity(docs, chain)
    return scores.select("doc_id", (F.col("toxic_score") >= 0.5).alias("toxic"), "toxic_score",
                         *[f"{k}_score" for k in targets if k != "toxic"])


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16-part code and error of every embedding, with a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(_tables(spark, tables_dir).table("embeddings"))
    return codes.withColumn("codebooks_sha256", F.lit(vector_codes.codebook_digest(codebooks)))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives hold of every page, once all pages are written, indexed, found and read again."""
    pages = _tables(spark, tables_dir).table("pages")
    folder, id_type = scratch_path(spark, "archives"), pages.schema["page_id"].dataType
    directory = capture_index.build_index(warc.write_archives(pages, folder), folder)
    found = capture_index.find_captures(warc.index_entries(pages), directory, folder)
    return warc.read_pages(found, folder, payloads=False).select(
        warc.page_id("page", id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id("refers_to", id_type).alias("refers_to"))
