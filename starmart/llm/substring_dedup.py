"""Removing passages that an earlier document already holds.

Every run of ``window`` words is looked up by its hash among the runs of all documents
with smaller ids, in an index that Spark partitions by hash. Runs found there that
overlap or touch are merged into one removed stretch, so every duplicated window is
found whichever document holds it.

Only windows that may be duplicated enter the index. Every window is named by the
smallest hash among the word runs inside it, which equal windows share, so windows
whose name occurs in one document alone are left out beforehand. Whole copies of an
earlier document are settled by one hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.scratch import stored
from starmart.llm.text import HASH_BASES, arrow_schema, column_bytes, run_hashes

def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def window_names(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window the smallest hash of the half-length runs inside it."""
    run = (window + 1) // 2
    low, width, want = run_hashes(hashes, run), 1, window - run + 1
    if len(hashes) < window:
        return np.empty(0, np.uint64)
    while width < want:
        step = min(width, want - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    return low


def duplicate_spans(found: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merged stretches from the sorted starts of duplicated windows: (first word, end)."""
    if not len(found):
        return []
    gap = np.flatnonzero(np.diff(found) > window)
    return list(zip(found[np.concatenate([[0], gap + 1])].tolist(),
                    (found[np.concatenate([gap, [len(found) - 1]])] + window).tolist()))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, spans) for every row of ``docs``.

    A word is removed when a run of ``window`` words around it also stands in a
    document with a smaller id; documents are compared as they were given.
    ``spans`` lists the removed stretches as (start, end) word positions, and
    ``kept_sha256`` is the hash of the kept words joined by single spaces. A
    null text has no words. Rows with equal ids never remove each other's words
    and a null id is neither smaller nor larger than another. Other columns are
    ignored.
    """
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    parsed_schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("n_words", T.LongType()),
        T.StructField("whole", T.BinaryType()), T.StructField("names", T.ArrayType(T.LongType()))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, whole, names = [], [], []
            for text in column_bytes(batch, "text"):
                words = text.split()
                size.append(len(words))
                whole.append(sha256(b" ".join(words)).digest())
                names.append(np.unique(window_names(word_hashes(words), window).view(np.int64)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(whole, pa.binary()),
                                   pa.array(names, pa.list_(pa.int64()))], schema=arrow_schema(parsed_schema))

    parsed = stored(texts.mapInArrow(parse, parsed_schema), "parsed")
    # The tables that follow are stored before they are joined: the join then deals out both
    # sides anew and can split what many documents share.
    firsts = stored(parsed.where(F.col("n_words") >= window).groupBy("whole")
                    .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                    .where("first_id < last_id").drop("last_id"), "firsts")
    marked = stored(parsed.join(firsts, "whole", "left")
                    .withColumn("copy", F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False)))
                    .drop("first_id"), "marked")

    # Names that several documents share, gathered again by document.
    named = marked.where("not copy").select("doc_id", F.explode("names").alias("name"))
    shared = stored(named.groupBy("name").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("name"), "shared")
    suspects = named.join(shared, "name").groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    held = stored(texts.join(suspects, "doc_id"), "suspects")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("names")
            for i, text in enumerate(column_bytes(batch, "text")):
                hashes = word_hashes(text.split())
                at = np.flatnonzero(np.isin(window_names(hashes, window).view(np.int64), names[i].values.to_numpy()))
                yield pa.record_batch([
                    batch.column("doc_id").take(pa.array(np.full(len(at), i))),
                    *[_signed(run_hashes(hashes, window, b)[at]) for b in HASH_BASES]],
                    schema=arrow_schema(window_schema))

    window_schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("hash", T.LongType()),
                                  T.StructField("check", T.LongType())])
    runs = stored(held.mapInArrow(windows, window_schema), "windows")
    index = stored(runs.groupBy("hash", "check").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                   .where("low < high").select("hash", "check", "low"), "index")
    found = (runs.join(index, ["hash", "check"]).where(F.col("low") < F.col("doc_id"))
             .groupBy("doc_id").agg(F.collect_set("hash").alias("hashes")))

    cut_schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("whole", T.BinaryType()),
        T.StructField("n_removed", T.LongType()), T.StructField("kept", T.BinaryType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType())))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows = batch.column("hashes"), []
            for i, text in enumerate(column_bytes(batch, "text")):
                words = text.split()
                runs = run_hashes(word_hashes(words), window).view(np.int64)
                spans = duplicate_spans(np.flatnonzero(np.isin(runs, hashes[i].values.to_numpy())), window)
                kept, at = [], 0
                for start, end in spans:
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                rows.append((sha256(b" ".join(words)).digest(), len(words) - len(kept),
                             sha256(b" ".join(kept)).digest(), spans))
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.record_batch([batch.column("doc_id"), *[
                pa.array(c, f.type) for c, f in zip(columns, list(arrow_schema(cut_schema))[1:])]],
                schema=arrow_schema(cut_schema))

    trimmed = (held.drop("names").join(found, "doc_id").mapInArrow(cut, cut_schema)
               .dropDuplicates(["doc_id", "whole"]))
    nothing = F.lit(sha256(b"").digest())
    everything = F.array(F.array(F.lit(0).cast("long"), F.col("n_words")))
    return (marked.drop("names").join(trimmed, ["doc_id", "whole"], "left").select(
        "doc_id", "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.lower(F.hex(F.when(F.col("copy"), nothing).otherwise(F.coalesce("kept", "whole")))).alias("kept_sha256"),
        F.when(F.col("copy"), everything).otherwise(F.coalesce("spans", F.array().cast("array<array<bigint>>")))
        .alias("spans")))
