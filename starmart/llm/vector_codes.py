"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Equal parts are counted once for the whole table, and the counted parts of each position
are sorted, so that they form the leaves of a trie with one level for each dimension. The
distances to all entries are summed on the way down: parts that begin alike share the sums
of their common dimensions, and only the last step is taken for each part alone. A leaf
then takes its nearest entry and adds its components, times its count, to that entry's sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.scratch import stored
from starmart.llm.text import arrow_schema

SCALE = 256
# Components beyond this count as this much, so that no sum of squares overflows.
LARGEST = 1 << 26
LEAVES_AT_ONCE = 8192


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows in lexicographic order, and for every row its place among them."""
    if not len(parts) or not parts.shape[1]:
        return parts[:1], np.zeros(len(parts), np.int64)
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return rows[new], place


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of every leaf; of equally near entries the first.

    ``leaves`` holds different parts in lexicographic order, which is the order in which a
    depth-first walk meets them. The walk goes through blocks of neighbouring leaves; in
    each, a level's nodes add one dimension to the distances of their parents.
    """
    choice, distance = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
    for start in range(0, len(leaves), LEAVES_AT_ONCE):
        block = leaves[start:start + LEAVES_AT_ONCE]
        sums, parent, opens = np.zeros((1, len(entries)), np.int64), np.zeros(len(block), np.int64), \
            np.arange(len(block)) == 0
        for depth in range(block.shape[1]):
            opens[1:] |= block[1:, depth] != block[:-1, depth]
            first = np.flatnonzero(opens)
            step = block[first, depth, None] - entries[None, :, depth]
            sums, parent = sums[parent[first]] + step * step, np.cumsum(opens) - 1
        nearest = sums.argmin(axis=1)
        choice[start:start + len(block)] = nearest[parent]
        distance[start:start + len(block)] = sums[np.arange(len(sums)), nearest][parent]
    return choice, distance


def whole_components(vector: Column) -> Column:
    """``floor(256 * x)`` of every component; null for a vector with a null or non-finite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))),
                                                              F.lit(-float(LARGEST)))).cast("int"))
    return F.when(~bad, scaled)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def count_parts(vectors: DataFrame, width: int, n_parts: int) -> DataFrame:
    """(position, part, n): how often each part stands at each position, sorted for the trie."""
    size = width // n_parts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch.column("vector"), width)
            for position in range(n_parts):
                parts, place = distinct_parts(whole[:, position * size:(position + 1) * size])
                ends = pa.array(np.arange(len(parts) + 1) * size, pa.int32())
                yield pa.record_batch({
                    "position": pa.array(np.full(len(parts), position, np.int32)),
                    "part": pa.ListArray.from_arrays(ends, pa.array(parts.ravel().astype(np.int32))),
                    "n": pa.array(np.bincount(place, minlength=len(parts)))})

    counted = (vectors.select("vector").mapInArrow(cut, "position int, part array<int>, n long")
               .groupBy("position", "part").agg(F.sum("n").alias("n")))
    return counted.orderBy("position", "part")


def refine(parts: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry moves to the rounded-down mean of the parts nearest to it.

    ``codebooks`` has the axes position, entry and dimension. Entries that no part chose stay.
    """
    n_parts, _, size = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*codebooks.shape[:2], size + 1), np.int64)
        for batch in batches:
            position = batch.column("position").to_numpy()
            leaves, n = _matrix(batch.column("part"), size), batch.column("n").to_numpy()
            for p in np.unique(position):
                mine = position == p
                choice, _ = nearest_entries(leaves[mine], codebooks[p])
                np.add.at(totals[p], choice, np.column_stack([n[mine], leaves[mine] * n[mine, None]]))
        p, entry = np.nonzero(totals[:, :, 0])
        sums = totals[p, entry]
        ends = pa.array(np.arange(len(p) + 1) * (size + 1), pa.int32())
        yield pa.record_batch({"position": pa.array(p.astype(np.int32)), "entry": pa.array(entry.astype(np.int32)),
                               "sums": pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))})

    # At most one row for each entry and dimension comes back, however many vectors there are.
    rows = (parts.mapInArrow(assign, "position int, entry int, sums array<long>")
            .select("position", "entry", F.posexplode("sums").alias("at", "value"))
            .groupBy("position", "entry", "at").agg(F.sum("value").alias("value")).collect())
    totals = np.zeros((*codebooks.shape[:2], size + 1), np.int64)
    for r in rows:
        totals[r.position, r.entry, r["at"]] = r.value
    used = totals[:, :, 0] > 0
    moved = codebooks.copy()
    moved[used] = totals[used][:, 1:] // totals[used][:, :1]
    return moved


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with (code, error) in place of ``vector``."""
    n_parts, _, size = codebooks.shape
    kept = [c for c in vectors.columns if c != "vector"]
    schema = T.StructType([*[vectors.schema[c] for c in kept],
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch.column("vector"), n_parts * size)
            codes, error = np.empty((len(whole), n_parts), np.uint8), np.zeros(len(whole), np.int64)
            for p in range(n_parts):
                leaves, place = distinct_parts(whole[:, p * size:(p + 1) * size])
                choice, distance = nearest_entries(leaves, codebooks[p])
                codes[:, p] = choice[place]
                error += distance[place]
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array([c.tobytes().hex() for c in codes]),
                                   pa.array(error)], schema=arrow_schema(schema))

    return vectors.select(*kept, "vector").mapInArrow(assign, schema)


def compress_vectors(vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2,
                     id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes for all vectors, (vec_id, code, error, label_error), and the codebooks that decode them.

    Vectors are cut into ``n_parts`` equal parts. Each part position has a codebook, which
    starts as that part of the ``n_entries`` vectors with the smallest ids and is refined
    ``rounds`` times. ``code`` has two hexadecimal digits for each part, ``error`` is the
    squared distance between a vector and what its code stands for, and ``label_error`` the
    sum of errors over the vectors with the same label, null being a label too.

    A vector that is null, or has a null or non-finite component, is left out. All others
    need one length, a multiple of ``n_parts``; anything else raises ``ValueError``. Rows
    with equal ids each get their row; null ids come last in the order of ids, equal ones
    follow their components. Other columns are ignored. An empty table gives no rows and
    codebooks without entries.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("n_entries must lie between 1 and 256")
    scaled = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                            whole_components(F.col(vector_col)).alias("vector"))
    kept = stored(scaled.where(F.col("vector").isNotNull()), "vectors")
    low, high = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if low != high or (low or 0) % n_parts:
        raise ValueError(f"vectors have {low} to {high} components; one multiple of {n_parts} is needed")
    width = low or 0
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(n_entries).collect()
    codebooks = np.array([r.vector for r in first], np.int64).reshape(len(first), n_parts, width // n_parts)
    codebooks = np.ascontiguousarray(codebooks.transpose(1, 0, 2))
    if len(first):
        parts = stored(count_parts(kept, width, n_parts), "parts")
        for _ in range(rounds):
            codebooks = refine(parts, codebooks)
    coded = stored(encode(kept, codebooks), "codes")
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id", "code", "error", "label_error"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components, by part, entry and dimension, written with commas."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
