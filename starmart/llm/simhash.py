"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A pair of fingerprints within ``radius`` bits agrees entirely on at least one
of ``radius + 1`` segments of their bits, and their population counts differ by
at most ``radius``. So fingerprints meet in tiles, one for each segment value
and population count, and only tiles whose counts lie within the radius are
compared, with exclusive-or and bit counts over whole arrays. No linked pair is
missed, and a segment value that many fingerprints share is spread over several
tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.graph import connected_components
from starmart.llm.scratch import stored
from starmart.llm.text import arrow_schema, column_bytes

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased. A bit is set when it is set in over half of the
    shingles' 64-bit XXH64 values. Fewer words than a shingle count as one.
    """
    from xxhash import xxh64_intdigest
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    k = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-k]]).tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts, (ends[k - 1:] - 1).tolist())), "<u8", len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, bits): the fingerprint of every row as a signed 64-bit integer."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("bits", T.LongType())])

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema(schema)
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in column_bytes(batch, "text")], "<u8")
            yield pa.record_batch([batch.column("id"), pa.array(bits.view("<i8"))], schema=out)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(hash_texts, schema)


def _roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the given links connect it to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def link_tiles(tile: np.ndarray, member: np.ndarray, bits: np.ndarray,
               radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each tile, all fingerprints linked there.

    Rows are sorted by tile, members (the tile's own population count) before
    visitors (higher counts). Members are compared with everything after them
    in the tile. Returns pairs of row positions, at most one per row.
    """
    size = len(tile)
    end = np.searchsorted(tile, tile, side="right")
    left, right, held = [], [], 0
    row, lag = np.flatnonzero(member), 0
    while len(row):
        lag += 1
        row = row[row + lag < end[row]]
        near = row[np.bitwise_count(bits[row] ^ bits[row + lag]) <= radius]
        left.append(near)
        right.append(near + lag)
        held += len(near)
        if held > 2_000_000:  # replace the links by as few as connect the same rows
            root = _roots(np.concatenate(left), np.concatenate(right), size)
            moved = np.flatnonzero(root != np.arange(size))
            left, right, held = [moved], [root[moved]], len(moved)
    if not held:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    root = _roots(np.concatenate(left), np.concatenate(right), size)
    moved = np.flatnonzero(root != np.arange(size))
    return moved, root[moved]


def _tiles(distinct: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once for every tile it is compared in: (tile, higher, bits)."""
    width, parts = 64 // (radius + 1), []
    for i in range(radius + 1):
        part = F.shiftrightunsigned("bits", width * i)
        if i < radius:
            part = part.bitwiseAND(F.lit((1 << width) - 1))
        parts.append(F.struct(F.lit(i).alias("segment"), part.alias("value")))
    return (distinct.withColumn("part", F.explode(F.array(*parts)))
            .withColumn("higher", F.explode(F.array(*[F.lit(i) for i in range(radius + 1)])))
            .select(F.xxhash64("part.segment", "part.value", F.bit_count("bits") - F.col("higher"))
                    .alias("tile"), "higher", "bits"))


def near_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``radius`` bits."""
    if not 0 <= radius < 32:
        raise ValueError("radius must lie between 0 and 31")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            a, b = link_tiles(rows[0], rows[1] == 0, rows[2].view(np.uint64), radius)
            return pa.record_batch({"a": rows[2][a], "b": rows[2][b]})

        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
            if not rows.shape[1]:
                continue
            # The last tile may go on in the next batch.
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            if cut:
                yield linked(np.concatenate([*held, rows[:, :cut]], axis=1))
                held = []
            held.append(rows[:, cut:])
        if held:
            yield linked(np.concatenate(held, axis=1))

    return (_tiles(distinct, radius).repartition("tile").sortWithinPartitions("tile", "higher")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits. Documents whose
    fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that links reach, the row's own
    included. Texts without words have fingerprint zero and are linked like
    any other. Rows with equal ids are kept; a null id never names a component
    unless all its ids are null. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "classes")
    groups = connected_components(near_links(classes, radius))
    member = classes.join(groups.withColumnRenamed("node", "bits"), "bits")
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = member.join(smallest, "root").select("bits", "component_id")
    # Stored, so that the join deals out both sides anew and can split a large group of copies.
    named = stored(classes.join(linked, "bits", "left").select(
        "bits", F.coalesce("component_id", "first").alias("component_id")), "named")
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
