"""Logistic regression over hashed word n-grams, trained follow-the-regularised-leader.

Words and word pairs are hashed to positions of one weight vector, so a model is
a fixed number of floats whatever the vocabulary. Each training row updates only
the weights of its own n-grams; the L1 term keeps those of uninformative n-grams
at exactly zero.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import column_bytes

# Letters and digits (any byte of a non-ASCII letter counts) or other signs.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
_MIX_ONE, _MIX_TWO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def hashed_ngrams(text: bytes, bits: int) -> np.ndarray:
    """Sorted distinct positions below ``2 ** bits`` of a text's words and word pairs."""
    tokens = TOKEN.findall(text)
    one = np.fromiter(map(crc32, tokens), np.uint64, len(tokens)) * _MIX_ONE
    two = (one[:-1] ^ (one[1:] >> np.uint64(7))) * _MIX_TWO
    at = (np.concatenate([one, two]) >> np.uint64(64 - bits)).astype(np.int32)
    at.sort()
    return at[np.diff(at, prepend=-1) > 0]


def common_ngrams(rows: list[np.ndarray], bits: int, min_rows: int) -> list[np.ndarray]:
    """Drop n-grams found in fewer than ``min_rows`` rows: they could only fit single labels.

    The rows are replaced in the given list, so that they are not held twice.
    """
    seen = np.zeros(1 << bits, np.int32)
    for row in rows:  # a row names each n-gram once
        seen[row] += 1
    for i, row in enumerate(rows):
        rows[i] = row[seen[row] >= min_rows]
    return rows


@dataclass
class FollowTheLeader:
    """One model's state: a weight for every hashed n-gram, then dense inputs, then the intercept.

    ``extra`` counts the dense inputs, such as another model's probability.
    """

    bits: int
    extra: int = 0
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 1.0

    def __post_init__(self) -> None:
        size = (1 << self.bits) + self.extra + 1
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights_at(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        w = (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)
        return np.where(np.abs(z) > self.l1, w, 0.0)

    def fit(self, rows: list[np.ndarray], dense: np.ndarray, labels: np.ndarray, epochs: int) -> np.ndarray:
        """Pass over the rows in order ``epochs`` times; return the final weights.

        ``dense`` has one line of ``extra`` values for each row.
        """
        last = np.arange(1 << self.bits, len(self.z))
        for _ in range(epochs):
            for ngrams, d, label in zip(rows, dense, labels):
                at, value = np.concatenate([ngrams, last]), np.concatenate([np.ones(len(ngrams)), d, [1.0]])
                w = self.weights_at(at)
                g = (sigmoid(float(w @ value)) - label) * value
                n = self.n[at]
                more = n + g * g
                self.z[at] += g - (np.sqrt(more) - np.sqrt(n)) / self.alpha * w
                self.n[at] = more
        return self.weights_at(np.arange(len(self.z)))


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-min(max(x, -30.0), 30.0)))


def score_row(weights: np.ndarray, ngrams: np.ndarray, dense: tuple[float, ...] = ()) -> float:
    """Probability of label 1: a sparse dot product with the row's inputs."""
    tail = weights[len(weights) - len(dense) - 1:]
    return sigmoid(float(weights[ngrams].sum() + tail @ np.array([*dense, 1.0])))


def fit_in_one_task(docs: DataFrame, labels: DataFrame, targets: list[Column], max_rows: int, bits: int,
                    fit: Callable[[list[np.ndarray], np.ndarray], list[np.ndarray]],
                    id_col: str = "doc_id", text_col: str = "text",
                    lower: bool = False) -> list[np.ndarray]:
    """Train on at most ``max_rows`` labelled documents and return the weight vectors.

    ``targets`` are 0/1 expressions over the columns of ``labels`` and the
    document's ``document_text``. The rows are those whose id hashes lowest, so
    the choice is even and repeatable. Only the chosen labels are broadcast
    (``max_rows`` small rows); the n-grams are hashed where the documents lie.
    ``fit`` gets every row's n-grams and a matrix of targets, and runs inside
    one task. Labels with a null in any column are left out; of several labels
    of one document one counts.
    """
    chosen = (labels.withColumnRenamed(id_col, "labelled_id").dropna().dropDuplicates(["labelled_id"])
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("document_id"), F.col(text_col).alias("document_text"))
            .join(F.broadcast(chosen), F.col("document_id") == F.col("labelled_id"))
            .select(F.xxhash64("document_id").alias("place"), F.col("document_text").alias("text"),
                    F.array(*[t.cast("int") for t in targets]).alias("y")))

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [hashed_ngrams(t.lower() if lower else t, bits).tobytes()
                     for t in column_bytes(batch, "text")]
            yield pa.record_batch({"place": batch.column("place"), "y": batch.column("y"),
                                   "ngrams": pa.array(grams, pa.binary())})

    width = len(targets)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, y = [], []
        for batch in batches:
            grams += [np.frombuffer(g, np.int32) for g in batch.column("ngrams").to_pylist()]
            y += batch.column("y").to_pylist()
        models = fit(grams, np.array(y, float).reshape(len(grams), width))
        yield pa.record_batch({"model": pa.array(range(len(models))),
                               "weights": pa.array([m.astype("<f4").tobytes() for m in models])})

    fitted = (rows.mapInArrow(hash_rows, "place long, y array<int>, ngrams binary")
              .repartition(1).sortWithinPartitions("place", "ngrams")
              .mapInArrow(train, "model long, weights binary").collect())
    if not fitted:  # no labelled documents: Spark ran no task
        return fit([], np.empty((0, width)))
    return [np.frombuffer(m.weights, "<f4").astype(float) for m in sorted(fitted)]
