"""Document quality from hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.linear import FollowTheLeader, common_ngrams, fit_in_one_task, hashed_ngrams, score_row
from starmart.llm.text import arrow_schema, column_bytes

HASH_BITS = 18
# Training documents that an n-gram must occur in to get a weight.
MIN_ROWS = 5


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 20_000,
                  epochs: int = 3, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Fit on at most ``max_rows`` labelled documents; returns the model's weights.

    Without labelled documents every text scores one half.
    """
    def fit(grams: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        rows = common_ngrams(grams, HASH_BITS, MIN_ROWS)
        return [FollowTheLeader(HASH_BITS).fit(rows, np.empty((len(rows), 0)), labels[:, 0], epochs)]

    return fit_in_one_task(docs, labels.select(id_col, label_col), [F.col(label_col)], max_rows,
                           HASH_BITS, fit, id_col, text_col)[0]


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, score, predicted) for every row; ``score`` is the probability of label 1.

    Nothing but the text enters the score, so copies score alike. A null text
    counts as empty and gets the intercept's score; ``predicted`` is 1 from one
    half on. Rows with equal ids are scored one by one; other columns are ignored.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_row(weights, hashed_ngrams(t, HASH_BITS)) for t in column_bytes(batch, "text")]
            yield pa.record_batch([batch.column("id"), pa.array(scores, pa.float64())],
                                  schema=arrow_schema(schema))

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, schema)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least one half, with all their columns.

    The verdict is made beside each row, so nothing is joined or shuffled.
    """
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [score_row(weights, hashed_ngrams(t, HASH_BITS)) >= 0.5 for t in column_bytes(batch, text_col)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(select, docs.schema)
