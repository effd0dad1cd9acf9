"""Toxicity categories predicted by a chain of classifiers.

The categories have an order. Each one's linear model sees the text's hashed word
n-grams and the probabilities of all earlier categories, so it can lean on what
they found. In training those probabilities come from models that did not see
the row (out-of-fold), as they will be at scoring time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.linear import (FollowTheLeader, common_ngrams, fit_in_one_task, hashed_ngrams,
                                 score_row)
from starmart.llm.text import arrow_schema, column_bytes

HASH_BITS = 18
MIN_ROWS = 10

# Reviewed labels mark toxic documents as a whole; these words tell the kinds apart.
KINDS = {
    "insult": "clown|idiot|loser|moron|scum",
    "contempt": "disgusting|pathetic|stupid|trash|worthless",
}


def toxicity_targets() -> dict[str, Column]:
    """Categories of a document labelled ``toxic``: the kinds first, then toxicity at large."""
    marked = F.col("toxic") == 1
    kinds = {name: marked & F.coalesce(F.lower("document_text").rlike(rf"\b({words})\b"), F.lit(False))
             for name, words in KINDS.items()}
    return {**kinds, "toxic": marked}


def fit_chain(grams: list[np.ndarray], labels: np.ndarray, folds: int, epochs: int) -> list[np.ndarray]:
    """One weight vector per category, in order."""
    rows = common_ngrams(grams, HASH_BITS, MIN_ROWS)
    earlier, models = np.empty((len(rows), 0)), []
    fold = np.arange(len(rows)) % folds

    def fit(use: np.ndarray, y: np.ndarray) -> np.ndarray:
        return FollowTheLeader(HASH_BITS, extra=earlier.shape[1]).fit(
            [rows[i] for i in use], earlier[use], y[use], epochs)

    for k, y in enumerate(labels.T):
        models.append(fit(np.arange(len(rows)), y))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(rows))
            for f in range(folds):
                weights = fit(np.flatnonzero(fold != f), y)
                for i in np.flatnonzero(fold == f):
                    unseen[i] = score_row(weights, rows[i], tuple(earlier[i]))
            earlier = np.column_stack([earlier, unseen])
    return models


def train_toxicity(docs: DataFrame, labels: DataFrame, targets: dict[str, Column], max_rows: int = 10_000,
                   folds: int = 3, epochs: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> dict[str, np.ndarray]:
    """Fit the chain on at most ``max_rows`` labelled documents: weights by category, in chain order."""
    models = fit_in_one_task(docs, labels, list(targets.values()), max_rows, HASH_BITS,
                             lambda grams, y: fit_chain(grams, y, folds, epochs), id_col, text_col, lower=True)
    return dict(zip(targets, models))


def score_toxicity(docs: DataFrame, chain: dict[str, np.ndarray], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, <category>_score ...): each category's probability for every row.

    A null text counts as empty. Rows with equal ids are scored one by one;
    other columns are ignored.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType),
                           *[T.StructField(f"{name}_score", T.DoubleType()) for name in chain]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in column_bytes(batch, "text"):
                grams, scores = hashed_ngrams(text.lower(), HASH_BITS), ()
                for weights in chain.values():
                    scores += (score_row(weights, grams, scores),)
                rows.append(scores)
            columns = np.array(rows, float).reshape(len(rows), len(chain)).T
            yield pa.record_batch([batch.column("id"), *map(pa.array, columns)], schema=arrow_schema(schema))

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, schema)
