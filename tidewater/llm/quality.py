"""Text quality: logistic regression on hashed word n-grams, trained online with
follow-the-regularised-leader updates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.features import BITS
from tidewater.llm.linear import LinearModel, fit_in_one_task, labelled_texts, sigmoid
from tidewater.session import read_table

#: Labelled documents used for training, at most.
TRAINING_ROWS = 20_000
#: Documents that score below this are rejected.
THRESHOLD = 0.3


def follow_the_leader(rows: list[np.ndarray], targets: np.ndarray, epochs: int = 4, alpha: float = 0.1,
                      beta: float = 1.0, l1: float = 0.3, l2: float = 1.0) -> tuple[np.ndarray, float]:
    """FTRL-proximal logistic regression; each row lists the buckets that are 1.

    Every bucket keeps its own learning rate (``alpha``, ``beta``); ``l1`` leaves the
    weights of uninformative buckets at exactly zero. Both labels count the same in
    total, however rare one is. Returns the weights and the bias.
    """
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    share = np.clip(targets.mean(), 1 / len(rows), 1 - 1 / len(rows)) if len(rows) > 1 else 0.5
    worth = np.where(targets == 1, 0.5 / share, 0.5 / (1 - share))
    with_bias = [np.append(row, size) for row in rows]
    for _ in range(epochs):
        for row, target, by in zip(with_bias, targets, worth):
            old, seen = z[row], n[row]
            now = weights(old, seen)
            slope = by * (sigmoid(now.sum()) - target)
            more = seen + slope * slope
            z[row] = old + slope - (np.sqrt(more) - np.sqrt(seen)) / alpha * now
            n[row] = more
    found = weights(z, n)
    return found[:size].astype(np.float32), float(found[size])


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                training_rows: int = TRAINING_ROWS) -> LinearModel:
    """Learn ``labels.<label>`` (doc_id, 0 or 1) from whole ``documents`` (doc_id, text).

    Trains on ``training_rows`` labelled documents at most; other columns are ignored.
    Without labelled documents every text scores 0.5.
    """
    return fit_in_one_task(labelled_texts(documents, labels, label, training_rows), follow_the_leader)


def is_held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, whose labels are never learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, table_dir: str) -> LinearModel:
    """The model learned from the labels of all documents that are not held out."""
    return fit_quality(read_table(spark, table_dir, "documents"),
                       read_table(spark, table_dir, "labels").where(~is_held_out()))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality score of every document: the probability that it is good text."""
    model = quality_model(spark, table_dir)
    return (read_table(spark, table_dir, "documents")
            .select("doc_id", is_held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
