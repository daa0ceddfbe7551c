"""Toxicity: linear classifiers learned from confirmed toxic texts and unlabelled texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.features import BITS
from tidewater.llm.linear import LinearModel, at_most, fit_in_one_task, labelled_texts, sigmoid
from tidewater.session import read_table

#: Confirmed toxic and unlabelled documents used for training, at most.
TOXIC_ROWS = 10_000
UNLABELLED_ROWS = 20_000
#: Documents that score this or more are rejected.
THRESHOLD = 0.3
#: Inflected and compound forms share the first bytes of a word.
BEGINNINGS = (4, 6)


def telling_buckets(rows: list[np.ndarray], positive: np.ndarray, least: float = 5.0) -> np.ndarray:
    """Buckets found in more positive rows than chance allows, by ``least`` standard deviations."""
    size = 1 << BITS
    inside = np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(positive)]), minlength=size)
    outside = np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(~positive)]), minlength=size)
    expected = outside * (positive.sum() / (~positive).sum())
    return np.flatnonzero(inside - expected > least * np.sqrt(expected + 0.5))


def non_negative_pu(rows: list[np.ndarray], targets: np.ndarray, prior: float, members: int = 3,
                    steps: int = 400, batch: int = 256, rate: float = 0.05,
                    decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Average of ``members`` linear classifiers under the non-negative risk estimator.

    Rows with target 1 are positive, all others unlabelled. With ``prior`` the share of
    positives among the unlabelled, the risk of calling an unlabelled text positive
    minus ``prior`` times that of a positive one estimates the risk on negatives. Where
    a batch brings that estimate below zero the model overfits, and the step goes
    the other way. Only buckets that tell positive rows from others get a weight.
    """
    size = 1 << BITS
    positive, unlabelled = np.flatnonzero(targets == 1), np.flatnonzero(targets != 1)
    if not len(positive) or not len(unlabelled):
        return np.zeros(size, np.float32), float(np.log(prior / (1 - prior)))
    telling = telling_buckets(rows, targets == 1)
    width = len(telling)
    place = np.full(size, -1)
    place[telling] = np.arange(width)
    kept = [place[row][place[row] >= 0] for row in rows]

    total = np.zeros(width + 1)
    for member in range(members):
        random = np.random.default_rng(member)
        w, m, v = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
        w[width] = np.log(prior / (1 - prior))
        for step in range(1, steps + 1):
            picked = [kept[i] for i in (*random.choice(positive, batch), *random.choice(unlabelled, batch))]
            lengths = np.array([len(row) for row in picked])
            columns = np.concatenate(picked)
            owner = np.repeat(np.arange(2 * batch), lengths)
            margin = np.bincount(owner, w[columns], 2 * batch) + w[width]
            high = sigmoid(margin)
            # losses log(1 + exp(-margin)) as positive and log(1 + exp(margin)) as negative
            as_negative = np.logaddexp(0, margin)
            negative_risk = as_negative[batch:].mean() - prior * as_negative[:batch].mean()
            push = np.concatenate((-prior * high[:batch], high[batch:])) / batch
            if negative_risk < 0:
                push = -push
            else:
                push[:batch] += prior * (high[:batch] - 1) / batch
            slope = np.append(np.bincount(columns, push[owner], width), push.sum())
            slope[:width] += decay * w[:width]
            m = 0.9 * m + 0.1 * slope
            v = 0.999 * v + 0.001 * slope * slope
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        total += w / members
    weights = np.zeros(size, np.float32)
    weights[telling] = total[:width]
    return weights, float(total[width])


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", toxic_rows: int = TOXIC_ROWS,
                 unlabelled_rows: int = UNLABELLED_ROWS) -> LinearModel:
    """Learn from documents (doc_id, text) whose label (doc_id, 0 or 1) is 1 and from a sample of all.

    The labels also give the share of toxic documents. Samples are bounded by
    ``toxic_rows`` and ``unlabelled_rows``; other columns are ignored. Without
    documents every text scores 0.5, and without toxic ones the share of toxic documents.
    """
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0] or 0.0
    prior = min(max(float(share), 0.001), 0.9)
    toxic = labelled_texts(documents, labels.where(F.col(label) == 1), label, toxic_rows)
    others = (at_most(documents.select("doc_id", "text"), "doc_id", unlabelled_rows)
              .select(F.xxhash64(F.lit("order"), "doc_id").alias("place"), F.lit(0.0).alias("target"), "text"))
    return fit_in_one_task(toxic.unionByName(others),
                           lambda rows, targets: non_negative_pu(rows, targets, prior), BEGINNINGS)


def is_held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, whose labels are never learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, table_dir: str) -> LinearModel:
    """The model learned from the labels of all documents that are not held out."""
    return fit_toxicity(read_table(spark, table_dir, "documents"),
                        read_table(spark, table_dir, "labels").where(~is_held_out()))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity score of every document: the probability that it is toxic."""
    model = toxicity_model(spark, table_dir)
    return (read_table(spark, table_dir, "documents")
            .select("doc_id", is_held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
