"""What the linear text classifiers share: bounded training samples, one fitting task, scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tidewater.llm.features import BITS, text_buckets


@dataclass(frozen=True)
class LinearModel:
    """Weights of 2**BITS buckets and a bias; its size does not depend on the corpus."""

    weights: np.ndarray
    bias: float
    beginnings: tuple[int, ...] = ()

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a whole text: the sum of its buckets' weights and the
        bias, through the logistic function. A null or empty text gets the bias alone."""
        weights, bias, beginnings = self.weights, self.bias, self.beginnings

        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            sums = [weights[text_buckets(text, beginnings)].sum(dtype=np.float64) for text in texts]
            return pd.Series(sigmoid(np.array(sums, np.float64) + bias))

        return probability(text)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def at_most(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows at most, picked by a hash of ``key``, so repeated runs pick the same."""
    share = min(1.0, limit / max(1, rows.count()))
    return rows if share == 1 else rows.where(F.abs(F.xxhash64(F.lit("sample"), key) % 1_000_000) < int(share * 1_000_000))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(place, target, text) of labelled documents, at most about ``limit``.

    Labels other than 0 and 1, nulls included, and labels without a document are left
    out. The picked labels are bounded by ``limit``, so they are sent to every task and
    the documents are not shuffled.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("target"))
    return (documents.select("doc_id", "text").join(F.broadcast(at_most(known, "doc_id", limit)), "doc_id")
            .select(F.xxhash64(F.lit("order"), "doc_id").alias("place"), "target", "text"))


def fit_in_one_task(samples: DataFrame,
                    fit: Callable[[list[np.ndarray], np.ndarray], tuple[np.ndarray, float]],
                    beginnings: tuple[int, ...] = ()) -> LinearModel:
    """Hash the sampled texts on all executors, then fit their (buckets, target) rows in one task.

    ``samples`` (place, target, text) must be bounded; ``place`` fixes the order of
    the rows. The task returns the weights that are not zero. No samples give a model
    that scores every text 0.5.
    """
    @F.pandas_udf(ArrayType(IntegerType()))
    def buckets(texts: pd.Series) -> pd.Series:
        return pd.Series([text_buckets(text, beginnings) for text in texts])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, targets = [], []
        for batch in batches:
            rows += [np.asarray(row, np.int32) for row in batch["buckets"]]
            targets += list(batch["target"])
        if rows:
            weights, bias = fit(rows, np.array(targets))
            used = np.flatnonzero(weights)
            yield pd.DataFrame({"bucket": np.append(used, -1), "weight": np.append(weights[used], bias)})

    rows = (samples.select("place", "target", buckets("text").alias("buckets"))
            .repartition(1).sortWithinPartitions("place", "target"))
    found = rows.mapInPandas(run, "bucket int, weight double").toPandas()
    weights = np.zeros(1 << BITS, np.float32)
    inner = found[found["bucket"] >= 0]
    weights[inner["bucket"].to_numpy()] = inner["weight"]
    return LinearModel(weights, float(found.loc[found["bucket"] < 0, "weight"].sum()), beginnings)
