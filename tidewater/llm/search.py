"""Exact top-k search by inner product, with the kth scores located through score histograms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import read_table, work_path

#: Queries sent to every task at once; more queries take more passes.
QUERY_BATCH = 8192
#: Bars of a query's score histogram in each pass.
BARS = 1024
#: Scores held in one array.
BLOCK = 1 << 22


def usable(vector: Column) -> Column:
    """Whether an array of numbers is neither null nor empty and holds only finite values."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def score_blocks(queries: list[tuple[np.ndarray, np.ndarray]],
                 batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query positions, candidate ids, scores) for blocks of candidates against all queries.

    ``queries`` holds per vector length the positions and ids and the vectors. Only vectors of
    one length have an inner product. A query's own row scores minus infinity.
    """
    start = 0
    by_length = {}
    for ids, vectors in queries:
        by_length[vectors.shape[1]] = (np.arange(start, start + len(ids)), ids, vectors)
        start += len(ids)
    for batch in batches:
        lengths = batch["vector"].map(len)
        for length, rows in batch.groupby(lengths):
            if length not in by_length:
                continue
            places, ids, vectors = by_length[length]
            others, matrix = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
            step = max(1, BLOCK // len(ids))
            for at in range(0, len(others), step):
                scores = vectors @ matrix[at:at + step].T
                scores[ids[:, None] == others[None, at:at + step]] = -np.inf
                yield places, others[at:at + step], scores


def _histograms(queries: list, low: np.ndarray, width: float, k: int):
    """Per block of candidates, how many of a query's k best scores fall into each bar.

    A bar below the kth best score of a block cannot hold the kth best of all, so it is
    not sent. ``low`` and ``width`` place the bars of each query; scores above the last
    bar were counted in an earlier pass.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for places, _, scores in score_blocks(queries, batches):
            best = -np.partition(-scores, k - 1, axis=1)[:, :k] if scores.shape[1] > k else scores
            query = np.repeat(places, best.shape[1])
            with np.errstate(invalid="ignore"):
                bar = np.floor((best.ravel() - low[query]) / width)
            inside = (bar >= 0) & (bar < BARS)
            found = pd.DataFrame({"query": query[inside], "bar": bar[inside].astype(np.int64)})
            yield found.groupby(["query", "bar"]).size().reset_index(name="n")

    return run


def _winners(queries: list, least: np.ndarray, k: int):
    """The rows of each block that reach the kth score of a query: all above it, and of
    the ties the smallest ids; a block never sends more than k rows per query."""
    all_ids = np.concatenate([ids for ids, _ in queries])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for places, others, scores in score_blocks(queries, batches):
            row, column = np.nonzero((scores >= least[places][:, None]) & np.isfinite(scores))
            found = pd.DataFrame({"query": places[row], "id": others[column], "score": scores[row, column]})
            found = found.sort_values(["query", "score", "id"], ascending=[True, False, True])
            found = found.groupby("query").head(k)
            yield pd.DataFrame({"query_id": all_ids[found["query"]], "id": found["id"],
                                "score": found["score"].astype(np.int64)})

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    Both tables hold (id, vector) with whole-number components. Returns (query_id, rank,
    id, score); ties go to the smaller id, and a query with fewer than k candidates
    gets all of them. Vectors that are null, empty or hold null or non-finite components
    take no part, nor do candidates with the query's own id or of another length.
    Scores are exact while they stay below 2**53. Empty tables give no rows.

    Queries are sent out in bounded batches. For each batch every candidate is scored in
    a few passes: each pass narrows, per query, the range that holds the kth score to
    one bar of the last pass's histogram, until a bar is one score wide. The last pass keeps
    what reaches that score. So tasks return k rows per query and block at most, however
    many candidates tie.
    """
    spark = queries.sparkSession
    queries, candidates = (side.where(usable(F.col("vector"))).select("id", "vector") for side in (queries, candidates))
    longest = [side.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 0.0
               for side in (queries, candidates)]
    bound = float(np.ceil(np.sqrt(longest[0] * longest[1]))) + 1
    path = work_path(spark, "top-scores")
    spark.createDataFrame([], "query_id long, id long, score long").write.parquet(path)
    batches = -(-queries.count() // QUERY_BATCH)
    for number in range(batches):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == number).toPandas()
        blocks = [(group["id"].to_numpy(), np.stack(group["vector"].to_numpy()).astype(np.float64))
                  for _, group in rows.groupby(rows["vector"].map(len))]
        if not blocks:
            continue
        low, width = np.full(len(rows), -bound), float(BARS)
        while width * BARS < 2 * bound:
            width *= BARS
        missing = np.full(len(rows), k)
        while True:
            best_first = Window.partitionBy("query").orderBy(F.desc("bar"))
            found = (candidates.mapInPandas(_histograms(blocks, low, width, k), "query long, bar long, n long")
                     .groupBy("query", "bar").agg(F.sum("n").alias("n"))
                     .withColumn("reached", F.sum("n").over(best_first)).toPandas())
            found["missing"] = missing[found["query"]]
            found = found[found["reached"] >= found["missing"]].sort_values("bar").groupby("query").tail(1)
            query = found["query"].to_numpy()
            few = np.setdiff1d(np.arange(len(rows)), query)
            low[query] += found["bar"].to_numpy() * width
            missing[query] -= (found["reached"] - found["n"]).to_numpy()
            low[few] = -np.inf
            if width == 1:
                break
            width /= BARS
        (candidates.mapInPandas(_winners(blocks, low, k), "query_id long, id long, score long")
         .write.mode("append").parquet(path))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (spark.read.schema("query_id long, id long, score long").parquet(path)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one, by inner product of 8-bit steps."""
    vectors = (read_table(spark, table_dir, "embeddings")
               .select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
               .where(usable(F.col("vector")))
               .withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double"))))
    return (top_k(vectors.where(F.col("id") % 50 == 0), vectors)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
