"""Steps that several corpus operators share: saved intermediates and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return a frame that reads it.

    Later steps, repeated reads and retries after a lost executor start from these
    files, not from the work that made them.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of an undirected graph given as (a, b) links.

    Returns one row (node, component) per node that has a link to another node;
    ``component`` is the smallest node it can reach. Repeated links and loops change
    nothing, and no links give no rows. Each round points every node's larger neighbours, then the
    node and its smaller neighbours, at the smallest node seen, so chains shorten by
    a constant factor a round. All steps are joins and aggregates on links; no
    component is ever gathered in one task.
    """
    def signature(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def minima(frame: DataFrame) -> DataFrame:
        return frame.groupBy("a").agg(F.min("b").alias("least"))

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), name)
    before, now = None, signature(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = minima(both).select("a", F.least("a", "least").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = minima(large)
        small = (large.join(least, "a").where("b <> least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = saved(small.unionByName(least.withColumnRenamed("least", "b")).distinct(), name)
        before, now = now, signature(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
