"""Streaming sinks that stay exactly-once across restarts.

Every sink writes a micro-batch to a location derived from its batch id and replaces
whatever an earlier attempt of the same batch left there, so a batch replayed after a
failure or restart (the checkpoint records which batches committed) rewrites the
same files instead of adding copies.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.sources import snapshots


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start(df: DataFrame, mode: str, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query whose micro-batches go to ``batch_fn(batch, batch_id)``.

    The default trigger consumes everything available now and stops; pass for example
    ``{"processingTime": "5 seconds"}`` to keep running.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def run(query: StreamingQuery) -> None:
    """Wait until a query stops, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------- complete results

def complete_to_versions(df: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Complete mode: every trigger writes the whole result table as version ``batch_id + 1``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshots.version_path(out, batch_id + 1))
    return start(df, "complete", write, checkpoint, trigger)


def read_latest(spark: SparkSession, out: str, schema=None) -> DataFrame:
    """The result table of the last committed trigger (empty when nothing was emitted)."""
    current = snapshots.latest(spark, out)
    if current is None:
        if schema is None:
            raise FileNotFoundError(f"no result written under {out}")
        return spark.createDataFrame([], schema)
    return current


# --------------------------------------------------------------------------- changed rows

def updates_by_batch(df: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Update mode: each trigger's changed rows are kept in their own ``batch_id=N`` folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
    return start(df, "update", write, checkpoint, trigger)


def read_last_emitted(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row emitted by the latest trigger that emitted it."""
    rows = spark.read.parquet(out)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__last"))
    return last.select(*keys, *[F.col(f"__last.{c}").alias(c) for c in values])


# --------------------------------------------------------------------------- appended rows

def append_by_batch(df: DataFrame, out: str, checkpoint: str, partition_by: Sequence[str] = (),
                    trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Append mode: each trigger's rows go to ``<out>/batch_id=N`` (optionally partitioned)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
    return start(df, mode, write, checkpoint, trigger)


def read_appended(spark: SparkSession, out: str, schema=None) -> DataFrame:
    """All rows appended so far, without the batch id."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        if schema is None:
            raise FileNotFoundError(f"nothing written under {out}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out).drop("batch_id")


# --------------------------------------------------------------------------- external stores

def per_partition(df: DataFrame, connect: Callable[[int, str, int], Any], send: Callable[[Any, Any], None],
                  close: Callable[[Any], None], publish: Callable[[int, str], None], checkpoint: str, trigger: dict | None = None,
                  mode: str = "append") -> StreamingQuery:
    """Send every row to an external store through one connection per partition and batch.

    ``connect(batch_id, attempt, partition_id)`` opens the connection on the executor,
    ``send`` writes one row and ``close`` ends it. Once all partitions are sent,
    ``publish(batch_id, attempt)`` must make this attempt the batch's only content, so
    that a replay, even with other partitions, leaves each row once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex

        def partition(rows):
            from pyspark import TaskContext
            conn = connect(batch_id, attempt, TaskContext.get().partitionId())
            try:
                for row in rows:
                    send(conn, row)
            finally:
                close(conn)
        batch.foreachPartition(partition)
        publish(batch_id, attempt)
    return start(df, mode, write, checkpoint, trigger)


def per_batch(df: DataFrame, transform: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
              trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Apply any batch operator to each micro-batch and store its result under the batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
    return start(df, mode, write, checkpoint, trigger)
