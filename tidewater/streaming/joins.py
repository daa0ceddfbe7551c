"""Joining a stream with itself by event-time window, whenever the messages arrive.

Spark's own stream-stream join drops messages behind the watermark, and without a watermark
it keeps everything. Here the state holds only windows that are still open. Closed ones move
to an archive filed by hour, which is read only for messages that come late, and then only in their hours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming import sinks


def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    return [path for path in paths if hadoop.Path(path).getFileSystem(configuration).exists(hadoop.Path(path))]


def join_open_windows(rows: DataFrame, match: Callable[[DataFrame, DataFrame], DataFrame], out: str, checkpoint: str,
                      open_for: str = "15 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Write every pair that ``match(left, right)`` finds among the rows of a stream to ``out``, once.

    ``rows`` has a column ``window_start``, and ``match`` pairs rows of equal ``window_start`` only. A pair is
    found when the second of its rows arrives. After each trigger the state ``<out>_open`` holds the windows that
    started up to ``open_for`` before the latest one; older windows go to ``<out>_closed/hour=<hours since 1970>``.
    A replayed trigger replaces what its first attempt wrote.
    """
    state, closed = f"{out}_open", f"{out}_closed"
    schema = rows.schema

    def floor_of(frame: DataFrame):
        """Start of the oldest window that is still open after these rows."""
        return frame.agg((F.max("window_start") - F.expr(f"INTERVAL {open_for}")).alias("floor")).first()["floor"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.persist()
        found = _existing(spark, [f"{state}/batch_id={batch_id - 1}"])
        known = spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
        floor = floor_of(known)
        is_late = F.lit(False) if floor is None else F.col("window_start") < F.lit(floor)
        late, timely = new.where(is_late), new.where(~is_late)

        hours = [row["hour"] for row in late.select(_hour("window_start").alias("hour")).distinct().collect()]
        folders = _existing(spark, [f"{closed}/hour={hour}" for hour in hours])
        pairs = match(timely, timely).unionByName(match(timely, known)).unionByName(match(known, timely))
        if hours:
            pairs = pairs.unionByName(match(late, late))
        if folders:
            old = (spark.read.option("basePath", closed).parquet(*folders)
                   .where(F.col("batch_id") < batch_id).select(*schema.names))
            pairs = pairs.unionByName(match(late, old)).unionByName(match(old, late))
        pairs.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

        current = known.unionByName(timely)
        floor = floor_of(current)
        is_open = F.lit(True) if floor is None else F.col("window_start") >= F.lit(floor)
        current.where(is_open).write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        (current.where(~is_open).unionByName(late)
         .select("*", _hour("window_start").alias("hour"), F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id").parquet(closed))
        new.unpersist()

    return sinks.start(rows, "append", write, checkpoint, trigger)
