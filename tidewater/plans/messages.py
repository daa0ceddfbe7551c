"""Batch jobs over the message log, and publishing text lines as messages.

The SQL constants restate the results in DuckDB over views ``book_messages`` and
``text_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import read_table, work_path
from tidewater.streaming import operators as stream_ops
from tidewater.streaming import sinks
from tidewater.streaming.sources import message_log_stream

#: Offsets per block when finding late messages; a block is sorted within one task.
LATE_BLOCK = 100_000


def _messages(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "book_messages")


def late_flags(messages: DataFrame, block: int = LATE_BLOCK) -> DataFrame:
    """Mark messages whose timestamp is earlier than that of some smaller offset in their partition.

    The running maximum of earlier timestamps is taken in two levels so no partition
    of the log has to be sorted in one task: offsets are cut into blocks, each block's
    maximum is computed by a grouped aggregate, a prefix maximum over the (few) blocks
    of a partition gives what came before each block, and a window inside each block
    gives the running maximum of the rows before it there.
    """
    keyed = messages.withColumn("__block", F.floor(F.col("offset") / block))
    part = ["topic", "partition"]
    block_max = keyed.groupBy(*part, "__block").agg(F.max("timestamp").alias("__bmax"))
    before_block = block_max.select(
        *part, "__block",
        F.max("__bmax").over(Window.partitionBy(*part).orderBy("__block")
                             .rowsBetween(Window.unboundedPreceding, -1)).alias("__prev_blocks"))
    in_block = Window.partitionBy(*part, "__block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = keyed.withColumn("__prev_rows", F.max("timestamp").over(in_block))
    joined = with_prev.join(before_block, part + ["__block"], "left")
    earlier = F.greatest("__prev_blocks", "__prev_rows")
    return joined.withColumn("late", F.coalesce(F.col("timestamp") < earlier, F.lit(False))).drop(
        "__block", "__prev_rows", "__prev_blocks")


HOURLY_MESSAGE_VOLUME_SQL = """
    SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS messages, count(DISTINCT key) AS senders,
           count(*) FILTER (WHERE late) AS late
    FROM (SELECT *, coalesce("timestamp" < max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
          FROM book_messages)
    GROUP BY 1, 2"""


def hourly_message_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages, distinct senders and late arrivals per topic and UTC hour of event time.

    Hours are cut from epoch seconds, so they do not depend on the session time zone.
    """
    flagged = late_flags(_messages(spark, table_dir).select("key", "topic", "partition", "offset", "timestamp"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return flagged.groupBy("topic", hour.alias("hour")).agg(
        F.count("*").alias("messages"), F.count_distinct("key").alias("senders"),
        F.count_if("late").alias("late"))


DEDUPLICATED_MESSAGE_COUNTS_SQL = """
    SELECT topic, sum(n) AS messages, count(*) AS unique_messages, sum(n) - count(*) AS resent
    FROM (SELECT topic, key, value, "timestamp", count(*) AS n FROM book_messages GROUP BY ALL) GROUP BY topic"""


def message_copies(messages: DataFrame) -> DataFrame:
    """Copies per distinct message (same topic, key, value and timestamp)."""
    return messages.groupBy(*stream_ops.copies_key()).agg(F.count("*").alias("copies"))


def copy_totals(copies: DataFrame) -> DataFrame:
    """Per topic: messages, unique messages and resent copies, from per-message copy counts."""
    return copies.groupBy("topic").agg(F.sum("copies").alias("messages"), F.count("*").alias("unique_messages"),
                                       (F.sum("copies") - F.count("*")).alias("resent"))


def deduplicated_message_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages per topic, unique messages and resent copies."""
    return copy_totals(message_copies(_messages(spark, table_dir)))


def deduplicated_message_counts_stream(spark: SparkSession, source: str, delay: str = "1 day",
                                       out: str | None = None, checkpoint: str | None = None,
                                       max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """The same counts from the log read as a stream.

    Copies per distinct message are kept as state keyed by the message itself; the
    message timestamp is part of that key, so with a watermark state for messages
    older than ``delay`` is dropped. A resent copy must arrive within ``delay``.
    """
    out = out or work_path(spark, "message_copies_out")
    checkpoint = checkpoint or work_path(spark, "message_copies_checkpoint")
    msgs = message_log_stream(spark, source, max_files).withWatermark("timestamp", delay)
    sinks.run(sinks.updates_by_batch(message_copies(msgs), out, checkpoint, trigger))
    return copy_totals(sinks.read_last_emitted(spark, out, stream_ops.copies_key()))


PUBLISH_LINES_SQL = r"""
    SELECT file_name, line_no, NULL::BLOB AS key, encode(regexp_replace(value, '[\r\n]+$', '')) AS value
    FROM text_lines"""


def line_records(lines: DataFrame) -> DataFrame:
    """One message per line: no key, value the UTF-8 bytes without trailing CR or LF."""
    value = F.encode(F.regexp_replace("value", r"[\r\n]+$", ""), "UTF-8")
    return lines.select("file_name", "line_no", F.lit(None).cast("binary").alias("key"), value.alias("value"))


def publish_to_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Publish records to a Kafka topic (needs the Kafka connector), source kept in headers."""
    headers = F.array(F.struct(F.lit("file_name").alias("key"), F.encode("file_name", "UTF-8").alias("value")),
                      F.struct(F.lit("line_no").alias("key"),
                               F.encode(F.col("line_no").cast("string"), "UTF-8").alias("value")))
    (records.select("key", "value", headers.alias("headers")).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_to_folder(records: DataFrame, folder: str, topic: str, partitions: int) -> None:
    """Publish records to a topic kept as files: one folder per topic partition.

    Partitions hold ranges of files and lines in order, so a consumer reading them one
    after another sees each file's lines in sequence, and a large file fills several.
    """
    (records.withColumn("topic", F.lit(topic))
     .repartitionByRange(partitions, "file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .withColumn("partition", F.spark_partition_id())
     .write.mode("errorifexists").partitionBy("topic", "partition").parquet(folder))


def publish_lines(spark: SparkSession, table_dir: str, folder: str | None = None, topic: str = "book-lines",
                  lines_per_partition: int = 1_000_000) -> DataFrame:
    """Publish every text line as one message and return what the topic holds."""
    folder = folder or work_path(spark, "published_topic")
    lines = read_table(spark, table_dir, "text_lines")
    partitions = max(4, -(-lines.count() // lines_per_partition))
    publish_to_folder(line_records(lines), folder, topic, partitions)
    return spark.read.parquet(folder).select("file_name", "line_no", "key", "value")
