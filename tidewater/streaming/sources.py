"""Streaming sources: message logs and text lines.

A message log has the columns of a Kafka record (key and value as bytes, topic,
partition, offset, timestamp, timestampType). The same log can be consumed from a
broker or replayed from Parquet files; either way the stream starts at the earliest
offset and every job downstream sees the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import strip_line_end

#: Columns of one message, as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType())])


def _stream_path(spark: SparkSession, path: str) -> str:
    """A folder is streamed as it is; a single file through a glob naming only that file
    (the file source lists folders or globs, not plain files)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def message_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a message log stored as Parquet files, from the first file on.

    New files dropped into the folder are picked up by later triggers; with
    ``max_files_per_trigger`` a backlog is consumed in several micro-batches.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def kafka_stream(spark: SparkSession, servers: str, topics: str, **options: str) -> DataFrame:
    """Subscribe to Kafka topics from the earliest offset (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", "earliest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded lines of the text files arriving in a folder."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (for demonstrations; it offers no replay after a failure)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def sender(key: str = "key") -> Column:
    """Message key decoded as UTF-8 (null for a null key)."""
    return F.col(key).cast("string")


def message_text(value: str = "value") -> Column:
    """Message value decoded as UTF-8 with one trailing line feed removed."""
    return strip_line_end(F.col(value).cast("string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, sender, text, timestamp of every message."""
    return messages.select("topic", "partition", "offset", sender().alias("sender"),
                           message_text().alias("text"), "timestamp")
