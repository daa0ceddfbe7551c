"""Streaming jobs over a message log of book lines and quotes.

Each job consumes the log as a stream from its first record (by default the table's
``book_messages`` file, or any folder of log files given as ``source``), keeps its
state in a checkpoint so a stopped job resumes where it left off, and returns the
final result read back from its sink. With the default trigger the job consumes
everything available and stops; jobs that keep running pass their own trigger.

Windowed counts count every trigger's messages on their own and add the counts up when
the result is read. That needs no state and no watermark, so no message is ever too late:
a log may be read one partition after another, or in any other order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.chars import ALPHANUMERIC
from tidewater.session import qualified, read_table, work_path
from tidewater.streaming import operators as ops
from tidewater.streaming import sinks
from tidewater.streaming.joins import join_open_windows
from tidewater.streaming.sources import decode_messages, message_log_stream

#: Event-time watermark delay of sessions that are emitted once: longer than the worst lateness.
DEFAULT_DELAY = "15 minutes"
#: Letters whose words are left out by the prefix filter.
DEFAULT_LETTERS = ("a", "b")


def _stream(spark: SparkSession, table_dir: str, source: str | None, max_files: int | None) -> DataFrame:
    path = source or f"{table_dir.rstrip('/')}/book_messages.parquet"
    return decode_messages(message_log_stream(spark, path, max_files))


def _paths(spark, name, out, checkpoint):
    return out or work_path(spark, f"{name}_out"), checkpoint or work_path(spark, f"{name}_checkpoint")


def _complete(spark, name, result, out, checkpoint, trigger):
    out, checkpoint = _paths(spark, name, out, checkpoint)
    sinks.run(sinks.complete_to_versions(result, out, checkpoint, trigger))
    return sinks.read_latest(spark, out)


def _updates(spark, name, result, keys, out, checkpoint, trigger):
    out, checkpoint = _paths(spark, name, out, checkpoint)
    sinks.run(sinks.updates_by_batch(result, out, checkpoint, trigger))
    return sinks.read_last_emitted(spark, out, keys).select(*result.columns)


def _counted(spark, name, msgs, count, out, checkpoint, trigger):
    """Apply ``count`` to every trigger's messages and add up its last column over all triggers."""
    out, checkpoint = _paths(spark, name, out, checkpoint)
    sinks.run(sinks.per_batch(msgs, count, out, checkpoint, trigger))
    schema = count(msgs).schema
    *keys, total = schema.names
    return sinks.read_appended(spark, out, schema).groupBy(*keys).agg(F.sum(total).alias(total))


def _appended(spark, name, result, out, checkpoint, trigger, partition_by=()):
    out, checkpoint = _paths(spark, name, out, checkpoint)
    sinks.run(sinks.append_by_batch(result, out, checkpoint, partition_by, trigger))
    return sinks.read_appended(spark, out, result.schema).select(*result.columns)


def kafka_char_window_counts(spark: SparkSession, table_dir: str, source: str | None = None,
                             out: str | None = None, checkpoint: str | None = None,
                             max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Messages, characters and each of a-z, 0-9 per 10-second window sliding by 1 second.

    Complete mode: every trigger emits the whole table and no window ever expires.
    """
    result = ops.char_window_counts(_stream(spark, table_dir, source, max_files), "10 seconds", "1 second",
                                    ALPHANUMERIC)
    return _complete(spark, "char_windows", result, out, checkpoint, trigger)


def network_word_count(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                       checkpoint: str | None = None, max_files: int | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Word counts per tumbling 5-second window (space-split tokens, empty ones included)."""
    return _counted(spark, "network_word_count", _stream(spark, table_dir, source, max_files),
                    lambda msgs: ops.windowed_word_count(msgs, "5 seconds"), out, checkpoint, trigger)


def stateful_word_count(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                        checkpoint: str | None = None, max_files: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Running word totals over the whole stream; every trigger emits every word's total."""
    result = ops.running_word_count(_stream(spark, table_dir, source, max_files))
    return _complete(spark, "stateful_word_count", result, out, checkpoint, trigger)


def word_count_updates(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                       checkpoint: str | None = None, max_files: int | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Running word totals; each trigger emits only the words whose totals changed."""
    result = ops.running_word_count(_stream(spark, table_dir, source, max_files))
    return _updates(spark, "word_count_updates", result, ["word"], out, checkpoint, trigger)


def words_without_prefix(spark: SparkSession, table_dir: str, letters=DEFAULT_LETTERS, source: str | None = None,
                         out: str | None = None, checkpoint: str | None = None, max_files: int | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Word counts per 5-second window without words starting with one of ``letters``."""
    return _counted(spark, "words_without_prefix", _stream(spark, table_dir, source, max_files),
                    lambda msgs: ops.windowed_word_count(msgs, "5 seconds", exclude_first=letters), out, checkpoint, trigger)


def dropped_word_count(spark: SparkSession, table_dir: str, letters=DEFAULT_LETTERS, source: str | None = None,
                       out: str | None = None, checkpoint: str | None = None, max_files: int | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Running totals of word occurrences dropped by the prefix filter and kept by it."""
    result = ops.prefix_drop_totals(_stream(spark, table_dir, source, max_files), letters)
    return _complete(spark, "dropped_word_count", result, out, checkpoint, trigger)


def sliding_length_counts(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Words per length in 5-second windows sliding every 2 seconds."""
    return _counted(spark, "sliding_length_counts", _stream(spark, table_dir, source, max_files),
                    lambda msgs: ops.sliding_length_counts(msgs, "5 seconds", "2 seconds"), out, checkpoint, trigger)


def word_length_totals(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                       checkpoint: str | None = None, max_files: int | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Running words per length over the whole stream, with the overall total on every row.

    The overall total is summed over the final per-length rows (one per distinct
    length), not over the words.
    """
    result = ops.length_totals(_stream(spark, table_dir, source, max_files))
    per_length = _complete(spark, "word_length_totals", result, out, checkpoint, trigger)
    return per_length.withColumn("all_words", F.sum("words").over(Window.partitionBy()))


def sliding_word_count(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                       checkpoint: str | None = None, max_files: int | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Word counts in 30-second windows sliding every 10 seconds."""
    return _counted(spark, "sliding_word_count", _stream(spark, table_dir, source, max_files),
                    lambda msgs: ops.windowed_word_count(msgs, "30 seconds", "10 seconds"), out, checkpoint, trigger)


def trending_words(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                   checkpoint: str | None = None, max_files: int | None = None,
                   trigger: dict | None = None) -> DataFrame:
    """The ten words of each hour that gained most over the hour before, in any order of arrival."""
    return ops.top_gains(_counted(spark, "trending_words", _stream(spark, table_dir, source, max_files),
                                  ops.hourly_word_count, out, checkpoint, trigger))


def sender_seen_history(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                        checkpoint: str | None = None, max_files: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Per sender, every message time in order; state per sender survives restarts."""
    result = ops.seen_history(_stream(spark, table_dir, source, max_files))
    return _updates(spark, "sender_seen_history", result, ["sender"], out, checkpoint, trigger)


def sender_last_seen(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                     checkpoint: str | None = None, max_files: int | None = None,
                     trigger: dict | None = None) -> DataFrame:
    """Per sender: message count and first and last message time."""
    result = ops.last_seen(_stream(spark, table_dir, source, max_files))
    return _updates(spark, "sender_last_seen", result, ["sender"], out, checkpoint, trigger)


def blocked_sender_filter(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Messages whose sender is not on the fixed blocklist (messages without sender kept)."""
    blocked = read_table(spark, table_dir, "blocked_senders")
    result = ops.drop_blocked(_stream(spark, table_dir, source, max_files), blocked)
    return _appended(spark, "blocked_sender_filter", result, out, checkpoint, trigger)


def topic_key_join(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                   checkpoint: str | None = None, max_files: int | None = None,
                   trigger: dict | None = None) -> DataFrame:
    """Book lines and quotes from the same sender in the same minute, whenever either arrives.

    The join state holds the minutes up to ``DEFAULT_DELAY`` before the latest; older ones are
    archived by hour and read again only for messages that come later than that.
    """
    out, checkpoint = _paths(spark, "topic_key_join", out, checkpoint)
    msgs = ops.sender_windows(_stream(spark, table_dir, source, max_files), "1 minute")

    def match(left: DataFrame, right: DataFrame) -> DataFrame:
        return ops.same_window_pairs(left, right, "book-lines", "book-quotes")

    sinks.run(join_open_windows(msgs, match, out, checkpoint, DEFAULT_DELAY, trigger))
    return sinks.read_appended(spark, out, match(msgs, msgs).schema)


def sender_latest_message(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None, trigger: dict | None = None,
                          update: Callable = ops.newest_message) -> DataFrame:
    """Per sender, its newest message and the length of all its texts, kept by the function ``update``.

    ``update`` gets what is known of a sender and some of its new messages, and returns what is
    known now (see ``streaming.operators.fold_by_key``). The default gives the same result in any order of arrival.
    """
    msgs = _stream(spark, table_dir, source, max_files).where("sender IS NOT NULL").select(
        "sender", "topic", "partition", "offset", F.unix_micros("timestamp").alias("micros"), "text",
        F.coalesce(F.length("text"), F.lit(0)).alias("length"))
    folded = ops.fold_by_key(msgs, "sender", update, "micros long, topic string, partition int, offset long, text string, "
                                                     "characters long, longest int")
    result = folded.select("sender", "topic", "partition", "offset", F.timestamp_micros("micros").alias("timestamp"),
                           "text", "characters", "longest")
    return _updates(spark, "sender_latest_message", result, ["sender"], out, checkpoint, trigger)


def late_message_cutoff(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                        checkpoint: str | None = None, max_files: int | None = None,
                        trigger: dict | None = None, delay: str = "2 minutes") -> DataFrame:
    """Per-minute message counts, each minute emitted once when the watermark passes it.

    Messages older than the watermark when they arrive are discarded; minutes still
    open when the stream stops are not emitted.
    """
    result = ops.watermarked_counts(_stream(spark, table_dir, source, max_files), "1 minute", delay)
    return _appended(spark, "late_message_cutoff", result, out, checkpoint, trigger)


def message_archive(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                    checkpoint: str | None = None, max_files: int | None = None,
                    trigger: dict | None = None) -> DataFrame:
    """The decoded message stream stored as a table partitioned by topic, exactly once."""
    result = _stream(spark, table_dir, source, max_files)
    return _appended(spark, "message_archive", result, out, checkpoint, trigger, partition_by=["topic"])


def sender_sessions(spark: SparkSession, table_dir: str, source: str | None = None, out: str | None = None,
                    checkpoint: str | None = None, max_files: int | None = None, trigger: dict | None = None,
                    gap: str = "10 minutes", mode: str = "complete", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Per sender, activity sessions separated by ``gap`` of silence, with message counts.

    Complete mode (the default) keeps every session and gives the full result of a
    finite replay; for an endless stream use ``mode="append"``, which emits each
    session once the watermark has passed its end and drops its state.
    """
    msgs = _stream(spark, table_dir, source, max_files)
    if mode == "complete":
        return _complete(spark, "sender_sessions", ops.sender_sessions(msgs, gap), out, checkpoint, trigger)
    result = ops.sender_sessions(msgs.withWatermark("timestamp", delay), gap)
    return _appended(spark, "sender_sessions", result, out, checkpoint, trigger)


class JsonLinesStore:
    """A stand-in external store: one JSON-lines object per partition of a batch.

    Opened through Arrow's file systems, so it works for local paths, HDFS and object
    stores alike. Each attempt at a batch has a folder of its own, and a batch holds
    what its last published attempt wrote, however many partitions earlier ones had.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _open(self, folder: str, name: str):
        import pyarrow.fs as pafs
        fs, base = pafs.FileSystem.from_uri(self.root)
        fs.create_dir(f"{base}/{folder}", recursive=True)
        return fs.open_output_stream(f"{base}/{folder}/{name}")

    def connect(self, batch_id: int, attempt: str, partition_id: int):
        return self._open(f"batch={batch_id}/{attempt}", f"part-{partition_id:05d}.json")

    @staticmethod
    def send(conn, row) -> None:
        import json
        record = {k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in row.asDict().items()}
        conn.write((json.dumps(record) + "\n").encode("utf-8"))

    @staticmethod
    def close(conn) -> None:
        conn.close()

    def publish(self, batch_id: int, attempt: str) -> None:
        with self._open("published", f"{batch_id}") as stream:
            stream.write(attempt.encode())

    def folders(self) -> list[str]:
        """The folder of each batch's published attempt."""
        import pyarrow.fs as pafs
        fs, base = pafs.FileSystem.from_uri(self.root)
        files = fs.get_file_info(pafs.FileSelector(f"{base}/published", allow_not_found=True))
        return [f"{self.root}/batch={file.base_name}/{fs.open_input_stream(file.path).read().decode()}" for file in files]


def message_sink_per_partition(spark: SparkSession, table_dir: str, source: str | None = None,
                               store: str | None = None, checkpoint: str | None = None,
                               max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Send every decoded message to an external store over one connection per partition.

    Returns what the store holds afterwards. A path without a scheme lies in the
    cluster's default file system.
    """
    checkpoint = checkpoint or work_path(spark, "message_store_checkpoint")
    target = JsonLinesStore(qualified(spark, store or work_path(spark, "message_store")))
    msgs = _stream(spark, table_dir, source, max_files)
    sinks.run(sinks.per_partition(msgs, target.connect, target.send, target.close, target.publish, checkpoint, trigger))
    folders = target.folders()
    return spark.read.schema(msgs.schema).json(folders) if folders else spark.createDataFrame([], msgs.schema)


# ----------------------------------------------------------------------------- the same results in SQL
# The same results computed on the whole table at once (DuckDB, view ``book_messages``).

_DECODED = r"""(SELECT topic, "partition", "offset", CAST(key AS VARCHAR) AS sender,
                      regexp_replace(decode(value), '\n$', '') AS text, "timestamp" FROM book_messages)"""
_WORDS = f"(SELECT \"timestamp\", unnest(string_split(text, ' ')) AS word FROM {_DECODED})"


def _sliding(size: int, slide: int, source: str) -> str:
    """Rows of ``source`` repeated once per window (start, end) containing their timestamp."""
    return f"""(SELECT *, to_timestamp(floor(epoch("timestamp") / {slide}) * {slide} - k * {slide}) AS window_start,
                       to_timestamp(floor(epoch("timestamp") / {slide}) * {slide} - k * {slide} + {size}) AS window_end
                FROM {source}, (SELECT unnest(range({(size + slide - 1) // slide})) AS k)
                WHERE floor(epoch("timestamp") / {slide}) * {slide} - k * {slide} + {size} > epoch("timestamp"))"""


KAFKA_CHAR_WINDOW_COUNTS_SQL = (
    "SELECT window_start, window_end, count(*) AS n_lines, sum(length(text)) AS total_length, "
    + ", ".join(f"sum(length(text) - length(replace(text, '{c}', ''))) AS n_{c}" for c in ALPHANUMERIC)
    + f" FROM {_sliding(10, 1, _DECODED)} GROUP BY 1, 2")

NETWORK_WORD_COUNT_SQL = f"SELECT window_start, window_end, word, count(*) AS count FROM {_sliding(5, 5, _WORDS)} GROUP BY 1, 2, 3"

STATEFUL_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM {_WORDS} GROUP BY 1"

WORD_COUNT_UPDATES_SQL = STATEFUL_WORD_COUNT_SQL

WORDS_WITHOUT_PREFIX_SQL = (f"SELECT window_start, window_end, word, count(*) AS count FROM {_sliding(5, 5, _WORDS)} "
                            "WHERE substr(word, 1, 1) NOT IN ('a', 'b') GROUP BY 1, 2, 3")

DROPPED_WORD_COUNT_SQL = (f"SELECT count(*) FILTER (WHERE substr(word, 1, 1) IN ('a', 'b')) AS dropped, "
                          f"count(*) FILTER (WHERE substr(word, 1, 1) NOT IN ('a', 'b')) AS kept FROM {_WORDS}")

SLIDING_LENGTH_COUNTS_SQL = (f"SELECT window_start, window_end, CAST(length(word) AS INTEGER) AS length, "
                             f"count(*) AS words FROM {_sliding(5, 2, _WORDS)} GROUP BY 1, 2, 3")

WORD_LENGTH_TOTALS_SQL = (f"SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS words, "
                          f"sum(count(*)) OVER ()::BIGINT AS all_words FROM {_WORDS} GROUP BY 1")

SLIDING_WORD_COUNT_SQL = f"SELECT window_start, window_end, word, count(*) AS count FROM {_sliding(30, 10, _WORDS)} GROUP BY 1, 2, 3"

SENDER_SEEN_HISTORY_SQL = (f"SELECT sender, count(*) AS messages, list_sort(list(\"timestamp\")) AS seen "
                           f"FROM {_DECODED} WHERE sender IS NOT NULL GROUP BY 1")

SENDER_LAST_SEEN_SQL = (f"SELECT sender, count(*) AS messages, min(\"timestamp\") AS first_seen, "
                        f"max(\"timestamp\") AS last_seen FROM {_DECODED} WHERE sender IS NOT NULL GROUP BY 1")

SENDER_LATEST_MESSAGE_SQL = f"""
    SELECT sender, topic, "partition", "offset", "timestamp", text,
           (sum(length(text)) OVER every)::BIGINT AS characters, (max(length(text)) OVER every)::INTEGER AS longest
    FROM {_DECODED} WHERE sender IS NOT NULL
    WINDOW every AS (PARTITION BY sender)
    QUALIFY row_number() OVER (PARTITION BY sender ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) = 1"""

BLOCKED_SENDER_FILTER_SQL = (f"SELECT * FROM {_DECODED} d WHERE NOT EXISTS "
                             "(SELECT 1 FROM blocked_senders b WHERE b.sender = d.sender)")

TOPIC_KEY_JOIN_SQL = f"""
    SELECT l.sender, to_timestamp(floor(epoch(l."timestamp") / 60) * 60) AS window_start,
           l."partition" AS line_partition, l."offset" AS line_offset,
           q."partition" AS quote_partition, q."offset" AS quote_offset
    FROM {_DECODED} l JOIN {_DECODED} q
      ON l.sender = q.sender AND floor(epoch(l."timestamp") / 60) = floor(epoch(q."timestamp") / 60)
    WHERE l.topic = 'book-lines' AND q.topic = 'book-quotes'"""

MESSAGE_ARCHIVE_SQL = f"SELECT * FROM {_DECODED}"

MESSAGE_SINK_PER_PARTITION_SQL = MESSAGE_ARCHIVE_SQL

SENDER_SESSIONS_SQL = f"""
    SELECT sender, min("timestamp") AS session_start, max("timestamp") + INTERVAL 10 MINUTE AS session_end,
           count(*) AS messages
    FROM (SELECT sender, "timestamp", sum(new_session) OVER (PARTITION BY sender ORDER BY "timestamp"
                                                             ROWS UNBOUNDED PRECEDING) AS session_no
          FROM (SELECT sender, "timestamp",
                       CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY sender ORDER BY "timestamp")
                                 < INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS new_session
                FROM {_DECODED} WHERE sender IS NOT NULL))
    GROUP BY sender, session_no"""


TRENDING_WORDS_SQL = rf"""
    WITH counts AS (SELECT date_trunc('hour', "timestamp") AS hour, word, count(*) AS count
                    FROM (SELECT "timestamp", unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM {_DECODED})
                    GROUP BY 1, 2)
    SELECT now.hour, now.word, now.count, coalesce(old.count, 0) AS previous,
           now.count - coalesce(old.count, 0) AS gain,
           row_number() OVER (PARTITION BY now.hour ORDER BY now.count - coalesce(old.count, 0) DESC,
                                                             now.count DESC, now.word) AS rank
    FROM counts now LEFT JOIN counts old ON old.word = now.word AND old.hour = now.hour - INTERVAL 1 HOUR
    WHERE now.count > coalesce(old.count, 0) QUALIFY rank <= 10"""
