"""Transformations of a decoded message stream (or of the same rows as a batch table).

Every function here is a plain DataFrame transformation, so the same code runs on a
streaming DataFrame inside a micro-batch query and on a static table. Event time is
the message ``timestamp``; windows are aligned to the epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from tidewater.functions.chars import ALPHANUMERIC, char_count_columns
from tidewater.functions.text import tokens
from tidewater.operators.relational import broadcast_if_small


def _words(msgs: DataFrame, keep: Sequence[str] = ("timestamp",)) -> DataFrame:
    """One row per token of the message text under the single-space split (empty tokens kept)."""
    return msgs.select(*keep, F.explode(tokens("text", mode="space")).alias("word"))


def _window_cols(ts_window: str = "window") -> list:
    return [F.col(f"{ts_window}.start").alias("window_start"), F.col(f"{ts_window}.end").alias("window_end")]


def char_window_counts(msgs: DataFrame, size: str = "10 seconds", slide: str = "1 second",
                       alphabet: str = ALPHANUMERIC) -> DataFrame:
    """Messages, characters and each listed character per sliding event-time window.

    Each message is counted into every window that contains it (size / slide windows).
    """
    text = F.col("text")
    per_msg = msgs.select("timestamp", F.length(text).alias("length"), *char_count_columns(text, alphabet))
    counts = [F.col(f"n_{ch}") for ch in alphabet]
    agg = per_msg.groupBy(F.window("timestamp", size, slide)).agg(
        F.count("*").alias("n_lines"), F.sum("length").alias("total_length"),
        *[F.sum(c).alias(f"n_{ch}") for c, ch in zip(counts, alphabet)])
    return agg.select(*_window_cols(), "n_lines", "total_length", *[f"n_{ch}" for ch in alphabet])


def windowed_word_count(msgs: DataFrame, size: str, slide: str | None = None,
                        exclude_first: Sequence[str] = ()) -> DataFrame:
    """Word counts per event-time window (tumbling, or sliding when ``slide`` is given).

    Tokens whose first character is one of ``exclude_first`` are left out (case-sensitive);
    empty tokens stay.
    """
    words = _words(msgs)
    if exclude_first:
        words = words.filter(~F.substring("word", 1, 1).isin(list(exclude_first)))
    win = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    return words.groupBy(win, "word").agg(F.count("*").alias("count")).select(
        *_window_cols(), "word", "count")


def hourly_word_count(msgs: DataFrame) -> DataFrame:
    """Occurrences per hour and word; words are runs of characters other than white space."""
    words = msgs.select("timestamp", F.explode(tokens("text")).alias("word"))
    return words.groupBy(F.window("timestamp", "1 hour").start.alias("hour"), "word").agg(F.count("*").alias("count"))


def top_gains(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each hour whose count grew most over the hour before."""
    both = counts.select("word", F.inline(F.array(
        F.struct("hour", "count", F.lit(0).cast("bigint").alias("previous")),
        F.struct((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.lit(0).cast("bigint").alias("count"),
                 F.col("count").alias("previous")))))
    gains = both.groupBy("hour", "word").agg(F.sum("count").alias("count"), F.sum("previous").alias("previous"))
    order = Window.partitionBy("hour").orderBy(F.desc("gain"), F.desc("count"), "word")
    return (gains.withColumn("gain", F.col("count") - F.col("previous")).where("gain > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def running_word_count(msgs: DataFrame) -> DataFrame:
    """Cumulative occurrences per word over everything received so far."""
    return _words(msgs, keep=()).groupBy("word").agg(F.count("*").alias("count"))


def prefix_drop_totals(msgs: DataFrame, letters: Sequence[str] = ("a", "b")) -> DataFrame:
    """Running totals of tokens dropped by a first-letter filter, and of tokens kept."""
    dropped = F.substring("word", 1, 1).isin(list(letters))
    return _words(msgs, keep=()).agg(F.count_if(dropped).alias("dropped"), F.count_if(~dropped).alias("kept"))


def sliding_length_counts(msgs: DataFrame, size: str = "5 seconds", slide: str = "2 seconds") -> DataFrame:
    """Tokens per token length in sliding event-time windows."""
    words = _words(msgs)
    return (words.groupBy(F.window("timestamp", size, slide), F.length("word").alias("length"))
            .agg(F.count("*").alias("words")).select(*_window_cols(), "length", "words"))


def length_totals(msgs: DataFrame) -> DataFrame:
    """Running tokens per token length over the whole stream (no windows)."""
    return _words(msgs, keep=()).groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words"))


def seen_history(msgs: DataFrame) -> DataFrame:
    """Per sender: message count and every message time, sorted (null senders skipped)."""
    return (msgs.filter(F.col("sender").isNotNull()).groupBy("sender")
            .agg(F.count("*").alias("messages"), F.collect_list("timestamp").alias("seen"))
            .select("sender", "messages", F.array_sort("seen").alias("seen")))


def last_seen(msgs: DataFrame) -> DataFrame:
    """Per sender: message count, first and last message time by event time."""
    return (msgs.filter(F.col("sender").isNotNull()).groupBy("sender")
            .agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def drop_blocked(msgs: DataFrame, blocked: DataFrame, column: str = "sender") -> DataFrame:
    """Messages whose sender is not on the blocklist; messages without a sender stay.

    The blocklist is a static table joined to every micro-batch (broadcast when its
    estimated size allows).
    """
    names = blocked.select(F.col(column).alias("__blocked")).distinct()
    return msgs.join(broadcast_if_small(names), msgs[column] == F.col("__blocked"), "left_anti")


def sender_windows(msgs: DataFrame, window: str = "1 minute") -> DataFrame:
    """What joining messages by sender and tumbling window needs: the keys and the place in the log."""
    return msgs.filter(F.col("sender").isNotNull()).select(
        "topic", "sender", F.window("timestamp", window)["start"].alias("window_start"), "partition", "offset")


def same_window_pairs(left: DataFrame, right: DataFrame, left_topic: str, right_topic: str) -> DataFrame:
    """Pairs of messages of two topics from the same sender in the same window (see ``sender_windows``)."""
    def side(rows, topic, prefix):
        return rows.filter(F.col("topic") == topic).select(
            "sender", "window_start", F.col("partition").alias(f"{prefix}_partition"), F.col("offset").alias(f"{prefix}_offset"))
    return side(left, left_topic, "line").join(side(right, right_topic, "quote"), ["sender", "window_start"])


def watermarked_counts(msgs: DataFrame, window: str = "1 minute", delay: str = "2 minutes") -> DataFrame:
    """Messages per event-time window, each window final once the watermark passes its end.

    In append mode every window is emitted exactly once; messages arriving after the
    watermark has passed their window are discarded.
    """
    return (msgs.withWatermark("timestamp", delay).groupBy(F.window("timestamp", window))
            .agg(F.count("*").alias("messages")).select(*_window_cols(), "messages"))


def copies_key() -> list[str]:
    """Columns that identify one message regardless of where it was stored."""
    return ["topic", "key", "value", "timestamp"]


def keyed_state(df: DataFrame, keys: Sequence[str], fn, output_schema: str, state_schema: str,
                mode: str = "update", timeout: str = "NoTimeout") -> DataFrame:
    """Fold each micro-batch's rows of a key into that key's state with a user function.

    ``fn(key, batches, state)`` follows ``applyInPandasWithState``: it reads and
    updates ``state`` and yields output frames. State is kept per key in the state
    store and checkpointed with the query, so it survives restarts.
    """
    return df.groupBy(*keys).applyInPandasWithState(fn, output_schema, state_schema, mode, timeout)


def fold_by_key(df: DataFrame, key: str, update: Callable[[tuple | None, pd.DataFrame], tuple], state_schema: str) -> DataFrame:
    """What ``update`` knows of each key, emitted whenever new rows of the key arrive.

    ``update(known, rows)`` gets the fields of ``state_schema`` as a tuple, or None for a new
    key, and some of the key's new rows. A key with very many rows gets them in several calls. The result has
    the key and those fields. They lie in the state store, so they survive restarts.
    """
    names = [field.name for field in StructType.fromDDL(state_schema)]

    def fold(keys: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = tuple(state.get) if state.exists else None
        for rows in batches:
            known = update(known, rows)
        state.update(known)
        yield pd.DataFrame([[*keys, *known]], columns=[key, *names])

    output = f"{key} {df.schema[key].dataType.simpleString()}, {state_schema}"
    return keyed_state(df, [key], fold, output, state_schema)


def newest_message(known: tuple | None, rows: pd.DataFrame) -> tuple:
    """The newest message of a sender, the summed length of its texts, and the greatest one.

    The newest has the latest time; among equals, the greatest topic, then partition, then offset.
    """
    place = ["micros", "topic", "partition", "offset"]
    last = rows.sort_values(place).iloc[-1]
    newest = (int(last["micros"]), last["topic"], int(last["partition"]), int(last["offset"]), last["text"])
    characters, longest = int(rows["length"].sum()), int(rows["length"].max())
    if known is not None:
        newest = max(newest, known[:5], key=lambda message: message[:4])
        characters, longest = characters + known[5], max(longest, known[6])
    return *newest, characters, longest


def sender_sessions(msgs: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Per sender, bursts of activity separated by at least ``gap`` without a message.

    A session ends ``gap`` after its last message (Spark's session window); null
    senders are skipped.
    """
    return (msgs.filter(F.col("sender").isNotNull())
            .groupBy("sender", F.session_window("timestamp", gap).alias("session"))
            .agg(F.count("*").alias("messages"))
            .select("sender", F.col("session.start").alias("session_start"),
                    F.col("session.end").alias("session_end"), "messages"))
