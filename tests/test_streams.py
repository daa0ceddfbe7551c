import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from tidewater.plans import messages, streams

CASES = [
    (streams.kafka_char_window_counts, streams.KAFKA_CHAR_WINDOW_COUNTS_SQL),
    (streams.network_word_count, streams.NETWORK_WORD_COUNT_SQL),
    (streams.stateful_word_count, streams.STATEFUL_WORD_COUNT_SQL),
    (streams.word_count_updates, streams.WORD_COUNT_UPDATES_SQL),
    (streams.words_without_prefix, streams.WORDS_WITHOUT_PREFIX_SQL),
    (streams.dropped_word_count, streams.DROPPED_WORD_COUNT_SQL),
    (streams.sliding_length_counts, streams.SLIDING_LENGTH_COUNTS_SQL),
    (streams.word_length_totals, streams.WORD_LENGTH_TOTALS_SQL),
    (streams.trending_words, streams.TRENDING_WORDS_SQL),
    (streams.sliding_word_count, streams.SLIDING_WORD_COUNT_SQL),
    (streams.sender_seen_history, streams.SENDER_SEEN_HISTORY_SQL),
    (streams.sender_last_seen, streams.SENDER_LAST_SEEN_SQL),
    (streams.blocked_sender_filter, streams.BLOCKED_SENDER_FILTER_SQL),
    (streams.topic_key_join, streams.TOPIC_KEY_JOIN_SQL),
    (streams.sender_latest_message, streams.SENDER_LATEST_MESSAGE_SQL),
    (streams.message_archive, streams.MESSAGE_ARCHIVE_SQL),
    (streams.message_sink_per_partition, streams.MESSAGE_SINK_PER_PARTITION_SQL),
    (messages.hourly_message_volume, messages.HOURLY_MESSAGE_VOLUME_SQL),
    (messages.deduplicated_message_counts, messages.DEDUPLICATED_MESSAGE_COUNTS_SQL),
    (messages.publish_lines, messages.PUBLISH_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_jobs_match_sql(spark, request, which, job, sql):
    table_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, table_dir), table_dir, sql)


def land_in_chunks(table_dir, folder, chunks=6):
    """Split the message log into files by arrival time: a message arrives when its
    partition has reached its timestamp (running maximum in offset order)."""
    import pandas as pd
    log = pd.read_parquet(os.path.join(table_dir, "book_messages.parquet"))
    log = log.sort_values(["topic", "partition", "offset"])
    arrival = log.groupby(["topic", "partition"])["timestamp"].cummax()
    hours = (arrival - arrival.min()).dt.total_seconds() // 3600
    log["chunk"] = (hours * chunks // (hours.max() + 1)).astype(int)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, part in log.groupby("chunk"):
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        part.drop(columns=["chunk"]).to_parquet(path, index=False)
        paths.append(path)
    return paths


RESTART_CASES = [
    (streams.stateful_word_count, streams.STATEFUL_WORD_COUNT_SQL),
    (streams.word_count_updates, streams.WORD_COUNT_UPDATES_SQL),
    (streams.network_word_count, streams.NETWORK_WORD_COUNT_SQL),
    (streams.sliding_length_counts, streams.SLIDING_LENGTH_COUNTS_SQL),
    (streams.dropped_word_count, streams.DROPPED_WORD_COUNT_SQL),
    (streams.kafka_char_window_counts, streams.KAFKA_CHAR_WINDOW_COUNTS_SQL),
    (streams.sender_seen_history, streams.SENDER_SEEN_HISTORY_SQL),
    (streams.sender_last_seen, streams.SENDER_LAST_SEEN_SQL),
    (streams.topic_key_join, streams.TOPIC_KEY_JOIN_SQL),
    (streams.sender_latest_message, streams.SENDER_LATEST_MESSAGE_SQL),
    (streams.message_archive, streams.MESSAGE_ARCHIVE_SQL),
    (streams.blocked_sender_filter, streams.BLOCKED_SENDER_FILTER_SQL),
    (streams.words_without_prefix, streams.WORDS_WITHOUT_PREFIX_SQL),
    (streams.sliding_word_count, streams.SLIDING_WORD_COUNT_SQL),
    (streams.word_length_totals, streams.WORD_LENGTH_TOTALS_SQL),
    (streams.trending_words, streams.TRENDING_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", RESTART_CASES, ids=[c[0].__name__ for c in RESTART_CASES])
def test_stop_and_resume_equals_one_run(spark, odd_dir, tmp_out, job, sql):
    import shutil
    staging = os.path.join(tmp_out, "staging")
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    files = land_in_chunks(odd_dir, staging)
    out, checkpoint = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "checkpoint")
    for stamp, path in enumerate(files[:3]):
        target = shutil.copy(path, landing)
        os.utime(target, (1_000_000 + stamp, 1_000_000 + stamp))
    job(spark, odd_dir, source=landing, out=out, checkpoint=checkpoint, max_files=1)
    for stamp, path in enumerate(files[3:], start=3):
        target = shutil.copy(path, landing)
        os.utime(target, (1_000_000 + stamp, 1_000_000 + stamp))
    final = job(spark, odd_dir, source=landing, out=out, checkpoint=checkpoint, max_files=1)
    assert_same_rows(final, odd_dir, sql)


def test_join_state_holds_open_windows_only(spark, odd_dir, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    files = land_in_chunks(odd_dir, landing)
    for i, path in enumerate(files):
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    out = os.path.join(tmp_out, "out")
    streams.topic_key_join(spark, odd_dir, source=landing, out=out, max_files=1)
    state = spark.read.parquet(f"{out}_open").groupBy("batch_id").agg(
        (F.unix_seconds(F.max("window_start")) - F.unix_seconds(F.min("window_start"))).alias("span"), F.count("*").alias("rows"))
    rows = state.collect()
    assert len(rows) == len(files) and all(row["span"] <= 15 * 60 for row in rows)
    closed = spark.read.parquet(f"{out}_closed")
    assert closed.count() + max(rows)["rows"] == spark.read.parquet(f"{odd_dir}/book_messages.parquet").where("key IS NOT NULL").count()


def test_state_is_kept_by_a_function_of_the_caller(spark, odd_dir, tmp_out):
    def count_calls(known, rows):
        before = known[5] if known else 0
        return 0, None, len(rows), 0, "counted", before + len(rows), 1
    landing = os.path.join(tmp_out, "landing")
    land_in_chunks(odd_dir, landing)
    got = streams.sender_latest_message(spark, odd_dir, source=landing, max_files=1, update=count_calls)
    assert_same_rows(got.select("sender", "characters"), odd_dir,
                     "SELECT CAST(key AS VARCHAR), count(*) FROM book_messages WHERE key IS NOT NULL GROUP BY 1")


def test_dedup_counts_as_stream(spark, odd_dir, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    land_in_chunks(odd_dir, landing)
    streamed = messages.deduplicated_message_counts_stream(spark, landing, max_files=2)
    assert spark_rows(streamed) == spark_rows(messages.deduplicated_message_counts(spark, odd_dir))


def test_late_cutoff_emits_each_minute_once(spark, odd_dir, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    land_in_chunks(odd_dir, landing)
    got = streams.late_message_cutoff(spark, odd_dir, source=landing, max_files=1)
    minutes = [r["window_start"] for r in got.collect()]
    assert len(minutes) == len(set(minutes)) and len(minutes) > 0
    assert got.filter(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sender_sessions(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(streams.sender_sessions(spark, d), d, streams.SENDER_SESSIONS_SQL)


def test_sender_sessions_resume(spark, odd_dir, tmp_out):
    import shutil
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    files = land_in_chunks(odd_dir, os.path.join(tmp_out, "staging"))
    kw = dict(source=landing, out=os.path.join(tmp_out, "out"), checkpoint=os.path.join(tmp_out, "cp"), max_files=1)
    for i, path in enumerate(files):
        os.utime(shutil.copy(path, landing), (1_000_000 + i, 1_000_000 + i))
        if i == 2:
            streams.sender_sessions(spark, odd_dir, **kw)
    assert_same_rows(streams.sender_sessions(spark, odd_dir, **kw), odd_dir, streams.SENDER_SESSIONS_SQL)


ANY_ORDER_CASES = [c for c in RESTART_CASES if c[0] is not streams.message_archive] + [
    (streams.sender_sessions, streams.SENDER_SESSIONS_SQL),
    (streams.message_sink_per_partition, streams.MESSAGE_SINK_PER_PARTITION_SQL)]


@pytest.mark.parametrize("job,sql", ANY_ORDER_CASES, ids=[c[0].__name__ for c in ANY_ORDER_CASES])
def test_log_read_one_partition_after_another(spark, odd_dir, tmp_out, job, sql):
    import pandas as pd
    log = pd.read_parquet(os.path.join(odd_dir, "book_messages.parquet"))
    for i, (_, part) in enumerate(log.groupby(["topic", "partition"])):
        path = os.path.join(tmp_out, f"log-{i}.parquet")
        part.to_parquet(path, index=False)
        os.utime(path, (1_000_000 - i, 1_000_000 - i))
    assert_same_rows(job(spark, odd_dir, source=tmp_out, max_files=1), odd_dir, sql)


def test_replayed_batch_replaces_all_partitions_of_its_first_attempt(tmp_out):
    from pyspark.sql import Row
    store = streams.JsonLinesStore(f"file://{tmp_out}")
    for attempt, partitions in (("first", 3), ("second", 2)):
        for partition in range(partitions):
            conn = store.connect(0, attempt, partition)
            store.send(conn, Row(value=partition))
            store.close(conn)
        store.publish(0, attempt)
    assert store.folders() == [f"file://{tmp_out}/batch=0/second"]
