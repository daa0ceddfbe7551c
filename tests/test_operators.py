"""Generic operators checked against their native Spark equivalents on small built tables."""

import os

import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from helpers import spark_rows
from tidewater.operators import clean, ml, profile, relational, stats, udfs
from tidewater.streaming import operators as stream_ops
from tidewater.streaming import sinks
from tidewater.streaming.sources import decode_messages, message_log_stream


@pytest.fixture()
def orders(spark):
    # made-up orders with a hot customer, a null key and a repeated row
    rows = [(1, "a", 10.0), (2, "a", 5.0), (3, "a", -2.0), (4, "b", 7.5), (5, None, 1.0), (5, None, 1.0)]
    return spark.createDataFrame(rows, "order_id int, customer string, price double")


def test_map_rows_and_predicate_equal_native(orders):
    got = udfs.map_rows(orders, lambda s: s * 2, "price", "double", "twice")
    assert spark_rows(got) == spark_rows(orders.withColumn("twice", F.col("price") * 2))
    kept = orders.filter(udfs.predicate(lambda s: s > 4, "price"))
    assert spark_rows(kept) == spark_rows(orders.filter("price > 4"))


def test_flat_map_rows_with_setup(orders):
    def split(batch, state):
        return pd.DataFrame({"order_id": batch["order_id"].repeat(state), "n": 1})
    got = udfs.flat_map_rows(orders, split, "order_id int, n int", setup=lambda: 2)
    assert got.count() == 2 * orders.count()


def test_reduce_groups_and_reduce_by_key_equal_native(orders):
    def biggest(pdf):
        return pdf.nlargest(1, "price")[["customer", "price"]]
    got = udfs.reduce_groups(orders.filter("customer IS NOT NULL"), ["customer"], biggest, "customer string, price double")
    assert spark_rows(got) == spark_rows(orders.filter("customer IS NOT NULL").groupBy("customer").agg(F.max("price")))
    folded = udfs.reduce_by_key(orders.repartition(3), ["customer"], "price", lambda s: s.max())
    assert spark_rows(folded) == spark_rows(orders.groupBy("customer").agg(F.max("price").alias("price")))


def test_pandas_transform(orders):
    got = udfs.pandas_transform(orders, lambda p: p[p["price"] > 4])
    assert spark_rows(got) == spark_rows(orders.filter("price > 4"))


def test_sql_over_views_and_table_lifecycle(spark, orders, tmp_out):
    got = relational.sql_over_views(spark, "SELECT customer, count(*) AS n FROM o GROUP BY customer", o=orders)
    assert spark_rows(got) == spark_rows(orders.groupBy("customer").agg(F.count("*").alias("n")))
    relational.create_database(spark, "lifecycle_check", os.path.join(tmp_out, "db"))
    orders.write.saveAsTable("lifecycle_check.orders")
    assert [r["tableName"] for r in relational.list_tables(spark, "lifecycle_check").collect()] == ["orders"]
    relational.drop_database(spark, "lifecycle_check")
    assert "lifecycle_check" not in [d.name for d in spark.catalog.listDatabases()]


def test_broadcast_lookup_checks_size(spark, orders, tmp_out):
    built = spark.createDataFrame([("a", "Ann"), ("b", "Bob")], "customer string, name string")
    assert relational.estimated_bytes(built) > relational.BROADCAST_LIMIT
    built.write.parquet(os.path.join(tmp_out, "names"))
    names = spark.read.parquet(os.path.join(tmp_out, "names"))
    got = relational.broadcast_lookup(orders, names, "customer")
    assert "Broadcast" in got._jdf.queryExecution().executedPlan().toString()
    assert got.filter("name IS NULL").count() == 2
    big = relational.broadcast_if_small(names, limit=1)
    assert "ResolvedHint" not in big._jdf.queryExecution().analyzed().toString()


def test_small_profile_operators(orders):
    assert profile.count_rows(orders).first()["rows"] == 6
    assert profile.count_rows(orders, F.col("price") > 4).first()["rows"] == 3
    assert profile.distinct_values(orders, ["customer"]).count() == 3
    assert profile.column_means(orders, ["price"]).first()["price"] == pytest.approx(22.5 / 6)
    assert [r["order_id"] for r in profile.head_tail(orders, ["order_id"], 2, last=True).collect()] == [5, 5]
    ordered = profile.sort_rows(orders, ["price"]).collect()
    assert [r["price"] for r in ordered] == sorted(r["price"] for r in ordered)
    summary = {r["column"]: r for r in profile.summarize_columns(orders, ["price"]).collect()}
    assert summary["price"]["q50"] == pytest.approx(3.0) and summary["price"]["count"] == 6


def test_drop_null_columns_and_rows(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, "x", float("nan"))], "a int, b string, c double")
    assert clean.drop_null_columns(df).columns == ["a", "c"]
    assert clean.drop_null_rows(df).count() == 0
    assert clean.select_by_type(df, "string").columns == ["b"]


def test_random_table_label_and_vector_summary(spark):
    t = stats.random_uniform_table(spark, 2000, 3, seed=7)
    row = t.agg(F.min("_1"), F.max("_1"), F.avg("_2")).first()
    assert 0 <= row[0] and row[1] < 1 and abs(row[2] - 0.5) < 0.05
    labelled = stats.random_label(t, 0.3, seed=1)
    assert abs(labelled.agg(F.avg("label")).first()[0] - 0.3) < 0.05
    vec = VectorAssembler(inputCols=["_1", "_2", "_3"], outputCol="v").transform(t)
    s = stats.vector_summary(vec, "v").first()
    assert list(s["min"]) == [t.agg(F.min(c)).first()[0] for c in ("_1", "_2", "_3")]


def test_ordinal_encode_round_trip(spark):
    df = spark.createDataFrame([("x",), ("y",), ("y",), ("z",), ("z",)], "c string")
    enc, model = ml.ordinal_encode(df, ["c"])
    index = {r["c"]: r["c_index"] for r in enc.distinct().collect()}
    assert index == {"y": 0.0, "z": 1.0, "x": 2.0}
    back = ml.ordinal_decode(enc, model, "c")
    assert back.filter(F.col("c") != F.col("c_label")).count() == 0


def test_keyed_state_equals_running_count(spark, small_dir, tmp_out):
    from pyspark.sql.streaming.state import GroupState

    def fold(key, batches, state: GroupState):
        total = state.get[0] if state.exists else 0
        for b in batches:
            total += len(b)
        state.update((total,))
        yield pd.DataFrame({"word": [key[0]], "count": [total]})

    msgs = decode_messages(message_log_stream(spark, f"{small_dir}/book_messages.parquet"))
    words = msgs.select(F.explode(F.split("text", " ", -1)).alias("word"))
    counted = stream_ops.keyed_state(words, ["word"], fold, "word string, count long", "total long")
    out, cp = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "cp")
    sinks.run(sinks.updates_by_batch(counted, out, cp))
    got = sinks.read_last_emitted(spark, out, ["word"])
    batch = spark.read.parquet(f"{small_dir}/book_messages.parquet")
    want = stream_ops.running_word_count(decode_messages(batch))
    assert spark_rows(got) == spark_rows(want)


def test_per_batch_transform(spark, small_dir, tmp_out):
    msgs = decode_messages(message_log_stream(spark, f"{small_dir}/book_messages.parquet"))
    out, cp = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "cp")
    sinks.run(sinks.per_batch(msgs, lambda b: b.groupBy("topic").count(), out, cp))
    got = spark.read.parquet(out).groupBy("topic").agg(F.sum("count").alias("count"))
    want = spark.read.parquet(f"{small_dir}/book_messages.parquet").groupBy("topic").count()
    assert spark_rows(got) == spark_rows(want)
