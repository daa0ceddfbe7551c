"""Values that jobs must keep or treat exactly: padding, odd folder names, ties and missing columns."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from tidewater.functions import text
from tidewater.operators import profile
from tidewater.plans import cars, chess, hr, messages, models


def test_one_line_feed_is_removed_and_letters_are_single(spark):
    rows = spark.createDataFrame([("a\n\n",), ("a\n",), ("İstanbul",)], "v string")
    got = rows.select(text.strip_line_end("v"), text.first_letter("v")).collect()
    assert [r[0] for r in got] == ["a\n", "a", "İstanbul"] and [r[1] for r in got] == ["a", "a", "i"]


def test_null_counts_as_one_value(spark):
    rows = spark.createDataFrame([("a", "x"), (None, "y")], "with_null string, full string")
    assert dict(map(tuple, profile.string_cardinality(rows).collect())) == {"with_null": 2, "full": 2}


@pytest.mark.parametrize("accuracy", [20, 100_000])
def test_quartiles_of_a_column_with_one_common_value(spark, accuracy):
    values = np.concatenate([np.full(500, 3.0), np.random.default_rng(0).normal(3, 2, 501).round(2)])
    rows = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(5)
    got = profile.exact_quantiles(rows, "v", accuracy=accuracy).first()
    assert np.allclose(list(got), np.quantile(values, [0.25, 0.5, 0.75]))


def test_quantile_ranges_are_narrowed_until_they_are_small(spark):
    random = np.random.default_rng(1)
    columns = {"normal": random.normal(0, 1, 5000), "tied": random.integers(0, 4, 5000).astype(float),
               "ends": np.where(random.random(5000) < 0.4, -np.inf, np.where(random.random(5000) < 0.5, np.inf, random.random(5000)))}
    rows = spark.createDataFrame(list(zip(*[map(float, column) for column in columns.values()])), ", ".join(f"{c} double" for c in columns))
    probs = (0.0, 0.3, 0.5, 0.77, 1.0)
    got = profile.exact_quantiles_of(rows, {c: F.col(c) for c in columns}, probs, accuracy=100, max_held=50)
    for row in got.collect():
        values = np.sort(columns[row["column"]])
        for p, found in zip(probs, row[1:]):
            low, high = values[int(p * 4999)], values[min(int(p * 4999) + 1, 4999)]
            assert np.isclose(found, low if low == high else low + (high - low) * (p * 4999 % 1))


def write(spark, rows, schema, folder, name, parts=1):
    spark.createDataFrame(rows, schema).repartition(parts).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_split_does_not_depend_on_files(spark, tmp_out):
    rows = [(i, "t", 1.0) for i in range(300)]
    for name, parts in (("one", 1), ("many", 7)):
        write(spark, rows, "text_id long, text string, label double", os.path.join(tmp_out, name), "labelled_texts", parts)
    one, many = (spark_rows(models.labelled_random_split(spark, os.path.join(tmp_out, name))) for name in ("one", "many"))
    assert one == many and 200 < sum(row[1] == "train" for row in one) < 280


def test_a_column_without_values_stays_null(spark, tmp_out):
    rows = [tuple(None if c == "up_counter" else "4" for c in cars.COLUMNS) for _ in range(3)]
    write(spark, rows, ", ".join(f"{c} string" for c in cars.COLUMNS), tmp_out, "car_listings")
    got = cars.car_impute_numbers(spark, tmp_out).first()
    assert got["up_counter"] is None and got["price_usd"] == 4.0


def test_folder_names_do_not_change_values(spark, small_dir, tmp_out):
    games = spark.read.parquet(f"{small_dir}/chess_games.parquet").limit(60)
    odd = F.element_at(F.array(*map(F.lit, ("", "01", "1", " mate"))), (F.col("turns") % 4 + 1).cast("int"))
    games.withColumn("victory_status", odd).write.parquet(f"{tmp_out}/chess_games.parquet")
    assert spark_rows(chess.columnar_round_trip(spark, tmp_out)) == spark_rows(spark.read.parquet(f"{tmp_out}/chess_games.parquet"))


def test_loaded_tables_keep_padding(spark, small_dir, tmp_out):
    people = spark.read.parquet(f"{small_dir}/employees.parquet")
    people.withColumn("family_name", F.concat(F.lit(" "), "family_name", F.lit("  "))).write.parquet(f"{tmp_out}/employees.parquet")
    spark.read.parquet(f"{small_dir}/salaries.parquet").write.parquet(f"{tmp_out}/salaries.parquet")
    hr.hr_tables_load(spark, tmp_out, database="padded").collect()
    want = spark.read.parquet(f"{tmp_out}/employees.parquet").select(*hr.EMPLOYEE_SCHEMA.names)
    assert spark_rows(spark.table("padded.employee")) == spark_rows(want)


def test_large_files_fill_several_partitions(spark, small_dir, tmp_out):
    messages.publish_lines(spark, small_dir, f"{tmp_out}/topic", lines_per_partition=30)
    assert spark.read.parquet(f"{tmp_out}/topic").select("partition").distinct().count() > 4
