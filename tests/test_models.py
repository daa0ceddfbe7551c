import math
import os
import shutil

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows
from tidewater.operators import ml
from tidewater.plans import models
from tidewater.streaming.sources import decode_messages


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (models.price_regression_metrics, models.PRICE_REGRESSION_METRICS_SQL),
    (models.classifier_metrics, models.CLASSIFIER_METRICS_SQL),
], ids=["price_regression_metrics", "classifier_metrics"])
def test_metric_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same_rows(job(spark, d), d, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_hashing_tf_counts(spark, request, which):
    d = request.getfixturevalue(which)
    got = models.text_hashing_tf(spark, d)
    assert_same_rows(got.drop("buckets"), d, models.TEXT_HASHING_TF_SQL)
    assert got.filter((F.col("buckets") > F.col("distinct_tokens")) | (F.col("term_total") != F.col("tokens"))).count() == 0


def test_hashing_laws_hold_for_mllib_vectors_too(spark, small_dir):
    texts = spark.read.parquet(f"{small_dir}/labelled_texts.parquet")
    tokens = ml.text_tokenizer("text").transform(texts)
    vectors = HashingTF(inputCol="tokens", outputCol="v", numFeatures=ml.NUM_TERM_BUCKETS).transform(tokens)
    ours = {r["text_id"]: r for r in models.text_hashing_tf(spark, small_dir).collect()}
    for row in vectors.select("text_id", "tokens", "v").collect():
        mine = ours[row["text_id"]]
        assert float(row["v"].values.sum()) == len(row["tokens"]) == mine["tokens"] == mine["term_total"]
        assert len(row["v"].indices) <= mine["distinct_tokens"] and mine["buckets"] <= mine["distinct_tokens"]


def test_auc_matches_evaluator(spark, mid_dir):
    texts = spark.read.parquet(f"{mid_dir}/labelled_texts.parquet").filter(F.col("label").isNotNull())
    scored = texts.select("label", F.length("text").cast("double").alias("score"))
    ours = models.classifier_metrics(spark, mid_dir).first()["auc"]
    assert math.isclose(ours, ml.auc_by_evaluator(scored, "label", "score"), rel_tol=1e-9)


def test_auc_with_ties_and_one_class(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (0.0, 1.0, 0.0), (1.0, 2.0, 1.0), (0.0, 0.0, 0.0)],
                               "label double, score double, prediction double")
    row = ml.auc_and_accuracy(df, "label", "score", "prediction").first()
    assert row["auc"] == pytest.approx((0.5 + 1 + 1 + 1) / 4) and row["accuracy"] == 1.0
    one = ml.auc_and_accuracy(df.filter("label = 1.0"), "label", "score", "prediction").first()
    assert one["auc"] is None and one["positives"] == 2


def test_auc_equals_comparing_all_pairs(spark):
    rows = [(float(i % 3 == 0), None if i % 17 == 0 else float(i * 37 % 23), 1.0) for i in range(200)] + [(None, 5.0, 1.0)]
    row = ml.auc_and_accuracy(spark.createDataFrame(rows, "label double, score double, prediction double"),
                              "label", "score", "prediction").first()
    good, bad = ([-math.inf if score is None else score for label, score, _ in rows if label == wanted] for wanted in (1.0, 0.0))
    pairs = sum((p > q) + 0.5 * (p == q) for p in good for q in bad) / len(good) / len(bad)
    assert (row["n"], row["positives"]) == (200, len(good)) and math.isclose(row["auc"], pairs, rel_tol=1e-9)
    empty = ml.auc_and_accuracy(spark.createDataFrame([], "label double, score double, prediction double"),
                                "label", "score", "prediction").first()
    assert tuple(empty) == (0, 0, None, None)


def test_random_split_law(spark, mid_dir):
    split = models.labelled_random_split(spark, mid_dir)
    n = split.count()
    train = split.filter("split = 'train'").count()
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n)
    assert split.select("text_id").distinct().count() == n
    again = models.labelled_random_split(spark, mid_dir)
    assert split.exceptAll(again).count() == 0


def test_text_classifier_quality(spark, mid_dir, tmp_out):
    scored = models.text_classifier_job(spark, mid_dir, model_dir=f"{tmp_out}/model")
    texts = spark.read.parquet(f"{mid_dir}/labelled_texts.parquet")
    assert scored.count() == texts.count()
    labelled = scored.join(texts.filter(F.col("label").isNotNull()).select("text_id", "label"), "text_id")
    acc = labelled.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    auc = ml.auc_by_evaluator(labelled, "label", "probability")
    assert acc >= 0.8 and auc >= 0.8
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_price_model_beats_mean(spark, mid_dir, tmp_out):
    row = models.car_price_model(spark, mid_dir, model_dir=f"{tmp_out}/m").first()
    clean = duck_rows(mid_dir, f"SELECT count(*) FROM {models.cars._CLEAN_SQL}")[0][0]
    assert row["n_train"] + row["n_test"] == clean
    assert row["rmse"] < row["baseline_rmse"]


def test_tuning_chooses_lowest(spark, small_dir):
    for job, metric in ((models.car_price_holdout_tuning, "validation_rmse"),
                        (models.car_price_cross_validation, "mean_rmse")):
        rows = job(spark, small_dir).collect()
        assert sorted(r["num_trees"] for r in rows) == [5, 10]
        chosen = [r for r in rows if r["chosen"]]
        assert len(chosen) == 1 and chosen[0][metric] == min(r[metric] for r in rows)


def test_saved_model_scores_identically(spark, small_dir, tmp_out):
    scored = models.car_model_save_and_score(spark, small_dir, model_dir=f"{tmp_out}/saved")
    assert scored.count() > 0 and scored.filter(~F.col("same")).count() == 0


def test_classifier_scores_after_observed_metrics(spark, small_dir, tmp_out):
    from pyspark.sql import Observation
    obs = Observation("rows")
    spark.range(3).observe(obs, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert obs.get["n"] == 3
    scored = models.text_classifier_job(spark, small_dir, model_dir=f"{tmp_out}/model")
    assert scored.count() > 0


def test_messages_are_scored_once_as_the_saved_model_does(spark, odd_dir, tmp_out):
    from test_streams import land_in_chunks
    landing, model = os.path.join(tmp_out, "landing"), os.path.join(tmp_out, "model")
    os.makedirs(landing)
    files = land_in_chunks(odd_dir, os.path.join(tmp_out, "staging"))
    run = dict(source=landing, out=os.path.join(tmp_out, "out"), checkpoint=os.path.join(tmp_out, "cp"), max_files=1, model_dir=model)
    models.text_classifier_job(spark, odd_dir, model_dir=model)
    for i, path in enumerate(reversed(files)):
        os.utime(shutil.copy(path, landing), (1_000_000 + i, 1_000_000 + i))
        if i == 2:
            models.message_stream_scoring(spark, odd_dir, **run)
    scored = models.message_stream_scoring(spark, odd_dir, **run)
    log = decode_messages(spark.read.parquet(f"{odd_dir}/book_messages.parquet"))
    direct = ml.load_model(model).transform(log).select(
        "topic", "partition", "offset", vector_to_array("probability")[1].alias("want"), F.lower("text").alias("text"))
    both = scored.join(direct, ["topic", "partition", "offset"])
    assert scored.count() == log.count() == both.where("probability = want AND prediction = CAST(want > 0.5 AS DOUBLE)").count()
    assert both.groupBy("text").agg(F.count_distinct("probability").alias("n")).where("n > 1").isEmpty()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_clean_listing_gets_an_expected_price(spark, request, which):
    d = request.getfixturevalue(which)
    found = models.car_bargain_finder(spark, d).cache()
    names = "manufacturer_name, model_name, year_produced, odometer_value, price_usd"
    assert_same_rows(found.selectExpr(*names.split(", ")), d, f"SELECT {names} FROM {models.cars._CLEAN_SQL}")
    row = found.agg(F.count_if(F.col("expected_price").isNull()), F.sqrt(F.avg(F.col("saving") ** 2)), F.stddev("price_usd")).first()
    assert row[0] == 0 and row[1] < row[2]


def test_out_of_fold_models_have_not_seen_the_row_or_its_copies(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor
    # a tree that knows a row gives its label back, and no two rows share a label
    rows = spark.createDataFrame([(float(i), float(i * i)) for i in range(60)] * 2, "x double, y double")
    tree = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"),
                            DecisionTreeRegressor(labelCol="y", maxDepth=10, maxBins=64)])
    assert ml.rmse(tree.fit(rows).transform(rows), "y") == 0
    found = ml.predict_out_of_fold(tree, rows).collect()
    assert len(found) == 120 and not any(row["prediction"] == row["y"] for row in found)
    assert len({(row["x"], row["prediction"]) for row in found}) == 60


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_flower_classes(spark, request, which, tmp_out):
    d = request.getfixturevalue(which)
    got = models.flower_classifier_job(spark, d, report_dir=f"{tmp_out}/report").cache()
    n, right, held = got.agg(F.count_distinct("row_index"), F.avg((F.col("target") == F.col("prediction")).cast("int")),
                             F.avg(F.col("held_out").cast("int"))).first()
    flowers = spark.read.parquet(f"{d}/flowers.parquet")
    assert n == got.count() == flowers.count() and right >= 0.9 and abs(held - 0.2) < 4 * math.sqrt(0.16 / n)
    assert spark.read.json(f"{tmp_out}/report").first()["accuracy"] >= 0.85
    values = [f"coalesce(CAST({c} AS STRING), 'null') AS {c}" for c in models.flowers.MEASUREMENTS]
    same = got.join(flowers.selectExpr("row_index", *values), "row_index").groupBy(*models.flowers.MEASUREMENTS)
    assert same.agg(F.count_distinct("prediction").alias("n")).where("n > 1").isEmpty()
