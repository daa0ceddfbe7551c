"""Model jobs: the used-car price regression and the labelled-text classifier.

Training sets are cached around fitting (MLlib passes over them many times); the
cache is released when the job ends.
"""

from __future__ import annotations

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ml
from tidewater.plans import cars, flowers
from tidewater.session import read_table, work_path
from tidewater.streaming import sinks
from tidewater.streaming.sources import decode_messages, message_log_stream

log = logging.getLogger(__name__)

#: Numeric features of the price model (price_usd is the label; model_name is unused).
PRICE_NUMERIC = ["odometer_value", "year_produced", "engine_capacity", "number_of_photos", "up_counter",
                 "duration_listed"]
PRICE_LABEL = "price_usd"
SPLIT_WEIGHTS = (0.8, 0.2)
SEED = 42
TREE_CANDIDATES = (5, 10)


def clean_price_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean listings with the label as double."""
    clean = cars.clean_listings(cars.raw_listings(spark, table_dir))
    return clean.withColumn(PRICE_LABEL, F.col(PRICE_LABEL).cast("double"))


def train_test(spark: SparkSession, table_dir: str, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Seeded 80/20 split of the clean listings."""
    train, test = clean_price_rows(spark, table_dir).randomSplit(list(SPLIT_WEIGHTS), seed)
    return train, test


def enough_bins(rows: DataFrame, categorical) -> int:
    """Tree bins covering the largest number of categories of any indexed column (at least 32)."""
    counts = rows.agg(*[F.count_distinct(c).alias(c) for c in categorical]).first()
    return max([32] + [int(counts[c]) + 2 for c in categorical])


def price_pipeline_for(train: DataFrame, num_trees: int = 20):
    return ml.price_pipeline(PRICE_NUMERIC, cars.FLAG_COLUMNS, cars.ORDINAL_COLUMNS, cars.ONE_HOT_COLUMNS,
                             PRICE_LABEL, enough_bins(train, cars.ORDINAL_COLUMNS), num_trees, SEED)


def car_price_model(spark: SparkSession, table_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the eight-stage price regression on train, score test, report errors, save the model."""
    train, test = train_test(spark, table_dir)
    train = train.cache()
    try:
        model = price_pipeline_for(train).fit(train)
        ml.save_model(model, model_dir or work_path(spark, "car_price_model"))
        n_train, train_mean = train.agg(F.count("*"), F.avg(PRICE_LABEL)).first()
    finally:
        train.unpersist()
    scored = model.transform(test).select(PRICE_LABEL, "prediction")
    y, p = F.col(PRICE_LABEL), F.col("prediction")
    report = scored.agg(
        F.count("*").alias("n_test"), F.sqrt(F.avg((y - p) ** 2)).alias("rmse"),
        F.sqrt(F.avg((y - F.lit(train_mean)) ** 2)).alias("baseline_rmse"),
        F.avg(y).alias("m"), F.avg(p).alias("ep"), F.avg(p * p).alias("ep2"))
    return report.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "rmse", "baseline_rmse",
                         (F.col("ep2") - 2 * F.col("m") * F.col("ep") + F.col("m") ** 2).alias("explained_variance"))


def _candidates(spark: SparkSession, metrics, name: str) -> DataFrame:
    """Rows (num_trees, metric, chosen): the lowest metric wins, ties to fewer trees."""
    rows = sorted(zip(TREE_CANDIDATES, metrics), key=lambda r: (r[1], r[0]))
    best = rows[0][0]
    return spark.createDataFrame([(t, float(m), t == best) for t, m in zip(TREE_CANDIDATES, metrics)],
                                 f"num_trees int, {name} double, chosen boolean")


def car_price_holdout_tuning(spark: SparkSession, table_dir: str) -> DataFrame:
    """Choose 5 or 10 trees by RMSE on one seeded validation split of train; refit the winner on train."""
    train, _ = train_test(spark, table_dir)
    train = train.cache()
    try:
        pipeline = price_pipeline_for(train)
        errors, _ = ml.tune_holdout(pipeline, ml.tree_grid(pipeline, TREE_CANDIDATES), train, PRICE_LABEL,
                                    SPLIT_WEIGHTS[0], SEED)
    finally:
        train.unpersist()
    return _candidates(spark, errors, "validation_rmse")


def car_price_cross_validation(spark: SparkSession, table_dir: str, folds: int = 3) -> DataFrame:
    """Choose the number of trees by mean RMSE over k seeded folds of train."""
    train, _ = train_test(spark, table_dir)
    train = train.cache()
    try:
        pipeline = price_pipeline_for(train)
        errors, _ = ml.tune_cross_validate(pipeline, ml.tree_grid(pipeline, TREE_CANDIDATES), train, PRICE_LABEL,
                                           folds, SEED)
    finally:
        train.unpersist()
    return _candidates(spark, errors, "mean_rmse")


def car_model_save_and_score(spark: SparkSession, table_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the price model, load it back as a new job would, and score the test listings.

    Each scored listing carries the prediction of the fitted model and of the reloaded
    one; ``same`` says whether they agree exactly. The fitted model's predictions are
    written as a table first, which also cuts the lineage between the two scorings.
    """
    train, test = train_test(spark, table_dir)
    path = model_dir or work_path(spark, "car_price_model_saved")
    train = train.cache()
    try:
        fitted = price_pipeline_for(train).fit(train)
    finally:
        train.unpersist()
    ml.save_model(fitted, path)
    reloaded = ml.load_model(path)
    cols = test.columns
    first_path = work_path(spark, "car_price_fitted_predictions")
    (fitted.transform(test).select(*cols, F.col("prediction").alias("fitted_prediction"))
     .write.mode("errorifexists").parquet(first_path))
    # the reloaded model scores the stored predictions table, so the two eight-stage
    # plans are never analysed as one
    first = spark.read.parquet(first_path)
    both = reloaded.transform(first).select(*cols, "fitted_prediction",
                                            F.col("prediction").alias("reloaded_prediction"))
    return both.withColumn("same", F.col("fitted_prediction") == F.col("reloaded_prediction"))


def car_bargain_finder(spark: SparkSession, table_dir: str, folds: int = 3) -> DataFrame:
    """Every clean listing with the price that similar cars suggest, and what a buyer would save.

    The expected price comes from a model that has not seen the listing or a copy of it.
    """
    rows = clean_price_rows(spark, table_dir)
    priced = ml.predict_out_of_fold(price_pipeline_for(rows), rows, folds, SEED)
    return priced.select("manufacturer_name", "model_name", "year_produced", "odometer_value",
                         F.col(PRICE_LABEL).cast("int").alias(PRICE_LABEL), F.col("prediction").alias("expected_price"),
                         (F.col("prediction") - F.col(PRICE_LABEL)).alias("saving"))


def flower_classifier_job(spark: SparkSession, table_dir: str, model_dir: str | None = None,
                          report_dir: str | None = None) -> DataFrame:
    """Fit a forest that tells a flower's class from its measurements, save it, and classify every flower.

    A hash of the row number and the seed holds out a fifth of the flowers, whatever order they lie in. The share of
    them that is classified correctly is logged and written to ``report_dir``.
    """
    part = F.pmod(F.xxhash64("row_index", F.lit(SEED)), F.lit(1 << 32)) / (1 << 32)
    rows = read_table(spark, table_dir, "flowers").select("row_index", *flowers.MEASUREMENTS, "target",
                                                          (part < SPLIT_WEIGHTS[1]).alias("held_out"))
    path = model_dir or work_path(spark, "flower_classifier")
    ml.save_model(ml.class_pipeline(flowers.MEASUREMENTS, "target", seed=SEED).fit(rows.where("NOT held_out")), path)
    model = ml.load_model(path)
    classes = F.array(*map(F.lit, model.stages[2].labels))
    scored = model.transform(rows).select(
        "row_index", "target", "held_out", F.get(classes, F.col("prediction").cast("int")).cast("int").alias("prediction"))
    report = report_dir or work_path(spark, "flower_classifier_report")
    scored.where("held_out").agg(F.count("*").alias("flowers"), F.avg((F.col("prediction") == F.col("target")).cast("double"))
                                 .alias("accuracy")).write.json(report)
    log.info("accuracy on held-out flowers: %s", spark.read.json(report).first())
    return scored


PRICE_REGRESSION_METRICS_SQL = f"""
    SELECT count(*) AS n, sqrt(avg((price_usd - p) ^ 2)) AS rmse,
           avg((p - (SELECT avg(price_usd) FROM {cars._CLEAN_SQL})) ^ 2) AS explained_variance,
           avg(abs(price_usd - p)) AS mae
    FROM (SELECT price_usd, avg(price_usd) OVER (PARTITION BY year_produced) AS p FROM {cars._CLEAN_SQL})"""


def price_regression_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Errors of a fixed predictor: the mean clean price of listings from the same year.

    The per-year means are one grouped aggregate (one row per year) joined back to the
    listings.
    """
    clean = clean_price_rows(spark, table_dir).select("year_produced", PRICE_LABEL)
    by_year = clean.groupBy("year_produced").agg(F.avg(PRICE_LABEL).alias("prediction"))
    return ml.regression_report(clean.join(by_year, "year_produced"), PRICE_LABEL, "prediction")


# ----------------------------------------------------------------------------- text

def _texts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "labelled_texts")


def save_text_classifier(spark: SparkSession, table_dir: str, path: str) -> None:
    """Fit the bag-of-words classifier on the labelled texts and save it."""
    train = _texts(spark, table_dir).filter(F.col("label").isNotNull()).cache()
    try:
        ml.save_model(ml.text_classifier("text", "label").fit(train), path)
    finally:
        train.unpersist()


def text_classifier_job(spark: SparkSession, table_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the bag-of-words classifier on labelled texts, save it, and score every text.

    Scoring uses the saved model as a scoring job would load it. (The in-memory fitted
    model also holds its training summary, which refers back to the session and is
    not needed to score.)
    """
    path = model_dir or work_path(spark, "text_classifier")
    save_text_classifier(spark, table_dir, path)
    scored = ml.load_model(path).transform(_texts(spark, table_dir))
    return scored.select("text_id", vector_to_array("probability")[1].alias("probability"), "prediction")


def message_stream_scoring(spark: SparkSession, table_dir: str, model_dir: str | None = None, source: str | None = None,
                           out: str | None = None, checkpoint: str | None = None, max_files: int | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """The saved text classifier's score of every message of the stream, each written once.

    ``model_dir`` names a saved model; without one it is fitted and saved first. Pass the same
    ``out`` and ``checkpoint`` to go on after a stop. Messages without a text are scored as blank ones.
    """
    if model_dir is None:
        model_dir = work_path(spark, "text_classifier")
        save_text_classifier(spark, table_dir, model_dir)
    log = source or f"{table_dir.rstrip('/')}/book_messages.parquet"
    messages = decode_messages(message_log_stream(spark, log, max_files)).select(
        "topic", "partition", "offset", F.coalesce("text", F.lit("")).alias("text"))
    probability = vector_to_array("probability")[1]
    scores = ml.load_model(model_dir).transform(messages).select(
        "topic", "partition", "offset", probability.alias("probability"),
        F.when(probability > 0.5, 1.0).otherwise(0.0).alias("prediction"))
    out = out or work_path(spark, "message_scores")
    sinks.run(sinks.append_by_batch(scores, out, checkpoint or work_path(spark, "message_scores_checkpoint"), trigger=trigger))
    return sinks.read_appended(spark, out, scores.schema)


TEXT_HASHING_TF_SQL = r"""
    SELECT text_id, CAST(len(t) AS INTEGER) AS tokens, CAST(len(list_distinct(t)) AS INTEGER) AS distinct_tokens,
           CAST(len(t) AS DOUBLE) AS term_total
    FROM (SELECT text_id, list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '') AS t
          FROM labelled_texts)"""


def text_hashing_tf(spark: SparkSession, table_dir: str, buckets: int = ml.NUM_TERM_BUCKETS) -> DataFrame:
    """Per text: tokens, distinct tokens, total of the hashed term counts and non-zero buckets.

    Each token goes to a fixed bucket (32-bit Murmur3 of the token modulo the number
    of buckets). The occurrences per text and bucket are the non-zero entries of its
    term vector; the term total is their sum and equals the token count.
    """
    tokens = F.filter(F.split(F.lower("text"), r"\s+"), lambda t: t != "")
    terms = _texts(spark, table_dir).select(
        "text_id", F.size(tokens).alias("tokens"), F.size(F.array_distinct(tokens)).alias("distinct_tokens"),
        F.transform(tokens, lambda t: ml.term_bucket(t, buckets)).alias("bucket_ids"))
    entries = F.array_distinct("bucket_ids")
    return terms.select("text_id", "tokens", "distinct_tokens", F.size("bucket_ids").cast("double").alias("term_total"),
                        F.size(entries).alias("buckets"))


CLASSIFIER_METRICS_SQL = """
    SELECT count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS positives,
           CASE WHEN count(*) FILTER (WHERE label = 1.0) > 0 AND count(*) FILTER (WHERE label <> 1.0) > 0 THEN
             (SELECT avg(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0.0 END)
              FROM (SELECT CAST(length(text) AS DOUBLE) AS s FROM labelled_texts WHERE label = 1.0) p,
                   (SELECT CAST(length(text) AS DOUBLE) AS s FROM labelled_texts
                    WHERE label IS NOT NULL AND label <> 1.0) q) END AS auc,
           avg(CASE WHEN (CASE WHEN length(text) > 60 THEN 1.0 ELSE 0.0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy
    FROM labelled_texts WHERE label IS NOT NULL"""


def classifier_metrics(spark: SparkSession, table_dir: str, threshold: float = 60.0) -> DataFrame:
    """AUC and accuracy of a fixed score (text length in code points) against the labels."""
    labelled = _texts(spark, table_dir).filter(F.col("label").isNotNull())
    score = F.length("text").cast("double")
    scored = labelled.select("label", score.alias("score"),
                             F.when(score > threshold, 1.0).otherwise(0.0).alias("prediction"))
    return ml.auc_and_accuracy(scored, "label", "score", "prediction")


def labelled_random_split(spark: SparkSession, table_dir: str, weights=SPLIT_WEIGHTS, seed: int = SEED) -> DataFrame:
    """Every text assigned to train or test at random with the given weights and seed.

    A hash of the id and the seed decides, so the split does not depend on how the files lie.
    """
    r = F.pmod(F.xxhash64("text_id", F.lit(seed)), F.lit(1 << 32)) / (1 << 32)
    return _texts(spark, table_dir).select(
        "text_id", F.when(r < weights[0] / sum(weights), "train").otherwise("test").alias("split"))
