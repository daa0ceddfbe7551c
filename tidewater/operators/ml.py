"""Machine-learning building blocks on MLlib: feature pipelines, models, tuning and metrics.

Fitting runs as distributed MLlib jobs; only fitted parameters (category labels,
scaler statistics, trees, coefficients) come back to the driver, never rows.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (HashingTF, Imputer, IndexToString, OneHotEncoder, PolynomialExpansion, RegexTokenizer,
                                StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed term space of the text models.
NUM_TERM_BUCKETS = 262144


def assemble_vector(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    """Numeric, boolean and vector columns packed into one vector (rows with nulls are kept as NaN)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep")


def price_pipeline(numeric: Sequence[str], flags: Sequence[str], ordinal: Sequence[str], one_hot: Sequence[str],
                   label: str, max_bins: int, num_trees: int = 20, seed: int = 42, degree: int = 3) -> Pipeline:
    """Eight stages: assemble numbers, expand to monomials, scale, index ordinal and one-hot
    categories, one-hot encode, assemble all features, random-forest regression.

    Indexers keep categories unseen at fit time (they get an extra index), so scoring
    new listings never fails.
    """
    stages = [
        VectorAssembler(inputCols=list(numeric), outputCol="numbers", handleInvalid="keep"),
        PolynomialExpansion(degree=degree, inputCol="numbers", outputCol="monomials"),
        StandardScaler(withMean=True, withStd=True, inputCol="monomials", outputCol="scaled"),
        StringIndexer(inputCols=list(ordinal), outputCols=[f"{c}_index" for c in ordinal],
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        StringIndexer(inputCols=list(one_hot), outputCols=[f"{c}_code" for c in one_hot],
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_code" for c in one_hot], outputCols=[f"{c}_vector" for c in one_hot],
                      dropLast=True, handleInvalid="keep"),
        VectorAssembler(inputCols=["scaled", *flags, *[f"{c}_index" for c in ordinal],
                                   *[f"{c}_vector" for c in one_hot]], outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=num_trees, maxBins=max_bins,
                              seed=seed),
    ]
    return Pipeline(stages=stages)


def forest_stage(pipeline: Pipeline) -> RandomForestRegressor:
    return pipeline.getStages()[-1]


def regression_report(preds: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: rows, RMSE, explained variance (mean of (prediction - mean label)^2) and MAE.

    One aggregate pass; the mean label enters through the expanded square
    E[(p - m)^2] = E[p^2] - 2 m E[p] + m^2.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = preds.agg(F.count("*").alias("n"), F.avg((y - p) ** 2).alias("mse"), F.avg(F.abs(y - p)).alias("mae"),
                    F.avg(y).alias("m"), F.avg(p).alias("ep"), F.avg(p * p).alias("ep2"))
    return agg.select("n", F.sqrt("mse").alias("rmse"),
                      (F.col("ep2") - 2 * F.col("m") * F.col("ep") + F.col("m") ** 2).alias("explained_variance"),
                      "mae")


def rmse(preds: DataFrame, label: str, prediction: str = "prediction") -> float:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse").evaluate(preds)


def _scores(pipeline: Pipeline, candidates: Sequence[dict], fit_part: DataFrame, check_part: DataFrame, label: str,
            parallelism: int) -> list[float]:
    """RMSE on ``check_part`` of each candidate fitted on ``fit_part``; all share the features fitted there."""
    *features, estimator = pipeline.getStages()
    prepare = Pipeline(stages=features).fit(fit_part)
    column = estimator.getFeaturesCol()
    fitted_on, checked_on = (prepare.transform(part).select(column, label).persist() for part in (fit_part, check_part))
    try:
        with ThreadPool(parallelism) as pool:
            return pool.map(lambda params: rmse(estimator.fit(fitted_on, params).transform(checked_on), label), candidates)
    finally:
        fitted_on.unpersist()
        checked_on.unpersist()


def _refitted(pipeline: Pipeline, candidates: Sequence[dict], scores: Sequence[float], train: DataFrame) -> PipelineModel:
    return pipeline.fit(train, candidates[min(range(len(scores)), key=scores.__getitem__)])


def tune_holdout(pipeline: Pipeline, candidates: Sequence[dict], train: DataFrame, label: str, ratio: float = 0.8,
                 seed: int = 42, parallelism: int = 2) -> tuple[list[float], PipelineModel]:
    """RMSE of each candidate on a seeded part of train, and the best one refitted on all of train.

    Each candidate is fitted on the other ``ratio`` of train. Candidates set parameters of the last stage; the
    stages before it are fitted once. On a tie the first candidate wins.
    """
    fit_part, check_part = train.randomSplit([ratio, 1 - ratio], seed)
    scores = _scores(pipeline, candidates, fit_part, check_part, label, parallelism)
    return scores, _refitted(pipeline, candidates, scores, train)


def tune_cross_validate(pipeline: Pipeline, candidates: Sequence[dict], train: DataFrame, label: str, folds: int = 3,
                        seed: int = 42, parallelism: int = 2) -> tuple[list[float], PipelineModel]:
    """Mean RMSE of each candidate over ``folds`` seeded folds, and the best one refitted on all of train.

    The stages before the last are fitted once per fold and shared by all candidates (see :func:`tune_holdout`).
    """
    dealt = train.withColumn("_fold", F.floor(F.rand(seed) * folds)).persist()
    try:
        per_fold = [_scores(pipeline, candidates, dealt.where(F.col("_fold") != fold), dealt.where(F.col("_fold") == fold),
                            label, parallelism) for fold in range(folds)]
    finally:
        dealt.unpersist()
    scores = [sum(column) / folds for column in zip(*per_fold)]
    return scores, _refitted(pipeline, candidates, scores, train)


def tree_grid(pipeline: Pipeline, trees: Sequence[int]) -> list[dict]:
    return [{forest_stage(pipeline).numTrees: number} for number in trees]


def predict_out_of_fold(pipeline: Pipeline, rows: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """``rows`` with a ``prediction`` by a model that has seen neither the row nor an equal one.

    A hash of the whole row deals it to one of ``folds`` folds; each fold is scored by a model fitted on the others.
    """
    columns = rows.columns
    dealt = rows.withColumn("_fold", F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(folds))).persist()
    try:
        models = [pipeline.fit(dealt.where(F.col("_fold") != fold)) for fold in range(folds)]
    finally:
        dealt.unpersist()
    scored = [model.transform(dealt.where(F.col("_fold") == fold)).select(*columns, "prediction")
              for fold, model in enumerate(models)]
    return functools.reduce(DataFrame.unionByName, scored)


def class_pipeline(numeric: Sequence[str], label: str, num_trees: int = 20, seed: int = 42) -> Pipeline:
    """Fill missing numbers (null or NaN) with the column's median and classify by a random forest.

    Any values may serve as classes; the prediction is a place in the labels of the third stage.
    """
    index = StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="alphabetAsc", handleInvalid="keep")
    filled = [f"{name}_filled" for name in numeric]
    return Pipeline(stages=[
        Imputer(inputCols=list(numeric), outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="features"),
        index,
        RandomForestClassifier(featuresCol="features", labelCol="label_index", numTrees=num_trees, seed=seed),
    ])


def text_tokenizer(text: str, out: str = "tokens") -> RegexTokenizer:
    """Lower-case and split on runs of white space; no empty tokens."""
    return RegexTokenizer(inputCol=text, outputCol=out, pattern=r"\s+", gaps=True, toLowercase=True,
                          minTokenLength=1)


def text_classifier(text: str, label: str, buckets: int = NUM_TERM_BUCKETS, max_iter: int = 10,
                    reg: float = 0.001) -> Pipeline:
    """Tokenize, hash term counts, logistic regression."""
    return Pipeline(stages=[
        text_tokenizer(text),
        HashingTF(inputCol="tokens", outputCol="terms", numFeatures=buckets),
        LogisticRegression(featuresCol="terms", labelCol=label, maxIter=max_iter, regParam=reg),
    ])


def term_bucket(token: Column, buckets: int = NUM_TERM_BUCKETS) -> Column:
    """A fixed bucket per token: SQL ``hash`` (32-bit Murmur3) taken non-negatively modulo ``buckets``."""
    return F.pmod(F.hash(token), F.lit(buckets))


def auc_and_accuracy(scored: DataFrame, label: str, score: str, prediction: str) -> DataFrame:
    """One row: n, positives, exact ROC AUC (null when a class is empty) and accuracy.

    Ties count one half; rows without a label are skipped and a null score ranks below all others.
    Scores are ordered over all tasks, so the number of distinct ones may grow with the table.
    """
    labelled = scored.where(F.col(label).isNotNull())
    positive = F.col(label) == 1.0
    totals = labelled.agg(F.count("*").alias("n"), F.count_if(positive).alias("positives"),
                          (F.count_if(F.col(prediction) == F.col(label)) / F.nullif(F.count("*"), F.lit(0))).alias("accuracy"))
    counts = totals.first()
    auc = None
    if 0 < counts["positives"] < counts["n"]:
        ranked = labelled.select(positive.cast("double").alias("label"),
                                 F.coalesce(F.col(score).cast("double"), F.lit(float("-inf"))).alias("score"))
        auc = auc_by_evaluator(ranked, "label", "score")
    return labelled.sparkSession.createDataFrame([(counts["n"], counts["positives"], auc, counts["accuracy"])],
                                                 "n bigint, positives bigint, auc double, accuracy double")


def auc_by_evaluator(scored: DataFrame, label: str, score: str) -> float:
    """MLlib's exact (unbinned) area under the ROC curve."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC",
                                         numBins=0).evaluate(scored)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def ordinal_encode(df: DataFrame, cols: Sequence[str], suffix: str = "_index"):
    """Index categories by falling frequency (ties by value); returns (encoded frame, fitted indexer)."""
    model = StringIndexer(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                          stringOrderType="frequencyDesc", handleInvalid="keep").fit(df)
    return model.transform(df), model


def ordinal_decode(df: DataFrame, model, col: str, suffix: str = "_index", out_suffix: str = "_label") -> DataFrame:
    """Map an index column back to its category with the fitted indexer's labels."""
    i = model.getInputCols().index(col)
    return IndexToString(inputCol=col + suffix, outputCol=col + out_suffix,
                         labels=model.labelsArray[i]).transform(df)
