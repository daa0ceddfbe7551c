import os

import pytest
from pyspark.sql import functions as F

from tidewater.llm import quality, toxicity
from tidewater.llm.features import text_buckets
from tidewater.session import read_table


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("job,label,least", [(quality.document_quality, "quality", 0.95),
                                              (toxicity.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, large_dir, job, label, least):
    scored = job(spark, large_dir)
    assert scored.count() == read_table(spark, large_dir, "documents").count()
    held_out = scored.where("held_out").join(read_table(spark, large_dir, "labels"), "doc_id").where(F.col(label).isNotNull())
    right, score = held_out.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.min("score")).first()
    assert right >= least and score >= 0


@pytest.mark.parametrize("fit", [quality.fit_quality, toxicity.fit_toxicity])
def test_odd_rows_and_missing_labels(spark, fit):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 2.0), (2, "", 2.0), (3, "word " * 300_000, 3.0), (None, "x", None)],
                                 "doc_id long, text string, score double")
    none = spark.createDataFrame([(1, None, None), (9, 1, 1)], "doc_id long, quality int, toxic int")
    for documents in (docs, docs.limit(0)):
        scores = [row[0] for row in documents.select(fit(documents, none).score(F.col("text"))).collect()]
        assert len(scores) == documents.count() and all(0 <= score <= 1 for score in scores)


def test_buckets_ignore_case_and_spacing():
    assert text_buckets("The  cat\nsat").tolist() == text_buckets("the cat sat").tolist()
    assert len(text_buckets("the cat sat")) == 5
    assert len(text_buckets(None)) == len(text_buckets(" \n")) == 0
    assert set(text_buckets("walking", (4,))) & set(text_buckets("walked", (4,)))
