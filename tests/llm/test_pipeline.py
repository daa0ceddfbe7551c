import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect_on_what_came_before(spark, mid_dir):
    start = docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, mid_dir), name)
        assert docs.columns == start.columns
        kept[name] = docs.count()
    assert start.count() > kept["quality"] > kept["toxicity"] > kept["near_copies"] == kept["personal_data"]
    assert docs.where(F.col("text").rlike("[a-z0-9]@[a-z0-9]+[.][a-z]")).count() == 0
    name, pack = corpus_pipeline.STAGES[-1]
    assert pack(spark, docs, mid_dir).select("doc_id").distinct().count() == kept["personal_data"]


def test_near_copies_with_repeated_rows_and_null_ids(spark):
    texts = {"a": "one two three four five", "b": "red green blue black white", "c": "north east south west up"}
    rows = [(1, texts["a"]), (1, texts["a"]), (2, texts["a"]), (None, texts["a"]), (None, texts["b"]), (None, texts["b"]), (3, texts["c"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, texts["a"]), (3, texts["c"]), (None, texts["b"])]
