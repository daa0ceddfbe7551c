import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import search, sharding


def test_top_k_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BATCH", 30)
    random = np.random.default_rng(2)
    matrix = random.integers(-300, 300, (400, 8)).astype(float)
    matrix[50:200] = matrix[50]  # a common vector: most of its best scores tie
    rows = [(i, row.tolist()) for i, row in enumerate(matrix)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, []), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = search.top_k(table.where("id % 5 = 0"), table, 4).collect()
    want = []
    for query in range(0, 400, 5):
        scores = {i: int(matrix[i] @ matrix[query]) for i in range(400) if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:4]
        want += [(query, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found)) == want


def test_top_k_with_few_candidates_or_none(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (2, [3.0, 4.0])], "id long, vector array<double>")
    found = sorted(map(tuple, search.top_k(table.where("id = 1"), table, 5).collect()))
    assert found == [(1, 1, 2, 11), (1, 2, 2, 11)]
    assert search.top_k(table.limit(0), table).count() == search.top_k(table, table.limit(0)).count() == 0


def test_shards_hold_every_row_once_in_random_order(spark, tmp_out):
    rows = [(i % 400, None if i % 7 == 0 else "same text", i) for i in range(1003)]
    spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(3).write.parquet(f"{tmp_out}/docs")
    docs = spark.read.parquet(f"{tmp_out}/docs")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1

    def deal():
        return sharding.shuffled_shards(docs, 4, size, seed=3, bucket_bytes=1000).collect()

    found = deal()
    assert sorted((r["doc_id"], r["text"] or "") for r in found) == sorted((a, b or "") for a, b, _ in rows)
    slots = {shard: sorted(r["slot"] for r in found if r["shard"] == shard) for shard in range(4)}
    assert all(slots[shard] == list(range(len(slots[shard]))) for shard in slots)
    assert sorted(map(len, slots.values())) == [250, 251, 251, 251]
    assert sorted(map(str, found)) == sorted(map(str, deal()))
    order = [r["doc_id"] for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.15
    assert sharding.shuffled_shards(docs.limit(0), 4, size).count() == 0
