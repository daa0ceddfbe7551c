import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import neighbours, simhash
from tidewater.llm.common import components, saved


def groups_of(ids, linked):
    """Smallest id reachable from each id, by repeated spreading over a full matrix of links."""
    group = np.array(ids)
    while True:
        lower = np.where(linked | np.eye(len(ids), dtype=bool), group[None, :], max(ids)).min(axis=1)
        if (lower == group).all():
            return dict(zip(ids, group.tolist()))
        group = lower


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(7, 7), (3, 3), (200, 7)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(200, 230))}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A b\u00a0c d\te F a b\u00a0c d é"
    words = ["a", "b\u00a0c", "d", "e", "f", "a", "b\u00a0c", "d", "é"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(7)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 7)
    assert simhash.simhash(text, 3) % (1 << 64) == want
    assert simhash.simhash("One two", 3) % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.simhash(None, 3) == simhash.simhash(" \n", 3) == 0


@pytest.mark.parametrize("crowded", [2, 40, 256])
@pytest.mark.parametrize("max_bits", [1, 2])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, crowded, max_bits):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    random = np.random.default_rng(5)
    prints = set(random.integers(-2**63, 2**63 - 1, 150).tolist())
    for start in (0, *list(prints)[:3], -1):
        for _ in range(60):
            flips = sum(1 << int(bit) for bit in random.choice(64, random.integers(0, 4), replace=False))
            prints.add((start ^ flips) + 2**63 & 2**64 - 1)
    prints = sorted({p if -2**63 <= p < 2**63 else p - 2**63 for p in prints})
    ids = list(range(len(prints)))
    bits = np.array(prints, np.int64).view(np.uint64)
    linked = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
    rows = spark.createDataFrame(list(zip(ids, prints)), "node long, bits long")
    found = {row["node"]: row["component"] for row in components(simhash.fingerprint_links(rows, max_bits)).collect()}
    assert {i: found.get(i, i) for i in ids} == groups_of(ids, linked)


def test_cells_of_fingerprints_are_never_broadcast(spark):
    prints = saved(spark.range(1000).select(F.col("id").alias("node"), F.xxhash64("id").alias("bits")), "prints")
    plan = simhash.fingerprint_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, None, 0), (4, "", 0), (4, "", 0), (9, "a b c d", 1), (8, "A  b c d", 1), (7, "x " * 200_000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted((row["doc_id"], row["component_id"]) for row in simhash.near_duplicates(docs).collect())
    assert found == [(4, 4), (4, 4), (5, 4), (7, 7), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def vectors():
    """Scattered vectors, a dense group, pairs, copies, and vectors that cannot be compared."""
    random = np.random.default_rng(1)
    base = random.standard_normal((700, 16))
    base[:120] = base[0] + 0.1 * random.standard_normal((120, 16))
    base[200:240] = base[300:340] + 0.15 * random.standard_normal((40, 16))
    base[500:505] = base[499]
    rows = [(i, row.tolist()) for i, row in enumerate(base)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    return base, rows + [(1000 + i, vector) for i, vector in enumerate(odd)]


@pytest.mark.parametrize("orders", [1, 8])
def test_vector_groups_equal_brute_force(spark, monkeypatch, orders):
    monkeypatch.setattr(neighbours, "ORDERS", orders)
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    base, rows = vectors()
    units = base / np.linalg.norm(base, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    want = {i: (int(linked[i].sum()) - 1, group) for i, group in groups_of(list(range(len(base))), linked).items()}
    want |= {i: (0, i) for i in range(1000, 1006)} | {1006: (1, 1006), 1007: (1, 1006)}
    found = neighbours.linked_vectors(spark.createDataFrame(rows, "id long, vector array<double>"))
    got = {row["id"]: (row["n_links"], row["component_id"]) for row in found.collect()}
    same = sum(got[i] == want[i] for i in want)
    assert len(got) == len(want) and same >= (len(want) if orders == 8 else 0.98 * len(want))


def test_one_link_joins_two_dense_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    random = np.random.default_rng(2)
    # on a circle: the ends are 17.8 degrees apart, a link, and all others lie a degree or more behind them
    behind = np.concatenate(([0], random.uniform(1, 6, 399)))
    degrees = np.radians(np.concatenate((17.8 + behind, -behind)))
    base = np.column_stack((np.cos(degrees), np.sin(degrees), 0.02 * random.standard_normal((800, 14))))
    base[[0, 400], 2:] = 0
    units = base / np.linalg.norm(base, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    assert linked[:400, 400:].sum() == 1
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(base)], "id long, vector array<double>")
    found = {row["id"]: (row["n_links"], row["component_id"]) for row in neighbours.linked_vectors(rows).collect()}
    assert found == {i: (int(linked[i].sum()) - 1, 0) for i in range(800)}


def test_vector_groups_of_an_empty_table(spark):
    assert neighbours.linked_vectors(spark.createDataFrame([], "id long, vector array<double>")).count() == 0
