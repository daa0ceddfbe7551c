import hashlib
import zlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """Top of a list of nodes and, for each of them, the siblings level by level."""
    siblings, above, now = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(now) > 1:
        for node, at in enumerate(above):
            run = now[at // 8 * 8:at // 8 * 8 + 8]
            siblings[node].append((run[:at % 8], run[at % 8 + 1:]))
        now, above = [h(*now[i:i + 8]) for i in range(0, len(now), 8)], [at // 8 for at in above]
    return now[0], siblings


def fold(digest, siblings):
    for left, right in siblings:
        digest = h(*left, digest, *right)
    return digest


def leaf(*values):
    return h(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in values])


def expected(rows):
    rows = sorted(rows, key=lambda row: (row["lang"] is not None, (row["lang"] or "").encode(), row["doc_id"]))
    trees = [list(group) for _, group in groupby(rows, key=lambda row: row["lang"])]
    grown = [grow([leaf(*[row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]) for row in tree]) for tree in trees]
    root, beyond = grow([top for top, _ in grown])
    found = {}
    for tree, (top, paths), end in zip(trees, grown, beyond):
        for row, path in zip(tree, paths):
            text = row["text"]
            if text is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            start = leaf(row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])
            tried = fold(leaf(row["doc_id"], row["source"], row["lang"], row["n_chars"], text), path + end)
            proof = h(*[digest for left, right in path + end for digest in (*left, *right)])
            found[row["doc_id"]] = (start, top, root, proof, tried, tried == root)
    return found


@pytest.mark.parametrize("levels", [1, 4])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_document_proofs_equal_a_plain_tree(spark, request, which, levels):
    d = request.getfixturevalue(which)
    got = manifest.document_proofs(spark, d, levels)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = spark.read.parquet(f"{d}/documents.parquet").collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in got.collect()} == expected(rows)


def test_trees_of_every_size(spark):
    sizes = [1, 2, 7, 8, 9, 64, 65, 4096, 4097]
    rows = spark.createDataFrame([(f"t{n}", i) for n in sizes for i in range(n)], "name string, i int")
    got = manifest.merkle_paths(rows, F.col("name"), [F.col("i")], F.sha2(F.col("i").cast("string"), 256))
    got = got.withColumn("again", manifest.folded(F.sha2(F.col("i").cast("string"), 256), F.col("path")))
    tops = {name: grow([h(str(i)) for i in range(int(name[1:]))])[0] for name in (f"t{n}" for n in sizes)}
    found = got.collect()
    assert len(found) == sum(sizes)
    assert all(row["top"] == row["again"] == tops[row["name"]] for row in found)


def test_odd_rows_of_a_manifest(spark):
    empty = spark.createDataFrame([], "name string, i int")
    assert manifest.merkle_paths(empty, F.lit(""), [F.col("i")], F.sha2("name", 256)).count() == 0
    rows = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "name string, i int")
    got = manifest.merkle_paths(rows, F.lit(""), [F.col("i")], F.sha2("name", 256)).collect()
    assert {row["top"] for row in got} == {grow([h("a"), h("a"), h("b")])[0]} and len(got) == 3
    with pytest.raises(ValueError):
        manifest.merkle_paths(rows.withColumnRenamed("name", "path"), F.lit(""), [F.col("i")], F.col("path"))
