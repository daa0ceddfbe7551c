import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import spelling


def edits(word, letters):
    halves = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in halves if b} | {a + c + b for a, b in halves for c in letters}
    return (found | {a + c + b[1:] for a, b in halves if b for c in letters}) - {word}


def expected(counts):
    letters, found = sorted(set("".join(counts))), {}
    for word, n in counts.items():
        near = [other for other in edits(word, letters) if other in counts]
        form = min(near, key=lambda other: (-counts[other], other), default=None)
        found[word] = [n, len(near), form if form and counts[form] >= 2 * n else None]
    for word, row in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        row += [counts.get(row[2]), root]
    return {word: tuple(row) for word, row in found.items()}


@pytest.mark.parametrize("task_letters", [300, 500_000])
def test_variants_equal_brute_force(spark, task_letters):
    random = np.random.default_rng(4)
    bases = ["".join(random.choice(list("abcdeé"), random.integers(1, 9))) for _ in range(250)]
    words = set(bases) | {spelled for base in bases[:40] for spelled in sorted(edits(base, "axÿ"))[::4] if spelled}
    words |= {"z" * 3000, "z" * 2999, "y" + "z" * 2999, "anagram", "nagaram", "margana"}
    counts = {word: int(random.integers(1, 60)) for word in sorted(words)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {row["word"]: (row["n"], row["n_near"], row["form"], row["form_n"], row["root"])
           for row in spelling.spelling_variants(rows, task_letters=task_letters).collect()}
    assert got == expected(counts)
    assert spelling.spelling_variants(rows.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_words_of_documents(spark, request, which):
    d = request.getfixturevalue(which)
    counts = Counter()
    for row in spark.read.parquet(f"{d}/documents.parquet").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row["text"] or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            lot = zlib.crc32(f"{row['doc_id']}:{word}".encode())
            if lot % 97 == 0:
                word = word[:lot % len(word)] + word[lot % len(word) + 1:]
            counts[word] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    got = spelling.document_words(spark, d)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {row["word"]: (row["n"], row["n_near"], row["form"], row["form_n"], row["root"]) for row in got.collect()} == expected(counts)
    assert got.where(F.col("form").isNotNull()).count() > 0
