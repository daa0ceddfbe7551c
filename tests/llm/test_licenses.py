import re

import pytest

from tidewater.llm import licenses


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def places(words):
    return sorted((i, label) for label, phrase in licenses.PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_license_names_equal_a_plain_search(spark, request, which):
    d = request.getfixturevalue(which)
    got = licenses.document_licenses(spark, d)
    assert got.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
    found = {row["doc_id"]: tuple(row)[1:6] for row in got.collect()}
    want = {}
    for row in spark.read.parquet(f"{d}/documents.parquet").collect():
        words = words_of(row["text"])
        at = places(words)
        want[row["doc_id"]] = (len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None,
                               ",".join(sorted({label for _, label in at})))
    assert found == want


def test_notices_may_differ_in_a_few_words(spark):
    mit, bsd = dict(licenses.NOTICES)["mit"], dict(licenses.NOTICES)["bsd"]
    texts = {
        "whole": f"Intro words. {mit.upper()}!", "inserted": mit.replace("any person", "any natural person"),
        "missing": mit.replace("hereby ", ""), "half": " ".join(mit.split()[:10]), "other": "of the software in a copy of this or that",
        "both": f"{bsd}\n\n{mit} mit license mit license", "long": "of this software " * 100_000 + bsd, "none": None, "empty": " ",
        "cc": "Licensed under CC BY-NC 4.0."}
    rows = spark.createDataFrame([*texts.items(), ("cc", texts["cc"])], "spans string, text string")
    found = {}
    for row in licenses.template_spans(rows.withColumnRenamed("spans", "name"), "text", licenses.PHRASES + licenses.NOTICES).collect():
        found.setdefault(row["name"], []).append({span["label"] for span in row["spans"] if span})
    assert found == {"whole": [{"mit"}], "inserted": [{"mit"}], "missing": [{"mit"}], "half": [set()], "other": [set()],
                     "both": [{"bsd", "mit"}], "long": [{"bsd"}], "none": [set()], "empty": [set()], "cc": [{"cc-by-nc"}] * 2}
    assert licenses.template_spans(rows.limit(0), "text", licenses.PHRASES).count() == 0
