import csv
import io
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewater.sources.records import csv_records, field_count, piece_count, states_after


@pytest.fixture()
def tiny_splits(spark):
    """Files are cut every 200 bytes, so that records lie in several splits."""
    names = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "200")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def made_up_rows(seed, n=60):
    """Values with separators, quotes, line breaks and long runs of lines, made up for the test."""
    pick = random.Random(seed)
    odd = ["", "a", "b c", 'say "hi"', "x,y", "\n", '"', '""', "one\ntwo", 'p"\n"q', "line\n" * 40, ",\n,", "ä\r\nö", "'"]
    return [[str(i), *pick.choices(odd, k=3)] for i in range(n)]


def test_states_follow_the_lines_one_by_one():
    for lines in itertools.product([(False, True), (False, False), (True, True), (True, False)], repeat=4):
        opens, stays = np.array(lines).T
        for start in (False, True):
            state, want = start, []
            for opened, stayed in lines:
                state = stayed if state else opened
                want.append(state)
            assert states_after(opens, stays, start).tolist() == want


def test_unclosed_quotes_and_quotes_inside_fields(spark, tmp_out, tiny_splits):
    # deliberately malformed lines, made up for the test
    lines = ['a,b', '5" pipe,1', '6" pipe,2', '"x" y,3', "", '7,"never closed', "8,z", "9," + "w" * 100]
    with open(f"{tmp_out}/bad.csv", "w") as file:
        file.write("\n".join(lines))
    got = [row["record"] for row in csv_records(spark, tmp_out).collect()]
    assert sorted(got) == sorted(lines[:4] + ["\n".join(lines[5:])])


def test_whole_files_are_read_once(spark, tmp_out):
    # deliberately malformed lines, made up for the test
    texts = {"a": 'id,b\n1,"x\ny"\n\n2,"never closed\n3,z\n', "b": 'id,b\r\n4,w\r\n', "c": ""}
    for name, text in texts.items():
        with open(f"{tmp_out}/{name}.csv", "w", newline="") as file:
            file.write(text)
    settings = "spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(name, None) for name in settings]
    for name, value in zip(settings, ("1", "4194304")):
        spark.conf.set(name, value)
    try:
        spark.sparkContext.setJobGroup("records", "plan the records")
        records = csv_records(spark, tmp_out)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("records")
        assert sorted(map(tuple, records.collect())) == [
            (False, '1,"x\ny"'), (False, '2,"never closed\n3,z'), (False, "4,w"), (True, "id,b"), (True, "id,b")]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in zip(settings, before):
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_fields_of_long_quoted_values(spark):
    texts = ['a,"b,c",d', '"' + 'x"",' * 50_000 + '",2', "", 'p"q,r"s', '"a\n,b"']
    rows = spark.createDataFrame([(text,) for text in texts], "record string")
    assert [row[0] for row in rows.select(field_count(F.col("record"))).collect()] == [3, 2, 1, 2, 1]


def test_pieces_and_fields_of_odd_records(spark):
    texts = [None, "", ",", "a|b,c", "ä,\U0001f600,", '"a,b"', 'x"a,b"', '"a|b"|c']
    rows = spark.createDataFrame([(text,) for text in texts], "record string")
    record = F.col("record")
    got = rows.select(piece_count(record), field_count(record), piece_count(record, "|"), field_count(record, "|")).collect()
    assert list(map(tuple, got)) == [
        (None, None, None, None), (1, 1, 1, 1), (2, 2, 1, 1), (2, 2, 2, 2), (3, 3, 1, 1), (2, 1, 1, 1), (2, 2, 1, 1), (1, 1, 3, 2)]
