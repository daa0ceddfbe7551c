import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import packing
from tidewater.llm import sentencepiece as pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_texts():
    """Texts made up for the test: random pieces of words, symbols, scripts and white space."""
    draw = random.Random(4)
    parts = ["the", "ing", " ", "  ", "\n", "\t", "é", "É", "漢字", "😀", "▁", "'s", "...", ",", "12", "Straße", "\u0301", "\u2003", "ΣΑΣ"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 50))) for _ in range(500)]
    return [None, "", " ", "a" * 3000, "word " * 30_000, *texts]


def test_piece_ids_equal_the_library_and_decode_back(spark, odd_texts):
    table = spark.createDataFrame(list(enumerate(odd_texts)), "id int, text string")
    encoded = table.withColumn("ids", pieces.encode(F.col("text"), MODEL))
    rows = encoded.withColumn("back", pieces.decode(F.col("ids"), MODEL)).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["back"] == (row["text"] or "").replace("▁", " ")


def test_unigram_scores_are_relaxed():
    encoder = pieces.PieceEncoder(open(MODEL, "rb").read())
    encoder.merges = False
    encoder.scores |= {"▁the": -1.0, "▁t": -5.0, "he": -5.0}
    assert encoder.segment("▁the") == ["▁the"]
    encoder.scores["▁the"] = -30.0
    assert encoder.segment("▁the") == ["▁t", "he"]


def test_packed_pieces_hold_every_id_once(spark, odd_texts):
    table = spark.createDataFrame([(i, text, i) for i, text in enumerate(odd_texts)], "doc_id long, text string, offset int")
    packed = packing.pack(packing.token_pieces(table, WORDS)).collect()
    tokenizer = Tokenizer.from_file(WORDS)
    for doc_id, text in enumerate(odd_texts):
        own = sorted((row for row in packed if row["doc_id"] == doc_id), key=lambda row: row["start"])
        ids = np.frombuffer(b"".join(row["ids"] for row in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [row["start"] for row in own] == np.cumsum([0] + [row["length"] for row in own])[:-1].tolist()
    check_sequences(packed)


def check_sequences(packed):
    sequences = {}
    for row in sorted(packed, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= packing.WINDOW
    return sum(sequences.values()) / (packing.WINDOW * len(sequences))


def test_little_padding_for_repeated_and_hot_lengths(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 500)
    lengths = np.random.default_rng(0).lognormal(6, 0.8, 6000).astype(int).clip(1, 2048)
    lengths[:2000] = 683
    rows = [(i % 5000, 0, int(length)) for i, length in enumerate(lengths)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, start long, length long")).collect()
    assert len(packed) == 6000 and check_sequences(packed) > 0.97
    assert packing.pack(spark.createDataFrame([], "doc_id long, start long, length long")).count() == 0


def test_repeat_counts_are_the_least_squares_solution():
    ways = packing.combinations(6)
    assert sorted(map(tuple, ways)) == [(2, 2, 2), (3, 2, 1), (3, 3, 0), (4, 1, 1), (4, 2, 0), (5, 1, 0), (6, 0, 0)]
    wanted = np.array([4.0, 3.0, 5.0, 0.0, 1.0, 7.0])
    used = np.zeros(7)
    for way, count in zip(ways, packing.non_negative_counts(ways, wanted)):
        assert count >= 0
        np.add.at(used, way, count)
    gradient = np.append(0, wanted - used[1:])[ways].sum(axis=1)
    assert gradient.max() < 1e-6
