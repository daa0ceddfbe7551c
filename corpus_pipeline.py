"""Prepare a corpus for training: filter, remove near copies, mask personal data and pack.

STAGES lists the steps in order. Each takes (spark, docs, table_dir) and gets what the
step before it kept; all but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import packing, personal_data, quality, simhash, toxicity
from tidewater.llm.common import components, saved
from tidewater.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels, does not reject."""
    return docs.where(quality.quality_model(spark, table_dir).score(F.col("text")) >= quality.THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, learned from the labels, does not reject."""
    return docs.where(toxicity.toxicity_model(spark, table_dir).score(F.col("text")) < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group with fingerprints two bits apart or less.

    Rows without an id are grouped like any other; one is kept only if no row of its group has an id.
    Of repeated rows one is kept.
    """
    key = F.xxhash64(*docs.columns)
    prints = saved(docs.select("doc_id", key.alias("_key"), simhash.fingerprint(F.col("text"), 3).alias("node")), "fingerprints")
    distinct = saved(prints.select("node", F.col("node").alias("bits")).distinct(), "distinct-fingerprints")
    groups = components(simhash.fingerprint_links(distinct, max_bits=2), "fingerprint-links")
    rows = (prints.join(groups, "node", "left").groupBy(F.coalesce("component", "node").alias("_group"), "doc_id", "_key")
            .agg(F.count("*").alias("_copies")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key", "_copies")).alias("first")
    kept = saved(rows.groupBy("_group").agg(first).select("first.doc_id", "first._key", "first._copies"), "kept-documents")

    def those(chosen: DataFrame) -> DataFrame:
        keyed = docs.withColumn("_key", key)
        same = keyed["doc_id"].eqNullSafe(chosen["doc_id"]) & (keyed["_key"] == chosen["_key"])
        return keyed.join(chosen, same, "left_semi")

    repeated = kept.where("_copies > 1")
    if repeated.isEmpty():
        return those(kept).drop("_key")
    return those(kept.where("_copies = 1")).unionByName(those(repeated).dropDuplicates(["doc_id", "_key"])).drop("_key")


def mask_private(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids, sequence and place in it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, path))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, table_dir), f"corpus-{name}")
    return docs
