"""Shuffled shards of a corpus, larger than memory, in two passes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.common import saved
from tidewater.session import read_table

#: Text bytes that one task shuffles in memory.
BUCKET_BYTES = 64 << 20


def _shuffle_bucket(seed: int):
    """Fisher-Yates shuffle of the rows of one task, which hold one bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        bucket = TaskContext.get().partitionId()
        rows = rows.take(np.argsort(rows["_place"].to_numpy()))  # fetched blocks arrive in any order
        order = np.random.default_rng((seed, bucket)).permutation(rows.num_rows)
        columns = [rows[name] for name in rows.column_names if name != "_place"]
        columns += [pa.array(np.full(rows.num_rows, bucket)), pa.array(np.argsort(order))]
        names = [name for name in rows.column_names if name != "_place"] + ["_bucket", "_position"]
        for batch in pa.table(columns, names=names).take(order).to_batches(max_chunksize=1000):
            yield batch

    return run


def shuffled_shards(rows: DataFrame, shards: int, size: Column, seed: int = 0,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Deal all ``rows`` in random order into ``shards`` parts whose counts differ by one at most.

    Returns the rows with two more columns: ``shard`` from 0 and ``slot``, the place in
    the shard from 0 without gaps. ``size`` gives the bytes of a row. Columns of ``rows``
    with those names are replaced. Repeated rows are rows of their own, nulls are kept,
    and an empty table gives no rows.

    The first pass scatters the rows by a seeded hash into buckets that fit in memory; the
    second shuffles each bucket and writes it. The buckets in a row are one random order
    of everything, cut into shards of equal length. A row is hashed by its place in
    the input, not by its values, so no value, however common, fills a bucket. The same
    files and seed give the same order; ``rows`` should therefore read a saved table.
    """
    rows = rows.drop("shard", "slot")
    total = rows.agg(F.sum(size)).first()[0] or 0
    buckets = int(max(shards, -(-total // bucket_bytes)))
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    scattered = placed.repartitionById(buckets, F.pmod(F.xxhash64(F.lit(seed), "_place"), F.lit(buckets)).cast("int"))
    schema = StructType([*rows.schema, StructField("_bucket", LongType()), StructField("_position", LongType())])
    written = saved(scattered.mapInArrow(_shuffle_bucket(seed), schema), "shuffled-buckets")

    counts = np.zeros(buckets, np.int64)
    for bucket, count in written.groupBy("_bucket").count().collect():
        counts[bucket] = count
    before = np.concatenate(([0], np.cumsum(counts)))
    share, longer = divmod(int(before[-1]), shards)
    starts = written.sparkSession.createDataFrame([(i, int(n)) for i, n in enumerate(before[:-1])],
                                                  "_bucket long, _start long")
    place = F.col("_start") + F.col("_position")
    edge = F.lit(longer * (share + 1))  # the first shards hold one row more
    in_longer = place < edge
    shard = F.when(in_longer, F.expr(f"place div {share + 1}")).otherwise(
        F.expr(f"{longer} + (place - {longer * (share + 1)}) div {max(share, 1)}"))
    slot = F.when(in_longer, F.col("place") % (share + 1)).otherwise((F.col("place") - edge) % max(share, 1))
    return (written.join(F.broadcast(starts), "_bucket").withColumn("place", place)
            .withColumns({"shard": shard.cast("int"), "slot": slot.cast("long")})
            .select(*rows.columns, "shard", "slot"))


def shuffled_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents in random order in 16 shards of equal length, with a checksum of each text."""
    documents = read_table(spark, table_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    return (shuffled_shards(documents, 16, size)
            .select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                    F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
