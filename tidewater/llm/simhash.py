"""Near-duplicate texts by fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import components, saved
from tidewater.session import read_table

#: Bits per segment of the grids, from coarse to fine. In the last one a cell is a fingerprint.
WIDTHS = (4, 2, 1)
#: Grid cells with more fingerprints than this are split by the next finer grid.
CROWDED = 256
_FLIPS = (0, *(1 << i for i in range(63)), -1 << 63)


def simhash(text: str | None, words_per_shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of a text's word shingles, as a signed 64-bit number.

    Letters A-Z are lower-cased; words are what ASCII white space separates. Repeated
    shingles count each time. A text with fewer words is one shingle; a null text or
    one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words_per_shingle, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 14):
        pieces = map(joined.__getitem__, map(slice, starts[at:at + (1 << 14)], ends[at:at + (1 << 14)]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(majority.view(np.int64)[0])


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    """The fingerprint of a whole text as a long; see ``simhash``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(each, words_per_shingle) for each in texts], dtype="int64")

    return of(text)


def _cell(bits: Column, width: int) -> Column:
    """The number of ones in each segment of ``width`` bits (1, 2 or 4), each count written in its segment's place."""
    if width == 1:
        return bits
    even, pairs = (F.lit(int(digit * 16, 16)) for digit in "53")
    other = F.shiftrightunsigned(bits, 1)
    counts = (bits.bitwiseXOR(other).bitwiseAND(even)
              .bitwiseOR(F.shiftleft(bits.bitwiseAND(other).bitwiseAND(even), 1)))
    if width == 2:
        return counts
    return counts.bitwiseAND(pairs) + F.shiftrightunsigned(counts, 2).bitwiseAND(pairs)


def _in_cells(prints: DataFrame, width: int) -> DataFrame:
    """Each fingerprint in its own cell and in those one step away, where one flipped bit would put it.

    Equal bits of a segment lead to the same cell, so only the lowest one and the lowest zero are flipped.
    """
    lower = [sum(1 << j for j in range(i - i % width, i)) for i in range(64)]
    flips = F.array(*(F.struct(F.lit(flip).cast("long").alias("bit"), F.lit(below).cast("long").alias("lower"))
                      for flip, below in zip(_FLIPS, [0, *lower])))
    bit, below = F.col("flip.bit"), F.col("flip.lower")
    is_lowest = F.col("bits").bitwiseAND(below) == F.when(F.col("bits").bitwiseAND(bit) == 0, below).otherwise(0)
    return (prints.select("node", "bits", F.explode(flips).alias("flip")).where(is_lowest)
            .select("node", "bits", _cell(F.col("bits").bitwiseXOR(bit), width).alias("cell")))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in at most ``max_bits`` bits, 1 or 2.

    ``prints`` has one row (node, bits) per fingerprint. The counts of ones per segment
    of two such fingerprints differ by 2 at most in total, as each differing bit moves
    one count by one. So the two share a cell of the grid of counts when each is
    entered in its own cell and in those one step away, and only pairs that share a
    cell are compared bit by bit.

    In a crowded cell that would compare all pairs of a large group, so its fingerprints go
    on to a grid with segments half as long. In the finest grid a segment is one bit and a
    cell one fingerprint: at most 65 can share it, and all of them are close to it. Linking those
    to their smallest node gives the same groups without comparing pairs.

    Each fingerprint enters some 30 cells, which Spark's size estimate does not count. Left to
    itself it would collect them all on the driver to broadcast them, so both sides are shuffled.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    found = []
    for width in WIDTHS[:-1]:
        cells = _in_cells(prints, width)
        crowded = saved(cells.groupBy("cell").count().where(F.col("count") > CROWDED).select("cell"), "crowded-cells")
        has_crowds = not crowded.isEmpty()
        calm = cells.join(crowded, "cell", "left_anti") if has_crowds else cells
        a, b = calm.alias("a"), calm.alias("b")
        near = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits
        found.append(a.join(b.hint("merge"), (F.col("a.cell") == F.col("b.cell")) & (F.col("a.node") < F.col("b.node")) & near)
                     .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
        if not has_crowds:
            return reduce(DataFrame.unionByName, found)
        prints = saved(cells.join(crowded, "cell", "left_semi").select("node", "bits").distinct(), "crowded-fingerprints")
    if max_bits == 2:
        shared = _in_cells(prints, WIDTHS[-1]).groupBy("cell")
    else:  # one bit apart: equal but for the same bit
        flips = prints.select("node", "bits", F.explode(_longs(_FLIPS[1:])).alias("flip"))
        shared = flips.groupBy(F.col("bits").bitwiseOR(F.col("flip")), "flip")
    groups = shared.agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    return reduce(DataFrame.unionByName, [*found, groups.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b"))])


def _longs(values: Sequence[int]) -> Column:
    return F.array(*(F.lit(value).cast("long") for value in values))


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of ``max_bits`` bits or fewer.

    ``documents`` has doc_id and text; other columns are ignored. Returns (doc_id, bits,
    component_id) for every row, repeated rows included; ``component_id`` is the
    smallest doc_id of the group. Null texts, empty texts and texts of white space have
    the fingerprint 0, which is linked like any other. An empty table gives no rows.
    Equal fingerprints are compared once, so copies cost nothing beyond their own row.
    """
    prints = saved(documents.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("bits")),
                   "fingerprints")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = components(fingerprint_links(distinct, max_bits), "fingerprint-links")
    classes = (distinct.join(groups, "node", "left")
               .select("bits", F.coalesce("component", "node").alias("component_id")))
    return prints.join(classes, "bits").select("doc_id", "bits", "component_id")


def fingerprint_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return (near_duplicates(read_table(spark, table_dir, "documents"))
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
