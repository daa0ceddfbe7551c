"""Packing tokenized documents into training sequences of one length with little padding."""

from __future__ import annotations

import functools
import os
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import saved
from tidewater.session import read_table

#: Tokens of a sequence.
WINDOW = 2048
#: Lengths are rounded up to steps of this many tokens when combinations are sought.
STEP = 8
#: Pieces of one length that one task numbers, about.
NUMBERED_TOGETHER = 200_000
#: Words whose ids a Python worker remembers.
REMEMBERED = 1_000_000


class WordIds(dict):
    """Ids of words between spaces, as bytes of little-endian 32-bit numbers.

    For tokenizers that drop white space: a text's ids are then those of its words in a
    row, and words repeat, so most lookups end here. Forgets all once full.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.lowers = self.encode("ABCD") == self.encode("abcd")

    def __missing__(self, word: str) -> bytes:
        if self.lowers and word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        elif len(word) > 1 and word[-1] in ".," and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.encode(word)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Token ids of whole documents, cut into pieces of ``window`` ids and a shorter last one.

    ``documents`` has doc_id and text; other columns are ignored. ``tokenizer_path``
    names a ``tokenizers`` file, readable by the driver, of a tokenizer that drops white
    space. Returns (doc_id, start, length, ids, doc_tokens), ``ids`` being little-endian 32-bit numbers.
    ``end_id`` closes every document, so a null or empty text is a piece of one id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    size = 4 * window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                    found = (text.as_py() or "").replace("\n", " ").split(" ")
                    ids = b"".join(map(words.__getitem__, found)) + end
                    rows += [(doc_id, i // 4, min(size, len(ids) - i) // 4, ids[i:i + size], len(ids) // 4)
                             for i in range(0, len(ids), size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), schema_types)],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    schema_types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long")


def combinations(total: int) -> np.ndarray:
    """All ways to fill ``total`` steps with one, two or three lengths; missing ones are 0."""
    found = [(total, 0, 0)]
    found += [(total - b, b, 0) for b in range(1, total // 2 + 1)]
    found += [(total - b - c, b, c) for c in range(1, total // 3 + 1) for b in range(c, (total - c) // 2 + 1)]
    return np.array(found)


def non_negative_counts(ways: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How often to repeat each combination so that the lengths used come closest to ``wanted``.

    Least squares with counts of zero or more, by the active-set method: takes in the
    combination that would help most, solves for all taken in, and drops those that
    would turn negative. ``wanted`` holds the number of pieces per length, from 1.
    """
    size = len(wanted)
    counts = np.zeros(len(ways))
    active: list[int] = []
    scale = max(1.0, float(wanted.max(initial=0)))

    def matrix() -> np.ndarray:
        used = np.zeros((size + 1, len(active)))
        for column, way in enumerate(active):
            np.add.at(used[:, column], ways[way], 1)
        return used[1:]

    rest = wanted.astype(float)
    for _ in range(3 * size):
        gain = np.append(0, rest)[ways].sum(axis=1)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-6 * scale:
            break
        active.append(best)
        while True:
            solved = np.linalg.lstsq(matrix(), wanted, rcond=None)[0]
            if (solved > 0).all():
                break
            now = counts[active]
            negative = solved <= 0
            share = np.min(now[negative] / np.maximum(now[negative] - solved[negative], 1e-300))
            counts[active] = now + share * (solved - now)
            gone = [way for way, count, low in zip(active, counts[active], negative) if low and count <= 1e-9 * scale]
            counts[gone] = 0
            active = [way for way in active if way not in set(gone)]
            if not gone or not active:
                solved = counts[active]
                break
        counts[active] = solved
        rest = wanted - (matrix() @ counts[active] if active else 0)
    return counts


def best_fit(lengths: dict[int, int], window: int) -> list[tuple[dict[int, int], int]]:
    """Greedy packing of ``lengths`` (length: count), longest first, each into the fullest sequence
    with room. Returns what one sequence holds (length: count) and how many such there are."""
    rooms: list[int] = []
    groups: dict[int, list] = defaultdict(list)

    def put(room: int, parts: dict[int, int], count: int) -> None:
        if count:
            if not groups[room]:
                rooms.insert(bisect_left(rooms, room), room)
            groups[room].append((parts, count))

    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(window // length, left)
                put(window - each * length, {length: each}, left // each)
                left -= left // each * each
                continue
            room = rooms[at]
            parts, count = groups[room].pop()
            if not groups[room]:
                rooms.pop(at)
            each = min(room // length, left)
            taken = min(count, left // each)
            put(room, parts, count - taken)
            put(room - each * length, parts | {length: each}, taken)
            left -= taken * each
    return [group for room in groups.values() for group in room]


def plan(histogram: dict[int, int], window: int = WINDOW) -> np.ndarray:
    """Which sequence takes which piece, for all pieces numbered from the shortest to the longest.

    Returns rows (first piece, first sequence, pieces per sequence) in order of the first
    piece; a row holds up to the next. The work depends on the number of different
    lengths only. Repeated combinations of up to three lengths take most pieces, with
    counts from non-negative least squares, rounded down; the rest is packed greedily.
    """
    counts = np.zeros(window + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    before = np.concatenate(([0], np.cumsum(counts)))  # pieces shorter than each length
    steps = -(-window // STEP)
    edges = before[np.minimum(np.arange(steps + 1) * STEP, window) + 1]
    left, taken = np.diff(edges, prepend=0), np.concatenate(([0], edges[:-1]))
    rows, sequence = [], 0
    ways = combinations(window // STEP)
    repeats = non_negative_counts(ways, left[1:window // STEP + 1].astype(float))
    for way in np.argsort(-repeats, kind="stable"):
        lengths, each = np.unique(ways[way][ways[way] > 0], return_counts=True)
        count = min(int(repeats[way] + 1e-6), int((left[lengths] // each).min()))
        if count < 1:
            continue
        for length, n in zip(lengths, each):
            rows.append((taken[length], sequence, n))
            taken[length] += count * n
            left[length] -= count * n
        sequence += count

    rest, place = {}, {}
    for length in range(1, window + 1):
        start = max(before[length], taken[-(-length // STEP)])
        if before[length + 1] > start:
            rest[length], place[length] = int(before[length + 1] - start), start
    for parts, count in best_fit(rest, window):
        for length, n in parts.items():
            rows.append((place[length], sequence, n))
            place[length] += count * n
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign every piece to a sequence of at most ``window`` tokens.

    ``pieces`` has doc_id, start and length (1 to ``window``) and any other columns, which are kept,
    except ``sequence_id`` and ``offset``, which are replaced. ``offset`` is the number of tokens
    before the piece in its sequence. Repeated pieces are packed as pieces of their own, and an
    empty table gives no rows.

    Only the histogram of lengths reaches the driver. Pieces of one length are numbered in
    groups of bounded size, so that a common length is no task of its own.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"), "pieces")
    groups = -(-pieces.count() // NUMBERED_TOGETHER) or 1
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    sizes = pieces.groupBy("length", "_group").count()
    histogram = {row["length"]: row["count"] for row in sizes.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    table = plan(histogram, window) if histogram else np.zeros((0, 3), np.int64)
    shorter = np.concatenate(([0], np.cumsum([histogram.get(n, 0) for n in range(window + 1)])))

    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"))

    @F.pandas_udf("long")
    def sequence(length, number):
        place = shorter[length] + number
        row = table[np.searchsorted(table[:, 0], place, side="right") - 1]
        return type(length)(row[:, 1] + (place - row[:, 0]) // row[:, 2])

    within = Window.partitionBy("length", "_group").orderBy("doc_id", "start")
    ahead = Window.partitionBy("sequence_id").orderBy("length", "doc_id", "start", "_number").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.withColumn("_row", F.row_number().over(within) - 1).join(firsts, ["length", "_group"])
            .withColumn("_number", F.col("_first") + F.col("_row"))
            .withColumn("sequence_id", sequence("length", "_number"))
            .withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
            .drop("_group", "_row", "_first", "_number"))


def packed_documents(spark: SparkSession, table_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, table_dir, "documents"), path)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
