"""Records of CSV files that are split among tasks, with quoted line breaks kept whole.

A task that starts in the middle of a file cannot tell whether its first line lies inside a
quoted value. So files that are split are read twice. The first pass notes, for each split, what state it
ends in for either state it may start in; carrying that from split to split gives the state at
the start of each. The second pass joins the lines of each record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPLIT_ENDS_DDL = "file long, start long, outside boolean, inside boolean, closes boolean"
_SPLIT_ENDS = pa.schema([("file", pa.int64()), ("start", pa.int64()), ("outside", pa.bool_()), ("inside", pa.bool_()),
                         ("closes", pa.bool_())])
#: A quoted value up to its closing quote; two quotes in a row stand for one.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'


def _line_states(sep: str) -> tuple[Column, Column]:
    """Whether a line ends inside quotes: if it starts outside of them, and if it starts inside.

    A quote opens a quoted value only at the start of a field. All repetitions are possessive,
    so the time is linear and the stack is not used, however long the line.
    """
    other = f"[^\\x{ord(sep):02x}]*+"
    fields = f'(?:(?:{_QUOTED}{other}|(?!"){other})\\x{ord(sep):02x})*+'
    unclosed = '[^"]*+(?:""[^"]*+)*+'
    opens = F.col("value").rlike(f'\\A{fields}"{unclosed}\\z')
    stays = F.col("value").rlike(f'\\A{unclosed}(?:\\z|"{other}\\x{ord(sep):02x}{fields}"{unclosed}\\z)')
    return opens, stays


def states_after(opens: np.ndarray, stays: np.ndarray, start: bool) -> np.ndarray:
    """Whether each line ends inside quotes, given the state before the first one."""
    places = np.arange(len(opens))
    fixed = np.maximum.accumulate(np.where(opens == stays, places, -1))  # last line that sets the state
    flips = np.cumsum(opens & ~stays)
    state = np.where(fixed < 0, start, opens[fixed])
    return state ^ ((flips - np.where(fixed < 0, 0, flips[fixed])) % 2 == 1)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """The parts of a batch that lie in one split, with the split's file and start."""
    files, starts = batch["file"].to_numpy(), batch["start"].to_numpy()
    borders = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
    for a, b in zip([0, *borders], [*borders, len(files)]):
        if b > a:
            yield (int(files[a]), int(starts[a])), batch.slice(a, b - a)


def _flags(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _split_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split, its end state for either start state, and whether a record that it starts inside of ends there."""
    ends: dict[tuple[int, int], list[bool]] = {}
    for batch in batches:
        for split, lines in _runs(batch):
            opens, stays = _flags(lines, "opens"), _flags(lines, "stays")
            outside, inside, closes = ends.get(split, [False, True, False])
            after = states_after(opens, stays, inside)
            ends[split] = [bool(states_after(opens, stays, outside)[-1]), bool(after[-1]), closes or not after.all()]
    for (file, start), states in ends.items():
        yield pa.RecordBatch.from_pylist([dict(zip(_SPLIT_ENDS.names, (file, start, *states)))], _SPLIT_ENDS)


def _joined_lines(batches: Iterable[pa.RecordBatch], inside_at_start) -> Iterator[tuple]:
    """The records of each split in order, as (split, records, first of the split, cut off at its end)."""
    split, inside, first, waiting = None, False, True, []
    for batch in batches:
        for here, lines in _runs(batch):
            if here != split:
                if waiting:
                    yield split, [b"\n".join(waiting)], first, True
                split, inside, first, waiting = here, here in inside_at_start, True, []
            after = states_after(_flags(lines, "opens"), _flags(lines, "stays"), inside)
            if not inside and not after.any():
                yield split, lines["value"], first, False
                first = False
                continue
            inside = bool(after[-1])
            values, at = lines["value"].to_pylist(), 0
            for end in np.flatnonzero(~after).tolist():
                yield split, [b"\n".join([*waiting, *values[at:end + 1]])], first, False
                first, waiting, at = False, [], end + 1
            waiting += values[at:]
    if waiting:
        yield split, [b"\n".join(waiting)], first, True


def _split_among_tasks(lines: DataFrame) -> bool:
    """Whether any file of a plain scan is cut into several pieces; only plans the scan."""
    return any(piece.start() > 0 for task in lines._jdf.queryExecution().toRdd().partitions() for piece in task.files())


def csv_records(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """One row (first, record) per record of the CSV files under ``path``.

    ``record`` is its text as it stands in the file, without the line end; ``first`` marks the
    record with which a file begins, its header if it has one. A line break inside a quoted
    value stays in the record, also where the file is cut between tasks. Blank lines between
    records are left out. Lines end with a line feed, or a carriage return and a line feed.

    If files are split, the call itself runs one pass that brings one row per split to the driver, which
    plans a task for each of them anyway. Only records that lie in several splits are shuffled.
    """
    # The second pass must cut the files as the first one does, even if executors join in between.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    opens, stays = _line_states(sep)
    lines = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        opens.alias("opens"), stays.alias("stays"), F.col("value").cast("binary").alias("value"))

    pieces: dict[tuple[int, int], tuple[int, int]] = {}  # splits that start inside a record: where it began, piece number
    cut = set()  # splits that start or end inside a record
    before, inside, closes = (None, None), False, True
    split_files = _split_among_tasks(lines)
    for row in sorted(lines.drop("value").mapInArrow(_split_ends, _SPLIT_ENDS_DDL).collect()) if split_files else []:
        split = row["file"], row["start"]
        inside = inside and split[0] == before[0]
        if inside:
            began, number = (before[1], 0) if closes else pieces[before]
            pieces[split] = began, number + 1
        closes = row["closes"] or not inside
        was_inside, inside = inside, row["inside"] if inside else row["outside"]
        if was_inside or inside:
            cut.add(split)
        before = split

    def whole_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, records, first, unfinished in _joined_lines(batches, pieces):
            if not (unfinished and split_files) and not (first and split in pieces):  # a whole file may end inside quotes
                flags = np.zeros(len(records), bool)
                flags[0] = first and split[1] == 0
                yield pa.RecordBatch.from_arrays([pa.array(flags), pa.array(records, pa.binary())], ["first", "record"])

    def cut_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, records, first, unfinished in _joined_lines(batches, pieces):
            if unfinished or (first and split in pieces):
                began, number = pieces[split] if first and split in pieces else (split[1], 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array([split[0]], pa.int64()), pa.array([began], pa.int64()), pa.array([number], pa.int32()),
                    pa.array([first and began == 0 and split[1] == 0], pa.bool_()), pa.array(records, pa.binary())],
                    ["file", "began", "number", "first", "record"])

    records = lines.mapInArrow(whole_records, "first boolean, record binary")
    if cut:
        splits = spark.createDataFrame(sorted(cut), "file long, start long")
        parts = (lines.join(F.broadcast(splits), ["file", "start"], "left_semi")
                 .mapInArrow(cut_records, "file long, began long, number int, first boolean, record binary"))
        texts = F.transform(F.array_sort(F.collect_list(F.struct("number", "record"))), lambda part: part["record"].cast("string"))
        joined = parts.groupBy("file", "began").agg(F.max("first").alias("first"), F.array_join(texts, "\n").alias("record"))
        records = records.unionByName(joined.select("first", F.col("record").cast("binary").alias("record")))
    record = F.col("record").cast("string")
    return (records.select("first", F.when(record.endswith("\r"), F.expr("left(string(record), length(string(record)) - 1)"))
                           .otherwise(record).alias("record"))
            .where(F.trim("record") != ""))


def piece_count(text: Column, sep: str = ",") -> Column:
    """Pieces of a text split at every separator, quoted or not."""
    return F.length(text) - F.length(F.replace(text, F.lit(sep), F.lit(""))) + 1


def field_count(record: Column, sep: str = ",") -> Column:
    """Fields of a record; separators inside quoted values do not count."""
    unquoted = F.regexp_replace(record, f"(?<=\\A|\\x{ord(sep):02x}){_QUOTED}", "")
    return F.when(record.contains('"'), piece_count(unquoted, sep)).otherwise(piece_count(record, sep))
