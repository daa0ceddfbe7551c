"""Words that differ by one letter, grouped under their most frequent spelling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import saved
from tidewater.session import read_table

#: Letters a to z have a count each; all others share six.
DIMENSIONS = 32
#: Words in a leaf of a tree, which are compared one by one.
LEAF_WORDS = 32
#: Letters of all words of one length that a task searches at a time.
TASK_LETTERS = 500_000
#: Words of one length from which its tasks' boxes are cut. They set how evenly the work is dealt, not what is found.
SAMPLE_WORDS = 10_000


def letters(words: pd.Series) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word, up to 255 times."""
    place = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % (DIMENSIONS - 26))
    flat = (np.arange(len(codes))[:, None] * DIMENSIONS + place).ravel()
    return np.minimum(np.bincount(flat, minlength=len(codes) * DIMENSIONS), 255).reshape(-1, DIMENSIONS).astype(np.int16)


def in_reach(counts: np.ndarray, low: np.ndarray, high: np.ndarray, more: int, fewer: int) -> np.ndarray:
    """Whether a box of letter counts can be reached with ``more`` added and ``fewer`` removed letters."""
    return (np.maximum(low - counts, 0).sum(-1) <= more) & (np.maximum(counts - high, 0).sum(-1) <= fewer)


def halves(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and the count after which to split words into two parts, or None if all have equal counts."""
    spread = counts.var(axis=0)
    if not spread.any():
        return None
    letter = int(spread.argmax())
    values, sizes = np.unique(counts[:, letter], return_counts=True)
    below = np.cumsum(sizes)[:-1]
    return letter, int(values[np.abs(2 * below - len(counts)).argmin()])


def close_counts(targets: np.ndarray, queries: np.ndarray, more: int, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of queries and targets whose letter counts differ by ``more`` and ``fewer`` at most.

    Builds a k-d tree over the targets and sends all queries down together, dropping at each node
    those that cannot reach the box around its words.
    """
    stack = [(np.arange(len(targets)), np.arange(len(queries)))]
    while stack:
        words, seekers = stack.pop()
        box = targets[words]
        seekers = seekers[in_reach(queries[seekers], box.min(0), box.max(0), more, fewer)]
        if not len(seekers):
            continue
        split = halves(box) if len(words) > LEAF_WORDS else None
        if split is not None:
            left = box[:, split[0]] <= split[1]
            stack += [(words[left], seekers), (words[~left], seekers)]
            continue
        for some in np.array_split(words, -(-len(words) // LEAF_WORDS)):
            for few in np.array_split(seekers, -(-len(seekers) // 4096)):
                near = targets[some][None, :, :]
                query, target = np.nonzero(in_reach(queries[few][:, None, :], near, near, more, fewer))
                yield few[query], some[target]


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether one replaced letter, or one inserted into ``short``, gives ``long``; row by row, equal words not."""
    size, extra = short.shape[1], long.shape[1] - short.shape[1]
    head = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(1)
    tail = np.logical_and.accumulate(short[:, ::-1] == long[:, ::-1][:, :size], axis=1).sum(1)
    return (head + tail >= size - 1 + extra) & ((head < size) | (extra == 1))


def _boxes(words: pd.Series, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of ``parts`` boxes at most, which cover all letter counts and do not overlap."""
    boxes = [(letter_counts(letters(words)), np.zeros(DIMENSIONS, np.int16), np.full(DIMENSIONS, 255, np.int16))]
    while len(boxes) < parts:
        at = max(range(len(boxes)), key=lambda i: len(boxes[i][0]))
        counts, low, high = boxes[at]
        split = halves(counts) if len(counts) > 1 else None
        if split is None:
            break
        letter, last = split
        left = counts[:, letter] <= last
        ends, begins = high.copy(), low.copy()
        ends[letter], begins[letter] = last, last + 1
        boxes[at:at + 1] = [(counts[left], low, ends), (counts[~left], begins, high)]
    return np.array([low for _, low, _ in boxes]), np.array([high for _, _, high in boxes])


def _sent_to_boxes(boxes: dict[int, tuple[np.ndarray, np.ndarray]]):
    """Each word goes to its own box, and as a query to all boxes of its length and the next that one edit can reach."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby("length"):
                counts = letter_counts(letters(rows["word"]))
                for size, fewer in ((length, 1), (length + 1, 0)):
                    if size not in boxes:
                        continue
                    for part, (low, high) in enumerate(zip(*boxes[size])):
                        home = in_reach(counts, low, high, 0, 0) & (size == length)
                        sent = in_reach(counts, low, high, 1, fewer)
                        yield rows[sent].assign(size=size, part=part, home=home[sent])[["size", "part", "home", "length", "word", "n"]]

    return run


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of one box, and each that looks for others there, the near words found and the most frequent one."""
    targets = rows[rows["home"]].reset_index(drop=True)
    found = []
    for length, queries in rows.groupby("length"):
        if not len(targets):
            break
        queries = queries.reset_index(drop=True)
        same = length == targets["length"][0]
        codes, others = letters(queries["word"]), letters(targets["word"])
        for query, target in close_counts(letter_counts(others), letter_counts(codes), 1, int(same)):
            near = one_edit_apart(codes[query], others[target])
            a, b = queries.iloc[query[near]], targets.iloc[target[near]]
            pairs = pd.DataFrame({"word": a["word"].array, "n": a["n"].array, "near": b["word"].array, "near_n": b["n"].array})
            found.append(pairs[pairs["word"] < pairs["near"]] if same else pairs)  # else both would find each other
    if not found:
        return pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []})
    pairs = pd.concat(found)
    turned = pairs.rename(columns={"word": "near", "n": "near_n", "near": "word", "near_n": "n"})
    both = pd.concat([pairs, turned]).sort_values(["near_n", "near"], ascending=[False, True])
    groups = both.groupby("word", sort=False)
    return groups.first().assign(n_near=groups.size()).reset_index()[["word", "n_near", "near_n", "near"]]


def near_words(words: DataFrame, task_letters: int = TASK_LETTERS) -> DataFrame:
    """How many of the words are one edit from each, and the most frequent of these.

    ``words`` has distinct, non-empty ``word`` and their counts ``n``. Returns (word, n_near, near, near_n) for words that have
    any; on equal counts ``near`` is the first in code-point order. An edit inserts, deletes or replaces one code point.

    An edit changes the letter counts by one letter more, one fewer, or both. So words are searched by pairs of lengths in
    k-d trees over their letter counts, and only words with close counts are compared letter by letter. Lengths with more than
    ``task_letters`` letters are cut into boxes for several tasks; a word also looks into all boxes in its reach.
    """
    sized = saved(words.select("word", "n", F.length("word").alias("length")), "sized-words")
    parts = {row["length"]: -(-row["length"] * row["count"] // task_letters) for row in sized.groupBy("length").count().collect()}
    boxes = {}
    for length, number in parts.items():
        sample = ["a" * length]
        if number > 1:
            some = sized.where(F.col("length") == length).orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS)
            sample = [row["word"] for row in some.select("word").collect()]
        boxes[length] = _boxes(pd.Series(sample), number)
    sent = sized.mapInPandas(_sent_to_boxes(boxes), "size int, part int, home boolean, length int, word string, n long")
    found = sent.groupBy("size", "part").applyInPandas(_near_words, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best["near"].alias("near"), (-best["order"]).alias("near_n"))


def spelling_variants(words: DataFrame, ratio: int = 2, task_letters: int = TASK_LETTERS) -> DataFrame:
    """``words`` (see :func:`near_words`) with the more frequent spelling of each, and the last one that leads to.

    Adds ``n_near``; ``form`` and ``form_n``, the most frequent near word if it occurs ``ratio`` times as often, else null; and
    ``root``, reached from form to form, the word itself if it has none. An empty table gives no rows.
    """
    words = saved(words.select("word", "n"), "counted-words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    forms = saved(words.join(near_words(words, task_letters), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "spelling-forms")
    steps, moved = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), True
    while moved:  # each round doubles the way covered
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = saved(steps.join(ahead, "root", "left").select("word", "root", "further"), "spelling-roots")
        moved = not joined.where("further IS NOT NULL").isEmpty()
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def typed_words(doc_id: Column, text: Column) -> Column:
    """The words of a text in which one of 97 has lost a letter, as in typing; a hash of id and word decides which."""
    runs = F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                F.lit(r"[a-zÀ-ÿ]+"), F.lit(0))

    def typed(word: Column) -> Column:
        lot = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), word))
        place = (lot % F.length(word)).cast("int")
        return F.when(lot % 97 == 0, F.concat(F.substring(word, F.lit(1), place), F.substring(word, place + 2, F.length(word)))).otherwise(word)
    return F.transform(runs, typed)


def document_words(spark: SparkSession, table_dir: str, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Words of all documents, with slips of typing put in, grouped under their most frequent spelling."""
    documents = read_table(spark, table_dir, "documents")
    every = documents.select(F.explode(typed_words(F.col("doc_id"), F.col("text"))).alias("word"))
    words = (every.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
             .where(F.col("n") >= least_count))
    return spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
