"""A manifest of a corpus as a tree of hashes, with a proof for every row."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import saved
from tidewater.session import read_table

#: Consecutive nodes that share a parent.
FANOUT = 8
#: Levels of the tree that a task grows at a time, so it holds ``FANOUT ** LEVELS`` nodes.
LEVELS = 4


class Witnesses:
    """Grows a tree by appending nodes, and keeps a witness for each of them.

    A witness lists the siblings met on the way up, as ``left,right`` for each level, joined by ``;``. A node in an
    open run has the witness up to there; completing the run extends the witnesses of all nodes below it.
    """

    def __init__(self, levels: int) -> None:
        self.steps: list[list[str]] = []
        self.open: list[list[tuple[str, range]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> None:
        self.steps.append([])
        self._add(0, digest, range(len(self.steps) - 1, len(self.steps)))

    def _add(self, level: int, digest: str, below: range) -> None:
        self.open[level].append((digest, below))
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            step = "".join(digests[:i]) + "," + "".join(digests[i + 1:])
            for node in below:
                self.steps[node].append(step)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def root(self, levels: int) -> str:
        """Complete the open runs and return the node ``levels`` above the appended ones."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def _grown(nodes: pa.Table, levels: int) -> tuple[Witnesses, str]:
    """The tree above the nodes of one block. A block that is not alone in its tree is as high as a full one."""
    tree = Witnesses(levels)
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    total, height = nodes["nodes"][0].as_py(), 0
    while height < levels and FANOUT ** height < total:
        height += 1
    return tree, tree.root(height)


def _block_roots(levels: int):
    def of(key: tuple, nodes: pa.Table) -> pa.Table:
        total = -(-nodes["nodes"][0].as_py() // FANOUT ** levels)
        _, root = _grown(nodes.sort_by("position"), levels)
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "digest": [root], "nodes": [total]})

    return of


def _extended(levels: int):
    """Nodes of one block with their paths, given the path of the block's root."""
    def of(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        tree, _ = _grown(nodes, levels)
        end = [path] if (path := above["path"][0].as_py()) else []
        paths = pa.array([";".join([*steps, *end]) for steps in tree.steps], pa.string())
        top = pa.array([above["top"][0].as_py()] * len(paths), pa.string())
        return nodes.drop_columns(["digest", "nodes", "block"]).append_column("path", paths).append_column("top", top)

    return of


def _placed(rows: DataFrame, tree: Column, order: list[Column], digest: Column) -> DataFrame:
    """Rows with their tree, their position in it in the given order, and its number of nodes."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.select("*", tree.alias("tree"), digest.alias("digest"))
    stored = saved(keyed.repartitionByRange(tasks, "tree", *order, "digest").sortWithinPartitions("tree", *order, "digest")
                   .withColumn("_at", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("_at", 33)  # ids hold the task above bit 33 and the place in it below
    parts = stored.groupBy("tree", part.alias("_part")).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    by_tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(by_tree.orderBy("_part")) - F.col("_rows")
    starts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(by_tree).alias("nodes"))
    return (stored.withColumn("_part", part).join(starts, ["tree", "_part"])
            .withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def grow_trees(rows: DataFrame, tree: Column, order: list[Column], digest: Column, levels: int = LEVELS) -> list[DataFrame]:
    """The trees above ``rows`` in tiers that are ``levels`` levels apart: the rows first, one top per tree last.

    Within each ``tree``, a text that is never null, rows stand in the given order, equal ones by hash. While several
    nodes remain, each run of ``FANOUT`` becomes the SHA-256 of its hex digests, the last run too if it is shorter.
    ``digest`` gives the hash of a row. Repeated rows are rows of their own, and an empty table gives empty tiers. All
    columns of ``rows`` are stored with the tree, so leave out texts.

    A task grows one block of a tier; the roots of the blocks are the nodes of the next. So no tree is held in one task.
    """
    taken = {"tree", "digest", "position", "nodes", "block", "path", "top"} & set(rows.columns)
    if taken:
        raise ValueError(f"columns with names in use: {sorted(taken)}")
    tiers = [saved(_placed(rows, tree, order, digest), "manifest-tier")]
    while (tiers[-1].agg(F.max("nodes")).first()[0] or 0) > 1 or len(tiers) == 1:
        blocks = tiers[-1].select("tree", _block(levels), "position", "digest", "nodes").groupBy("tree", "block")
        roots = blocks.applyInArrow(_block_roots(levels), "tree string, position long, digest string, nodes long")
        tiers.append(saved(roots, "manifest-tier"))
    return tiers


def _block(levels: int) -> Column:
    return F.floor(F.col("position") / FANOUT ** levels).alias("block")


def extend_paths(tiers: list[DataFrame], tops: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The rows of the first tier with their paths up to ``top``.

    ``tops`` has the columns ``tree``, ``path`` and ``top``: how the top of each tree goes on in a larger one, with
    an empty path if it does not. A path lists the siblings at each level as ``left,right``, joined by ``;``. From
    tier to tier, each block extends the witnesses of its nodes by that of its root.
    """
    above = tops.select("tree", F.lit(0).cast("long").alias("position"), "path", "top")
    for tier in reversed(tiers[:-1]):
        nodes = tier.select("*", _block(levels))
        kept = [f for f in nodes.schema if f.name not in ("digest", "nodes", "block")]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", path string, top string"
        above = (nodes.groupBy("tree", "block").cogroup(above.select("tree", "position", "path", "top").groupBy("tree", "position"))
                 .applyInArrow(_extended(levels), schema))
    return above.drop("position")


def merkle_paths(rows: DataFrame, tree: Column, order: list[Column], digest: Column, levels: int = LEVELS) -> DataFrame:
    """``rows`` with their ``tree``, the ``path`` from their hash to its top, and that ``top``; see :func:`grow_trees`."""
    tiers = grow_trees(rows, tree, order, digest, levels)
    return extend_paths(tiers, tiers[-1].select("tree", F.lit("").alias("path"), F.col("digest").alias("top")), levels)


def folded(digest: Column, path: Column) -> Column:
    """The top that a row's hash leads to along a path of siblings."""
    def parent(below: Column, step: Column) -> Column:
        return F.sha2(F.concat(F.substring_index(step, ",", 1), below, F.substring_index(step, ",", -1)), 256)
    return F.aggregate(F.when(path == "", F.array().cast("array<string>")).otherwise(F.split(path, ";")), digest, parent)


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written as its length in UTF-8 bytes, a colon and itself; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def document_proofs(spark: SparkSession, table_dir: str, levels: int = LEVELS) -> DataFrame:
    """Leaf, tree tops and proof of every document, and whether the document as found still leads to the root.

    Each language has a tree of its own, and their tops form the tree of the whole corpus. To show that the
    proofs tell changes apart, a third of the documents, by a hash of their ids, is folded up with its text in lower case.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = read_table(spark, table_dir, "documents").select(
        "doc_id", "lang", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, changed).alias("found"))
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    tiers = grow_trees(leaves, language, [F.col("doc_id")], F.col("leaf"), levels)
    tops = tiers[-1].select(F.col("tree").alias("language"), F.col("digest").alias("subroot"))
    corpus = saved(merkle_paths(tops, F.lit("corpus"), [F.col("language")], F.col("subroot"), levels)
                   .drop("tree").withColumnRenamed("language", "tree"), "corpus-tree")
    proved = extend_paths(tiers, corpus, levels).withColumnRenamed("top", "root").join(corpus.select("tree", "subroot"), "tree")
    return (proved.select("doc_id", "leaf", "subroot", "root", F.sha2(F.translate("path", ",;", ""), 256).alias("proof_sha256"),
                          folded(F.col("found"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
