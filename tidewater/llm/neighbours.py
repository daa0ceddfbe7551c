"""Near-duplicate embeddings, linked through a neighbour graph that improves itself."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import components, saved
from tidewater.llm.search import usable
from tidewater.session import read_table

#: Neighbours listed per vector.
LISTED = 12
#: Random orders that start the graph, and the hyperplanes that make each.
ORDERS, PLANES = 8, 30
#: Vectors compared with each other at once.
BLOCK = 512
#: Vectors compared with all others to audit the groups, at most about.
AUDITED = 2000
#: The graph is refined until it groups so many of the audited vectors with all they link with, or the rounds are used up.
RECALL, ROUNDS = 0.995, 6

_NEIGHBOURS = "array<struct<score: double, node: long>>"


def _units(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # keeps squares within range
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare(rows: DataFrame, by: list, threshold: float) -> DataFrame:
    """Compare vectors that lie close together when ``rows`` (node, vector) are sorted ``by`` some columns.

    Returns per row and block the best neighbours and ``group``, the smallest node that
    it is connected to within the block by links of at least ``threshold``.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK].drop_duplicates("node").sort_values("node")
                for _, same in part.groupby(part["vector"].map(len)):
                    yield same

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in blocks(batches):
            nodes, units = part["node"].to_numpy(), _units(part["vector"])
            scores = units @ units.T
            linked = scores >= threshold
            np.fill_diagonal(linked, True)
            group = linked.argmax(axis=1)
            while True:  # nodes are sorted, so the first linked row is the smallest node
                lower = np.where(linked, group, len(nodes)).min(axis=1)
                if (lower == group).all():
                    break
                group = lower
            np.fill_diagonal(scores, -2)
            best = np.argsort(-scores, axis=1)[:, :min(LISTED, len(nodes) - 1)]
            found = np.round(np.take_along_axis(scores, best, axis=1), 12)
            yield pd.DataFrame({"node": nodes, "group": nodes[group], "neighbours": [
                [{"score": s, "node": n} for s, n in zip(*pair)] for pair in zip(found.tolist(), nodes[best].tolist())]})

    tasks = max(1, -(-rows.count() // (40 * BLOCK)))
    return (rows.repartitionByRange(tasks, *by).sortWithinPartitions(*by).select("node", "vector")
            .mapInPandas(run, f"node long, group long, neighbours {_NEIGHBOURS}"))


def _random_orders(vectors: DataFrame) -> DataFrame:
    """Every vector once per order, with the sides of random hyperplanes that it lies on.

    Sorted by side after side, similar vectors come close together, however many share a side.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["vector"].map(len)):
                planes = np.random.default_rng(length).standard_normal((length, ORDERS * PLANES))
                sides = (_units(same["vector"]) @ planes > 0).reshape(len(same), ORDERS, PLANES)
                codes = sides @ (1 << np.arange(PLANES)[::-1])
                for order in range(ORDERS):
                    yield same.assign(turn=order, code=codes[:, order])

    return vectors.mapInPandas(run, "node long, vector array<double>, turn int, code long")


def _join_neighbours(lists: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Compare the neighbours of every node with each other: those it lists, and the nearest that list it."""
    listed = lists.select(F.col("node").alias("host"), F.explode("neighbours").alias("n")).select(
        "host", F.col("n.node").alias("node"), F.col("n.score").alias("score"))
    nearest = Window.partitionBy("host").orderBy(F.desc("score"), "node")
    listing = (listed.select(F.col("node").alias("host"), F.col("host").alias("node"), "score")
               .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= LISTED))
    members = (listed.select("host", "node").unionByName(listing.select("host", "node"))
               .unionByName(lists.select(F.col("node").alias("host"), "node")).distinct())
    return _compare(members.join(vectors, "node"), ["host", "node"], threshold)


def _merge(found: DataFrame) -> DataFrame:
    """One list of best neighbours per node."""
    every = F.array_distinct(F.flatten(F.collect_list("neighbours")))
    return found.groupBy("node").agg(F.slice(F.sort_array(every, False), 1, LISTED).alias("neighbours"))


def _meet(hosts: DataFrame, guests: DataFrame, by: str, meet: Callable, schema: str) -> DataFrame:
    """Call ``meet(hosts, guests)`` for every chunk of hosts with every chunk of guests of the same ``by``.

    Both frames have the same columns, node among them.
    """
    def chunks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(by).agg(F.ceil(F.count("*") / (2 * BLOCK)).cast("int").alias(name))

    numbers = chunks(hosts, "rows").join(chunks(guests, "columns"), by)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(numbers, by).withColumn(f"{own}_at", F.pmod(F.xxhash64("node"), own).cast("int"))
                .withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .withColumn("is_host", F.lit(own == "rows")).drop("rows", "columns"))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        return meet(part[part["is_host"]], part[~part["is_host"]])

    return (dealt(hosts, "rows", "columns").unionByName(dealt(guests, "columns", "rows"))
            .groupBy(by, "rows_at", "columns_at").applyInPandas(run, schema))


def _links_of_full_lists(lists: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """All links between components of which one end has a list full of links, as pairs of components.

    Such an end may have no room for a link to another component. Its component's full vectors lie within
    some angle of one of them, the centre; whatever links with them lies within that angle and the
    threshold's together. Vectors of other components that do are compared with them, every one.
    ``members`` has (component, node, vector).
    """
    full = saved(lists.where(F.get("neighbours", F.lit(LISTED - 1))["score"] >= threshold).select("node")
                 .join(members, "node"), "full-vectors")
    centres = full.groupBy("component").agg(F.min_by("vector", "node").alias("centre"))

    def angles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                cosine = (_units(same["vector"]) * _units(same["centre"])).sum(axis=1)
                yield pd.DataFrame({"component": same["component"], "node": same["node"], "angle": np.arccos(np.clip(cosine, -1, 1))})

    away = saved(full.join(centres, "component").select("component", "node", "vector", "centre")
                 .mapInPandas(angles, "component long, node long, angle double"), "angles")
    reach = away.groupBy("component").agg(F.max("angle").alias("reach"))
    length = F.size("vector").alias("length")
    hosts = centres.join(reach, "component").select("component", F.col("component").alias("node"), F.col("centre").alias("vector"), "reach")
    # two full vectors meet where the reach is smaller; others have no reach of their own and go everywhere
    guests = (members.join(away.select("node", "component").join(reach, "component").select("node", "reach"), "node", "left")
              .select("component", "node", "vector", F.coalesce("reach", F.lit(float("inf"))).alias("reach")))
    slack = np.arccos(threshold) + 1e-6  # more than rounding can add to an angle

    def visit(at: pd.DataFrame, who: pd.DataFrame) -> pd.DataFrame:
        if at.empty or who.empty:
            return pd.DataFrame({"near": [], "component": [], "node": []})
        angle = np.arccos(np.clip(_units(at["vector"]) @ _units(who["vector"]).T, -1, 1))
        reach, component = at["reach"].to_numpy()[:, None], at["component"].to_numpy()[:, None]
        own_reach, own = who["reach"].to_numpy(), who["component"].to_numpy()
        goes = (reach < own_reach) | (reach == own_reach) & (component < own)
        row, column = np.nonzero(goes & (component != own) & (angle <= reach + slack))
        return pd.DataFrame({"near": component[row, 0], "component": own[column], "node": who["node"].to_numpy()[column]})

    visits = saved(_meet(hosts.select("*", length), guests.select("*", length), "length", visit,
                         "near long, component long, node long"), "visits").join(members.select("node", "vector"), "node")

    def link(at: pd.DataFrame, who: pd.DataFrame) -> pd.DataFrame:
        if at.empty or who.empty:
            return pd.DataFrame({"a": [], "b": []})
        linked = (_units(at["vector"]) @ _units(who["vector"]).T >= threshold).any(axis=0)
        return pd.DataFrame({"b": who["component"][linked].unique()}).assign(a=at["near"].iloc[0])[["a", "b"]]

    return _meet(full.select("node", F.col("component").alias("near"), "component", "vector"), visits, "near", link, "a long, b long").distinct()


def _recall(members: DataFrame, threshold: float) -> float:
    """Share of a bounded sample of linked vectors whose links all lead into their own component.

    ``members`` has (component, node, vector). The sample is compared with all vectors.
    """
    share = min(1.0, AUDITED / max(1, members.count()))
    sample = members.where(F.pmod(F.xxhash64(F.lit("audit"), "node"), F.lit(1_000_000)) < int(share * 1_000_000)).toPandas()
    by_length = {length: (same["node"].to_numpy(), same["component"].to_numpy()[:, None], _units(same["vector"]))
                 for length, same in sample.groupby(sample["vector"].map(len))}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["vector"].map(len)):
                if length in by_length:
                    nodes, component, units = by_length[length]
                    n, missed = np.zeros(len(nodes), int), np.zeros(len(nodes), int)
                    for at in range(0, len(same), BLOCK):
                        part = same.iloc[at:at + BLOCK]
                        linked = units @ _units(part["vector"]).T >= threshold
                        n += linked.sum(axis=1)
                        missed += (linked & (component != part["component"].to_numpy())).sum(axis=1)
                    yield pd.DataFrame({"node": nodes, "n": n, "missed": missed})[n > 0]

    found = members.mapInPandas(run, "node long, n long, missed long").groupBy("node").agg(F.sum("n").alias("n"), F.sum("missed").alias("missed"))
    whole = found.where("n > 1").agg(F.avg((F.col("missed") == 0).cast("int"))).first()[0]  # each finds itself
    return 1.0 if whole is None else whole


def _count_in_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Links of every node within its component, counted exactly.

    ``members`` (component, node, copies, vector) is cut into chunks, and every two
    chunks of a component meet in one task, which returns a count per node and no pairs.
    """
    chunks = F.ceil(F.col("size") / (2 * BLOCK)).cast("int")
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    dealt = (members.join(sizes, "component")
             .withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
             .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}))

    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        first, second = part[part["chunk"] == key[1]], part[part["chunk"] == key[2]]
        if first.empty or second.empty:
            return pd.DataFrame({"node": [], "n": []})
        linked = _units(first["vector"]) @ _units(second["vector"]).T >= threshold
        if key[1] == key[2]:
            np.fill_diagonal(linked, False)
            return pd.DataFrame({"node": first["node"], "n": linked @ first["copies"].to_numpy()})
        return pd.concat([pd.DataFrame({"node": first["node"], "n": linked @ second["copies"].to_numpy()}),
                          pd.DataFrame({"node": second["node"], "n": linked.T @ first["copies"].to_numpy()})])

    return (dealt.select("component", "low", "high", "chunk", "node", "copies", "vector")
            .groupBy("component", "low", "high").applyInPandas(run, "node long, n long")
            .groupBy("node").agg(F.sum("n").alias("n")))


def linked_vectors(rows: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Groups of vectors linked by steps of cosine ``threshold`` or more, in double precision.

    ``rows`` has (id, vector), vector being an array of doubles. Returns (id, n_links,
    component_id) for every row: the number of other rows linked directly, and the
    smallest id reachable. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once and count as linked copies. An empty table gives no rows.

    Random orders, in which similar vectors come close together, start a graph of
    nearest neighbours. A list can be full of links and have no room for more, so vectors with
    such lists are compared with everything around their component. Rounds of comparing the
    neighbours of each node with each other improve the graph, until an audit of some vectors
    against all finds their links within their components. These are then counted without
    listing them.
    """
    fit = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    vectors = saved(rows.where(fit).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")),
                    "distinct-vectors")
    only = vectors.select("node", "vector")
    found = saved(_compare(_random_orders(only), ["turn", "code", F.xxhash64("turn", "node")], threshold), "neighbours")
    links = found.where("group <> node").select(F.col("node").alias("a"), F.col("group").alias("b")).distinct()
    lists = saved(_merge(found), "neighbour-lists")

    def grouped(groups: DataFrame) -> DataFrame:
        return only.join(groups, "node", "left").select(F.coalesce("component", "node").alias("component"), "node", "vector")

    for turn in range(ROUNDS + 1):
        near = (lists.select(F.col("node").alias("a"), F.explode("neighbours").alias("n"))
                .where(F.col("n.score") >= threshold).select("a", F.col("n.node").alias("b")))
        groups = saved(components(links.unionByName(near)), "vector-groups")
        more = saved(_links_of_full_lists(lists, grouped(groups), threshold), "links-of-full-lists")
        if not more.isEmpty():
            known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = saved(components(known.unionByName(more)), "vector-groups")
        if turn == ROUNDS or _recall(grouped(groups), threshold) >= RECALL:
            break
        found = saved(_join_neighbours(lists, only, threshold), "neighbours")
        links = links.unionByName(found.where("group <> node").select(F.col("node").alias("a"), F.col("group").alias("b")))
        lists = saved(_merge(found.select("node", "neighbours").unionByName(lists)), "neighbour-lists")

    members = groups.join(vectors, groups["node"] == vectors["node"]).select("component", vectors["node"], "copies", "vector")
    counts = saved(_count_in_groups(members, threshold), "link-counts")
    classes = (vectors.join(groups, "node", "left").join(counts, "node", "left")
               .select("vector", F.coalesce("component", "node").alias("component_id"),
                       (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.select("id", F.when(fit, F.col("vector")).alias("vector")).join(classes, "vector", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))


def embedding_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of each group is kept."""
    rows = read_table(spark, table_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    return linked_vectors(rows).select(F.col("id").alias("vec_id"), "n_links", "component_id",
                                       (F.col("id") == F.col("component_id")).alias("kept"))
