"""Set-based operations on document collections stored as nested tables.

A collection is a DataFrame with an id column plus struct and array columns. Changes
never mutate in place: each returns the new snapshot, which the caller stores as a
new table version. "First match" means the matching document with the lowest id;
that id is found by one aggregate (a single row) and joined back on the id, so a
change touches exactly one document however large the collection is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HIT = "__first_match_id"


def latest_versions(versions: DataFrame, id_col: str, order: Sequence[str | Column]) -> DataFrame:
    """One row per id: the version that sorts last by ``order`` (the newest wins).

    A grouped ``max`` over a struct of the order keys and the whole row, so each id is
    reduced on every task before the shuffle and no id ever needs all its versions in
    memory at once.
    """
    cols = versions.columns
    keyed = F.struct(*[(F.col(o) if isinstance(o, str) else o).alias(f"__k{i}") for i, o in enumerate(order)],
                     F.struct(*cols).alias("__row"))
    best = versions.groupBy(id_col).agg(F.max(keyed).alias("__best"))
    # the grouping column itself, so that a filter on ids moves below the aggregate to the scan
    return best.select(*[F.col(c) if c == id_col else F.col("__best.__row")[c].alias(c) for c in cols])


def doc_insert(coll: DataFrame, new: DataFrame, id_col: str, make_id: Callable[[], Column]) -> DataFrame:
    """Append documents; a new document without an id gets ``make_id()``.

    If ``make_id`` is random, store the result before reading it: each reading would make new ids.
    """
    filled = new.withColumn(id_col, F.coalesce(F.col(id_col), make_id()))
    return coll.unionByName(filled.select(*coll.columns), allowMissingColumns=True)


def doc_upsert(coll: DataFrame, new: DataFrame, id_col: str, order: Sequence[str | Column]) -> DataFrame:
    """Merge ``new`` versions into the collection by id; the version last by ``order`` wins."""
    return latest_versions(coll.unionByName(new.select(*coll.columns)), id_col, order)


def doc_get(coll: DataFrame, id_col: str, ids: Sequence) -> DataFrame:
    """Documents whose id is in ``ids`` (each at most once)."""
    return coll.filter(F.col(id_col).isin(list(dict.fromkeys(ids))))


def doc_find(coll: DataFrame, where: Column | None = None, one: bool = False, id_col: str = "_id") -> DataFrame:
    """All documents, all matches, or only the first match (lowest id)."""
    hits = coll if where is None else coll.filter(where)
    return hits.orderBy(F.col(id_col).asc()).limit(1) if one else hits


def doc_filter_nested(coll: DataFrame, path: str, value) -> DataFrame:
    """Documents whose field at a dotted path (such as ``address.zipcode``) equals ``value``."""
    return coll.filter(F.col(path) == F.lit(value))


def doc_unwind_count(coll: DataFrame, array: str, key: str, name: str = "count") -> DataFrame:
    """Array elements per value of the element field ``key``; empty or null arrays add nothing."""
    return (coll.select(F.explode(array).alias("__e"))
            .groupBy(F.col(f"__e.{key}").alias(key)).agg(F.count("*").alias(name)))


def first_match(coll: DataFrame, where: Column, id_col: str) -> DataFrame:
    """The collection with a boolean column marking the first match (lowest matching id)."""
    hit = coll.filter(where).agg(F.min(id_col).alias(_HIT))
    joined = coll.join(F.broadcast(hit), coll[id_col] == hit[_HIT], "left")
    return joined.withColumn(_HIT, F.col(_HIT).isNotNull())


def _apply(coll: DataFrame, where: Column, id_col: str, many: bool,
           changes: Callable[[Column], Mapping[str, Column]]) -> DataFrame:
    if many:
        marked = coll.withColumn(_HIT, F.coalesce(where, F.lit(False)))
    else:
        marked = first_match(coll, where, id_col)
    hit = F.col(_HIT)
    updates = changes(hit)
    return marked.select(*[updates.get(c, F.col(c)).alias(c) for c in coll.columns])


def doc_set(coll: DataFrame, where: Column, values: Mapping[str, object], id_col: str = "_id",
            many: bool = False) -> DataFrame:
    """Set top-level fields on the first match (or every match with ``many``)."""
    return _apply(coll, where, id_col, many,
                  lambda hit: {c: F.when(hit, F.lit(v)).otherwise(F.col(c)) for c, v in values.items()})


def doc_increment(coll: DataFrame, where: Column, deltas: Mapping[str, int], id_col: str = "_id",
                  many: bool = False) -> DataFrame:
    """Add a signed amount to numeric fields of the first match (a missing value counts as 0)."""
    def changes(hit):
        out = {}
        for c, d in deltas.items():
            dtype = coll.schema[c].dataType
            out[c] = F.when(hit, (F.coalesce(F.col(c), F.lit(0)) + F.lit(d)).cast(dtype)).otherwise(F.col(c))
        return out
    return _apply(coll, where, id_col, many, changes)


def set_in_array(array: str, element_where: Callable[[Column], Column], values: Mapping[str, object]) -> Column:
    """The array with the given fields replaced on every element that matches."""
    def update(e):
        changed = e
        for f, v in values.items():
            changed = changed.withField(f, v if isinstance(v, Column) else F.lit(v))
        return F.when(element_where(e), changed).otherwise(e)
    return F.transform(F.col(array), update)


def doc_set_in_array(coll: DataFrame, where: Column, array: str, element_where: Callable[[Column], Column],
                     values: Mapping[str, object], id_col: str = "_id", many: bool = False) -> DataFrame:
    """Set fields on the matching elements of an array inside the first matching document."""
    new_array = set_in_array(array, element_where, values)
    return _apply(coll, where, id_col, many,
                  lambda hit: {array: F.when(hit, new_array).otherwise(F.col(array))})


def doc_update(coll: DataFrame, where: Column, changes: Mapping[str, Callable[[Column], Column]],
               id_col: str = "_id") -> tuple[DataFrame, DataFrame]:
    """Apply several field changes to the first match at once.

    ``changes`` maps a field to a function of its current value. The match is resolved
    before anything changes, so a change to a matched field cannot move the match.
    Returns (new collection, the changed document as it is after the change).
    """
    marked = first_match(coll, where, id_col)
    hit = F.col(_HIT)
    updates = {c: F.when(hit, fn(F.col(c))).otherwise(F.col(c)) for c, fn in changes.items()}
    out = marked.select(*[updates.get(c, F.col(c)).alias(c) for c in coll.columns], hit.alias(_HIT))
    return out.drop(_HIT), out.filter(hit).drop(_HIT)


def doc_delete(coll: DataFrame, where: Column, id_col: str = "_id", many: bool = False) -> DataFrame:
    """Remove the first match (or every match with ``many``); no match removes nothing."""
    if many:
        return coll.filter(~F.coalesce(where, F.lit(False)))
    hit = coll.filter(where).agg(F.min(id_col).alias(_HIT))
    return coll.join(F.broadcast(hit), coll[id_col] == hit[_HIT], "left_anti")


def doc_top_k(coll: DataFrame, order: Sequence[Column], k: int, where: Column | None = None,
              rank: str = "rank") -> DataFrame:
    """The first ``k`` matching documents under ``order``, with their rank."""
    hits = coll if where is None else coll.filter(where)
    top = hits.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
