"""Periods of validity of document versions, built and extended in batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, key: str, time: str, value: Column, name: str, forward: bool = False) -> DataFrame:
    """Add ``value`` of the row before each one (after it, if ``forward``) in the order of ``time``; null at the end.

    ``time`` is a timestamp and differs between the rows of a key. Rows are ordered within calendar months,
    and months among each other, so a key with very many rows is spread over tasks.
    """
    month = F.date_trunc("month", F.col(time))
    step, edge = (F.lead, F.min_by) if forward else (F.lag, F.max_by)
    rows = df.withColumn("_month", month)
    within = step(F.struct(value.alias("value"))).over(Window.partitionBy(key, "_month").orderBy(time))
    months = rows.groupBy(key, "_month").agg(edge(F.struct(value.alias("value")), F.col(time)).alias("_edge"))
    beyond = months.select(key, "_month", step("_edge").over(Window.partitionBy(key).orderBy("_month")).alias("_beyond"))
    return (rows.withColumn("_within", within).join(beyond, [key, "_month"])
            .withColumn(name, F.coalesce("_within", "_beyond")["value"]).drop("_month", "_within", "_beyond"))


def validity_periods(versions: DataFrame, key: str, time: str, order: Sequence[str]) -> DataFrame:
    """One row per period in which a document stayed the same.

    Of versions of one ``key`` and ``time``, the one last by ``order`` counts. Adds ``valid_from``, ``valid_to`` (null
    for the last period of a key) and ``last_seen``, the time of the period's last version; ``time`` is left out.
    """
    names = [name for name in versions.columns if name not in (key, time)]
    ranked = F.struct(*[F.col(name).alias(f"_{i}") for i, name in enumerate(order)],
                      F.struct(*[name for name in versions.columns if name != key]).alias("document"))
    single = versions.groupBy(key, time).agg(F.max(ranked)["document"].alias("document")).select(
        key, time, F.struct(*[F.col("document")[name].alias(name) for name in names]).alias("document"))
    known = with_neighbour(single, key, time, F.struct("document", time), "_before")
    starts = known.where(F.col("_before").isNull() | ~F.col("document").eqNullSafe(F.col("_before.document"))).select(
        key, "document", F.col(time).alias("valid_from"), F.col(f"_before.{time}").alias("_last_before"))
    periods = with_neighbour(starts, key, "valid_from", F.struct("valid_from", "_last_before"), "_next", forward=True)
    newest = versions.groupBy(key).agg(F.max(time).alias("_newest"))
    return periods.join(newest, key).select(
        key, "document.*", "valid_from", F.col("_next.valid_from").alias("valid_to"),
        F.coalesce("_next._last_before", "_newest").alias("last_seen"))


def extend_history(history: DataFrame, versions: DataFrame, key: str, time: str, order: Sequence[str]) -> DataFrame:
    """``history`` (see :func:`validity_periods`) with newer ``versions`` merged in.

    Versions are at most as old as the newest ones known of their keys. Only the last periods
    of the keys that have new versions are worked out again.
    """
    since = versions.groupBy(key).agg(F.min(time).alias("_since"))
    marked = history.join(since, key, "left")
    touched = F.col("_since").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("_since")))
    names = [name for name in versions.columns if name != time]
    ends = marked.where(touched).select(*names, F.explode(F.array_distinct(F.array("valid_from", "last_seen"))).alias(time))
    renewed = validity_periods(ends.unionByName(versions), key, time, order)
    return marked.where(~touched).drop("_since").unionByName(renewed)
