"""Join helpers.

Spark chooses the join algorithm from table statistics (broadcast below
``spark.sql.autoBroadcastJoinThreshold``, sort-merge otherwise, re-planned by AQE at
run time). A side is only forced to broadcast after its estimated size has been
checked against a bound; otherwise the choice is left to the planner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in bytes, that ``broadcast_if_small`` will ship to every executor.
BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate for the optimized plan (an upper bound for file scans).

    A plan whose size Spark cannot know (for example rows built in the driver without
    statistics) reports the maximum, so it is never broadcast by :func:`broadcast_if_small`.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(size.toString())


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``limit`` bytes."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def inner_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Equi-join; unmatched rows and null keys drop out."""
    return left.join(right, on=on, how="inner")


def broadcast_lookup(df: DataFrame, lookup: DataFrame, on: Sequence[str] | str, how: str = "left",
                     limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Join a small lookup table to every row, broadcasting it when its size allows."""
    return df.join(broadcast_if_small(lookup, limit), on=on, how=how)


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` with a match in ``keys`` (each row at most once)."""
    return df.join(keys, on=on, how="left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` without a match in ``keys``."""
    return df.join(keys, on=on, how="left_anti")


def sql_over_views(spark, sql: str, **frames: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and query them with SQL."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def create_database(spark, database: str, location: str | None = None) -> None:
    """Create a database (optionally at a location) if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def list_tables(spark, database: str) -> DataFrame:
    """Tables stored in a database (temporary views are left out)."""
    return spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary")


def drop_database(spark, database: str) -> None:
    """Drop a database and every table in it."""
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
