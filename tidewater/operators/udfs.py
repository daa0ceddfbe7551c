"""Entry points for user code that built-in expressions cannot state.

All of these move data to Python in Arrow batches (never row by row) and keep the
work partitioned by Spark: a map runs per batch of a partition, a grouped reduce per
key after a shuffle, and ``reduce_by_key`` folds each partition before the shuffle
so a key that holds a third of the rows costs one partial value per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_rows(df: DataFrame, fn: Callable[[pd.Series], pd.Series], col: str, return_type: T.DataType | str,
             out: str) -> DataFrame:
    """Add ``out`` = ``fn`` applied to batches of ``col`` (a vectorised pandas UDF)."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(F.col(col)))


def predicate(fn: Callable[[pd.Series], pd.Series], col: str) -> Column:
    """A boolean pandas UDF usable in ``filter``."""
    return F.pandas_udf(fn, T.BooleanType())(F.col(col))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str,
                  setup: Callable[[], object] | None = None) -> DataFrame:
    """Zero or more output rows per input row; ``setup`` runs once per task (for example to
    load a dictionary) and its result is passed to ``fn`` as ``fn(batch, state)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup else None
        for batch in batches:
            yield fn(batch, state) if setup else fn(batch)
    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: T.StructType | str) -> DataFrame:
    """``fn`` sees every row of one key at once and returns any number of rows.

    All rows of a key meet in one task, so use it only where a key's rows fit in memory.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: str, merge: Callable[[pd.Series], object],
                  value_type: str = "double") -> DataFrame:
    """Fold the values of each key with an associative, commutative ``merge``.

    Each partition is folded per key first (a map-side combine inside ``mapInPandas``),
    then the partial results, at most one per key and task, are folded per key again.
    """
    keys = list(keys)
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)
    schema = f"{key_ddl}, {value} {value_type}"

    def fold(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.groupby(keys, dropna=False, sort=False)[value].agg(merge).reset_index()

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for batch in batches:
            part = fold(batch)
            acc = part if acc is None else fold(pd.concat([acc, part], ignore_index=True))
        if acc is not None:
            yield acc

    def final(group: pd.DataFrame) -> pd.DataFrame:
        out = group[keys].iloc[:1].copy()
        out[value] = merge(group[value])
        return out
    return df.select(*keys, value).mapInPandas(partial, schema).groupBy(*keys).applyInPandas(final, schema)


def pandas_transform(df: DataFrame, fn: Callable, index_col: str | None = None) -> DataFrame:
    """Run pandas-style code on the distributed data through the pandas API on Spark."""
    psdf = df.pandas_api(index_col=index_col)
    return fn(psdf).to_spark(index_col=index_col)
