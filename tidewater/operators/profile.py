"""Profiling and aggregation operators.

Each operator is one aggregate (partial on every task, final after one shuffle), and
per-column results are produced by building an array of structs inside that one
aggregate and exploding it, so a table is scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.clean import is_missing


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def per_column(df: DataFrame, cols: Sequence[str], build) -> DataFrame:
    """One aggregate over ``df`` giving one row per column; ``build(name)`` returns the
    aggregate expressions (aliased) for that column."""
    arr = F.array(*[F.struct(F.lit(c).alias("column"), *build(c)) for c in cols])
    return df.agg(arr.alias("per_column")).select(F.inline("per_column"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows where it is null, and rows where it is NaN (0 for non-float columns)."""
    types = _types(df)
    cols = list(cols or df.columns)

    def build(c):
        is_float = isinstance(types[c], (T.DoubleType, T.FloatType))
        nans = F.count_if(F.isnan(c)) if is_float else F.lit(0).cast("bigint")
        return [F.count_if(F.col(c).isNull()).alias("nulls"), nans.alias("nans")]
    return per_column(df, cols, build)


def text_column_profile(df: DataFrame, cols: Sequence[str] | None = None,
                        na_marker: str = "n/a") -> DataFrame:
    """Per text column: nulls, cells equal to a missing-value marker, distinct values
    (null counted as one value) and whether the column is complete.

    The table is unpivoted into (column, value) pairs so the distinct count is one
    grouped aggregate that de-duplicates pairs on each task before shuffling.
    """
    cols = list(cols or df.columns)
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])))
    v = F.col("value")
    agg = pairs.groupBy("column").agg(
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(F.lower(F.trim(v)) == na_marker).alias("na_text"),
        F.count_distinct(v).alias("non_null_distinct"))
    return agg.select(
        "column", "nulls", "na_text",
        (F.col("non_null_distinct") + F.when(F.col("nulls") > 0, 1).otherwise(0)).cast("bigint").alias("distinct"),
        (F.col("nulls") == 0).alias("complete"))


def string_cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct values per string column, null counted as one, in one grouped aggregate."""
    types = _types(df)
    cols = [c for c in (cols or df.columns) if isinstance(types[c], T.StringType)]
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])))
    has_null = F.max(F.col("value").isNull().cast("int"))
    return pairs.groupBy("column").agg((F.count_distinct("value") + has_null).alias("distinct"))


def choose_encodings(cardinality: DataFrame, drop_above: int = 100, ordinal_above: int = 10) -> DataFrame:
    """Per column: drop above ``drop_above`` values, ordinal above ``ordinal_above``, else one-hot."""
    d = F.col("distinct")
    enc = (F.when(d > drop_above, "drop").when(d > ordinal_above, "ordinal").otherwise("one_hot"))
    return cardinality.withColumn("encoding", enc)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination; null is its own group."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def share_of_total(df: DataFrame, key: str, count_name: str = "count", share_name: str = "share",
                   within: Sequence[str] = ()) -> DataFrame:
    """Rows per key and their fraction of all rows (or of the rows of their ``within`` group).

    The total is summed over the grouped rows, never over the input rows.
    """
    counts = df.groupBy(*within, key).agg(F.count("*").alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(*within))
    return counts.withColumn(share_name, F.col(count_name) / total)


def group_max(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Largest value per key."""
    return df.groupBy(*keys).agg(F.max(value).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, where: Column | None = None) -> DataFrame:
    """The first ``k`` rows under ``order`` (planned as a per-task top-k and a final merge)."""
    if where is not None:
        df = df.filter(where)
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Top ``k`` rows with their rank 1..k.

    The limit runs first (a bounded top-k), so the ranking window only ever sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, typed, NaN excluded."""
    types = _types(df)

    def build(c):
        x = F.when(~is_missing(c, types[c]), F.col(c)).cast("double")
        return [F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"), F.max(x).alias("max")]
    return per_column(df, cols, build)


#: Most values that the last pass of an exact quantile counts one by one.
MAX_HELD = 100_000


def exact_quantiles_of(df: DataFrame, values: dict[str, Column], probs=(0.25, 0.5, 0.75),
                       accuracy: int = 100_000, max_held: int = MAX_HELD) -> DataFrame:
    """Exact interpolated quantiles of several value expressions, one row per expression.

    Columns: ``column`` (the key of ``values``) and ``q<percent>`` per probability, each
    interpolated at position p * (n - 1) of that expression's sorted values; null and
    NaN are skipped. The values at the wanted places are found by narrowing: a mergeable quantile sketch
    (rank error at most n / accuracy) proposes two values around each place, and a count tells whether it is one of
    them or between which of them it lies. That is repeated inside the range until it
    holds at most ``max_held`` values, which the last pass sorts. All expressions share
    the passes, and no task ever holds more, however large the table is.
    """
    names = [f"q{int(round(p * 100))}" for p in probs]
    keys = list(values)
    vals = df.select(*[F.when(~F.isnan(e.cast("double")), e.cast("double")).alias(f"__v{i}") for i, e in enumerate(values.values())])
    sizes = vals.agg(*[F.count(f"__v{i}") for i in range(len(keys))]).first()
    # (expression, place) -> the open range its value lies in, the number of values before it, and of those in it
    ranges = {(i, place): (None, None, 0, n) for i, n in enumerate(sizes) if n
              for p in probs for place in (int(p * (n - 1)), min(int(p * (n - 1)) + 1, n - 1))}
    found: dict[tuple[int, int], float] = {}

    def inside(i: int, low: float | None, high: float | None) -> Column:
        x = F.col(f"__v{i}")
        kept = x if low is None else F.when(x > F.lit(low), x)
        return kept if high is None else F.when(x < F.lit(high), kept)

    margin = 4.0 / accuracy
    while wide := [(spot, around) for spot, around in ranges.items() if around[3] > max_held]:
        guesses = vals.agg(*[F.percentile_approx(
            inside(i, low, high), [max(0.0, (place - before) / held - margin), min(1.0, (place - before) / held + margin)],
            accuracy).alias(f"g{j}") for j, ((i, place), (low, high, before, held)) in enumerate(wide)]).first()
        counts = vals.agg(*[F.count_if(compared).alias(f"c{j}_{k}_{m}") for j, ((i, _), _) in enumerate(wide)
                            for k, value in enumerate(guesses[j])
                            for m, compared in enumerate((F.col(f"__v{i}") < F.lit(value), F.col(f"__v{i}") <= F.lit(value)))]).first()
        for j, ((i, place), (low, high, before, held)) in enumerate(wide):
            end = before + held
            for k, value in enumerate(guesses[j]):
                below, up_to = counts[f"c{j}_{k}_0"], counts[f"c{j}_{k}_1"]
                if below <= place < up_to:
                    found[i, place] = value
                elif up_to <= place and up_to > before:
                    low, before = value, up_to
                elif place < below < end:
                    high, end = value, below
            ranges[i, place] = low, high, before, 0 if (i, place) in found else end - before

    def at(i: int, place: int) -> Column:
        if (i, place) in found:
            return F.lit(found[i, place])
        low, high, before, _ = ranges[i, place]
        return F.get(F.array_sort(F.collect_list(inside(i, low, high))), F.lit(place - before))

    rows = []
    for i, (key, n) in enumerate(zip(keys, sizes)):
        cells = []
        for p in probs:
            position = p * (n - 1)
            if not n:
                cells.append(F.lit(None).cast("double"))
                continue
            low, high = at(i, int(position)), at(i, min(int(position) + 1, n - 1))
            cells.append(F.when(low == high, low).otherwise(low + (high - low) * F.lit(position - int(position))))
        rows.append(F.struct(F.lit(key).alias("column"), *[cell.alias(name) for cell, name in zip(cells, names)]))
    return vals.agg(F.array(*rows).alias("q")).select(F.inline("q"))


def exact_quantiles(df: DataFrame, value: Column | str, probs=(0.25, 0.5, 0.75), accuracy: int = 100_000,
                    names: Sequence[str] | None = None) -> DataFrame:
    """One row of exact quantiles of one value (see :func:`exact_quantiles_of`)."""
    expr = F.col(value) if isinstance(value, str) else value
    out = exact_quantiles_of(df, {"value": expr}, probs, accuracy)
    default = [f"q{int(round(p * 100))}" for p in probs]
    return out.select(*[F.col(d).alias(n) for d, n in zip(default, names or default)])


def exact_quartiles(df: DataFrame, cols: Sequence[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact interpolated quantiles per column over values neither null nor NaN, one row per column.

    All columns share the same aggregate passes.
    """
    return exact_quantiles_of(df, {c: F.col(c) for c in cols}, probs)


def group_means(df: DataFrame, key: str, cols: Sequence[str], prefix: str = "mean_",
                count_name: str = "rows") -> DataFrame:
    """Rows and mean of every listed column per key (null and NaN skipped)."""
    types = _types(df)
    return df.groupBy(key).agg(
        F.count("*").alias(count_name),
        *[F.avg(F.when(~is_missing(c, types[c]), F.col(c))).alias(prefix + c) for c in cols])


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """One row: the number of rows, or of rows meeting ``where``."""
    return df.agg((F.count_if(where) if where is not None else F.count("*")).alias("rows"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of the listed columns."""
    return df.select(*cols).distinct()


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the mean of each listed column (null and NaN skipped)."""
    types = _types(df)
    return df.agg(*[F.avg(F.when(~is_missing(c, types[c]), F.col(c))).alias(c) for c in cols])


def head_tail(df: DataFrame, order: Sequence[str], n: int, last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows under an explicit order."""
    cols = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    return df.orderBy(*cols).limit(n)


def sort_rows(df: DataFrame, keys: Sequence[str], total: bool = True) -> DataFrame:
    """Total order across partitions (range-partitioned sort) or order within each partition."""
    return df.orderBy(*keys) if total else df.sortWithinPartitions(*keys)


def summarize_columns(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """Per column: count, mean, sample deviation, min, quartiles and max.

    Quartiles are exact (sketch bracket plus exact pass) or, with ``exact=False``,
    from the sketch alone.
    """
    base = describe_columns(df, cols)
    if exact:
        quart = exact_quartiles(df, cols)
    else:
        types = _types(df)
        quart = per_column(df, cols, lambda c: [
            F.percentile_approx(F.when(~is_missing(c, types[c]), F.col(c)).cast("double"), p, 10000)
            .alias(f"q{int(p * 100)}") for p in (0.25, 0.5, 0.75)])
    return base.join(quart, "column")
