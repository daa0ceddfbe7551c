"""Cleaning operators: lenient casts, projections, filters, null handling and recoding.

Statistics that feed back into rows (column means, deviations) are computed by one
aggregate whose single small result row is read back and applied as literals, the
fit-then-transform pattern of Spark's own feature scalers. Rows never leave the
executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------- casts

def parse_int(c: str | Column) -> Column:
    """Text to int: trim, read as a decimal number, truncate toward zero; null when unparsable."""
    as_double = F.trim(_col(c)).try_cast("double")
    return F.when(~F.isnan(as_double), as_double).try_cast("int")


def parse_bool(c: str | Column) -> Column:
    """Text to boolean: trimmed 'true' / 'false' in any letter case; anything else null."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def cast_columns(df: DataFrame, ints: Sequence[str] = (), bools: Sequence[str] = ()) -> DataFrame:
    """Cast the named text columns in place (same order); other columns are unchanged."""
    ints_, bools_ = set(ints), set(bools)
    out = []
    for name in df.columns:
        if name in ints_:
            out.append(parse_int(name).alias(name))
        elif name in bools_:
            out.append(parse_bool(name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


# --------------------------------------------------------------------------- projection

def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select, drop and rename columns in one projection."""
    cols = [c for c in (keep or df.columns) if c not in set(drop)]
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in cols])


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the columns of one kind: 'string', 'integer' (any integral type) or 'boolean'."""
    kinds = {"string": (T.StringType,), "boolean": (T.BooleanType,),
             "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
             "double": (T.DoubleType, T.FloatType)}[kind]
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, kinds)])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add computed columns (for example length times width) in one projection."""
    return df.withColumns(dict(exprs))


def filter_date_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows with ``start <= col < end`` (a half-open period such as one whole year)."""
    return df.filter((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))


# --------------------------------------------------------------------------- missing values

def is_missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Null, or NaN for floating-point columns."""
    col = _col(c)
    if dtype is None or isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or NaN in a floating-point column)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def null_column_names(df: DataFrame) -> list[str]:
    """Names of the columns that hold at least one null (one aggregate, one small row back)."""
    row = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if row[c]]


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column that holds a null."""
    return df.drop(*null_column_names(df))


def missing_mask(df: DataFrame, id_col: str, cols: Sequence[str], prefix: str = "missing_",
                 total: str = "missing") -> DataFrame:
    """Per row and column, whether the value is missing, plus the number of missing values."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    flags = [is_missing(c, types[c]).alias(prefix + c) for c in cols]
    count = sum((is_missing(c, types[c]).cast("int") for c in cols), F.lit(0))
    return df.select(id_col, *flags, count.alias(total))


def recode(df: DataFrame, col: str, mapping: Mapping, default, out: str = "label") -> DataFrame:
    """Map codes to labels; anything not in the mapping, null included, gets ``default``."""
    expr = None
    for code, label in mapping.items():
        cond = F.col(col) == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


# --------------------------------------------------------------------------- statistics fed back

def column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Mean and sample standard deviation per column over values neither null nor NaN.

    One aggregate; only 2 numbers per column come back.
    """
    def present(c):
        return F.when(~is_missing(c), F.col(c))
    row = df.agg(*[F.avg(present(c)).alias(f"m_{c}") for c in cols],
                 *[F.stddev_samp(present(c)).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def above_mean_flags(df: DataFrame, id_col: str, cols: Sequence[str], prefix: str = "above_",
                     total: str = "flags") -> DataFrame:
    """Per row and column, whether the value is strictly above its column mean.

    A missing value gives a null flag; ``flags`` counts the true flags of the row.
    """
    stats = column_stats(df, cols)
    flags = {c: F.when(~is_missing(c), F.col(c) > F.lit(stats[c][0])) for c in cols}
    count = sum((F.coalesce(f.cast("int"), F.lit(0)) for f in flags.values()), F.lit(0))
    return df.select(id_col, *[f.alias(prefix + c) for c, f in flags.items()], count.alias(total))


def count_above_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: values strictly above the column mean, and values present."""
    stats = column_stats(df, cols)
    per = df.agg(F.array(*[F.struct(
        F.lit(c).alias("column"),
        F.count_if(~is_missing(c) & (F.col(c) > F.lit(stats[c][0]))).alias("above"),
        F.count_if(~is_missing(c)).alias("present")) for c in cols]).alias("s"))
    return per.select(F.inline("s"))


def zscore(df: DataFrame, cols: Sequence[str], prefix: str = "z_", keep: Sequence[str] = ()) -> DataFrame:
    """(x - mean) / sample standard deviation; missing x, or a zero or undefined deviation, gives null."""
    stats = column_stats(df, cols)

    def z(c):
        mean, sd = stats[c]
        if mean is None or sd is None or sd == 0:
            return F.lit(None).cast("double")
        return F.when(~is_missing(c), (F.col(c) - F.lit(mean)) / F.lit(sd))
    return df.select(*keep, *[z(c).alias(prefix + c) for c in cols])
