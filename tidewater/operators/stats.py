"""Statistics on numeric columns: correlation, chi-square tests and polynomial features.

All heavy work is grouped aggregation in Spark. Only the chi-square tail probability
(one number per tested column) is evaluated in Python, on the already aggregated rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import pandas as pd
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.clean import column_stats, is_missing


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is neither null nor NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(c)
    return df.filter(cond)


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, over complete rows, as rows.

    One aggregate computes the distinct pairs; the result is mirrored and the diagonal
    added, so the matrix is symmetric by construction.
    """
    data = complete_rows(df, cols)
    pairs = list(itertools.combinations(cols, 2))
    entries = []
    for a, b in pairs:
        r = F.corr(a, b)
        entries += [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("correlation")),
                    F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), r.alias("correlation"))]
    for c in cols:
        one = F.when(F.stddev_samp(c) > 0, F.lit(1.0))
        entries.append(F.struct(F.lit(c).alias("column_a"), F.lit(c).alias("column_b"), one.alias("correlation")))
    return data.agg(F.array(*entries).alias("m")).select(F.inline("m"))


def chi_square_upper_tail(statistic: float, dof: int) -> float | None:
    """P(X >= statistic) for X chi-square distributed with ``dof`` degrees of freedom.

    The regularised upper incomplete gamma function Q(dof/2, statistic/2), by its
    power series below a + 1 and its continued fraction above.
    """
    if statistic is None or dof is None or dof <= 0 or math.isnan(statistic):
        return None
    a, x = dof / 2.0, statistic / 2.0
    if x <= 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        n = a
        for _ in range(10000):
            n += 1.0
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(log_front) * h


@F.pandas_udf(T.DoubleType())
def _chi_square_p(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi_square_upper_tail(s, int(d)) if pd.notna(s) and pd.notna(d) else None
                      for s, d in zip(stat, dof)], dtype="float64")


def chi_square_tests(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Pearson chi-square independence test of each feature, read as a category, against ``label``.

    The contingency table is a grouped count per (feature, value, label); the statistic
    uses only observed cells: chi2 = N * (sum o^2 / (row total * column total) - 1).
    Rows where the feature is missing are left out of that feature's test.
    """
    cells = df.select(label, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.when(~is_missing(c), F.col(c)).cast("double").alias("value"))
        for c in features]))).filter(F.col("value").isNotNull() & F.col(label).isNotNull())
    counts = cells.groupBy("column", "value", label).agg(F.count("*").alias("o"))
    by_value = Window.partitionBy("column", "value")
    by_label = Window.partitionBy("column", label)
    cells_t = counts.select(
        "column", "value", label, "o",
        F.sum("o").over(by_value).alias("row_total"), F.sum("o").over(by_label).alias("col_total"))
    stats = cells_t.groupBy("column").agg(
        F.sum(F.col("o") * F.col("o") / (F.col("row_total") * F.col("col_total"))).alias("s"),
        F.sum("o").alias("n"), F.count_distinct("value").alias("values"),
        F.count_distinct(label).alias("classes"))
    out = stats.select(
        "column", (F.col("n") * (F.col("s") - 1.0)).alias("statistic"),
        ((F.col("values") - 1) * (F.col("classes") - 1)).cast("int").alias("dof"))
    return out.withColumn("p_value", _chi_square_p("statistic", "dof"))


def monomial_exponents(n: int, degree: int) -> list[tuple[int, ...]]:
    """Every exponent vector of ``n`` non-negative integers with total 1..degree."""
    return [e for e in itertools.product(range(degree + 1), repeat=n) if 1 <= sum(e) <= degree]


def polynomial_terms(df: DataFrame, id_col: str, cols: Sequence[str], degree: int = 3) -> DataFrame:
    """One row per (id, monomial): exponents and the value of the product, over complete rows."""
    def term(exps):
        value = F.lit(1.0)
        for c, e in zip(cols, exps):
            if e:
                value = value * F.pow(F.col(c), F.lit(float(e)))
        return F.struct(F.array(*[F.lit(e) for e in exps]).alias("exponents"), value.alias("value"))
    terms = F.array(*[term(e) for e in monomial_exponents(len(cols), degree)])
    return complete_rows(df, cols).select(id_col, F.inline(terms))


def standardize_complete(df: DataFrame, id_col: str, cols: Sequence[str], prefix: str = "s_") -> DataFrame:
    """Centre and scale to unit sample deviation over complete rows; a zero deviation gives 0."""
    data = complete_rows(df, cols)
    stats = column_stats(data, cols)

    def s(c):
        mean, sd = stats[c]
        if mean is None:
            return F.lit(None).cast("double")
        if not sd:
            return F.lit(0.0)
        return (F.col(c) - F.lit(mean)) / F.lit(sd)
    return data.select(id_col, *[s(c).alias(prefix + c) for c in cols])


def random_uniform_table(spark, n: int, k: int, seed: int = 0) -> DataFrame:
    """``n`` rows of ``k`` independent uniform [0, 1) columns ``_1`` .. ``_k``, seeded."""
    return spark.range(n).select("id", *[F.rand(seed + i).alias(f"_{i + 1}") for i in range(k)])


def random_label(df: DataFrame, p: float = 0.5, seed: int = 0, out: str = "label") -> DataFrame:
    """A random 0/1 column that is 1 with probability ``p``."""
    return df.withColumn(out, F.when(F.rand(seed) < p, 1).otherwise(0))


def vector_summary(df: DataFrame, col: str, metrics: Sequence[str] = ("min", "max")) -> DataFrame:
    """Per-dimension statistics of a vector column, one aggregate (MLlib Summarizer)."""
    summary = Summarizer.metrics(*metrics).summary(F.col(col)).alias("s")
    return df.agg(summary).select(*[F.col(f"s.{m}").alias(m) for m in metrics])
