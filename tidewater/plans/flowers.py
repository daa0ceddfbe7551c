"""Flower measurement jobs: recoding, missing values, standardisation and statistics.

``flowers`` holds row_index, four measurements in cm (with nulls and NaN) and a class
code ``target``. The SQL constants restate each result in DuckDB over a view ``flowers``.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import clean, profile, stats
from tidewater.session import read_table, work_path
from tidewater.sources.files import libsvm_lines, read_libsvm

#: The four measurement columns, in order.
MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
#: Default class names for the class codes, and the label for anything else.
CLASS_NAMES = {0: "class_a", 1: "class_b", 2: "class_c"}
UNKNOWN_CLASS = "unknown"


def _flowers(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "flowers")


def _present(c: str) -> str:
    """DuckDB: the value, or null when it is null or NaN."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_CLEAN = "(SELECT row_index, target, " + ", ".join(f"{_present(c)} AS {c}" for c in MEASUREMENTS) + " FROM flowers)"
_COMPLETE = f"(SELECT * FROM {_CLEAN} WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in MEASUREMENTS) + ")"


FLOWER_CLASS_LABELS_SQL = """
    SELECT row_index, target, CASE target WHEN 0 THEN 'class_a' WHEN 1 THEN 'class_b' WHEN 2 THEN 'class_c'
                                          ELSE 'unknown' END AS label FROM flowers"""


def flower_class_labels(spark: SparkSession, table_dir: str, mapping: dict | None = None,
                        default: str = UNKNOWN_CLASS) -> DataFrame:
    """Class codes recoded to names; unmapped codes and null get ``default``."""
    df = _flowers(spark, table_dir).select("row_index", "target")
    return clean.recode(df, "target", mapping or CLASS_NAMES, default, out="label")


FLOWER_MISSING_MASK_SQL = "SELECT row_index, " + ", ".join(
    f"({c} IS NULL OR isnan({c})) AS missing_{c}" for c in MEASUREMENTS) + ", " + " + ".join(
    f"CAST(({c} IS NULL OR isnan({c})) AS INTEGER)" for c in MEASUREMENTS) + " AS missing FROM flowers"


def flower_missing_mask(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per flower and measurement, whether the value is null or NaN."""
    return clean.missing_mask(_flowers(spark, table_dir), "row_index", MEASUREMENTS)


FLOWER_ZSCORES_SQL = "SELECT row_index, " + ", ".join(
    f"CASE WHEN stddev_samp({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS z_{c}"
    for c in MEASUREMENTS) + f", target FROM {_CLEAN}"


def flower_zscores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each measurement standardised with its column mean and sample deviation."""
    z = clean.zscore(_flowers(spark, table_dir), MEASUREMENTS, keep=["row_index", "target"])
    return z.select("row_index", *[f"z_{c}" for c in MEASUREMENTS], "target")


FLOWER_AREAS_SQL = (f"SELECT row_index, sepal_length * sepal_width AS sepal_area, "
                    f"petal_length * petal_width AS petal_area FROM {_CLEAN}")


def flower_areas(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sepal and petal areas (length times width) on the raw measurements."""
    def area(a, b):
        return F.when(~clean.is_missing(a) & ~clean.is_missing(b), F.col(a) * F.col(b))
    df = _flowers(spark, table_dir)
    return clean.derive_columns(df, {"sepal_area": area("sepal_length", "sepal_width"),
                                     "petal_area": area("petal_length", "petal_width")}).select(
        "row_index", "sepal_area", "petal_area")


FLOWER_CLASS_MEANS_SQL = ("SELECT target, count(*) AS flowers, " + ", ".join(
    f"avg({c}) AS mean_{c}" for c in MEASUREMENTS) + f" FROM {_CLEAN} GROUP BY target")


def flower_class_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flowers and mean of every measurement per class."""
    return profile.group_means(_flowers(spark, table_dir), "target", MEASUREMENTS, count_name="flowers")


FLOWER_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM {_CLEAN}" for c in MEASUREMENTS)


def flower_describe(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed count, mean, sample deviation, min and max per measurement."""
    return profile.describe_columns(_flowers(spark, table_dir), MEASUREMENTS)


FLOWER_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75 FROM {_CLEAN}" for c in MEASUREMENTS)


def flower_quartiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact interpolated quartiles per measurement."""
    return profile.exact_quartiles(_flowers(spark, table_dir), MEASUREMENTS)


ABOVE_MEAN_FLAGS_SQL = "SELECT row_index, " + ", ".join(
    f"{c} > avg({c}) OVER () AS above_{c}" for c in MEASUREMENTS) + ", " + " + ".join(
    f"coalesce(CAST({c} > avg({c}) OVER () AS INTEGER), 0)" for c in MEASUREMENTS) + f" AS flags FROM {_CLEAN}"


def above_mean_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per flower and measurement, whether it is strictly above the column mean; and how many are."""
    return clean.above_mean_flags(_flowers(spark, table_dir), "row_index", MEASUREMENTS)


COUNT_ABOVE_MEAN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} > (SELECT avg({c}) FROM {_CLEAN})) AS above, "
    f"count({c}) AS present FROM {_CLEAN}" for c in MEASUREMENTS)


def count_above_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per measurement, flowers strictly above the column mean, and flowers with a value."""
    return clean.count_above_mean(_flowers(spark, table_dir), MEASUREMENTS)


FLOWER_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    + ("CASE WHEN stddev_samp(" + a + ") > 0 THEN 1.0 END" if a == b else f"corr({a}, {b})")
    + f" AS correlation FROM {_COMPLETE}" for a in MEASUREMENTS for b in MEASUREMENTS)


def flower_correlation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measurements over complete rows."""
    return stats.correlation_pairs(_flowers(spark, table_dir), MEASUREMENTS)


# The statistic from observed cells only: N * (sum o^2 / (row total * column total) - 1).
FLOWER_CHI_SQUARE_STATISTIC_SQL = " UNION ALL ".join(f"""
    SELECT '{c}' AS column, sum(o) * (sum(o * o / (rt * ct)) - 1) AS statistic,
           CAST((count(DISTINCT v) - 1) * (count(DISTINCT target) - 1) AS INTEGER) AS dof
    FROM (SELECT v, target, o, sum(o) OVER (PARTITION BY v) AS rt, sum(o) OVER (PARTITION BY target) AS ct
          FROM (SELECT {c} AS v, target, count(*) AS o FROM {_CLEAN} WHERE {c} IS NOT NULL GROUP BY 1, 2))"""
    for c in MEASUREMENTS)


def flower_chi_square(spark: SparkSession, table_dir: str) -> DataFrame:
    """Chi-square independence test of each measurement (as a category) against the class."""
    return stats.chi_square_tests(_flowers(spark, table_dir), MEASUREMENTS, "target")


FLOWER_POLYNOMIAL_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT row_index, [{', '.join(str(x) for x in e)}]::INTEGER[] AS exponents, "
    + " * ".join([f"pow({c}, {x})" for c, x in zip(MEASUREMENTS, e) if x])
    + f" AS value FROM {_COMPLETE}" for e in stats.monomial_exponents(4, 3))


def flower_polynomial_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """All monomials up to degree three of the four measurements, one row per term."""
    return stats.polynomial_terms(_flowers(spark, table_dir), "row_index", MEASUREMENTS, 3)


FLOWER_STANDARD_SCALE_SQL = "SELECT row_index, " + ", ".join(
    f"CASE WHEN stddev_samp({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () "
    f"ELSE 0.0 END AS s_{c}" for c in MEASUREMENTS) + f" FROM {_COMPLETE}"


def flower_standard_scale(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measurements centred and scaled to unit sample deviation over complete rows."""
    return stats.standardize_complete(_flowers(spark, table_dir), "row_index", MEASUREMENTS)


FLOWER_LIBSVM_ROUND_TRIP_SQL = (f"SELECT row_index, CAST(target AS DOUBLE) AS label, "
                                + ", ".join(f"{c} AS f{i + 1}" for i, c in enumerate(MEASUREMENTS))
                                + f" FROM {_COMPLETE}")


def flower_libsvm_round_trip(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write complete rows as 'label i:v' lines, read them with the libsvm reader, match them back.

    The format carries no row identity, so each line read back is matched to a source
    row with the same label and values (the n-th copy of a value tuple to the n-th
    such source row by row_index); a value changed by the round trip finds no match.
    """
    out = out_dir or work_path(spark, "flowers_libsvm")
    src = stats.complete_rows(_flowers(spark, table_dir), MEASUREMENTS)
    libsvm_lines(src, "target", MEASUREMENTS).write.mode("errorifexists").text(out)
    back = read_libsvm(spark, out, num_features=len(MEASUREMENTS))
    arr = vector_to_array("features")
    values = [F.col("label")] + [arr[i].alias(f"f{i + 1}") for i in range(len(MEASUREMENTS))]
    back = back.select(*values)
    keys = ["label"] + [f"f{i + 1}" for i in range(len(MEASUREMENTS))]
    back = back.withColumn("copy", F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)))
    source = src.select("row_index", F.col("target").cast("double").alias("label"),
                        *[F.col(c).alias(f"f{i + 1}") for i, c in enumerate(MEASUREMENTS)])
    source = source.withColumn("copy", F.row_number().over(Window.partitionBy(*keys).orderBy("row_index")))
    return source.select("row_index", *keys, "copy").join(back, keys + ["copy"], "inner").select(
        "row_index", *keys)
