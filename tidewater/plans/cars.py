"""Used-car listing jobs: the extract-cast-clean-load flow, profiles and reports.

``car_listings`` arrives as text read from a CSV with a header: every column is a
string, with 'n/a' markers, mixed-case booleans and integers written as '123.0'.
The SQL constants restate each result in DuckDB over a view ``car_listings``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import clean, profile
from tidewater.session import read_table, work_path
from tidewater.sources.files import read_csv, read_json_lines, write_json

log = logging.getLogger(__name__)

#: All source columns in file order.
COLUMNS = ["manufacturer_name", "model_name", "transmission", "color", "odometer_value", "year_produced",
           "engine_fuel", "engine_has_gas", "engine_type", "engine_capacity", "body_type", "has_warranty",
           "state", "drivetrain", "price_usd", "is_exchangeable", "location_region", "number_of_photos",
           "up_counter", "feature_0", "feature_1", "feature_2", "feature_3", "feature_4", "feature_5",
           "feature_6", "feature_7", "feature_8", "feature_9", "duration_listed"]
#: Columns holding whole numbers (engine capacity in litres is truncated too).
INT_COLUMNS = ["odometer_value", "year_produced", "engine_capacity", "price_usd", "number_of_photos",
               "up_counter", "duration_listed"]
#: Columns holding true/false flags.
FLAG_COLUMNS = ["engine_has_gas", "has_warranty", "is_exchangeable"] + [f"feature_{i}" for i in range(10)]
#: Columns that stay text after casting.
TEXT_COLUMNS = [c for c in COLUMNS if c not in INT_COLUMNS and c not in FLAG_COLUMNS]

CLEAN_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c in INT_COLUMNS else T.BooleanType() if c in FLAG_COLUMNS
                  else T.StringType()) for c in COLUMNS])


def raw_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "car_listings")


def cast_listings(raw: DataFrame) -> DataFrame:
    """Numbers truncated to int, flags to boolean, other text unchanged; unparsable -> null."""
    return clean.cast_columns(raw.select(*COLUMNS), INT_COLUMNS, FLAG_COLUMNS)


def clean_listings(raw: DataFrame) -> DataFrame:
    """Cast rows without any null."""
    return clean.drop_null_rows(cast_listings(raw))


# DuckDB forms of the cast and clean tables.
_CAST_SQL = "SELECT " + ", ".join(
    f"TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS INTEGER) AS {c}" if c in INT_COLUMNS else
    f"CASE lower(trim({c})) WHEN 'true' THEN true WHEN 'false' THEN false END AS {c}" if c in FLAG_COLUMNS
    else c for c in COLUMNS) + " FROM car_listings"
_CLEAN_SQL = f"(SELECT * FROM ({_CAST_SQL}) WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in COLUMNS) + ")"


def load_listing_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Read listings from CSV files with a header, cast and clean them, load them as JSON lines, and return the loaded table.

    Row counts before and after dropping incomplete rows are gathered during the write
    itself (observed metrics) and logged. The load fails when the folder exists unless
    ``overwrite`` is set.
    """
    out = out_dir or work_path(spark, "car_listings_clean")
    before, after = Observation("rows_read"), Observation("rows_clean")
    cast = cast_listings(read_csv(spark, csv_path)).observe(before, F.count(F.lit(1)).alias("rows"))
    cleaned = clean.drop_null_rows(cast).observe(after, F.count(F.lit(1)).alias("rows"))
    write_json(cleaned, out, mode="overwrite" if overwrite else "errorifexists")
    log.info("car listings: %s rows read, %s rows clean", before.get["rows"], after.get["rows"])
    return read_json_lines(spark, out, CLEAN_SCHEMA)


CAR_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls, 0::BIGINT AS nans FROM ({_CAST_SQL})"
    for c in COLUMNS)


def car_null_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Nulls and NaNs per column of the cast (not yet cleaned) table."""
    return profile.null_counts(cast_listings(raw_listings(spark, table_dir)))


CAR_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
               count(*) FILTER (WHERE lower(trim({c})) = 'n/a') AS na_text,
               count(DISTINCT {c}) + CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN 1 ELSE 0 END AS distinct,
               count(*) FILTER (WHERE {c} IS NULL) = 0 AS complete FROM car_listings""" for c in COLUMNS)


def car_column_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per raw column: nulls, 'n/a' markers, distinct values and completeness."""
    return profile.text_column_profile(raw_listings(spark, table_dir).select(*COLUMNS))


CAR_ENCODING_PLAN_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count(DISTINCT {c}) AS distinct,
               CASE WHEN count(DISTINCT {c}) > 100 THEN 'drop' WHEN count(DISTINCT {c}) > 10 THEN 'ordinal'
                    ELSE 'one_hot' END AS encoding FROM {_CLEAN_SQL}""" for c in TEXT_COLUMNS)


def car_encoding_plan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per text column of the clean table: distinct values and the encoding they call for."""
    clean_rows = clean_listings(raw_listings(spark, table_dir))
    return profile.choose_encodings(profile.string_cardinality(clean_rows, TEXT_COLUMNS))


MANUFACTURER_SHARE_SQL = f"""
    SELECT manufacturer_name, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share
    FROM {_CLEAN_SQL} GROUP BY 1"""


def manufacturer_share(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean listings per manufacturer and their share of all clean listings."""
    clean_rows = clean_listings(raw_listings(spark, table_dir))
    return profile.share_of_total(clean_rows, "manufacturer_name", "listings", "share")


MAX_PRICE_BY_MANUFACTURER_SQL = f"SELECT manufacturer_name, max(price_usd) AS max_price FROM {_CLEAN_SQL} GROUP BY 1"


def max_price_by_manufacturer(spark: SparkSession, table_dir: str) -> DataFrame:
    """Highest asking price per manufacturer."""
    clean_rows = clean_listings(raw_listings(spark, table_dir))
    return profile.group_max(clean_rows, ["manufacturer_name"], "price_usd", "max_price")


def cheapest_automatics(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` cheapest clean listings with automatic transmission."""
    clean_rows = clean_listings(raw_listings(spark, table_dir))
    cols = ["manufacturer_name", "model_name", "year_produced", "odometer_value", "price_usd"]
    order = [F.col("price_usd").asc()] + [F.col(c).asc() for c in cols if c != "price_usd"]
    return profile.top_k(clean_rows.select(*cols, "transmission"), order, k,
                         where=F.col("transmission") == "automatic").select(*cols)


CAR_IMPUTE_NUMBERS_SQL = "SELECT " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), avg({c}) OVER ()) AS {c}" for c in INT_COLUMNS) + f" FROM ({_CAST_SQL})"


def car_impute_numbers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The integer columns as doubles, each null replaced by its column mean; a column without values stays null."""
    cast = cast_listings(raw_listings(spark, table_dir)).select(
        *[F.col(c).cast("double").alias(c) for c in INT_COLUMNS])
    means = cast.agg(*[F.avg(c).alias(c) for c in INT_COLUMNS]).first()
    return cast.select(*[F.coalesce(c, F.lit(means[c]).cast("double")).alias(c) for c in INT_COLUMNS])


LISTINGS_BY_REGION_FUEL_SQL = """
    SELECT location_region, engine_fuel, count(*) AS listings,
           avg(TRY_CAST(trunc(TRY_CAST(trim(number_of_photos) AS DOUBLE)) AS INTEGER)) AS mean_photos
    FROM car_listings GROUP BY 1, 2"""


def listings_by_region_fuel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw listings per (region, fuel) with the mean photo count; null values form their own groups."""
    raw = raw_listings(spark, table_dir)
    return raw.groupBy("location_region", "engine_fuel").agg(
        F.count("*").alias("listings"), F.avg(clean.parse_int("number_of_photos")).alias("mean_photos"))


# Ordinal columns and one-hot columns of the price model.
ORDINAL_COLUMNS = ["manufacturer_name", "color", "body_type"]
ONE_HOT_COLUMNS = ["transmission", "engine_fuel", "engine_type", "state", "drivetrain", "location_region"]

CAR_CATEGORY_ENCODING_SQL = f"""
    SELECT "column", value, listings, CAST(idx AS INTEGER) AS "index",
           CAST(CASE WHEN "column" IN ({", ".join(f"'{c}'" for c in ONE_HOT_COLUMNS)})
                      AND idx < count(*) OVER (PARTITION BY "column") - 1 THEN idx END AS INTEGER) AS one_hot_position
    FROM (SELECT "column", value, listings,
                 row_number() OVER (PARTITION BY "column" ORDER BY listings DESC, value) - 1 AS idx
          FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS listings FROM {_CLEAN_SQL} GROUP BY 2"
    for c in ORDINAL_COLUMNS + ONE_HOT_COLUMNS) + "))"


def category_dictionary(df: DataFrame, ordinal: list[str], one_hot: list[str]) -> DataFrame:
    """Index of each category by falling frequency (ties by value), and its one-hot position.

    The same order as a frequency-ordered string indexer; one-hot encoding drops the
    last index. Values are counted per (column, value) first, so the ranking window
    sees one row per category.
    """
    cols = ordinal + one_hot
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])))
    counts = pairs.groupBy("column", "value").agg(F.count("*").alias("listings"))
    by_col = F.col("column")
    idx = F.row_number().over(
        Window.partitionBy(by_col).orderBy(F.col("listings").desc(), F.col("value").asc())) - 1
    n = F.count("*").over(Window.partitionBy(by_col))
    ranked = counts.withColumn("index", idx.cast("int")).withColumn("n", n)
    pos = F.when(by_col.isin(one_hot) & (F.col("index") < F.col("n") - 1), F.col("index")).cast("int")
    return ranked.select("column", "value", "listings", "index", pos.alias("one_hot_position"))


def car_category_encoding(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ordinal indices and one-hot positions of the listing categories used by the price model."""
    clean_rows = clean_listings(raw_listings(spark, table_dir))
    return category_dictionary(clean_rows, ORDINAL_COLUMNS, ONE_HOT_COLUMNS)


CAR_NUMBER_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count({c}) AS count, count(*) - count({c}) AS missing, avg({c}) AS mean,
               stddev_samp({c}) AS stddev, min({c}) AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25,
               quantile_cont({c}::DOUBLE, 0.5) AS q50, quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c}) AS max
        FROM ({_CAST_SQL})""" for c in INT_COLUMNS)


def car_number_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, missing values, mean, spread, extremes and exact quartiles of every numeric column."""
    cast = cast_listings(raw_listings(spark, table_dir)).select(*INT_COLUMNS)
    totals = cast.agg(F.array(*[F.struct(
        F.lit(c).alias("column"), F.count(c).alias("count"), F.count_if(F.col(c).isNull()).alias("missing"),
        F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"), F.min(c).alias("min"), F.max(c).alias("max"))
        for c in INT_COLUMNS]).alias("totals")).select(F.inline("totals"))
    return totals.join(profile.exact_quartiles(cast, INT_COLUMNS), "column").select(
        "column", "count", "missing", "mean", "stddev", "min", "q25", "q50", "q75", "max")


def car_complete_columns(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """All raw listings without the columns that miss a value in any row.

    The reduced table is written with its remaining columns. Each returned row lists
    them as pairs of column and value, so that the result has one schema for any data.
    """
    out = out_dir or work_path(spark, "car_complete_columns")
    raw = raw_listings(spark, table_dir).select(*COLUMNS)
    reduced = clean.drop_null_columns(raw)
    if not reduced.columns:  # a table without columns cannot be stored
        return raw.select(F.array().cast("array<struct<column:string,value:string>>").alias("listing"))
    reduced.write.parquet(out)
    stored = spark.read.parquet(out)
    return stored.select(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                   for c in stored.columns]).alias("listing"))
