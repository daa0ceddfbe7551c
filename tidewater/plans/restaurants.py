"""Restaurant document jobs: versioned import, merges and queries on nested fields.

``restaurants`` holds one document version per row (id, name, cuisine, borough,
nested address, list of graded inspections, updated_at). The current collection is
the newest version of each id. The SQL constants restate the results in DuckDB over
a view ``restaurants``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import documents as docs
from tidewater.operators import profile
from tidewater.operators.history import extend_history, validity_periods
from tidewater.operators.spatial import neighbours_within
from tidewater.session import read_table, work_path
from tidewater.sources import snapshots

#: Declared nested schema of a restaurant document.
RESTAURANT_SCHEMA = T.StructType([
    T.StructField("restaurant_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("cuisine", T.StringType()), T.StructField("borough", T.StringType()),
    T.StructField("address", T.StructType([
        T.StructField("building", T.StringType()), T.StructField("street", T.StringType()),
        T.StructField("zipcode", T.StringType()), T.StructField("coord", T.ArrayType(T.DoubleType()))])),
    T.StructField("grades", T.ArrayType(T.StructType([
        T.StructField("date", T.TimestampType()), T.StructField("grade", T.StringType()),
        T.StructField("score", T.IntegerType())]))),
    T.StructField("updated_at", T.TimestampType())])
#: Timestamp text format with microseconds, used for JSON lines in both directions.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Newest version first: latest update, then greatest name, then greatest cuisine (nulls lowest).
VERSION_ORDER = ("updated_at", "name", "cuisine")
DEFAULT_IDS = ("30000005", "30000017")
DEFAULT_ZIPCODE = "10160"
DEFAULT_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def _versions(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "restaurants").select(*RESTAURANT_SCHEMA.names)


def current_collection(versions: DataFrame, columns=None) -> DataFrame:
    """One document per restaurant_id: its newest version.

    With ``columns`` only those fields (plus the id and the version order) are carried
    through the shuffle, so the scan reads just them, nested fields included; versions
    that tie on the whole order are interchangeable, so the choice among them may
    differ from one selection of columns to another.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["restaurant_id", *VERSION_ORDER, *columns]))
        versions = versions.select(*[F.col(c) for c in keep])
    return docs.latest_versions(versions, "restaurant_id", VERSION_ORDER)


def read_restaurant_json(spark: SparkSession, path: str) -> DataFrame:
    """Restaurant documents from JSON lines under the declared nested schema."""
    return (spark.read.schema(RESTAURANT_SCHEMA).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .option("mode", "PERMISSIVE").json(path))


def import_versions(spark: SparkSession, versions: DataFrame, store: str) -> DataFrame:
    """Merge document versions into the stored collection and write it as a new version.

    With nothing stored yet the result is the newest version of each id; otherwise
    stored documents and new versions compete by the same order, so importing the
    same versions again yields the same collection.
    """
    current = snapshots.latest(spark, store)
    merged = current_collection(versions) if current is None else docs.doc_upsert(
        current, versions, "restaurant_id", VERSION_ORDER)
    return spark.read.parquet(snapshots.write_version(merged, store))


def import_json_lines(spark: SparkSession, json_path: str, store: str) -> DataFrame:
    """Import restaurant documents from JSON lines into the versioned store."""
    return import_versions(spark, read_restaurant_json(spark, json_path), store)


_CURRENT = """(SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id
                                 ORDER BY updated_at DESC, name DESC NULLS LAST, cuisine DESC NULLS LAST) AS rn
    FROM restaurants) WHERE rn = 1)"""

RESTAURANT_IMPORT_SQL = f"SELECT * FROM {_CURRENT}"


RESTAURANT_MERGE_BATCHES_SQL = RESTAURANT_IMPORT_SQL


def restaurant_merge_batches(spark: SparkSession, table_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                             store: str | None = None) -> DataFrame:
    """Import versions before ``cutoff`` as the first snapshot, then merge the later ones into it."""
    store = store or work_path(spark, "restaurants_store")
    versions = _versions(spark, table_dir)
    before = F.col("updated_at") < F.lit(cutoff)
    import_versions(spark, versions.filter(before), store)
    return import_versions(spark, versions.filter(~before), store)


RESTAURANT_VERSIONS_SQL = """
    SELECT restaurant_id, count(*) AS rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM restaurants r2 WHERE r2.restaurant_id = r.restaurant_id))
           AS versions,
           min(updated_at) AS first_updated, max(updated_at) AS last_updated,
           count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) > 1 AS name_changed,
           count(DISTINCT cuisine) + max(CASE WHEN cuisine IS NULL THEN 1 ELSE 0 END) > 1 AS cuisine_changed
    FROM restaurants r GROUP BY restaurant_id"""


def _distinct_with_null(c: str) -> Column:
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def restaurant_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per restaurant: rows, distinct versions, update period, and whether name or cuisine changed."""
    versions = _versions(spark, table_dir)
    per_row = versions.groupBy(*versions.columns).agg(F.count("*").alias("copies"))
    return per_row.groupBy("restaurant_id").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("versions"),
        F.min("updated_at").alias("first_updated"), F.max("updated_at").alias("last_updated"),
        (_distinct_with_null("name") > 1).alias("name_changed"),
        (_distinct_with_null("cuisine") > 1).alias("cuisine_changed"))


RESTAURANT_BY_ID_SQL = f"SELECT * FROM {_CURRENT} WHERE restaurant_id IN ('30000005', '30000017')"


def restaurant_by_id(spark: SparkSession, table_dir: str, ids=DEFAULT_IDS) -> DataFrame:
    """Current documents with the given ids."""
    return docs.doc_get(current_collection(_versions(spark, table_dir)), "restaurant_id", ids)


BAKERY_COUNT_SQL = f"SELECT 'Bakery' AS cuisine, count(*) AS restaurants FROM {_CURRENT} WHERE cuisine = 'Bakery'"


def bakery_count(spark: SparkSession, table_dir: str, cuisine: str = "Bakery") -> DataFrame:
    """Current documents of one cuisine (exact, case-sensitive)."""
    coll = current_collection(_versions(spark, table_dir), [])
    return coll.agg(F.count_if(F.col("cuisine") == cuisine).alias("restaurants")).select(
        F.lit(cuisine).alias("cuisine"), "restaurants")


RESTAURANTS_BY_ZIPCODE_SQL = f"""
    SELECT restaurant_id, name, cuisine, address.zipcode AS zipcode FROM {_CURRENT}
    WHERE address.zipcode = '{DEFAULT_ZIPCODE}'"""


def restaurants_by_zipcode(spark: SparkSession, table_dir: str, zipcode: str = DEFAULT_ZIPCODE) -> DataFrame:
    """Current documents whose nested address.zipcode equals ``zipcode``."""
    versions = _versions(spark, table_dir).withColumn("zipcode", F.col("address.zipcode"))
    coll = current_collection(versions, ["zipcode"])
    return coll.filter(F.col("zipcode") == zipcode).select("restaurant_id", "name", "cuisine", "zipcode")


LAST_RESTAURANTS_BY_NAME_SQL = f"""
    SELECT restaurant_id, name, cuisine,
           CAST(row_number() OVER (ORDER BY name DESC, restaurant_id DESC) AS INTEGER) AS rank
    FROM {_CURRENT} WHERE cuisine IN ('American', 'Italian') AND name IS NOT NULL
    ORDER BY name DESC, restaurant_id DESC LIMIT 5"""


def last_restaurants_by_name(spark: SparkSession, table_dir: str, cuisines=("American", "Italian"),
                             k: int = 5) -> DataFrame:
    """The ``k`` alphabetically last current documents among some cuisines, with rank."""
    coll = current_collection(_versions(spark, table_dir), []).select("restaurant_id", "name", "cuisine")
    where = F.col("cuisine").isin(list(cuisines)) & F.col("name").isNotNull()
    return docs.doc_top_k(coll, [F.col("name").desc(), F.col("restaurant_id").desc()], k, where)


CUISINE_COUNTS_BY_BOROUGH_SQL = f"""
    SELECT borough, cuisine, count(*) AS restaurants,
           count(*) / sum(count(*)) OVER (PARTITION BY borough) AS share
    FROM {_CURRENT} GROUP BY borough, cuisine"""


def cuisine_counts_by_borough(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current documents per (borough, cuisine) and each cuisine's share of its borough."""
    coll = current_collection(_versions(spark, table_dir), ["borough"])
    return profile.share_of_total(coll, "cuisine", "restaurants", "share", within=["borough"])


RESTAURANT_GRADE_SUMMARY_SQL = f"""
    SELECT restaurant_id, CAST(len(grades) AS INTEGER) AS inspections,
           (SELECT g.grade FROM (SELECT unnest(grades) AS g)
            ORDER BY g.date DESC NULLS LAST, g.score ASC NULLS LAST LIMIT 1) AS latest_grade,
           (SELECT avg(g.score) FROM (SELECT unnest(grades) AS g)) AS mean_score,
           CAST(len(list_filter(grades, lambda x: x.grade = 'A')) AS INTEGER) AS grade_a
    FROM {_CURRENT}"""


def _latest_first(left: Column, right: Column) -> Column:
    """Comparator: later date first (null dates last), then lower score first (null scores last)."""
    ld, rd, ls, rs = left["date"], right["date"], left["score"], right["score"]
    return (F.when(ld.isNull() & rd.isNotNull(), 1).when(ld.isNotNull() & rd.isNull(), -1)
            .when(ld > rd, -1).when(ld < rd, 1)
            .when(ls.isNull() & rs.isNull(), 0).when(ls.isNull(), 1).when(rs.isNull(), -1)
            .when(ls < rs, -1).when(ls > rs, 1).otherwise(0))


def grade_summary(coll: DataFrame) -> DataFrame:
    """Per document: inspections, latest grade, mean non-null score, and count of 'A' grades."""
    grades = F.col("grades")
    scores = F.filter(F.transform(grades, lambda g: g["score"]), lambda s: s.isNotNull())
    total = F.aggregate(scores, F.lit(0).cast("bigint"), lambda acc, s: acc + s)
    latest = F.element_at(F.array_sort(grades, _latest_first), 1)
    return coll.select(
        "restaurant_id", F.size(grades).alias("inspections"),
        F.when(F.size(grades) > 0, latest["grade"]).alias("latest_grade"),
        F.when(F.size(scores) > 0, total / F.size(scores)).alias("mean_score"),
        F.size(F.filter(grades, lambda g: g["grade"] == "A")).alias("grade_a"))


def restaurant_grade_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Inspection summary per current document from its nested grade list."""
    return grade_summary(current_collection(_versions(spark, table_dir), ["grades"]))


def _in_inspection_order(left: Column, right: Column) -> Column:
    """Comparator: earlier date first (null dates last), then grade, then score (nulls first)."""
    def cmp(a, b, nulls_last):
        first_if_null = 1 if nulls_last else -1
        return (F.when(a.isNull() & b.isNull(), 0).when(a.isNull(), first_if_null).when(b.isNull(), -first_if_null)
                .when(a < b, -1).when(a > b, 1).otherwise(0))
    d = cmp(left["date"], right["date"], True)
    g = cmp(left["grade"], right["grade"], False)
    s = cmp(left["score"], right["score"], False)
    return F.when(d != 0, d).when(g != 0, g).otherwise(s)


def grade_changes(coll: DataFrame) -> DataFrame:
    """Per document: inspections, and how many inspections carry a different grade than the
    one before them in inspection order (a null grade differs from any letter)."""
    ordered = F.array_sort(F.col("grades"), _in_inspection_order)
    n = F.size(ordered)
    pairs = F.zip_with(F.slice(ordered, 1, F.greatest(n - 1, F.lit(1))),
                       F.slice(ordered, 2, F.greatest(n - 1, F.lit(1))),
                       lambda a, b: ~a["grade"].eqNullSafe(b["grade"]))
    changes = F.when(n > 1, F.size(F.filter(pairs, lambda x: x))).otherwise(F.lit(0))
    return coll.select("restaurant_id", n.alias("inspections"), changes.alias("grade_changes"))


RESTAURANT_GRADE_CHANGES_SQL = f"""
    SELECT c.restaurant_id, CAST(len(c.grades) AS INTEGER) AS inspections,
           CAST(coalesce((SELECT count(*) FILTER (WHERE rn > 1 AND changed) FROM (
                SELECT row_number() OVER o AS rn, g.grade IS DISTINCT FROM lag(g.grade) OVER o AS changed
                FROM (SELECT unnest(c.grades) AS g)
                WINDOW o AS (ORDER BY g.date NULLS LAST, g.grade NULLS FIRST, g.score NULLS FIRST))), 0) AS INTEGER)
           AS grade_changes
    FROM {_CURRENT} c"""


def restaurant_grade_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per current restaurant: inspections and grade changes between consecutive inspections."""
    return grade_changes(current_collection(_versions(spark, table_dir), ["grades"]))


def restaurant_competition(spark: SparkSession, table_dir: str, radius: float = 500.0) -> DataFrame:
    """For each restaurant, others of the same cuisine within ``radius`` metres, and the distance to the nearest.

    Restaurants without a cuisine or a position of two finite numbers are left out.
    """
    current = current_collection(_versions(spark, table_dir), ["cuisine", "address"])
    lon, lat = F.get("address.coord", F.lit(0)), F.get("address.coord", F.lit(1))
    finite = [~F.isnan(value) & (F.abs(value) < float("inf")) for value in (lon, lat)]
    placed = current.where(F.col("cuisine").isNotNull() & (F.size("address.coord") == 2) & finite[0] & finite[1])
    points = placed.select("restaurant_id", "cuisine", lon.alias("lon"), lat.alias("lat"))
    return neighbours_within(points, "cuisine", "lon", "lat", radius).select(
        "restaurant_id", "cuisine", F.col("neighbours").alias("competitors"), "nearest_m")


RESTAURANT_HISTORY_SQL = """
    WITH versions AS (
        SELECT * FROM restaurants QUALIFY row_number() OVER (
            PARTITION BY restaurant_id, updated_at ORDER BY name DESC NULLS LAST, cuisine DESC NULLS LAST) = 1),
    documents AS (SELECT *, row(name, cuisine, borough, address, grades)::VARCHAR AS document FROM versions),
    starts AS (SELECT * FROM documents QUALIFY document IS DISTINCT FROM
               lag(document) OVER (PARTITION BY restaurant_id ORDER BY updated_at))
    SELECT restaurant_id, name, cuisine, borough, address, grades, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY restaurant_id ORDER BY updated_at) AS valid_to
    FROM starts"""


def add_to_history(spark: SparkSession, versions: DataFrame, store: str) -> DataFrame:
    """Merge document versions into the stored history and write it as a new version of the table."""
    known = snapshots.latest(spark, store)
    rules = "restaurant_id", "updated_at", ("name", "cuisine")
    merged = validity_periods(versions, *rules) if known is None else extend_history(known, versions, *rules)
    return spark.read.parquet(snapshots.write_version(merged, store))


def restaurant_history(spark: SparkSession, table_dir: str, cutoffs: Sequence[dt.datetime] = (DEFAULT_CUTOFF,),
                       store: str | None = None) -> DataFrame:
    """Every state of every restaurant document with the period in which it was valid.

    Versions are loaded in batches divided at ``cutoffs``, each merged into the stored history.
    """
    store = store or work_path(spark, "restaurant_history")
    versions = _versions(spark, table_dir)
    bounds = [None, *sorted(cutoffs), None]
    for start, end in zip(bounds, bounds[1:]):
        batch = versions if start is None else versions.where(F.col("updated_at") >= F.lit(start))
        history = add_to_history(spark, batch if end is None else batch.where(F.col("updated_at") < F.lit(end)), store)
    return history.drop("last_seen")
