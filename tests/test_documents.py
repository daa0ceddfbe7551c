import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from tidewater.operators import documents as docs
from tidewater.plans import restaurants, school

CASES = [
    (restaurants.restaurant_merge_batches, restaurants.RESTAURANT_MERGE_BATCHES_SQL),
    (restaurants.restaurant_versions, restaurants.RESTAURANT_VERSIONS_SQL),
    (restaurants.restaurant_by_id, restaurants.RESTAURANT_BY_ID_SQL),
    (restaurants.bakery_count, restaurants.BAKERY_COUNT_SQL),
    (restaurants.restaurants_by_zipcode, restaurants.RESTAURANTS_BY_ZIPCODE_SQL),
    (restaurants.last_restaurants_by_name, restaurants.LAST_RESTAURANTS_BY_NAME_SQL),
    (restaurants.cuisine_counts_by_borough, restaurants.CUISINE_COUNTS_BY_BOROUGH_SQL),
    (restaurants.restaurant_grade_summary, restaurants.RESTAURANT_GRADE_SUMMARY_SQL),
    (school.courses_per_credit, school.COURSES_PER_CREDIT_SQL),
    (school.students_per_course, school.STUDENTS_PER_COURSE_SQL),
    (school.passed_courses_per_student, school.PASSED_COURSES_PER_STUDENT_SQL),
    (school.student_credit_weighted_mean, school.STUDENT_CREDIT_WEIGHTED_MEAN_SQL),
    (school.course_rename, school.COURSE_RENAME_SQL),
    (school.course_delete, school.COURSE_DELETE_SQL),
    (school.student_number_increment, school.STUDENT_NUMBER_INCREMENT_SQL),
    (school.student_course_score_set, school.STUDENT_COURSE_SCORE_SET_SQL),
    (school.student_update_returning, school.STUDENT_UPDATE_RETURNING_SQL),
    (school.early_born_students, school.EARLY_BORN_STUDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_document_jobs_match_sql(spark, request, which, job, sql):
    table_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, table_dir), table_dir, sql)


def test_merge_is_idempotent(spark, odd_dir, tmp_out):
    store = f"{tmp_out}/store"
    first = restaurants.restaurant_merge_batches(spark, odd_dir, store=store)
    versions = spark.read.parquet(f"{odd_dir}/restaurants.parquet")
    later = versions.filter(F.col("updated_at") >= F.lit(restaurants.DEFAULT_CUTOFF))
    again = restaurants.import_versions(spark, later, store)
    assert spark_rows(first) == spark_rows(again)


def test_rename_then_back_restores(spark, small_dir):
    courses = spark.read.parquet(f"{small_dir}/courses.parquet")
    there = docs.doc_set(courses, F.col("name") == "Data Mining", {"name": "X"})
    back = docs.doc_set(there, F.col("name") == "X", {"name": "Data Mining"})
    assert spark_rows(back) == spark_rows(courses)


def test_increment_then_decrement_restores(spark, small_dir):
    students = spark.read.parquet(f"{small_dir}/students.parquet")
    who = F.col("name") == "Safi Enul"
    up = docs.doc_increment(students, who, {"number": 5})
    down = docs.doc_increment(up, who, {"number": -5})
    assert spark_rows(down) == spark_rows(students)
    assert spark_rows(up) != spark_rows(students)


def test_first_match_is_lowest_id_and_no_match_changes_nothing(spark):
    coll = spark.createDataFrame([("b", "x", 1), ("a", "x", 2), ("c", "y", 3)], "_id string, name string, n int")
    got = {r["_id"]: r["n"] for r in docs.doc_increment(coll, F.col("name") == "x", {"n": 10}).collect()}
    assert got == {"a": 12, "b": 1, "c": 3}
    same = docs.doc_delete(coll, F.col("name") == "nobody")
    assert spark_rows(same) == spark_rows(coll)
    gone = {r["_id"] for r in docs.doc_delete(coll, F.col("name") == "x").collect()}
    assert gone == {"b", "c"}


def test_update_resolves_match_before_change(spark):
    # the change alters the very field the match is on
    coll = spark.createDataFrame([("a", "x", 1), ("b", "x", 2)], "_id string, name string, n int")
    new, changed = docs.doc_update(coll, F.col("name") == "x", {"name": lambda c: F.lit("z"), "n": lambda c: c + 1})
    assert [tuple(r) for r in changed.collect()] == [("a", "z", 2)]
    assert sorted(tuple(r) for r in new.collect()) == [("a", "z", 2), ("b", "x", 2)]


def test_grade_summary_edge_cases(spark):
    t = dt.datetime
    coll = spark.createDataFrame([
        ("1", [(t(2020, 1, 1), "A", 5), (t(2021, 1, 1), "B", None), (t(2021, 1, 1), "C", 3)]),
        ("2", []),
        ("3", [(t(2020, 1, 1), "Z", None)])],
        "restaurant_id string, grades array<struct<date:timestamp,grade:string,score:int>>")
    got = {r["restaurant_id"]: tuple(r)[1:] for r in restaurants.grade_summary(coll).collect()}
    assert got == {"1": (3, "C", 4.0, 1), "2": (0, None, None, 0), "3": (1, "Z", None, 0)}


def test_json_lines_read_with_declared_schema(spark, small_dir, tmp_out):
    versions = spark.read.parquet(f"{small_dir}/restaurants.parquet")
    versions.write.option("timestampFormat", restaurants.JSON_TIMESTAMP_FORMAT).json(f"{tmp_out}/in")
    imported = restaurants.import_json_lines(spark, f"{tmp_out}/in", f"{tmp_out}/store")
    assert spark_rows(imported) == spark_rows(restaurants.current_collection(versions))
    again = restaurants.import_json_lines(spark, f"{tmp_out}/in", f"{tmp_out}/store")
    assert spark_rows(again) == spark_rows(imported)


def test_find_and_nested_filter(spark, small_dir):
    coll = restaurants.current_collection(spark.read.parquet(f"{small_dir}/restaurants.parquet"))
    by_path = docs.doc_filter_nested(coll, "address.zipcode", restaurants.DEFAULT_ZIPCODE)
    assert spark_rows(by_path.select("restaurant_id")) == spark_rows(
        restaurants.restaurants_by_zipcode(spark, small_dir).select("restaurant_id"))
    first = docs.doc_find(coll, F.col("cuisine") == "Bakery", one=True, id_col="restaurant_id").collect()
    every = docs.doc_find(coll, F.col("cuisine") == "Bakery", id_col="restaurant_id").collect()
    assert len(first) == (1 if every else 0)
    if every:
        assert first[0]["restaurant_id"] == min(r["restaurant_id"] for r in every)
    assert docs.doc_find(coll).count() == coll.count()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_restaurant_grade_changes(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(restaurants.restaurant_grade_changes(spark, d), d, restaurants.RESTAURANT_GRADE_CHANGES_SQL)


def test_grade_changes_edge_cases(spark):
    t = dt.datetime
    coll = spark.createDataFrame([
        ("1", [(t(2021, 1, 1), "B", 3), (t(2020, 1, 1), "A", 5), (t(2022, 1, 1), "B", 1), (None, "A", 2)]),
        ("2", []), ("3", [(t(2020, 1, 1), None, 1), (t(2021, 1, 1), None, 2)]), ("4", [(t(2020, 1, 1), "C", 1)])],
        "restaurant_id string, grades array<struct<date:timestamp,grade:string,score:int>>")
    got = {r["restaurant_id"]: (r["inspections"], r["grade_changes"]) for r in restaurants.grade_changes(coll).collect()}
    assert got == {"1": (4, 2), "2": (0, 0), "3": (2, 0), "4": (1, 0)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("months", [(), (10,), (7, 9, 10, 11)])
def test_restaurant_history_in_batches(spark, request, which, months):
    d = request.getfixturevalue(which)
    cutoffs = [dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in months]
    assert_same_rows(restaurants.restaurant_history(spark, d, cutoffs), d, restaurants.RESTAURANT_HISTORY_SQL)


def test_history_of_equal_times_in_two_batches(spark, tmp_out):
    at = [dt.datetime(2025, month, 1) for month in range(1, 13)]
    versions = [("r", "a", at[0]), ("r", "a", at[3]), ("r", "b", at[5]), ("r", "a", at[6]), ("r", "c", at[6]), ("s", None, at[1])]
    empty = {"cuisine": None, "borough": None, "address": None, "grades": None}
    rows = [{**empty, "restaurant_id": key, "name": name, "updated_at": time} for key, name, time in versions]
    frames = [spark.createDataFrame(part, restaurants.RESTAURANT_SCHEMA) for part in (rows[:4], rows[4:])]
    for batch in frames:
        history = restaurants.add_to_history(spark, batch, f"{tmp_out}/history")
    got = sorted((r["restaurant_id"], r["valid_from"], r["name"], r["valid_to"]) for r in history.collect())
    assert got == [("r", at[0], "a", at[5]), ("r", at[5], "b", at[6]), ("r", at[6], "c", None), ("s", at[1], None, None)]


def test_equal_new_students_get_different_ids(spark, small_dir):
    students = spark.read.parquet(f"{small_dir}/students.parquet")
    new = students.limit(3).withColumn("_id", F.lit(None).cast("string"))
    named = students.limit(1).withColumn("_id", F.lit("given"))
    twice = school.insert_students(school.insert_students(students, new.unionByName(new)), new.unionByName(named))
    ids = [row["_id"] for row in twice.select("_id").collect()]
    assert len(ids) == len(set(ids)) == students.count() + 10 and None not in ids and "given" in ids
    assert sorted(ids) == sorted(row["_id"] for row in twice.select("_id").collect())
