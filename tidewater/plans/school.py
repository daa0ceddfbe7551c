"""Student and course document jobs: unwinding nested course lists and first-match updates.

``students``: _id, number, name, courses array<struct<name, score>>, born (no time zone).
``courses``: _id, name, credits, semester. The SQL constants restate the results in
DuckDB over views of the same names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import documents as docs
from tidewater.operators import profile
from tidewater.session import read_table, work_path
from tidewater.sources import snapshots

#: Default course used by the course rename and delete jobs, and its new name.
DEFAULT_COURSE = "Data Mining"
DEFAULT_NEW_COURSE_NAME = "Data Mining and Retrieval"
#: Default course whose score is set inside a student's list, and the score.
DEFAULT_SCORED_COURSE = "Machine Science"
DEFAULT_SCORE = 20
#: Birth dates before this are implausible.
DEFAULT_BIRTH_CUTOFF = dt.datetime(1900, 1, 1)


def _students(spark, table_dir):
    return read_table(spark, table_dir, "students")


def _courses(spark, table_dir):
    return read_table(spark, table_dir, "courses")


def default_student_name(students: DataFrame) -> Column:
    """Name of the student with the lowest _id, as a one-row scalar subquery."""
    return students.agg(F.min_by("name", "_id").alias("n")).scalar()


COURSES_PER_CREDIT_SQL = "SELECT credits, count(*) AS courses FROM courses GROUP BY credits"


def courses_per_credit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of course documents per credit value."""
    return profile.count_by(_courses(spark, table_dir), ["credits"], "courses")


STUDENTS_PER_COURSE_SQL = """
    SELECT e.name AS course, count(*) AS students FROM (SELECT unnest(courses) AS e FROM students) GROUP BY 1"""


def students_per_course(spark: SparkSession, table_dir: str) -> DataFrame:
    """Course elements per course name as stored in the students' lists."""
    out = docs.doc_unwind_count(_students(spark, table_dir), "courses", "name", "students")
    return out.withColumnRenamed("name", "course")


PASSED_COURSES_PER_STUDENT_SQL = """
    SELECT _id, name, count(*) AS passed, list_sort(list(e.name)) AS courses
    FROM (SELECT _id, name, unnest(courses) AS e FROM students) WHERE e.score >= 10 GROUP BY _id, name"""


def passed_courses_per_student(spark: SparkSession, table_dir: str, pass_mark: int = 10) -> DataFrame:
    """Per student with a pass: number of passed course elements and their sorted names."""
    e = _students(spark, table_dir).select("_id", "name", F.explode("courses").alias("e"))
    passed = e.filter(F.col("e.score") >= pass_mark)
    return passed.groupBy("_id").agg(
        F.first("name").alias("name"), F.count("*").alias("passed"),
        F.array_sort(F.collect_list("e.name")).alias("courses"))


STUDENT_CREDIT_WEIGHTED_MEAN_SQL = r"""
    SELECT s._id, count(*) AS courses_used, sum(c.credits)::BIGINT AS credits,
           sum(s.score * c.credits) / sum(c.credits) AS weighted_mean
    FROM (SELECT _id, e.name AS name, e.score AS score FROM (SELECT _id, unnest(courses) AS e FROM students)) s
    JOIN courses c ON lower(regexp_replace(s.name, '^\s+|\s+$', '', 'g'))
                    = lower(regexp_replace(c.name, '^\s+|\s+$', '', 'g'))
    WHERE s.score IS NOT NULL GROUP BY s._id"""


def _normalise(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def student_credit_weighted_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per student: credit-weighted mean score over course elements found in the course list.

    The course list is a small dimension (one row per course); it is joined to the
    unwound elements on the normalised name and Spark broadcasts it when its size allows.
    """
    e = (_students(spark, table_dir).select("_id", F.explode("courses").alias("e"))
         .filter(F.col("e.score").isNotNull())
         .select("_id", _normalise(F.col("e.name")).alias("key"), F.col("e.score").alias("score")))
    c = _courses(spark, table_dir).select(_normalise(F.col("name")).alias("key"), "credits")
    j = e.join(c, "key", "inner")
    return j.groupBy("_id").agg(
        F.count("*").alias("courses_used"), F.sum("credits").cast("bigint").alias("credits"),
        (F.sum(F.col("score") * F.col("credits")) / F.sum("credits")).alias("weighted_mean"))


def course_rename(spark: SparkSession, table_dir: str, match: str = DEFAULT_COURSE,
                  new_name: str = DEFAULT_NEW_COURSE_NAME) -> DataFrame:
    """The course collection after renaming the first course named ``match``."""
    return docs.doc_set(_courses(spark, table_dir), F.col("name") == match, {"name": new_name})


COURSE_RENAME_SQL = f"""
    SELECT _id, CASE WHEN _id = (SELECT min(_id) FROM courses WHERE name = '{DEFAULT_COURSE}')
                     THEN '{DEFAULT_NEW_COURSE_NAME}' ELSE name END AS name, credits, semester FROM courses"""


def course_delete(spark: SparkSession, table_dir: str, name: str = DEFAULT_COURSE) -> DataFrame:
    """The course collection without the first course named ``name``."""
    return docs.doc_delete(_courses(spark, table_dir), F.col("name") == name)


COURSE_DELETE_SQL = f"""
    SELECT * FROM courses WHERE _id IS DISTINCT FROM (SELECT min(_id) FROM courses WHERE name = '{DEFAULT_COURSE}')"""


def student_number_increment(spark: SparkSession, table_dir: str, name: str | None = None,
                             delta: int = 1) -> DataFrame:
    """Add ``delta`` to the number of the first student called ``name``.

    Without a name, the name of the student with the lowest _id is used.
    """
    students = _students(spark, table_dir)
    who = F.lit(name) if name is not None else default_student_name(students)
    out = docs.doc_increment(students, F.col("name") == who, {"number": delta})
    return out.select("_id", "number", "name")


STUDENT_NUMBER_INCREMENT_SQL = """
    SELECT _id, number + CASE WHEN _id = (SELECT min(_id) FROM students
                                          WHERE name = (SELECT arg_min(name, _id) FROM students))
                              THEN 1 ELSE 0 END AS number, name FROM students"""


def student_course_score_set(spark: SparkSession, table_dir: str, name: str | None = None,
                             course: str = DEFAULT_SCORED_COURSE, score: int = DEFAULT_SCORE) -> DataFrame:
    """Set ``score`` on the elements named ``course`` in the first matching student's list."""
    students = _students(spark, table_dir)
    who = F.lit(name) if name is not None else default_student_name(students)
    out = docs.doc_set_in_array(students, F.col("name") == who, "courses",
                                lambda e: e["name"] == course, {"score": F.lit(score).cast("int")})
    return out.select("_id", "courses")


STUDENT_COURSE_SCORE_SET_SQL = f"""
    SELECT _id, CASE WHEN _id = (SELECT min(_id) FROM students WHERE name = (SELECT arg_min(name, _id) FROM students))
                     THEN list_transform(courses, lambda e: CASE WHEN e.name = '{DEFAULT_SCORED_COURSE}'
                                         THEN {{'name': e.name, 'score': {DEFAULT_SCORE}}} ELSE e END)
                     ELSE courses END AS courses FROM students"""


def student_update_returning(spark: SparkSession, table_dir: str, name: str | None = None, delta: int = 1,
                             course: str = DEFAULT_SCORED_COURSE, score: int = DEFAULT_SCORE,
                             store: str | None = None) -> DataFrame:
    """Increment the number and set a nested score on the first matching student together.

    The changed collection is stored as a new snapshot; the changed document is returned
    (no row when no student matches).
    """
    students = _students(spark, table_dir)
    who = F.lit(name) if name is not None else default_student_name(students)
    changes = {
        "number": lambda c: c + F.lit(delta),
        "courses": lambda c: F.transform(c, lambda e: F.when(e["name"] == course, e.withField(
            "score", F.lit(score).cast("int"))).otherwise(e)),
    }
    new_coll, changed = docs.doc_update(students, F.col("name") == who, changes)
    path = snapshots.write_version(new_coll, store or work_path(spark, "students_store"))
    return spark.read.parquet(path).join(changed.select("_id"), "_id", "left_semi")


STUDENT_UPDATE_RETURNING_SQL = f"""
    SELECT _id, number + 1 AS number, name,
           list_transform(courses, lambda e: CASE WHEN e.name = '{DEFAULT_SCORED_COURSE}'
                                   THEN {{'name': e.name, 'score': {DEFAULT_SCORE}}} ELSE e END) AS courses, born
    FROM students WHERE _id = (SELECT min(_id) FROM students WHERE name = (SELECT arg_min(name, _id) FROM students))"""


EARLY_BORN_STUDENTS_SQL = """
    SELECT _id, name, born, _id = min(_id) OVER () AS first FROM students WHERE born < TIMESTAMP '1900-01-01 00:00:00'"""


def early_born_students(spark: SparkSession, table_dir: str,
                        cutoff: dt.datetime = DEFAULT_BIRTH_CUTOFF) -> DataFrame:
    """Students born before ``cutoff``, flagging the first (lowest _id)."""
    students = _students(spark, table_dir)
    early = F.col("born") < F.lit(cutoff).cast("timestamp_ntz")
    hit = docs.first_match(students.filter(early).select("_id", "name", "born"), F.lit(True), "_id")
    return hit.select("_id", "name", "born", F.col(docs._HIT).alias("first"))


def insert_students(students: DataFrame, new: DataFrame, folder: str | None = None) -> DataFrame:
    """Append new student documents; a new document without an _id gets a random one of 24 hex digits.

    Equal documents, also those of an earlier insert, get different ids. The new documents are stored in
    ``folder`` first, so their ids stay the same whenever the result is read.
    """
    spark = students.sparkSession
    folder = folder or work_path(spark, "new_students")
    digits = F.replace(F.uuid(), F.lit("-"), F.lit(""))
    docs.doc_insert(students.limit(0), new, "_id", lambda: F.substring(digits, 9, 24)).write.parquet(folder)
    return students.unionByName(spark.read.schema(students.schema).parquet(folder))
