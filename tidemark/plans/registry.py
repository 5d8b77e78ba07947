"""Student registry jobs: division, semi/anti joins, projections and SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.collections import make_row as row_of
from tidemark.functions.registry import pass_by, register_functions
from tidemark.operators import relational as rel
from tidemark.session import read_table


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def relational_division(spark: SparkSession, base: str) -> DataFrame:
    """Students enrolled in every course of the catalogue."""
    enrolments, courses = _tables(spark, base, "enrolments", "courses")
    return rel.divide(enrolments, courses, "sno", "cno")


def division_by_views(spark: SparkSession, base: str) -> DataFrame:
    """The division as layered named views: all pairs, missing pairs, students with none missing."""
    students, courses, enrolments = _tables(spark, base, "students", "courses", "enrolments")
    students.createOrReplaceTempView("students")
    courses.createOrReplaceTempView("courses")
    enrolments.createOrReplaceTempView("enrolments")
    spark.sql("""CREATE OR REPLACE TEMPORARY VIEW student_course_all AS
                 SELECT s.sno, c.cno FROM students s CROSS JOIN (SELECT DISTINCT cno FROM courses) c""")
    spark.sql("""CREATE OR REPLACE TEMPORARY VIEW student_course_missing AS
                 SELECT a.sno, a.cno FROM student_course_all a
                 WHERE NOT EXISTS (SELECT 1 FROM enrolments e WHERE e.sno = a.sno AND e.cno = a.cno)""")
    return spark.sql("""SELECT s.sno, s.name FROM students s
                        WHERE NOT EXISTS (SELECT 1 FROM student_course_missing m WHERE m.sno = s.sno)""")


def missing_enrolment_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue pairs (student, course) with no enrolment (not-exists semantics)."""
    students, courses, enrolments = _tables(spark, base, "students", "courses", "enrolments")
    pairs = rel.all_pairs(students.select("sno"), courses.select("cno"))
    return rel.anti_join(pairs, enrolments.select("sno", "cno"), ["sno", "cno"])


def student_course_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (enrolled student, catalogue course) pairs."""
    enrolments, courses = _tables(spark, base, "enrolments", "courses")
    return rel.all_pairs(enrolments.filter(F.col("sno").isNotNull()).select("sno"), courses.select("cno"))


def students_in_course(spark: SparkSession, base: str, cno: str = "C003") -> DataFrame:
    """Students with an enrolment in course ``cno`` (IN semi-join)."""
    students, enrolments = _tables(spark, base, "students", "enrolments")
    return rel.semi_join(students.select("sno", "name"), enrolments.filter(F.col("cno") == cno).select("sno"), "sno")


def students_with_low_score(spark: SparkSession, base: str, below: int = 60) -> DataFrame:
    """Students with some enrolment scored below ``below`` (EXISTS semi-join)."""
    students, enrolments = _tables(spark, base, "students", "enrolments")
    return rel.semi_join(students.select("sno", "name"), enrolments.filter(F.col("score") < below).select("sno"), "sno")


def distinct_enrolments(spark: SparkSession, base: str) -> DataFrame:
    """Each (student, course) combination once."""
    (enrolments,) = _tables(spark, base, "enrolments")
    return enrolments.select("sno", "cno").distinct()


def student_projection(spark: SparkSession, base: str) -> DataFrame:
    """Name, age minus 2 and the folded constant 37 per student."""
    (students,) = _tables(spark, base, "students")
    return rel.project(students, {"sno": "sno", "name": "name", "age_minus_2": F.col("age") - F.lit(2),
                                  "const_37": F.lit(35) + F.lit(2)})


def student_field_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Students renamed, reordered and without age."""
    (students,) = _tables(spark, base, "students")
    return rel.map_fields(students, {"department": "dept", "student_no": "sno", "full_name": "name"})


def passing_enrolments(spark: SparkSession, base: str, pass_mark: int = 60) -> DataFrame:
    """Enrolments with a score of at least ``pass_mark``."""
    (enrolments,) = _tables(spark, base, "enrolments")
    return enrolments.filter(F.col("score") >= pass_mark).select("sno", "cno", "score", "term")


def prefixed_names_udf(spark: SparkSession, base: str) -> DataFrame:
    """'pass_by_' + name through the function registered by name, called from SQL."""
    (students,) = _tables(spark, base, "students")
    register_functions(spark)
    students.createOrReplaceTempView("students")
    return spark.sql("SELECT sno, pass_by(name) AS tagged FROM students")


def prefixed_names(students: DataFrame) -> DataFrame:
    """DataFrame form of the same function."""
    return students.select("sno", pass_by("name").alias("tagged"))


def sql_functions(spark: SparkSession, base: str) -> DataFrame:
    """The registered functions called by name from SQL and from the DataFrame API over students.

    ``functions.registry.list_functions`` lists what is registered.
    """
    students, = _tables(spark, base, "students")
    register_functions(spark)
    students.createOrReplaceTempView("students")
    via_sql = spark.sql("""SELECT sno, pass_by(name) AS tagged,
                                  person_row(name, age).name AS row_name, person_row(name, age).age AS row_age,
                                  size(map_keys(to_multiset(split(name, '')))) AS distinct_chars
                           FROM students""")
    via_api = students.select("sno", F.call_function("pass_by", F.col("name")).alias("tagged_by_api"))
    return via_sql.join(via_api, "sno")


def make_row(spark: SparkSession, base: str) -> DataFrame:
    """A (name, age) row value per student."""
    (students,) = _tables(spark, base, "students")
    return students.select("sno", row_of(name="name", age="age").alias("info"))


# Reference SQL (DuckDB dialect) stating what each query returns, over views named like the tables.

RELATIONAL_DIVISION_SQL = """
WITH pairs AS (SELECT DISTINCT sno, cno FROM enrolments WHERE sno IS NOT NULL),
     divisor AS (SELECT DISTINCT cno FROM courses)
SELECT k.sno FROM (SELECT DISTINCT sno FROM pairs) k
WHERE NOT EXISTS (SELECT 1 FROM divisor WHERE cno IS NULL)
  AND (SELECT count(*) FROM divisor)
      = (SELECT count(*) FROM pairs p JOIN divisor d ON p.cno = d.cno WHERE p.sno = k.sno)
"""

DIVISION_BY_VIEWS_SQL = """
SELECT s.sno, s.name FROM students s
WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT cno FROM courses) c
                  WHERE NOT EXISTS (SELECT 1 FROM enrolments e WHERE e.sno = s.sno AND e.cno = c.cno))
"""

MISSING_ENROLMENT_PAIRS_SQL = """
SELECT s.sno, c.cno FROM (SELECT DISTINCT sno FROM students) s CROSS JOIN (SELECT DISTINCT cno FROM courses) c
WHERE NOT EXISTS (SELECT 1 FROM enrolments e WHERE e.sno = s.sno AND e.cno = c.cno)
"""

STUDENT_COURSE_PAIRS_SQL = """
SELECT s.sno, c.cno FROM (SELECT DISTINCT sno FROM enrolments WHERE sno IS NOT NULL) s
CROSS JOIN (SELECT DISTINCT cno FROM courses) c
"""

STUDENTS_IN_COURSE_SQL = """
SELECT sno, name FROM students WHERE sno IN (SELECT sno FROM enrolments WHERE cno = 'C003')
"""

STUDENTS_WITH_LOW_SCORE_SQL = """
SELECT s.sno, s.name FROM students s
WHERE EXISTS (SELECT 1 FROM enrolments e WHERE e.sno = s.sno AND e.score < 60)
"""

DISTINCT_ENROLMENTS_SQL = "SELECT DISTINCT sno, cno FROM enrolments"

STUDENT_PROJECTION_SQL = "SELECT sno, name, age - 2 AS age_minus_2, 35 + 2 AS const_37 FROM students"

STUDENT_FIELD_MAPPING_SQL = "SELECT dept AS department, sno AS student_no, name AS full_name FROM students"

PASSING_ENROLMENTS_SQL = "SELECT sno, cno, score, term FROM enrolments WHERE score >= 60"

PREFIXED_NAMES_SQL = "SELECT sno, 'pass_by_' || name AS tagged FROM students"
