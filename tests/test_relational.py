"""Relational division and joins on small hand-made inputs with awkward rows."""

from tidemark.operators.relational import anti_join, divide


def enrol(spark, rows):
    return spark.createDataFrame(rows, "sno string, cno string")


def test_division_edge_cases(spark):
    e = enrol(spark, [("s1", "C1"), ("s1", "C2"), ("s1", "C2"), ("s2", "C1"), ("s2", "c2"), ("s3", "C1"),
                      ("s3", "C2"), ("s3", "C9"), (None, "C1"), (None, "C2"), ("s4", None)])
    courses = spark.createDataFrame([("C1",), ("C2",), ("C2",)], "cno string")
    assert sorted(r.sno for r in divide(e, courses, "sno", "cno").collect()) == ["s1", "s3"]
    empty = spark.createDataFrame([], "cno string")
    assert sorted(r.sno for r in divide(e, empty, "sno", "cno").collect()) == ["s1", "s2", "s3", "s4"]
    with_null = spark.createDataFrame([("C1",), (None,)], "cno string")
    assert divide(e, with_null, "sno", "cno").count() == 0


def test_anti_join_is_not_exists(spark):
    pairs = enrol(spark, [("s1", "C1"), ("s1", "C2"), ("s2", "C1")])
    e = enrol(spark, [("s1", "C1"), (None, "C2"), ("s2", None)])
    got = sorted(map(tuple, anti_join(pairs, e, ["sno", "cno"]).collect()))
    assert got == [("s1", "C2"), ("s2", "C1")]
