"""Column functions: splitting rule, time handling, labels, collections, frames, SQL functions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions import timefmt as tf
from tidemark.functions.collections import make_row, to_multiset
from tidemark.functions.labels import code_to_label
from tidemark.functions.registry import list_functions, pass_by_udf, register_functions
from tidemark.functions.text import split_line
from tidemark.sources.framed import encode_frame, split_frames


@pytest.mark.parametrize("line,tokens", [
    ("a  b  ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), ("   ", []), ("A b", ["A", "b"]),
    ("x", ["x"]), ("a b c", ["a", "b", "c"]),
])
def test_split_rule(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "line string").select(split_line(F.col("line")).alias("t")).first().t
    assert got == tokens


def test_wall_clock_parsing_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-03-02 9:58:00",), ("2026-03-07 06:43:28.5",), ("2026-02-30 01:00:00",),
                                ("n/a",), ("2026-03-07 06:43:28",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        rows = df.select(F.unix_micros(tf.parse_wall_clock("t")).alias("a"),
                         F.unix_micros(tf.parse_wall_clock("t", tf.WALL_CLOCK_SHORT_HOUR)).alias("b"),
                         tf.utc_text(tf.parse_wall_clock("t")).alias("text")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0].a is None and rows[0].b == 1772445480000000
    assert rows[1].a == 1772865808500000 and rows[1].b is None
    assert rows[2].a is None and rows[3].a is None
    assert rows[4].text == "2026-03-07 06:43:28"


def test_epoch_and_interval_arithmetic(spark):
    df = spark.createDataFrame([(1772409600999,), (1769904000000,)], "ms long")  # 2026-03-02, 2026-02-01
    r = df.select(F.unix_micros(tf.epoch_ms_to_whole_second("ms")).alias("sec"),
                  tf.utc_text(tf.add_months(tf.epoch_ms_to_instant("ms"), 5, 11)).alias("ym"),
                  F.unix_millis(tf.add_days(tf.epoch_ms_to_instant("ms"), 999)).alias("d")).collect()
    assert r[0].sec == 1772409600000000
    assert r[0].ym == "2032-02-02 00:00:00"
    assert r[0].d == 1772409600999 + 999 * 86_400_000


def test_interval_rounding_half_up(spark):
    df = spark.createDataFrame([(1, 2, 3, "4.0050")], "d int, h int, m int, s string")
    iv = tf.day_time_interval(F.col("d"), F.col("h"), F.col("m"), F.col("s").cast("decimal(18,6)"), 2)
    us = df.select(tf.interval_micros(iv).alias("us")).first().us
    assert us == ((1 * 24 + 2) * 60 + 3) * 60_000_000 + 4_010_000


def test_zone_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 0, 0),)], "t timestamp")
    r = df.select(tf.zone_text("t", "+02:00").alias("a"), tf.zone_text("t", "Asia/Shanghai").alias("b")).first()
    assert (r.a, r.b) == ("2026-03-02 02:00:00", "2026-03-02 08:00:00")


def test_labels_lenient_and_strict(spark):
    df = spark.createDataFrame([(0,), (6,), (7,), (-1,), (None,)], "id int")
    got = [r.l for r in df.select(code_to_label("id").alias("l")).collect()]
    assert got == ["北京", "西藏", None, None, None]
    with pytest.raises(Exception, match="unknown code"):
        df.select(code_to_label("id", strict=True)).collect()


def test_multiset_and_row(spark):
    df = spark.createDataFrame([(["a", "b", "a", None],), (None,), ([],)], "a array<string>")
    got = [r.m for r in df.select(to_multiset("a").alias("m")).collect()]
    assert got[0] == {"a": 2, "b": 1} and got[1] is None and got[2] == {}
    row = spark.createDataFrame([("x", None)], "name string, age int").select(make_row(name="name", age="age").alias("r")).first().r
    assert row.name == "x" and row.age is None


def test_frame_layout_example(spark):
    df = spark.createDataFrame([(0, "Al", "55", 10)], "tag int, name string, tel string, age int")
    hexed = df.select(encode_frame(F.col("tag"), [(F.col("name"), "text"), (F.col("tel"), "text"),
                                                   (F.col("age"), "int")]).alias("h")).first().h
    assert hexed == "000000000000001400000002416C000000023535000000040000000A"


def test_frame_split_skips_unknown_and_flags_truncated():
    good = bytes.fromhex("000000000000001400000002416C000000023535000000040000000A")
    unknown = bytes.fromhex("00000007" "00000004" "DEADBEEF")
    cut = bytes.fromhex("00000001" "00000020" "0000")
    rows = split_frames(good + unknown + good + cut, "f", [0, 1])
    assert [r[-1] for r in rows] == ["ok", "unknown_tag", "ok", "truncated"]
    assert rows[0][2:6] == (0, "Al", "55", 10)


def test_frame_negative_age(spark):
    df = spark.createDataFrame([(1, "é", "1", -2)], "tag int, name string, tel string, age int")
    h = df.select(encode_frame(F.col("tag"), [(F.col("name"), "text"), (F.col("tel"), "text"),
                                              (F.col("age"), "int")]).alias("h")).first().h
    rows = split_frames(bytes.fromhex(h), "f", [0, 1])
    assert rows[0][2:7] == (1, "é", "1", -2, "ok")


def test_registered_functions(spark):
    names = register_functions(spark)
    listed = {r[0].split(".")[-1] for r in list_functions(spark).collect()}
    assert set(names) <= listed
    r = spark.sql("SELECT pass_by('x') a, pass_by(NULL) b, province_name(2) c, province_name(9) d, "
                  "person_row('n', 3).age e, to_multiset(array('a', 'a')) f").first()
    assert (r.a, r.b, r.c, r.d, r.e, r.f) == ("pass_by_x", None, "杭州", None, 3, {"a": 2})
    df = spark.createDataFrame([("x",), (None,)], "s string")
    assert [x.t for x in df.select(pass_by_udf("s").alias("t")).collect()] == ["pass_by_x", None]


def test_frame_files_round_trip(spark, tmp_path):
    from tidemark.sources.framed import people_frames, read_frame_files, write_frame_files
    # made-up people records for the test, with non-ASCII text and a negative age
    people = spark.createDataFrame([(f"t{i:03d}", f"名{i}", f"t{i:03d}", i - 5, i % 2) for i in range(40)],
                                   "sno string, name string, tel string, age int, tag int").repartition(3)
    frames = people_frames(people, "sno")
    written = write_frame_files(frames, str(tmp_path / "frames"), "sno").collect()
    assert sum(r.frames for r in written) == 40
    rows, bad = read_frame_files(spark, str(tmp_path / "frames"))
    got = sorted(map(tuple, rows.collect()))
    want = sorted((r.tag, r.name, r.tel, r.age) for r in people.collect())
    assert got == want and bad.count() == 0


def test_large_frame_files_are_read_in_blocks(spark, tmp_path):
    from tidemark.sources.framed import frame_blocks, people_frames, read_frame_files, write_frame_files
    # made-up people records for the test, one of them longer than a block
    people = spark.createDataFrame([(f"t{i:04d}", "é" * (3000 if i == 700 else i % 9), f"t{i:04d}", i - 5, i % 3)
                                    for i in range(2000)], "sno string, name string, tel string, age int, tag int")
    folder = str(tmp_path / "frames")
    written = write_frame_files(people_frames(people.coalesce(1), "sno"), folder, "sno").first()
    assert (written.frames, written.bytes) == (2000, os.path.getsize(written.path))
    for name, cut in [("a", b"\0\0\0\1\0\0\0\x20abc"), ("b", b"\0\0\0"), ("c", b"\0\0\0\1\xff\xff\xff\xff" + b"x" * 5000)]:
        with open(written.path, "rb") as whole, open(f"{folder}/{name}.bin", "wb") as broken:
            broken.write(whole.read() + cut)
    open(f"{folder}/empty.bin", "wb").close()
    whole, whole_bad = read_frame_files(spark, folder)
    blocks, blocks_bad = read_frame_files(spark, folder, block_bytes=1000)
    want = sorted((r.tag, r.name, r.tel, r.age) for r in people.collect() if r.tag < 2) * 4
    assert sorted(map(tuple, blocks.collect())) == sorted(map(tuple, whole.collect())) == sorted(want)
    assert {tuple(r) for r in blocks_bad.collect()} == {tuple(r) for r in whole_bad.collect()}
    assert {r.position for r in blocks_bad.collect()} == {written.bytes} and blocks_bad.count() == 3
    index = frame_blocks(spark.createDataFrame([(written.path, written.bytes)], "path string, length long"), 1000).collect()
    assert len(index) > 40 and [b.start for b in index[1:]] == [b.stop for b in index[:-1]] and index[-1].stop == written.bytes
