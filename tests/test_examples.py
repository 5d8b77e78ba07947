"""Small worked examples with results that can be checked by hand. All rows are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.functions import timefmt as tf
from tidemark.functions.collections import make_row, to_multiset
from tidemark.operators import keyed, relational as rel, timeseries as ts
from tidemark.operators.windows import tumble
from tidemark.sinks.keyed_log import KeyedLog
from tidemark.sources.nested_json import decode_lines
from tidemark.streaming.jobs import count_upsert_stream
from tidemark.streaming.runner import run_available


def test_division_finds_who_takes_everything(spark):
    taken = spark.createDataFrame([("ann", "art"), ("ann", "law"), ("ann", "law"), ("bo", "law"), ("cy", "gym")],
                                  "who string, what string")
    all_of = spark.createDataFrame([("art",), ("law",)], "what string")
    assert [r.who for r in rel.divide(taken, all_of, "who", "what").collect()] == ["ann"]
    people = taken.select("who").distinct()
    missing = rel.anti_join(rel.all_pairs(people, all_of), taken, ["who", "what"])
    assert sorted(map(tuple, missing.collect())) == [("bo", "art"), ("cy", "art"), ("cy", "law")]
    assert rel.divide(taken, all_of.limit(0), "who", "what").count() == 3


def test_nested_lines_are_read_strictly(spark):
    good = {"ts": 7, "name": "k", "b_date": "1977-07-17", "tag": False, "strings": ["x", "y", "x"],
            "obj_map": {"p": "q"}, "obj_set": {"r": 3}, "obj_row": {"booleanField": False, "intField": -4}}
    text = json.dumps(good)
    bad = [text[:-1], text + " more", text + text, text.replace('"', "'"), f"[{text}]", "5", ""]
    lines = spark.createDataFrame(list(enumerate([text, *bad])), "line_no long, line string")
    rows, rejected = decode_lines(lines)
    assert sorted(r.line_no for r in rejected.collect()) == list(range(1, len(bad) + 1))
    row = rows.select("*", to_multiset("strings").alias("bag"), make_row(a="name", b=F.lit(1)).alias("pair")).collect()
    assert len(row) == 1 and row[0].b_date == dt.date(1977, 7, 17) and row[0].tag is False
    assert row[0].bag == {"x": 2, "y": 1} and tuple(row[0].pair) == ("k", 1) and row[0].obj_row.intField == -4


def test_padded_times_and_quarter_hours(spark):
    df = spark.createDataFrame([(" 2026-03-05 7:14:59",), (" 2026-03-05 07:15:00",), (" 2026-03-05 7:29:30",)], "t string")
    typed = df.select(F.lit("k").alias("k"), tf.parse_wall_clock(F.trim("t"), tf.WALL_CLOCK_SHORT_HOUR).alias("ts"))
    counts = tumble(typed, ["k"], "ts", "15 minutes", [F.count("*").alias("n")])
    got = {r.t: r.n for r in counts.select(tf.utc_text("window_start").alias("t"), "n").collect()}
    assert got == {"2026-03-05 07:00:00": 1, "2026-03-05 07:15:00": 2}
    assert typed.select(tf.utc_text(tf.add_days("ts", 30)).alias("t")).first().t == "2026-04-04 07:14:59"


def test_totals_are_updated_batch_by_batch(spark, tmp_path):
    rows = [("u", 3), ("v", 5), ("u", 4)]
    for i, (source, cnt) in enumerate(rows):
        spark.createDataFrame([(source, cnt, "", 0, i)],
                              "source_id string, cnt int, ts_text string, partition int, offset long") \
            .coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    schema = spark.read.parquet(str(tmp_path / "feed")).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "feed"))
    log = KeyedLog(str(tmp_path / "log"), ["source_id"])
    run_available(count_upsert_stream(stream, log, str(tmp_path / "ckpt")))
    assert log.changelog(spark).count() == 3
    assert {r.source_id: r.total for r in log.latest(spark).collect()} == {"u": 7, "v": 5}


def test_counters_by_key(spark):
    t = spark.createDataFrame([("k", n, n * 7) for n in (2, 3, 5, 8)], "key string, n long, at long")
    bucket = keyed.time_bucket("at", 20)
    assert [r.running_total for r in keyed.running_sum(t, ["key"], "n", ["at"], bucket).orderBy("at").collect()] == [2, 5, 10, 18]
    assert [r.seq for r in keyed.key_sequence(t, ["key"], ["at"], bucket).orderBy("at").collect()] == [0, 1, 2, 3]
    twice = t.union(t.filter("n > 4").withColumn("at", F.col("at") + 100))
    assert sorted((r.n, r.occurrence) for r in keyed.find_repeats(twice, ["key", "n"], ["at"]).collect()) == [(5, 2), (8, 2)]


def test_device_series(spark):
    rows = [("root.a.b", "heat", 10, 1.5, 1), ("root.a.b", "flow", 10, 6.0, 2), ("root.a.b", "heat", 20, 4.5, 3),
            ("root.a.b", "heat", 10, 2.5, 4)]
    w = spark.createDataFrame(rows, "device string, measurement string, time long, value double, write_seq long")
    merged = ts.merge_points(w)
    assert {r.measurement: (r.points, r.avg_value) for r in ts.series_count_avg(merged).collect()} == {
        "heat": (2, 3.5), "flow": (1, 6.0)}
    aligned = ts.align(w, "root.a.b", ["heat", "flow"])
    assert sorted(map(tuple, aligned.collect())) == [(10, 2.5, 6.0), (20, 4.5, None)]
    assert sorted(map(tuple, ts.series_plus(aligned, "heat", "flow").collect())) == [(10, 8)]
    assert ts.delete_up_to(merged, "root.a.b.heat", 10).count() == 2


def test_lookup_with_a_tolerance_below_the_grid_step(spark):
    points = spark.createDataFrame([("s", 9, 1.0), ("s", 12, 2.0), ("s", 20, 3.0)], "k string, time long, value double")
    found = ts.asof_on_grid(points, ["k"], 0, 40, 10, 3).collect()
    assert sorted((r.grid, r.point_time) for r in found) == [(10, 9), (20, 20)]
