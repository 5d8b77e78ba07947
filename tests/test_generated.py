"""Generated sources and the text-line stream."""

import time
from collections import Counter

from pyspark.sql import functions as F

from tidemark.plans.words import count_words
from tidemark.sinks.keyed_log import KeyedLog
from tidemark.sinks.tables import print_rows
from tidemark.sources.generated import RandomRange, RandomText, Sequence, datagen, sequence_source, text_lines
from tidemark.streaming.jobs import keyed_update_writer
from tidemark.streaming.runner import run_available

FIELDS = {"id": Sequence(1), "score": RandomRange(1, 1000), "name": RandomText(12)}


def test_datagen_is_repeatable_and_in_range(spark):
    a = datagen(spark, FIELDS, 500, seed=7, partitions=4)
    b = datagen(spark, FIELDS, 500, seed=7, partitions=2)
    rows = sorted(map(tuple, a.collect()))
    assert rows == sorted(map(tuple, b.collect()))
    assert [r[0] for r in rows] == list(range(1, 501))
    assert all(1 <= r[1] <= 1000 and len(r[2]) == 12 for r in rows)


def test_sequence_source_continues_after_restart(spark, tmp_path):
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run_once():
        q = (sequence_source(spark, 3, 9).writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", ckpt).trigger(processingTime="200 milliseconds").start())
        deadline = time.time() + 90
        while sum(p["numInputRows"] > 0 for p in q.recentProgress) < 2 and time.time() < deadline:
            time.sleep(0.2)
        q.stop()

    run_once()
    run_once()
    rows = spark.read.parquet(sink).collect()
    per = {}
    for r in rows:
        per.setdefault(r.source, []).append(r.n)
    for ns in per.values():
        assert sorted(ns) == list(range(1, len(ns) + 1))


def test_text_line_stream_word_count(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.txt").write_text("a b  a\n\nb c \n", encoding="utf-8")
    log = KeyedLog(str(tmp_path / "log"), ["word"])
    docs = text_lines(spark, str(folder)).select(F.lit(0).alias("doc_id"), F.col("line").alias("text"))
    run_available(keyed_update_writer(count_words(docs), log, str(tmp_path / "ckpt")))
    got = {r.word: r["count"] for r in log.latest(spark).collect()}
    assert got == dict(Counter(["a", "b", "", "a", "", "b", "c"]))


def test_print_rows_gives_console_writer_for_streams(spark):
    stream = sequence_source(spark, 2, 4)
    assert print_rows(stream) is not None
