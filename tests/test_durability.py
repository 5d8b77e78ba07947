"""Streams over tables of several files, rows that arrive late but on time, and writes that broke off."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import split_line
from tidemark.plans import payments as payp, ticks
from tidemark.session import read_table, stream_folder
from tidemark.sinks.keyed_log import BATCH, KeyedLog, read_attempts
from tidemark.sinks.search_index import bulk_requests, read_bulk_documents, write_bulk_files
from tidemark.sinks.tables import print_rows
from tidemark.sources import payments as pay
from tidemark.streaming import jobs, upgrade
from tidemark.streaming.runner import run_available

JOBS = {"payment_msgs": [], "order_msgs": [jobs.payment_order_stream_join],
        "tick_log": [jobs.exactly_once_sink, jobs.resume_key_totals], "count_feed": [jobs.count_upsert_changelog],
        "readings": [jobs.latest_value], "documents": [jobs.word_count]}


@pytest.fixture(scope="module")
def parted(spark, small, tmp_path_factory):
    """The small tables, each stored as a folder of three part files."""
    base = tmp_path_factory.mktemp("parted")
    for name in JOBS:
        read_table(spark, small, name).repartition(3).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


@pytest.mark.parametrize("job", [j for some in JOBS.values() for j in some], ids=lambda j: j.__name__)
def test_one_file_or_several_give_the_same_rows(spark, small, parted, job):
    assert Counter(map(str, job(spark, small).collect())) == Counter(map(str, job(spark, parted, max_files=1).collect()))


def test_windows_over_several_files_find_their_input(spark, parted):
    for job in (jobs.province_revenue_windows, jobs.window_max_keyed_sink, jobs.window_count_keyed_sink, jobs.idle_tolerant_windows):
        assert job(spark, parted, max_files=1).count() > 0


@pytest.mark.parametrize("job", [jobs.window_max_keyed_sink, jobs.window_count_keyed_sink, jobs.idle_tolerant_windows],
                         ids=lambda j: j.__name__)
def test_partitions_read_one_after_another_lose_no_rows(spark, medium, tmp_path, job):
    feed = read_table(spark, medium, "count_feed").persist()
    parts = sorted(r[0] for r in feed.select("partition").distinct().collect())
    dated = set()
    for i, part in enumerate(parts):
        folder = tmp_path / "count_feed.parquet"
        feed.where(feed.partition == part).coalesce(1).write.mode("append").parquet(str(folder))
        for f in set(folder.glob("*.parquet")) - dated:
            os.utime(f, (1_700_000_000 + 60 * i,) * 2)
            dated.add(f)
    once, in_turn = (Counter(map(str, rows.collect())) for rows in (job(spark, medium), job(spark, str(tmp_path), max_files=1)))
    assert once == in_turn


def feed_in_turn(spark, folder, batches, schema):
    """One file for each batch; returns a stream that reads them one at a time, oldest first."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{i}")
        for f in os.listdir(f"{folder}/{i}"):
            os.utime(f"{folder}/{i}/{f}", (1_700_000_000 + 60 * i,) * 2)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true")
            .parquet(folder))


def test_rows_older_than_the_watermark_count_while_their_window_is_open(spark, tmp_path):
    def message(i, second, amount):
        value = {"createTime": f"2026-03-02 10:00:{second:02d}", "orderId": i, "payAmount": amount, "payPlatform": 0, "provinceId": 1}
        return (0, i, json.dumps(value))
    batches = [[message(0, 1, 1.0)], [message(1, 4, 10.0)], [message(2, 0, 100.0), message(0, 1, 1.0)], [message(3, 3, 1000.0)]]
    stream = feed_in_turn(spark, str(tmp_path / "in"), batches, "partition int, offset long, value string")
    log = KeyedLog(str(tmp_path / "log"), ["doc_id"])
    run_available(jobs.province_revenue_stream(stream, log, str(tmp_path / "ckpt")))
    assert [r.pay_amount for r in log.latest(spark).collect()] == [1111.0]


@pytest.mark.parametrize("kind,want", [("max", 9), ("count", 4)])
def test_keyed_windows_take_rows_out_of_order(spark, tmp_path, kind, want):
    batches = [[("s", v, f" 2026-03-02 10:00:0{t}", 0, i)] for i, (v, t) in enumerate([(2, 3), (1, 4), (9, 0), (5, 2)])]
    schema = "source_id string, cnt int, ts_text string, partition int, offset long"
    log = KeyedLog(str(tmp_path / "log"), ["source_id", "win_start"])
    run_available(jobs.window_keyed_stream(feed_in_turn(spark, str(tmp_path / "in"), batches, schema), log,
                                           str(tmp_path / "ckpt"), kind, "0 seconds"))
    assert [r[2] for r in log.latest(spark).collect()] == [want]


def test_a_write_that_broke_off_changes_nothing(spark, tmp_path):
    log = KeyedLog(str(tmp_path / "log"), ["k"])
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    log.write_batch(rows, 0)
    rows.limit(1).write.parquet(str(tmp_path / "log/batch=0/attempt=a"))  # sorts before every complete attempt
    rows.limit(1).write.parquet(str(tmp_path / "log/batch=1/attempt=a"))
    rows.limit(1).withColumn("batch", F.lit(9)).write.parquet(str(tmp_path / "log/_snapshot/upto=9/attempt=a"))
    assert log.latest(spark).count() == 3 and log.changelog(spark).count() == 3
    assert log.compact(spark) == 0 and log.latest(spark).count() == 3


def test_partitioned_logs_write_few_files(spark, small, tmp_path):
    table = KeyedLog(str(tmp_path / "t"), ["device"], partition_by=("day",))
    table.write_batch(read_table(spark, small, "readings").repartition(16).withColumn("day", F.lit("d")), 0)
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(tmp_path / "t/batch=0") for f in files) <= 4


def test_bulk_documents_of_several_batches_stay_apart(spark, tmp_path):
    for batch, ids in enumerate([["b", "a"], ["c", "b"]]):
        docs = spark.createDataFrame([(i, json.dumps(f"{i}{batch}")) for i in ids], "doc_id string, doc string").coalesce(1)
        write_bulk_files(bulk_requests(docs, "x"), str(tmp_path / "bulk"), batch)
    got = {r.doc_id: json.loads(r.doc) for r in read_bulk_documents(spark, str(tmp_path / "bulk")).collect()}
    assert got == {"a": "a0", "b": "b1", "c": "c1"}


def test_upgrade_rereads_the_files_of_a_failed_batch(spark, tmp_path):
    schema = "source string, key string, n long, emitted_ms long"
    batches = [[("S1", "k", 1, 1)], [("S1", "k", 2, 2)], [("S1", "k", 10, 3)]]
    src, old = str(tmp_path / "in"), str(tmp_path / "old")
    feed_in_turn(spark, src, batches, schema)
    stream = lambda: (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
                      .option("recursiveFileLookup", "true").parquet(src))
    run_available(upgrade.old_job(stream(), KeyedLog(str(tmp_path / "a"), upgrade.TABLE_KEYS), str(tmp_path / "side"), old))
    assert upgrade.committed_files(spark, old).count() == 3
    os.rename(f"{old}/commits/2", str(tmp_path / "uncommitted"))  # as if the last batch had failed
    os.rename(f"{old}/commits/.2.crc", str(tmp_path / "uncommitted.crc"))
    log = KeyedLog(str(tmp_path / "b"), upgrade.TABLE_KEYS)
    state, done = upgrade.switch(spark, old, log)
    run_available(upgrade.new_job(stream(), state, done, log, str(tmp_path / "new")))
    assert [(r.total, r.events) for r in upgrade.key_totals(log.latest(spark)).collect()] == [(13, 3)]


def test_upgrade_deals_a_hot_key_over_parts(spark, tmp_path):
    schema = "source string, key string, n long, emitted_ms long"
    rows = [("S1", "hot" if i % 10 else None, i, i // 3) for i in range(2000)]
    src, old = str(tmp_path / "in"), str(tmp_path / "old")
    before, after = KeyedLog(str(tmp_path / "a"), upgrade.TABLE_KEYS), KeyedLog(str(tmp_path / "b"), upgrade.TABLE_KEYS)
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
    feed_in_turn(spark, src, [rows[:1234]], schema)
    run_available(upgrade.old_job(stream(), before, str(tmp_path / "side"), old))
    assert before.latest(spark).where("key = 'hot'").count() == upgrade.PARTS
    side = read_attempts(spark, str(tmp_path / "side"), BATCH)
    assert 1234 / 5 - 2 * upgrade.PARTS < side.count() <= 1234 / 5
    assert {(r.source, r.key, r.n, r.emitted_ms) for r in side.collect()} <= set(rows)
    state, done = upgrade.switch(spark, old, after)
    spark.createDataFrame(rows[1234:], schema).write.parquet(f"{src}/later")
    run_available(upgrade.new_job(stream(), state, done, after, str(tmp_path / "new")))
    want = {(k, sum(r[2] for r in rows if r[1] == k), sum(r[1] == k for r in rows)) for k in ("hot", None)}
    assert set(map(tuple, upgrade.key_totals(after.latest(spark)).collect())) == want


def test_payment_text_is_decoded_strictly_and_once(spark):
    good = '{"createTime": "2026-03-02 10:00:00", "orderId": 1, "payAmount": "1.5e1", "payPlatform": 0, "provinceId": 1}'
    bad = [good + " x", good + good, good.replace('"', "'"), good.replace("1.5e1", "12d"), f"[{good}]", None]
    log = spark.createDataFrame([(0, i, v) for i, v in enumerate([good, *bad])], "partition int, offset long, value string")
    valid = pay.valid_payments(log)
    assert [(r.offset, r.pay_amount) for r in valid.collect()] == [(0, 15.0)]
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_every_row_is_printed(spark, capsys):
    print_rows(spark.range(45))
    assert capsys.readouterr().out.split() == [str(i) for i in range(45)]


def test_spaces_before_a_carriage_return_stay(spark):
    df = spark.createDataFrame([("a b \r",), ("a  ",)], "t string").select(split_line(F.col("t")).alias("w"))
    assert [r.w for r in df.collect()] == [["a", "b", "\r"], ["a"]]


def test_repeats_need_one_shuffle(spark, small):
    assert ticks.repeat_detector(spark, small)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_revenue_stream_and_backfill_agree_on_one_batch(spark, small):
    whole = {(r.province, r.rowtime): round(r.pay_amount, 4) for r in payp.province_revenue_backfill(spark, small).collect()}
    live = {(r.province, r.rowtime): round(r.pay_amount, 4) for r in jobs.province_revenue_windows(spark, small).collect()}
    assert live == whole
