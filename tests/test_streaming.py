"""Streaming jobs: restarts, exactly-once delivery, upserts and stream-equals-batch."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.plans import devices, payments, ticks
from tidemark.session import read_table, stream_folder, stream_table
from tidemark.sinks.keyed_log import KeyedLog
from tidemark.streaming import jobs, keyed_state
from tidemark.streaming.runner import run_available


def write_part(df, folder, name):
    """Land one more input file in a watched folder (written elsewhere, then moved in whole)."""
    tmp = f"{folder}_staging/{name}"
    df.coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            os.rename(os.path.join(tmp, f), os.path.join(folder, f"{name}-{f}"))


def halves(df, order_col):
    cut = df.approxQuantile(order_col, [0.5], 0.0)[0]
    return df.filter(F.col(order_col) <= cut), df.filter(F.col(order_col) > cut)


def test_resume_key_totals_over_two_runs(spark, small, tmp_path):
    t = read_table(spark, small, "tick_log")
    first, rest = halves(t, "emitted_ms")
    src, log = str(tmp_path / "in"), KeyedLog(str(tmp_path / "log"), ["key"])
    ckpt = str(tmp_path / "ckpt")
    write_part(first, src, "a")
    run_available(jobs.key_totals_stream(stream_folder(spark, src, t), log, ckpt))
    write_part(rest, src, "b")
    run_available(jobs.key_totals_stream(stream_folder(spark, src, t), log, ckpt))
    got = {r.key: (r.total, r.events) for r in log.latest(spark).collect()}
    want = {r.key: (r.total, r.events) for r in ticks.key_totals(t).collect()}
    assert got == want


def test_exactly_once_sink_across_restarts(spark, small, tmp_path):
    t = read_table(spark, small, "tick_log").select(*ticks.COLUMNS)
    first, rest = halves(t, "emitted_ms")
    src, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_part(first, src, "a")
    run_available(jobs.exactly_once_stream(stream_folder(spark, src, t), sink, ckpt))
    run_available(jobs.exactly_once_stream(stream_folder(spark, src, t), sink, ckpt))  # nothing new: no repeat
    write_part(rest, src, "b")
    run_available(jobs.exactly_once_stream(stream_folder(spark, src, t), sink, ckpt))
    out = spark.read.parquet(sink).select(*ticks.COLUMNS)
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, t.collect()))


def test_exactly_once_sink_ignores_uncommitted_files(spark, small, tmp_path):
    t = read_table(spark, small, "tick_log").select(*ticks.COLUMNS)
    src, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_part(t, src, "a")
    run_available(jobs.exactly_once_stream(stream_folder(spark, src, t), sink, ckpt))
    # a file left behind by an aborted batch is not part of the committed output
    t.limit(5).write.parquet(str(tmp_path / "aborted"))
    for f in os.listdir(tmp_path / "aborted"):
        if f.endswith(".parquet"):
            os.rename(tmp_path / "aborted" / f, os.path.join(sink, "part-aborted.parquet"))
    assert spark.read.parquet(sink).count() == t.count()


def test_keyed_log_replay_is_idempotent(spark, tmp_path):
    log = KeyedLog(str(tmp_path / "log"), ["k"])
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    log.write_batch(batch, 0)
    log.write_batch(batch, 0)
    log.write_batch(spark.createDataFrame([("a", 5)], "k string, v int"), 1)
    assert sorted(map(tuple, log.latest(spark).collect())) == [("a", 5), ("b", 2)]
    assert log.changelog(spark).count() == 3  # the replayed batch counts once


def test_points_upsert_stream_equals_merge(spark, small, tmp_path):
    r = read_table(spark, small, "readings")
    first, rest = halves(r, "write_seq")
    src = str(tmp_path / "in")
    table = KeyedLog(str(tmp_path / "points"), ["device", "measurement", "time"], partition_by=("storage_group", "day"))
    ckpt = str(tmp_path / "ckpt")
    write_part(first, src, "a")
    run_available(jobs.points_upsert_stream(stream_folder(spark, src, r), table, ckpt))
    table.compact(spark, order=("write_seq",))
    write_part(rest, src, "b")
    run_available(jobs.points_upsert_stream(stream_folder(spark, src, r), table, ckpt))
    got = sorted(map(tuple, jobs.points_table(table, spark).collect()), key=str)
    want = sorted(map(tuple, devices.merge_points(spark, small).collect()), key=str)
    assert len(got) == len(want)
    assert [x[:3] + (x[4],) for x in got] == [x[:3] + (x[4],) for x in want]


def test_latest_value_stream_equals_last_point(spark, small):
    got = sorted(map(tuple, jobs.latest_value(spark, small).collect()), key=str)
    want = sorted(map(tuple, devices.last_point(spark, small).collect()), key=str)
    assert [x[:3] for x in got] == [x[:3] for x in want]


def test_stream_join_equals_batch(spark, small):
    got = Counter(map(tuple, jobs.payment_order_stream_join(spark, small).collect()))
    want = Counter(map(tuple, payments.payment_order_join(spark, small).collect()))
    assert got == want


def test_province_stream_within_bounds(spark, small):
    upper = {(r.province, r.rowtime): r.pay_amount for r in payments.province_revenue_backfill(spark, small).collect()}
    got = jobs.province_revenue_windows(spark, small).collect()
    assert len({(r.province, r.rowtime) for r in got}) == len(got)
    for r in got:
        assert r.pay_amount <= upper[(r.province, r.rowtime)] + 1e-6


@pytest.mark.parametrize("kind", ["running", "repeats"])
def test_keyed_state_stream_equals_batch(spark, small, tmp_path, kind):
    stream = stream_table(spark, small, "tick_log").select(*ticks.COLUMNS)
    if kind == "running":
        out = keyed_state.running_per_key(stream, "key", "n", ticks.ORDER, total="running_total", seq="seq")
        want = {(r.source, r.key, r.n, r.emitted_ms, r.running_total) for r in ticks.running_sum_by_key(spark, small).collect()}
    else:
        out = keyed_state.repeats(stream, ["source", "key", "n"], ["emitted_ms"])
        want = {tuple(r) for r in ticks.repeat_detector(spark, small).collect()}
    sink = str(tmp_path / "out")
    run_available(out.writeStream.format("parquet").option("path", sink)
                  .option("checkpointLocation", str(tmp_path / "ckpt")))
    rows = spark.read.parquet(sink)
    if kind == "running":
        got = {(r.source, r.key, r.n, r.emitted_ms, r.running_total) for r in rows.collect()}
    else:
        got = {tuple(r) for r in rows.select(*ticks.COLUMNS, "occurrence").collect()}
    assert got == want


def test_alerts_stream_one_per_row(spark, small, tmp_path):
    stream = stream_table(spark, small, "transactions")
    sink = str(tmp_path / "alerts")
    run_available(keyed_state.keyed_alerts(stream).writeStream.format("parquet").option("path", sink)
                  .option("checkpointLocation", str(tmp_path / "ckpt")))
    got = Counter(r.account_id for r in spark.read.parquet(sink).collect())
    want = Counter(r.account_id for r in read_table(spark, small, "transactions").collect())
    assert got == want


def test_province_stream_resumes_within_bounds(spark, medium, tmp_path):
    from tidemark.functions.labels import PROVINCES
    log = payments.payment_log(spark, medium)
    first, rest = halves(log.withColumn("_ts", F.unix_micros("broker_ts")), "_ts")
    src, ckpt = str(tmp_path / "topic"), str(tmp_path / "ckpt")
    index = KeyedLog(str(tmp_path / "index"), ["doc_id"])
    write_part(first.drop("_ts"), src, "a")
    run_available(jobs.province_revenue_stream(stream_folder(spark, src, log), index, ckpt))
    write_part(rest.drop("_ts"), src, "b")
    run_available(jobs.province_revenue_stream(stream_folder(spark, src, log), index, ckpt))
    got = {(r.province, r.rowtime): r.pay_amount for r in index.latest(spark).collect()}
    upper = {(r.province, r.rowtime): r.pay_amount for r in payments.province_revenue_backfill(spark, medium).collect()}
    late = {}
    for r in payments.payment_late_audit(spark, medium).collect():
        key = (PROVINCES[r.province_id], r.window_start)
        late[key] = late.get(key, 0.0) + r.pay_amount
    for key, u in upper.items():
        lower = u - late.get(key, 0.0)
        on_time = key not in late or late[key] < u - 1e-9
        if key in got:
            assert lower - 1e-6 <= got[key] <= u + 1e-6
        else:
            assert not on_time or abs(lower) < 1e-9
    assert set(got) <= set(upper)


def test_stream_join_with_time_bound(spark, small, tmp_path):
    sink = str(tmp_path / "out")
    run_available(jobs.payment_order_stream(stream_table(spark, small, "payment_msgs"),
                                            stream_table(spark, small, "order_msgs"), sink,
                                            str(tmp_path / "ckpt"), within="3 days"))
    got = Counter(map(tuple, spark.read.parquet(sink).collect()))
    want = Counter(map(tuple, payments.payment_order_join(spark, small).collect()))
    assert got == want


def test_replay_stream_resumes_after_committed_position(spark, small, tmp_path):
    log = payments.payment_log(spark, small)
    first, rest = halves(log, "offset")
    src, sink, ckpt = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_part(first, src, "a")
    run_available(jobs.replay_stream(stream_folder(spark, src, log), sink, ckpt, {0: 5}))
    write_part(rest, src, "b")
    run_available(jobs.replay_stream(stream_folder(spark, src, log), sink, ckpt, {0: 5}))
    got = Counter(map(tuple, spark.read.parquet(sink).collect()))
    want = Counter(map(tuple, payments.payment_offset_replay(spark, small, {0: 5}).collect()))
    assert got == want


def test_keyed_log_compaction_keeps_the_newest_rows(spark, tmp_path):
    log = KeyedLog(str(tmp_path / "log"), ["k"])
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), 0)
    log.write_batch(spark.createDataFrame([("a", 3)], "k string, v int"), 1)
    assert log.compact(spark) == 1
    log.write_batch(spark.createDataFrame([("b", 7), ("c", 9)], "k string, v int"), 2)
    log.write_batch(spark.createDataFrame([("b", 7), ("c", 9)], "k string, v int"), 2)  # a replayed batch
    assert sorted(map(tuple, log.latest(spark).collect())) == [("a", 3), ("b", 7), ("c", 9)]
    assert log.compact(spark) == 2 and log.compact(spark) == 2
    log.write_batch(spark.createDataFrame([("a", 4)], "k string, v int"), 3)
    assert sorted(map(tuple, log.latest(spark).collect())) == [("a", 4), ("b", 7), ("c", 9)]


def test_compacted_upsert_table_orders_by_write_seq(spark, tmp_path):
    table = KeyedLog(str(tmp_path / "points"), ["k"])
    table.write_batch(spark.createDataFrame([("a", 1.0, 5), ("b", 2.0, 1)], "k string, value double, write_seq long"), 0)
    table.compact(spark, order=("write_seq",))
    table.write_batch(spark.createDataFrame([("a", 9.0, 3), ("b", 8.0, 4)], "k string, value double, write_seq long"), 1)
    got = sorted(map(tuple, table.latest(spark, order=("write_seq",)).collect()))
    assert got == [("a", 1.0, 5), ("b", 8.0, 4)]


def test_writer_compacts_every_few_batches(spark, small, tmp_path):
    t = read_table(spark, small, "tick_log")
    src, log = str(tmp_path / "in"), KeyedLog(str(tmp_path / "log"), ["key"])
    for i, part in enumerate(t.randomSplit([1.0] * 4, seed=3)):
        write_part(part, src, f"p{i}")
    stream = spark.readStream.schema(t.schema).option("maxFilesPerTrigger", "1").parquet(src)
    run_available(jobs.keyed_update_writer(ticks.key_totals(stream), log, str(tmp_path / "ckpt"), compact_every=2))
    assert os.path.isdir(os.path.join(str(tmp_path / "log"), "_snapshot"))
    got = {r.key: (r.total, r.events) for r in log.latest(spark).collect()}
    assert got == {r.key: (r.total, r.events) for r in ticks.key_totals(t).collect()}


def test_account_window_stream_within_bounds(spark, small, tmp_path):
    t = read_table(spark, small, "transactions")
    first, rest = halves(t.withColumn("_a", F.unix_micros("ingested_at")), "_a")
    src, log = str(tmp_path / "in"), KeyedLog(str(tmp_path / "log"), ["account_id", "window_start"])
    ckpt = str(tmp_path / "ckpt")
    write_part(first.drop("_a"), src, "a")
    run_available(jobs.account_window_stream(stream_folder(spark, src, t), log, ckpt))
    write_part(rest.drop("_a"), src, "b")
    run_available(jobs.account_window_stream(stream_folder(spark, src, t), log, ckpt))
    import pandas as pd
    rows = t.filter(F.col("amount").isNotNull()).select(
        "account_id", F.unix_micros("txn_time").alias("et"), F.unix_micros("ingested_at").alias("at"), "txn_id",
        "amount").toPandas().sort_values(["at", "txn_id"], kind="stable")
    best, lo, hi, on_time = None, {}, {}, {}
    for r in rows.itertuples(index=False):
        start = r.et - r.et % 5_000_000
        key = (r.account_id, start)
        late = best is not None and start + 5_000_000 - 1000 <= best - 3_000_000
        on_time.setdefault(key, False)
        if late:
            lo[key] = lo.get(key, 0.0) + min(r.amount, 0.0)
            hi[key] = hi.get(key, 0.0) + max(r.amount, 0.0)
        else:
            on_time[key] = True
            lo[key] = lo.get(key, 0.0) + r.amount
            hi[key] = hi.get(key, 0.0) + r.amount
        best = r.et if best is None else max(best, r.et)
    got = {(r.account_id, pd.Timestamp(r.window_start).value // 1000): r.amount_sum for r in log.latest(spark).collect()}
    assert set(got) <= set(lo)
    assert {k for k, v in on_time.items() if v} <= set(got)
    for k, v in got.items():
        assert lo[k] - 1e-6 <= v <= hi[k] + 1e-6
