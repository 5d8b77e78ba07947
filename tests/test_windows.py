"""Watermark semantics on the small out-of-order and idle-partition examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.windows import late_rows
from tidemark.sinks.keyed_log import KeyedLog
from tidemark.streaming.jobs import idle_tolerant_stream
from tidemark.streaming.runner import run_available

# Event times (ms) in arrival order; each row's value is its event time.
ARRIVALS = [0, 1000, 2000, 3000, 3000, 4000, 5000, 4000, 6000, 6000, 7000, 8000, 10000, 8000, 9000]


@pytest.mark.parametrize("delay,sums", [(0, {0: 13000, 5000: 32000, 10000: 10000}),
                                        (3000, {0: 17000, 5000: 49000, 10000: 10000})])
def test_late_rows_reproduce_recorded_window_sums(spark, delay, sums):
    df = spark.createDataFrame([("k", v, i) for i, v in enumerate(ARRIVALS)], "key string, v long, seq long")
    late = {r.seq for r in late_rows(df, ["seq"], "v", 5000, delay, tick=1, blocks=3).collect()}
    got = {}
    for i, v in enumerate(ARRIVALS):
        if i not in late:
            got[v - v % 5000] = got.get(v - v % 5000, 0) + v
    assert got == sums


def feed_rows():
    """40 rows of one source, one per second; the 21st goes to the nearly idle partition 0."""
    start = dt.datetime(2020, 6, 13, 9, 58, 0)
    rows = []
    for i in range(40):
        t = start + dt.timedelta(seconds=i)
        part = 0 if i == 20 else 1
        rows.append(("S001", max(i, 1), " " + t.strftime("%Y-%m-%d %H:%M:%S"), part, i))
    return rows


def test_idle_partition_holds_no_window_open(spark, tmp_path):
    src = str(tmp_path / "feed")
    spark.createDataFrame(feed_rows(), "source_id string, cnt int, ts_text string, partition int, offset long") \
        .coalesce(1).write.parquet(src)
    feed = spark.readStream.schema(spark.read.parquet(src).schema).parquet(src)
    log = KeyedLog(str(tmp_path / "log"), ["source_id", "win_start"])
    run_available(idle_tolerant_stream(feed, log, str(tmp_path / "ckpt")))
    got = sorted(r.max_cnt for r in log.latest(spark).collect())
    assert got == [4, 9, 14, 19, 24, 29, 34]  # the last window is still open
