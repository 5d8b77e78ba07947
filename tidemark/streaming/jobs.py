"""Streaming jobs.  Each ``*_stream`` function returns a configured writer (not started),
and each job function runs it over a folder of tables and returns the sink's
current contents.

Sources are replayable file streams (``session.stream_table``), so a run on
an existing checkpoint resumes after the last committed micro-batch.
Updating results go to an idempotent ``KeyedLog``; append results go to
Spark's file sink, whose metadata log makes each batch visible exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions.timefmt import utc_text
from tidemark.operators import timeseries as ts
from tidemark.operators.windows import once_per_window, tumble
from tidemark.plans import count_feed as cfp
from tidemark.plans import payments as payp
from tidemark.plans import ticks as tickp
from tidemark.plans.words import count_words
from tidemark.session import job_dir, stream_table
from tidemark.sinks.keyed_log import KeyedLog
from tidemark.sinks.search_index import bulk_requests, write_bulk_files
from tidemark.sources import count_feed as cf
from tidemark.sources import payments as pay
from tidemark.streaming.frontier import frontier_windows
from tidemark.streaming.runner import run_available, session_conf


def run_updates(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run an update-mode query to the end of its input.

    Batches without new data only expire state in update mode and emit
    nothing, so they are skipped.
    """
    with session_conf(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        run_available(writer)


def keyed_update_writer(df: DataFrame, log: KeyedLog, checkpoint: str,
                        compact_every: int | None = None) -> DataStreamWriter:
    """Update-mode writer that appends each micro-batch's changed rows to a keyed log,
    compacting the log every ``compact_every`` batches when given."""
    def write(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            log.compact(batch.sparkSession)

    return (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write))


# ------------------------------------------------------------------ payments

def province_revenue_stream(payments: DataFrame, log: KeyedLog, checkpoint: str, delay: str = "2 seconds",
                            size: str = payp.WINDOW, bulk_path: str | None = None,
                            index: str = "province_revenue", compact_every: int | None = None) -> DataStreamWriter:
    """The flagship: decode, watermark on createTime, revenue per province window, labelled,
    written as search-index documents keyed by doc_id.

    Each micro-batch updates the keyed log and, with ``bulk_path``, stores its
    bulk index requests (32 actions or 42 MB per request); run it with a
    one-second processing-time trigger to flush at least every second.

    Copies stored twice share (partition, offset) and createTime, so they are
    dropped within their window and the watermark expires what is remembered.
    """
    typed = pay.typed_messages(payments).filter(pay.is_valid_payment())
    timed = (typed.select(*pay.POSITION, "order_id", "pay_amount", "province_id", "event_time")
             .withWatermark("event_time", delay))
    valid = once_per_window(timed, pay.POSITION, "event_time", size)
    rows = payp.province_revenue(valid, size)
    rowtime_text = utc_text(F.col("rowtime"), payp.DOC_TIME)
    out = rows.select(F.concat_ws("$", F.coalesce("province", F.lit("n/a")), F.coalesce(rowtime_text, F.lit("n/a")))
                      .alias("doc_id"), "province", "pay_amount", "rowtime",
                      F.to_json(F.struct("province", "pay_amount", rowtime_text.alias("rowtime")),
                                {"ignoreNullFields": "false"}).alias("doc"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        log.write_batch(batch, batch_id)
        if bulk_path:
            write_bulk_files(bulk_requests(batch, index), bulk_path, batch_id)
        batch.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            log.compact(batch.sparkSession)

    return (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(publish))


def province_revenue_windows(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the flagship stream over the payment log and returns the indexed rows."""
    work = job_dir(spark, "province_revenue_windows")
    log = KeyedLog(f"{work}/index", ["doc_id"])
    stream = stream_table(spark, base, "payment_msgs", max_files)
    run_updates(spark, province_revenue_stream(stream, log, f"{work}/checkpoint", bulk_path=f"{work}/bulk"))
    return log.latest(spark).select("province", "pay_amount", "rowtime")


def payment_order_stream(payments: DataFrame, orders: DataFrame, sink: str, checkpoint: str,
                         within: str | None = None, price_bound: float = 1000.0) -> DataStreamWriter:
    """Payments joined to orders with both sides unbounded.

    Without ``within`` the join state grows with the inputs.  With ``within``
    (for example '1 hour') both sides get a watermark and the join gains an
    event-time range, so old state expires.
    """
    typed = pay.typed_messages(payments).filter(pay.is_valid_payment())
    valid = typed.select(*pay.POSITION, "order_id", "pay_amount", "event_time")
    cheap = (orders.filter(F.col("total_price") < price_bound)
             .select(F.col("order_id").alias("o_order_id"), "buyer_id", "shop", "total_price", "create_time_ms")
             .withColumn("order_time", F.timestamp_millis("create_time_ms")))
    if within:
        valid = valid.withWatermark("event_time", within).dropDuplicates([*pay.POSITION, "event_time"])
        cheap = cheap.withWatermark("order_time", within).dropDuplicates(["o_order_id", "order_time"])
        cond = ((F.col("order_id") == F.col("o_order_id"))
                & F.col("event_time").between(F.col("order_time") - F.expr(f"INTERVAL {within}"),
                                              F.col("order_time") + F.expr(f"INTERVAL {within}")))
    else:
        valid = valid.dropDuplicates(list(pay.POSITION))
        cheap = cheap.dropDuplicates(["o_order_id"])
        cond = F.col("order_id") == F.col("o_order_id")
    j = valid.join(cheap, cond)
    out = j.select("partition", "offset", "order_id", "buyer_id", "shop", "total_price", "pay_amount",
                   (F.lit(1) + F.lit(2) + F.col("pay_amount")).alias("amount_plus_3"))
    return (out.writeStream.format("parquet").outputMode("append").option("path", sink)
            .option("checkpointLocation", checkpoint))


def payment_order_stream_join(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the stream-stream payment/order join to the end of both inputs."""
    work = job_dir(spark, "payment_order_stream_join")
    run_available(payment_order_stream(stream_table(spark, base, "payment_msgs", max_files),
                                       stream_table(spark, base, "order_msgs", max_files), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


# ------------------------------------------------------------------ count feed

def count_upsert_stream(feed: DataFrame, log: KeyedLog, checkpoint: str) -> DataStreamWriter:
    """Running total per source as an updating changelog into a keyed log (deletes dropped).

    Each update carries the message key (source_id) and the JSON value.
    """
    rows = feed.select(*cf.POSITION, "source_id", "cnt").dropDuplicates(list(cf.POSITION))
    totals = cfp.source_totals(rows)
    msgs = totals.select("source_id", "total", F.col("source_id").alias("key"),
                         F.to_json(F.struct("source_id", "total"), {"ignoreNullFields": "false"}).alias("value"))
    return keyed_update_writer(msgs, log, checkpoint)


def count_upsert_changelog(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the upsert changelog stream and returns the newest total per source."""
    work = job_dir(spark, "count_upsert_changelog")
    log = KeyedLog(f"{work}/log", ["source_id"])
    run_updates(spark, count_upsert_stream(stream_table(spark, base, "count_feed", max_files), log, f"{work}/checkpoint"))
    return log.latest(spark).select("source_id", "total")


def _typed_feed_stream(feed: DataFrame) -> DataFrame:
    return feed.select(*cf.POSITION, "source_id", "cnt", cf.event_time().alias("ts")).filter(F.col("ts").isNotNull())


def _window_values(kind: str) -> tuple[Column, Column]:
    """How records of a window are aggregated, and how the results of several batches are merged."""
    if kind == "max":
        return F.max("cnt").alias("max_cnt"), F.max("max_cnt").alias("max_cnt")
    return F.count("cnt").alias("cnt_count"), F.sum("cnt_count").alias("cnt_count")


def window_keyed_stream(feed: DataFrame, log: KeyedLog, checkpoint: str, kind: str, delay: str) -> DataStreamWriter:
    """Per-source 5-second windows (``kind`` 'max' or 'count') into a table keyed by (source_id, win_start).

    ``delay`` is in whole seconds ('1 second').  Lateness is judged in each partition of the feed.
    """
    return frontier_windows(_typed_feed_stream(feed), log, checkpoint, *_window_values(kind), delay_s=int(delay.split()[0]))


def _window_job(spark: SparkSession, base: str, kind: str, delay: str, max_files: int | None) -> DataFrame:
    work = job_dir(spark, f"window_{kind}_keyed_sink")
    log = KeyedLog(f"{work}/table", ["source_id", "win_start"])
    stream = stream_table(spark, base, "count_feed", max_files)
    run_updates(spark, window_keyed_stream(stream, log, f"{work}/checkpoint", kind, delay))
    return log.latest(spark)


def window_max_keyed_sink(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the keyed window-maximum stream (no watermark delay) and returns the table."""
    return _window_job(spark, base, "max", "0 seconds", max_files).select("source_id", "win_start", "max_cnt")


def window_count_keyed_sink(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the keyed window-count stream (1-second delay) and returns the table."""
    return _window_job(spark, base, "count", "1 second", max_files).select("source_id", "win_start", "cnt_count")


def idle_tolerant_stream(feed: DataFrame, log: KeyedLog, checkpoint: str, size_s: int = 5) -> DataStreamWriter:
    """Largest cnt per source and closed window, into a table keyed by (source_id, win_start).

    A window closes when any partition has passed its end, so a silent one holds no
    window open; lateness is still judged in each partition.
    """
    return frontier_windows(_typed_feed_stream(feed), log, checkpoint, *_window_values("max"), size_s=size_s, only_closed=True)


def idle_tolerant_windows(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the idle-tolerant window stream over the feed and returns the closed windows."""
    work = job_dir(spark, "idle_tolerant_windows")
    log = KeyedLog(f"{work}/table", ["source_id", "win_start"])
    run_available(idle_tolerant_stream(stream_table(spark, base, "count_feed", max_files), log, f"{work}/checkpoint"))
    return log.latest(spark).select("source_id", "win_start", "max_cnt")


# ------------------------------------------------------------------ ticks

def tick_union_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """The two replayable tick sources (S1..., S2...) as one stream, duplicates kept."""
    t = stream_table(spark, base, "tick_log", max_files).select(*tickp.COLUMNS)
    s1 = t.filter(F.col("source").startswith("S1")).withColumn("origin", F.lit("S1"))
    s2 = t.filter(F.col("source").startswith("S2")).withColumn("origin", F.lit("S2"))
    return s1.unionByName(s2)


def exactly_once_stream(rows: DataFrame, sink: str, checkpoint: str) -> DataStreamWriter:
    """Rows into a file sink that publishes each micro-batch atomically.

    Files of a batch become visible only when the batch is logged in the
    sink's metadata; a replayed batch is skipped, an aborted one leaves only
    unreferenced files that readers ignore.
    """
    return (rows.writeStream.format("parquet").outputMode("append").option("path", sink)
            .option("checkpointLocation", checkpoint))


def exactly_once_sink(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the two tick sources into the exactly-once sink and returns its contents."""
    work = job_dir(spark, "exactly_once_sink")
    rows = tick_union_stream(spark, base, max_files).drop("origin")
    run_available(exactly_once_stream(rows, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(*tickp.COLUMNS)


def key_totals_stream(ticks: DataFrame, log: KeyedLog, checkpoint: str) -> DataStreamWriter:
    """Incremental totals and row counts per key; state and position live in the checkpoint."""
    return keyed_update_writer(tickp.key_totals(ticks), log, checkpoint)


def resume_key_totals(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the resumable key totals stream and returns the newest totals."""
    work = job_dir(spark, "resume_key_totals")
    log = KeyedLog(f"{work}/log", ["key"])
    run_updates(spark, key_totals_stream(stream_table(spark, base, "tick_log", max_files), log, f"{work}/checkpoint"))
    return log.latest(spark).select("key", "total", "events")


# ------------------------------------------------------------------ device writes

def points_upsert_stream(writes: DataFrame, table: KeyedLog, checkpoint: str,
                         compact_every: int | None = None) -> DataStreamWriter:
    """Upsert device writes into a stored points table keyed by (series, time).

    Each micro-batch is reduced to its newest write per key and stored as a
    batch of the table, partitioned by storage group and day; the table is
    read as the newest write_seq per key, so an older write never replaces a
    newer one and a replayed batch changes nothing.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(ts.with_layout(ts.merge_points(batch)), batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact(batch.sparkSession, order=("write_seq",))

    return (writes.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(upsert))


def points_table(table: KeyedLog, spark: SparkSession) -> DataFrame:
    """Current contents of a stored points table: the newest write per (series, time)."""
    return table.latest(spark, order=("write_seq",)).select("device", "measurement", "time", "value", "write_seq")


def points_upsert(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the upsert stream of device writes and returns the stored points table."""
    work = job_dir(spark, "points_upsert_stream")
    table = KeyedLog(f"{work}/points", list(ts.POINT), partition_by=("storage_group", "day"))
    run_available(points_upsert_stream(stream_table(spark, base, "readings", max_files), table, f"{work}/checkpoint"))
    return points_table(table, spark)


def latest_value_stream(writes: DataFrame, log: KeyedLog, checkpoint: str) -> DataStreamWriter:
    """Newest point per series, emitted as an update whenever it changes."""
    w = writes.filter(F.col("value").isNotNull())
    g = w.groupBy(*ts.SERIES).agg(F.max(F.struct("time", "write_seq", "value")).alias("p"))
    out = g.select(*ts.SERIES, F.col("p.time").alias("time"), F.col("p.value").alias("value"))
    return keyed_update_writer(out, log, checkpoint)


def latest_value(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the latest-value stream and returns the newest point per series."""
    work = job_dir(spark, "latest_value_stream")
    log = KeyedLog(f"{work}/log", list(ts.SERIES))
    run_updates(spark, latest_value_stream(stream_table(spark, base, "readings", max_files), log, f"{work}/checkpoint"))
    return log.latest(spark).select("device", "measurement", "time", "value")


# ------------------------------------------------------------------ words

def word_count_stream(docs: DataFrame, log: KeyedLog, checkpoint: str) -> DataStreamWriter:
    """Streaming word count: updated counts per batch into a keyed log."""
    return keyed_update_writer(count_words(docs), log, checkpoint)


def word_count(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the streaming word count over the documents and returns the final counts."""
    work = job_dir(spark, "word_count")
    log = KeyedLog(f"{work}/log", ["word"])
    docs = stream_table(spark, base, "documents", max_files).select("doc_id", "text")
    run_updates(spark, word_count_stream(docs, log, f"{work}/checkpoint"))
    return log.latest(spark).select("word", "count")


# ------------------------------------------------------------------ topic replay

def replay_stream(log: DataFrame, sink: str, checkpoint: str, starts: dict[int, int] | None = None,
                  mode: str = "offsets") -> DataStreamWriter:
    """Replay an archived topic as a stream from chosen start positions.

    The start map applies to the first run only in effect: a run on an
    existing checkpoint continues after the last committed micro-batch.
    Stored copies of a record are dropped by (partition, offset).
    """
    rows = pay.replay_from(log, starts, mode)
    return (rows.writeStream.format("parquet").outputMode("append").option("path", sink)
            .option("checkpointLocation", checkpoint))


# ------------------------------------------------------------------ transactions

def account_window_stream(txns: DataFrame, log: KeyedLog, checkpoint: str, delay: str = "3 seconds",
                          size: str = "5 seconds") -> DataStreamWriter:
    """Per-account sums of non-null amounts per tumbling window over out-of-order arrivals.

    Repeated deliveries count (as in the batch form); rows whose window has
    closed when they arrive are dropped by the watermark.
    """
    rows = txns.filter(F.col("amount").isNotNull()).withWatermark("txn_time", delay)
    out = tumble(rows, ["account_id"], "txn_time", size, [F.sum("amount").alias("amount_sum")])
    return keyed_update_writer(out, log, checkpoint)
