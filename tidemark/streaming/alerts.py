"""Streaming alerts about what did not happen: silent devices and unpaid orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.plans.devices import SPAN_END, SPAN_START
from tidemark.session import job_dir, stream_folder, stream_table
from tidemark.sinks.keyed_log import KeyedLog
from tidemark.sources import payments as pay
from tidemark.streaming.runner import run_available

HOUR_MS = 3_600_000


def merge_stretches(stretches: DataFrame, gap_ms: int) -> DataFrame:
    """Join stretches (``device, start, end``) that lie at most ``gap_ms`` apart into one."""
    by_start = Window.partitionBy("device").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.coalesce((F.col("start") - F.col("reached") > gap_ms).cast("int"), F.lit(0))).over(by_start)
    return (stretches.withColumn("reached", reached).withColumn("number", number).groupBy("device", "number")
            .agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("number"))


def report_stretches_stream(writes: DataFrame, table: KeyedLog, checkpoint: str, gap_ms: int = HOUR_MS) -> DataStreamWriter:
    """Keep, for every device, the stretches of time in which it reported at least every ``gap_ms``.

    Each micro-batch merges its reports into the stored stretches of the devices it mentions.
    Late writes fill or divide a silence like any others, and a replayed batch changes
    nothing.  A busy device comes down to one stretch for each ``gap_ms`` before its rows meet.
    """
    spark = writes.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        # Reports in one aligned range of that length are never further apart.
        new = (batch.groupBy("device", F.floor(F.col("time") / gap_ms))
               .agg(F.min("time").alias("start"), F.max("time").alias("end")).select("device", "start", "end"))
        if table.exists(spark):
            known = table.latest(spark).join(new.select("device").distinct(), "device", "left_semi")
            new = new.unionAll(known.select("device", F.inline("stretches")))
        merged = merge_stretches(new, gap_ms).groupBy("device").agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("stretches"))
        table.write_batch(merged, batch_id)

    return writes.select("device", "time").writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)


def current_outages(table: KeyedLog, spark: SparkSession, gap_ms: int = HOUR_MS) -> DataFrame:
    """Silences as known now: ``device, silent_from, silent_until``; the latter is null while the device is still silent.

    A device counts as still silent when another has reported more than ``gap_ms`` after it.
    """
    devices = table.latest(spark)
    latest = devices.agg(F.max(F.element_at("stretches", -1)["end"]).alias("latest"))
    stretch = devices.select("device", "stretches", F.posexplode("stretches").alias("i", "s")).crossJoin(F.broadcast(latest))  # one row
    after = F.get("stretches", F.col("i") + 1)["start"]
    return stretch.select("device", F.col("s.end").alias("silent_from"), after.alias("silent_until"), "latest").where(
        F.col("silent_until").isNotNull() | (F.col("latest") - F.col("silent_from") > gap_ms)).drop("latest")


def device_outages(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the stream of device writes and returns every silence of more than an hour, those that still last included."""
    work = job_dir(spark, "device_outages")
    table = KeyedLog(f"{work}/stretches", ["device"])
    writes = stream_table(spark, base, "readings", max_files).where((F.col("time") >= SPAN_START) & (F.col("time") < SPAN_END))
    run_available(report_stretches_stream(writes, table, f"{work}/checkpoint"))
    return current_outages(table, spark)


def payment_timeouts_stream(orders: DataFrame, payments: DataFrame, ticks: DataFrame, sink: str, checkpoint: str,
                            within: str = "15 minutes", delay: str = "2 hours") -> DataStreamWriter:
    """Orders without a payment ``within`` that time of them, reported once their deadline is ``delay`` past.

    The join keeps an order until the watermark is past its deadline and then sends it on
    unmatched.  ``ticks`` (``at timestamp``) moves both watermarks on when nothing else arrives: a tick
    is an order of id 0 that is paid at once.  Any other kind of tick would be filtered out before it counts.
    """
    at = F.timestamp_millis("create_time_ms")
    placed = orders.select("order_id", "buyer_id", "total_price", at.alias("placed")).unionByName(
        ticks.select(F.lit(0).cast("long").alias("order_id"), F.col("at").alias("placed")), allowMissingColumns=True)
    placed = placed.withWatermark("placed", delay).dropDuplicates(["order_id", "placed"])
    valid = pay.typed_messages(payments).filter(pay.is_valid_payment()).select(F.col("order_id").alias("paid_id"), "event_time")
    paid = valid.unionByName(ticks.select(F.lit(0).cast("long").alias("paid_id"), F.col("at").alias("event_time")))
    paid = paid.withWatermark("event_time", delay)
    near = F.expr(f"event_time BETWEEN placed - INTERVAL {within} AND placed + INTERVAL {within}")
    joined = placed.join(paid, (F.col("order_id") == F.col("paid_id")) & near, "left_outer")
    unpaid = joined.filter(F.col("paid_id").isNull()).select(
        "order_id", "buyer_id", "total_price", F.expr(f"placed + INTERVAL {within}").alias("deadline"))
    return (unpaid.writeStream.format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", checkpoint))


def order_payment_timeouts(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Runs the timeout stream over both topics, then resumes it with ticks after the last deadline; returns the alerts."""
    work = job_dir(spark, "order_payment_timeouts")
    none = spark.createDataFrame([], "at timestamp")
    none.write.parquet(f"{work}/ticks")
    orders, payments = (stream_table(spark, base, t, max_files) for t in ("order_msgs", "payment_msgs"))
    stream = lambda: payment_timeouts_stream(orders, payments, stream_folder(spark, f"{work}/ticks", none), f"{work}/alerts", f"{work}/checkpoint")
    run_available(stream())
    for second in (4_102_444_800, 4_102_531_200):  # in the year 2100; a batch reports by the watermark of the one before
        spark.range(1).select(F.timestamp_seconds(F.lit(second)).alias("at")).write.mode("append").parquet(f"{work}/ticks")
        run_available(stream())
    return spark.read.parquet(f"{work}/alerts")


# Reference SQL (DuckDB dialect) over views named like the tables.

DEVICE_OUTAGES_SQL = """
WITH r AS (SELECT DISTINCT device, time FROM readings WHERE time >= 1772409600000 AND time < 1773014400000),
     n AS (SELECT device, time AS silent_from, lead(time) OVER (PARTITION BY device ORDER BY time) AS silent_until FROM r)
SELECT * FROM n WHERE coalesce(silent_until, (SELECT max(time) FROM r)) - silent_from > 3600000"""
