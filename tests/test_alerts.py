"""Alerts about silence: whole tables against plain versions, and corrections along the way."""

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from tidemark.plans import payments
from tidemark.session import read_table
from tidemark.sinks.keyed_log import KeyedLog
from tidemark.sources import payments as pay
from tidemark.streaming import alerts
from tidemark.streaming.runner import run_available


def test_outages_match_reference_sql(spark, tables):
    assert_same_rows(alerts.device_outages(spark, tables), duck(tables, alerts.DEVICE_OUTAGES_SQL))


def test_late_writes_correct_an_outage(spark, tmp_path):
    """Each step is a run of its own on the same checkpoint.  Reports are made up for the test."""
    minute = 60_000
    schema = "device string, time long"
    steps = [([("a", 0), ("b", 0), ("b", 61 * minute)], {("a", 0, None), ("b", 0, 61 * minute)}),
             ([("b", 200 * minute)], {("a", 0, None), ("b", 0, 61 * minute), ("b", 61 * minute, 200 * minute)}),
             ([("b", 121 * minute), ("b", 30 * minute)], {("a", 0, None), ("b", 121 * minute, 200 * minute)}),
             ([("a", 140 * minute)], {("a", 0, 140 * minute), ("b", 121 * minute, 200 * minute)})]
    table = KeyedLog(str(tmp_path / "table"), ["device"])
    for rows, want in steps:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        run_available(alerts.report_stretches_stream(stream, table, str(tmp_path / "ckpt")))
        assert {tuple(r) for r in alerts.current_outages(table, spark).collect()} == want


def test_unpaid_orders_are_those_without_a_timely_payment(spark, tables):
    paid = payments.payment_log(spark, tables)
    valid = pay.valid_payments(paid).select(F.col("order_id").alias("paid_id"), F.unix_micros("event_time").alias("us"))
    orders = read_table(spark, tables, "order_msgs").dropDuplicates(["order_id"])
    timely = (F.col("order_id") == F.col("paid_id")) & (F.abs(F.col("us") - F.col("create_time_ms") * 1000) <= 900_000_000)
    want = orders.join(valid, timely, "left_anti").select(
        "order_id", "buyer_id", "total_price", F.timestamp_millis(F.col("create_time_ms") + 900_000))
    got = alerts.order_payment_timeouts(spark, tables)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, want.collect()))) != []
