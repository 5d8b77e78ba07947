"""Order-time jobs: epoch conversion and interval arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import timefmt as tf
from tidemark.session import read_table


def orders(spark: SparkSession, base: str) -> DataFrame:
    """Order messages; rows repeated verbatim (equal order ids) count once."""
    return read_table(spark, base, "order_msgs").dropDuplicates(["order_id"])


def epoch_ms_to_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Order times as whole-second instants and UTC text."""
    o = orders(spark, base)
    at = tf.epoch_ms_to_whole_second("create_time_ms")
    return o.select("order_id", "create_time_ms", at.alias("created_at"), tf.utc_text(at).alias("created_text"))


def add_interval(spark: SparkSession, base: str) -> DataFrame:
    """Order times plus 999 days, minus 30 seconds and plus 5 years 11 months."""
    o = orders(spark, base)
    t = tf.epoch_ms_to_instant("create_time_ms")
    return o.select("order_id", tf.add_days(t, 999).alias("plus_999_days"),
                    tf.add_seconds(t, -30).alias("minus_30_seconds"),
                    tf.add_months(t, 5, 11).alias("plus_5y11m"))
