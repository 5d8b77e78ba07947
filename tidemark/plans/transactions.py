"""Card-transaction jobs: alerts, windows, metrics and time arithmetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.functions.timefmt import elapsed_micros, processing_time, utc_text, zone_text
from tidemark.operators.metrics import metrics_table
from tidemark.operators.windows import tumble
from tidemark.session import read_table


def transactions(spark: SparkSession, base: str) -> DataFrame:
    """Card transactions as delivered."""
    return read_table(spark, base, "transactions")


def keyed_alerts(df: DataFrame, key: str = "account_id", rule=None) -> DataFrame:
    """One alert per row that meets ``rule`` (every row by default), carrying the key.

    The rule is stateless, so the batch form needs no shuffle; the streaming
    form in ``tidemark.streaming.jobs`` keys state by account.
    """
    rows = df if rule is None else df.filter(rule)
    return rows.select(key)


def large_transaction_screening(spark: SparkSession, base: str, small: float = 1.0, large: float = 500.0,
                                within_s: int = 60) -> DataFrame:
    """Large transactions, with the latest small one before them on the account and an alert if it was just before.

    An account's rows are scanned day by day, and each day starts from the latest
    small transaction of the days before, so a busy account is no single task.
    """
    valid = transactions(spark, base).filter((F.col("amount") >= 0) & ~F.isnan("amount"))
    rows = (valid.filter((F.col("amount") < small) | (F.col("amount") > large))
            .select("txn_id", "account_id", "txn_time", "amount").distinct()
            .withColumn("_part", F.struct("account_id", F.floor(F.unix_seconds("txn_time") / 86_400).alias("day")))
            .withColumn("_small", F.when(F.col("amount") < small, F.col("txn_time"))))
    same_day = Window.partitionBy("_part").orderBy("txn_time")
    days_before = (Window.partitionBy(F.col("_part.account_id")).orderBy(F.col("_part.day"))
                   .rowsBetween(Window.unboundedPreceding, -1))
    days = rows.groupBy("_part").agg(F.max("_small").alias("_last"))
    carried = days.select("_part", F.max("_last").over(days_before).alias("_carried"))
    found = (rows.withColumn("_today", F.max("_small").over(same_day)).join(carried, "_part")
             .filter(F.col("amount") > large).withColumn("small_time", F.coalesce("_today", "_carried")))
    gap = F.unix_micros("txn_time") - F.unix_micros("small_time")
    return found.select("txn_id", "account_id", "txn_time", "amount", "small_time",
                        F.coalesce(gap <= within_s * 1_000_000, F.lit(False)).alias("alert"))


def fraud_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One alert per transaction delivery."""
    return keyed_alerts(transactions(spark, base))


def account_window_sums(spark: SparkSession, base: str, size: str = "5 seconds") -> DataFrame:
    """Sum of non-null amounts per account per window, every delivery counted, none dropped."""
    t = transactions(spark, base).filter(F.col("amount").isNotNull())
    return tumble(t, ["account_id"], "txn_time", size, [F.sum("amount").alias("amount_sum")])


def transaction_window_totals(spark: SparkSession, base: str, size: str = "5 seconds") -> DataFrame:
    """Unkeyed windows with transaction count, amount and refund sums and merchant count.

    A transaction delivered several times counts once, as its first delivery;
    the per-transaction reduction is a partial aggregation before its shuffle.
    """
    first = transactions(spark, base).groupBy("txn_id").agg(
        F.min_by(F.struct("txn_time", "amount", "merchant_id"), "ingested_at").alias("t"))
    one = first.select("txn_id", "t.*").withColumn("_w", F.window("txn_time", size).start)
    g = one.groupBy("_w").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("amount_sum"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0.0)).alias("refund_sum"),
        F.count("merchant_id").alias("merchant_count"))
    return g.select(F.col("_w").alias("window_start"), "txn_count", "amount_sum", "refund_sum", "merchant_count")


def amount_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Count, extremes, mean, deviation and approximate percentiles of amounts."""
    return metrics_table(transactions(spark, base), "amount")


def elapsed_since(spark: SparkSession, base: str) -> DataFrame:
    """Ingestion delay of each delivery in microseconds and in whole days (toward zero)."""
    t = transactions(spark, base)
    us = elapsed_micros("txn_time", "ingested_at")
    days = F.when(us >= 0, F.floor(us / F.lit(86_400_000_000))).otherwise(F.ceil(us / F.lit(86_400_000_000)))
    return t.select("txn_id", "ingested_at", us.alias("delay_us"), days.cast("int").alias("delay_days"))


def convert_zone(spark: SparkSession, base: str) -> DataFrame:
    """One instant shown in UTC, at +02:00 and in Asia/Shanghai, plus epoch seconds."""
    t = transactions(spark, base).groupBy("txn_id").agg(F.min_by("txn_time", "ingested_at").alias("txn_time"))
    return t.select("txn_id", utc_text("txn_time").alias("utc_text"),
                    zone_text("txn_time", "+02:00").alias("plus2_text"),
                    zone_text("txn_time", "Asia/Shanghai").alias("shanghai_text"),
                    F.floor(F.unix_micros("txn_time") / F.lit(1_000_000)).cast("long").alias("epoch_s"))


def processing_time_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Each row stamped with the processing time, one value for the whole query."""
    return transactions(spark, base).select("txn_id", processing_time().alias("processed_at"))


# Reference SQL (DuckDB dialect) stating what each query returns, over views named like the tables.

ACCOUNT_WINDOW_SUMS_SQL = """
SELECT account_id, to_timestamp((epoch_us(txn_time) // 5000000) * 5) AS window_start, sum(amount) AS amount_sum
FROM transactions WHERE amount IS NOT NULL GROUP BY ALL"""

TRANSACTION_WINDOW_TOTALS_SQL = """
WITH one AS (SELECT txn_id, arg_min_null(txn_time, ingested_at) AS txn_time, arg_min_null(amount, ingested_at) AS amount,
                    arg_min_null(merchant_id, ingested_at) AS merchant_id FROM transactions GROUP BY txn_id)
SELECT to_timestamp((epoch_us(txn_time) // 5000000) * 5) AS window_start, count(*) AS txn_count,
       sum(amount) AS amount_sum, coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS refund_sum,
       count(merchant_id) AS merchant_count
FROM one GROUP BY ALL"""

FRAUD_ALERTS_SQL = "SELECT account_id FROM transactions"

ELAPSED_SINCE_SQL = """
SELECT txn_id, ingested_at, epoch_us(ingested_at) - epoch_us(txn_time) AS delay_us,
       CAST(trunc((epoch_us(ingested_at) - epoch_us(txn_time)) / 86400000000) AS INTEGER) AS delay_days
FROM transactions"""

LARGE_TRANSACTION_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, txn_time, amount FROM transactions
           WHERE amount >= 0 AND NOT isnan(amount)),
     l AS (SELECT *, (SELECT max(s.txn_time) FROM t s WHERE s.account_id = b.account_id AND s.amount < 1
                      AND s.txn_time <= b.txn_time) AS small_time FROM t b WHERE amount > 500)
SELECT *, coalesce(txn_time - small_time <= INTERVAL 60 SECOND, false) AS alert FROM l"""
