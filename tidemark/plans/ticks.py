"""Jobs over the replayable sequence sources (tick log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.timefmt import day_time_interval, epoch_ms_to_instant, interval_micros
from tidemark.operators import keyed
from tidemark.session import read_table

ORDER = ("emitted_ms", "source", "n")
COLUMNS = ("source", "key", "n", "emitted_ms")
# Width of the buckets that split a key's rows for the parallel keyed scans.
BUCKET_MS = 10 * 60 * 1000


def ticks(spark: SparkSession, base: str) -> DataFrame:
    """The tick log of the replayable sources."""
    return read_table(spark, base, "tick_log")


def running_sum_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Each tick with the running total of n for its key."""
    t = ticks(spark, base)
    out = keyed.running_sum(t, ["key"], "n", ORDER, keyed.time_bucket("emitted_ms", BUCKET_MS))
    return out.select(*COLUMNS, "running_total")


def key_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Each tick with its zero-based position within its key."""
    t = ticks(spark, base)
    out = keyed.key_sequence(t, ["key"], ORDER, keyed.time_bucket("emitted_ms", BUCKET_MS))
    return out.select(*COLUMNS, "seq")


def repeat_detector(spark: SparkSession, base: str) -> DataFrame:
    """Second and later occurrences of each (source, key, n)."""
    t = ticks(spark, base)
    return keyed.find_repeats(t, ["source", "key", "n"], ["emitted_ms"]).select(*COLUMNS, "occurrence")


def delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per source, how many counters were lost or repeated, and the delivery guarantee that this proves.

    Counted per (source, n) first, so a busy source is spread over many tasks.
    """
    seen = ticks(spark, base).groupBy("source", "n").agg(F.count(F.lit(1)).alias("times"))
    totals = seen.groupBy("source").agg(
        F.sum("times").alias("events"), (F.sum("times") - F.count("n")).alias("repeats"),
        (F.greatest(F.max("n"), F.lit(0)) - F.count_if(F.col("n") >= 1)).alias("missing"))
    guarantee = (F.when((F.col("repeats") == 0) & (F.col("missing") == 0), "exactly_once")
                 .when(F.col("missing") == 0, "at_least_once").when(F.col("repeats") == 0, "at_most_once").otherwise("none"))
    return totals.withColumn("guarantee", guarantee)


def quarantine_bad_ticks(spark: SparkSession, base: str, fail_fast: bool = False) -> DataFrame:
    """Every tick with ``quarantined`` = (n mod 10 = 0), the sample validation rule."""
    t = ticks(spark, base).select(*COLUMNS)
    return keyed.validate(t, F.pmod("n", F.lit(10)) == 0, fail_fast=fail_fast,
                          message="tick counter is a multiple of ten")


def side_output_copy(spark: SparkSession, base: str) -> DataFrame:
    """Every tick, with ``in_side`` marking the stable one-in-five copy to the side output."""
    t = ticks(spark, base).select(*COLUMNS)
    return t.withColumn("in_side", keyed.sample_flag(COLUMNS, 5))


def write_main_and_side(tagged: DataFrame, path: str) -> None:
    """Write main and side outputs in one pass: one table partitioned by ``in_side``.

    The main output is the whole table; the side output is its
    ``in_side=true`` partition.
    """
    tagged.write.mode("error").partitionBy("in_side").parquet(path)


def tick_sources(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The two replayable sources of the tick log, by source-name prefix."""
    t = ticks(spark, base).select(*COLUMNS)
    return {"S1": t.filter(F.col("source").startswith("S1")), "S2": t.filter(F.col("source").startswith("S2"))}


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    """Both tick sources merged, duplicates kept, tagged with their origin."""
    return keyed.union_tagged(tick_sources(spark, base))


def key_totals(rows: DataFrame) -> DataFrame:
    """Total of n and number of rows per key."""
    return rows.groupBy("key").agg(F.sum("n").cast("long").alias("total"), F.count(F.lit(1)).alias("events"))


def resume_key_totals_batch(spark: SparkSession, base: str) -> DataFrame:
    """Total of n and row count per key over the whole log (batch form)."""
    return key_totals(ticks(spark, base))


def shifted_by_interval(parts: DataFrame) -> DataFrame:
    """Add the day-time interval built from (d, h, m, s) to ``emitted_ms``.

    Seconds are rounded half up to two decimals.  Output: source, n,
    emitted_ms, interval_us, shifted.
    """
    iv = day_time_interval(F.col("d"), F.col("h"), F.col("m"), F.col("s"), 2)
    return parts.select("source", "n", "emitted_ms", interval_micros(iv).alias("interval_us"),
                        (epoch_ms_to_instant("emitted_ms") + iv).alias("shifted"))


# Reference SQL (DuckDB dialect) stating what each query returns, over views named like the tables.

RUNNING_SUM_BY_KEY_SQL = """
SELECT source, key, n, emitted_ms,
       sum(n) OVER (PARTITION BY key ORDER BY emitted_ms, source, n ROWS UNBOUNDED PRECEDING) AS running_total
FROM tick_log"""

KEY_SEQUENCE_SQL = """
SELECT source, key, n, emitted_ms,
       row_number() OVER (PARTITION BY key ORDER BY emitted_ms, source, n) - 1 AS seq
FROM tick_log"""

REPEAT_DETECTOR_SQL = """
SELECT * FROM (SELECT source, key, n, emitted_ms,
                      row_number() OVER (PARTITION BY source, key, n ORDER BY emitted_ms) AS occurrence
               FROM tick_log) WHERE occurrence >= 2"""

QUARANTINE_BAD_TICKS_SQL = "SELECT source, key, n, emitted_ms, n % 10 = 0 AS quarantined FROM tick_log"

UNION_SOURCES_SQL = """
SELECT source, key, n, emitted_ms, 'S1' AS origin FROM tick_log WHERE starts_with(source, 'S1')
UNION ALL
SELECT source, key, n, emitted_ms, 'S2' AS origin FROM tick_log WHERE starts_with(source, 'S2')"""

KEY_TOTALS_SQL = "SELECT key, sum(n) AS total, count(*) AS events FROM tick_log GROUP BY key"

EXACTLY_ONCE_SINK_SQL = "SELECT source, key, n, emitted_ms FROM tick_log"

DELIVERY_AUDIT_SQL = """
SELECT source, events, repeats, missing,
       CASE WHEN repeats = 0 AND missing = 0 THEN 'exactly_once' WHEN missing = 0 THEN 'at_least_once'
            WHEN repeats = 0 THEN 'at_most_once' ELSE 'none' END AS guarantee
FROM (SELECT source, count(*) AS events, count(*) - count(DISTINCT n) AS repeats,
             greatest(max(n), 0) - count(DISTINCT n) FILTER (WHERE n >= 1) AS missing
      FROM tick_log GROUP BY source)"""
