"""Event-time windows over a partitioned feed, with lateness judged in each partition.

A stream has one watermark for all its input.  When the partitions of a feed are read one
after another, or one runs behind, that watermark makes on-time records of the others late.
Here each partition has a frontier of its own, the largest event time read from it, which is
stored with the results of every micro-batch.

Each partition must be read in offset order; a record at or below the last offset is a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.operators.ordered import keyed_max_before
from tidemark.operators.windows import tumble, window_start_us
from tidemark.sinks.keyed_log import BATCH, KeyedLog

OFFSETS = 1_000_000  # offsets of a partition that one task scans


def on_time(rows: DataFrame, frontier: DataFrame, size_us: int, delay_us: int) -> DataFrame:
    """Records (``partition, offset, ts``) whose window was open when they came, going by their partition alone.

    A record is late when its window's last millisecond is at most ``delay_us`` behind the largest
    event time at smaller offsets.  ``frontier`` (``partition, seen_offset, seen_us``) says what earlier batches held.
    """
    us = F.unix_micros("ts")
    new = (rows.dropDuplicates(["partition", "offset"]).join(F.broadcast(frontier), "partition", "left")  # a row for each partition
           .where(F.col("seen_offset").isNull() | (F.col("offset") > F.col("seen_offset"))).withColumn("_us", us))
    bucket = F.floor(F.col("offset") / OFFSETS)
    scanned = keyed_max_before(new, ["partition"], ["offset"], bucket, "_us", "_before")
    closes = window_start_us(F.col("_us"), size_us) + (size_us - 1000)
    reached = F.greatest("_before", "seen_us") - delay_us
    return scanned.where(reached.isNull() | (closes > reached)).select(rows.columns)


def frontier_windows(rows: DataFrame, table: KeyedLog, checkpoint: str, value: Column, merge: Column, size_s: int = 5,
                     delay_s: int = 0, only_closed: bool = False) -> DataStreamWriter:
    """Aggregate each source's on-time records by window into ``table``, keyed by ``source_id, win_start``.

    ``value`` aggregates records and ``merge`` its results from several batches, under one name.  With
    ``only_closed``, a window appears once the feed as a whole has passed its end, whether or
    not some partition is silent; records that a slower partition still brings then correct it.
    """
    spark = rows.sparkSession
    frontiers = KeyedLog(f"{table.path}/_frontier", ["partition"])
    windows = KeyedLog(f"{table.path}/_windows", table.keys) if only_closed else table
    size_us = size_s * 1_000_000

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            old = (frontiers.latest(spark, before=batch_id) if frontiers.exists(spark) else
                   spark.createDataFrame([], "partition int, seen_offset long, seen_us long"))
            fresh = tumble(on_time(batch, old, size_us, delay_s * 1_000_000), ["source_id"], "ts", f"{size_s} seconds", [value],
                           start="win_start")
            if windows.exists(spark):
                stored = windows.latest(spark, before=batch_id).join(fresh.select(*table.keys), table.keys, "left_semi")
                fresh = stored.select(fresh.columns).unionAll(fresh).groupBy(*table.keys).agg(merge)
            windows.write_batch(fresh, batch_id)
            seen = batch.groupBy("partition").agg(F.max("offset").alias("seen_offset"), F.max(F.unix_micros("ts")).alias("seen_us"))
            now = old.select(seen.columns).unionAll(seen).groupBy("partition").agg(
                F.max("seen_offset").alias("seen_offset"), F.max("seen_us").alias("seen_us"))
            frontiers.write_batch(now, batch_id)
            if only_closed:
                passed = lambda at: at.agg(F.max("seen_us")).first()[0]
                before, after = passed(old), passed(frontiers.latest(spark, before=batch_id + 1))
                ends = F.unix_micros("win_start") + size_us
                changed = F.col(BATCH) == batch_id
                closed = windows.latest(spark, before=batch_id + 1, keep_batch=True).where(
                    (ends <= after) & (changed | F.lit(before is None) | (ends > (before or 0))))
                table.write_batch(closed.drop(BATCH), batch_id)
        batch.unpersist()

    return rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(step)
