"""Event-time windows and late-data accounting.

Windows are half-open and aligned to the epoch.  ``late_rows`` is the exact
per-record form of a watermark: it tells which records of a stored log a
streaming job with a given delay would drop, because their window had
already closed when they arrived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.operators.ordered import keyed_max_before, max_before


def window_start_us(event_us: Column, size_us: int) -> Column:
    """Start (in the unit of ``event_us``) of the aligned window holding it."""
    return event_us - F.pmod(event_us, F.lit(size_us))


def once_per_window(df: DataFrame, keys: Sequence[str], ts: str, size: str) -> DataFrame:
    """Drop repeated ``keys`` of a stream with a watermark on ``ts``, within each window of ``size``.

    De-duplicating on ``ts`` itself would drop every row older than the
    watermark; on the window, rows stay welcome until their window closes.
    """
    return df.withColumn("_w", F.window(ts, size)).dropDuplicates([*keys, "_w"])


def tumble(df: DataFrame, keys: Sequence[str], ts: str, size: str, aggs: Sequence[Column],
           start: str = "window_start", end: str | None = None) -> DataFrame:
    """Keyed tumbling-window aggregation, epoch-aligned; works on batch and streaming DataFrames.

    Uses the windows that ``once_per_window`` has set, if any.  Output: ``keys,
    start[, end], aggregates``.
    """
    window = F.col("_w") if "_w" in df.columns else F.window(ts, size)
    g = df.groupBy(*keys, window.alias("_w")).agg(*aggs)
    bounds = [F.col("_w.start").alias(start)] + ([F.col("_w.end").alias(end)] if end else [])
    return g.select(*keys, *bounds, *[c for c in g.columns if c not in (*keys, "_w")])


def with_lateness(df: DataFrame, order: Sequence[str], event: str, size: int, delay: int, tick: int = 1,
                  blocks: int | None = None, bucket: Column | None = None) -> DataFrame:
    """Add each record's window and watermark, and whether a watermark of ``delay`` would drop it from windows of ``size``.

    ``event`` is a numeric event time (any unit; ``size`` and ``delay`` use
    the same unit).  Adds ``_window_start``, ``_watermark`` (largest event
    time among earlier records in ``order`` minus ``delay``) and ``_late``: whether the
    window end minus ``tick`` (one millisecond in the unit used) is at most the watermark.

    ``bucket`` never decreases along ``order`` and cuts the rows into ranges that one task scans,
    such as ten minutes of arrivals; without it, balanced ranges are found by an extra pass.
    """
    w = (max_before(df, order, event, "_max_before", blocks) if bucket is None else
         keyed_max_before(df, [], order, bucket, event, "_max_before"))
    w = (w.withColumn("_window_start", window_start_us(F.col(event), size))
         .withColumn("_watermark", F.col("_max_before") - F.lit(delay)).drop("_max_before"))
    late = F.col("_window_start") + F.lit(size - tick) <= F.col("_watermark")
    return w.withColumn("_late", F.coalesce(late, F.lit(False)))


def late_rows(df: DataFrame, order: Sequence[str], event: str, size: int, delay: int,
              tick: int = 1, blocks: int | None = None, bucket: Column | None = None) -> DataFrame:
    """Records a watermark of ``delay`` would drop from tumbling windows of ``size``; see ``with_lateness``."""
    return with_lateness(df, order, event, size, delay, tick, blocks, bucket).filter("_late").drop("_late")
