"""Device time-series operators over long points ``(device, measurement, time, value, write_seq)``.

A series is ``(device, measurement)``; ``time`` is epoch milliseconds.  The
same (series, time) can be written several times: the *merged* point is the
write with the largest ``write_seq``.  Operators that only need the newest
or oldest point of a series compute it in one aggregation over the raw
writes (ordering by ``(time, write_seq)``) instead of merging first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T
from tidemark.functions.timefmt import utc_date
from tidemark.workers import ship_by_value

ship_by_value(__name__)

SERIES = ("device", "measurement")
POINT = ("device", "measurement", "time")
LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808


def split_path(path: str) -> tuple[str, str]:
    """'root.sg.dev.measurement' -> ('root.sg.dev', 'measurement')."""
    device, _, measurement = path.rpartition(".")
    return device, measurement


def series_path() -> Column:
    """Series path 'device.measurement'."""
    return F.concat_ws(".", F.col("device"), F.col("measurement"))


def utc_day_start(ms: Column) -> Column:
    """Start of the UTC day holding an epoch-millisecond time, in epoch milliseconds."""
    return ms - F.pmod(ms, F.lit(86_400_000))


def storage_group_of(device: Column) -> Column:
    """First two segments of a device path ('root.site03.gw01' -> 'root.site03')."""
    return F.substring_index(device, ".", 2)


def merge_points(writes: DataFrame) -> DataFrame:
    """Last write wins: one row per (series, time) with the value of the largest write_seq.

    Writes with a null value are ignored; NaN is a value.  Late writes win
    when their write_seq is larger, whatever their arrival.
    """
    w = writes.filter(F.col("value").isNotNull())
    return w.groupBy(*POINT).agg(F.max_by("value", "write_seq").alias("value"),
                                 F.max("write_seq").alias("write_seq"))


def in_series(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Rows of the listed series paths (whole segments match exactly)."""
    cond = F.lit(False)
    for p in paths:
        d, m = split_path(p)
        cond = cond | ((F.col("device") == d) & (F.col("measurement") == m))
    return df.filter(cond)


def range_scan(writes: DataFrame, paths: Sequence[str], start: int, end: int) -> DataFrame:
    """Merged points of listed series with ``start <= time < end``; filters reach the scan."""
    sel = in_series(writes, paths).filter((F.col("time") >= start) & (F.col("time") < end))
    return merge_points(sel).select(*POINT, "value")


def align(writes: DataFrame, device: str, measurements: Sequence[str]) -> DataFrame:
    """One row per time of the device, one column per measurement (merged value or null).

    A single aggregation per time: each column is the value of the largest
    write_seq among that measurement's writes at the time.
    """
    w = writes.filter((F.col("device") == device) & F.col("measurement").isin(list(measurements))
                      & F.col("value").isNotNull())
    cols = [F.max_by(F.col("value"), F.when(F.col("measurement") == m, F.col("write_seq"))).alias(m)
            for m in measurements]
    return w.groupBy("time").agg(*cols)


def last_point(writes: DataFrame) -> DataFrame:
    """Newest time of every series and its merged value."""
    w = writes.filter(F.col("value").isNotNull())
    g = w.groupBy(*SERIES).agg(F.max_by(F.struct("time", "value"), F.struct("time", "write_seq")).alias("p"))
    return g.select(*SERIES, F.col("p.time").alias("time"), F.col("p.value").alias("value"))


def first_last_value(writes: DataFrame) -> DataFrame:
    """Merged value at the smallest and at the largest time of each series."""
    w = writes.filter(F.col("value").isNotNull())
    first = F.min_by("value", F.struct(F.col("time"), -F.col("write_seq")))
    last = F.max_by("value", F.struct("time", "write_seq"))
    return w.groupBy(*SERIES).agg(first.alias("first_value"), last.alias("last_value"))


def _not_nan(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def series_extremes(merged: DataFrame) -> DataFrame:
    """First and last time, smallest and largest value (NaN ignored) of each series."""
    return merged.groupBy(*SERIES).agg(F.min("time").alias("min_time"), F.max("time").alias("max_time"),
                                       F.min(_not_nan("value")).alias("min_value"),
                                       F.max(_not_nan("value")).alias("max_value"))


def series_count_avg(merged: DataFrame) -> DataFrame:
    """Merged point count (NaN included) and mean of non-NaN values per series."""
    return merged.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("points"), F.avg(_not_nan("value")).alias("avg_value"))


def asof_on_grid(merged: DataFrame, keys: Sequence[str], start: int, end: int, step: int,
                 tolerance: int) -> DataFrame:
    """As-of lookup on a regular grid: for each key and grid time g in [start, end) the
    latest point with ``g - tolerance <= time <= g``.

    Each point can only serve the grid times in ``[time, time + tolerance]``,
    so it is expanded to those few candidates and joined on equality; no
    pairwise comparison of probes and points is needed.  Output: ``keys,
    grid, point_time, value`` for grid times that found a point.
    """
    first = F.ceil(F.col("time") / F.lit(step)) * F.lit(step)
    last = F.floor((F.col("time") + F.lit(tolerance)) / F.lit(step)) * F.lit(step)
    cand = (merged.filter((F.col("time") >= start - tolerance) & (F.col("time") < end))
            .select(*keys, "time", "value",
                    F.explode(F.when(first <= last, F.sequence(first.cast("long"), last.cast("long"),
                                                               F.lit(step).cast("long")))).alias("grid"))
            .filter(F.col("grid") >= F.col("time")))
    cand = cand.filter((F.col("grid") >= start) & (F.col("grid") < end))
    best = cand.groupBy(*keys, "grid").agg(F.max_by(F.struct("time", "value"), "time").alias("p"))
    return best.select(*keys, "grid", F.col("p.time").alias("point_time"), F.col("p.value").alias("value"))


def asof_join(probes: DataFrame, points: DataFrame, tolerance: int | None = None, bucket_ms: int = 86_400_000) -> DataFrame:
    """Add to each probe the latest point of its series at or before its time: ``point_time``, ``point_value``.

    Probes are any table with ``device, measurement, time``; points are merged ones.  Both are put in
    one order and the last point is carried along, in each (series, ``bucket_ms``) on its own; what
    earlier buckets end with is carried on from a table of one row a bucket.  So a busy series is
    spread over many tasks, and no probe is paired with more than one point.  Points older than
    ``tolerance`` milliseconds are not taken; both columns are null where there is none.
    """
    asked = probes.select(*POINT, F.struct(*probes.columns).alias("_probe"), F.lit(None).alias("_point"))
    known = points.select(*POINT, F.lit(None).alias("_probe"), F.struct("time", "value").alias("_point"))
    rows = known.unionByName(asked).withColumn(
        "_part", F.struct(*SERIES, F.floor(F.col("time") / bucket_ms).alias("bucket")))
    # At equal times the point comes first, so that a probe finds it.
    inside = Window.partitionBy("_part").orderBy("time", F.col("_point").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = (Window.partitionBy(*[F.col("_part")[k] for k in SERIES]).orderBy(F.col("_part.bucket"))
               .rowsBetween(Window.unboundedPreceding, -1))
    ends = rows.groupBy("_part").agg(F.max_by("_point", F.col("_point.time")).alias("_end"))
    carried = ends.select("_part", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    found = (rows.withColumn("_last", F.last("_point", ignorenulls=True).over(inside)).where(F.col("_probe").isNotNull())
             .join(carried, "_part").withColumn("_found", F.coalesce("_last", "_carried")))
    if tolerance is not None:
        found = found.withColumn("_found", F.when(F.col("time") - F.col("_found.time") <= tolerance, F.col("_found")))
    return found.select("_probe.*", F.col("_found.time").alias("point_time"), F.col("_found.value").alias("point_value"))


def grid_of(keys_df: DataFrame, start: int, end: int, step: int) -> DataFrame:
    """Every grid time in [start, end) for each row of ``keys_df``."""
    seq = F.sequence(F.lit(start).cast("long"), F.lit(end - step).cast("long"), F.lit(step).cast("long"))
    return keys_df.select("*", F.explode(seq).alias("grid"))


def sample_points(merged: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Uniform sample without replacement of ``k`` points per series, repeatable by ``seed``.

    The order key is a seeded hash of the point, so the first ``k`` in that
    order are a uniform choice; Spark evaluates the rank limit partially
    before the shuffle, so no task ranks a whole hot series.
    """
    r = F.xxhash64(F.lit(seed), *[F.col(c) for c in POINT])
    w = Window.partitionBy(*SERIES).orderBy(r, *POINT)
    return merged.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def clamp_to_long(x: Column) -> Column:
    """Double to 64-bit integer, truncated toward zero and clamped to the 64-bit range."""
    return (F.when(F.isnan(x), F.lit(None).cast("long"))
            .when(x >= F.lit(float(LONG_MAX)), F.lit(LONG_MAX))
            .when(x <= F.lit(float(LONG_MIN)), F.lit(LONG_MIN))
            .otherwise(x.cast("long")))


def series_plus(aligned: DataFrame, a: str, b: str, addend: float = 0.0) -> DataFrame:
    """Row-wise ``(long)(a + b + addend)`` over aligned rows where both are present and not NaN.

    ``addend`` is taken as a 32-bit float, as the function's parameter type.
    """
    addend32 = float(np.float32(addend))
    ok = aligned.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.isnan(a) & ~F.isnan(b))
    return ok.select("time", clamp_to_long(F.col(a) + F.col(b) + F.lit(addend32)).alias("plus"))


def figures(value: str, time: str) -> list[Column]:
    """Count, min, max and mean (NaN ignored), first and last value of a group of points."""
    return [F.count(F.lit(1)).alias("points"), F.min(_not_nan(value)).alias("min_value"),
            F.max(_not_nan(value)).alias("max_value"), F.avg(_not_nan(value)).alias("avg_value"),
            F.min_by(value, time).alias("first_value"), F.max_by(value, time).alias("last_value")]


def hourly_rollup(merged: DataFrame, hour_ms: int = 3_600_000) -> DataFrame:
    """Count, min, max, mean (NaN ignored), first and last value per series per hour."""
    h = merged.withColumn("_hour", F.col("time") - F.pmod(F.col("time"), F.lit(hour_ms)))
    g = h.groupBy(*SERIES, "_hour").agg(*figures("value", "time"))
    return g.select(*SERIES, F.timestamp_millis("_hour").alias("hour_start"), "points", "min_value", "max_value",
                    "avg_value", "first_value", "last_value")


def heartbeat(writes: DataFrame, start: int, end: int, step: int = 60_000, min_sources: int = 2) -> DataFrame:
    """Steps of each metric (measurement) where fewer than ``min_sources`` devices reported.

    Empty steps count as zero: the step grid is generated per metric and
    left-joined to the distinct-device counts.
    """
    w = writes.filter((F.col("time") >= start) & (F.col("time") < end))
    stepped = w.select("measurement", "device", (F.col("time") - F.pmod(F.col("time"), F.lit(step))).alias("grid"))
    counts = stepped.groupBy("measurement", "grid").agg(F.countDistinct("device").alias("sources"))
    metrics = writes.select("measurement").distinct()
    grid = grid_of(metrics, start, end, step)
    j = grid.join(counts, ["measurement", "grid"], "left")
    sources = F.coalesce("sources", F.lit(0)).cast("long")
    return j.filter(sources < min_sources).select("measurement", F.timestamp_millis("grid").alias("minute_start"),
                                                  sources.alias("sources"))


def delete_up_to(merged: DataFrame, path: str, up_to: int) -> DataFrame:
    """All points except those of series ``path`` with ``time <= up_to``."""
    d, m = split_path(path)
    gone = (F.col("device") == d) & (F.col("measurement") == m) & (F.col("time") <= up_to)
    return merged.filter(~gone)


def outside_group(df: DataFrame, group: str) -> DataFrame:
    """Rows whose device is outside storage group ``group`` (whole path segments)."""
    return df.filter(~F.col("device").startswith(group + "."))


def with_layout(points: DataFrame) -> DataFrame:
    """Add the storage layout columns: storage group and UTC day."""
    return points.withColumn("storage_group", storage_group_of(F.col("device"))).withColumn(
        "day", utc_date(F.timestamp_millis("time")))


def write_points(points: DataFrame, path: str) -> None:
    """Write a new version of a points table partitioned by storage group and day."""
    (with_layout(points).hint("rebalance", "storage_group", "day").write.mode("error")
     .partitionBy("storage_group", "day").parquet(path))


# ---------------------------------------------------------------- swinging door

SDT_SCHEMA = T.StructType([T.StructField("device", T.StringType()), T.StructField("measurement", T.StringType()),
                           T.StructField("time", T.LongType()), T.StructField("value", T.DoubleType())])


class Door:
    """Swinging-door compression of one time-ordered series, fed in any portions.

    For consecutive kept points a and b every dropped point p satisfies
    ``t[p] - t[a] <= max_gap`` and, when ``t[p] - t[a] >= min_gap``, lies
    within ``dev`` of the line through a and b.  First, last and non-finite points
    (and the neighbours of those) are kept.

    ``state`` is all it remembers, whatever the length of the series: time and value of the
    last kept point, the slopes that suit all points since, time and value of the last
    point, and whether that was kept.  The walk is sequential, so it runs on plain Python
    numbers, which are much faster than numpy scalars one element at a time.
    """

    def __init__(self, dev: float, min_gap: int, max_gap: int, state: tuple | None = None):
        self.dev, self.min_gap, self.max_gap = dev, min_gap, max_gap
        self.state = state

    def feed(self, times: Sequence[int], values: Sequence[float]) -> list[tuple[int, float]]:
        """Points found to be kept by the new ones; the last point stays open until more come, or ``finish``."""
        points = zip(times, values)
        out = []
        if self.state is None:
            first = next(points, None)
            if first is None:
                return out
            out.append(first)
            self.state = (*first, -math.inf, math.inf, *first, True)
        dev, min_gap, max_gap, finite = self.dev, self.min_gap, self.max_gap, math.isfinite
        at, av, lo, hi, lt, lv, kept = self.state
        for t, v in points:
            plain = finite(v) and finite(av)
            if not plain or not lo <= (v - av) / (t - at) <= hi:
                # The segment from the last kept point ends at the point before this one.
                if not kept:
                    out.append((lt, lv))
                at, av, lo, hi = lt, lv, -math.inf, math.inf
            gap = t - at
            kept = not plain or gap > max_gap
            if kept:
                out.append((t, v))
                at, av, lo, hi = t, v, -math.inf, math.inf
            elif gap >= min_gap:  # the point may be dropped later, so the line must pass near it
                lo, hi = max(lo, (v - dev - av) / gap), min(hi, (v + dev - av) / gap)
            lt, lv = t, v
        self.state = at, av, lo, hi, lt, lv, kept
        return out

    def finish(self) -> list[tuple[int, float]]:
        """The last point, unless it was kept already."""
        return [] if self.state is None or self.state[6] else [self.state[4:6]]


def swinging_door(t: np.ndarray, v: np.ndarray, dev: float, min_gap: int, max_gap: int) -> np.ndarray:
    """Indexes that ``Door`` keeps of one series with ascending times."""
    door = Door(dev, min_gap, max_gap)
    kept = door.feed(t.tolist(), v.tolist()) + door.finish()
    return np.searchsorted(t, np.array([time for time, _ in kept], dtype=np.asarray(t).dtype))


def sdt_downsample(merged: DataFrame, dev: float = 0.01, min_gap: int = 2, max_gap: int = 10,
                   chunk_ms: int = 86_400_000) -> DataFrame:
    """Swinging-door compression of every series.

    Rows are hash-partitioned by (series, chunk of ``chunk_ms``) and sorted
    within each partition; one Arrow-batched Python call per partition walks
    the sorted runs, so a long or hot series is spread over many tasks and no
    Python call is paid per group; a run that goes on in the next batch needs only its
    door's state.  Chunk end points are kept, so the laws hold across chunks.
    """
    keys = [*SERIES, "_chunk"]

    def walk(batches):
        at, door = None, Door(dev, min_gap, max_gap)
        for batch in batches:
            out = []
            starts = np.flatnonzero(batch[keys].ne(batch[keys].shift()).any(axis=1).to_numpy())
            times, values = batch["time"].tolist(), batch["value"].tolist()
            for a, b in zip(starts, [*starts[1:], len(batch)]):
                run = tuple(batch[keys].iloc[a])
                if run != at:
                    out += [(*at[:2], *p) for p in door.finish()] if at else []
                    at, door = run, Door(dev, min_gap, max_gap)
                out += [(*at[:2], *p) for p in door.feed(times[a:b], values[a:b])]
            yield pd.DataFrame(out, columns=SDT_SCHEMA.names)
        if at:
            yield pd.DataFrame([(*at[:2], *p) for p in door.finish()], columns=SDT_SCHEMA.names)

    chunked = merged.select(*POINT, "value").withColumn("_chunk", F.floor(F.col("time") / F.lit(chunk_ms)))
    ordered = chunked.repartition(*keys).sortWithinPartitions(*keys, "time")
    return ordered.mapInPandas(walk, SDT_SCHEMA)
