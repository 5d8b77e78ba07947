"""Device time-series jobs over the stored readings and the series catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import timeseries as ts
from tidemark.operators.windows import late_rows
from tidemark.session import job_dir, read_table
from tidemark.sinks.tables import write_quarantine, write_version
from tidemark.sources.device_ingest import ingest_records, undeclared_series

DEVICE = "root.site00.gw000000"  # default device of the single-device jobs
MEASUREMENTS = ("speed", "torque", "vibration", "temperature", "status")
DAY_MS = 86_400_000
SPAN_START = 1772409600000  # 2026-03-02 00:00 UTC
SPAN_END = 1773014400000    # 2026-03-09 00:00 UTC
PROBE_DAY = 1772496000000   # 2026-03-03 00:00 UTC


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Stored device writes."""
    return read_table(spark, base, "readings")


def catalog(spark: SparkSession, base: str) -> DataFrame:
    """Series declarations."""
    return read_table(spark, base, "series_catalog")


def merged(spark: SparkSession, base: str) -> DataFrame:
    """Merged points: the last write of each (series, time)."""
    return ts.merge_points(readings(spark, base))


def merge_points(spark: SparkSession, base: str) -> DataFrame:
    """Merged points with the write sequence of each winning write, written by storage group and day and read back."""
    return write_and_read(spark, merged(spark, base), "merge_points").select(*ts.POINT, "value", "write_seq")


def write_and_read(spark: SparkSession, points: DataFrame, job: str) -> DataFrame:
    """Write ``points`` as a new version of the points table and return what it holds."""
    path = f"{job_dir(spark, job)}/points"
    ts.write_points(points, path)
    return spark.read.schema(ts.with_layout(points).schema).parquet(path)


def series_catalog_register(spark: SparkSession, base: str) -> DataFrame:
    """Declared series once each, plus series seen in readings but never declared."""
    cat = catalog(spark, base)
    declared = cat.groupBy("series_path").agg(F.any_value(F.struct(
        "storage_group", "device", "measurement", "data_type", "alias", "tags")).alias("d"))
    declared = declared.select("series_path", "d.*", F.lit(True).alias("declared"))
    seen = readings(spark, base).select("device", "measurement").distinct().withColumn("series_path", ts.series_path())
    new = seen.join(declared.select("series_path"), "series_path", "left_anti")
    new = new.select("series_path", ts.storage_group_of(F.col("device")).alias("storage_group"), "device",
                     "measurement", F.lit("DOUBLE").alias("data_type"), F.lit(None).cast("string").alias("alias"),
                     F.lit(None).cast("map<string,string>").alias("tags"), F.lit(False).alias("declared"))
    return declared.unionByName(new)


def register_series(spark: SparkSession, catalog_path: str, candidates: DataFrame) -> DataFrame:
    """Append to the catalog table only series it does not hold yet; returns the appended rows."""
    try:
        existing = spark.read.parquet(catalog_path).select("series_path")
        new = candidates.join(existing, "series_path", "left_anti")
    except Exception as err:  # first registration: the table does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        new = candidates
    new = new.checkpoint()
    new.write.mode("append").parquet(catalog_path)
    return new


def ingest_device_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed points from raw device requests, appended to a points table and read back.

    Malformed requests and bad values go to ``quarantine``, undeclared series to ``series_catalog``
    beside that table.
    """
    work = job_dir(spark, "ingest_device_records")
    declared = catalog(spark, base)
    points, rejected = ingest_records(read_table(spark, base, "device_records"), declared)
    points.write.mode("append").parquet(f"{work}/points")
    write_quarantine(rejected, f"{work}/quarantine")
    stored = spark.read.parquet(f"{work}/points")
    declared.write.parquet(f"{work}/series_catalog")
    register_series(spark, f"{work}/series_catalog",
                    declared.limit(0).unionByName(undeclared_series(stored, declared), allowMissingColumns=True))
    return stored.select("req_id", "device", "measurement", "time", "data_type", "value_long", "value_double")


def align_series(spark: SparkSession, base: str) -> DataFrame:
    """The chosen device's listed measurements aligned by time."""
    return ts.align(readings(spark, base), DEVICE, MEASUREMENTS)


def range_scan(spark: SparkSession, base: str) -> DataFrame:
    """Merged points of two series of the chosen device over one UTC day."""
    return ts.range_scan(readings(spark, base), [f"{DEVICE}.speed", f"{DEVICE}.temperature"],
                         PROBE_DAY, PROBE_DAY + DAY_MS)


def last_point(spark: SparkSession, base: str) -> DataFrame:
    """Newest time and merged value of every series."""
    return ts.last_point(readings(spark, base))


def first_last_value(spark: SparkSession, base: str) -> DataFrame:
    """Merged values at the first and last time of every series."""
    return ts.first_last_value(readings(spark, base))


def series_extremes(spark: SparkSession, base: str) -> DataFrame:
    """First and last time and smallest and largest value of every series."""
    return ts.series_extremes(merged(spark, base))


def series_count_avg(spark: SparkSession, base: str) -> DataFrame:
    """Merged point count and mean value of every series."""
    return ts.series_count_avg(merged(spark, base))


def fill_previous(spark: SparkSession, base: str, device: str = DEVICE, day: int = PROBE_DAY,
                  step: int = 60_000, tolerance: int = 60_000) -> DataFrame:
    """Value of each measurement of ``device`` at every minute of ``day``, or the latest
    earlier value within ``tolerance`` (inclusive); null when there is none."""
    m = ts.merge_points(readings(spark, base).filter(F.col("device") == device))
    found = ts.asof_on_grid(m, ["device", "measurement"], day, day + DAY_MS, step, tolerance)
    probes = ts.grid_of(m.select("device", "measurement").distinct(), day, day + DAY_MS, step)
    j = probes.join(found, ["device", "measurement", "grid"], "left")
    return j.select("device", "measurement", F.col("grid").alias("probe_time"), "point_time", "value")


def sample_points(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Repeatable uniform sample of ``k`` merged points per series."""
    return ts.sample_points(merged(spark, base), k, seed).select("device", "measurement", "time", "value")


def series_arith(spark: SparkSession, base: str) -> DataFrame:
    """speed + torque of the chosen device per time (null when either is missing)."""
    a = ts.align(readings(spark, base), DEVICE, ("speed", "torque"))
    return a.select("time", (F.col("speed") + F.col("torque")).alias("speed_plus_torque"))


def sdt_downsample(spark: SparkSession, base: str) -> DataFrame:
    """Swinging-door compression of every series (deviation 0.01, gaps 2 and 10 ms)."""
    return ts.sdt_downsample(merged(spark, base), 0.01, 2, 10)


def delete_points(spark: SparkSession, base: str, path: str = f"{DEVICE}.temperature",
                  up_to: int = PROBE_DAY) -> DataFrame:
    """A new version of the points table without one series' points up to a time, read back."""
    left = ts.delete_up_to(merged(spark, base), path, up_to)
    return write_and_read(spark, left, "delete_points").select(*ts.POINT, "value")


def drop_series(spark: SparkSession, base: str, group: str = "root.site03") -> DataFrame:
    """New versions of the points table and the catalog without a storage group; returns the points left."""
    write_version(drop_group_from_catalog(spark, base, group), f"{job_dir(spark, 'drop_series')}/series_catalog")
    return write_and_read(spark, ts.outside_group(merged(spark, base), group), "drop_series").select(*ts.POINT, "value")


def drop_group_from_catalog(spark: SparkSession, base: str, group: str = "root.site03") -> DataFrame:
    """Catalog rows outside a dropped storage group."""
    return ts.outside_group(catalog(spark, base), group)


def device_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """One row per device and time with the value of every series the device has, null where it has no point."""
    names = (catalog(spark, base).select("device", "measurement")
             .union(readings(spark, base).select("device", "measurement")).distinct()
             .groupBy("device").agg(F.collect_list("measurement").alias("names")))
    rows = merged(spark, base).groupBy("device", "time").agg(
        F.map_from_entries(F.collect_list(F.struct("measurement", "value"))).alias("found"))
    values = F.map_from_arrays("names", F.transform("names", lambda n: F.try_element_at("found", n)))
    return rows.join(names, "device").select("device", "time", values.alias("values"))


def drop_listed_series(spark: SparkSession, base: str,
                       paths: tuple[str, ...] = tuple(f"{DEVICE}.{m}" for m in MEASUREMENTS[:3])) -> DataFrame:
    """Write new versions of the points and the catalog without the listed series; count what they still hold."""
    work = job_dir(spark, "drop_listed_series")
    points = merged(spark, base).withColumn("series_path", ts.series_path()).filter(~F.col("series_path").isin(*paths))
    write_version(points, f"{work}/points")
    write_version(catalog(spark, base).filter(~F.col("series_path").isin(*paths)), f"{work}/series_catalog")
    count = lambda table, name: (spark.read.parquet(f"{work}/{table}").groupBy("series_path")
                                 .agg(F.count(F.lit(1)).alias(name)))
    left = count("series_catalog", "declarations").join(count("points", "points"), "series_path", "full")
    return left.na.fill(0, ["declarations", "points"])


def limit_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """First ``n`` aligned rows of the device in ascending time (a top-n, not a full sort)."""
    return align_series(spark, base).orderBy("time").limit(n)


def series_plus(spark: SparkSession, base: str, addend: float = 0.0) -> DataFrame:
    """Integer part of speed + torque + addend on the chosen device's aligned rows."""
    a = ts.align(readings(spark, base), DEVICE, ("speed", "torque"))
    return ts.series_plus(a, "speed", "torque", addend)


def heartbeat_alert(spark: SparkSession, base: str) -> DataFrame:
    """Minutes of the data week in which fewer than two devices reported a measurement."""
    return ts.heartbeat(readings(spark, base), SPAN_START, SPAN_END, 60_000, 2)


def device_hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hourly count, extremes, mean, first and last value of every series."""
    return ts.hourly_rollup(merged(spark, base))


def regular_grid_fill(spark: SparkSession, base: str, step: int = 600_000, tolerance: int = 600_000) -> DataFrame:
    """Every series with a point in the span, resampled onto a 10-minute grid with bounded carry-forward."""
    m = merged(spark, base).filter((F.col("time") >= SPAN_START) & (F.col("time") < SPAN_END))
    found = ts.asof_on_grid(m, ["device", "measurement"], SPAN_START, SPAN_END, step, tolerance)
    grid = ts.grid_of(m.select("device", "measurement").distinct(), SPAN_START, SPAN_END, step)
    j = grid.join(found, ["device", "measurement", "grid"], "left")
    return j.select("device", "measurement", F.timestamp_millis("grid").alias("grid_time"), "value",
                    (F.col("grid") - F.col("point_time")).alias("age_ms"))


def reading_late_audit(spark: SparkSession, base: str, size: int = 3_600_000, delay: int = 600_000) -> DataFrame:
    """Writes a 1-hour window with a 10-minute watermark delay would drop, in write order."""
    r = readings(spark, base).dropDuplicates(["write_seq"]).select("write_seq", "device", "measurement", "time")
    late = late_rows(r, ("write_seq",), "time", size, delay, bucket=F.floor(F.col("write_seq") / 1_000_000))
    return late.select("write_seq", "device", "measurement", "time", F.col("_window_start").alias("window_start"),
                       F.col("_watermark").alias("watermark"))


def write_rollup(rollup: DataFrame, path: str) -> None:
    """Write an hourly rollup partitioned by its UTC day, as a new table version."""
    from tidemark.functions.timefmt import utc_date

    rollup.withColumn("day", utc_date("hour_start")).write.mode("error").partitionBy("day").parquet(path)


def _integer_fit(v):
    """(non-integral, integral but outside INT32) flags of a double; NaN is non-integral, infinities are integral."""
    infinite = F.abs(v) == F.lit(float("inf"))
    fractional = F.isnan(v) | (~infinite & (F.pmod(v, F.lit(1.0)) != F.lit(0.0)))
    int32_out = ~fractional & ((v < F.lit(-2147483648.0)) | (v > F.lit(2147483647.0)))
    return fractional, int32_out


def catalog_type_offenders(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows that break their declared integer type (for the quarantine table)."""
    r = readings(spark, base).dropDuplicates(["write_seq"]).filter(F.col("value").isNotNull())
    types = catalog(spark, base).groupBy("series_path").agg(F.min("data_type").alias("data_type"))
    fractional, int32_out = _integer_fit(F.col("value"))
    j = r.withColumn("series_path", ts.series_path()).join(types, "series_path")
    reason = (F.when(F.col("data_type").isin("INT32", "INT64") & fractional, "non_integral")
              .when((F.col("data_type") == "INT32") & int32_out, "out_of_range"))
    return j.select("write_seq", "device", "measurement", "time", "value", "data_type",
                    reason.alias("reason")).filter(F.col("reason").isNotNull())


def catalog_type_check(spark: SparkSession, base: str) -> DataFrame:
    """Stored values checked against declared types.

    Readings are first reduced to per-series counts (partial aggregation
    before the shuffle), so the catalog join sees one row per series.
    """
    r = readings(spark, base).dropDuplicates(["write_seq"]).filter(F.col("value").isNotNull())
    fractional, int32_out = _integer_fit(F.col("value"))
    per_series = r.groupBy("device", "measurement").agg(
        F.count(F.lit(1)).alias("values"), F.count(F.when(fractional, 1)).alias("_fractional"),
        F.count(F.when(int32_out, 1)).alias("_int32_out")).withColumn("series_path", ts.series_path())
    types = catalog(spark, base).groupBy("series_path").agg(F.min("data_type").alias("data_type"))
    j = per_series.join(types, "series_path", "left")
    is_int = F.col("data_type").isin("INT32", "INT64")
    return j.select("series_path", F.col("data_type").isNotNull().alias("declared"), "data_type", "values",
                    F.when(is_int, F.col("_fractional")).otherwise(F.lit(0)).cast("long").alias("non_integral"),
                    F.when(F.col("data_type") == "INT32", F.col("_int32_out")).otherwise(F.lit(0)).cast("long")
                    .alias("out_of_range"))


# Reference SQL (DuckDB dialect) stating what each query returns, over views named like the tables.

MERGED_CTE = """merged AS (SELECT device, measurement, time, arg_max(value, write_seq) AS value,
                          max(write_seq) AS write_seq
                   FROM readings WHERE value IS NOT NULL GROUP BY device, measurement, time)"""

MERGE_POINTS_SQL = f"WITH {MERGED_CTE} SELECT device, measurement, time, value, write_seq FROM merged"

LAST_POINT_SQL = f"""WITH {MERGED_CTE}
SELECT device, measurement, max(time) AS time, arg_max(value, time) AS value FROM merged GROUP BY device, measurement"""

FIRST_LAST_VALUE_SQL = f"""WITH {MERGED_CTE}
SELECT device, measurement, arg_min(value, time) AS first_value, arg_max(value, time) AS last_value
FROM merged GROUP BY device, measurement"""

SERIES_EXTREMES_SQL = f"""WITH {MERGED_CTE}
SELECT device, measurement, min(time) AS min_time, max(time) AS max_time,
       min(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS min_value, max(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS max_value
FROM merged GROUP BY device, measurement"""

SERIES_COUNT_AVG_SQL = f"""WITH {MERGED_CTE}
SELECT device, measurement, count(*) AS points, avg(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS avg_value
FROM merged GROUP BY device, measurement"""

RANGE_SCAN_SQL = f"""WITH {MERGED_CTE}
SELECT device, measurement, time, value FROM merged
WHERE device = 'root.site00.gw000000' AND measurement IN ('speed', 'temperature')
  AND time >= 1772496000000 AND time < 1772582400000"""

ALIGN_SERIES_SQL = f"""WITH {MERGED_CTE}
SELECT time, max(value) FILTER (WHERE measurement = 'speed') AS speed,
       max(value) FILTER (WHERE measurement = 'torque') AS torque,
       max(value) FILTER (WHERE measurement = 'vibration') AS vibration,
       max(value) FILTER (WHERE measurement = 'temperature') AS temperature,
       max(value) FILTER (WHERE measurement = 'status') AS status
FROM merged WHERE device = 'root.site00.gw000000'
  AND measurement IN ('speed', 'torque', 'vibration', 'temperature', 'status')
GROUP BY time"""

LIMIT_ROWS_SQL = f"SELECT * FROM ({ALIGN_SERIES_SQL}) ORDER BY time LIMIT 10"

SERIES_ARITH_SQL = f"""WITH {MERGED_CTE}
SELECT time, max(value) FILTER (WHERE measurement = 'speed') + max(value) FILTER (WHERE measurement = 'torque')
       AS speed_plus_torque
FROM merged WHERE device = 'root.site00.gw000000' AND measurement IN ('speed', 'torque') GROUP BY time"""

SERIES_PLUS_SQL = f"""WITH {MERGED_CTE},
a AS (SELECT time, value FROM merged WHERE device = 'root.site00.gw000000' AND measurement = 'speed'),
b AS (SELECT time, value FROM merged WHERE device = 'root.site00.gw000000' AND measurement = 'torque')
SELECT a.time, CAST(trunc(a.value + b.value + 0.0) AS BIGINT) AS plus FROM a JOIN b ON a.time = b.time
WHERE NOT (lower(CAST(a.value AS VARCHAR)) = 'nan') AND NOT (lower(CAST(b.value AS VARCHAR)) = 'nan')"""

DELETE_POINTS_SQL = f"""WITH {MERGED_CTE}
SELECT device, measurement, time, value FROM merged
WHERE NOT (device = 'root.site00.gw000000' AND measurement = 'temperature' AND time <= 1772496000000)"""

DROP_SERIES_SQL = f"""WITH {MERGED_CTE}
SELECT device, measurement, time, value FROM merged WHERE NOT starts_with(device, 'root.site03.')"""

DEVICE_HOURLY_ROLLUP_SQL = f"""WITH {MERGED_CTE}
SELECT device, measurement, to_timestamp((time - time % 3600000) / 1000) AS hour_start, count(*) AS points,
       min(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS min_value, max(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS max_value,
       avg(value) FILTER (WHERE NOT (lower(CAST(value AS VARCHAR)) = 'nan')) AS avg_value,
       arg_min(value, time) AS first_value, arg_max(value, time) AS last_value
FROM merged GROUP BY device, measurement, time - time % 3600000"""

HEARTBEAT_ALERT_SQL = """
WITH steps AS (SELECT unnest(generate_series(1772409600000, 1773014400000 - 60000, 60000)) AS step),
metrics AS (SELECT DISTINCT measurement FROM readings),
counts AS (SELECT measurement, time - time % 60000 AS step, count(DISTINCT device) AS sources FROM readings
           WHERE time >= 1772409600000 AND time < 1773014400000 GROUP BY ALL)
SELECT m.measurement, to_timestamp(s.step / 1000) AS minute_start, coalesce(c.sources, 0) AS sources
FROM metrics m CROSS JOIN steps s LEFT JOIN counts c ON c.measurement = m.measurement AND c.step = s.step
WHERE coalesce(c.sources, 0) < 2"""

FILL_PREVIOUS_SQL = f"""WITH {MERGED_CTE},
pts AS (SELECT * FROM merged WHERE device = 'root.site00.gw000000'),
probes AS (SELECT DISTINCT p.device, p.measurement, g.probe_time FROM pts p
           CROSS JOIN (SELECT unnest(generate_series(1772496000000, 1772582400000 - 60000, 60000)) AS probe_time) g)
SELECT q.device, q.measurement, q.probe_time,
       CASE WHEN q.probe_time - p.time <= 60000 THEN p.time END AS point_time,
       CASE WHEN q.probe_time - p.time <= 60000 THEN p.value END AS value
FROM probes q ASOF LEFT JOIN pts p
  ON q.device = p.device AND q.measurement = p.measurement AND q.probe_time >= p.time"""

REGULAR_GRID_FILL_SQL = f"""WITH {MERGED_CTE},
pts AS (SELECT * FROM merged WHERE time >= 1772409600000 AND time < 1773014400000),
grid AS (SELECT s.device, s.measurement, g.grid FROM (SELECT DISTINCT device, measurement FROM pts) s
         CROSS JOIN (SELECT unnest(generate_series(1772409600000, 1773014400000 - 600000, 600000)) AS grid) g)
SELECT q.device, q.measurement, to_timestamp(q.grid / 1000) AS grid_time,
       CASE WHEN q.grid - p.time <= 600000 THEN p.value END AS value,
       CASE WHEN q.grid - p.time <= 600000 THEN q.grid - p.time END AS age_ms
FROM grid q ASOF LEFT JOIN pts p ON q.device = p.device AND q.measurement = p.measurement AND q.grid >= p.time"""

READING_LATE_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT write_seq, device, measurement, time FROM readings),
w AS (SELECT *, max(time) OVER (ORDER BY write_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000
              AS watermark FROM r)
SELECT write_seq, device, measurement, time, time - time % 3600000 AS window_start, watermark FROM w
WHERE watermark IS NOT NULL AND time - time % 3600000 + 3600000 - 1 <= watermark"""

CATALOG_TYPE_CHECK_SQL = """
WITH r AS (SELECT DISTINCT write_seq, device, measurement, time, value FROM readings WHERE value IS NOT NULL),
t AS (SELECT series_path, min(data_type) AS data_type FROM series_catalog GROUP BY series_path)
SELECT r.device || '.' || r.measurement AS series_path, t.data_type IS NOT NULL AS declared, t.data_type,
       count(*) AS "values",
       CASE WHEN t.data_type IN ('INT32', 'INT64')
            THEN count(*) FILTER (WHERE (lower(CAST(r.value AS VARCHAR)) = 'nan') OR r.value <> floor(r.value)) ELSE 0 END AS non_integral,
       CASE WHEN t.data_type = 'INT32' THEN count(*) FILTER (WHERE NOT (lower(CAST(r.value AS VARCHAR)) = 'nan') AND r.value = floor(r.value)
            AND (r.value < -2147483648 OR r.value > 2147483647)) ELSE 0 END AS out_of_range
FROM r LEFT JOIN t ON t.series_path = r.device || '.' || r.measurement
GROUP BY r.device, r.measurement, t.data_type"""


def device_ingest_lag(spark: SparkSession, base: str, late_ms: int = 600_000) -> DataFrame:
    """Delay between a device's measurement time and the sending of its request, per device and day.

    Requests repeated by client retries count once.  Shows which devices
    write late (for example with unset clocks) before a watermark is chosen.
    """
    req = read_table(spark, base, "device_records").dropDuplicates(["req_id"]).select("device", "time", "sent_ms")
    lag = F.col("sent_ms") - F.col("time")
    day = ts.utc_day_start(F.col("time"))
    g = req.withColumn("_lag", lag).groupBy("device", day.alias("_day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("_lag", [0.5, 0.99], 10000).alias("_p"),
        F.max("_lag").alias("lag_max_ms"),
        F.count(F.when(F.col("_lag") > late_ms, 1)).alias("late_requests"))
    return g.select("device", F.timestamp_millis("_day").alias("day_start"), "requests",
                    F.col("_p")[0].alias("lag_p50_ms"), F.col("_p")[1].alias("lag_p99_ms"), "lag_max_ms",
                    "late_requests")

DROP_LISTED_SERIES_SQL = f"""WITH {MERGED_CTE},
     p AS (SELECT device || '.' || measurement AS series_path, count(*) AS points FROM merged GROUP BY ALL),
     c AS (SELECT series_path, count(*) AS declarations FROM series_catalog GROUP BY ALL)
SELECT series_path, coalesce(declarations, 0) AS declarations, coalesce(points, 0) AS points
FROM c FULL JOIN p USING (series_path)
WHERE series_path NOT IN ({", ".join(f"'{DEVICE}.{m}'" for m in MEASUREMENTS[:3])})"""
