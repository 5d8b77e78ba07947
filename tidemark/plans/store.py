"""Loads of device requests into the stored points table, and what is kept up to date with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import timeseries as ts
from tidemark.plans.devices import catalog, merged, register_series
from tidemark.session import job_dir, read_table
from tidemark.sinks.partitioned import PartitionedTable
from tidemark.sinks.tables import write_quarantine
from tidemark.sources.device_ingest import ingest_records, undeclared_series

LAYOUT = ("storage_group", "day")
# A point that a request wrote has the request's sending time and id.
POINTS = "device string, measurement string, time long, value double, sent_ms long, req_id long, storage_group string, day date"
HOURS = """device string, measurement string, hour_start timestamp, points long, min_value double, max_value double,
           avg_value double, first_value double, last_value double, storage_group string, day date"""


def points_store(path: str) -> PartitionedTable:
    """The stored points table, partitioned by storage group and UTC day."""
    return PartitionedTable(path, POINTS, LAYOUT)


def hours_store(path: str) -> PartitionedTable:
    """The stored hourly figures of every series, partitioned like the points."""
    return PartitionedTable(path, HOURS, LAYOUT)


def fill_store(store: PartitionedTable, points: DataFrame) -> None:
    """Store merged points as the first content of the table."""
    none = F.lit(None).cast("long")
    store.replace(ts.with_layout(points.withColumn("sent_ms", none).withColumn("req_id", none)))


def load_points(store: PartitionedTable, points: DataFrame) -> list[tuple]:
    """Merge points sent by requests into the store; returns the partitions written.

    Only partitions that the points fall into are read and written.  The request sent last wins,
    by ``(sent_ms, req_id)``, whether it comes now or was loaded before, so loading requests
    again, or late, changes nothing that newer ones have set.  Null values replace nothing.
    """
    spark = points.sparkSession
    value = F.coalesce(F.col("value_long").cast("double"), "value_double")
    new = ts.with_layout(points.withColumn("value", value).where(F.col("value").isNotNull())).select(
        *[f.name for f in store.schema.fields])
    touched = store.partitions_of(new)
    write = ("sent_ms", "req_id", "value")
    latest = new.groupBy(*ts.POINT).agg(F.max(F.struct(*write)).alias("p")).select(*ts.POINT, "p.*", F.lit(True).alias("new"))
    rows = store.read(spark, only=touched).select(*ts.POINT, *write, F.lit(False).alias("new")).unionByName(latest)
    # At most one stored and one new write for each point.  Plain columns, not structs, let Spark merge them without a sort.
    side = lambda new: [F.max(F.when(F.col("new") == new, F.col(c))).alias(f"{c}_{new}") for c in write]
    both = rows.groupBy(*ts.POINT).agg(*side(False), *side(True))
    of = lambda new: F.struct(*[F.col(f"{c}_{new}").alias(c) for c in write])
    newest = F.when(F.col("value_False").isNull() | (of(True) > of(False)), of(True)).otherwise(of(False))
    newest = F.when(F.col("value_True").isNull(), of(False)).otherwise(newest)
    store.replace(ts.with_layout(both.select(*ts.POINT, newest.alias("p")).select(*ts.POINT, "p.*")), touched)
    return touched


def load_requests(spark: SparkSession, base: str, work: str) -> tuple[PartitionedTable, list[tuple]]:
    """Fill a store below ``work`` with the readings, then load the device requests; returns it and the partitions written.

    Rejected requests and values go to ``quarantine``, series without a declaration to ``series_catalog``.
    """
    store, declared = points_store(f"{work}/points"), catalog(spark, base)
    fill_store(store, merged(spark, base))
    points, rejected = ingest_records(read_table(spark, base, "device_records"), declared)
    write_quarantine(rejected, f"{work}/quarantine")
    points.write.parquet(f"{work}/accepted")
    points = spark.read.parquet(f"{work}/accepted")
    declared.write.parquet(f"{work}/series_catalog")
    new = undeclared_series(points, declared)
    register_series(spark, f"{work}/series_catalog", declared.limit(0).unionByName(new, allowMissingColumns=True))
    return store, load_points(store, points)


def device_store_load(spark: SparkSession, base: str) -> DataFrame:
    """The stored points after a load of the device requests, each with where its value comes from."""
    store, _ = load_requests(spark, base, job_dir(spark, "device_store_load"))
    origin = F.when(F.col("req_id").isNull(), "stored").otherwise("request")
    return store.read(spark).select(*ts.POINT, "value", origin.alias("origin"))


def request_value_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each newly sent value beside the last stored one of its series at that time, to spot jumps before a load."""
    points, _ = ingest_records(read_table(spark, base, "device_records"), catalog(spark, base))
    value = F.coalesce(F.col("value_long").cast("double"), "value_double")
    found = ts.asof_join(points.select("req_id", *ts.POINT, value.alias("value")), merged(spark, base))
    return found.select("req_id", *ts.POINT, "value", F.col("point_time").alias("stored_time"),
                        F.col("point_value").alias("stored_value"), (F.col("value") - F.col("point_value")).alias("change"))


def changed_hours(before: DataFrame, after: DataFrame, hour_ms: int = 3_600_000) -> DataFrame:
    """Hours of each series in which points were added or changed their value, with the points before and after."""
    hour = (F.col("time") - F.pmod("time", F.lit(hour_ms))).alias("hour")
    side = lambda points, old: points.select(*ts.POINT, "value", F.lit(old).alias("old"))
    both = side(before, True).unionAll(side(after, False)).groupBy(*ts.POINT).agg(
        F.max_by("value", F.when(F.col("old"), 1)).alias("was"), F.max_by("value", F.when(~F.col("old"), 1)).alias("value"),
        F.max(F.col("old").cast("int")).alias("there"))
    hours = both.groupBy(*ts.SERIES, hour).agg(
        F.coalesce(F.sum("there"), F.lit(0)).alias("old_points"), F.max(~F.col("was").eqNullSafe(F.col("value"))).alias("changed"),
        *ts.figures("value", "time"))
    return hours.where("changed").drop("changed").withColumn("hour_start", F.timestamp_millis("hour")).drop("hour")


def refresh_hours(hours: PartitionedTable, changed: DataFrame) -> None:
    """Put changed hours in the place of the stored ones; the figures of all other hours stay as they are."""
    spark = changed.sparkSession
    group = ts.storage_group_of(F.col("device")).alias("storage_group")
    names = [f.name for f in hours.schema.fields]
    new = changed.select("*", group, ts.utc_date("hour_start").alias("day")).select(*names)
    touched = hours.partitions_of(new)
    keys = [*ts.SERIES, "hour_start"]
    rows = hours.read(spark, only=touched).withColumn("new", F.lit(0)).unionByName(new.withColumn("new", F.lit(1)))
    values = [n for n in names if n not in keys and n not in LAYOUT]
    latest = rows.groupBy(*keys, *LAYOUT).agg(F.max_by(F.struct(*values), "new").alias("v"))
    hours.replace(latest.select(*keys, "v.*", *LAYOUT), touched)


def store_rollup_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Hours whose figures a load of device requests changed, with their new figures.

    Only the partitions that the load wrote are compared, and only changed hours are stored again.
    """
    work = job_dir(spark, "store_rollup_refresh")
    store, touched = load_requests(spark, base, work)
    hours = hours_store(f"{work}/hours")
    first = ts.hourly_rollup(store.read(spark, upto=1))
    hours.replace(first.select("*", ts.storage_group_of(F.col("device")).alias("storage_group"),
                               ts.utc_date("hour_start").alias("day")))
    changed_hours(store.read(spark, upto=1, only=touched), store.read(spark, only=touched)).write.parquet(f"{work}/changed")
    changed = spark.read.parquet(f"{work}/changed")
    refresh_hours(hours, changed)
    keys = [*ts.SERIES, "hour_start"]
    return hours.read(spark).join(changed.select(*keys, "old_points"), keys).select(
        *keys, "old_points", "points", "min_value", "max_value", "avg_value", "first_value", "last_value")


def summarise_range(points: PartitionedTable, hours: PartitionedTable, spark: SparkSession, start: int, end: int,
                    hour_ms: int = 3_600_000) -> DataFrame:
    """Count, extremes and first and last value of every series with ``start <= time < end`` (epoch milliseconds).

    Whole hours come from the stored figures; raw points are read only for the parts of an hour at both ends.
    """
    from_hour, to_hour = -(-start // hour_ms) * hour_ms, end // hour_ms * hour_ms
    ends = ((F.col("time") >= start) & (F.col("time") < min(from_hour, end))
            | (F.col("time") >= max(to_hour, from_hour, start)) & (F.col("time") < end))
    days = sorted({t // 86_400_000 for t in (start, end - 1)})
    at_ends = F.col("day").isin([F.date_add(F.lit("1970-01-01").cast("date"), d) for d in days])
    raw = ts.hourly_rollup(points.read(spark).where(at_ends & ends))
    inside = hours.read(spark).where((F.col("hour_start") >= F.timestamp_millis(F.lit(from_hour)))
                                     & (F.col("hour_start") < F.timestamp_millis(F.lit(to_hour))))
    parts = raw.unionByName(inside.select(raw.columns))
    return parts.groupBy(*ts.SERIES).agg(
        F.sum("points").alias("points"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.min_by("first_value", "hour_start").alias("first_value"), F.max_by("last_value", "hour_start").alias("last_value"))


# Reference SQL (DuckDB dialect) over views named like the tables.

ACCEPTED_CTE = r"""
req AS (SELECT DISTINCT ON (req_id) * FROM device_records),
ok AS (SELECT * FROM req WHERE len(measurements) = len("values") AND coalesce(len(data_types) = len(measurements), true)
       AND len(list_distinct(measurements)) = len(measurements)),
el AS (SELECT req_id, device, time, sent_ms, unnest(measurements) AS measurement, trim(unnest("values"), ' ') AS v,
              unnest(coalesce(data_types, list_transform(measurements, lambda x: NULL))) AS given FROM ok),
ty AS (SELECT device, measurement, any_value(data_type) AS declared FROM series_catalog GROUP BY ALL),
tv AS (SELECT el.*, coalesce(given, declared, 'DOUBLE') AS dt FROM el LEFT JOIN ty USING (device, measurement)),
accepted AS (SELECT *, CASE
        WHEN dt = 'INT32' AND regexp_full_match(v, '[+-]?\d+') THEN CAST(TRY_CAST(v AS INTEGER) AS DOUBLE)
        WHEN dt = 'INT64' AND regexp_full_match(v, '[+-]?\d+') THEN CAST(TRY_CAST(v AS BIGINT) AS DOUBLE)
        WHEN NOT regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN NULL
        WHEN dt = 'FLOAT' THEN CAST(TRY_CAST(v AS FLOAT) AS DOUBLE)
        WHEN dt = 'DOUBLE' THEN TRY_CAST(v AS DOUBLE) END AS value FROM tv)"""

STORED_CTE = f"""merged AS (SELECT device, measurement, time, arg_max(value, write_seq) AS value
                           FROM readings WHERE value IS NOT NULL GROUP BY ALL), {ACCEPTED_CTE},
sent AS (SELECT device, measurement, time, arg_max(value, (sent_ms, req_id)) AS value FROM accepted
         WHERE value IS NOT NULL GROUP BY ALL),
loaded AS (SELECT device, measurement, time, CASE WHEN s.device IS NULL THEN m.value ELSE s.value END AS value,
                  CASE WHEN s.device IS NULL THEN 'stored' ELSE 'request' END AS origin, m.value AS was, m.device IS NOT NULL AS there
           FROM merged m FULL JOIN sent s USING (device, measurement, time))"""

DEVICE_STORE_LOAD_SQL = f"WITH {STORED_CTE} SELECT device, measurement, time, value, origin FROM loaded"

REQUEST_VALUE_CHANGES_SQL = f"""WITH {STORED_CTE}
SELECT a.req_id, a.device, a.measurement, a.time, a.value, m.time AS stored_time, m.value AS stored_value, a.value - m.value AS change
FROM (SELECT * FROM accepted WHERE value IS NOT NULL) a ASOF LEFT JOIN merged m
  ON a.device = m.device AND a.measurement = m.measurement AND a.time >= m.time"""

STORE_ROLLUP_REFRESH_SQL = f"""WITH {STORED_CTE},
h AS (SELECT *, lower(CAST(value AS VARCHAR)) = 'nan' AS nan FROM loaded)
SELECT device, measurement, to_timestamp((time - ((time % 3600000) + 3600000) % 3600000) / 1000) AS hour_start,
       count(*) FILTER (WHERE there) AS old_points, count(*) AS points, min(value) FILTER (WHERE NOT nan) AS min_value,
       max(value) FILTER (WHERE NOT nan) AS max_value, avg(value) FILTER (WHERE NOT nan) AS avg_value,
       arg_min(value, time) AS first_value, arg_max(value, time) AS last_value
FROM h GROUP BY ALL HAVING bool_or(NOT there OR CAST(was AS VARCHAR) <> CAST(value AS VARCHAR))"""
