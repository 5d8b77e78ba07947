"""Usual value bands of device series, served from stored daily summaries.

A day's summary holds the number of points and a quantile sketch.  Sketches of several days
merge into one, so any range of days is answered without the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import timeseries as ts
from tidemark.plans.devices import merged
from tidemark.session import job_dir
from tidemark.sinks.partitioned import PartitionedTable

SUMMARIES = "device string, measurement string, points long, sketch binary, storage_group string, day date"
SKETCH_SIZE = 1000  # ranks are off by about 0.3 percent; series of fewer points are exact
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def summaries_store(path: str) -> PartitionedTable:
    """The stored summaries, partitioned by storage group and UTC day."""
    return PartitionedTable(path, SUMMARIES, ("storage_group", "day"))


def daily_summaries(points: DataFrame) -> DataFrame:
    """One summary for each series and UTC day of merged points; NaN values are left out."""
    return ts.with_layout(points.where(~F.isnan("value"))).groupBy(*ts.SERIES, "storage_group", "day").agg(
        F.count(F.lit(1)).alias("points"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def renew_days(summaries: PartitionedTable, points: DataFrame, partitions: list[tuple]) -> None:
    """Summarise changed partitions (storage group and day) again from all ``points`` they now hold; the others stay."""
    summaries.replace(daily_summaries(points), partitions)


def value_bands(summaries: DataFrame, days: int = 3) -> DataFrame:
    """Point count and quantiles of each series over every day that has points and the ``days`` - 1 before it."""
    reach = summaries.select(*ts.SERIES, "points", "sketch", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add("day", n))).alias("ahead", "covers"))
    whole = reach.groupBy(*ts.SERIES, F.col("covers").alias("day")).agg(
        F.sum("points").alias("points"), F.kll_merge_agg_double("sketch").alias("sketch"), F.min("ahead").alias("nearest"))
    found = whole.where("nearest = 0").withColumn("q", F.kll_sketch_get_quantile_double(
        "sketch", F.array(*[F.lit(q) for q in QUANTILES.values()])))
    return found.select(*ts.SERIES, "day", "points", *[F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)])


def series_value_bands(spark: SparkSession, base: str) -> DataFrame:
    """Bands of every series and day over that day and the two before, as limits for alarms."""
    stored = summaries_store(f"{job_dir(spark, 'series_value_bands')}/summaries")
    stored.replace(daily_summaries(merged(spark, base)))
    return value_bands(stored.read(spark))
