"""Summaries of a numeric column, as an observation on a pass-through or as a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, functions as F

# Relative rank error of the approximate percentiles is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10000


def metric_columns(value: str) -> list[Column]:
    """Count, extremes, mean, sample deviation and approximate p50/p90/p99 over non-null values."""
    v = F.col(value)
    pct = F.percentile_approx(v, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return [F.count(v).alias("n"), F.min(v).alias("min_amount"), F.max(v).alias("max_amount"),
            F.avg(v).alias("mean_amount"), F.stddev_samp(v).alias("stddev_amount"),
            pct.alias("_pct")]


def observe_metrics(df: DataFrame, value: str, name: str = "metrics") -> tuple[DataFrame, Observation | str]:
    """Pass ``df`` through unchanged while collecting its metrics in the same pass.

    Batch: the metrics are in the returned Observation once an action on the
    returned DataFrame has run.  Stream: they are published with every
    micro-batch under ``name`` in the query progress (``observedMetrics``).
    """
    cols = metric_columns(value)
    if df.isStreaming:
        return df.observe(name, *cols), name
    obs = Observation(name)
    return df.observe(obs, *cols), obs


def metrics_table(df: DataFrame, value: str) -> DataFrame:
    """The same metrics as a one-row table."""
    m = df.agg(*metric_columns(value))
    return m.select("n", "min_amount", "max_amount", "mean_amount", "stddev_amount",
                    F.col("_pct")[0].alias("p50"), F.col("_pct")[1].alias("p90"), F.col("_pct")[2].alias("p99"))
