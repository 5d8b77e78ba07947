"""Ingest of raw device requests and wide tablets into long typed points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.operators.timeseries import storage_group_of

INTEGER_TEXT = r"^[+-]?\d+$"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
KNOWN_TYPES = ("INT32", "INT64", "FLOAT", "DOUBLE")


def catalog_types(catalog: DataFrame) -> DataFrame:
    """One declared data type per (device, measurement); any declaration of a repeated series."""
    return catalog.groupBy("device", "measurement").agg(F.any_value("data_type").alias("_declared_type"))


def _typed_value(text: Column, dtype: Column) -> tuple[Column, Column]:
    """(value_long, value_double) of a trimmed text under ``dtype``; both null when it does not convert."""
    t = F.trim(text)
    is_int = t.rlike(INTEGER_TEXT)
    is_dec = t.rlike(DECIMAL_TEXT)
    as_long = (F.when((dtype == "INT32") & is_int, t.try_cast("int").cast("long"))
               .when((dtype == "INT64") & is_int, t.try_cast("long")))
    as_double = (F.when((dtype == "FLOAT") & is_dec, t.try_cast("float").cast("double"))
                 .when((dtype == "DOUBLE") & is_dec, t.try_cast("double")))
    return as_long, as_double


def ingest_records(records: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw requests to typed points: ``(points, quarantine)``.

    Requests repeated by client retries (equal req_id) count once.  A request
    whose lists differ in length or that names a measurement twice is set
    aside whole; otherwise element i is a point whose type is
    ``data_types[i]``, else the series' declared type, else DOUBLE.  An
    element whose text does not convert is set aside; a null value yields
    nothing.
    """
    req = records.dropDuplicates(["req_id"])
    n = F.size("measurements")
    well_formed = ((n == F.size("values")) & (F.col("data_types").isNull() | (n == F.size("data_types")))
                   & (F.size(F.array_distinct("measurements")) == n))
    well_formed = F.coalesce(well_formed, F.lit(False))  # a missing list is malformed too
    bad_requests = req.filter(~well_formed).select("req_id", "device", F.lit(None).cast("string").alias("measurement"),
                                                   F.lit("malformed_request").alias("reason"))
    elems = req.filter(well_formed).select(
        "req_id", "device", "time", "sent_ms",
        F.posexplode(F.arrays_zip(F.col("measurements").alias("m"), F.col("values").alias("v"))).alias("pos", "e"),
        "data_types")
    elems = elems.select("req_id", "device", "time", "sent_ms", F.col("e.m").alias("measurement"), F.col("e.v").alias("text"),
                         F.try_element_at("data_types", F.col("pos") + 1).alias("_given_type"))
    elems = elems.filter(F.col("text").isNotNull())
    typed = elems.join(catalog_types(catalog), ["device", "measurement"], "left")
    dtype = F.coalesce("_given_type", "_declared_type", F.lit("DOUBLE"))
    typed = typed.withColumn("data_type", dtype)
    as_long, as_double = _typed_value(F.col("text"), F.col("data_type"))
    typed = typed.withColumn("value_long", as_long).withColumn("value_double", as_double)
    ok = F.col("value_long").isNotNull() | F.col("value_double").isNotNull()
    points = typed.filter(ok).select("req_id", "device", "measurement", "time", "data_type", "value_long",
                                     "value_double", "sent_ms")
    bad_values = typed.filter(~ok).select("req_id", "device", "measurement", F.lit("bad_value").alias("reason"))
    return points, bad_requests.unionByName(bad_values)


def tablets_to_points(tablets: DataFrame, measurements: Sequence[str], device: str = "device",
                      time: str = "time") -> DataFrame:
    """Wide tablets (one column per measurement) to long points; empty cells are dropped, NaN kept."""
    long = tablets.unpivot([device, time], list(measurements), "measurement", "value")
    return long.filter(F.col("value").isNotNull()).select(
        F.col(device).alias("device"), "measurement", F.col(time).alias("time"), "value")


def undeclared_series(points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Series present in points but absent from the catalog, as new catalog rows (type DOUBLE)."""
    seen = points.select("device", "measurement").distinct()
    new = seen.join(catalog.select("device", "measurement"), ["device", "measurement"], "left_anti")
    return new.select(F.concat_ws(".", "device", "measurement").alias("series_path"),
                      storage_group_of(F.col("device")).alias("storage_group"), "device", "measurement",
                      F.lit("DOUBLE").alias("data_type"))
