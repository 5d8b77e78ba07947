"""Device time-series operators: laws of lossy ones and models of ingest and catalog jobs."""

import math
import os
import re

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tidemark.operators import timeseries as ts
from tidemark.plans import devices
from tidemark.streaming.keyed_state import compress_series
from tidemark.streaming.runner import run_available


def merged_model(base):
    """Last write wins; null values (not NaN) are ignored.  Read with pyarrow to keep null apart from NaN."""
    table = pq.read_table(f"{base}/readings.parquet")
    r = table.filter(pc.is_valid(table["value"])).to_pandas().sort_values("write_seq")
    return r.groupby(["device", "measurement", "time"], as_index=False).tail(1)


def check_sdt_laws(t, v, kept, dev=0.01, min_gap=2, max_gap=10):
    kept = sorted(kept)
    assert kept[0] == 0 and kept[-1] == len(t) - 1
    assert all(i in kept for i in range(len(t)) if math.isnan(v[i]))
    for a, b in zip(kept, kept[1:]):
        for p in range(a + 1, b):
            assert t[p] - t[a] <= max_gap
            if t[p] - t[a] >= min_gap:
                line = v[a] + (v[b] - v[a]) * (t[p] - t[a]) / (t[b] - t[a])
                assert abs(v[p] - line) <= dev + 1e-12


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.one_of(st.floats(-1, 1), st.just(float("nan")))),
                min_size=1, max_size=60))
def test_swinging_door_laws(steps):
    t = np.cumsum([s for s, _ in steps]).astype(np.int64)
    v = np.array([x for _, x in steps], dtype=np.float64)
    check_sdt_laws(t, v, list(ts.swinging_door(t, v, 0.01, 2, 10)))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.sampled_from([0.0, 0.001, 0.02, 1.0, math.nan, math.inf])), max_size=60),
       st.lists(st.integers(0, 60), max_size=5))
def test_a_door_keeps_the_same_points_in_any_portions(steps, cuts):
    times, values = np.cumsum([s for s, _ in steps], dtype=np.int64).tolist(), [x for _, x in steps]
    whole, parts = ts.Door(0.01, 2, 10), []
    want = whole.feed(times, values) + whole.finish()
    state = None
    for a, b in zip([0, *sorted(cuts)], [*sorted(cuts), len(times)]):
        door = ts.Door(0.01, 2, 10, state)
        parts += door.feed(times[a:b], values[a:b])
        state = door.state
    assert str(parts + door.finish()) == str(want)


def test_streamed_compression_equals_the_batch_form(spark, tmp_path):
    rows = [("d", f"m{i % 2}", i, [0.0, 0.001 * i, 5.0][i % 7 % 3]) for i in range(200)]
    schema = "device string, measurement string, time long, value double"
    for i in range(4):
        path = tmp_path / "in" / str(i)
        spark.createDataFrame(rows[50 * i:50 * i + 50], schema).coalesce(1).write.parquet(str(path))
        for f in path.iterdir():
            os.utime(f, (1_700_000_000 + 60 * i,) * 2)
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true")
              .parquet(str(tmp_path / "in")))
    run_available(compress_series(stream).writeStream.format("parquet").option("path", str(tmp_path / "out"))
                  .option("checkpointLocation", str(tmp_path / "ckpt")))
    got = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    want = {tuple(r) for r in ts.sdt_downsample(spark.createDataFrame(rows, schema)).collect()}
    assert got <= want and want - got <= {r for r in rows if r[2] >= 198}  # the newest points are still open


def test_swinging_door_compresses_a_line():
    t = np.arange(0, 100, 1, dtype=np.int64)
    v = t * 0.001
    kept = ts.swinging_door(t, v, 0.01, 2, 10)
    check_sdt_laws(t, v, list(kept))
    assert len(kept) < len(t) / 5


def test_sdt_job_is_a_lawful_subset(spark, odd):
    got = devices.sdt_downsample(spark, odd).toPandas()
    m = merged_model(odd)
    merged_keys = set(zip(m.device, m.measurement, m.time))
    assert set(zip(got.device, got.measurement, got.time)) <= merged_keys
    for (d, meas), g in m.groupby(["device", "measurement"]):
        g = g.sort_values("time")
        kept_times = set(got[(got.device == d) & (got.measurement == meas)]["time"])
        idx = [i for i, x in enumerate(g["time"]) if x in kept_times]
        check_sdt_laws(g["time"].to_numpy(), g["value"].to_numpy(), idx)


def test_sample_points_are_merged_and_bounded(spark, tables):
    got = devices.sample_points(spark, tables).toPandas()
    m = merged_model(tables).set_index(["device", "measurement", "time"])["value"]
    sizes = m.groupby(level=[0, 1]).size()
    per = got.groupby(["device", "measurement"]).size()
    for key, n in sizes.items():
        assert per.get(key, 0) == min(5, n)
    for r in got.itertuples(index=False):
        v = m.loc[(r.device, r.measurement, r.time)]
        assert (math.isnan(v) and math.isnan(r.value)) or v == r.value
    again = devices.sample_points(spark, tables).toPandas()
    assert sorted(map(tuple, again[["device", "measurement", "time"]].values)) == \
        sorted(map(tuple, got[["device", "measurement", "time"]].values))


INT_TEXT = re.compile(r"^[+-]?\d+$")
DEC_TEXT = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def test_ingest_device_records_matches_model(spark, tables):
    recs = pd.read_parquet(f"{tables}/device_records.parquet").drop_duplicates("req_id")
    cat = pd.read_parquet(f"{tables}/series_catalog.parquet")
    declared = cat.groupby(["device", "measurement"])["data_type"].agg(set).to_dict()
    want, ambiguous = {}, set()
    for r in recs.itertuples(index=False):
        ms, vs, ts_ = list(r.measurements), list(r.values), r.data_types
        if len(ms) != len(vs) or (ts_ is not None and len(ts_) != len(ms)) or len(set(ms)) != len(ms):
            continue
        for i, (m, text) in enumerate(zip(ms, vs)):
            if text is None:
                continue
            given = ts_[i] if ts_ is not None else None
            types = {given} if given is not None else declared.get((r.device, m), {"DOUBLE"})
            if len(types) > 1:
                ambiguous.add((r.req_id, m))
                continue
            (dtype,) = types
            t = text.strip()
            vl = vd = None
            if dtype in ("INT32", "INT64") and INT_TEXT.match(t):
                x = int(t)
                bits = 32 if dtype == "INT32" else 64
                vl = x if -(2 ** (bits - 1)) <= x < 2 ** (bits - 1) else None
            elif dtype in ("FLOAT", "DOUBLE") and DEC_TEXT.match(t):
                vd = float(np.float32(float(t))) if dtype == "FLOAT" else float(t)
            if vl is not None or vd is not None:
                want[(r.req_id, m)] = (r.device, r.time, dtype, vl, vd)
    got = {(r.req_id, r.measurement): (r.device, r.time, r.data_type, r.value_long, r.value_double)
           for r in devices.ingest_device_records(spark, tables).collect()}
    got = {k: v for k, v in got.items() if k not in ambiguous}
    assert got == want


def test_catalog_register_adds_only_new_series(spark, tables, tmp_path):
    reg = devices.series_catalog_register(spark, tables)
    rows = reg.collect()
    assert len({r.series_path for r in rows}) == len(rows)
    seen = pd.read_parquet(f"{tables}/readings.parquet")
    paths = set(seen.device + "." + seen.measurement)
    cat = pd.read_parquet(f"{tables}/series_catalog.parquet")
    assert {r.series_path for r in rows} == paths | set(cat.series_path)
    for r in rows:
        assert r.declared == (r.series_path in set(cat.series_path))
        if not r.declared:
            assert r.data_type == "DOUBLE" and r.storage_group == ".".join(r.device.split(".")[:2])
    path = str(tmp_path / "catalog")
    first = devices.register_series(spark, path, reg)
    again = devices.register_series(spark, path, reg)
    assert first.count() == len(rows) and again.count() == 0
    assert spark.read.parquet(path).count() == len(rows)


def test_write_points_layout(spark, small, tmp_path):
    path = str(tmp_path / "points")
    ts.write_points(devices.delete_points(spark, small), path)
    back = spark.read.parquet(path)
    assert {"storage_group", "day"} <= set(back.columns)
    assert back.count() == devices.delete_points(spark, small).count()
    plan = back.filter(F.col("storage_group") == "root.site00")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "storage_group" in plan


def test_device_ingest_lag_matches_model(spark, tables):
    recs = pd.read_parquet(f"{tables}/device_records.parquet").drop_duplicates("req_id")
    recs["lag"] = recs.sent_ms - recs.time
    recs["day"] = recs.time - recs.time % 86_400_000
    want = {(d, day): (len(g), int(g.lag.max()), int((g.lag > 600_000).sum()))
            for (d, day), g in recs.groupby(["device", "day"])}
    rows = devices.device_ingest_lag(spark, tables).select(
        "device", F.unix_millis("day_start").alias("day"), "requests", "lag_max_ms", "late_requests").collect()
    got = {(r.device, r.day): (r.requests, r.lag_max_ms, r.late_requests) for r in rows}
    assert got == want


def test_series_plus_table_function_equals_native(spark, medium):
    from tidemark.functions.registry import register_series_plus
    register_series_plus(spark)
    devices.align_series(spark, medium).createOrReplaceTempView("aligned")
    via_sql = spark.sql("SELECT a.time, p.plus FROM aligned a, LATERAL series_plus(a.speed, a.torque) p")
    native = devices.series_plus(spark, medium)
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, native.collect()))


def test_type_offenders_agree_with_the_check(spark, tables):
    check = {r.series_path: r.non_integral + r.out_of_range for r in devices.catalog_type_check(spark, tables).collect()}
    bad = devices.catalog_type_offenders(spark, tables).groupBy(
        F.concat_ws(".", "device", "measurement").alias("p")).count().collect()
    assert {r.p: r["count"] for r in bad} == {k: v for k, v in check.items() if v}


def test_rollup_written_by_day(spark, small, tmp_path):
    path = str(tmp_path / "rollup")
    rollup = devices.device_hourly_rollup(spark, small)
    devices.write_rollup(rollup, path)
    back = spark.read.parquet(path)
    assert back.count() == rollup.count() and "day" in back.columns


def test_ingest_registers_unknown_series(spark, tables):
    from tidemark.sources.device_ingest import undeclared_series
    points = devices.ingest_device_records(spark, tables)
    cat = devices.catalog(spark, tables)
    new = undeclared_series(points, cat).collect()
    declared = {(r.device, r.measurement) for r in cat.collect()}
    seen = {(r.device, r.measurement) for r in points.select("device", "measurement").distinct().collect()}
    assert {(r.device, r.measurement) for r in new} == seen - declared
    assert all(r.data_type == "DOUBLE" for r in new)
