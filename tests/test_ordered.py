"""Parallel order-dependent scans equal their single-task definitions."""

from pyspark.sql import Window, functions as F

from tidemark.operators.keyed import time_bucket
from tidemark.operators.ordered import keyed_max_before, keyed_scan, max_before, row_number_global


def frame(spark, n=500):
    rows = [(i % 7, (i * 7919) % 1000, (i * 104729) % 97, i) for i in range(n)]
    return spark.createDataFrame(rows, "k int, t long, v long, id long")


def test_max_before_matches_window(spark):
    df = frame(spark)
    got = {r.id: r.m for r in max_before(df, ["t", "id"], "v", "m", blocks=5).collect()}
    w = Window.orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.id: r.m for r in df.select("id", F.max("v").over(w).alias("m")).collect()}
    assert got == want


def test_global_row_number(spark):
    df = frame(spark)
    got = sorted((r.t, r.id, r.r) for r in row_number_global(df, ["t", "id"], "r", blocks=6).collect())
    assert [x[2] for x in got] == list(range(1, 501))


def test_keyed_scan_matches_pandas(spark):
    df = frame(spark)
    got = keyed_scan(df, ["k"], ["t", "id"], time_bucket("t", 100), value="v", position="pos", running="run").toPandas()
    p = df.toPandas().sort_values(["k", "t", "id"])
    p["pos"] = p.groupby("k").cumcount() + 1
    p["run"] = p.groupby("k")["v"].cumsum()
    merged = got.merge(p, on="id", suffixes=("", "_want"))
    assert len(merged) == 500
    assert (merged.pos == merged.pos_want).all() and (merged.run == merged.run_want).all()


def test_keyed_scan_with_a_hot_key(spark):
    # one key holds a third of the rows, spread over many time buckets
    rows = [(0 if i % 3 == 0 else i % 50, i, i % 13, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, t long, v long, id long")
    got = keyed_scan(df, ["k"], ["t", "id"], time_bucket("t", 50), value="v", position="pos", running="run").toPandas()
    p = df.toPandas().sort_values(["k", "t", "id"])
    p["pos"] = p.groupby("k").cumcount() + 1
    p["run"] = p.groupby("k")["v"].cumsum()
    m = got.merge(p, on="id", suffixes=("", "_want"))
    assert len(m) == 3000 and (m.pos == m.pos_want).all() and (m.run == m.run_want).all()


def test_block_count_setting_is_used(spark):
    from tidemark.operators.ordered import BLOCKS_SETTING, ranged_blocks
    df = frame(spark, 200)
    spark.conf.set(BLOCKS_SETTING, "5")
    try:
        blocks = ranged_blocks(df, ["t", "id"]).select("_block").distinct().count()
    finally:
        spark.conf.unset(BLOCKS_SETTING)
    assert blocks == 5


def test_rows_with_a_null_key_keep_their_place(spark):
    df = spark.createDataFrame([(None, 1, 5, 1), (None, 900, 7, 2), ("a", 1, 1, 3)], "k string, t long, v long, id long")
    got = keyed_scan(df, ["k"], ["t", "id"], time_bucket("t", 100), value="v", position="pos", running="run")
    assert sorted((r.id, r.pos, r.run) for r in got.collect()) == [(1, 1, 5), (2, 2, 12), (3, 1, 1)]


def test_keyed_max_before_matches_a_window(spark):
    df = frame(spark).withColumn("k", F.when(F.col("k") > 0, F.col("k")))
    for keys in (["k"], []):
        got = {r.id: r.m for r in keyed_max_before(df, keys, ["t", "id"], time_bucket("t", 100), "v", "m").collect()}
        w = Window.partitionBy(*keys).orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
        assert got == {r.id: r.m for r in df.select("id", F.max("v").over(w).alias("m")).collect()}


def test_fixed_ranges_need_no_sampling_pass(spark):
    """Scans over ranges of the order column shuffle the rows once, by range."""
    plan = keyed_max_before(frame(spark), [], ["t", "id"], time_bucket("t", 100), "v", "m")._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and plan.count("Exchange hashpartitioning(_part") == 3  # the rows once; the ranges, one row each, twice
