"""Order-dependent computations that stay parallel.

A DataFrame has no arrival order, so each function takes explicit, total
``order`` columns.  Two shapes appear:

* **Global scans** (largest event time among *all* earlier rows, global row
  number): the rows are range-partitioned into balanced blocks by the order
  columns, each block is scanned with a window, and the small table of block
  summaries (one row per block) is scanned once and broadcast back.  Nothing
  runs in a single task except the scan over block summaries, whose size is
  the block count chosen here.
* **Keyed scans** (running totals per key): rows of one key are split into
  buckets by a bucket column that never decreases along the order (for
  example ``floor(time / 10 min)``).  A hot key is therefore spread over many
  tasks; only its per-bucket totals meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_BLOCK = "_block"


# Session setting naming the block count of global scans; size it so a block is a few
# hundred megabytes (for example input bytes / 256 MB).  Defaults to the shuffle partitions.
BLOCKS_SETTING = "tidemark.scan.blocks"


def _block_count(df: DataFrame, blocks: int | None) -> int:
    if blocks:
        return blocks
    conf = df.sparkSession.conf
    chosen = conf.get(BLOCKS_SETTING, None) or conf.get("spark.sql.shuffle.partitions")
    return max(int(chosen), 1)


def ranged_blocks(df: DataFrame, order: Sequence[str], blocks: int | None = None) -> DataFrame:
    """Range-partition ``df`` by ``order`` into balanced blocks and tag each row with its block.

    The block id comes from the range partitioner's sampled bounds, so the
    result is written to the reliable checkpoint folder: later scans and a
    recomputation after executor loss see the same blocks.
    """
    from tidemark.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    n = _block_count(df, blocks)
    return df.repartitionByRange(n, *order).withColumn(_BLOCK, F.spark_partition_id()).checkpoint(eager=True)


def _carry(summary: DataFrame, value: str, fn) -> DataFrame:
    """Exclusive prefix of ``fn`` over the block summaries, ordered by block."""
    w = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(_BLOCK, fn(value).over(w).alias("_carry"))


def max_before(df: DataFrame, order: Sequence[str], value: str, out: str, blocks: int | None = None) -> DataFrame:
    """Add ``out`` = largest ``value`` among rows strictly earlier in ``order`` (null for the first)."""
    b = ranged_blocks(df, order, blocks)
    w = Window.partitionBy(_BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local", F.max(value).over(w))
    summary = b.groupBy(_BLOCK).agg(F.max(value).alias("_m"))
    carry = _carry(summary, "_m", F.max)
    return (local.join(F.broadcast(carry), _BLOCK, "left")
            .withColumn(out, F.greatest("_local", "_carry"))
            .drop("_local", "_carry", _BLOCK))


def keyed_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out`` = largest ``value`` among the key's rows strictly earlier in ``order`` (null for the first).

    Each (key, bucket) is scanned on its own and starts from the largest value of the buckets
    before it.  ``bucket`` must never decrease along ``order`` within a key.  Without ``keys``
    the scan covers all rows; its buckets are then the only rows that meet in one task.
    """
    b = df.withColumn("_part", F.struct(*keys, bucket.alias("_bucket")))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (Window.partitionBy(*[F.col("_part")[k] for k in keys]).orderBy(F.col("_part._bucket"))
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = b.groupBy("_part").agg(F.max(value).alias("_m")).select("_part", F.max("_m").over(earlier).alias("_carry"))
    return (b.withColumn("_inside", F.max(value).over(inside)).join(carry, "_part")
            .withColumn(out, F.greatest("_inside", "_carry")).drop("_part", "_inside", "_carry"))


def row_number_global(df: DataFrame, order: Sequence[str], out: str, blocks: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` over the whole DataFrame."""
    b = ranged_blocks(df, order, blocks)
    w = Window.partitionBy(_BLOCK).orderBy(*order)
    local = b.withColumn("_local", F.row_number().over(w))
    summary = b.groupBy(_BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    carry = _carry(summary, "_n", F.sum)
    return (local.join(F.broadcast(carry), _BLOCK, "left")
            .withColumn(out, (F.col("_local") + F.coalesce("_carry", F.lit(0))).cast("long"))
            .drop("_local", "_carry", _BLOCK))


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
               value: str | None = None, position: str | None = None, running: str | None = None) -> DataFrame:
    """Per-key running position and running total along ``order``.

    ``position``: 1-based position of the row within its key.
    ``running``: sum of ``value`` over the key's rows up to and including this one.
    ``bucket`` must never decrease along ``order`` within a key.
    """
    # One struct as the key: null keys then meet in the join like any other value.
    b = df.withColumn("_part", F.struct(*keys, bucket.alias("_bucket")))
    w_in = Window.partitionBy("_part").orderBy(*order)
    cols = []
    aggs = [F.count(F.lit(1)).alias("_bn")]
    if position:
        cols.append(F.row_number().over(w_in).alias("_pos_in"))
    if running:
        frame = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols.append(F.sum(value).over(frame).alias("_sum_in"))
        aggs.append(F.sum(value).alias("_bs"))
    local = b.select("*", *cols)
    w_b = (Window.partitionBy(*[F.col("_part")[k] for k in keys]).orderBy(F.col("_part._bucket"))
           .rowsBetween(Window.unboundedPreceding, -1))
    summary = b.groupBy("_part").agg(*aggs)
    carry_cols = [F.coalesce(F.sum("_bn").over(w_b), F.lit(0)).alias("_n_before")]
    if running:
        carry_cols.append(F.coalesce(F.sum("_bs").over(w_b), F.lit(0)).alias("_s_before"))
    out = local.join(summary.select("_part", *carry_cols), "_part")
    if position:
        out = out.withColumn(position, (F.col("_pos_in") + F.col("_n_before")).cast("long"))
    if running:
        out = out.withColumn(running, (F.col("_sum_in") + F.col("_s_before")).cast("long"))
    return out.drop("_part", "_pos_in", "_sum_in", "_n_before", "_s_before")
