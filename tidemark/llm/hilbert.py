"""Shards along a Hilbert curve over metadata, so each file covers a small box of every dimension.

Each dimension is cut into cells holding about equally many rows; rows are
ordered by the Hilbert index of their cells and the order is cut into shards of
equal row counts.  A reader that filters on any of the dimensions can then skip
most shards by their minimum and maximum values.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tidemark.llm.columns import spare
from tidemark.workers import ship_by_value

ship_by_value(__name__)


def curve_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points whose coordinates have ``bits`` bits each."""
    x = [np.asarray(c, dtype=np.int64).copy() for c in cells]
    for level in range(bits - 1, 0, -1):  # undo the rotation and reflection of each sub-cube
        low = (1 << level) - 1
        for i in range(len(x)):
            flip = (x[i] >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    fix = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        fix ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            index = (index << 1) | (((c ^ fix) >> level) & 1)
    return index


def _numeric_keys(df: DataFrame, dims: Sequence[str]) -> dict[str, Column]:
    """An order-preserving number for each dimension; texts use seven bytes after their common prefix."""
    texts = [c for c in dims if isinstance(df.schema[c].dataType, T.StringType)]
    keys = {c: F.col(c).cast("double") for c in dims if c not in texts}
    if texts:
        ends = df.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(texts) for n, f in (("a", F.min), ("b", F.max))]).first()
        for i, c in enumerate(texts):
            shared = len(os.path.commonprefix([(ends[f"{n}{i}"] or "").encode() for n in "ab"]))
            tail = F.hex(F.substring(F.col(c).cast("binary"), shared + 1, 7))
            keys[c] = F.conv(F.rpad(tail, 14, "0"), 16, 10).cast("double")
    return keys


def hilbert_shards(df: DataFrame, dims: Sequence[str], shards: int, order: Sequence[str], bits: int = 5,
                   salts: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, from 0) to every row.

    Shards differ by at most one row.  ``order`` places rows within one cell; rows
    equal in it are ordered by all their columns.  Nulls fall into a dimension's
    lowest cell.  Existing columns named ``shard`` or ``slot`` are replaced; an
    empty input gives an empty result.

    Rows are counted per cell and hash salt (at most 2^(bits x dims) x ``salts``
    counts; ``salts`` defaults to the shuffle partitions), so a cell holding most
    of the rows is still spread over many tasks.
    """
    df = df.drop("shard", "slot")
    salts = salts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = _numeric_keys(df, dims)
    ranks = [i / 2**bits for i in range(1, 2**bits)]
    cuts = df.agg(*[F.percentile_approx(keys[c], ranks, 10000).alias(f"q{i}") for i, c in enumerate(dims)]).first()

    def cell(i: int, name: str) -> Column:
        steps = [(keys[name] >= q).cast("int") for q in cuts[f"q{i}"] or []]
        return F.coalesce(reduce(add, steps, F.lit(0)), F.lit(0))

    def index_of(*cells: pd.Series) -> pd.Series:
        return pd.Series(curve_index([c.to_numpy() for c in cells], bits))

    code, salt, before, at = (spare(df, n) for n in ("_cell", "_salt", "_before", "_at"))
    packed = reduce(lambda a, b: a * 2**bits + b, [cell(i, c) for i, c in enumerate(dims)], F.lit(0).cast("long"))
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    rows = df.withColumns({code: packed, salt: F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int")})

    # Rows before each (cell, salt) along the curve: prefix sums within stretches of the curve, then over the stretches.
    counts = rows.groupBy(code, salt).agg(F.count(F.lit(1)).alias("_n"))
    digits = [F.shiftright(code, bits * (len(dims) - 1 - i)).bitwiseAND(2**bits - 1) for i in range(len(dims))]
    counts = counts.withColumn("_i", F.pandas_udf(index_of, "long")(*digits))
    counts = counts.withColumn("_stretch", F.shiftright("_i", bits * len(dims) // 2))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    stretches = counts.groupBy("_stretch").agg(F.sum("_n").alias("_total")).select(
        "_stretch", F.coalesce(F.sum("_total").over(earlier.orderBy("_stretch")), F.lit(0)).alias("_base"))
    within = F.sum("_n").over(earlier.partitionBy("_stretch").orderBy("_i", salt))
    offsets = counts.withColumn("_within", F.coalesce(within, F.lit(0))).join(stretches, "_stretch").select(
        code, salt, (F.col("_within") + F.col("_base")).alias(before))

    total = df.count()
    place = F.row_number().over(Window.partitionBy(code, salt).orderBy(*order, whole)) - 1
    placed = rows.withColumn(at, place).join(offsets, [code, salt]).withColumn(at, F.col(at) + F.col(before))
    return (placed.withColumn("shard", F.expr(f"cast(`{at}` * {shards} div {total} as int)"))
            .withColumn("slot", F.expr(f"`{at}` - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop(code, salt, before, at))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard below ``path``, rows in slot order, as Parquet."""
    shards = placed.agg(F.max("shard")).first()[0]
    (placed.repartitionByRange((shards or 0) + 1, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
