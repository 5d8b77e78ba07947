"""Keyed per-row operators: running totals, sequence numbers, repeats, validation and routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.operators.ordered import keyed_scan


def time_bucket(col: str, width: int) -> Column:
    """Bucket of a numeric time column; never decreases as time grows."""
    return F.floor(F.col(col) / F.lit(width))


def running_sum(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], bucket: Column,
                out: str = "running_total") -> DataFrame:
    """One row per input row with the total of ``value`` so far for its key along ``order``."""
    return keyed_scan(df, keys, order, bucket, value=value, running=out)


def key_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                 out: str = "seq") -> DataFrame:
    """Zero-based sequence number of each row within its key along ``order``."""
    scanned = keyed_scan(df, keys, order, bucket, position="_pos")
    return scanned.withColumn(out, F.col("_pos") - 1).drop("_pos")


def find_repeats(df: DataFrame, identity: Sequence[str], order: Sequence[str], out: str = "occurrence") -> DataFrame:
    """Second and later occurrences of each record identity (the complement of de-duplication).

    One window over the identity: an identity recurs as often as it was replayed,
    so its rows are few and need no splitting.
    """
    earlier = Window.partitionBy(*identity).orderBy(*order)
    return df.withColumn(out, F.row_number().over(earlier).cast("long")).filter(F.col(out) >= 2)


def validate(df: DataFrame, bad: Column, flag: str = "quarantined", fail_fast: bool = False,
             message: str = "bad record") -> DataFrame:
    """Flag rows that break a rule; with ``fail_fast`` the query fails at the first such row."""
    if fail_fast:
        return df.withColumn(flag, F.when(bad, F.raise_error(F.lit(message))).otherwise(F.lit(False)).cast("boolean"))
    return df.withColumn(flag, bad)


def sample_flag(cols: Sequence[str], share_of: int = 5, seed: int = 0) -> Column:
    """Stable pseudo-random choice of about 1/``share_of`` of the rows, from the row's values only."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(share_of)) == 0


def union_tagged(inputs: dict[str, DataFrame], tag: str = "origin") -> DataFrame:
    """Union by column name, keeping duplicates and tagging each row with its input name."""
    frames = [df.withColumn(tag, F.lit(name)) for name, df in inputs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
