"""Generated sources: a table generator, a partitioned sequence source and a text-line stream.

Generated values are a hash of (row id, seed, field), so a retried task or a
replayed micro-batch produces exactly the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


@dataclass(frozen=True)
class Sequence:
    """Field counting from ``start`` by one per row."""
    start: int = 1


@dataclass(frozen=True)
class RandomRange:
    """Field drawn uniformly from ``[low, high]`` (integers)."""
    low: int
    high: int


@dataclass(frozen=True)
class RandomText:
    """Field of ``length`` hexadecimal characters."""
    length: int = 10


def _field(kind, name: str, seed: int, row: Column) -> Column:
    if isinstance(kind, Sequence):
        return (row + F.lit(kind.start)).alias(name)
    h = F.xxhash64(row, F.lit(seed), F.lit(name))
    if isinstance(kind, RandomRange):
        return (F.lit(kind.low) + F.pmod(h, F.lit(kind.high - kind.low + 1))).alias(name)
    if isinstance(kind, RandomText):
        text = F.concat(*[F.hex(F.xxhash64(row, F.lit(seed), F.lit(name), F.lit(i)))
                          for i in range((kind.length + 15) // 16)])
        return F.lower(F.substring(text, 1, kind.length)).alias(name)
    raise TypeError(f"unknown field kind: {kind!r}")


def datagen(spark: SparkSession, fields: dict, rows: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """A bounded generated table of ``rows`` rows with the given field kinds."""
    base = spark.range(0, rows, 1, partitions)
    return base.select(*[_field(kind, name, seed, F.col("id")) for name, kind in fields.items()])


def datagen_stream(spark: SparkSession, fields: dict, rows_per_second: int, seed: int = 0) -> DataFrame:
    """The same generator as an unbounded stream at ``rows_per_second`` (rate source)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return rate.select(*[_field(kind, name, seed, F.col("value")) for name, kind in fields.items()])


def sequence_source(spark: SparkSession, partitions: int, rows_per_batch: int, key_prefix: str = "k") -> DataFrame:
    """Stream of ``(key, n, source)`` with a counter per source partition.

    The rate source numbers rows globally; row v belongs to partition
    ``v mod partitions`` and is that partition's ``v div partitions + 1``-th
    row.  The offsets live in the query checkpoint, so a restart continues
    each counter with no gap or repeat.
    """
    rate = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
            .option("numPartitions", str(partitions)).load())
    part = F.pmod(F.col("value"), F.lit(partitions))
    return rate.select(F.concat(F.lit(key_prefix), part.cast("string")).alias("key"),
                       (F.floor(F.col("value") / F.lit(partitions)) + F.lit(1)).cast("long").alias("n"),
                       F.concat(F.lit("source-"), part.cast("string")).alias("source"),
                       F.col("timestamp"))


def text_lines(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Replayable stream of text lines from the files of a folder (one row per line)."""
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(path).select(F.col("value").alias("line"))
