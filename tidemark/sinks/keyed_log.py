"""An idempotent keyed log: the sink of updating streaming results.

Each micro-batch of an update-mode query is written below ``batch=<id>`` in a
fresh ``attempt=<id>`` folder; nothing is ever overwritten or deleted.  Once
an attempt is complete, a one-row file below ``_commits`` says so.  Readers
keep a single recorded attempt per batch, so neither a write that broke off
nor a batch replayed after a failure changes what they see.  Deletes are not forwarded (update mode emits only inserts and
updates).  The current table is the newest row per key, read with one
aggregation; ``order`` picks which row is newest (by default the batch id, or
a column such as a write sequence for upserts).

``compact`` bounds the cost of reading: it writes a snapshot of the newest row
per key up to a batch (under ``_snapshot``, which plain reads of the log
skip), and later reads take the newest snapshot plus only the batches after
it, selected by partition pruning.  Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

BATCH = "batch"
ATTEMPT = "attempt"
SNAPSHOT = "_snapshot"
UPTO = "upto"
COMMITS = "_commits"
FILES = 4


def write_attempt(df: DataFrame, root: str, part: str, number: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a new attempt at ``<part>=<number>`` below ``root``, then record that it is complete."""
    attempt = f"w{uuid.uuid4().hex}"
    df.write.mode("error").partitionBy(*partition_by).parquet(f"{root}/{part}={number}/{ATTEMPT}={attempt}")
    done = df.sparkSession.createDataFrame([(int(number), attempt)], f"{part} long, {ATTEMPT} string")
    done.coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")


def finished_attempts(spark: SparkSession, root: str, part: str) -> DataFrame:
    """One complete attempt for each number of ``part`` below ``root``; none if nothing was completed."""
    schema = f"{part} long, {ATTEMPT} string"
    try:
        done = spark.read.schema(schema).parquet(f"{root}/{COMMITS}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return done.groupBy(part).agg(F.min(ATTEMPT).alias(ATTEMPT))


def read_attempts(spark: SparkSession, root: str, part: str) -> DataFrame:
    """Rows written below ``root``, each number of ``part`` once, without attempts that never finished."""
    rows = spark.read.option("basePath", root).parquet(root)
    return (rows.withColumn(ATTEMPT, F.col(ATTEMPT).cast("string"))
            .join(finished_attempts(spark, root, part), [part, ATTEMPT], "left_semi").drop(ATTEMPT))


class KeyedLog:
    """A keyed table stored as a log of micro-batch writes."""

    def __init__(self, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_by = list(partition_by)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch as a new attempt; a replay adds an attempt readers ignore.

        In a partitioned log the rows of a partition are gathered into at most
        ``FILES`` files before they are written.
        """
        if self.partition_by:
            df = df.repartition(*self.partition_by, F.pmod(F.xxhash64(*self.keys), F.lit(FILES)))
        write_attempt(df, self.path, BATCH, batch_id, self.partition_by)

    def changelog(self, spark: SparkSession, after: int | None = None) -> DataFrame:
        """Every row written (after batch ``after`` when given), with its batch id, each batch once."""
        log = read_attempts(spark, self.path, BATCH)
        return log if after is None else log.filter(F.col(BATCH) > after)

    def _snapshot(self, spark: SparkSession) -> tuple[int, DataFrame] | None:
        """The newest complete snapshot and the batch it covers, if any."""
        root = f"{self.path}/{SNAPSHOT}"
        upto = finished_attempts(spark, root, UPTO).agg(F.max(UPTO)).first()[0]
        if upto is None:
            return None
        return int(upto), read_attempts(spark, root, UPTO).filter(F.col(UPTO) == upto).drop(UPTO)

    def exists(self, spark: SparkSession) -> bool:
        """Whether any batch has been written."""
        return not finished_attempts(spark, self.path, BATCH).isEmpty()

    def latest(self, spark: SparkSession, order: Sequence[str] = (BATCH,), before: int | None = None,
               keep_batch: bool = False) -> DataFrame:
        """Newest row per key by ``order``; with ``before``, as it was before that batch (for logs never compacted).

        With ``keep_batch``, also the batch that wrote the row.
        """
        snap = self._snapshot(spark) if before is None else None
        if snap is None:
            log = self.changelog(spark)
        else:
            upto, rows = snap
            log = self.changelog(spark, after=upto)
            log = rows.unionByName(log, allowMissingColumns=True)
        if before is not None:
            log = log.filter(F.col(BATCH) < before)
        values = [c for c in log.columns if c not in self.keys and (keep_batch or c != BATCH) and c not in self.partition_by]
        newest = F.max_by(F.struct(*values), F.struct(*order))
        return log.groupBy(*self.keys).agg(newest.alias("_v")).select(*self.keys, "_v.*")

    def compact(self, spark: SparkSession, order: Sequence[str] = (BATCH,)) -> int | None:
        """Snapshot the newest row per key up to the last batch written; returns that batch id."""
        upto = self.changelog(spark).agg(F.max(BATCH)).first()[0]
        if upto is None:
            return None
        snap = self._snapshot(spark)
        if snap is not None and snap[0] >= upto:
            return snap[0]
        current = self.latest(spark, order).withColumn(BATCH, F.lit(int(upto)))
        write_attempt(current, f"{self.path}/{SNAPSHOT}", UPTO, int(upto))
        return int(upto)
