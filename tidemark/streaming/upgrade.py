"""Changing a running keyed job while keeping its state.

The old job keeps, per key, the total of ``n`` and the number of rows seen
(the counter drives its side output: about one row in five of a key is copied
there).  The rows of a key are dealt over ``PARTS`` parts with a state each, so
a key that holds much of the input is worked on by several tasks; the switch
joins the parts, and ``key_totals`` adds them up for readers.  The new job drops the side output and reports the counter as
``events`` next to the total.  The switch hands over both halves of a
job's memory:

* **state** - the old job's per-key values are read from its checkpoint with
  the state data source and given to the new job as its initial state;
* **source position** - the files the old job committed are read from its
  checkpoint's source log, and the new job skips them.

The new job runs on a new checkpoint, so nothing is counted twice or missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle

from tidemark.sinks.keyed_log import BATCH, KeyedLog, write_attempt
from tidemark.workers import ship_by_value

ship_by_value(__name__)

STATE_NAME = "totals"
STATE_SCHEMA = T.StructType([T.StructField("total", T.LongType()), T.StructField("events", T.LongType())])
OLD_OUT = T.StructType([T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()),
                        T.StructField("part", T.IntegerType()),
                        T.StructField("total", T.LongType()), T.StructField("n", T.LongType()),
                        T.StructField("emitted_ms", T.LongType()), T.StructField("source", T.StringType())])
NEW_OUT = T.StructType([T.StructField("key", T.StringType()), T.StructField("part", T.IntegerType()),
                        T.StructField("total", T.LongType()), T.StructField("events", T.LongType())])
SIDE_EVERY = 5
PARTS = 16
TABLE_KEYS = ["key", "part"]


def dealt(ticks: DataFrame) -> DataFrame:
    """``ticks`` with the part of its key that each row counts towards; a retried task deals alike."""
    return ticks.withColumn("part", F.pmod(F.xxhash64("emitted_ms", "source", "n"), F.lit(PARTS)).cast("int"))


def key_totals(totals: DataFrame) -> DataFrame:
    """Total and number of rows of every key, over its parts."""
    return totals.groupBy("key").agg(F.sum("total").alias("total"), F.sum("events").alias("events"))


class OldTotals(StatefulProcessor):
    """Old job: running total per part of a key, and every fifth of its rows copied to the side output."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(STATE_NAME, STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        total, events = self.state.get() if self.state.exists() else (0, 0)
        for pdf in rows:
            side = pdf[(events + 1 + np.arange(len(pdf))) % SIDE_EVERY == 0]
            total += int(pdf["n"].sum())
            events += len(pdf)
            yield pd.DataFrame({"kind": "side", "key": side["key"], "part": key[1], "total": None, "n": side["n"],
                                "emitted_ms": side["emitted_ms"], "source": side["source"]})
        self.state.update((total, events))
        yield pd.DataFrame({"kind": ["main"], "key": [key[0]], "part": [key[1]], "total": [total], "n": [None],
                            "emitted_ms": [None], "source": [None]})

    def close(self) -> None:
        pass


class NewTotals(StatefulProcessor):
    """New job: total and row counter per part of a key, no side output; may start from a prior state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(STATE_NAME, STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        total, events = self.state.get() if self.state.exists() else (0, 0)
        for pdf in rows:
            total += int(pdf["n"].sum())
            events += len(pdf)
        self.state.update((total, events))
        yield pd.DataFrame({"key": [key[0]], "part": [key[1]], "total": [total], "events": [events]})

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.state.update((int(initialState["total"].iloc[0]), int(initialState["events"].iloc[0])))

    def close(self) -> None:
        pass


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Stateful processors keep their state in the RocksDB state store."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def old_job(ticks: DataFrame, totals: KeyedLog, side_path: str, checkpoint: str) -> DataStreamWriter:
    """The old job: totals to a log keyed by ``TABLE_KEYS``, side-output rows appended to ``side_path``."""
    use_rocksdb(ticks.sparkSession)
    out = dealt(ticks).groupBy(*TABLE_KEYS).transformWithStateInPandas(OldTotals(), OLD_OUT, "Append", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        totals.write_batch(batch.filter(F.col("kind") == "main").select(*TABLE_KEYS, "total"), batch_id)
        write_attempt(batch.filter(F.col("kind") == "side").select("source", "key", "n", "emitted_ms"),
                      side_path, BATCH, batch_id)
        batch.unpersist()

    return out.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def saved_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """State of a stopped job from its checkpoint, the parts of each key joined into its first: key, part, total, events."""
    st = spark.read.format("statestore").option("stateVarName", STATE_NAME).load(checkpoint)
    parts = st.select(F.col("key.key").alias("key"), F.col("value.total").alias("total"), F.col("value.events").alias("events"))
    return key_totals(parts).select("key", F.lit(0).alias("part"), "total", "events")


def committed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Files whose batches a stopped file-stream job has finished, from its checkpoint.

    The source log also lists files of a batch that was planned but failed.  They
    lie beyond the source position that the last committed batch has recorded.
    """
    root = checkpoint.rstrip("/")
    commits = spark.read.text(f"{root}/commits").select(F.regexp_extract("_metadata.file_path", r"/(\d+)$", 1).alias("n"))
    last = commits.agg(F.max(F.col("n").try_cast("long"))).first()[0]
    position = -1 if last is None else (
        spark.read.text(f"{root}/offsets/{last}").select(F.get_json_object("value", "$.logOffset").cast("long").alias("n"))
        .agg(F.max("n")).first()[0])
    log = spark.read.text(f"{root}/sources/0").filter(F.col("value").startswith("{"))
    done = log.filter(F.get_json_object("value", "$.batchId").cast("long") <= position)
    return done.select(F.get_json_object("value", "$.path").alias("path")).distinct()


_SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*):/+"


def normalised_path(path):
    """One spelling per file URI ('file:///x' and 'file:/x' are the same file)."""
    return F.regexp_replace(path, _SCHEME, "$1:/")


def new_job(ticks: DataFrame, initial: DataFrame, already_read: DataFrame | None, totals: KeyedLog,
            checkpoint: str) -> DataStreamWriter:
    """The new job, starting from ``initial`` state and skipping the files in ``already_read``.

    The skip is a stream-static anti join on the normalised file path, so the
    list of files read before the switch stays distributed however long it is.
    """
    use_rocksdb(ticks.sparkSession)
    rest = ticks
    if already_read is not None:
        rows = ticks.withColumn("_file", normalised_path(F.col("_metadata.file_path")))
        done = already_read.select(normalised_path(F.col("path")).alias("_file"))
        rest = rows.join(done, "_file", "left_anti").drop("_file")
    out = dealt(rest).select(*TABLE_KEYS, "n").groupBy(*TABLE_KEYS).transformWithStateInPandas(
        NewTotals(), NEW_OUT, "Update", "None", initialState=initial.groupBy(*TABLE_KEYS))
    return (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: totals.write_batch(batch, batch_id)))


def switch(spark: SparkSession, old_checkpoint: str, totals: KeyedLog) -> tuple[DataFrame, DataFrame]:
    """Hand-over: the old state (also seeded into the new job's table, so keys the new
    job never sees keep their totals) and the files already read, both pinned by a
    reliable checkpoint."""
    state = saved_state(spark, old_checkpoint).checkpoint()
    totals.write_batch(state, -1)
    return state, committed_files(spark, old_checkpoint).checkpoint()
