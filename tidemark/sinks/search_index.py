"""Search-index bulk requests built by the executors.

Each document becomes an ``index`` action with ``_id`` = doc_id followed by
its source line; indexing the same id again overwrites, so replays are
idempotent.  Actions are grouped into bulk request bodies of at most
``max_actions`` actions and ``max_bytes`` bytes per partition; in a stream
each micro-batch (triggered every second) flushes its requests.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tidemark.sinks.keyed_log import BATCH, read_attempts, write_attempt
from tidemark.workers import ship_by_value

ship_by_value(__name__)

MAX_ACTIONS = 32
MAX_BYTES = 42 * 1024 * 1024
REQUEST_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("request", T.IntegerType()),
                               T.StructField("actions", T.IntegerType()), T.StructField("bytes", T.LongType()),
                               T.StructField("body", T.StringType())])


def bulk_requests(docs: DataFrame, index: str, max_actions: int = MAX_ACTIONS, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Bulk request bodies (NDJSON) for ``doc_id, doc`` rows; Spark writes the actions, tasks only group them."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        part, request, size, held = TaskContext.get().partitionId(), 0, 0, []

        def full() -> pd.DataFrame:
            return pd.DataFrame([(part, request, len(held), size, "".join(held))], columns=REQUEST_SCHEMA.names)

        for pdf in batches:
            for entry, n in zip(pdf["entry"], pdf["n"]):
                if held and (len(held) >= max_actions or size + n > max_bytes):
                    yield full()
                    request, size, held = request + 1, 0, []
                held.append(entry)
                size += n
        if held:
            yield full()

    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    entries = docs.select(F.concat(action, F.lit("\n"), "doc", F.lit("\n")).alias("entry"))
    return entries.select("entry", F.octet_length("entry").alias("n")).mapInPandas(build, REQUEST_SCHEMA)


def write_bulk_files(requests: DataFrame, path: str, batch_id: int = 0) -> None:
    """Store the bulk request bodies of a batch (a stand-in for sending them) as a new attempt below ``path``."""
    write_attempt(requests, path, BATCH, batch_id)


def read_bulk_documents(spark: SparkSession, path: str) -> DataFrame:
    """The index contents the stored requests produce: the last document sent per _id."""
    req = read_attempts(spark, path, BATCH)
    lines = req.select(BATCH, "partition", "request", F.posexplode(
        F.split(F.regexp_replace("body", "\n$", ""), "\n")).alias("pos", "line"))
    lines = lines.withColumn("entry", F.floor(F.col("pos") / 2))
    keys = [BATCH, "partition", "request", "entry"]
    doc_id = F.get_json_object("line", "$.index._id").alias("doc_id")
    actions = lines.filter(F.col("pos") % 2 == 0).select(*keys, doc_id)
    sources = lines.filter(F.col("pos") % 2 == 1).select(*keys, F.col("line").alias("doc"))
    both = actions.join(sources, keys)
    return both.groupBy("doc_id").agg(F.max_by("doc", F.struct(*keys)).alias("doc"))
