"""Session helpers: table loading, streaming table sources and job folders.

Jobs never depend on the session time zone: every time value is parsed and
formatted with an explicit zone.  Intermediate tables and streaming
checkpoints live below the folder named by ``spark.checkpoint.dir`` so that
they survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Session for command-line use and tests: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName("tidemark")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh folder of its own; a cluster session must name a
    shared folder, because a machine-local one does not survive executor loss.
    """
    root = spark.conf.get(_ROOT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set(_ROOT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` below ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Replayable streaming read of the same table.

    The file source wants a folder or a pattern.  A pattern that only this table
    matches serves a table stored as one file as well as a folder of part files;
    new files appear as new micro-batches, ``max_files`` of them at a time.
    """
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{table_path(base, name)[:-1]}[t]")


def stream_folder(spark: SparkSession, path: str, like: DataFrame, max_files: int | None = None) -> DataFrame:
    """Replayable streaming read of a folder of Parquet files with ``like``'s schema."""
    reader = spark.readStream.schema(like.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)
