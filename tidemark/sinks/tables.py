"""Table sinks: position-bound inserts, quarantine tables and versioned rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, types as T


def bind_by_position(df: DataFrame, target: T.StructType) -> DataFrame:
    """Rename ``df``'s columns to ``target``'s names by position.

    Insert semantics of a SQL sink: columns bind by position, not by name, and
    a target with a different column count or type is rejected.
    """
    if len(df.columns) != len(target.fields):
        raise ValueError(f"column count differs: {len(df.columns)} != {len(target.fields)}")
    for src, dst in zip(df.schema.fields, target.fields):
        if src.dataType != dst.dataType:
            raise ValueError(f"type of {src.name} ({src.dataType.simpleString()}) differs from "
                             f"{dst.name} ({dst.dataType.simpleString()})")
    return df.toDF(*[f.name for f in target.fields])


def insert_by_position(df: DataFrame, table: str) -> None:
    """Append ``df`` into catalog table ``table``, binding columns by position."""
    target = df.sparkSession.table(table).schema
    bind_by_position(df, target).write.insertInto(table)


def append_by_position(df: DataFrame, path: str, target: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` whose columns are ``target`` (DDL), binding by position."""
    bind_by_position(df, T.StructType.fromDDL(target)).write.mode("append").parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, **props: str) -> None:
    """Buffered JDBC append: rows are sent in batches of ``batch_size`` statements per task."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Append set-aside records to a quarantine table (Parquet folder)."""
    bad.write.mode("append").parquet(path)


def write_version(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a new version of a table to a fresh folder.

    A rewrite never overwrites in place: the caller points readers at the new
    folder, so partitions emptied by a delete do not linger, and a failed
    rewrite leaves the old version intact.
    """
    w = df.write.mode("error")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def print_rows(df: DataFrame):
    """Print every row, tab-separated: at once for a batch, by an unstarted writer for a stream."""
    def show(batch: DataFrame, _: int = 0) -> None:
        for row in batch.toLocalIterator():
            print(*row, sep="\t")

    return df.writeStream.foreachBatch(show) if df.isStreaming else show(df)
