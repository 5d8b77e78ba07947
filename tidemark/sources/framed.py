"""Length-prefixed binary frames.

A frame is ``tag`` (4-byte big-endian int), ``payload length`` (4 bytes) and
the payload: for each field a 4-byte length then its bytes.  Text is UTF-8;
an int field is a 4-byte big-endian two's-complement value (its length
prefix is 4).  Encoding is pure Column arithmetic on hex text.

Frames carry no marks to find their start by, so a file can't be cut just
anywhere.  Large files are first indexed: one pass hops from frame to frame and
notes where blocks of whole frames start and end.  The blocks are then decoded
by as many tasks as there are, each reading its own bytes only.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tidemark.workers import ship_by_value

ship_by_value(__name__)

# Record layout of the people frames: (field, kind) in payload order.
PEOPLE_LAYOUT = (("name", "text"), ("tel", "text"), ("age", "int"))
PEOPLE_TAGS = {0: "engineer", 1: "manager"}
INT_BYTES = 4
BLOCK_BYTES = 64 << 20


def int4_hex(x: Column) -> Column:
    """Upper-case hex of a 32-bit big-endian two's-complement int."""
    return F.lpad(F.upper(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")


def encode_frame(tag: Column, fields: Sequence[tuple[Column, str]]) -> Column:
    """Hex text of one frame with the given tag and (value, kind) fields."""
    parts, length = [], F.lit(0)
    for value, kind in fields:
        if kind == "text":
            n = F.octet_length(value)
            parts += [int4_hex(n), F.upper(F.hex(F.encode(value, "UTF-8")))]
            length = length + F.lit(INT_BYTES) + n
        else:
            parts += [int4_hex(F.lit(INT_BYTES)), int4_hex(value)]
            length = length + F.lit(2 * INT_BYTES)
    return F.concat(int4_hex(tag), int4_hex(length), *parts)


def people_frames(records: DataFrame, key: str) -> DataFrame:
    """``key, frame_hex`` for records with columns tag, name, tel, age."""
    fields = [(F.col(name), kind) for name, kind in PEOPLE_LAYOUT]
    return records.select(key, encode_frame(F.col("tag"), fields).alias("frame_hex"))


def write_frame_files(frames: DataFrame, folder: str, order: str) -> DataFrame:
    """Write each partition's frames, in ``order``, as one binary file below ``folder``.

    Returns one row per file written: path, frames, bytes.  Files are written
    by the executors through pyarrow's file systems, so ``folder`` may be any
    URI they can reach.  A file's name depends only on the write and the
    partition; it is written frame by frame, first under a temporary name, and then moved
    into place, so a retried or speculative task replaces its own file instead
    of adding a second one.
    """
    out_schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("frames", T.LongType()),
                               T.StructField("bytes", T.LongType())])
    run = uuid.uuid4().hex[:12]
    base = folder.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        from pyspark import TaskContext

        first = next((pdf for pdf in batches if len(pdf)), None)
        if first is None:
            return
        ctx = TaskContext.get()
        path = f"{base}/part-{run}-{ctx.partitionId():05d}.bin"
        filesystem, inner = fs.FileSystem.from_uri(path)
        filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        staging = f"{inner}.attempt-{ctx.taskAttemptId()}"
        n_frames = n_bytes = 0
        with filesystem.open_output_stream(staging) as out:
            for pdf in chain([first], batches):
                blob = bytes.fromhex("".join(pdf["frame_hex"]))
                out.write(blob)
                n_frames, n_bytes = n_frames + len(pdf), n_bytes + len(blob)
        filesystem.move(staging, inner)
        yield pd.DataFrame({"path": [path], "frames": [n_frames], "bytes": [n_bytes]})

    return frames.sortWithinPartitions(order).select("frame_hex").mapInPandas(write, out_schema)


SPLIT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("position", T.LongType()),
    T.StructField("tag", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("tel", T.StringType()), T.StructField("age", T.IntegerType()),
    T.StructField("status", T.StringType()),
])


def split_frames(blob: bytes, path: str, known_tags: Sequence[int], start: int = 0) -> list[tuple]:
    """Frames of a file, or of its block at ``start``: (path, position, tag, name, tel, age, status).

    status is 'ok', 'unknown_tag' (skipped by its length) or 'truncated'
    (the rest of the file is shorter than the frame says).
    """
    rows, pos, end = [], 0, len(blob)
    while pos < end:
        if end - pos < 2 * INT_BYTES:
            rows.append((path, start + pos, None, None, None, None, "truncated"))
            break
        tag = int.from_bytes(blob[pos:pos + 4], "big", signed=True)
        length = int.from_bytes(blob[pos + 4:pos + 8], "big", signed=True)
        body = pos + 2 * INT_BYTES
        if length < 0 or body + length > end:
            rows.append((path, start + pos, tag, None, None, None, "truncated"))
            break
        if tag not in known_tags:
            rows.append((path, start + pos, tag, None, None, None, "unknown_tag"))
            pos = body + length
            continue
        values, p, ok = [], body, True
        for _, kind in PEOPLE_LAYOUT:
            if p + INT_BYTES > body + length:
                ok = False
                break
            n = int.from_bytes(blob[p:p + 4], "big", signed=True)
            p += INT_BYTES
            if n < 0 or p + n > body + length:
                ok = False
                break
            raw = blob[p:p + n]
            p += n
            values.append(raw.decode("utf-8") if kind == "text" else int.from_bytes(raw, "big", signed=True))
        if not ok:
            rows.append((path, start + pos, tag, None, None, None, "truncated"))
        else:
            rows.append((path, start + pos, tag, *values, "ok"))
        pos = body + length
    return rows


def open_file(path: str):
    """A file of any file system that the executors reach, for reading at any position."""
    from pyarrow import fs
    filesystem, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return filesystem.open_input_file(inner)


def block_bounds(file, size: int, block_bytes: int, buffer_bytes: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Start and end of blocks of whole frames, each closed once it holds ``block_bytes`` or more.

    Where a frame is cut short, the last block holds just its header, or what there is of it.
    """
    start = pos = at = 0
    held = b""
    while pos < size:
        if not at <= pos <= at + len(held) - 2 * INT_BYTES:
            at, held = pos, file.read_at(min(buffer_bytes, size - pos), pos)
        length = int.from_bytes(held[pos - at + INT_BYTES:pos - at + 2 * INT_BYTES], "big", signed=True)
        after = pos + 2 * INT_BYTES + length
        if size - pos < 2 * INT_BYTES or length < 0 or after > size:
            if start < pos:
                yield start, pos
            yield pos, min(pos + 2 * INT_BYTES, size)
            return
        pos = after
        if pos - start >= block_bytes:
            yield start, pos
            start = pos
    if start < pos:
        yield start, pos


def frame_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Index of frame files given by ``path`` and ``length``: ``path, start, stop`` of blocks of whole frames."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, size in zip(pdf["path"], pdf["length"]):
                with open_file(path) as file:
                    blocks = list(block_bounds(file, size, block_bytes))
                yield pd.DataFrame(blocks, columns=["start", "stop"]).assign(path=path)[["path", "start", "stop"]]

    return files.select("path", "length").mapInPandas(index, "path string, start long, stop long")


def read_frame_files(spark: SparkSession, folder: str, known_tags: Sequence[int] = tuple(PEOPLE_TAGS),
                     glob: str = "*.bin", block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Load a folder of frame files: ``(rows, quarantine)``.

    Files of up to ``block_bytes`` are read whole, one per call.  Larger ones, of
    any size, are indexed and read in blocks of about that size by several tasks.
    Rows: tag, name, tel, age of complete frames with a known tag.
    Quarantine: path and byte position of truncated frames.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    tags = list(known_tags)

    def decoded(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=SPLIT_SCHEMA.names).astype({"tag": "Int32", "age": "Int32"})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                yield decoded(split_frames(bytes(content), path, tags))

    def split_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, start, stop in zip(pdf["path"], pdf["start"], pdf["stop"]):
                with open_file(path) as file:
                    blob = file.read_at(stop - start, start)
                yield decoded(split_frames(blob, path, tags, start))

    small = files.where(F.col("length") <= block_bytes).select("path", "content").mapInPandas(split, SPLIT_SCHEMA)
    blocks = frame_blocks(files.where(F.col("length") > block_bytes), block_bytes)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = small.unionAll(blocks.repartition(tasks, "path", "start").mapInPandas(split_blocks, SPLIT_SCHEMA))
    rows = parts.filter(F.col("status") == "ok").select("tag", "name", "tel", "age")
    bad = parts.filter(F.col("status") == "truncated").select("path", "position", "tag")
    return rows, bad
