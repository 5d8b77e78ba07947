"""Compressed token files: Re-Pair grammars with random access.

Each shard holds the token ids of a run of documents.  Frequent neighbouring
pairs are replaced by new symbols, again and again; the shard stores the
symbols left, the pair behind each new symbol, and how many ids each one
expands to, so any range of ids can be read without expanding the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tidemark.llm.arrow import byte_slices
from tidemark.llm.byte_bpe import workers_encoder
from tidemark.workers import ship_by_value

ship_by_value(__name__)

SHARD_IDS = 500_000
_BUCKETS = 1 << 17
_ODD = -0x61C8864680B583EB


@dataclass
class Grammar:
    first_rule: int       # symbols from here on are rules
    pairs: np.ndarray     # two symbols for each rule
    spans: np.ndarray     # ids that each rule expands to
    symbols: np.ndarray

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        known = np.concatenate([self.spans, [1]])
        return known[np.where(symbols >= self.first_rule, symbols.astype(np.int64) - self.first_rule, len(self.spans))]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Ids behind the symbols, copied from the expansions of the rules."""
        lengths = self.lengths(symbols)
        texts, ends = self.expansions
        starts = np.arange(len(texts), len(texts) + len(symbols))  # plain ids stand behind the expansions
        ruled = np.flatnonzero(symbols >= self.first_rule)
        rule = symbols[ruled].astype(np.int64) - self.first_rule
        starts[ruled] = ends[rule] - self.spans[rule]
        before = np.cumsum(lengths) - lengths
        table = np.concatenate([texts.astype(np.uint32), symbols.astype(np.uint32)])
        return table[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]

    @cached_property
    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rules one after another, and where each rule ends; each pass splits the rules still left."""
        ends = np.cumsum(self.spans)
        out = np.empty(int(self.spans.sum()), dtype=np.int64)
        at, rule = ends - self.spans, np.arange(len(ends))
        while len(at):
            pair = self.pairs[rule]
            at = np.concatenate([at, at + self.lengths(pair[:, 0])])
            symbols = np.concatenate([pair[:, 0], pair[:, 1]])
            plain = symbols < self.first_rule
            out[at[plain]] = symbols[plain]
            at, rule = at[~plain], symbols[~plain] - self.first_rule
        return out, ends

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, expanding only the symbols that cover them."""
        ends = np.cumsum(self.lengths(self.symbols))
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skip = start - (int(ends[a - 1]) if a else 0)
        return self.expand(self.symbols[a:b])[skip:skip + stop - start]


def compress(ids: np.ndarray, least: int = 8) -> Grammar:
    """Replace pairs by rules, most frequent first, until none occurs ``least`` times."""
    out = ids.astype(np.int64)
    first = int(out.max(initial=-1)) + 1
    pairs: list[np.ndarray] = []
    n_rules = 0
    at = np.arange(len(out) - 1)  # places of the pairs that can be frequent: those that were, and those with a new symbol
    while len(at):
        key = out[at] << 32 | out[at + 1]
        bucket = key * _ODD >> 47 & (_BUCKETS - 1)
        some = np.flatnonzero((np.bincount(bucket, minlength=_BUCKETS) >= least)[bucket])
        which, found = pd.factorize(key[some])
        n = np.bincount(which, minlength=len(found))
        frequent = np.flatnonzero(n >= least)
        if not len(frequent):
            break
        # Equally frequent pairs rank at random: in the order of the text, only the first of a chain would win.
        mixed = found[frequent] * _ODD
        frequent = frequent[np.lexsort(((mixed ^ mixed >> 29) * _ODD, -n[frequent]))]
        rank = np.full(len(found), -1)
        rank[frequent] = np.arange(len(frequent))
        which = rank[which]
        ranked = np.flatnonzero(which >= 0)
        at, which = at[some[ranked]], which[ranked]
        # Where pairs overlap, the more frequent one wins; in a run of one symbol, every second pair.
        order = np.full(len(out) + 1, np.iinfo(np.int64).max)
        mine = 2 * which + (at & 1)
        order[at + 1] = mine
        wins = np.flatnonzero((mine < order[at]) & (mine < order[np.minimum(at + 2, len(out))]))
        again = np.zeros(len(out), dtype=bool)
        again[at] = True
        at, which = at[wins], which[wins]
        again[at] = again[np.maximum(at - 1, 0)] = True
        used = np.bincount(which, minlength=len(frequent)) > 0
        made = found[frequent[used]]
        pairs.append(np.stack([made >> 32, made & 0xFFFFFFFF], axis=1))
        out[at] = (first + n_rules - 1 + np.cumsum(used))[which]
        n_rules += len(made)
        left = np.ones(len(out), dtype=bool)
        left[at + 1] = False
        left = np.flatnonzero(left)
        out = out[left]
        at = np.flatnonzero(again[left[:-1]])
    table = np.concatenate(pairs) if pairs else np.empty((0, 2), dtype=np.int64)
    spans = np.ones(first + n_rules, dtype=np.int64)
    done = first
    for made in pairs:  # rules refer to earlier passes only
        spans[done:done + len(made)] = spans[made].sum(axis=1)
        done += len(made)
    return Grammar(first, table, spans[first:], out.astype(np.uint32))


_SHARD = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("shard", T.IntegerType()),
    T.StructField("before", T.LongType()), T.StructField("n_ids", T.LongType()),
    T.StructField("docs", T.ArrayType(T.LongType())), T.StructField("counts", T.ArrayType(T.LongType())),
    T.StructField("first_rule", T.LongType()), T.StructField("pairs", T.BinaryType()),
    T.StructField("spans", T.BinaryType()), T.StructField("symbols", T.BinaryType())])


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = 0, doc_id: str = "doc_id",
                      text: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending ``doc_id`` order below ``path``.

    A null text is empty; null ids come first.  ``doc_id`` must be an integer
    column.  A shard ends after the document that fills it with ``shard_ids`` ids.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast({"definition": definition})
    end = np.array([end_id], dtype="<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = workers_encoder(sent.value), TaskContext.get().partitionId()
        names: list = []
        held: list[bytes] = []
        size = number = before = 0

        def full() -> pa.RecordBatch:
            grammar = compress(np.frombuffer(b"".join(held), "<u4"))
            row = {"part": part, "shard": number, "before": before, "n_ids": size, "docs": list(names),
                   "counts": [len(x) // 4 for x in held], "first_rule": grammar.first_rule,
                   "pairs": grammar.pairs.astype("<u4").tobytes(), "spans": grammar.spans.astype("<u4").tobytes(),
                   "symbols": grammar.symbols.astype("<u4").tobytes()}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            for piece in byte_slices(batch, 1, 8 << 20):
                for name, ids in zip(piece.column(0).to_pylist(), encoder.encode(piece.column(1))):
                    names.append(name)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= shard_ids:
                        yield full()
                        number, before, size = number + 1, before + size, 0
                        names, held = [], []
        if held:
            yield full()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
     .repartitionByRange(parts, "doc").sortWithinPartitions("doc", "text")
     .mapInArrow(shards, _SHARD).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files below ``path``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    files = spark.read.schema(_SHARD).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each partition written
    bases = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {k: v[0] for k, v in batch.slice(row, 1).to_pydict().items()}
                numbers = {k: np.frombuffer(r[k], "<u4") for k in ("pairs", "spans", "symbols")}
                grammar = Grammar(r["first_rule"], numbers["pairs"].reshape(-1, 2).astype(np.int64),
                                  numbers["spans"].astype(np.int64), numbers["symbols"])
                ids = grammar.expand(grammar.symbols).astype("<u4").tobytes()
                ends = np.cumsum(r["counts"])
                starts = ends - r["counts"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(r["docs"], pa.int64()), pa.array(starts + r["base"] + r["before"], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ], names=["doc_id", "start", "ids"])

    return files.join(F.broadcast(bases), "part").mapInArrow(documents, "doc_id long, start long, ids binary")
