"""Ranked lexical search turned around: the queries are indexed and the documents stream past.

Searching a large corpus for a set of items needs no index of the corpus.  The items'
terms form a small inverted index that every task holds; each document's term counts run
through it once, and every item keeps a bounded heap of its best documents.  The heaps of
all tasks are merged at the end.

Scores follow BM25 in whole numbers, so they do not depend on the order of summation.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window, functions as F, types as T

from tidemark.llm.arrow import add_columns
from tidemark.session import job_dir
from tidemark.workers import ship_by_value

ship_by_value(__name__)

# Letters and digits of ASCII, and every character beyond ASCII.
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_CAPITALS = re.compile("[A-Z]+")
INDEX_BYTES = 16 << 20
_CELLS = 1 << 20


def terms_of(text: str | None) -> list[str]:
    """Runs of ASCII letters, digits and non-ASCII characters, with only A-Z lower-cased."""
    return _TERM.findall(_CAPITALS.sub(lambda m: m[0].lower(), text or ""))


@dataclass
class ItemIndex:
    terms: dict[str, int]   # number of each term, from 1
    first: np.ndarray       # where each term's items start
    items: np.ndarray       # items holding each term, term after term
    n_items: int

    @staticmethod
    def of(texts: list[set[str]]) -> ItemIndex:
        terms = {t: i for i, t in enumerate(sorted(set().union(*texts)), 1)}
        held = sorted((terms[t], item) for item, words in enumerate(texts) for t in words)
        count = np.bincount([t for t, _ in held], minlength=len(terms) + 1)
        return ItemIndex(terms, np.concatenate([[0], np.cumsum(count)]), np.array([i for _, i in held], dtype=np.int64),
                         len(texts))


def count_terms(docs: DataFrame, index: ItemIndex, doc_id: str, text: str) -> DataFrame:
    """Per document: ``n`` (all its terms, with repeats), and the numbers and counts of its terms in the index."""
    sent = docs.sparkSession.sparkContext.broadcast(index.terms)

    def prepare() -> Callable[[list], list[pa.Array]]:
        number = sent.value.get

        def work(texts: list) -> list[pa.Array]:
            found = [terms_of(t) for t in texts]
            lengths = np.array([len(x) for x in found], dtype=np.int64)
            numbers = np.fromiter((number(t, 0) for x in found for t in x), np.int64, lengths.sum())
            which = np.repeat(np.arange(len(texts)), lengths)
            pairs, counts = np.unique((which << 32 | numbers)[numbers > 0], return_counts=True)
            ends = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32))) for v in (pairs & 0xFFFFFFFF, counts)]
            return [pa.array(lengths), *lists]
        return work

    ints = T.ArrayType(T.IntegerType())
    new = [T.StructField("n", T.LongType()), T.StructField("terms", ints), T.StructField("counts", ints)]
    return add_columns(docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")), "text", new,
                       prepare, keep=False)


def best_documents(counted: DataFrame, index: ItemIndex, weights: np.ndarray, n_docs: int, n_terms: int, k: int,
                   k1_tenths: int, b_percent: int) -> DataFrame:
    """Each task's ``k`` best documents of every item: ``item`` (its number), ``doc``, ``score``."""
    sent = counted.sparkSession.sparkContext.broadcast((index.first, index.items, index.n_items, weights))

    def scores(batch: pa.RecordBatch) -> np.ndarray:
        """Score of each document of the batch for each item."""
        first, items, n_items, weight = sent.value
        terms, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        doc = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
        length = 100 - b_percent + b_percent * batch.column("n").to_numpy() * n_docs // n_terms
        gain = weight[terms] * (1_000_000_000 * tf // (1000 * tf + k1_tenths * length[doc]))
        held = first[terms + 1] - first[terms]
        start = np.cumsum(held) - held
        item = items[np.arange(held.sum()) + np.repeat(first[terms] - start, held)]
        cells = np.repeat(doc * n_items, held) + item
        # Sums stay far below 2**53, so floating point holds them exactly.
        total = np.bincount(cells, np.repeat(gain, held), batch.num_rows * n_items)
        return total.astype(np.int64).reshape(batch.num_rows, n_items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items = sent.value[2]
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        entry = np.ones(n_items, dtype=np.int64)  # least score that can enter each heap
        rows = max(_CELLS // n_items, 1)
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                found = scores(batch)
                if len(found) > k:
                    bar = np.maximum(entry, np.partition(found, -k, axis=0)[-k])
                else:
                    bar = entry
                names = batch.column("doc").to_numpy()
                for row, item in zip(*(x.tolist() for x in np.nonzero(found >= bar))):
                    heap, new = heaps[item], (int(found[row, item]), -int(names[row]))
                    if len(heap) < k:
                        heapq.heappush(heap, new)
                    elif new > heap[0]:
                        heapq.heapreplace(heap, new)
                    if len(heap) == k:
                        entry[item] = heap[0][0]
        kept = [(item, -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*kept)], names=["item", "doc", "score"])

    return counted.where("doc is not null and size(terms) > 0").mapInArrow(run, "item long, doc long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, item_id: str = "item_id", item_text: str = "text",
           doc_id: str = "doc_id", text: str = "text", k1_tenths: int = 8, b_percent: int = 90,
           index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id, rank, doc_id, score``; equal scores by ascending id.

    Items are indexed in groups of about ``index_bytes`` of text, so no task holds more than one
    group's index; the documents are read once for each group.  Document counts cover all
    documents with a term.  ``doc_id`` must be an integer column; a document without an id
    counts, but is never returned.  Rows with the same item id form one item; items without an id,
    without terms or without a matching document give no row.
    """
    spark = docs.sparkSession
    known = items.where(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // index_bytes + 1
    id_type = known.schema["item_id"].dataType
    parts = []
    for group in range(groups):
        words: dict = {}
        for row in known.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect():
            words.setdefault(row.item_id, set()).update(terms_of(row.text))
        index = ItemIndex.of(list(words.values()))
        path = job_dir(spark, "term_counts")
        count_terms(docs, index, doc_id, text).write.parquet(path)
        counted = spark.read.parquet(path)
        n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not words or not n_docs:
            continue
        weights = np.zeros(len(index.terms) + 1, dtype=np.int64)
        for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
        best = best_documents(counted, index, weights, n_docs, n_terms, k, k1_tenths, b_percent)
        names = spark.createDataFrame([Row(item=i, item_id=name) for i, name in enumerate(words)],
                                      T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", id_type)]))
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        parts.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                     .join(F.broadcast(names), "item").select("item_id", "rank", F.col("doc").alias("doc_id"), "score"))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField("item_id", id_type), T.StructField("rank", T.IntegerType()),
                                                       T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    return reduce(DataFrame.unionAll, parts)
