"""Exact Jaccard similarity join over word shingles, by partitioning the universe of shingles.

Two sets that are similar enough differ in at most H shingles.  If all
shingles are dealt into more than H segments by a hash, the two sets must agree
entirely in some segment.  A segment that also indexes its subsets with one
shingle deleted finds partners that differ by one there, and so counts twice.
Sets are indexed by size band, since H grows with the size.

Sets that share an index entry meet under the smallest of them and are compared
exactly there, so a group of n near copies costs n rows for each such meeting
point and not n^2.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tidemark.llm.arrow import byte_slices
from tidemark.llm.columns import spare
from tidemark.llm.components import connected_components
from tidemark.session import checkpoint_root
from tidemark.workers import ship_by_value

ship_by_value(__name__)

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
_LEVELS = 16
BLOCK_SETS, BLOCK_SHINGLES = 1000, 4_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash for each run of non-blank characters, A-Z in lower case: the sum of its scrambled (place, byte) pairs."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    inside = np.flatnonzero((data != 32) & ((data < 9) | (data > 13)))
    if not len(inside):
        return np.empty(0, dtype=np.uint64)
    starts = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    lengths = np.diff(starts, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    return np.add.reduceat(_mix((place << 8 | data[inside]).astype(np.uint64) * _ODD[0] + _ODD[3]), starts)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run, one without words none."""
    h = word_hashes(text or "")
    if not len(h):
        return h
    width = min(width, len(h))
    total = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = _mix(total + h[i:len(h) - width + 1 + i])
    total.sort()
    return total[np.diff(total, prepend=~total[:1]) != 0]


def identity(shingles: np.ndarray) -> int:
    """A 64-bit name for a set, equal for equal sets."""
    return int(_mix(_mix(shingles + _ODD[1]).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def band(size: int) -> tuple[int, int]:
    """Smallest and largest set size of the band that holds ``size``."""
    low = 1
    while size >= (high := max(low + 1, low * 3 // 2)):
        low = high
    return low, high - 1


def allocation(low: int, high: int, percent: int) -> tuple[int, int, int, int]:
    """Segments for a size band: how many match exactly, how many also with one deletion, spare weight, and H.

    Exact segments count 1 and deletion segments 2; together they must exceed H, the
    most that two similar sets can differ if the smaller is in the band.  The spare
    weight makes up for segments with too few shingles to tell anything; a set with
    more of them has to be dealt again.  The split with the fewest expected index
    entries is taken, where each empty segment counts as four more for the chance
    meetings that so small segments bring.
    """
    most = (100 - percent) * (high + high * 100 // percent) // (100 + percent)
    best = None
    for n in range(max(1, (most + 2) // 2), 2 * most + 3, max(1, most // 50)):
        empty = math.exp(-low / n)
        for width in range(4):
            extra = max(n - most - 1, round(n * empty + width * math.sqrt(n * empty)))
            twice = most + 1 + extra - n
            if twice > n:
                continue
            lost = n * empty + twice * empty * (1 + low / n) if n > 1 else 1e-9
            enough = (1 + math.erf((extra + 0.5 - lost) / math.sqrt(2 * lost))) / 2  # share of sets done at once
            cost = (n + twice * low / n + 4 * n * empty) / max(enough, 1e-9)
            if best is None or cost < best[0]:
                best = cost, n - twice, twice, extra
    return *best[1:], most


class Allocations(dict):
    """Allocations by size band, worked out when first needed."""

    def __init__(self, percent: int):
        super().__init__()
        self.percent = percent

    def __missing__(self, sizes: tuple[int, int]) -> tuple[int, int, int, int]:
        value = self[sizes] = allocation(*sizes, self.percent)
        return value


def index_entries(shingles: np.ndarray, allocations: Allocations) -> np.ndarray:
    """Index entries of a set: any two different sets that are similar enough share one.

    A set with more empty segments than its spare weight is dealt again with another
    hash, level by level.  Of two similar sets, the one that is done first shares an
    entry with the other, as both were dealt at every level up to there.
    """
    out = []
    size = len(shingles)
    least = max(1, -(-size * allocations.percent // 100))
    low = size + 1
    while low > least:  # every band that can hold the smaller set of a similar pair
        low, high = band(low - 1)
        once, twice, extra, most = allocations[low, high]
        n = once + twice
        for level in range(_LEVELS if most else 0):
            seed = np.uint64((2 * (low << 8 | level) + 1) * int(_ODD[0]) % 2**64)
            h = _mix(shingles + seed)
            segment = ((h >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
            value = _mix(h ^ _ODD[2])
            count = np.bincount(segment, minlength=n)
            total = np.zeros(n, dtype=np.uint64)
            np.add.at(total, segment, value)
            label = np.arange(1, n + 1, dtype=np.uint64) * _ODD[3] + seed
            last = level == _LEVELS - 1
            out.append(_mix(total + label)[slice(None) if last else count > 0])
            if twice:
                cut = segment < twice if last else (segment < twice) & (count[segment] > 1)
                out.append(_mix((total[segment] - value + label[segment])[cut]))
            lost = (count[:twice] == 0).sum() * 2 + (count[:twice] == 1).sum() + (count[twice:] == 0).sum()
            if lost <= extra:
                break
    return np.unique(np.concatenate(out)).view(np.int64) if out else np.empty(0, dtype=np.int64)


def linked_groups(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its group under links of at least ``percent`` similarity (compared exactly)."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[which] > 1
    owner, which = owner[shared], which[shared]
    column = np.cumsum(count > 1)[which] - 1
    both = np.zeros((n, n), dtype=np.float32)
    width = 1024
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((n, min(width, int(column[b - 1]) - start + 1)), dtype=np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        both += block @ block.T
    linked = np.empty((n, n), dtype=bool)
    for i in range(0, n, 128):  # in strips, to hold no second matrix of numbers
        common = both[i:i + 128].astype(np.int64)
        linked[i:i + 128] = 100 * common >= percent * (sizes[i:i + 128, None] + sizes[None, :] - common)
    group = np.full(n, -1)
    for i in range(n):
        if group[i] < 0:
            new = np.array([i])
            while len(new):
                group[new] = i
                new = np.flatnonzero(linked[new].any(axis=0) & (group < 0))
    return group


def similar_groups(docs: DataFrame, percent: int = 80, width: int = 5, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the smallest
    id that a document reaches over links.  Documents without words link with
    nothing.  Rows with a null id take part; their own component is null unless a
    linked document has an id.  Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([identity(s) if len(s) else None for s in sets], pa.int64())],
                names=["doc_id", "body", "n_shingles", "node"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allocations = Allocations(percent)
        for batch in batches:
            for piece in byte_slices(batch, 0):
                found: dict[int, np.ndarray] = {}
                for t in piece.column(0):
                    s = shingle_set(t.as_py(), width)
                    if len(s) and (name := identity(s)) not in found:
                        found[name] = index_entries(s, allocations)
                if found:
                    names = np.fromiter(found, np.int64, len(found))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate(list(found.values()))),
                        pa.array(np.repeat(names, [len(v) for v in found.values()]))], names=["entry", "node"])

    sets = texts.mapInArrow(describe, f"doc_id {id_type}, body long, n_shingles long, node long").checkpoint()
    entries = texts.select("text").mapInArrow(index, "entry long, node long")
    host = F.min("node").over(Window.partitionBy("entry"))
    meetings = entries.withColumn("host", host).where("node <> host").select("host", "node").distinct().checkpoint()
    links = _compare(texts, sets, meetings, percent, width)
    roots = connected_components(links)

    names = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    grouped = names.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(smallest, "root").select("node", "component_id")
    return sets.join(members, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _compare(texts: DataFrame, sets: DataFrame, meetings: DataFrame, percent: int, width: int) -> DataFrame:
    """Compare all sets that meet at a host; returns links ``a``, ``b`` that connect each group found.

    A host with more sets than one task should hold has them dealt into blocks, and
    every two blocks meet in a task of their own.
    """
    known = sets.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "body")).alias("of"), F.first("n_shingles").alias("n"))
    guests = meetings.union(meetings.select("host", F.col("host").alias("node")).distinct()).join(known, "node")
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    sizes = guests.groupBy("host").agg(blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (guests.join(sizes, "host").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks = 1 or own <> other").select(
                 "host", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                 F.col("of.doc_id").alias("of_id"), F.col("of.body").alias("of_body")))
    full = (dealt.join(texts, F.col("of_id").eqNullSafe(F.col("doc_id")) & (F.col("of_body") == F.col("body")))
            .select("host", "i", "j", "node", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, group = None, {}
        a: list[int] = []
        b: list[int] = []

        def close() -> None:
            if len(group) > 1:
                names = list(group)
                first = linked_groups(list(group.values()), percent)
                for i in np.flatnonzero(first != np.arange(len(names))).tolist():
                    a.append(names[i])
                    b.append(names[first[i]])

        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
            for key, node, text in zip(keys, batch.column(3).to_pylist(), batch.column(4)):
                if key != at:
                    close()
                    at, group = key, {}
                if node not in group:
                    group[node] = shingle_set(text.as_py(), width)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
            a.clear()
            b.clear()
        close()
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return full.repartition("host", "i", "j").sortWithinPartitions("host", "i", "j").mapInArrow(compare, "a long, b long")


def keep_one(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Documents that are the first of their group, and those without an id; repeated rows of one id stay together."""
    mark = spare(docs, "_first")
    others = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(mark)).distinct()
    return docs.join(others, F.col(doc_id) == F.col(mark), "left_anti")
