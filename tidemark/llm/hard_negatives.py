"""Hard negatives: for an anchor and a positive, the best-scoring rows of other labels within a band below the positive.

An anchor's positives each ask for a band of scores, and the bands overlap.  Their upper
limits cut the scores into disjoint slots.  Every task keeps the best few rows of each slot,
these are merged, and the answer for a band is read from its own slot and the lower ones,
best first.

Anchors and rows are dealt into blocks, and every block of anchors meets every block of rows.
A task holds one pair of blocks at a time, so its memory depends on the block size only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.session import job_dir
from tidemark.workers import ship_by_value

ship_by_value(__name__)

BLOCK_ROWS = 4096
_FIRST_ROWS, _MOST_ROWS = 64, 1024


def usable_rows(rows: DataFrame, anchor: Column, row_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id, label, anchor, v`` of the rows that can take part; components become whole multiples of 1/``scale``."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(row_id).cast("long").alias("id"), F.col(label).alias("label"),
                    F.coalesce(anchor, F.lit(False)).alias("anchor"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def _matrix(vectors: pa.ListArray, fill: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.full((len(vectors), lengths.max(initial=0)), fill, dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, as floating point numbers where these can hold them."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
    return a.astype(kind) @ b.T.astype(kind)


def _best(found: list[np.ndarray], k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The ``k`` highest scores of each anchor and slot, equal ones by smaller id, and the place of each from 0.

    Columns: anchor, slot, score, id.
    """
    anchor, slot, score, row = found
    order = np.lexsort((row, -score, slot, anchor))
    anchor, slot, score, row = (c[order] for c in found)
    new = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(slot) != 0)])[:len(anchor)]
    at = np.arange(len(anchor))
    place = at - np.maximum.accumulate(np.where(new, at, 0))
    keep = place < k
    return [c[keep] for c in (anchor, slot, score, row)], place[keep]


def _best_of_blocks(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> list[np.ndarray]:
    """Anchor ids, slots, scores and row ids of the ``k`` best rows in each slot of each anchor.

    Rows come in order of id, a few at first.  Once an anchor's lowest slot is full, only scores above its last one count.
    """
    rows = rows.sort_by("id")
    column = lambda table, name: table.column(name).combine_chunks()
    ids, row_ids = (column(t, "id").to_numpy() for t in (anchors, rows))
    labels, _ = pd.factorize(np.concatenate([column(t, "label").to_numpy(zero_copy_only=False) for t in (anchors, rows)]))
    labels, row_labels = labels[:len(ids), None], labels[len(ids):]
    a, b = (_matrix(column(t, "v")) for t in (anchors, rows))
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    limits = _matrix(column(anchors, "limits"), np.iinfo(np.int64).min)
    lowest = column(anchors, "limits").value_lengths().to_numpy() - 1
    above = column(anchors, "above").to_numpy().copy()
    best = [np.empty(0, dtype=np.int64)] * 4
    start, step = 0, _FIRST_ROWS
    while start < len(row_ids):
        part = slice(start, start + step)
        score = _products(a, b[part])
        bound = above if score.dtype == np.int64 else np.clip(above, -2 ** 53, 2 ** 53).astype(np.float64)
        if score.dtype == np.float32:
            bound = np.clip(bound, -2 ** 24, 2 ** 24).astype(np.float32)
        at, row = np.nonzero((score > bound[:, None]) & ((labels == row_labels[part]) == same_label))
        score, row = score[at, row].astype(np.int64), row_ids[part][row]
        slot = (limits[at] >= score[:, None]).sum(axis=1) - 1
        fits = (slot >= 0) & (row != ids[at])
        best, place = _best([np.concatenate([x, y[fits]]) for x, y in zip(best, (at, slot, score, row))], k)
        last = (place == k - 1) & (best[1] == lowest[best[0]])
        above[best[0][last]] = best[2][last]
        start, step = start + step, min(2 * step, _MOST_ROWS)
    return [ids[best[0]], *best[1:]]


def best_per_slot(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, blocks: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows, of the same label or of other ones, in each slot of each anchor: ``anchor, slot, score, id``.

    Slot i of an anchor ends at the i-th of its descending ``limits`` and begins above the next one;
    scores up to ``above`` are left out.  ``blocks`` are the numbers of blocks of anchors and of rows.
    """
    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        return pa.table(_best_of_blocks(some, others, k, same_label), names=["anchor", "slot", "score", "id"])

    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("id", "label", "v", "limits", "above", own(blocks[0]).alias("a"), every(blocks[1]).alias("b"))
    right = rows.select("id", "label", "v", own(blocks[1]).alias("b"), every(blocks[0]).alias("a"))
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return (left.groupBy("a", "b").cogroup(right.groupBy("a", "b"))
            .applyInArrow(run, "anchor long, slot long, score long, id long")
            .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank"))


def mine_hard_negatives(rows: DataFrame, anchor: Column, row_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 3, lower: int = 50, upper: int = 95,
                        scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label: its ``negatives`` best rows of other
    labels that score from ``lower`` to ``upper`` percent of the positive.

    Scores are inner products of components rounded down to 1/``scale``, whole numbers that must
    fit 64 bits; equal scores rank by smaller id.  ``anchor`` picks the anchors among ``rows``.
    Result: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``row_id`` must be an integer column.  Rows with a null id, label or vector, or with a null or
    non-finite component, take no part; of rows that share an id the largest (label, then
    vector) does; shorter vectors count as filled up with zeros.  Anchors without positives, and
    positives without negatives in their band, give no row.
    """
    spark = rows.sparkSession
    path = job_dir(spark, "vectors")
    (usable_rows(rows, anchor, row_id, vector, label, scale).groupBy("id").agg(F.max(F.struct("label", "anchor", "v")).alias("r"))
     .select("id", "r.*").write.parquet(path))
    usable = spark.read.parquet(path)
    anchors = spark.read.parquet(path).where("anchor")
    n_rows, n_anchors = usable.count(), anchors.count()
    anchor_blocks = n_anchors // block_rows + 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) // anchor_blocks
    blocks = anchor_blocks, max(n_rows // (4 * block_rows), min(tasks, n_rows // _MOST_ROWS)) + 1

    whole = anchors.withColumn("limits", F.array(F.lit(2 ** 63 - 1))).withColumn("above", F.lit(-2 ** 63))
    best = best_per_slot(whole, usable, positives, True, blocks).groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("found"))
    best_path = job_dir(spark, "positives")
    best.select("anchor", F.transform("found", lambda p: F.struct(p.id.alias("id"), (-p.below).alias("score")))
                .alias("positives")).write.parquet(best_path)
    best = spark.read.parquet(best_path)

    # Slot i holds the scores above the next positive's upper limit and up to that of positive i.
    percent = lambda score, n: ((score * n - F.pmod(score * n, F.lit(100))) / 100).cast("long")
    limited = anchors.join(best.select(
        F.col("anchor").alias("id"), F.transform("positives", lambda p: percent(p.score, upper)).alias("limits"),
        (F.array_min(F.transform("positives", lambda p: percent(p.score, lower))) - 1).alias("above")), "id")

    slots = best_per_slot(limited, usable, negatives, False, blocks).groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id", "slot"))).alias("tops"))
    found = best.join(slots, "anchor").select("anchor", "tops", F.posexplode("positives").alias("i", "p"))
    # In order of score, a band's rows are those of its slot and of all lower ones, down to its lower limit.
    band = F.filter("tops", lambda t: (t.slot >= F.col("i")) & (-t.below * 100 >= F.col("p.score") * lower))
    return (found.select("anchor", "p", F.posexplode(F.slice(band, 1, negatives)).alias("at", "n"))
            .select(F.col("anchor").alias("anchor_id"), F.col("p.id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
                    F.col("n.id").alias("negative_id"), F.col("p.score").alias("positive_score"),
                    (-F.col("n.below")).alias("negative_score")))
