"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single terms.  The machine also gives every
term a short vector, and each pair of terms in a text adds the product of their
vectors, so an insult next to the mention of a group can weigh more than both alone.

Terms are the lower-case words of a text and their first three to seven letters;
each is hashed into one of ``BINS`` bins and counts once in a text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tidemark.llm.arrow import add_columns
from tidemark.session import job_dir
from tidemark.workers import ship_by_value

ship_by_value(__name__)

BINS = 1 << 20
_WORD = re.compile(r"\w+")
_KNOWN_WORDS = 200_000


@dataclass
class Machine:
    bias: float           # log-odds of a text without known terms
    bins: np.ndarray      # bins that have weights
    linear: np.ndarray    # one weight for each
    vectors: np.ndarray   # one vector for each

    def probability(self, terms: np.ndarray) -> float:
        """Probability that a text with these terms (positions in ``bins``) is toxic."""
        v = self.vectors[terms]
        pairs = 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        return float(_sigmoid(self.bias + self.linear[terms].sum() + pairs))


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class TermReader:
    """Finds the terms of texts, either as bins or, given ``places``, as the place of each bin that has one."""

    def __init__(self, places: dict[int, int] | None = None):
        self.places = places
        self.known: dict[str, tuple[int, ...]] = {}

    def _terms(self, word: str) -> tuple[int, ...]:
        stems = [f"{word[:n]}-" for n in range(3, min(len(word), 8))]
        bins = {zlib.crc32(t.encode()) % BINS for t in (word, *stems)}
        return tuple(bins) if self.places is None else tuple(self.places[b] for b in bins if b in self.places)

    def read(self, text: str | None) -> np.ndarray:
        words = set(_WORD.findall((text or "").lower()))
        if len(self.known) > _KNOWN_WORDS:
            self.known = {}
        self.known.update((w, self._terms(w)) for w in words.difference(self.known))
        return np.array(sorted(set().union(*map(self.known.__getitem__, words))), dtype="<i4")


def train(texts: list[np.ndarray], toxic: np.ndarray, n_terms: int, size: int = 4, epochs: int = 12, rate: float = 0.1,
          shrink: float = 1e-4, batch: int = 128) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors fitted by gradient descent with a step width of its own for every weight (AdaGrad).

    ``texts`` holds the terms of each text, numbered from 0 to ``n_terms``.  The result
    depends on the input only: the random start and the order of the texts are fixed.
    """
    rng = np.random.default_rng(0)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias, linear, vectors = float(np.log(share / (1 - share))), np.zeros(n_terms), rng.normal(0, 0.02, (n_terms, size))
    seen_bias, seen_linear, seen_vectors = 0.01, np.full(n_terms, 0.01), np.full((n_terms, size), 0.01)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for some in np.split(order, range(batch, len(order), batch)):
            terms = np.concatenate([texts[i] for i in some])
            text = np.repeat(np.arange(len(some)), [len(texts[i]) for i in some])
            add = lambda values: np.bincount(text, values, len(some))
            v = vectors[terms]
            sums = np.stack([add(column) for column in v.T], axis=1)
            z = bias + add(linear[terms]) + 0.5 * ((sums ** 2).sum(axis=1) - add((v ** 2).sum(axis=1)))
            error = (_sigmoid(z) - toxic[some]) / len(some)
            used, at = np.unique(terms, return_inverse=True)
            step = np.bincount(at, error[text], len(used)) + shrink * linear[used]
            seen_linear[used] += step ** 2
            linear[used] -= rate * step / np.sqrt(seen_linear[used])
            each = error[text][:, None] * (sums[text] - v)
            step = np.stack([np.bincount(at, column, len(used)) for column in each.T], axis=1) + shrink * vectors[used]
            seen_vectors[used] += step ** 2
            vectors[used] -= rate * step / np.sqrt(seen_vectors[used])
            seen_bias += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(seen_bias)
    return float(bias), linear, vectors


def fit_machine(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                most: int = 50_000, least: int = 3, association: float = 12.0) -> Machine:
    """Learn from labelled documents (1 toxic, 0 not).

    At most ``most`` labelled ids take part, chosen by a hash of the id; the bound keeps the
    training set small enough for one machine.  Terms get weights if ``least`` of these
    documents hold them and their chi-squared association with the label is at least
    ``association``.  Null ids, null labels and labels of unknown documents are left out; an id
    labelled twice is toxic if any label says so.  Without labels every text scores 0.5.
    """
    spark = docs.sparkSession
    marked = (labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.max(F.col(toxic).cast("int")).alias("_toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(most))
    chosen = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
              .join(F.broadcast(marked), "_id"))  # at most ``most`` rows of two numbers

    def prepare() -> Callable[[list], list[pa.Array]]:
        reader = TermReader()
        return lambda texts: [pa.array([reader.read(t).tobytes() for t in texts], pa.binary())]

    path = job_dir(spark, "toxicity_terms")
    add_columns(chosen, "_text", [T.StructField("_terms", T.BinaryType())], prepare, keep=False).write.parquet(path)
    examples = spark.read.parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BINS), dtype=np.int64)
        for batch in batches:
            for terms, label in zip(batch.column("_terms").to_pylist(), batch.column("_toxic").to_pylist()):
                found[int(label > 0), np.frombuffer(terms, "<i4")] += 1
        held = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, found[0, held], found[1, held])],
                                         names=["bin", "clean", "toxic"])

    n, n_toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum((F.col("_toxic") > 0).cast("int")), F.lit(0))).first()
    if not n:
        return Machine(0.0, np.empty(0, dtype=np.int64), np.empty(0), np.empty((0, 1)))
    holders, share = F.col("clean") + F.col("toxic"), n_toxic / n
    spread = holders * share * (1 - share) * (1 - holders / n)
    strong = (F.col("toxic") - holders * share) ** 2 >= association * spread
    rows = (examples.mapInArrow(count, "bin long, clean long, toxic long").groupBy("bin")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((holders >= least) & (holders < n) & strong).select("bin").collect())  # at most one row for each bin
    bins = np.array(sorted(r.bin for r in rows), dtype=np.int64)

    def known_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.flatnonzero(np.isin(bins, np.frombuffer(t, "<i4"))).astype("<i4").tobytes()
                    for t in batch.column("_terms").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_toxic"), pa.array(held, pa.binary())],
                                             names=["_id", "_toxic", "_terms"])

    examples = examples.mapInArrow(known_only, examples.select("_id", "_toxic", "_terms").schema)
    sample = sorted(examples.collect(), key=lambda r: (r._id, r._terms))
    fitted = train([np.frombuffer(r._terms, "<i4") for r in sample], np.array([float(r._toxic > 0) for r in sample]), len(bins))
    return Machine(fitted[0], bins, *fitted[1:])


def score_toxicity(docs: DataFrame, machine: Machine, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``: the probability from 0 to 1 that each whole text is toxic.

    A null or empty text, or one without known terms, gets the share of toxic texts
    that the machine has learned as its starting point.  An existing column ``out`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast((machine.bias, machine.bins, machine.linear, machine.vectors))

    def prepare() -> Callable[[list], list[pa.Array]]:
        model = Machine(*sent.value)
        reader = TermReader({int(b): i for i, b in enumerate(model.bins)})
        return lambda texts: [pa.array([model.probability(reader.read(t)) for t in texts], pa.float64())]

    return add_columns(docs, text, [T.StructField(out, T.DoubleType())], prepare)
