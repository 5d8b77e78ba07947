"""Run a Python function over Arrow batches of a DataFrame, in slices of bounded text size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, types as T

from tidemark.workers import ship_by_value

ship_by_value(__name__)

SLICE_BYTES = 1 << 20


def byte_slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of ``column`` each, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def add_columns(df: DataFrame, column: str, new: Sequence[T.StructField],
                prepare: Callable[[], Callable[[list], Sequence[pa.Array]]], keep: bool = True) -> DataFrame:
    """Add the columns ``new``, computed from slices of ``column``; existing columns of these names are replaced.

    Without ``keep``, ``column`` itself is left out of the result and not sent back from Python.

    ``prepare`` runs once in every task (to load a vocabulary, say) and returns the
    function that maps a list of values to one Arrow array for each new column.
    """
    kept = df.drop(*[f.name for f in new if f.name.lower() != column.lower()])
    at = [c.lower() for c in kept.columns].index(column.lower())
    names = [c for i, c in enumerate(kept.columns) if keep or i != at]
    schema = T.StructType([*kept.select(*names).schema.fields, *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for piece in byte_slices(batch, at):
                made = work(piece.column(at).to_pylist())
                old = [c for i, c in enumerate(piece.columns) if keep or i != at]
                yield pa.RecordBatch.from_arrays([*old, *made], names=schema.names)

    return kept.mapInArrow(run, schema)
