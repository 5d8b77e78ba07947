"""Keyed per-row operators on streams, with one small state per key.

Rows reach a stateful function in micro-batches and unordered within a
batch, so each function sorts the key's rows of the batch by the order
columns before applying them to the state; order across batches is the
source's (arrival order).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.timeseries import SDT_SCHEMA, SERIES, Door
from tidemark.workers import ship_by_value

ship_by_value(__name__)

_COUNTERS = T.StructType([T.StructField("total", T.LongType()), T.StructField("count", T.LongType())])


def _with_field(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(name, T.LongType())])


def running_per_key(stream: DataFrame, key: str, value: str, order: Sequence[str],
                    total: str | None = "running_total", seq: str | None = None) -> DataFrame:
    """Streaming running total and/or zero-based sequence per key; one output row per input row."""
    out_schema = stream.schema
    if total:
        out_schema = _with_field(out_schema, total)
    if seq:
        out_schema = _with_field(out_schema, seq)
    order = list(order)

    def step(k, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        run_total, run_count = state.get if state.exists else (0, 0)
        batch = pd.concat(list(pdfs), ignore_index=True).sort_values(order, kind="stable")
        if total:
            batch[total] = run_total + batch[value].astype("int64").cumsum()
        if seq:
            batch[seq] = run_count + pd.Series(range(len(batch)), index=batch.index, dtype="int64")
        state.update((int(run_total + batch[value].sum()), int(run_count + len(batch))))
        yield batch

    return stream.groupBy(key).applyInPandasWithState(step, out_schema, _COUNTERS, "append",
                                                      GroupStateTimeout.NoTimeout)


def repeats(stream: DataFrame, identity: Sequence[str], order: Sequence[str],
            occurrence: str = "occurrence", expire_after_ms: int | None = None) -> DataFrame:
    """Streaming repeat detector: second and later occurrences of each record identity.

    The state per identity is its count of occurrences; with
    ``expire_after_ms`` an identity unseen for that long is forgotten.
    """
    out_schema = _with_field(stream.schema, occurrence)
    order = list(order)
    timeout = GroupStateTimeout.ProcessingTimeTimeout if expire_after_ms else GroupStateTimeout.NoTimeout
    state_schema = T.StructType([T.StructField("count", T.LongType())])

    def step(k, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        (seen,) = state.get if state.exists else (0,)
        batch = pd.concat(list(pdfs), ignore_index=True).sort_values(order, kind="stable")
        batch[occurrence] = seen + 1 + pd.Series(range(len(batch)), index=batch.index, dtype="int64")
        state.update((int(seen + len(batch)),))
        if expire_after_ms:
            state.setTimeoutDuration(expire_after_ms)
        yield batch[batch[occurrence] >= 2]

    return stream.groupBy(*identity).applyInPandasWithState(step, out_schema, state_schema, "append", timeout)


def keyed_alerts(stream: DataFrame, key: str = "account_id") -> DataFrame:
    """Streaming alert skeleton: one alert per row, keyed by account.

    The state holds the account's number of alerts, the place where a real
    rule keeps its per-account memory.
    """
    out_schema = T.StructType([stream.schema[key]])
    state_schema = T.StructType([T.StructField("alerts", T.LongType())])

    def step(k, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (alerts,) = state.get if state.exists else (0,)
        for pdf in pdfs:
            alerts += len(pdf)
            yield pdf[[key]]
        state.update((int(alerts),))

    return stream.groupBy(key).applyInPandasWithState(step, out_schema, state_schema, "append",
                                                      GroupStateTimeout.NoTimeout)


def compress_series(stream: DataFrame, dev: float = 0.01, min_gap: int = 2, max_gap: int = 10) -> DataFrame:
    """Streaming swinging-door compression of device points (``device, measurement, time, value``).

    The state of a series is seven numbers.  The newest point of a series is sent on once a later
    one shows that it must be kept.  Points must arrive in time order, apart from the order within a micro-batch; one
    at or before the newest point is dropped.
    """
    numbers = [("anchor_time", T.LongType()), ("anchor", T.DoubleType()), ("low", T.DoubleType()), ("high", T.DoubleType()),
               ("last_time", T.LongType()), ("last", T.DoubleType()), ("kept", T.BooleanType())]

    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        door = Door(dev, min_gap, max_gap, tuple(state.get) if state.exists else None)
        batch = pd.concat(list(pdfs), ignore_index=True).sort_values("time").drop_duplicates("time")
        if door.state:
            batch = batch[batch["time"] > door.state[4]]
        kept = door.feed(batch["time"].tolist(), batch["value"].tolist())
        if door.state:
            state.update(door.state)
        yield pd.DataFrame([(*key, *p) for p in kept], columns=SDT_SCHEMA.names)

    return stream.where("value is not null").groupBy(*SERIES).applyInPandasWithState(
        step, SDT_SCHEMA, T.StructType([T.StructField(*n) for n in numbers]), "append", GroupStateTimeout.NoTimeout)
