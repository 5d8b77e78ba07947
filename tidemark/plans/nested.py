"""Nested JSON jobs: typed decoding and multisets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.collections import multiset_rows
from tidemark.session import read_table
from tidemark.sources.nested_json import decode_lines


def nested_json_decode(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the JSON lines that decode."""
    rows, _ = decode_lines(read_table(spark, base, "nested_lines"))
    return rows


def to_multiset(spark: SparkSession, base: str) -> DataFrame:
    """Element counts of each line's text array, one row per distinct non-null element.

    Exploded and counted by key, which stays linear in the array length (the
    map form ``functions.collections.to_multiset`` is the per-row equivalent).
    """
    rows = nested_json_decode(spark, base)
    return multiset_rows(rows, "line_no", "strings")
