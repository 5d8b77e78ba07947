"""Array, map and row constructors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def to_multiset(arr: Column | str) -> Column:
    """Array to a map from each distinct non-null element to its number of occurrences.

    Built from higher-order functions, so it runs in generated code.  Use
    ``multiset_rows`` for very long arrays, where its quadratic count is slow.
    """
    a = F.col(arr) if isinstance(arr, str) else arr
    kept = F.filter(a, lambda x: x.isNotNull())
    return F.map_from_entries(F.transform(
        F.array_distinct(kept),
        lambda x: F.struct(x.alias("key"), F.size(F.filter(kept, lambda y: y == x)).alias("value"))))


def multiset_rows(df: DataFrame, key: str, arr: str, element: str = "element", count: str = "count") -> DataFrame:
    """One row per (key, distinct non-null element) with its count, by explode and group."""
    return (df.select(key, F.explode(arr).alias(element))
            .filter(F.col(element).isNotNull())
            .groupBy(key, element).agg(F.count(F.lit(1)).cast("int").alias(count)))


def make_row(**fields: Column | str) -> Column:
    """A row value (struct) from named fields; the row itself is never null."""
    return F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])
