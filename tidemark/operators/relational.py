"""Relational operators: division, semi- and anti-joins, Cartesian pairs, projections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F


def divide(dividend: DataFrame, divisor: DataFrame, key: str, item: str) -> DataFrame:
    """Relational division: keys of ``dividend`` related to every ``item`` of ``divisor``.

    Distinct (key, item) pairs are left-joined to the distinct divisor items
    and the matches counted per key in one aggregation (keys without any
    match count zero); a key qualifies when its count equals the divisor
    size.  Repeats and items outside the divisor do not matter; a null key
    never qualifies; an empty divisor admits every key; a divisor holding a
    null admits none.  The divisor size and null check are scalar subqueries,
    evaluated once.
    """
    pairs = dividend.filter(F.col(key).isNotNull()).select(key, item).distinct()
    items = divisor.select(item).distinct()
    size = items.agg(F.count(F.col(item))).scalar()
    has_null = items.agg(F.coalesce(F.max(F.col(item).isNull()), F.lit(False))).scalar()
    marked = pairs.join(items.select(F.col(item), F.lit(1).alias("_hit")), item, "left")
    counted = marked.groupBy(key).agg(F.count("_hit").alias("_matched"))
    return counted.filter(~has_null & (F.col("_matched") == size)).select(key)


def semi_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``left`` with at least one match in ``right`` (IN / EXISTS)."""
    return left.join(right, on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (NOT EXISTS; nulls never match)."""
    return left.join(right, on, "left_anti")


def all_pairs(left: DataFrame, right_catalogue: DataFrame) -> DataFrame:
    """Distinct pairs of two sets: the Cartesian product of the de-duplicated sides.

    The output is the product by definition.  No broadcast is forced: the
    planner broadcasts the catalogue side when its measured size allows and
    falls back to a partitioned product otherwise.
    """
    return left.distinct().crossJoin(right_catalogue.distinct())


def project(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Named projection; constants fold at planning time."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in exprs.items()])


def map_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """One-to-one reshape: ``{new_name: old_name}`` in output order; other fields are dropped."""
    return df.select(*[F.col(old).alias(new) for new, old in mapping.items()])
