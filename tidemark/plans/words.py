"""Word jobs over documents: flat-mapped tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.text import split_line, split_lines
from tidemark.session import read_table


def lines(docs: DataFrame) -> DataFrame:
    """One row per line: doc_id, line_no (0-based), line."""
    return docs.select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line"))


def tokens(docs: DataFrame) -> DataFrame:
    """One row per token: doc_id, line_no, pos (0-based), word."""
    ln = lines(docs)
    return ln.select("doc_id", F.col("line_no").cast("int").alias("line_no"),
                     F.posexplode(split_line(F.col("line"))).alias("pos", "word")).select(
        "doc_id", "line_no", F.col("pos").cast("int").alias("pos"), "word")


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each distinct token; partial counts are combined before the shuffle."""
    words = lines(docs).select(F.explode(split_line(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def split_words(spark: SparkSession, base: str) -> DataFrame:
    """Every token of every document line with its position."""
    return tokens(read_table(spark, base, "documents").select("doc_id", "text"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each token over all document lines (batch form)."""
    return count_words(read_table(spark, base, "documents").select("doc_id", "text"))
