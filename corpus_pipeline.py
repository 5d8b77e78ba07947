"""Prepare a training corpus from the documents table: filter, deduplicate, mix and tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import byte_bpe, jaccard_join, line_dedup, mixing, quality_rules
from tidemark.llm.columns import BLANKS
from tidemark.llm.queries import vocabulary
from tidemark.session import job_dir, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed limits and the rules learned from the labels table."""
    rules = quality_rules.fit_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.judge(docs, rules).where("kept").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines found in ten documents or more only in the first of them, and bring ``n_chars`` up to date.

    Documents that keep no text are left out: all they held stands in earlier ones.
    """
    kept = line_dedup.keep_lines(docs, line_dedup.repeated_line_bitmaps(docs, keep_first=True))
    emptied = (F.btrim("text", F.lit(BLANKS)) == "") & (F.col("n_dropped") > 0)
    return kept.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return jaccard_join.keep_one(docs, jaccard_join.similar_groups(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source holds an equal share, in random order."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them restores its text."""
    definition = byte_bpe.tokenizer_from_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    tokens = byte_bpe.encode(docs, definition, restored=True)
    return tokens.select("doc_id", "source", "lang", "n_tokens", "ids", "restored")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing and rereading the result of each."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
