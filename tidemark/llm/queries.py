"""Jobs that apply the text operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import (byte_bpe, hilbert, html_text, jaccard_join, line_dedup, mixing, order_minhash, quality_rules,
                          reversed_search, token_counts, token_files, toxicity)
from tidemark.session import job_dir, read_table


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def documents_by_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Forty shards of equal row counts along a Hilbert curve over source, language and length."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = hilbert.hilbert_shards(rows, ["source", "lang", "n_chars"], 40, order=["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_common_lines(spark: SparkSession, base: str) -> DataFrame:
    """Drop lines found in ten documents or more; line counts and a digest of what is left."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    kept = line_dedup.keep_lines(docs, line_dedup.repeated_line_bitmaps(docs, min_docs=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def edit_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint every document and a copy whose last third is replaced by the start of the next document."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", text.alias("text"), order_minhash.order_minhash(text).alias("mark"))
    paired = order_minhash.with_next(docs, "doc_id", {"text": "next_text", "mark": "next_mark"}, tie="text")
    n_chars = F.char_length("text")
    cut = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - cut), F.substring("next_text", F.lit(1), cut))
    marked = paired.select("*", edited.alias("edited")).select("*", order_minhash.order_minhash(F.col("edited")).alias("edited_mark"))
    return marked.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("mark")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        order_minhash.likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more over five-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, base, "documents"))


def byte_bpe_round_trip(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again; digests of both."""
    definition = byte_bpe.tokenizer_from_ranks(vocabulary("byte_bpe_50k.tiktoken", folder))
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, definition, decoded=True, keep_text=False).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def evenly_mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Documents repeated or left out so that every source holds an equal share of the text, in random order."""
    return mixing.mix_sources(read_table(spark, base, "documents"))


def token_file_offsets(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write all documents as grammar-compressed token files and report each one as read back."""
    path = job_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, base, "documents"),
                                  vocabulary("byte_bpe_50k.json", folder).decode(), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge every document by fixed limits and a decision list learned from the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(docs, read_table(spark, base, "labels"))
    return quality_rules.judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(read_table(spark, base, "pages")).select("page_id", "url", "text")


def document_token_counts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model", folder))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning, to measure the scores on."""
    held_out = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    machine = toxicity.fit_machine(docs, read_table(spark, base, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, machine).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_near_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their terms."""
    return reversed_search.search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), k=10)
