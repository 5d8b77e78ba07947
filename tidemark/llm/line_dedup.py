"""Removal of lines that recur across documents, decided by hashes and returned as bitmaps.

Only hashes and positions are shuffled, never line texts.  The hashes are
range-partitioned together with the document, and sorted by document and
position, so the rows of a very common line spread over many partitions while
each document's first occurrence of a line is still seen in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.columns import BLANKS, ascii_lower, let, spare

_DOC = ("doc", "body")
_WIDEST = 1000  # so many of the commonest lines are marked by a broadcast list; any other line is rarer than 1/1000 of all


def _identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents are told apart by id and text hash, so null or repeated ids do no harm."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc"), F.xxhash64(body).alias("body"), body.alias("text"))


def repeated_line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, doc_id: str = "doc_id",
                          text: str = "text", keep_first: bool = False) -> DataFrame:
    """Which lines each document keeps when lines found in ``min_docs`` documents or more are dropped everywhere.

    With ``keep_first`` such a line stays, as often as it stands there, in the first
    of its documents by id and text hash, so no line vanishes from the whole.
    Lines are compared without blanks at their ends and with A-Z in lower case;
    lines shorter than ``min_chars`` after that always stay.  Returns ``doc``,
    ``body`` (hash of the text) and ``keep``: an array of 64-bit words, bit i of
    word w standing for line 64 w + i.  Words after the last dropped line are left
    out, as are documents that lose nothing.  A null text is one empty line;
    rows repeated with the same id and text count as one document.
    """
    lines = _identified(docs, doc_id, text).select(*_DOC, F.posexplode(F.split(ascii_lower(F.col("text")), "\n")))
    key = F.btrim("col", F.lit(BLANKS))
    hashed = (lines.select(*_DOC, "pos", key.alias("key")).where(F.char_length("key") >= min_chars)
              .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), *_DOC, "pos"))
    ranged = hashed.repartitionByRange("h1", "doc")
    in_document = Window.partitionBy("h1", "h2", *_DOC).orderBy("pos")
    firsts = ranged.withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    first = [F.min(F.struct(*_DOC)).alias("first")] if keep_first else []
    common = firsts.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n_docs"), *first).where(F.col("n_docs") >= min_docs)
    dropped = _among(hashed, common, keep_first).select(*_DOC, "pos").distinct()
    return (dropped.groupBy(*_DOC, F.expr("pos div 64").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(pos % 64 as int))")).alias("gone"))
            .groupBy(*_DOC).agg(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("bits"))).alias("some"))
            .select(*_DOC, let(F.sort_array("some"), _with_full_words).alias("keep")))


def _among(hashed: DataFrame, common: DataFrame, keep_first: bool) -> DataFrame:
    """Lines that are in ``common``, without a task that gets all rows of a very common one.

    The commonest lines are marked by a broadcast list of fixed length.  Their rows
    then go through the join with the rest under a hash of their document.
    """
    found = [F.struct(*(["first"] if keep_first else []), F.lit(True).alias("is")).alias("entry")]
    widest = common.orderBy(F.desc("n_docs"), "h1", "h2").limit(_WIDEST).select("h1", "h2", *found)
    marked = hashed.join(F.broadcast(widest.withColumnRenamed("entry", "wide")), ["h1", "h2"], "left")
    spread = marked.withColumn("h1", F.when(F.col("wide").isNull(), F.col("h1")).otherwise(F.xxhash64(*_DOC, "pos")))
    both = spread.join(common.select("h1", "h2", *found), ["h1", "h2"], "left").withColumn("entry", F.coalesce("wide", "entry"))
    both = both.where(F.col("entry").isNotNull())
    return both.where(~F.struct(*_DOC).eqNullSafe(F.col("entry.first"))) if keep_first else both


def _with_full_words(some: Column) -> Column:
    """Fill the gaps between the given words with words that keep all their lines."""
    def padded(entry: Column, i: Column) -> Column:
        previous = F.coalesce(F.get(some, i - 1).word, F.lit(-1).cast("long"))
        gap = (entry.word - previous - 1).cast("int")
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), gap), F.array(entry.bits))
    return F.flatten(F.transform(some, padded))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that ``bitmaps`` keep, joined by line feeds.

    Adds ``n_lines`` (before) and ``n_dropped``, replacing columns of these names.
    Documents without a bitmap keep their text as it is, null included.
    """
    doc, body, keep, left = (spare(docs, name) for name in ("_doc", "_body", "_keep", "_left"))
    marks = bitmaps.select(F.col("doc").alias(doc), F.col("body").alias(body), F.col("keep").alias(keep))
    same = F.col(doc_id).eqNullSafe(F.col(doc)) & (F.xxhash64(F.coalesce(F.col(text), F.lit(""))) == F.col(body))
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")

    def kept(line: Column, i: Column) -> Column:
        word = F.coalesce(F.get(keep, F.shiftright(i, 6)), F.lit(-1).cast("long"))
        return F.getbit(word, i.bitwiseAND(63)) == 1

    joined = docs.join(marks, same, "left").withColumn("n_lines", F.size(lines).cast("long"))
    return (joined.withColumn(left, F.when(F.col(keep).isNotNull(), F.filter(lines, kept)))
            .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size(left), F.lit(0)).cast("long"))
            .withColumn(text, F.when(F.col(left).isNotNull(), F.array_join(left, "\n")).otherwise(F.col(text)))
            .drop(doc, body, keep, left))
