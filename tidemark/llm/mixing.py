"""Mix sources to target weights by repeating each document a Poisson-distributed number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.columns import spare

_STEP = 32.0  # a larger rate is drawn in equal parts of at most this size, to keep exp(-rate) exact


def uniform(*seeds: Column) -> Column:
    """A number in [0, 1) that depends only on the given values."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / F.lit(float(1 << 53))


def poisson(rate: Column, *seeds: Column) -> Column:
    """Poisson-distributed count with mean ``rate``, by inverting the distribution at a hash of ``seeds``.

    The inversion walks up the cumulative sum until it passes the uniform number;
    160 steps take the sum for a rate of 32 to 1 in double precision.
    """
    parts = F.greatest(F.ceil(rate / _STEP), F.lit(1)).cast("int")

    def draw(part: Column) -> Column:
        mean = rate / parts
        start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.lit(0).alias("n"),
                         uniform(*seeds, part).alias("u"))

        def step(s: Column, i: Column) -> Column:
            p = s.p * mean / i
            return F.when(s.u < s["sum"], s).otherwise(
                F.struct(p.alias("p"), (s["sum"] + p).alias("sum"), (s.n + 1).alias("n"), s.u.alias("u")))

        reach = F.ceil(20 + 4.4 * mean).cast("int")
        return F.aggregate(F.sequence(F.lit(1), reach), start, step, lambda s: s.n)

    return F.aggregate(F.transform(F.sequence(F.lit(1), parts), draw), F.lit(0), lambda a, b: a + b)


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0, seed: int = 0,
                source: str = "source", text: str = "text", key: str = "doc_id",
                small_table: int = 10_000) -> DataFrame:
    """Repeat or leave out documents so that each source holds its target share of the text bytes, in random order.

    ``weights`` are relative targets by source; sources not named get none of the
    result, and without ``weights`` all sources get equal shares.  The result has
    about ``size`` times the bytes of the documents whose sources take part.  A
    document of a source with weight share w and bytes b is repeated Poisson(w x
    total / b) times on average, drawn from a hash of ``key``, text and ``seed``; so
    a rerun gives the same mix.  A null source is a source of its own, named by
    None.  A source without any text has no rate and keeps its documents once.

    The per-source rates are broadcast when there are at most ``small_table``
    sources and joined by shuffle otherwise.
    """
    spark = docs.sparkSession
    rate, name, copies, order = (spare(docs, n) for n in ("_rate", "_name", "_copies", "_order"))
    bytes_ = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    sizes = docs.groupBy(F.col(source).alias(name)).agg(F.sum(bytes_).alias("_bytes"))
    if weights is None:
        sizes = sizes.withColumn("_weight", F.when(F.col("_bytes") > 0, 1.0).otherwise(0.0))
    else:
        named = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "_source string, _weight double")
        sizes = sizes.join(F.broadcast(named), F.col(name).eqNullSafe(F.col("_source"))).drop("_source")
    totals = sizes.agg(F.sum("_bytes").alias("b"), F.sum(F.when(F.col("_bytes") > 0, F.col("_weight"))).alias("w")).first()
    share = F.col("_weight") / F.lit(totals.w or 1.0)
    rates = sizes.select(name, F.when(F.col("_bytes") > 0, share * F.lit(size * (totals.b or 0)) / F.col("_bytes")).alias(rate))
    few = rates.limit(small_table + 1).collect()
    if len(few) <= small_table:
        rates = F.broadcast(spark.createDataFrame(few, rates.schema))
    times = F.when(F.col(rate).isNull(), 1).otherwise(poisson(F.col(rate), F.lit(seed), F.col(key), F.xxhash64(text)))
    mixed = (docs.join(rates, F.col(source).eqNullSafe(F.col(name))).withColumn(copies, times)
             .where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
             .withColumn(order, F.xxhash64(F.lit(seed), F.col(key), F.col(copies), F.xxhash64(text))))
    return mixed.repartition(order).sortWithinPartitions(order).drop(rate, name, copies, order)
