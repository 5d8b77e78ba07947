"""Fingerprints that estimate edit similarity: order MinHash over runs of words.

Every run of ``k`` words is numbered by its occurrence, so repeated runs count
separately, and hashed.  Each of 32 places spread over the range of hashes takes
the next two runs from there on, going round at the end, and hashes them in the
order in which they stand in the text.  Two texts therefore agree in a place only
if they share both runs *and* their order, however short they are.

Long words, such as lines of Chinese or encoded data, and texts of a few words
are spelled out in runs of characters, so that a small edit leaves most runs alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.llm.columns import let, lower_bound, spare, words

_BIN_BITS = 5
_FEW_WORDS, _LONG_WORD = 8, 16
_PLACE = (1 << 28) - 1  # low bits of a packed number: the run's place in the text


def _units(text: Column) -> Column:
    """Hashes of the words; of every three characters in a row where a word is long or the text has few words."""
    def spelled(word: Column) -> Column:
        return let(F.split(word, ""), lambda c: F.transform(
            F.slice(c, F.lit(1), F.greatest(F.size(c) - 2, F.lit(1))),
            lambda x, i: F.xxhash64(x, F.get(c, i + 1), F.get(c, i + 2))))

    def hashed(all_words: Column) -> Column:
        each = F.flatten(F.transform(all_words, lambda w: F.when(
            F.char_length(w) > _LONG_WORD, spelled(w)).otherwise(F.array(F.xxhash64(w)))))
        return (F.when(F.size(all_words) == 0, F.array().cast("array<bigint>"))
                .when(F.size(all_words) < _FEW_WORDS, spelled(F.array_join(all_words, " "))).otherwise(each))
    return let(words(text), hashed)


def order_minhash(text: Column, k: int = 2) -> Column:
    """Fingerprint of a text as an array of 32 numbers: place in the top bits, hash of the pair below.

    A text with a single run has one number; a null or blank text has an empty fingerprint.
    """
    def runs(h: Column) -> Column:
        long_enough = F.size(h) >= k
        starts = F.when(long_enough, F.slice(h, 1, F.size(h) - (k - 1))).otherwise(F.slice(h, 1, 1))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, k)]))

    def packed(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: h.bitwiseAND(~_PLACE).bitwiseOR(i.bitwiseAND(_PLACE)))

    def numbered(ordered: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            run = x.bitwiseAND(~_PLACE)
            repeated = F.get(ordered, i - 1).bitwiseAND(~_PLACE) == run
            nth = F.when(repeated, i - lower_bound(ordered, run)).otherwise(0)
            return F.xxhash64(run, nth).bitwiseAND(~_PLACE).bitwiseOR(x.bitwiseAND(_PLACE))
        return F.transform(ordered, one)

    def pairs(ordered: Column) -> Column:
        def pair(start: Column, x: Column, y: Column) -> Column:
            swap = y.bitwiseAND(_PLACE) < x.bitwiseAND(_PLACE)
            a, b = (c.bitwiseAND(~_PLACE) for c in (x, y))
            both = F.when(swap, F.xxhash64(b, a)).otherwise(F.xxhash64(a, b))
            return start.bitwiseOR(F.shiftrightunsigned(both, _BIN_BITS))

        def one(start: Column) -> Column:
            return let(lower_bound(ordered, start), lambda i: pair(
                start, F.get(ordered, i % F.size(ordered)), F.get(ordered, (i + 1) % F.size(ordered))))

        half = 1 << (_BIN_BITS - 1)
        starts = F.lit([i << (64 - _BIN_BITS) for i in range(-half, half)]).cast("array<bigint>")
        return F.transform(F.slice(starts, F.lit(1), F.when(F.size(ordered) > 1, 2 * half).otherwise(F.size(ordered))), one)

    return let(_units(text),
               lambda h: let(F.sort_array(packed(runs(h))),
                             lambda s: let(F.sort_array(numbered(s)), pairs)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the places filled in either fingerprint that agree, 0 to 1; 1 for two empty fingerprints."""
    def bins(f: Column) -> Column:
        return F.transform(f, lambda x: F.shiftright(x, 64 - _BIN_BITS))
    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal text, 16 digits for each number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(df: DataFrame, key: str, carry: dict[str, str], tie: str) -> DataFrame:
    """Add columns of the following row in descending order of the integer ``key``; the last row is followed by the first.

    ``carry`` maps source columns to the names of their copies.  Nulls in ``key``
    come last and ties are ordered by ``tie``.  Rows are cut into as many key
    ranges as there are shuffle partitions.  Each range also receives the first
    row of the range after it, so no range waits for another.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at, own, to, guest = (spare(df, n) for n in ("_at", "_own", "_to", "_guest"))
    keyed = df.withColumn(at, F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))))
    cuts = keyed.agg(F.percentile_approx(at, [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    cuts = F.lit(sorted(set(cuts or [])) or [0]).cast("array<bigint>")
    keyed = keyed.withColumn(own, lower_bound(cuts, F.col(at)))
    first = {r[0]: r[1] for r in keyed.groupBy(own).agg(F.max(at)).collect()}  # at most one row for each range
    order = sorted(first)
    before = dict(zip(order, order[1:] + order[:1], strict=True))
    tops = F.lit([first.get(i, 0) for i in range(max(order, default=0) + 1)]).cast("array<bigint>")
    hosts = F.lit([before.get(i, 0) for i in range(max(order, default=0) + 1)])
    visits = F.when(F.col(at) == F.get(tops, F.col(own)), F.array(
        F.struct(F.col(own).alias("to"), F.lit(False).alias("guest")),
        F.struct(F.get(hosts, F.col(own)).alias("to"), F.lit(True).alias("guest")),
    )).otherwise(F.array(F.struct(F.col(own).alias("to"), F.lit(False).alias("guest"))))
    sent = keyed.select("*", F.inline(visits)).withColumnsRenamed({"to": to, "guest": guest})
    following = Window.partitionBy(to).orderBy(guest, F.col(at).desc(), tie)
    return (sent.withColumns({new: F.lead(old).over(following) for old, new in carry.items()})
            .where(~F.col(guest)).drop(at, own, to, guest))
