"""Quality filtering by a learned decision list: ordered, readable threshold rules.

Sequential covering grows one rule at a time: conditions are added while they
separate rejected from good documents best, then dropped again from the end
where held-out rows show that they do not help.  The list becomes one Spark
conditional expression, so scoring documents needs no Python.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.columns import BLANKS, let, spare, words

MEASURES = ("chars_per_word", "symbols_per_word", "capitals_per_word", "marks_per_word", "dup_line_share",
            "repeat_word_share")


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _repeated_words(w: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice, the first occurrence included."""
    def windows(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0)))
        return F.transform(starts, lambda x, i: F.struct(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("h"), i.alias("i")))

    def repeated(s: Column) -> Column:
        twin = lambda x, i: (F.get(s, i - 1).h == x.h) | (F.get(s, i + 1).h == x.h)
        return F.transform(F.filter(s, lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x.i)

    def covered(p: Column) -> Column:
        new = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda a, b: a + b)

    hashes = F.transform(w, lambda x: F.xxhash64(x))
    return let(hashes, lambda h: let(F.sort_array(windows(h)), lambda s: let(F.sort_array(repeated(s)), covered)))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts and the ratios of ``MEASURES`` for every text, replacing columns of these names.

    Words are runs without blanks; a duplicate line holds a word and equals an
    earlier line of its text.  A null text counts as empty: all values are 0.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    counts = let(words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    dup = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    w, l, capitals, marks = (spare(docs, name) for name in ("_w", "_l", "_capitals", "_marks"))
    counted = docs.withColumns({w: counts, l: dup}).withColumns({
        "n_words": F.col(w).n_words, "word_chars": F.col(w).word_chars,
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": F.col(l).dup.cast("long"), "n_repeat_words": F.col(w).n_repeat_words,
        capitals: F.regexp_count(body, F.lit(r"\p{Lu}")), marks: F.regexp_count(body, F.lit(r"[!?]"))})
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("n_words")), F.lit(0.0))
    return counted.withColumns({
        "chars_per_word": per_word("word_chars"), "symbols_per_word": per_word("n_symbols"),
        "capitals_per_word": per_word(capitals), "marks_per_word": per_word(marks),
        "dup_line_share": F.coalesce(F.try_divide(F.col("n_dup_lines").cast("double"), F.col(l).n), F.lit(0.0)),
        "repeat_word_share": per_word("n_repeat_words")}).drop(w, l, capitals, marks)


def learn_rules(rows: Sequence[Sequence[float]], bad: Sequence[bool], measures: Sequence[str] = MEASURES,
                cells: int = 48, precision: float = 0.9, max_rules: int = 12, max_conditions: int = 4) -> list[Rule]:
    """Rules that each cover mostly bad rows, best first; a row that meets none of them is good.

    Two of three rows grow rules, every third row prunes them.  Learning ends when
    the next rule falls below ``precision`` on the pruning rows or covers none.
    Ties go to the earlier measure and lower threshold, so the result is repeatable.
    """
    cuts = []
    for j in range(len(measures)):
        values = sorted({r[j] for r in rows})
        picks = sorted({values[min(len(values) - 1, i * len(values) // cells)] for i in range(cells)}) if values else []
        cuts.append([(a + b) / 2 for a, b in zip(picks, picks[1:])])
    binned = [[bisect_left(c, v) for c, v in zip(cuts, r)] for r in rows]
    grow = [i for i in range(len(rows)) if i % 3]
    prune = [i for i in range(len(rows)) if i % 3 == 0]
    meets = lambda i, c: (binned[i][c[0]] > c[2]) == c[1]
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _grow(binned, bad, grow, [len(c) for c in cuts], max_conditions)
        best = max(range(1, len(rule) + 1), default=0,
                   key=lambda n: (_worth([i for i in prune if all(meets(i, c) for c in rule[:n])], bad), -n))
        rule = rule[:best]
        held = [i for i in prune if all(meets(i, c) for c in rule)]
        if not rule or not held or sum(bad[i] for i in held) < precision * len(held):
            break
        rules.append(tuple(Condition(measures[j], above, cuts[j][k]) for j, above, k in rule))
        grow = [i for i in grow if not all(meets(i, c) for c in rule)]
        prune = [i for i in prune if not all(meets(i, c) for c in rule)]
    return rules


def _worth(covered: list[int], bad: Sequence[bool]) -> float:
    """Bad minus good rows covered, as a share of all covered."""
    hits = sum(bad[i] for i in covered)
    return (2 * hits - len(covered)) / len(covered) if covered else -1.0


def _grow(binned: list[list[int]], bad: Sequence[bool], rows: list[int], sizes: list[int],
          max_conditions: int) -> list[tuple[int, bool, int]]:
    """Add the condition with the highest information gain until only bad rows are covered or nothing gains."""
    rule: list[tuple[int, bool, int]] = []
    while len(rule) < max_conditions:
        n_bad = sum(bad[i] for i in rows)
        if not n_bad or n_bad == len(rows):
            break
        best, gain, base = None, 1e-9, math.log2(n_bad / len(rows))
        for j, size in enumerate(sizes):
            counts = [[0, 0] for _ in range(size + 1)]
            for i in rows:
                counts[binned[i][j]][bad[i]] += 1
            good = hits = 0
            for k in range(size):
                good, hits = good + counts[k][0], hits + counts[k][1]
                for above, p, n in ((False, hits, good + hits), (True, n_bad - hits, len(rows) - good - hits)):
                    if p and p * (math.log2(p / n) - base) > gain:
                        best, gain = (j, above, k), p * (math.log2(p / n) - base)
        if best is None:
            break
        rule.append(best)
        rows = [i for i in rows if (binned[i][best[0]] > best[2]) == best[1]]
    return rule


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, seed: int = 0, doc_id: str = "doc_id",
              text: str = "text", quality: str = "quality") -> list[Rule]:
    """Learn rules from at most ``sample_rows`` labelled documents (``quality`` 0 is bad), picked by a hash of their id."""
    picked = (labels.where(F.col(quality).isNotNull() & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("_id"), F.col(quality).alias("_quality"))
              .orderBy(F.xxhash64(F.lit(seed), "_id"), "_id", "_quality").limit(sample_rows))
    known = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("text")).join(
        F.broadcast(picked), F.col("_doc") == F.col("_id"))
    rows = (text_measures(known).select(F.xxhash64(F.lit(seed), "_id"), "_id", "_quality", *MEASURES).collect())
    rows.sort()
    return learn_rules([r[3:] for r in rows], [r[2] == 0 for r in rows])


def verdict(rules: Sequence[Rule]) -> Column:
    """Number of the first rule a document meets, from 1, or 0 for a good document; needs the columns of ``text_measures``."""
    out = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        meets = rule[0].column()
        for condition in rule[1:]:
            meets = meets & condition.column()
        out = F.when(meets, number).otherwise(out)
    return out


def judge(docs: DataFrame, rules: Sequence[Rule], min_words: int = 50, max_repeat: int = 50,
          text: str = "text") -> DataFrame:
    """Measure documents and add ``base_failed``, ``rule`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat``
    percent of the words repeated.  ``kept``: neither that nor any rule applies.
    """
    short = F.col("n_words") < min_words
    repeats = 100 * F.col("n_repeat_words") > max_repeat * F.col("n_words")
    return (text_measures(docs, text).withColumn("base_failed", short | repeats).withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))
