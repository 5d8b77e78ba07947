"""Ranked search and hard negatives against plain-Python versions.  All texts and vectors are made up for the test."""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_texts
from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import mine_hard_negatives
from tidemark.llm.reversed_search import search, terms_of


def ranked(docs, items, k):
    """BM25 in whole numbers, one document after another."""
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    counts = [c for c in counts if c[1]]
    total = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, terms in items.items():
        scores = []
        for i, c in counts:
            length = 10 + 90 * sum(c.values()) * len(counts) // total
            gain = lambda t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1))) * (
                1_000_000_000 * c[t] // (1000 * c[t] + 8 * length))
            scores.append((-sum(gain(t) for t in terms if c[t]), i))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:k]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


def test_terms_keep_non_ascii_case():
    assert terms_of("Ab-C1 ÉÀ_x\x7f|İ") == ["ab", "c1", "ÉÀ", "x", "İ"] and terms_of(None) == []


def test_search_equals_a_scan_of_all_documents(spark):
    texts = odd_texts(5, 40)
    docs = documents(spark, texts)
    asked = {1: texts[12], 2: texts[13] + " one", 3: "one two", 5: "nowhere-to-be-found", 6: " "}
    items = spark.createDataFrame([*asked.items(), (2, "a b"), (None, "one"), (7, None)], "item_id int, text string")
    terms = {i: set(terms_of(t)) for i, t in asked.items()}
    terms[2] |= {"a", "b"}
    want = ranked([(i * 3, t) for i, t in enumerate(texts)], terms, 4)
    assert sorted(map(tuple, search(docs, items, k=4).collect())) == want
    assert sorted(map(tuple, search(docs, items, k=4, index_bytes=200).collect())) == want


def test_search_ranks_copies_by_id_and_copes_with_empty_tables(spark):
    docs = spark.createDataFrame([(i, "same words here") for i in range(300)] + [(None, "same words"), (999, "other text")],
                                 "doc_id long, text string").repartition(5)
    items = spark.createDataFrame([("q", "same")], "item_id string, text string")
    assert [(r["rank"], r.doc_id) for r in search(docs, items).orderBy("rank").collect()] == [(i + 1, i) for i in range(10)]
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0


def mined(rows, k_pos=5, k_neg=3):
    vectors = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            vectors[i] = max(vectors.get(i, (label, [])), (label, [math.floor(256 * x) for x in v]))
    out = []
    for a, (label, v) in vectors.items():
        if a % 3:
            continue
        by_score = defaultdict(list)
        for i, (other, w) in vectors.items():
            if i != a:
                by_score[other == label].append((-sum(x * y for x, y in zip(v, w)), i))
        for score, p in sorted(by_score[True])[:k_pos]:
            band = [n for n in sorted(by_score[False]) if 50 * -score <= 100 * -n[0] <= 95 * -score][:k_neg]
            out += [(a, p, r, n, -score, -s) for r, (s, n) in enumerate(band, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_full_comparison(spark):
    rng = random.Random(7)
    rows = [(i, [rng.choice([0.5, 0.25, 1.0, rng.random()]) for _ in range(4)], rng.choice("aab"), "x") for i in range(150)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5], "b", "x") for i in range(150, 190)]  # one vector many times
    rows += [(200, [1.0, None, 0.0, 0.0], "a", None), (201, [math.nan] * 4, "a", None), (202, [math.inf] * 4, "b", None),
             (203, None, "a", None), (204, [1.0] * 4, None, None), (None, [1.0] * 4, "a", None), (205, [], "a", None),
             (207, [0.9], "a", None), *rows[:5]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string, a string").repartition(4)
    rows = [tuple(r) for r in table.collect()]
    want = mined(rows)
    assert want and sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 3 == 0).collect())) == want
    small = mine_hard_negatives(table, F.col("vec_id") % 3 == 0, block_rows=20)
    assert sorted(map(tuple, small.collect())) == want


def test_large_components_stay_exact_and_empty_tables_give_nothing(spark):
    big = spark.createDataFrame([(0, [3e5, 1.0], 1), (1, [3e5, 2.0], 1), (2, [2e5, 1.0], 2)], "vec_id long, embedding array<double>, label int")
    (row,) = mine_hard_negatives(big, F.col("vec_id") == 0).collect()
    assert row.positive_score == 76_800_000 ** 2 + 256 * 512 and row.negative_score == 76_800_000 * 51_200_000 + 256 ** 2
    assert mine_hard_negatives(big.limit(0), F.lit(True)).count() == 0


def test_a_task_holds_one_pair_of_blocks(spark, monkeypatch):
    matrix = hard_negatives._matrix

    def watched(vectors, *fill):
        assert sum(b.size for b in vectors.buffers() if b) < 500_000  # what the vectors are cut from counts too
        return matrix(vectors, *fill)

    monkeypatch.setattr(hard_negatives, "_matrix", watched)
    table = spark.range(3000).selectExpr("id vec_id", "id % 3 label", "transform(sequence(1, 16), i -> rand(1)) embedding")
    assert mine_hard_negatives(table, F.col("vec_id") % 3 == 0, block_rows=100).count() > 0
