"""Line removal and near-duplicate groups against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import documents, odd_texts, sentence
from tidemark.llm import jaccard_join as jj
from tidemark.llm import line_dedup, quality_rules
from tidemark.llm.components import connected_components

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_common_lines_leave_every_document(spark):
    texts = odd_texts(2, 50)
    texts += ["\n".join(["É", "x", "é"] * 50 + ["Shared line"] + ["y"] * 90)] * 3
    docs = documents(spark, texts)
    seen = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if key := line.strip(BLANKS).translate(LOWER):
                seen[key].add(i)
    want = []
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        left = [x for x in lines if len(seen[x.strip(BLANKS).translate(LOWER)]) < 10]
        want.append((i * 3, len(lines), len(lines) - len(left), "\n".join(left)))
    got = line_dedup.keep_lines(docs, line_dedup.repeated_line_bitmaps(docs, min_docs=10))
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in got.collect()) == want
    assert sum(w[2] for w in want) > 20
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]


def test_line_removal_with_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, "same\nown"), (None, "same\nother"), (1, "same"), (1, "same"), (1, "same\nmore")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_dedup.keep_lines(docs, line_dedup.repeated_line_bitmaps(docs, min_docs=4))
    assert Counter(r.text for r in got.collect()) == Counter(["own", "other", "", "", "more"])
    assert line_dedup.keep_lines(docs.limit(0), line_dedup.repeated_line_bitmaps(docs.limit(0))).count() == 0


def test_common_lines_stay_in_their_first_document(spark):
    rows = [(i, f"Shared\nown {i}\nshared ") for i in (7, 3, 5)] + [(None, "late"), (None, "Late\nmore"), (9, "late")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_dedup.keep_lines(docs, line_dedup.repeated_line_bitmaps(docs, min_docs=3, keep_first=True)).collect()
    assert {r.doc_id: r.text for r in got if r.doc_id} == {3: "Shared\nown 3\nshared ", 5: "own 5", 7: "own 7", 9: ""}
    assert sorted(r.text for r in got if not r.doc_id) in (["", "Late\nmore"], ["late", "more"])


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected_groups(ids, texts, percent=80):
    sets = [shingles(t) for t in texts]
    root = {i: i for i in range(len(ids))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in combinations(range(len(ids)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    smallest = defaultdict(list)
    for i in range(len(ids)):
        smallest[find(i)].append(ids[i])
    return sorted((ids[i], len(sets[i]), min(smallest[find(i)])) for i in range(len(ids)))


def family(rng, size, words, edits):
    """Copies of one text with up to ``edits`` words replaced, so that many pairs lie near the threshold."""
    base = sentence(rng, words).split()
    out = []
    for _ in range(size):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(len(copy))] = sentence(rng, 1)
        out.append(" ".join(copy))
    return out


def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jj, "BLOCK_SETS", 20)  # so that the larger families are dealt into blocks
    rng = random.Random(5)
    texts = odd_texts(3, 60)
    for size, words, edits in ((70, 90, 4), (40, 30, 2), (40, 12, 1), (60, 400, 16), (30, 9, 1)):
        texts += family(rng, size, words, edits)
    docs = documents(spark, texts)
    got = sorted(map(tuple, jj.similar_groups(docs).collect()))
    want = expected_groups([i * 3 for i in range(len(texts))], texts)
    assert got == want
    kept = {r.doc_id for r in jj.keep_one(docs, jj.similar_groups(docs)).collect()}
    assert kept == {c for _, _, c in want}


def test_groups_with_null_ids_repeated_rows_and_no_rows(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    rows = [(None, text), (5, text + " end"), (5, text + " end"), (7, None), (None, None), (None, "alone in the world today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, jj.similar_groups(docs).collect()))
    assert got == Counter([(None, 22, 5), (5, 23, 5), (5, 23, 5), (7, 0, 7), (None, 0, None), (None, 1, None)])
    assert jj.similar_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [4, 5, 7, 8, 9, 12, 13, 18, 19, 40, 101, 400])
def test_similar_sets_always_share_an_index_entry(size):
    """Pairs at the very edge of similarity: only added, only removed, and exchanged elements."""
    rng = np.random.default_rng(size)
    allocations = jj.Allocations(80)
    for trial in range(300):
        a = rng.integers(0, 2**63, size, dtype=np.uint64)
        swap = trial % 3
        if swap == 0:
            b = np.concatenate([a, rng.integers(0, 2**63, size * 100 // 80 - size, dtype=np.uint64)])
        elif swap == 1:
            b = a[:-(-size * 80 // 100)]
        else:
            k = size // 9  # k exchanged elements: (size - k) / (size + k) >= 0.8
            b = np.concatenate([a[k:], rng.integers(0, 2**63, k, dtype=np.uint64)])
        both = np.intersect1d(a, b).size
        assert 100 * both >= 80 * (len(a) + len(b) - both)
        if both == len(a) == len(b):
            continue
        assert np.intersect1d(jj.index_entries(np.unique(a), allocations), jj.index_entries(np.unique(b), allocations)).size


@pytest.mark.parametrize("percent", [30, 50, 65])
def test_subsets_share_an_index_entry_at_low_thresholds(percent):
    allocations = jj.Allocations(percent)
    a = np.unique(np.random.default_rng(percent).integers(0, 2**63, 100, dtype=np.uint64))
    whole = jj.index_entries(a, allocations)
    for size in range(percent, 100):
        assert np.intersect1d(whole, jj.index_entries(a[:size], allocations)).size, size


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 140)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    rng = random.Random(0)
    edges = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in chain + star + ring] + [(3, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, **{i: 200 for i in range(200, 209)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_working_columns_do_not_clash(spark):
    names = {"shard": "_doc", "lang": "_left", "source": "_w", "n_chars": "_keep"}
    plain = documents(spark, odd_texts(8, 20))
    docs = plain.withColumnsRenamed(names)
    for run in (lambda d: line_dedup.keep_lines(d, line_dedup.repeated_line_bitmaps(d, min_docs=3)), quality_rules.text_measures):
        assert sorted(map(str, map(tuple, run(docs).collect()))) == sorted(map(str, map(tuple, run(plain).collect())))
        assert set(names.values()) <= set(run(docs).columns)
