"""Sharding, fingerprints, mixing and quality rules against brute force and known properties."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_texts, sentence
from tidemark.llm import hilbert, mixing, order_minhash as om, quality_rules as qr


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    cells = np.array(np.meshgrid(*[range(2**bits)] * dims)).reshape(dims, -1)
    index = hilbert.curve_index(list(cells), bits)
    assert sorted(index) == list(range(2 ** (bits * dims)))
    walk = cells[:, np.argsort(index)]
    assert (np.abs(np.diff(walk, axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_gapless_and_prunable(spark):
    rows = [(i, f"host{i % 17}", random.Random(i).randrange(1000) if i % 9 else None, 0) for i in range(3000)]
    df = spark.createDataFrame(rows + rows[:50], "id long, host string, size int, slot int")
    placed = hilbert.hilbert_shards(df, ["host", "size"], 16, order=["id"], salts=3).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16)) and len(placed) == 3050
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    hosts = Counter(h for h, _ in {(r.host, r.shard) for r in placed})
    assert sum(hosts.values()) / len(hosts) < 8  # shards that a filter on one host has to read, of 16
    sizes = [max(r.size or 0 for r in placed if r.shard == s) - min(r.size or 0 for r in placed if r.shard == s) for s in slots]
    assert sum(sizes) / len(sizes) < 700  # of a range of 1000
    assert hilbert.hilbert_shards(df.limit(0), ["host", "size"], 16, order=["id"]).count() == 0
    few = hilbert.hilbert_shards(df.limit(3), ["host", "size"], 16, order=["id"]).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}


def test_written_shards_hold_their_rows_in_order(spark, tmp_path):
    df = spark.range(100).select("id", (F.col("id") % 7).alias("k"))
    hilbert.write_shards(hilbert.hilbert_shards(df, ["k"], 4, order=["id"]), str(tmp_path / "s"))
    back = spark.read.parquet(str(tmp_path / "s"))
    assert back.count() == 100 and back.where("shard = 2").agg(F.max("slot")).first()[0] == 24


def runs(text, k=2):
    w = text.split()
    seen, out = Counter(), []
    for i in range(max(1, len(w) - k + 1) if w else 0):
        run = tuple(w[i:i + k])
        out.append((run, seen[run]))
        seen[run] += 1
    return set(out)


def test_fingerprints_follow_shared_runs_and_their_order(spark):
    rng = random.Random(3)
    base = [sentence(rng, 200).split() for _ in range(60)]
    half = [b[:100] + sentence(rng, 100).split() for b in base]
    turned = [b[100:] + b[:100] for b in base]
    pairs = [(" ".join(a), " ".join(b), kind) for kind, other in (("half", half), ("turned", turned), ("next", base[1:] + base[:1]),
                                                                ("same", base)) for a, b in zip(base, other)]
    df = spark.createDataFrame(pairs, "a string, b string, kind string")
    near = df.select("kind", om.likeness(om.order_minhash(F.col("a")), om.order_minhash(F.col("b"))).alias("x"))
    mean = {r.kind: r.x for r in near.groupBy("kind").agg(F.avg("x").alias("x")).collect()}
    assert mean["same"] == 1 and mean["next"] < 0.02
    jaccard = np.mean([len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for a, b, kind in pairs if kind == "half"])
    assert abs(mean["half"] - jaccard**2) < 0.04  # both smallest runs of a bin are shared
    assert 0.35 < mean["turned"] < 0.65  # all runs are shared, but half of the pairs change their order


def test_small_edits_of_short_and_unbroken_texts_stay_near(spark):
    rng = random.Random(4)
    unbroken = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(400))
    pairs = [("international organisation", "international organisations"), (unbroken, unbroken[:200] + "x" + unbroken[200:])]
    df = spark.createDataFrame(pairs, "a string, b string")
    near = df.select(om.likeness(om.order_minhash(F.col("a")), om.order_minhash(F.col("b"))).alias("x")).collect()
    assert all(r.x > 0.5 for r in near)


def test_order_counts_in_short_texts(spark):
    rng = random.Random(5)
    pairs = [(" ".join(b), " ".join(b[14:] + b[:14])) for b in (sentence(rng, 28).split() for _ in range(200))]
    df = spark.createDataFrame(pairs, "a string, b string")
    mean = df.agg(F.avg(om.likeness(om.order_minhash(F.col("a")), om.order_minhash(F.col("b"))))).first()[0]
    assert 0.3 < mean < 0.6  # nearly all runs are shared, but half of the pairs change their order


def test_repeated_runs_count_by_occurrence(spark):
    texts = ["a b " * 500, "a b " * 250, "", None, "one"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(om.order_minhash(F.col("t")).alias("m"))
    long_, short, empty, null, one = [r.m for r in df.collect()]
    assert len(long_) == 32 and long_ != short and set(long_) & set(short)
    assert empty == null == [] and len(one) == 1


def test_next_row_in_descending_order_wraps_around(spark):
    rows = [(i * 7 % 101, f"t{i}") for i in range(101)] + [(None, "no id")]
    df = spark.createDataFrame(rows, "id long, t string").repartition(5)
    got = {r.t: r.after for r in om.with_next(df, "id", {"t": "after"}, tie="t").collect()}
    order = [t for _, t in sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)]
    assert got == dict(zip(order, order[1:] + order[:1]))
    assert [r.after for r in om.with_next(df.where("t = 't8'"), "id", {"t": "after"}, tie="t").collect()] == ["t8"]
    assert om.with_next(df.limit(0), "id", {"t": "after"}, tie="t").count() == 0


@pytest.mark.parametrize("rate", [0.2, 1.0, 7.5, 100.0])
def test_poisson_counts_have_the_mean_and_variance_of_their_rate(spark, rate):
    n = 20_000
    drawn = spark.range(n).select(mixing.poisson(F.lit(rate), F.col("id")).alias("k"))
    mean, variance = drawn.agg(F.avg("k"), F.variance("k")).first()
    assert abs(mean - rate) < 5 * (rate / n) ** 0.5
    assert abs(variance / rate - 1) < 0.12
    assert drawn.agg(F.sum("k")).first() == drawn.agg(F.sum("k")).first()


@pytest.mark.parametrize("small_table", [10_000, 0])
def test_sources_reach_their_weights(spark, small_table):
    rows = [(i, "word " * 20, "big" if i % 10 else [None, "small"][i % 20 // 10], i) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _rate long")
    even = mixing.mix_sources(docs, small_table=small_table)
    assert even.columns == docs.columns
    share = {r.source: r.n for r in even.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert all(abs(n / 2000 - 1) < 0.15 for n in share.values()) and len(share) == 3
    named = mixing.mix_sources(docs, {"big": 3, "small": 1}, small_table=small_table)
    share = {r.source: r.n for r in named.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert set(share) == {"big", "small"} and abs(share["big"] / share["small"] / 3 - 1) < 0.15


def test_mixing_odd_documents(spark):
    docs = documents(spark, odd_texts(7, 20), repeat=5)
    assert mixing.mix_sources(docs).count() > 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, None, "s")], "doc_id long, text string, source string")
    assert mixing.mix_sources(blank).count() == 1


def measured(text):
    """The counts by their definitions, one text at a time."""
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = defaultdict(list)
    for i in range(len(w) - 2):
        windows[tuple(w[i:i + 3])].append(i)
    repeated = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_text_measures_match_their_definitions(spark):
    texts = odd_texts(8, 60) + ["a b c " * 40, "x\nx\n x\n\n\nx|#", "a a a a", "a a a", "a b c x a b c d"]
    got = qr.text_measures(documents(spark, texts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *qr.MEASURES).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i * 3: measured(t) for i, t in enumerate(texts)}
    assert all(v is not None for r in got for v in r)


def test_rules_find_planted_faults_on_held_out_rows(spark):
    """Junk made for the test: symbol-ridden texts, and long words all in capitals."""
    rng = random.Random(9)
    rows = []
    for i in range(1200):
        words, kind = sentence(rng, rng.randint(60, 120)).split(), rng.random()
        if kind < 0.15:
            words = [w + "###" for w in words]
        elif kind < 0.3:
            words = [w.upper() * 2 for w in words]
        rows.append((i, " ".join(words), int(kind >= 0.3)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").where("doc_id < 700")
    rules = qr.fit_rules(docs.drop("quality"), labels, sample_rows=600)
    assert 1 <= len(rules) <= 6 and all(str(c) for rule in rules for c in rule)
    held_out = qr.judge(docs.where("doc_id >= 700"), rules).select("quality", "kept").collect()
    assert sum(bool(r.quality) == r.kept for r in held_out) >= 0.98 * len(held_out)
    assert sum(bool(r.quality) and not r.kept for r in held_out) <= 2


def test_rules_without_labels_keep_everything_that_passes_the_limits(spark):
    docs = documents(spark, odd_texts(10, 20), repeat=3)
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    assert qr.fit_rules(docs, labels) == []
    judged = qr.judge(docs, [])
    assert judged.where("kept = base_failed").count() == 0 and judged.count() == docs.count()
    assert qr.judge(docs.limit(0), []).count() == 0
