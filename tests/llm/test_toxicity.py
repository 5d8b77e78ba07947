"""Toxicity scores: interactions between terms, held-out accuracy and odd input.  All texts are made up for the test."""

import random

import numpy as np

from tests.llm.texts import documents, odd_texts, sentence
from tidemark.llm.toxicity import TermReader, fit_machine, score_toxicity, train


def labelled(spark, n, seed):
    """Texts that are toxic only where an insult and the mention of a group meet."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = sentence(rng, 12).split() + ["blorp"] * insult + ["zennites"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)


def test_a_pair_of_terms_weighs_more_than_both_alone(spark):
    learn, held_out = labelled(spark, 1500, 1), labelled(spark, 400, 2)
    machine = fit_machine(learn.drop("toxic"), learn.select("doc_id", "toxic", "text"))
    rows = score_toxicity(held_out, machine).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in rows) >= 0.98 * len(rows)
    assert machine.vectors.any()


def test_opposite_labels_for_single_and_joint_terms_need_the_pairs():
    """Either term alone is toxic, both together are not: no sum of two weights can say so."""
    texts = [np.array(t, dtype=np.int64) for t in ([], [0], [1], [0, 1])] * 200
    toxic = np.array([0.0, 1.0, 1.0, 0.0] * 200)
    bias, linear, vectors = train(texts, toxic, 2, epochs=200)
    z = [bias + linear[t].sum() + 0.5 * ((vectors[t].sum(axis=0) ** 2).sum() - (vectors[t] ** 2).sum()) for t in texts[:4]]
    assert [x > 0 for x in z] == [False, True, True, False]


def test_odd_texts_and_labels_get_scores(spark):
    docs = documents(spark, odd_texts(3, 20), repeat=4).withColumnRenamed("shard", "toxic")
    labels = spark.createDataFrame([(0, 1), (0, 0), (3, None), (None, 1), (9, 0), (12, 0), (999_999, 1)], "doc_id long, toxic int")
    scored = score_toxicity(docs, fit_machine(docs, labels))
    assert scored.count() == docs.count() and scored.where("score between 0 and 1").count() == docs.count()
    assert scored.columns == [*docs.columns, "score"]


def test_without_labels_or_documents(spark):
    docs, labels = labelled(spark, 5, 3), labelled(spark, 5, 3).limit(0)
    assert {r.score for r in score_toxicity(docs, fit_machine(docs, labels)).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), fit_machine(docs, docs)).count() == 0


def test_terms_are_words_and_their_beginnings():
    reader = TermReader()
    assert len(reader.read("Abcdefghij")) == 6 and len(reader.read("ab")) == 1 and len(reader.read(None)) == 0
    assert set(reader.read("abcdefgh")) & set(reader.read("ABCDEFzz"))
