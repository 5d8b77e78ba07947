"""Invented documents with the oddities that text operators must cope with."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 7))) for _ in range(n))


def odd_texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Random texts, near and exact copies, blank, null and very long ones, and unusual characters."""
    rng = random.Random(seed)
    common = ["Shared Line", "\tshared line  ", "All rights reserved."]
    texts: list[str | None] = [None, "", " \n\t ", "one", "One two", "a b c d e", "A  b\nc\x0bd e", "😀 😀 é́ x y  z", "\n\n"]
    for _ in range(n):
        lines = [sentence(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        if rng.random() < 0.5:
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(common))
        texts.append("\n".join(lines))
    for _ in range(n):
        words = rng.choice(texts[9:9 + n]).split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        texts.append(" ".join(words))
    texts.append("la " * 3000 + sentence(rng, 3000))
    texts.append("x" * 50_000)
    return texts


def documents(spark: SparkSession, texts: list[str | None], repeat: int = 0) -> DataFrame:
    """Rows for the texts with some nulls; the first ``repeat`` rows twice; ``shard`` clashes with an output name."""
    rows = [(i * 3, t, ["en", "de", None][i % 3], f"s{i % 4}" if i % 5 else None, None if t is None else len(t), "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:repeat], SCHEMA).repartition(3)
