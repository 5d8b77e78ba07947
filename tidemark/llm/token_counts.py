"""Token counts of texts with a SentencePiece model, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, types as T
from sentencepiece import SentencePieceProcessor

from tidemark.llm.arrow import add_columns
from tidemark.workers import ship_by_value

ship_by_value(__name__)

PART_CHARS = 100_000
# One space between letters or digits: no token crosses it, and the word after it is encoded as at the start of a text.
_SAFE = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


def safe_parts(text: str, limit: int) -> Iterator[str]:
    """Cut a long text at the first safe space after every ``limit`` characters; the space itself is left out."""
    at = 0
    while len(text) - at > limit and (cut := _SAFE.search(text, at + limit)):
        yield text[at:cut.start()]
        at = cut.end()
    yield text[at:]


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """Add ``n_tokens``: the number of tokens of each whole text, without begin or end marks.

    A null or empty text has none.  Texts go to the library in batches of about
    equal bytes; long ones are split about every ``part_chars`` characters, where no token can cross.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[list], list[pa.Array]]:
        processor = SentencePieceProcessor(model_proto=sent.value)

        def work(texts: list) -> list[pa.Array]:
            parts = [(i, part) for i, t in enumerate(texts) if t for part in safe_parts(t, part_chars)]
            counts = [0] * len(texts)
            for at in range(0, len(parts), 256):
                some = parts[at:at + 256]
                for (i, _), ids in zip(some, processor.encode([p for _, p in some], num_threads=1)):
                    counts[i] += len(ids)
            return [pa.array(counts, pa.int64())]
        return work

    return add_columns(docs, text, [T.StructField("n_tokens", T.LongType())], prepare)
