"""Token operators against the tokenizer libraries and exact round trips."""

import base64
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings, strategies as st

from tests.llm.texts import documents, odd_texts
from tidemark.llm import byte_bpe, token_counts, token_files
from tidemark.llm.queries import vocabulary

TRICKY = ["it's  we'll   x\n\n y", "<|endoftext|> a<|endoftext|>", "\x1c,\x1f a\x85 b", "１２３ 　字 字字", " " * 50 + "a" + " " * 9]


def rank_encoding():
    lines = map(bytes.split, vocabulary("byte_bpe_50k.tiktoken").splitlines())
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in lines})


def test_ids_equal_the_rank_encoding_and_decode_to_the_text(spark):
    texts = odd_texts(4, 40) + TRICKY
    definition = byte_bpe.tokenizer_from_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(documents(spark, texts), definition, offsets=True, restored=True)
    at_once = byte_bpe.encode(documents(spark, texts), definition, decoded=True, keep_text=False)
    assert "text" not in at_once.columns and {r.doc_id: r.decoded for r in at_once.collect()} == {3 * i: t or "" for i, t in enumerate(texts)}
    rows = {r.doc_id: r for r in byte_bpe.decode(encoded, definition).collect()}
    reference = rank_encoding()
    for i, text in enumerate(texts):
        row = rows[i * 3]
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(text or "")
        assert row.n_tokens == len(row.ids) // 4 == len(row.starts)
        assert row.decoded == (text or "") and row.restored
        assert row.starts == sorted(row.starts) and all(0 <= s < len(text) for s in row.starts)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n'st.aB1é😀")), max_size=60))
def test_any_text_encodes_as_by_ranks(text):
    if not hasattr(test_any_text_encodes_as_by_ranks, "made"):
        definition = byte_bpe.tokenizer_from_ranks(vocabulary("byte_bpe_50k.tiktoken"))
        test_any_text_encodes_as_by_ranks.made = byte_bpe.PieceEncoder(definition), rank_encoding()
    encoder, reference = test_any_text_encodes_as_by_ranks.made
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == reference.encode_ordinary(text)


def test_a_window_cut_inside_a_character_keeps_the_rest(spark):
    definition = byte_bpe.tokenizer_from_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    ids = byte_bpe.PieceEncoder(definition).encode(["ab 𓀀 cd"])[0]
    pieces = spark.createDataFrame([(ids,), (ids[:12],), (None,), (b"",)], "ids binary")
    whole, cut, null, empty = [r.decoded for r in byte_bpe.decode(pieces, definition).collect()]
    assert whole == "ab 𓀀 cd" and cut.startswith("ab ") and "�" in cut and null is None and empty == ""


def test_token_files_return_every_document_in_order(spark, tmp_path):
    texts = odd_texts(5, 40) + TRICKY + ["na na " * 4000]
    definition = vocabulary("byte_bpe_50k.json").decode()
    docs = documents(spark, texts, repeat=4)
    token_files.write_token_files(docs, definition, str(tmp_path / "t"), shard_ids=5000)
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for i, text in sorted([*enumerate(texts), *enumerate(texts[:4])], key=lambda x: x[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((i * 3, start, zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.read_token_files(spark, str(tmp_path / "t"))
    assert sorted((r.doc_id, r.start, zlib.crc32(r.ids)) for r in got.collect()) == want
    files = spark.read.parquet(str(tmp_path / "t")).selectExpr("count(*) n", "sum(length(symbols)) s", "sum(n_ids) i").first()
    assert files.n > 4 and files.s < 2 * files.i  # under half of four bytes an id
    token_files.write_token_files(docs.limit(0), definition, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=300), st.data())
def test_grammar_expands_to_its_ids_from_any_place(ids, data):
    grammar = token_files.compress(np.array(ids, dtype=np.uint32), least=2)
    assert grammar.expand(grammar.symbols).tolist() == ids
    assert int(grammar.lengths(grammar.symbols).sum()) == len(ids)
    if ids:
        a = data.draw(st.integers(0, len(ids) - 1))
        b = data.draw(st.integers(a + 1, len(ids)))
        assert grammar.read(a, b).tolist() == ids[a:b]


@pytest.mark.parametrize("period", [1, 7, 3000])
def test_no_frequent_pair_is_left_in_repetitive_ids(period):
    ids = np.tile(np.arange(period, dtype=np.uint32), 60_000 // period)
    grammar = token_files.compress(ids)
    pairs = Counter(zip(grammar.symbols[:-1].tolist(), grammar.symbols[1:].tolist()))
    assert max(pairs.values(), default=0) < 8
    assert (grammar.expand(grammar.symbols) == ids).all()


def test_token_counts_equal_the_library(spark):
    texts = odd_texts(6, 40) + TRICKY + ["<s> </s> <unk> a", "ﷺ ｆｕｌｌ ½ ́x " * 200]
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, texts), model, part_chars=300).collect()}
    assert got == {i * 3: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert all("".join(token_counts.safe_parts(t or "", 300)).replace(" ", "") == (t or "").replace(" ", "") for t in texts)


def test_pieces_are_encoded_alike_after_they_were_forgotten(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_CACHED_PIECES", 3)
    definition = byte_bpe.tokenizer_from_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    encoder, plain = byte_bpe.PieceEncoder(definition), tokenizers.Tokenizer.from_str(definition)
    texts = ["One word, two words.", "don't stop; isn't it?! a.b.c", "café. naïve, x1.5", " \n\n Two  words.\n", "", "One word."]
    for text in texts + texts[::-1]:
        expected = plain.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text]) == [np.array(expected, "<u4").tobytes()]


def test_new_words_reach_the_library_in_shared_texts():
    definition = vocabulary("byte_bpe_50k.json").decode()
    encoder, plain, given = byte_bpe.PieceEncoder(definition), tokenizers.Tokenizer.from_str(definition), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    text = "".join(f" w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(600))
    assert encoder.encode([text, None, text]) == [np.array(plain.encode(text).ids, "<u4").tobytes(), b"", encoder.encode([text])[0]]
    assert len(given) < 10


def test_white_space_of_every_kind_encodes_as_by_the_library():
    definition = vocabulary("byte_bpe_50k.json").decode()
    encoder, plain = byte_bpe.PieceEncoder(definition), tokenizers.Tokenizer.from_str(definition)
    blanks = [" ", "  ", "\n", "\t ", "\x0b", "\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u202f", "\u205f", "\u3000"]
    texts = [f"a{x}{y}b.{y}{x} \u00e9{x} c, \u0120{y}<|endoftext|>{x}" for x in blanks for y in blanks]
    assert encoder.encode(texts) == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
