"""Every column of the text jobs against plain Python versions, over whole tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
import tokenizers

from tidemark.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture
def docs(tables):
    """Ids and texts of all documents."""
    t = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(t["doc_id"].to_pylist(), t["text"].to_pylist()))


def rows(df, *names):
    return Counter(map(tuple, df.select(*names).collect()))


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def packed(ids) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_documents_without_common_lines(spark, tables, docs):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(UPPER)
    holders = defaultdict(set)
    for doc in docs:
        for line in (doc[1] or "").split("\n"):
            holders[key(line)].add(doc)
    want = Counter()
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < 10]
        want[doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept).encode())] += 1
    assert rows(queries.documents_without_common_lines(spark, tables), "doc_id", "n_lines", "n_dropped", "kept_sha256") == want


def test_near_duplicate_groups(spark, tables, docs):
    sets = []
    for _, text in docs:
        words = WORD.findall((text or "").translate(UPPER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    root = list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holding, first = defaultdict(list), {}
    for i, shingles in enumerate(sets):
        shared = Counter(j for s in shingles for j in holding[s])
        linked = [j for j, n in shared.items() if 100 * n >= 80 * (len(shingles) + len(sets[j]) - n)]
        for j in linked + [first.setdefault(docs[i][0], i)]:
            a, b = sorted((top(i), top(j)))
            root[b] = a
        for s in shingles:
            holding[s].append(i)
    smallest = {}
    for i, (doc_id, _) in enumerate(docs):
        smallest[top(i)] = min(doc_id, smallest.get(top(i), doc_id))
    want = Counter((d, len(sets[i]), smallest[top(i)]) for i, (d, _) in enumerate(docs))
    assert rows(queries.near_duplicate_groups(spark, tables), "doc_id", "n_shingles", "component_id") == want


def test_byte_bpe_round_trip(spark, tables, docs):
    from tiktoken.load import load_tiktoken_bpe
    folder = os.environ["TOKENIZER_DIR"]
    known = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ranks = load_tiktoken_bpe(f"{folder}/byte_bpe_50k.tiktoken")
    pattern = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    by_rank = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    want, files, start = Counter(), Counter(), 0
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] is not None, (d[1] or "").encode())):
        ids = by_rank.encode_ordinary(text or "")
        want[doc_id, len(ids), sha(packed(ids)), sha((text or "").encode())] += 1
        stored = known.encode(text or "", add_special_tokens=False).ids + [0]
        files[doc_id, start, len(stored), zlib.crc32(packed(stored))] += 1
        start += len(stored)
    assert rows(queries.byte_bpe_round_trip(spark, tables), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want
    assert rows(queries.token_file_offsets(spark, tables), "doc_id", "start", "n_tokens", "ids_crc32") == files


def test_document_token_counts(spark, tables, docs):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    counts = [(d, len((t or "").encode()), len(model.encode(t or ""))) for d, t in docs]
    want = Counter((*c, c[2] > 4096) for c in counts)
    assert rows(queries.document_token_counts(spark, tables), "doc_id", "n_bytes", "n_tokens", "over_limit") == want


def test_quality_measures(spark, tables, docs):
    want = Counter()
    for doc_id, text in docs:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
             len(lines) - len(set(lines)), len(repeated), failed] += 1
    got = queries.quality_verdicts(spark, tables)
    assert rows(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert got.where("base_failed and kept").isEmpty()


def test_documents_by_metadata(spark, tables, docs):
    got = queries.documents_by_metadata(spark, tables).collect()
    want = Counter((d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in docs)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[i]) for i in range(40)]
    assert sum(sizes) == len(docs) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(min(s), min(s) + len(s))) for s in slots.values())
