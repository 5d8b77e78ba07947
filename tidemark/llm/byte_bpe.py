"""Byte-level BPE: texts to token ids and back, exact to the byte.

Vocabulary strings write each byte as one printable character.  Encoding cuts
a text only where the split pattern always ends a match: before white space that
follows other characters, and between a plain word and a punctuation mark.  Pieces
met lately are looked up and not encoded again.
"""

from __future__ import annotations

import base64
import json
import os
import re
import string
from collections.abc import Callable, Iterable
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, types as T
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from tidemark.llm.arrow import add_columns
from tidemark.workers import ship_by_value

ship_by_value(__name__)

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Unicode white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f"[{_SPACE}]*+(?:[A-Za-z]++(?=[{_SPACE}.,;:!?])|[^{_SPACE}]++)|[{_SPACE}]++")
_CACHED_PIECES = 300_000
_LETTER, _BLANK, _STOP = 1, 2, 3
_KINDS = np.zeros(256, dtype=np.uint8)  # by byte
for _kind, _bytes in ((_LETTER, string.ascii_letters), (_BLANK, "\t\n\v\f\r "), (_STOP, ".,;:!?")):
    _KINDS[list(_bytes.encode())] = _kind
# The last two bytes of white space beyond ASCII.
_WIDE_BLANKS = np.array([int.from_bytes(c.encode()[-2:], "big") for c in map(chr, range(0x80, 0x3001)) if re.match(f"[{_SPACE}]", c)])


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def tokenizer_from_ranks(ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> str:
    """Tokenizer definition (JSON) for a file of base64 tokens with their ranks.

    Every way to put a token together from two others becomes a merge at the
    token's rank, since encoding by ranks joins any neighbours that form a token.
    """
    table = byte_characters()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines()) if a}
    name = {token: "".join(table[b] for b in token) for token in ranks}
    merges = [(name[t[:i]], name[t[i:]]) for t in sorted(ranks, key=ranks.get) for i in range(1, len(t))
              if t[:i] in ranks and t[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def cut_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts one after another, and how many there are before each text and in all."""
    whole = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = whole.buffers()
    ends = np.frombuffer(ends, np.int64)[whole.offset:whole.offset + len(whole) + 1] if len(whole) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kind = _KINDS[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    blank = kind == _BLANK
    at = np.flatnonzero(blank[1:] > blank[:-1]) + 1
    cut[at] = True
    wide = at[data[at - 1] >= 0x80]
    cut[wide[np.isin(data[wide - 2].astype(np.int64) << 8 | data[wide - 1], _WIDE_BLANKS)]] = False
    other = np.flatnonzero(kind != _LETTER)
    kind = kind[other]
    cut[other[1:][(kind[1:] == _STOP) & (kind[:-1] == _BLANK) & (np.diff(other) > 1)]] = True
    cut[ends] = True
    edges = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    return pieces.dictionary_encode(), np.searchsorted(edges, ends)


class PieceEncoder:
    """Encodes texts with a tokenizer, looking up pieces it has met lately.

    Pieces live in two tables.  When the younger one is full it replaces the older
    one, so pieces in use move on and rare ones are forgotten.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocab = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocab.values(), default=0) + 1, dtype=bool)  # tokens that begin with a space
        self.after_space[[i for token, i in vocab.items() if token.startswith("\u0120")]] = True
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        ids, ends = self.encode_array(pa.array(texts, pa.large_string()))
        packed, ends = ids.tobytes(), (4 * ends).tolist()
        return list(map(packed.__getitem__, map(slice, ends, ends[1:])))

    def encode_array(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and how many there are before each text and in all."""
        pieces, ends = cut_pieces(texts)
        found = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        table = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = pieces.indices.to_numpy()
        n = sizes[which]
        before = np.concatenate([[0], np.cumsum(n)])
        ids = table[np.repeat((np.cumsum(sizes) - sizes)[which] - before[:-1], n) + np.arange(before[-1])]
        return ids, before[ends]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """Packed token ids of distinct pieces."""
        if len(self.young) > _CACHED_PIECES:
            self.young, self.old = {}, self.young
        found = list(map(self.young.get, pieces))
        missing = [p for p, ids in zip(pieces, found) if ids is None]
        if not missing:
            return found
        met = list(map(self.old.get, missing))
        self.young.update((p, ids) for p, ids in zip(missing, met) if ids is not None)
        # Words after one space can stand in one text: the split pattern ends a match before each.
        words: list[str] = []
        rest: list[str] = []
        for piece, ids in zip(missing, met):
            if ids is None:
                (words if piece[0] == " " and piece.split() == [piece[1:]] else rest).append(piece)
        for i in range(0, len(words), 250):
            some = words[i:i + 250]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(self.after_space[ids])
            if len(starts) == len(some):
                self._keep(some, ids, [*starts.tolist(), len(ids)])
            else:
                rest += some
        for i in range(0, len(rest), 10_000):
            some = rest[i:i + 10_000]
            lists = [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self._keep(some, np.fromiter(chain.from_iterable(lists), "<u4"), list(accumulate(map(len, lists), initial=0)))
        return [self.young[p] if ids is None else ids for p, ids in zip(pieces, found)]

    def _keep(self, pieces: list[str], ids: np.ndarray, ends: list[int]) -> None:
        packed, ends = ids.tobytes(), [4 * n for n in ends]
        self.young.update(zip(pieces, map(packed.__getitem__, map(slice, ends, ends[1:]))))

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """First and end character of each token; tokens that share a character's bytes share its offsets."""
        out, at = [], 0
        for piece in _PIECES.findall(text):
            out += [(at + a, at + b) for a, b in self.tokenizer.encode(piece, add_special_tokens=False).offsets]
            at += len(piece)
        return out


def workers_encoder(held: dict) -> PieceEncoder:
    """The encoder for the broadcast ``{"definition": ...}``, built once in each worker and kept there for later tasks.

    Every new tokenizer costs memory that the library does not give back, and an old one knows more
    pieces.  Spark runs a task on every core, so the library gets no threads of its own.
    """
    if "encoder" not in held:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        held["encoder"] = PieceEncoder(held["definition"])
    return held["encoder"]


def encode(docs: DataFrame, definition: str, text: str = "text", offsets: bool = False,
           restored: bool = False, decoded: bool = False, keep_text: bool = True) -> DataFrame:
    """Add ``ids`` (binary: little-endian unsigned 32-bit integers) and ``n_tokens``.

    With ``offsets``, also ``starts``: the character at which each token begins.
    With ``restored``, also a flag of that name: whether decoding gives the text back.
    With ``decoded``, also the text that ``decode`` would give, without another pass through Python.
    Without ``keep_text``, the text itself is left out.
    A null or empty text has no tokens.  Special tokens are neither added nor,
    for definitions from ranks, recognised in texts.
    """
    fields = [T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())]
    if offsets:
        fields.append(T.StructField("starts", T.ArrayType(T.IntegerType())))
    if restored:
        fields.append(T.StructField("restored", T.BooleanType()))
    if decoded:
        fields.append(T.StructField("decoded", T.StringType()))
    sent = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition, "table": token_bytes(definition) if restored or decoded else []})

    def prepare() -> Callable[[list], list[pa.Array]]:
        encoder, table = workers_encoder(sent.value), sent.value["table"]

        def work(texts: list) -> list[pa.Array]:
            ids = encoder.encode(texts)
            made = [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
            if offsets:
                starts = [[a for a, _ in encoder.offsets(t or "")] for t in texts]
                made.append(pa.array(starts, pa.list_(pa.int32())))
            if restored:
                made.append(pa.array([text_of(x, table) == (t or "") for x, t in zip(ids, texts)], pa.bool_()))
            if decoded:
                made.append(pa.array([text_of(x, table) for x in ids], pa.string()))
            return made
        return work

    return add_columns(docs, text, fields, prepare, keep=keep_text)


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of each token id, by reversing the byte characters; other characters (special tokens) stand for themselves."""
    reverse = {c: bytes([b]) for b, c in enumerate(byte_characters())}
    vocab = json.loads(definition)["model"]["vocab"]
    table = [b""] * (max(vocab.values(), default=-1) + 1)
    for token, i in vocab.items():
        table[i] = b"".join(reverse.get(c) or c.encode() for c in token)
    return table


def text_of(ids: bytes, table: list[bytes]) -> str:
    """The text of packed token ids, read as UTF-8 after the bytes of all tokens are joined."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def decode(tokens: DataFrame, definition: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the text of the token ids.

    Bytes of all tokens are joined before they are read as UTF-8, so characters
    split between tokens come back whole.  If the ids begin or end inside a
    character, as in a window of a longer text, its bytes become U+FFFD.  Null
    ids give a null text.
    """
    sent = tokens.sparkSession.sparkContext.broadcast(token_bytes(definition))

    def prepare() -> Callable[[list], list[pa.Array]]:
        table = sent.value
        return lambda rows: [pa.array([None if x is None else text_of(x, table) for x in rows], pa.string())]

    return add_columns(tokens, ids, [T.StructField(out, T.StringType())], prepare)
