"""Byte-level BPE encoding and decoding with a sentencepiece model made from ranks.

A rank file lists byte strings in order of merging. Each byte is written as
one letter of a 256-letter alphabet, so that byte strings become pieces of a
sentencepiece BPE model whose scores are the negative ranks; merging the best
score first is then merging the lowest rank first. The model is serialised
here directly, with identity normalisation.

Texts are cut into pre-tokens (a run of letters, of numbers or of other signs,
each with one space before it; English contractions; white space), a block of
documents at a time. Each distinct pre-token of a block is encoded once, on its
own. Ids map back to bytes by the inverse table.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from pitwall.llm.words import blocks, gather_runs, hash_runs, utf8

#: Byte b is written as the character with code point 256 + b.
ALPHABET = {b: 256 + b for b in range(256)}
#: What may follow an apostrophe at the start of a pre-token and then belongs to it.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank per line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def default_ranks() -> list[bytes]:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def spell(data: bytes) -> str:
    return data.decode("latin-1").translate(ALPHABET)


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def _nested(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model file whose piece i is token i; one more piece stands for "unknown"."""
    pieces = [
        _nested(1, _nested(1, spell(token).encode()) + b"\x15" + struct.pack("<f", -rank) + _number(3, 1))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_nested(1, _nested(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, 2)))
    bpe = _number(3, 2) + _number(4, len(pieces)) + _number(40, len(tokens))
    no_markers = _number(41, -1) + _number(42, -1) + _number(43, -1)
    identity = _nested(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _nested(2, bpe + no_markers) + _nested(3, identity)


@cache
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    points = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000))
    everything = points.tobytes().decode("utf-32-le")
    kinds = np.zeros(0x110000, np.uint8)
    # White space is spelled out because libraries disagree on the controls 1C to 1F.
    space = r"[\t-\r \x85\xa0  -     　]+"
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, space)):
        for found in regex.finditer(pattern, everything):
            kinds[points[found.start() : found.end()]] = kind
    return kinds


def pre_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pre-tokens.

    Returns the texts' bytes, where each pre-token begins among them (with
    their end as a last entry), and the first pre-token of each text (likewise).
    """
    data, texts = utf8(column)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    at = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
    n = points.size
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(at, texts)] = True
    kinds = _kinds()[points]
    start = first.copy()
    start[1:n] |= kinds[1:] != kinds[:-1]
    # The last white space before something else stands apart; a blank joins what follows.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~first[1:n]) if n else np.zeros(0, int)
    start[last] = True
    start[last[points[last] == 0x20] + 1] = False
    quote = np.flatnonzero((points == 0x27) & start[:n])
    after = [np.where(quote + i < n, points[np.minimum(quote + i, n - 1)], 0) for i in (1, 2)] if n else []
    for tail in CONTRACTIONS if quote.size else ():
        same = ~first[np.minimum(quote + 1, n)]
        for i, letter in enumerate(tail):
            same &= (after[i] == ord(letter)) & ~first[np.minimum(quote + 1 + i, n)]
        start[quote[same] + 1] = False
        start[quote[same] + 1 + len(tail)] = True
    start[n] = True
    begins = np.flatnonzero(start)
    where = np.append(at, data.size)[begins]
    return data, where, np.searchsorted(where, texts)


class Encoded(NamedTuple):
    """Ids of a block of texts; text i has ids offsets[i] to offsets[i + 1]."""

    ids: np.ndarray
    offsets: np.ndarray


class Codec:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, tokens: list[bytes]):
        self.rank = {spell(token): [rank] for rank, token in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _merge(self, words: list[str]) -> list[list[int]]:
        """Ids of single spelled pre-tokens. One that is itself a token is never taken apart."""
        rest = [word for word in words if word not in self.rank]
        merged = iter(self.model.encode(rest, out_type=int, num_threads=1))
        return [self.rank.get(word) or next(merged) for word in words]

    def encode(self, column: pa.Array) -> Encoded:
        data, where, texts = pre_tokens(column)
        if not data.size:
            return Encoded(np.zeros(0, np.int64), np.zeros(texts.size, np.int64))
        starts, lengths = where[:-1], np.diff(where)
        _, sample, which = np.unique(hash_runs(data, starts, lengths), return_index=True, return_inverse=True)
        spelled = spell(data.tobytes())
        ids = self._merge([spelled[a : a + n] for a, n in zip(starts[sample].tolist(), lengths[sample].tolist(), strict=True)])
        sizes = np.array([len(x) for x in ids])
        flat = np.array([i for x in ids for i in x])
        counts = sizes[which]
        ends = np.append(0, np.cumsum(counts))
        return Encoded(gather_runs(flat, (np.cumsum(sizes) - sizes)[which], counts), ends[texts])

    def decode(self, ids: np.ndarray) -> bytes:
        return gather_runs(self.data, self.starts[ids], self.lengths[ids]).tobytes()


_codecs: dict[bytes, Codec] = {}


def codec(tokens: list[bytes]) -> Codec:
    """The codec of a vocabulary, made once in a Python process."""
    key = hashlib.sha256(b"\n".join(tokens)).digest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(tokens)
    return _codecs[key]


def encode_documents(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Token ids of every text: ``doc_id, ids array<int>``. A null text has no ids."""

    def run(batches):
        own = codec(tokens)
        for batch in blocks(batches):
            ids, offsets = own.encode(batch.column(1))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def round_trip_digests(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Encode every text and decode it again, keeping digests of both.

    Returns ``doc_id, n_tokens, ids_sha256`` (over the decimal ids joined by
    commas) and ``decoded_sha256`` (over the decoded bytes), one row for each
    input row; a null text counts as empty.
    """

    def run(batches):
        own = codec(tokens)
        decimal = [b"%d," % i for i in range(len(tokens))]
        digits = np.frombuffer(b"".join(decimal), np.uint8)
        sizes = np.array([len(x) for x in decimal])
        starts = np.cumsum(sizes) - sizes
        for batch in blocks(batches):
            ids, offsets = own.encode(batch.column(1))
            joined = gather_runs(digits, starts[ids], sizes[ids]).tobytes()
            written = np.append(0, np.cumsum(sizes[ids]))[offsets].tolist()
            decoded = own.decode(ids)
            read = np.append(0, np.cumsum(own.lengths[ids]))[offsets].tolist()
            digests = [
                [hashlib.sha256(data[a : max(a, b - cut)]).hexdigest() for a, b in zip(at, at[1:], strict=False)]
                for data, at, cut in ((joined, written, 1), (decoded, read, 0))
            ]
            columns = [batch.column(0), pa.array(np.diff(offsets), pa.int64()), *(pa.array(x, pa.string()) for x in digests)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    columns = documents.select("doc_id", "text")
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
