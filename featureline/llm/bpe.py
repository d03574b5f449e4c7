"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a byte string exactly one token can end its encoding.  The
encoder stores that last token per prefix: it is the one token that fits behind
the last token of the shorter prefix, where two tokens fit when merging their
joined bytes gives the same two back.  Reading the last tokens backwards gives
the encoding of the whole string and of each of its prefixes, so bytes can be
appended exactly, and an edit changes only the prefixes near it.

A text is first cut by the vocabulary's split pattern.  A piece that is itself a
token is that token.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = regex.compile(PATTERN)
_REMEMBERED = 250_000  # entries of each half of a cache, of about 150 bytes each and at most 300
BATCH_ROWS = 500  # texts whose ids are held at once


class _Recent(dict):
    """Results of ``make`` for the keys used lately, in two halves so that common keys are never all forgotten."""

    def __init__(self, make):
        self.make, self.older = make, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
            if isinstance(key, str) and len(key) > 100:
                return value
        if len(self) >= _REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Vocabulary:
    """Tokens and ranks of a rank file, with the rule for which tokens may follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.start = max(ranks.values()) + 1  # stands for the token before the first
        self.tokens = {rank: token for token, rank in ranks.items()} | {self.start: b""}
        self.longest = max(map(len, ranks))
        self._fits = _Recent(lambda pair: self._fit((self.tokens[pair >> 32], self.tokens[pair & 0xFFFFFFFF])))
        self._halves = _Recent(self._split)
        self._matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._matches.add_word(token.decode("latin-1"), (len(token), rank))
        self._matches.make_automaton()

    def _merged(self, data: bytes, fewest: int = 1) -> list[bytes]:
        """The bytes merged by lowest rank first, until no pair is a token or ``fewest`` parts are left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > fewest:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _split(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes the token; a single byte has one."""
        return self._merged(token, 2)

    def _fit(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether the second token can follow the first; an empty first one is the start.

        Undoes the merges of both, latest first.  They do not fit if the parts
        that then touch would have merged before the merge just undone.
        """
        left, right = pair
        if not left:
            return self._merged(right) == [right]
        ranks, limit = self.ranks, len(self.ranks)
        while ranks.get(left + right, limit) >= limit:
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and ranks[left] > ranks[right]:
                limit, left = ranks[left], self._halves[left][-1]
            else:  # of equal merges the left one comes first, so the touching parts win a tie
                limit, right = ranks[right] + 1, self._halves[right][0]
        return False

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The token that ends the encoding of ``data[:end]``, given those of all shorter prefixes."""
        ranks, fits = self.ranks, self._fits
        for start in range(max(0, end - self.longest), end):
            token = ranks.get(data[start:end])
            if token is not None and fits[last[start] << 32 | token]:
                return token
        raise ValueError("the vocabulary lacks a single byte")

    def encode(self, piece: bytes) -> list[int]:
        """Ids of a piece, from the last token of each of its prefixes."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        fits, last = self._fits, [self.start] + [None] * len(piece)
        for at, (length, token) in self._matches.iter(piece.decode("latin-1")):
            if last[at + 1] is None and fits[last[at + 1 - length] << 32 | token]:
                last[at + 1] = token
        return self.walked(last)

    def walked(self, last: list[int]) -> list[int]:
        """The tokens of the longest prefix, read backwards from its last one."""
        tokens, found, end = self.tokens, [], len(last) - 1
        while end:
            found.append(last[end])
            end -= len(tokens[last[end]])
        return found[::-1]


class PrefixEncoding:
    """The encoding of a byte string and of all its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last = [vocabulary.start]
        self.append(data)

    def append(self, data: bytes) -> None:
        start = len(self.data)
        self.data += data
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self.vocabulary.last_token(self.data, end, self.last))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of bytes start to stop; returns how many prefixes were encoded anew."""
        old, grown = self.last[stop + 1 :], start + len(data)
        self.data = self.data[:start] + data + self.data[stop:]
        del self.last[start + 1 :]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            token = self.vocabulary.last_token(self.data, end, self.last)
            self.last.append(token)
            same = same + 1 if end > grown and token == old[end - grown - 1] else 0
            if same >= self.vocabulary.longest:  # all that later prefixes depend on is as it was
                self.last += old[end - grown :]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[bytes]:
        return [self.vocabulary.tokens[token] for token in self.vocabulary.walked(self.last)]


class _Pieces:
    """Ids of each piece of text, packed as little-endian 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.packed = vocabulary, _Recent(self._pack)

    def _pack(self, piece: str) -> bytes:
        ids = self.vocabulary.encode(piece.encode("utf-8", "surrogatepass"))
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _units(rank_file: bytes) -> _Pieces:
    return _Pieces(Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}))


@lru_cache(maxsize=2)
def _token_table(rank_file: bytes) -> np.ndarray:
    """Bytes of every id, without what only encoding needs."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines())}
    return np.array([ranks.get(i) for i in range(max(ranks) + 1)], dtype=object)


def encode_text(rank_file: bytes, text: str | None) -> np.ndarray:
    """Token ids of one text under the vocabulary in the content of a rank file."""
    packed = _units(rank_file).packed
    return np.frombuffer(b"".join([packed[u] for u in _PIECES.findall(text or "")]), dtype="<u4")


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _with_ids(batches: Iterator[pa.RecordBatch], rank_file: bytes, position: int, out: str) -> Iterator[pa.RecordBatch]:
    """The batches with the ids of the texts in the column at ``position``, in parts of at most ``BATCH_ROWS`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(at, BATCH_ROWS)
            ids = [encode_text(rank_file, text) for text in part.column(position).to_pylist()]
            offsets = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
            flat = np.concatenate(ids).view(np.int32)
            yield _with_column(part, out, pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))


def _checked(df: DataFrame, out: str) -> None:
    if out in df.columns:
        raise ValueError(f"the table already has a column {out}")


def encode(df: DataFrame, vocabulary_path: str, text_column: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column.

    ``vocabulary_path`` names a rank file (base64 token and rank per line) that
    the calling process can read.  Special tokens are ordinary text.  A missing
    or empty text gives an empty array; other columns pass through, and one
    already named ``out`` is an error.
    """
    _checked(df, out)
    with open(vocabulary_path, "rb") as file:
        rank_file = file.read()
    position = df.columns.index(text_column)

    return df.mapInArrow(lambda batches: _with_ids(batches, rank_file, position, out), T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def decode(df: DataFrame, vocabulary_path: str, ids_column: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; missing ids give no bytes."""
    _checked(df, out)
    with open(vocabulary_path, "rb") as file:
        rank_file = file.read()
    position = df.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_table(rank_file)
        for batch in batches:
            texts = [b"" if ids.values is None else b"".join(table[ids.values.to_numpy()].tolist()) for ids in batch.column(position)]
            yield _with_column(batch, out, pa.array(texts, pa.binary()))

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, T.BinaryType())]))


def digests(df: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each whole text and decode its ids again, and return digests instead of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256.  A missing text counts as an empty one.
    One Python worker does all steps of a row, so ids never leave it.
    """
    with open(vocabulary_path, "rb") as file:
        rank_file = file.read()
    named = df.select(df[id_column].alias("doc_id"), df[text_column].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_table(rank_file)
        for batch in batches:
            found = []
            for text in batch.column(1):
                ids = encode_text(rank_file, text.as_py())
                found.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(b"".join(table[ids].tolist())).hexdigest()))
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return named.mapInArrow(run, T.StructType([named.schema["doc_id"], *(T.StructField(*f) for f in (("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())))]))
