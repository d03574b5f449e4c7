"""Token ids of one vocabulary linked with those of another that cover the same bytes.

Both tokenisations of a text are lists of byte offsets where tokens end.  Where
both end, a group of tokens closes.  The two lists are merged like sorted files:
diagonals across the merge, placed by binary search, cut it into pieces of equal
work that need nothing from each other.  Each piece reports the ends that both
lists hold, and what lies between neighbouring pieces is joined afterwards.

No token of either vocabulary reaches from the end of a word into the space behind
it, so a text's tokens are those of its words, and a chunk of documents encodes each
different word once.

All tokens of a group are linked with each other.  How many documents link two
ids is counted over the corpus, and each chunk of documents asks for its own pairs.
Tokens take more room than the texts, so they are stored in buckets of chunks, and
the counts come to them instead of a shuffle of all tokens.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.llm.bpe import PATTERN
from featureline.llm.corpus import chunked, stored, stored_in_buckets

PIECE = 1 << 16  # ends merged in one piece
LINKS = 1 << 19  # links written out at once
WORDS = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")  # cuts a text before each space that follows something else than white space
RUN = 200  # words encoded at once
BATCH_ROWS = 200  # texts cut into words, or handed on, at once
COLUMNS = ["a", "b", "size_a", "size_b"]


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """Values that both strictly ascending arrays hold, merged in pieces of equal work."""
    diagonals = np.unique(np.r_[np.arange(0, len(a) + len(b), piece), len(a) + len(b)])
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():  # how many values of a lie before each diagonal; of equal ones, a's is first
        middle = (low + high) // 2
        going = low < high
        taken = going & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)]) if len(a) and len(b) else going & False
        low, high = np.where(taken, middle + 1, low), np.where(going & ~taken, middle, high)
    in_a, in_b = low, diagonals - low
    found = []
    for i in range(len(diagonals) - 1):
        own_a, own_b = a[in_a[i] : in_a[i + 1]], b[in_b[i] : in_b[i + 1]]
        if i and in_a[i] and len(own_b) and a[in_a[i] - 1] == own_b[0]:  # the diagonal parted two equal ends
            found.append(own_b[:1])
        merged = np.concatenate([own_a, own_b])
        merged.sort(kind="stable")
        found.append(merged[1:][merged[1:] == merged[:-1]])
    return np.concatenate(found) if found else a[:0]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokens:
    """Ids and bytes of two tokenizers, given as the contents of their files."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(letters[c] for c in token)
        ranks = {token: i for i, token in enumerate(self.first_bytes) if token and token != b"<|endoftext|>"}  # ids follow the order of merges
        self.first = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) and re.fullmatch("<0x..>", n) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.sizes = [np.array([len(x) for x in table]) for table in (self.first_bytes, self.second_bytes)]
        self.by_word = not any(re.search("[^▁]▁", n) for n in names)
        self.blank = self.second.piece_to_id("▁")

    def _encoded(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Under both, the ids of all words and where each word's end; none for a word that either does not give back."""
        text, data = "".join(words), [w.encode() for w in words]
        ids = self.first.encode_ordinary(text), self.second.encode(text[1:], num_threads=1) or [self.blank]
        if all(b"".join([table[i] for i in side]) == b"".join(data) for side, table in zip(ids, (self.first_bytes, self.second_bytes))):
            ends, ids = np.cumsum([len(d) for d in data]), [np.array(side, np.int32) for side in ids]
            return [(side, np.searchsorted(np.cumsum(sizes[side]), ends, side="right")) for side, sizes in zip(ids, self.sizes)]
        if len(words) == 1:
            return [(np.empty(0, np.int32), np.zeros(1, np.int64))] * 2
        half = len(words) // 2
        return [_joined(parts) for parts in zip(self._encoded(words[:half]), self._encoded(words[half:]))]

    def groups(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids under both and the tokens of each side per group: the values of all texts, and where each text begins.

        A text has none if any of its words is not given back byte by byte.
        """
        parts, n_words = [], []
        for at in range(0, len(texts), BATCH_ROWS):
            cut = [(WORDS.findall(" " + t) if self.by_word else [" " + t]) if t else [] for t in texts[at : at + BATCH_ROWS]]
            parts.append(pa.array(list(chain.from_iterable(cut)), pa.string()))
            n_words += map(len, cut)
            del cut
        coded = pa.chunked_array(parts, pa.string()).dictionary_encode().combine_chunks()
        del parts
        runs: list[list[str]] = [[]]
        for word in coded.dictionary.to_pylist():
            runs[-1].append(word)
            if len(runs[-1]) == RUN or word[-1].isspace():  # white space at the end of a text would run into the next word
                runs.append([])
        found = [self._encoded(run) for run in runs if run]
        sides = [_joined(parts) for parts in zip(*found)] or [(np.empty(0, np.int32), np.empty(0, np.int64))] * 2
        ends = [np.cumsum(sizes[ids]) for sizes, (ids, _) in zip(self.sizes, sides)]
        shared = shared_ends(*ends)
        to = np.searchsorted(shared, np.append(0, ends[0])[sides[0][1]], side="right")
        sides += [(np.diff(np.searchsorted(e, shared, side="right"), prepend=0).astype(np.int32), to) for e in ends]

        codes, text = coded.indices.to_numpy(), np.repeat(np.arange(len(texts), dtype=np.int32), n_words)
        lost = np.zeros(len(texts), bool)
        lost[text[np.diff(sides[0][1], prepend=0)[codes] == 0]] = True
        codes, text = codes[~lost[text]], text[~lost[text]]
        out = []
        for values, to in sides:
            sizes = np.diff(to, prepend=0)
            n = sizes[codes]
            at = np.repeat(((to - sizes)[codes] - np.cumsum(n) + n).astype(np.int32), n)
            at += np.arange(len(at), dtype=np.int32)
            out.append((values[at], np.append(0, np.cumsum(np.bincount(text, n, len(texts)))).astype(np.int32)))
        return out


def _joined(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Values and ends of several parts as those of one."""
    values, ends = zip(*parts)
    before = np.cumsum([0] + [len(v) for v in values])
    return np.concatenate(values), np.concatenate([e + b for e, b in zip(ends, before)])


@lru_cache(maxsize=1)
def _tokens(byte_level: bytes, pieces: bytes) -> Tokens:
    return Tokens(byte_level, pieces)


def _links(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked id pairs as one number each, with how often they occur, at most about ``LINKS`` at once."""
    size_a, size_b = size_a.astype(np.int64), size_b.astype(np.int64)
    from_a, from_b, made = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b, size_a * size_b
    large = np.flatnonzero(made > LINKS)
    for g in large:  # a group this large is counted by distinct ids
        ids_a, times_a = np.unique(a[from_a[g] : from_a[g] + size_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[from_b[g] : from_b[g] + size_b[g]], return_counts=True)
        step = max(1, LINKS // len(ids_b))
        for i in range(0, len(ids_a), step):
            yield ((ids_a[i : i + step].astype(np.int64)[:, None] << 32) + ids_b).ravel(), (times_a[i : i + step, None] * times_b).ravel()
    small = np.flatnonzero(made <= LINKS)
    cuts = np.searchsorted(np.cumsum(made[small]), np.arange(LINKS, made[small].sum() + LINKS, LINKS), side="right") if len(small) else []
    for groups in np.split(small, cuts):
        if len(groups):
            n = made[groups]
            group, nth = np.repeat(groups, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            pairs = (a[from_a[group] + nth // size_b[group]].astype(np.int64) << 32) + b[from_b[group] + nth % size_b[group]]
            yield pairs, np.ones(len(pairs), np.int64)


def _per_text(columns: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """The values of each text, given those of all texts and where each begins."""
    return ([values[starts[i] : starts[i + 1]] for values, starts in columns] for i in range(len(columns[0][1]) - 1))


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, pairs = pd.factorize(np.concatenate([p for p, _ in parts]))
    return pairs, np.bincount(codes, np.concatenate([n for _, n in parts]), len(pairs)).astype(np.int64)


def _paired(texts: Iterator[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Id pairs linked in the texts, with the number of texts that link them."""
    held, size = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
    for columns in texts:
        found = [pd.unique(pairs) for pairs, _ in _links(*columns)]
        pairs = found[0] if len(found) == 1 else pd.unique(np.concatenate(found)) if found else np.empty(0, np.int64)
        held.append((pairs, np.ones(len(pairs), np.int64)))
        size += len(pairs)
        if size > LINKS:
            held, size = [_counted(held)], 0
    return _counted(held)


def _aligned(byte_level: bytes, pieces: bytes):
    """A row for each text of a chunk with its tokens, and one more with the id pairs linked in the chunk."""

    def run(rows: pa.Table) -> pa.Table:
        columns = _tokens(byte_level, pieces).groups(rows["text"].to_pylist())
        pairs = _paired(_per_text(columns))
        lists = {c: pa.ListArray.from_arrays(pa.array(starts), pa.array(values)) for c, (values, starts) in zip(COLUMNS, columns)}
        texts = pa.table({"chunk": rows["chunk"], "doc_id": rows["doc_id"], **lists})
        linked = pa.table({"chunk": rows["chunk"][:1], **{c: pa.array([x]) for c, x in zip(("pair", "n"), pairs)}})
        both = pa.concat_tables([texts, linked], promote_options="default").select(["chunk", "doc_id", *COLUMNS, "pair", "n"])
        return pa.Table.from_batches(both.to_batches(BATCH_ROWS), both.schema)

    return run


@lru_cache(maxsize=1)
def _decimals(digits: int) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all numbers of up to so many digits, with room for one more, and how many each has."""
    texts = np.arange(10**digits).astype(f"S{digits + 1}")
    return texts.view(np.uint8).reshape(-1, digits + 1), np.char.str_len(texts)


def groups_text(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> bytes:
    """The groups as ids: ``a1,a2|b1;a3|b2,b3``."""
    if not len(a):
        return b""
    to_a, to_b = np.cumsum(size_a), np.cumsum(size_b)
    at_a, at_b = np.arange(len(a)) + np.repeat(to_b - size_b, size_a), np.arange(len(b)) + np.repeat(to_a, size_b)
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = a, b
    marks[at_a[to_a - 1]], marks[at_b[to_b - 1]] = ord("|"), ord(";")
    letters, lengths = _decimals(max(5, len(str(ids.max()))))
    text = letters[ids]
    text[np.arange(len(ids)), lengths[ids]] = marks
    return text[text != 0][:-1].tobytes()


def _summarised(rows: pa.Table, counts: pa.Table) -> pa.Table:
    known = pd.Index(counts["pair"].to_numpy())
    n, best = counts["n"].to_numpy(), counts["best"].to_numpy()
    out = []
    for batch in rows.to_batches():
        lists = [batch.column(c) for c in COLUMNS]
        for columns in _per_text([(x.values.to_numpy(), x.offsets.to_numpy()) for x in lists]):
            links = top = total = 0
            for pairs, times in _links(*columns):
                at = known.get_indexer(pairs)
                links, top, total = links + int(times.sum()), top + int(times[best[at]].sum()), total + int((times * n[at]).sum())
            a, b, size_a, _ = columns
            out.append((len(a), len(b), len(size_a), links, top, total, hashlib.sha256(groups_text(*columns)).hexdigest() if len(a) else ""))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    summary = pa.table({c: pa.array([row[i] for row in out], pa.string() if c == "groups_sha256" else pa.int64()) for i, c in enumerate(names)})
    return summary.add_column(0, "doc_id", rows["doc_id"])


def align(docs: DataFrame, byte_level_path: str, pieces_path: str, id_column: str = "doc_id", text_column: str = "text", chunk_bytes: int = 4 << 20) -> tuple[DataFrame, DataFrame]:
    """Tokens of each text under both vocabularies, and the id pairs that each chunk of documents links.

    The first table has chunk, doc_id, a and b (ids), size_a and size_b (tokens
    per group); the second chunk, pair (a * 2**32 + b) and n (documents of the
    chunk that link the two).  The first vocabulary reads a space before the text, as the second
    adds one itself.  Texts that are missing or empty, or that a vocabulary does
    not give back byte by byte, have no tokens.  Rows that share an id are
    documents of their own.
    """
    files = []
    for path in (byte_level_path, pieces_path):
        with open(path, "rb") as file:
            files.append(file.read())
    rows = chunked(docs, id_column, text_column, chunk_bytes)
    kind = rows.schema["doc_id"].dataType.simpleString()
    lists = ", ".join(f"{c} array<int>" for c in COLUMNS)
    found = rows.groupBy("chunk").applyInArrow(_aligned(*files), f"chunk int, doc_id {kind}, {lists}, pair array<long>, n array<long>")
    found = stored_in_buckets(found, "chunk")
    pairs = found.where("pair is not null").select(F.col("chunk").alias("chunk"), F.explode(F.arrays_zip("pair", "n")).alias("linked")).select("chunk", "linked.*")
    return found.where("pair is null").select("chunk", "doc_id", *COLUMNS), pairs


def link_counts(pairs: DataFrame) -> DataFrame:
    """Documents per id pair over all chunks, and whether the pair is a best one of its first id."""
    totals = stored(pairs.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32)))
    return totals.join(totals.groupBy("a").agg(F.max("n").alias("most")), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def summarise(tokens: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per document its tokens, groups and links, the links that are best ones, the sum of their counts, and a digest of the groups."""
    asked = pairs.select("chunk", "pair").join(link_counts(pairs), "pair")
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.groupBy("chunk").cogroup(asked.groupBy("chunk")).applyInArrow(
        _summarised, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
