"""Benchmark items that occur in documents, up to a stated share of edits.

An item with room for ``k`` edits is cut into ``k + 1`` pieces.  Any passage within
``k`` edits of the item holds at least one piece unchanged, so an exact search for
all pieces finds every such passage.  Myers' bit-parallel edit distance then
checks the text around each hit.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 2_000_000  # benchmark text searched for in one pass


def normal(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` parts of the item, each with its offset."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class Pattern:
    """An item prepared for Myers' algorithm: one bit per character."""

    def __init__(self, item: str, edits: int):
        self.length, self.edits = len(item), edits
        self.bits: dict[str, int] = defaultdict(int)
        for i, letter in enumerate(item):
            self.bits[letter] |= 1 << i

    def find(self, text: str) -> tuple[int, int]:
        """Fewest edits between the item and any part of the text, and where the first such part ends."""
        every, top = (1 << self.length) - 1, 1 << (self.length - 1)
        up, down, score, best = every, 0, self.length, (self.length, 0)
        for end, letter in enumerate(text, 1):
            match = self.bits.get(letter, 0)
            across = match | down
            diagonal = (((match & up) + up) ^ up) | match
            rise, fall = down | ~(diagonal | up) & every, up & diagonal
            score += bool(rise & top) - bool(fall & top)
            rise, fall = rise << 1 & every, fall << 1 & every
            up, down = fall | ~(across | rise) & every, rise & across
            if score < best[0]:
                best = score, end
        return best


def _edges(text: str, start: int, end: int) -> bool:
    """Whether text[start:end] neither starts nor ends within a word."""
    return not (start and text[start - 1].isalnum() and text[start].isalnum() or end < len(text) and text[end - 1].isalnum() and text[end].isalnum())


def _searched(items: list[tuple[int, str]], rate: float, shortest: int):
    """Matches of the items in batches of documents."""

    def search(batches):
        machine, patterns = ahocorasick.Automaton(), []
        found: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, item) in enumerate(items):
            edits = int(len(item) * rate) if len(item) >= shortest else 0
            patterns.append(Pattern(item, edits))
            for offset, piece in pieces(item, edits):
                found[piece].append((number, offset + len(piece)))
        for piece, places in found.items():
            machine.add_word(piece, places)
        machine.make_automaton()
        for rows in batches if found else ():
            out = []
            for doc_id, raw in zip(rows["doc_id"], rows["text"]):
                text = normal(raw)
                starts: dict[int, list[int]] = defaultdict(list)
                for end, places in machine.iter(text):
                    for number, offset in places:
                        starts[number].append(end + 1 - offset)  # where the item would begin without edits
                for number, tried in starts.items():
                    pattern, best = patterns[number], None
                    if pattern.length < shortest:
                        best = min(((0, s + pattern.length) for s in tried if _edges(text, s, s + pattern.length)), default=None)
                    else:
                        for a, b in _joined(tried, pattern.length, pattern.edits):
                            edits, at = pattern.find(text[a:b])
                            if edits <= pattern.edits and (best is None or edits < best[0]):
                                best = edits, a + at
                    if best:
                        out.append((doc_id, items[number][0], *best))
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "edits", "end_char"])

    return search


def _joined(starts: list[int], length: int, edits: int) -> list[tuple[int, int]]:
    """Ranges of text that cover an item of that length around every start, overlapping ones as one.

    A hit only tells that the item begins within ``edits`` of the start, so each
    range reaches that far to both sides.
    """
    ranges: list[tuple[int, int]] = []
    for start in sorted(set(starts)):
        a, b = max(0, start - edits), max(0, start + length + edits)
        if ranges and a <= ranges[-1][1]:
            ranges[-1] = ranges[-1][0], b
        else:
            ranges.append((a, b))
    return ranges


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", rate: float = 0.05, shortest: int = 40) -> DataFrame:
    """Every (document, benchmark item) where the document holds the item within ``rate`` edits per character.

    Case and the amount of white space do not count.  Returns doc_id, item_id,
    edits (the fewest found) and end_char (where the first such passage ends in
    the normalised text).  Items of fewer than ``shortest`` characters must occur
    unchanged and as whole words.  Missing and empty texts match nothing; an id
    with several texts is found by any of them.  The benchmark is searched for in
    blocks of ``BLOCK_CHARS``, each in one pass over the documents, so its size is
    not limited by memory.
    """
    named = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    items = benchmark.select(benchmark[item_column].alias("item_id"), benchmark[item_text_column].alias("text"))
    kind = "doc_id long, item_id long, edits int, end_char int"
    leaks, block, size = None, [], 0

    def searched(block):
        part = named.mapInPandas(_searched(block, rate, shortest), kind)
        return part if leaks is None else leaks.unionAll(part)

    for row in items.where("item_id is not null").distinct().toLocalIterator():
        item = normal(row["text"])
        if not item:
            continue
        block.append((row["item_id"], item))
        size += len(item)
        if size >= BLOCK_CHARS:
            leaks, block, size = searched(block), [], 0
    leaks = searched(block)
    return leaks.groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "end_char")).alias("best")).select("doc_id", "item_id", "best.edits", "best.end_char")
