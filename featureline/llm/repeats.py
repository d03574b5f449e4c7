"""Removal of long word passages that already occur earlier in the corpus.

A window is ``length`` consecutive words of one document.  Every window has an
anchor, the run of ``ANCHOR`` words within it whose key is least, so equal
windows have equal anchors and only about one word in seven starts an anchor.

First pass: each chunk of documents sketches how often its anchors occur.  The
sketches are merged by cell, which can only overestimate a window's count.
Second pass: the windows whose anchor falls into a cell counted more than once
are grouped exactly by 128-bit keys, so no repeat is lost; all other windows are
proven unique and never leave their chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.llm.corpus import chunked
from featureline.llm.words import Words, blocks, encoded, signed, windows

ANCHOR = 8
CELL_BITS = 40  # width of the sketch; cells are stored only where counted


class _Passages:
    """Windows and anchors of a block of texts."""

    def __init__(self, texts: list[bytes], length: int):
        words = Words(texts, lower=False, lanes=2)
        self.bounds = words.bounds
        self.inside = words.whole(length)
        self.high, self.low = (signed(windows(words.keys[lane], length, lane)) for lane in (0, 1))
        size = min(ANCHOR, length)
        least, reach = windows(words.keys[0], size), 1
        while reach < length - size + 1:  # running minimum over all anchors of a window, by doubling
            step = min(reach, length - size + 1 - reach)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            reach += step
        self.cells = (least >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _sketched(length: int):
    """Cells of the anchors in a chunk, each with its count."""

    def sketch(rows: pd.DataFrame) -> pd.DataFrame:
        texts = encoded(rows["text"])
        found = []
        for a, b in blocks(texts):
            passages = _Passages(texts[a:b], length)
            owner = np.repeat(np.arange(b - a), np.diff(passages.bounds))[: len(passages.inside)][passages.inside]
            cells = passages.cells[passages.inside]
            new = np.ones(len(cells), bool)  # an anchor carried on by the next window of the text is the same one
            new[1:] = (cells[1:] != cells[:-1]) | (owner[1:] != owner[:-1])
            found.append(cells[new])
            # a repeat inside one run of equal anchors needs the same words to recur within it
            run = np.cumsum(new)
            keys = passages.high[passages.inside]
            again = pd.DataFrame({"run": run, "key": keys}).duplicated().to_numpy()
            found.append(cells[again])
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        return pd.DataFrame({"chunk": rows["chunk"].iloc[0], "cell": cells, "n": counts.astype(np.int32)})

    return sketch


def _suspected(length: int):
    """Keys of the windows of a chunk that the merged sketch counts more than once, each with its least document."""

    def suspect(rows: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        texts, ids = encoded(rows["text"]), rows["doc_id"].to_numpy()
        cells = pd.Index(repeated["cell"])
        found = []
        for a, b in blocks(texts):
            passages = _Passages(texts[a:b], length)
            owner = np.repeat(np.arange(a, b), np.diff(passages.bounds))[: len(passages.inside)]
            wanted = passages.inside.copy()
            wanted[wanted] = cells.get_indexer(passages.cells[wanted]) >= 0
            found.append(pd.DataFrame({"high": passages.high[wanted], "low": passages.low[wanted], "first_doc": ids[owner[wanted]]}))
        out = pd.concat(found).sort_values("first_doc", kind="stable")
        out["twice"] = out.duplicated(["high", "low"], keep=False)
        out = out.drop_duplicates(["high", "low"])
        out.insert(0, "chunk", rows["chunk"].iloc[0] if len(rows) else 0)
        return out

    return suspect


def _stripped(length: int):
    """The texts of a chunk without the words of windows that started earlier."""

    def strip(rows: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        texts, ids = encoded(rows["text"]), rows["doc_id"].to_numpy()
        known = pd.MultiIndex.from_frame(earlier[["high", "low"]]) if len(earlier) else None
        highs = pd.Index(earlier["high"].unique())
        first_docs = earlier["first_doc"].to_numpy()
        out = []
        for a, b in blocks(texts):
            passages = _Passages(texts[a:b], length)
            count = int(passages.bounds[-1])
            owner = np.repeat(np.arange(a, b), np.diff(passages.bounds))
            hit = passages.inside.copy()
            if known is None:
                hit[:] = False
            else:
                hit[hit] = highs.get_indexer(passages.high[hit]) >= 0
            at = np.flatnonzero(hit)
            if len(at):
                keys = pd.MultiIndex.from_arrays([passages.high[at], passages.low[at]])
                place = known.get_indexer(keys)
                at, place, keys = at[place >= 0], place[place >= 0], keys[place >= 0]
                again = pd.DataFrame({"doc": owner[at], "high": passages.high[at], "low": passages.low[at]}).duplicated().to_numpy()
                at = at[(first_docs[place] < ids[owner[at]]) | again]
            cover = np.zeros(count + 1, np.int32)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length, -1)
            gone = np.cumsum(cover)[:count] > 0
            for i in range(a, b):
                lost = gone[passages.bounds[i - a] : passages.bounds[i - a + 1]]
                words = texts[i].split()
                kept = words if not lost.any() else [w for w, x in zip(words, lost) if not x]
                out.append((ids[i], len(words), int(lost.sum()), b" ".join(kept)))
        return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"])

    return strip


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 20, chunk_bytes: int = 16 << 20) -> DataFrame:
    """Remove every word covered by a ``length``-word window that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document; windows are judged on the input.  Returns per row: doc_id, n_words,
    n_removed and kept (UTF-8 bytes of the words left, joined by one space).
    Missing and short texts keep their words.  Rows that share an id count as
    one place for windows of other documents, and keep what only they share.
    """
    rows = chunked(docs, id_column, text_column, chunk_bytes)
    cells = rows.groupBy("chunk").applyInPandas(_sketched(length), "chunk int, cell long, n int")
    repeated = cells.withColumn("n", F.sum("n").over(Window.partitionBy("cell"))).where("n > 1").select("chunk", "cell")
    suspects = rows.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInPandas(
        _suspected(length), "chunk int, high long, low long, first_doc long, twice boolean"
    )
    return _answered(rows, suspects, length)


def _answered(rows: DataFrame, suspects: DataFrame, length: int) -> DataFrame:
    """Tell each chunk the first document of the windows that it repeats or that start in earlier documents."""
    first = suspects.withColumn("least", F.min("first_doc").over(Window.partitionBy("high", "low")))
    first = first.where("twice or least < first_doc").select("chunk", "high", "low", F.col("least").alias("first_doc"))
    return rows.groupBy("chunk").cogroup(first.groupBy("chunk")).applyInPandas(
        _stripped(length), "doc_id long, n_words long, n_removed long, kept binary"
    )
