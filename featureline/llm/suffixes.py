"""Removal of byte passages that already occur in an earlier document, by sorting suffixes.

A window is ``length`` consecutive bytes of one document.  Its anchor is the
leftmost run of ``GRAM`` bytes within it whose hash is least, so equal windows
have equal anchors at equal places.  Consecutive windows with the same anchor form
a stretch, and stretches rather than windows are compared across the corpus:

* an anchor that occurs in one document only repeats nothing;
* an anchor whose stretches are all equal is settled by the least document;
* for the rest, the suffixes that start at the windows are merge-sorted.  Two
  suffixes are compared by the hashes of their prefixes: a binary search finds how
  far they agree, and the next byte decides.  Equal windows are then neighbours,
  which is verified on their bytes.

Stretches are dealt to tasks by their anchor.  Those of an anchor with very many
are cut into single windows first and dealt by window, so that they spread.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.llm.corpus import chunked, stored
from featureline.llm.words import _letters, _tables, blocks, encoded, mixed, signed

GRAM = 24
PLACE_BITS = np.uint64(31)  # places within a block of texts
BUCKET_ROWS = 50_000  # stretches that one task sorts
NO_ID = (1 << 63) - 1  # stands for a missing id, behind all others


class Prefixes:
    """Hashes of all substrings of some bytes, from hashes of their prefixes."""

    def __init__(self, data: np.ndarray, lane: int = 0):
        size = max(1 << 21, 1 << int(len(data)).bit_length())
        up, self.down = _tables(lane, size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_letters(lane, False)[data] * up[: len(data)], out=self.sums[1:])

    def keys(self, starts, sizes) -> np.ndarray:
        return (self.sums[starts + sizes] - self.sums[starts]) * self.down[starts]


def common(hashes: Prefixes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many of their first ``length`` bytes the suffixes at a and b share, by binary search."""
    shared = np.zeros(len(a), np.int64)
    for step in [1 << i for i in reversed(range(length.bit_length()))]:
        open_ = np.flatnonzero(shared + step <= length)
        x, y = a[open_] + shared[open_], b[open_] + shared[open_]
        shared[open_[hashes.keys(x, step) == hashes.keys(y, step)]] += step
    return shared


def sort_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by group and first ``length`` bytes, and whether each equals the one before it.

    A merge sort of all groups at once: each suffix finds its rank in the
    neighbouring run by binary search.
    """
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(order) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[first, len(order)])
    begin, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
    hashes, width, place = Prefixes(data), 1, np.arange(len(order))
    while width < sizes.max(initial=0):
        run = (place - begin) // width
        other = begin + (run ^ 1) * width
        at = np.flatnonzero(other < end)
        low, high = other[at].copy(), np.minimum(other[at] + width, end[at])
        right = run[at] % 2 == 1  # of equal suffixes, those of the left run come first
        own, floor = starts[order[at]], low.copy()
        while len(busy := np.flatnonzero(low < high)):
            middle = (low[busy] + high[busy]) // 2
            a, b = starts[order[middle]], own[busy]
            shared = common(hashes, a, b, length)
            ended = shared == length
            step = np.minimum(shared, length - 1)
            before = np.where(ended, right[busy], data[a + step] < data[b + step])
            low[busy[before]], high[busy[~before]] = middle[before] + 1, middle[~before]
        target = place.copy()
        pair = begin[at] + (run[at] & ~1) * width
        target[at] = pair + (place[at] - begin[at] - run[at] * width) + (low - floor)
        moved = np.empty_like(order)
        moved[target] = order
        order, width = moved, width * 2
    equal = np.zeros(len(order), bool)
    if len(order) > 1:
        a, b = starts[order[:-1]], starts[order[1:]]
        equal[1:] = (groups[1:] == groups[:-1]) & (hashes.keys(a, length) == hashes.keys(b, length))
        reach = np.arange(length)
        for cut in range(0, len(a), 100_000):
            same = np.flatnonzero(equal[1:][cut : cut + 100_000]) + cut
            if (data[a[same][:, None] + reach] != data[b[same][:, None] + reach]).any():  # different bytes with one hash
                return _sorted_plainly(data, starts, groups[np.argsort(order)], length)
    return order, equal


def _sorted_plainly(data, starts, groups, length):
    keys = [(g, data[s : s + length].tobytes()) for g, s in zip(groups.tolist(), starts.tolist())]
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return np.array(order), np.array([i > 0 and keys[order[i]] == keys[order[i - 1]] for i in range(len(order))])


class _Stretches:
    """Stretches of a block of texts: first window, number of windows, place of the anchor, owner and keys."""

    def __init__(self, texts: list[bytes], length: int):
        gram = min(GRAM, length)
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.bounds = np.cumsum([0] + [len(t) for t in texts])
        hashes = Prefixes(self.data)
        count = max(0, len(self.data) - length + 1)
        starts = np.arange(count + length - gram if count else 0)
        grams = mixed(hashes.keys(starts, gram))
        least, reach = (grams >> PLACE_BITS << PLACE_BITS) | starts.astype(np.uint64), 1
        while reach < length - gram + 1:  # running minimum over the grams of a window, by doubling
            step = min(reach, length - gram + 1 - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        inside = np.ones(count, bool)
        for end in self.bounds[1:-1]:  # windows that would reach into the next text
            inside[max(0, end - length + 1) : end] = False
        at = np.flatnonzero(inside)
        anchor = (least[at] & np.uint64((1 << 31) - 1)).astype(np.int64)
        new = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(at) else np.empty(0, np.int64)
        self.start, self.windows = at[new], np.diff(np.r_[new, len(at)])
        self.place = anchor[new] - self.start
        self.owner = np.searchsorted(self.bounds, self.start, side="right") - 1
        # 40 bits tell anchors apart well enough, as their stretches are compared too, and take less room when dealt
        self.anchor = signed(grams[anchor[new]] >> np.uint64(24) << np.uint64(24))
        size = self.windows + length - 1
        key = Prefixes(self.data, 1).keys(self.start, size)
        self.key = signed(mixed(key + (size * 1024 + self.place).astype(np.uint64)))


def _ordered(rows: pd.DataFrame) -> tuple[list[bytes], np.ndarray]:
    return encoded(rows["text"]), rows["doc_id"].to_numpy(np.int64)


def _sketched(length: int):
    """Different stretches of a chunk, each with its least document and whether others of the chunk hold it too."""

    def sketch(rows: pd.DataFrame) -> pd.DataFrame:
        texts, ids = _ordered(rows)
        parts = [(s.anchor, s.key, ids[a + s.owner]) for a, b in blocks(texts) for s in [_Stretches(texts[a:b], length)]]
        anchor, stretch, doc = (np.concatenate(p) for p in zip(*parts)) if parts else np.empty((3, 0), np.int64)
        order = np.argsort(stretch)  # equal stretches have equal anchors
        stretch, doc = stretch[order], doc[order]
        first = np.flatnonzero(np.r_[True, stretch[1:] != stretch[:-1]]) if len(order) else np.empty(0, np.int64)
        least, most = (f.reduceat(doc, first) if len(first) else first for f in (np.minimum, np.maximum))
        return pd.DataFrame({"chunk": rows["chunk"].iloc[0], "anchor": anchor[order[first]], "stretch": stretch[first], "doc": least, "several": most > least})

    return sketch


_CUT = "chunk int, anchor long, stretch long, doc long, several boolean, place int, shift int, bucket long, bytes binary"


def _cut_out(length: int):
    """Bytes of a chunk's stretches that are still to be compared; those of crowded anchors window by window."""

    def cut(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        texts, _ = _ordered(rows)
        left = wanted.set_index("stretch")
        found = []
        for a, b in blocks(texts) if len(left) else ():
            s = _Stretches(texts[a:b], length)
            row = left.index.get_indexer(s.key)
            at = np.flatnonzero(row >= 0)
            at = at[np.unique(s.key[at], return_index=True)[1]]
            crowded = left["crowded"].to_numpy(bool)[row[at]]
            times = np.where(crowded, s.windows[at], 1)
            shift = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at, crowded = np.repeat(at, times), np.repeat(crowded, times)
            start = s.start[at] + shift
            size = np.where(crowded, length, s.windows[at] + length - 1)
            bucket = np.where(crowded, signed(mixed(Prefixes(s.data).keys(start, size))), s.anchor[at])
            data = s.data.tobytes()
            cuts = [data[i : i + n] for i, n in zip(start.tolist(), size.tolist())]
            found.append(pd.DataFrame({"stretch": s.key[at], "place": s.place[at] - shift, "shift": shift, "bucket": bucket, "bytes": cuts}))
        if not found:
            return pd.DataFrame({name.split()[0]: [] for name in _CUT.split(", ")})
        out = pd.concat(found).drop_duplicates(["stretch", "shift"]).join(left[["anchor", "doc", "several"]], on="stretch")
        out["chunk"] = rows["chunk"].iloc[0]
        return out[[name.split()[0] for name in _CUT.split(", ")]]

    return cut


def _compared(length: int):
    """Windows of the stretches of some anchors that other documents hold too, with the least of these."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        distinct = rows.sort_values("doc").drop_duplicates(["stretch", "shift"])
        least, shift = distinct["doc"].to_numpy(), distinct["shift"].to_numpy()
        sizes = distinct["bytes"].map(len).to_numpy()
        data = np.frombuffer(b"".join(distinct["bytes"]), dtype=np.uint8)
        windows = sizes - length + 1
        owner = np.repeat(np.arange(len(distinct)), windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = (np.cumsum(sizes) - sizes)[owner] + offset
        # equal windows have their anchor at the same place, so only those are sorted together
        anchor = pd.factorize(distinct["anchor"])[0][owner]
        order, equal = sort_suffixes(data, start, anchor * 4096 + distinct["place"].to_numpy(np.int64)[owner] - offset, length)
        runs = np.flatnonzero(~equal)
        first = np.empty(len(order), np.int64)
        if len(order):
            first[order] = np.repeat(np.minimum.reduceat(least[owner[order]], runs), np.diff(np.r_[runs, len(order)]))
        # neighbouring windows with one first document are told together
        new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (first[1:] != first[:-1])]) if len(order) else np.empty(0, np.int64)
        last = np.r_[new[1:], len(order)][: len(new)] - 1
        told = pd.DataFrame({"stretch": distinct["stretch"].to_numpy()[owner[new]], "shift": shift[owner[new]], "low": offset[new], "high": offset[last], "first_doc": first[new]})
        out = rows[["chunk", "stretch", "shift", "doc", "several"]].merge(told, on=["stretch", "shift"])
        out["low"], out["high"] = out["low"] + out["shift"], out["high"] + out["shift"]
        return out[out["several"] | (out["first_doc"] < out["doc"])][["chunk", "stretch", "low", "high", "first_doc"]]

    return compare


def _stripped(length: int):
    """The texts of a chunk without the bytes of windows that earlier documents hold."""

    def strip(rows: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        texts, ids = _ordered(rows)
        earlier = earlier.sort_values("stretch")
        keys, low, high, first = (earlier[c].to_numpy(np.int64) for c in ("stretch", "low", "high", "first_doc"))
        out = []
        for a, b in blocks(texts):
            s = _Stretches(texts[a:b], length)
            begin, end = np.searchsorted(keys, s.key), np.searchsorted(keys, s.key, side="right")
            at = np.repeat(np.arange(len(s.key)), end - begin)
            told = np.arange(len(at)) - np.repeat(np.cumsum(end - begin) - end, end - begin)
            hit = first[told] < ids[a + s.owner[at]]
            at, told = at[hit], told[hit]
            cover = np.zeros(len(s.data) + 1, np.int64)
            np.add.at(cover, s.start[at] + low[told], 1)
            np.add.at(cover, s.start[at] + np.minimum(high[told], s.windows[at] - 1) + length, -1)
            gone = np.cumsum(cover)[:-1] > 0
            for i, (x, y) in enumerate(zip(s.bounds, s.bounds[1:]), a):
                lost = gone[x:y]
                spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
                out.append((ids[i], y - x, int(lost.sum()), spans, s.data[x:y][~lost].tobytes() if spans else texts[i]))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return strip


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50,
                          chunk_bytes: int = 8 << 20, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Texts count as UTF-8 and are judged as given, not by what is left.  Returns
    per row: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the
    bytes left).  Missing and short texts lose nothing.  Rows that share an id do
    not count as earlier than each other; rows without an id come last.
    """
    rows = chunked(docs.select(F.coalesce(docs[id_column].cast("long"), F.lit(NO_ID)).alias("doc_id"), docs[text_column].alias("text")), "doc_id", "text", chunk_bytes)
    sketch = rows.groupBy("chunk").applyInPandas(_sketched(length), "chunk int, anchor long, stretch long, doc long, several boolean")
    same = Window.partitionBy("anchor")
    met = sketch.select("*", F.min("doc").over(same).alias("first_doc"), (F.max("doc").over(same) > F.min("doc").over(same)).alias("spread"), F.max("several").over(same).alias("within"),
                        (F.min("stretch").over(same) < F.max("stretch").over(same)).alias("mixed"), (F.count("*").over(same) > bucket_rows).alias("crowded"))
    met = stored(met.where("(spread or within) and (mixed or several or first_doc < doc)").drop("spread", "within"))
    settled = met.where("not mixed").select("chunk", "stretch", F.lit(0).alias("low"), F.lit(length).alias("high"), "first_doc")
    texts = rows.groupBy("chunk").cogroup(met.where("mixed").groupBy("chunk")).applyInPandas(
        _cut_out(length), _CUT)
    count = max(1, -(-met.where("mixed").count() // bucket_rows))
    compared = texts.groupBy(F.pmod(F.xxhash64("bucket"), F.lit(count)).alias("task")).applyInPandas(
        _compared(length), "chunk int, stretch long, low int, high int, first_doc long")
    kept = rows.groupBy("chunk").cogroup(settled.unionAll(compared).groupBy("chunk")).applyInPandas(
        _stripped(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
