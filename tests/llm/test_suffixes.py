"""Suffix sorting and the removal of repeated bytes, against trying every window."""

import os
import random

import numpy as np
import pandas as pd

from featureline.llm import suffixes


def _plain(rows, length):
    """Every text without the bytes that strings of documents with smaller ids cover."""
    seen, out = {}, {}
    texts = [(i if i is not None else 1 << 62, (t or "").encode()) for i, t in rows]
    for i, data in texts:
        for p in range(len(data) - length + 1):
            window = data[p : p + length]
            seen[window] = min(seen.get(window, i), i)
    found = []
    for i, data in texts:
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - length + 1):
            if seen[data[p : p + length]] < i:
                gone[p : p + length] = True
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        found.append((i, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])))
    return sorted(found)


def test_suffix_order_equals_plain_sorting():
    pick = np.random.default_rng(1)
    data = np.frombuffer(b"abab" * 60 + pick.integers(97, 99, 800, dtype=np.uint8).tobytes() + b"ba" * 50, np.uint8)
    starts, groups = pick.integers(0, len(data) - 20, 500), pick.integers(0, 7, 500)
    order, equal = suffixes.sort_suffixes(data, starts, groups, 20)
    keys = [(g, data[s : s + 20].tobytes()) for s, g in zip(starts, groups)]
    assert [keys[i] for i in order] == sorted(keys)
    assert equal.tolist() == [i > 0 and keys[order[i]] == keys[order[i - 1]] for i in range(500)]
    assert [x.tolist() for x in suffixes._sorted_plainly(data, starts, groups, 20)] == [sorted(range(500), key=keys.__getitem__), equal.tolist()]


def test_sorting_survives_hashes_that_collide(monkeypatch):
    monkeypatch.setattr(suffixes.Prefixes, "keys", lambda self, starts, sizes: np.zeros(len(starts), np.uint64))
    data = np.frombuffer(b"dcba" * 3, np.uint8)
    order, equal = suffixes.sort_suffixes(data, np.arange(8), np.zeros(8, int), 4)
    assert [data[i : i + 4].tobytes() for i in order] == sorted(data[i : i + 4].tobytes() for i in range(8)) and equal.sum() == 4


def test_sketch_holds_each_stretch_once_with_its_least_document():
    text = "".join(random.Random(5).choices("abcdef", k=400))
    rows = pd.DataFrame({"chunk": 3, "doc_id": [9, 4, 7, 7], "text": [text, text, "z" * 60, "z" * 60]})
    sketch = suffixes._sketched(50)(rows)
    assert sketch["stretch"].is_unique and len(sketch) > 5
    assert set(zip(sketch["doc"], sketch["several"])) == {(4, True), (7, False)}
    assert (sketch["anchor"] % (1 << 24) == 0).all()
    assert suffixes._sketched(50)(rows.assign(text="short")).empty


def test_removed_bytes_equal_trying_every_window(spark):
    pick = random.Random(12)  # made-up texts that share passages, repeat within themselves, or hold one letter only
    some = lambda n: "".join(pick.choice("abcdé \n") for _ in range(n))
    passages = [some(pick.randrange(30, 200)) for _ in range(12)]
    rows = [(i, some(pick.randrange(60)) + "".join(pick.choice(passages) + some(pick.randrange(9)) for _ in range(pick.randrange(4)))) for i in range(150)]
    rows += [(500 - i, passages[0] * (i % 3 + 1)) for i in range(60)] + [(600, "a" * 300), (601, "a" * 70), (602, "a" * 40), (603, "ab" * 90), (604, "ba" * 80)]
    rows += [(700, None), (701, ""), (702, passages[1]), (702, passages[1]), (None, passages[2]), (-5, passages[3]), (800, some(20_000)), (801, some(99))]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(4)
    for bucket_rows in (100, 2):  # the second cuts nearly all stretches into windows
        found = suffixes.remove_repeated_bytes(table, chunk_bytes=4000, bucket_rows=bucket_rows).collect()
        assert sorted((r.doc_id if r.doc_id is not None else 1 << 62, *r[1:4], bytes(r.kept)) for r in found) == _plain(rows, 50)
    assert suffixes.remove_repeated_bytes(table.limit(0)).count() == 0


def test_given_documents_equal_trying_every_window(spark, sf0001):
    docs = pd.read_parquet(os.path.join(sf0001, "documents.parquet"), columns=["doc_id", "text"])
    found = suffixes.remove_repeated_bytes(spark.read.parquet(os.path.join(sf0001, "documents.parquet"))).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in found) == _plain(list(docs.itertuples(index=False)), 50)
