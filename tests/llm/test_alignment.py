"""Links between two tokenisations against a plain walk over their tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from featureline.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_merging_in_pieces_finds_every_shared_end():
    pick = random.Random(2)
    for _ in range(300):
        a, b = (np.array(sorted(pick.sample(range(60), pick.randrange(30))), dtype=np.int64) for _ in range(2))
        assert alignment.shared_ends(a, b, pick.randrange(1, 9)).tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def _plain(tokens, text):
    """Groups of a text as lists of ids, from the offsets where both tokenisations end."""
    sides = []
    other = Tokenizer.from_file(PATHS[0])
    other.encode_special_tokens = True
    for ids, table in ((other.encode(" " + text, add_special_tokens=False).ids, tokens.first_bytes), (tokens.second.encode(text), tokens.second_bytes)):
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return []
        ends, at = [], 0
        for i in ids:
            at += len(table[i])
            ends.append((at, i))
        sides.append(ends)
    shared, before, groups = sorted(set(e for e, _ in sides[0]) & set(e for e, _ in sides[1])), 0, []
    for end in shared:
        groups.append([[i for e, i in side if before < e <= end] for side in sides])
        before = end
    return groups


def test_links_equal_a_plain_walk(spark):
    texts = ["The lighthouse keeper's unbelievable story", "the keeper", "Größe, naïveté 漢字 \U0001f600!", "<|endoftext|> <0x41> </s>", "a▁b", "two  spaces\n\nand lines ", " x", "aaaaaaaaaaaaaaaaaaaaaaaaaaa" * 9, "the keeper"]
    rows = [*enumerate(texts), (20, None), (21, ""), (22, "the keeper " * 300)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, a string").repartition(3)
    tokens = alignment.Tokens(*(open(path, "rb").read() for path in PATHS))
    groups = {i: _plain(tokens, t) if t else [] for i, t in rows}
    linked = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    counts = Counter(pair for pairs in linked.values() for pair in pairs)
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    found = {r.doc_id: tuple(r)[1:] for r in alignment.summarise(*alignment.align(table, *PATHS, chunk_bytes=500)).collect()}
    for i, g in groups.items():
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        best = sum(n for (a, b), n in linked[i].items() if counts[a, b] == most[a])
        assert found[i] == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), linked[i].total(), best,
                            sum(n * counts[pair] for pair, n in linked[i].items()), hashlib.sha256(text.encode()).hexdigest() if g else ""), i
    assert sum(not g for g in groups.values()) < 6
    assert alignment.summarise(*alignment.align(table.limit(0), *PATHS)).count() == 0


def test_tokens_of_words_are_those_of_the_whole_text():
    pick, tokens = random.Random(4), alignment.Tokens(*(open(path, "rb").read() for path in PATHS))
    texts = ["".join(pick.choice("  \n\t\u3000\xa0ab's1.é漢") for _ in range(pick.randrange(1, 400))) for _ in range(40)] + ["a▁b c", "x ", " "]
    for text, (a, b, size_a, size_b) in zip(texts, alignment._per_text(tokens.groups(texts))):
        groups = _plain(tokens, text)
        assert [a.tolist(), b.tolist()] == [[i for g in groups for i in g[side]] for side in (0, 1)], text
        assert list(zip(size_a, size_b)) == [(len(x), len(y)) for x, y in groups], text


def test_stored_tokens_meet_the_counts_without_a_shuffle(spark, capsys):
    table = spark.createDataFrame([(i, f"the keeper {i}") for i in range(9)], "doc_id long, text string")
    tokens, _ = alignment.align(table, *PATHS, chunk_bytes=40)
    tokens.groupBy("chunk").count().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_large_groups_are_counted_by_distinct_ids(monkeypatch):
    pick = np.random.default_rng(5)
    sizes_a, sizes_b = np.array([1, 9, 2, 30, 1]), np.array([2, 8, 1, 20, 1])
    a, b = pick.integers(0, 6, sizes_a.sum()), pick.integers(0, 6, sizes_b.sum())
    total = lambda: sum((Counter(dict(zip(*np.unique(np.repeat(p, n), return_counts=True)))) for p, n in alignment._links(a, b, sizes_a, sizes_b)), Counter())
    plain = total()
    monkeypatch.setattr(alignment, "LINKS", 20)
    assert total() == plain and plain.total() == (sizes_a * sizes_b).sum()
