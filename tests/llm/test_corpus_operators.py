"""Operators that compare documents with each other, against brute force on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featureline.llm import chat, language_model, lines, near_sets, repeats, vectors


def _documents():
    """Made-up texts: copies, edited copies, shared passages, odd white space, empty and missing texts."""
    pick = random.Random(9)
    word = lambda: "".join(pick.choice(["ka", "Lo", "mi", "é", "tu."]) for _ in range(pick.randrange(1, 4)))
    base = [[word() for _ in range(pick.randrange(1, 90))] for _ in range(60)]
    passage = [word() for _ in range(30)]
    texts = []
    for words in base:
        texts.append(words)
        for _ in range(pick.randrange(3)):
            copy = [word() if pick.random() < 0.03 else w for w in words]
            texts.append(copy + passage if pick.random() < 0.3 else copy)
    gaps = [" ", " ", " ", "\n", "\t ", "  "]
    rows = ["".join(w + pick.choice(gaps) for w in t) for t in texts] + [None, "", " \n ", "one", "one", "two three", "a " * 60]
    return list(enumerate(rows, 10))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_documents(), "doc_id long, text string").repartition(3)


def test_repeated_passages(documents):
    found = {r.doc_id: r for r in repeats.remove_repeats(documents, length=8, chunk_bytes=4000).collect()}
    seen = set()
    for doc_id, text in _documents():
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 7):
            window = tuple(words[i : i + 8])
            if window in seen:
                gone[i : i + 8] = [True] * 8
            seen.add(window)
        assert bytes(found[doc_id].kept) == b" ".join(w for w, g in zip(words, gone) if not g)
        assert (found[doc_id].n_words, found[doc_id].n_removed) == (len(words), sum(gone))


def test_near_groups(documents):
    found = {r.doc_id: r for r in near_sets.near_groups(documents, length=3, percent=70, chunk_bytes=4000).collect()}
    sets = {}
    for doc_id, text in _documents():
        words = tuple((text or "").encode().lower().split())
        sets[doc_id] = {words[i : i + 3] for i in range(len(words) - 2)} or ({words} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_groups_shuffle_no_texts_but_those_they_compare(documents, monkeypatch):
    plans, write = [], near_sets.stored
    monkeypatch.setattr(near_sets, "stored", lambda df: plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString())) or write(df))
    near_sets.near_groups(documents, length=3, percent=70, chunk_bytes=4000)
    chosen = [plan for columns, plan in plans if columns == ["doc_id", "text"]]
    assert len(chosen) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(chunk#\d+, \d+\)", chosen[0])) == 1  # the ids asked for, not the texts


@pytest.mark.parametrize("least, options", [(1, {}), (3, {"min_words": 3})])
def test_repeated_lines(documents, least, options):
    found = {r.doc_id: r for r in lines.dedup_lines(documents, **options).collect()}
    earlier = []
    for doc_id, text in _documents():
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.encode().split())
            near = len(words) >= least and any(5 * len(words & e) >= 4 * len(words | e) for e in earlier)
            if len(words) >= least:
                earlier.append(words)
            if not near:
                kept.append(line)
        assert found[doc_id].text == (None if text is None else "\n".join(kept))


@pytest.mark.parametrize("percent", [40, 60])
def test_repeated_lines_at_other_similarities(spark, percent):
    pick = random.Random(percent)  # made-up lines: edited copies of a few, of very different lengths
    base = [[f"w{pick.randrange(400)}" for _ in range(pick.choice([1, 2, 3, 5, 9, 20, 60, 150]))] for _ in range(40)]
    rows = []
    for i in range(400):
        words = list(pick.choice(base))
        for _ in range(pick.randrange(1 + int(len(words) * (1 - percent / 100)) * 2)):
            at = pick.randrange(len(words) + 1)
            words[at : at + pick.randrange(2)] = pick.choice([[], [f"x{pick.randrange(50)}"]])
        rows.append((i, " ".join(words)))
    found = lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent).collect()
    sets = [set(text.split()) for _, text in rows]
    near = {i for i, a in enumerate(sets) if a and any(100 * len(a & b) >= percent * len(a | b) for b in sets[:i])}
    assert {r.doc_id for r in found if r.n_lines_removed} == near


def test_long_lines_with_nothing_in_common_are_not_compared(spark, monkeypatch):
    pick, pairs = random.Random(3), []
    rows = [(i, " ".join(f"w{int(3000 * pick.random() ** 2)}" for _ in range(170))) for i in range(400)]
    write = lines.stored
    monkeypatch.setattr(lines, "stored", lambda df: pairs.append(write(df)) or pairs[-1])
    found = lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_lines_removed > 0").count() == 0
    assert sum(df.count() for df in pairs if "doc_id_e" in df.columns) < len(rows)


def test_many_similar_lines_behind_others_are_not_compared_in_pairs(spark, monkeypatch):
    # made-up lines: 300 nearly equal ones, and before them one with each two of their words
    words, short = ["w" * (6 + i) for i in range(20)], "of to in"
    texts = [f"{a} {b} {short}" for i, a in enumerate(words) for b in words[:i]]
    before, written = len(texts), []
    texts += [f"{' '.join(words)} {short} n{i}" for i in range(300)]
    write = lines.stored
    monkeypatch.setattr(lines, "stored", lambda df: written.append(write(df)) or written[-1])
    found = lines.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in found.where("n_lines_removed > 0").collect()} == set(range(before + 1, len(texts)))
    assert sum(df.count() for df in written if "doc_id_e" in df.columns) < 40 * len(texts)


def _log_chance(text, counts, order):
    """log10 probability of a text by walking from the longest context to the shortest."""
    padded, total = b"\n" * order + text, 0.0
    for i in range(order, len(padded)):
        chance, ruled_out = 1.0, set()
        for k in range(order, -1, -1):
            seen = counts[padded[i - k : i]]
            left = {b: n for b, n in seen.items() if b not in ruled_out}
            if left:
                if padded[i] in left:
                    chance *= (left[padded[i]] - 0.5) / sum(left.values())
                    break
                chance *= 0.5 * len(left) / sum(left.values())
            ruled_out = set(seen)
        else:
            chance /= 256 - len(ruled_out)
        total += math.log10(chance)
    return total


@pytest.mark.parametrize("order, options", [(0, {"order": 0}), (3, {"order": 3}), (6, {})])
def test_language_model(documents, order, options):
    rows = language_model.score_texts(documents, F.col("doc_id") % 3 != 0, **options, chunk_bytes=4000).collect()
    tokens = {i: (t or "").encode().lower().split() for i, t in _documents()}
    words, counts = Counter(), defaultdict(Counter)
    for doc_id, text in tokens.items():
        if doc_id % 3:
            words.update([*text, "end"])
            data = b"\n" * order + b" ".join(text) + b"\n"
            for i in range(order, len(data)):
                for k in range(order + 1):
                    counts[data[i - k : i]][data[i]] += 1
    total = sum(words.values())
    for r in rows:
        own = [*tokens[r.doc_id], "end"]
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in own))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(words[w] > 0 for w in own), total)
        assert r.score == pytest.approx(_log_chance(b" ".join(tokens[r.doc_id]) + b"\n", counts, order))


def test_language_model_shuffles_only_the_answers_to_the_texts(documents):
    scored = language_model.score_texts(documents, F.col("doc_id") % 3 != 0, chunk_bytes=4000)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(chunk") == 1


def test_vectors(spark):
    pick = random.Random(4)
    rows = [(i, [pick.gauss(0, 1) for _ in range(6)], i % 2) for i in range(80)]
    rows += [(100 + i, [x + pick.gauss(0, 0.05) for x in rows[i % 7][1]], rows[i % 7][2]) for i in range(60)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 6, 0), (203, [1.0, None], 0), (204, [float("nan")] * 6, 0), (205, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vectors.near_vectors(table, leaf=30).collect()}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    good = [r for r in rows if r[0] < 201]
    true = {i: sum(1 for j, w, m in good if j != i and m == k and cosine(v, w) >= 0.98) for i, v, k in good}
    assert all(found[i].n_links <= n for i, n in true.items())
    assert sum(found[i].n_links for i in true) >= 0.9 * sum(true.values())
    assert all(found[i].n_links == 0 and found[i].kept for i in range(201, 206))


def test_a_pair_of_vectors_counts_in_the_first_leaf_it_shares():
    leaves = {1: [3, 5, 9], 2: [5, 9], 3: [9], 4: [3, 9]}
    links = Counter()
    for node in (3, 5, 9):
        own = [key for key in leaves if node in leaves[key]]
        rows = pd.DataFrame({"key": own, "node": node, "half": 0, "copies": 1, "embedding": [[1.0, 2.0]] * len(own), "earlier": [np.array([x for x in leaves[k] if x < node], int) for k in own]})
        found = vectors._linked(0.98)(rows)
        assert set(found["least"]) == {1}
        links.update(dict(zip(found["key"], found["links"].tolist())))
    assert links == {key: 3 for key in leaves}


def test_vectors_with_repeated_ids(spark):
    v, w = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, v, 0), (1, v, 0), (2, v, 0), (3, w, 0), (3, v, 0), (4, w, 1), (None, v, 0)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == len(rows)
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 0, 4), (None, 0, None)}


def test_equal_vectors_of_other_labels_or_with_a_negative_zero(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [1.0, -0.0], "a"), (3, [1.0, 0.0], "b"), (4, [2.0, 0.0], "b"), (5, [1.0, 0.0, 0.0], "b"), (6, [], "b")]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}


def test_vectors_go_to_their_leaves_without_a_join(spark, monkeypatch):
    pick, plans = random.Random(2), []
    rows = [(i, [pick.gauss(0, 1) for _ in range(4)], 0) for i in range(200)]
    write = vectors.stored
    monkeypatch.setattr(vectors, "stored", lambda df: plans.append((df.columns, df._jdf.queryExecution().optimizedPlan().toString())) or write(df))
    vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), trees=2, leaf=60)
    compared = [plan for columns, plan in plans if columns == ["key", "links", "least"]]
    assert len(compared) == 2 and not any("Join" in plan for plan in compared)


def test_language_model_in_many_parts(documents, monkeypatch):
    score = lambda: {r.doc_id: r.score for r in language_model.score_texts(documents, F.col("doc_id") % 3 != 0).collect()}
    whole = score()
    monkeypatch.setattr(language_model, "PART_ROWS", 50)
    assert score() == pytest.approx(whole)


def test_chats(spark):
    # made-up chat turns
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"),
            (4, 1, None, None), (4, 0, "user", "hi"), (4, 0, "user", "hi"), (5, None, "user", "x"), (None, 0, "user", "hi")]
    out = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: r.n_turns for r in out} == {2: 2, 4: 2, 5: 1}
    assert next(r.text for r in out if r.conv_id == 4) == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>unknown\n<|im_end|>"


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).count() == near_sets.near_groups(docs).count() == lines.dedup_lines(docs).count() == 0
    assert language_model.score_texts(docs, F.lit(True)).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
