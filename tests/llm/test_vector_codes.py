"""Vector codes against the same rounds in plain Python integers."""

import hashlib
import math
import random

import numpy as np
from featureline.llm import vector_codes


def _plain(rows, parts, entries, rounds):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(near(v[p], book)[1], []).append(v[p])
            for k, found in members.items():
                book[k] = [sum(c) // len(found) for c in zip(*found)]
    coded = {i: [near(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ("".join(f"{k:02x}" for _, k in c), sum(d for d, _ in c)) for i, c in coded.items()}


def test_codes_equal_plain_rounds(spark):
    pick = random.Random(6)
    rows = [(i, [pick.choice([-1.5, -0.3, 0.0, 0.2, 0.7]) + pick.gauss(0, 0.02) for _ in range(8)], pick.choice([None, 1, 2])) for i in range(300)]
    rows += [(300 + i, rows[7][1], 1) for i in range(150)]  # one large group of copies
    odd = [(-4, None, 1), (-3, [1.0, None] * 4, 1), (-2, [float("nan")] * 8, 1), (-1, [float("inf")] * 8, 2), (999, [1.0], 1), (998, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5)
    books, codes = _plain(rows, 4, 12, 3)
    found = vector_codes.fit_codebooks(table, entries=12, rounds=3)
    assert found.tolist() == books
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert vector_codes.codebooks_digest(found) == hashlib.sha256(text.encode()).hexdigest()
    out = vector_codes.with_label_error(vector_codes.encode_vectors(table, found)).collect()
    assert {r.vec_id: (r.code, r.error) for r in out} == codes and len(out) == len(rows)
    for label in (None, 1, 2):
        total = sum(codes[i][1] for i, _, k in rows if k == label)
        assert {r.label_error for r in out if r.label == label} == {total}


def test_large_components_and_ties():
    entries = np.array([[5, 5], [-5, 5], [5, 5], [1 << 27, 0]])
    found, distance = vector_codes.nearest(np.array([[0, 5], [5, 6], [(1 << 27) - 1, 1]]), entries)
    assert found.tolist() == [0, 0, 3] and distance.tolist() == [25, 1, 2]


def test_table_without_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.encode_vectors(table, vector_codes.fit_codebooks(table)).count() == 0
