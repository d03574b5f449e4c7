"""Refitted bands against trying every edge, and the forest and feature shares against separate calculations."""

import hashlib
import math
import random

import pandas as pd
import pytest

from featureline.plans import bands, forest, jobs


def _tried(pairs, most, floor=0.01):
    """Bands of (value, label) pairs by trying every edge at every step."""
    edges, values = [], sorted({v for v, _ in pairs})

    def cut(edges):
        bounds = [-math.inf, *sorted(edges), math.inf]
        return [[y for v, y in pairs if a <= v < b] for a, b in zip(bounds, bounds[1:])]

    total = lambda parts: sum(sum(p) ** 2 / len(p) for p in parts)
    while len(edges) < most - 1:
        options = []
        for value in set(values) - set(edges):
            parts = cut([*edges, value])
            if min(map(len, parts)) >= max(1, floor * len(pairs)):
                options.append((total(parts), value))
        best = max(options, default=(0, 0))[0]
        if best <= total(cut(edges)) * (1 + 1e-9):
            break
        edges.append(min(v for s, v in options if s >= best * (1 - 1e-9)))
    return [(i, e, len(p), sum(p)) for i, (e, p) in enumerate(zip([None, *sorted(edges)], cut(edges)))]


def test_bands_equal_trying_every_edge(spark):
    pick = random.Random(8)
    sets = {
        "steps": [(float(v), int(pick.random() < (0.2, 0.8, 0.4, 0.9)[v // 10])) for v in (pick.randrange(40) for _ in range(400))],
        "mirrored": [(v, y) for v, y in [(1.0, 1), (2.0, 0), (3.0, 0), (4.0, 1)] for _ in range(5)],  # two first edges tie
        "rare": [(0.0, 0)] * 150 + [(9.0, 1)],  # the only edge leaves too few rows
        "same": [(-3.5, 1)] * 4,
        "pure": [(float(v), 0) for v in range(9)],
    }
    rows = [(f, v, y) for f, pairs in sets.items() for v, y in pairs] + [("steps", None, 1), ("steps", math.nan, 1), ("unasked", 1.0, 1)]
    table = spark.createDataFrame(rows, "feature string, value double, label int").repartition(3)
    found = bands.supervised_bands(table, dict.fromkeys(sets, 5)).collect()
    for feature, pairs in sets.items():
        assert [(r.band, r.edge, r.rows, r.survivors) for r in found if r.feature == feature] == _tried(pairs, 5), feature
    assert {r.feature for r in found} == set(sets)
    assert bands.supervised_bands(table.limit(0), {"steps": 5}).count() == 0


def _train_rows(folder):
    rows = pd.read_parquet(f"{folder}/passengers.parquet", columns=["PassengerId", "Survived", "Sex", "Age", "Fare"], dtype_backend="pyarrow")
    for r in rows.itertuples(index=False):
        missing = [x is pd.NA or x is None for x in r]
        if missing[1] or missing[2] or missing[4] or math.isnan(r.Fare) or r.Survived not in (0, 1) or not missing[3] and math.isnan(r.Age):
            continue
        if int(hashlib.md5(f"12345:{r.PassengerId}".encode()).hexdigest()[:8], 16) % 10000 < 7000:
            yield None if missing[3] or r.Age == 26 else r.Age, r.Fare, r.Survived


def test_manifest_bands_equal_trying_every_edge(spark, sf0001):
    rows = list(_train_rows(sf0001))
    found = bands.refit_feature_bands(spark, sf0001).collect()
    for feature, most, pairs in (("Age", 6, [(a, y) for a, _, y in rows if a is not None]), ("Fare", 5, [(f, y) for _, f, y in rows])):
        assert [(r.band, r.edge, r.rows, r.survivors) for r in found if r.feature == feature] == _tried(pairs, most)


def test_feature_shares_cover_the_training_rows_only(spark, sf0001):
    rows = list(_train_rows(sf0001))
    found = {(r.feature, r.band): r.train_share for r in jobs.request_feature_shift(spark, sf0001).collect()}
    for band, (low, high) in enumerate([(-math.inf, 0.83), (0.83, 21), (21, 26), (26, 33), (33, 71), (71, math.inf)]):
        share = sum(a is not None and low <= a < high for a, _, _ in rows) / len(rows)
        assert found.get(("age", float(band)), 0) == pytest.approx(share)
    assert found["age", None] == pytest.approx(sum(a is None for a, _, _ in rows) / len(rows))


def test_forest_uses_what_the_survival_model_cannot_see(spark, scratch):
    pick = random.Random(3)
    rows = []  # made-up passengers whose survival depends on their ticket alone
    for i in range(3000):
        ticket = f"T{pick.randrange(30)}"
        rows.append((i, int(int(ticket[1:]) % 2 == 0), 3, "n", pick.choice(["male", "female"]), pick.uniform(1, 80), 0, 0, ticket, pick.uniform(1, 90), None, "S"))
    names = "PassengerId long, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string"
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/passengers.parquet")
    found = {r.model: r for r in forest.forest_comparison(spark, scratch, trees=10, depth=5).collect()}
    assert found["random_forest"].rows == found["logistic_regression"].rows > 500
    assert found["random_forest"].roc_auc > 0.95 and found["logistic_regression"].roc_auc < 0.6


def test_a_text_of_its_own_says_nothing_about_its_train_row(spark):
    rows = [(i, i % 2, "train", f"own {i}") for i in range(200)]
    table = spark.createDataFrame(rows, "PassengerId long, Survived int, split string, Ticket string")
    rates = forest.with_survival_rates(table, ("Ticket",)).groupBy("Survived").avg("Ticket_rate").collect()
    assert abs(rates[0][1] - rates[1][1]) < 0.02
