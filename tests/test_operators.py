"""Operators on small rows built here, checked against brute force."""

from __future__ import annotations

import hashlib
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.functions.columns import band, split_of
from featureline.operators.impute import fit_means, impute_by_group
from featureline.operators.ordering import consecutive_pairs, preceding
from featureline.operators.validate import rejected_rows, rejections_by_file
from featureline.operators.versions import changed_versions, count_copies, latest_per_key
from featureline.operators.vocabulary import fit_vocabulary
from featureline.spec import MANIFEST

NAN = float("nan")


def test_vocabulary_orders_by_count_then_code_point(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", None, "S", "s", " s", "s"]], "v string")
    vocab = fit_vocabulary(df, "v")
    got = {r.v: (r.rows, r.idx) for r in vocab.table.collect()}
    # c and s occur twice; ties go by code point, and ' s' < 'S' < 'a' < 'b'.
    assert got == {"c": (2, 0.0), "s": (2, 1.0), " s": (1, 2.0), "S": (1, 3.0), "a": (1, 4.0), "b": (1, 5.0)}
    indexed = vocab.index(df, "v", "i").collect()
    assert [r.i for r in indexed if r.v == "b"] == [5.0]
    assert [r.i for r in indexed if r.v is None] == [None]


def test_distributed_vocabulary_equals_local(spark):
    rng = random.Random(7)
    values = [f"t{rng.randint(0, 400)}" for _ in range(3000)] + ["hot"] * 1000
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(5)
    local = fit_vocabulary(df, "v", max_local=100_000)
    distributed = fit_vocabulary(df, "v", max_local=10)
    assert local.ordered is not None and distributed.ordered is None
    a = sorted(tuple(r) for r in local.table.collect())
    b = sorted(tuple(r) for r in distributed.table.collect())
    assert a == b
    probe = spark.createDataFrame([("hot",), ("t1",), ("unseen",), (None,)], "v string")
    x = {r.v: r.i for r in local.index(probe, "v", "i").collect()}
    y = {r.v: r.i for r in distributed.index(probe, "v", "i").collect()}
    assert x == y and x["hot"] == 0.0 and x["unseen"] is None


def test_preceding_weights_match_prefix_sums(spark):
    rng = random.Random(3)
    rows = [(i * 0.5, rng.randint(0, 9)) for i in range(500)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "s double, w long").repartition(7)
    out, total = preceding(df, [F.col("s").asc()], weight="w", out="before", num_partitions=6)
    got = {r.s: r.before for r in out.collect()}
    running = 0
    for s, w in sorted(rows):
        assert got[s] == running
        running += w
    assert total == running


def test_consecutive_pairs_with_a_hot_key(spark):
    base = datetime(2026, 1, 1)
    rows = [(1, base + timedelta(hours=h), h) for h in range(300)] + [(2, base, 0), (2, base + timedelta(days=1), 5), (3, base, 1)]
    df = spark.createDataFrame(rows, "k long, t timestamp, v long").repartition(4)
    pairs = consecutive_pairs(df, "k", "t", ["v"], num_partitions=5).collect()
    got = sorted((r.k, r.earlier_v, r.later_v) for r in pairs)
    expected = sorted([(1, h - 1, h) for h in range(1, 300)] + [(2, 0, 5)])
    assert got == expected


def test_changed_versions_name_columns_and_treat_nan_and_null_as_equal(spark):
    t0 = datetime(2026, 3, 1, 0, 0, 0, 500000)
    schema = "PassengerId long, loaded_at timestamp, Age double, Fare double, Sex string"
    rows = [
        (1, t0, NAN, None, "male"),
        (1, t0, NAN, None, "male"),  # an exact copy
        (1, t0 + timedelta(seconds=90, microseconds=600000), NAN, None, "male"),  # nothing changed
        (1, t0 + timedelta(days=2), 30.0, 7.5, "male"),
        (2, t0, 1.0, 2.0, "female"),
    ]
    df = spark.createDataFrame(rows, schema)
    out = changed_versions(df, "PassengerId", "loaded_at", ["PassengerId", "Age", "Fare", "Sex"]).collect()
    assert len(out) == 1
    assert out[0].changed == ["Age", "Fare"]
    assert out[0].lag_seconds == 2 * 86400 - 91


def test_count_copies_and_latest_per_key(spark):
    t0 = datetime(2026, 5, 1)
    rows = [
        (1, t0, NAN, None),
        (1, t0, NAN, None),
        (1, t0 + timedelta(days=1), 3.0, "x"),
        (2, t0, None, ""),
    ]
    df = spark.createDataFrame(rows, "id long, t timestamp, a double, s string")
    counts = sorted((r.id, r.t, r["count"]) for r in count_copies(df).collect())
    assert counts == [(1, t0, 2), (1, t0 + timedelta(days=1), 1), (2, t0, 1)]
    latest = {r.id: (r.a, r.s) for r in latest_per_key(df, "id", ["t"]).collect()}
    assert latest == {1: (3.0, "x"), 2: (None, "")}


def test_imputation_with_sentinel(spark):
    rows = [("train", 10.0), ("train", 26.0), ("train", None), ("train", NAN), ("train", 21.0), ("test", 26.0), ("test", None)]
    df = spark.createDataFrame(rows, "split string, Age double")
    out, means, fitted = impute_by_group(df, "Age", "imp", sentinel=26.0)
    assert fitted["train"] == 15.5 and fitted["test"] is None
    got = [r.imp for r in out.where("split = 'train'").collect()]
    assert got[:3] == [10.0, 15.5, 15.5] and math.isnan(got[3]) and got[4] == 21.0
    assert [r.imp for r in out.where("split = 'test'").collect()] == [None, None]
    m = {r.split: (r.used, r.replaced) for r in means.collect()}
    assert m == {"train": (2, 2), "test": (0, 2)}


def test_imputation_of_integers_is_not_truncated(spark):
    df = spark.createDataFrame([("a", 10), ("a", 26), ("a", None), ("a", 21)], "split string, Age int")
    assert fit_means(df, "Age").collect()[0]["mean"] == 15.5


def test_bands_are_closed_on_the_left(spark):
    values = [float("-inf"), 0.82, 0.83, 21.0, 26.0, 33.0, 71.0, float("inf"), None, NAN]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r.b for r in df.select(band("a", MANIFEST.age_edges).alias("b")).collect()]
    assert got == [0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 5.0, None, None]
    fares = spark.createDataFrame([(0.0,), (7.225,), (8.121,), (83.475,), (None,)], "f double")
    got = [r.b for r in fares.select(band("f", MANIFEST.fare_edges).alias("b")).collect()]
    assert got == [0.0, 1.0, 1.0, 4.0, None]


def test_split_matches_md5_rule_and_ignores_partitioning(spark):
    ids = list(range(1, 400)) + [3000000001, 6000000013]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    a = {r.id: r.s for r in df.select("id", split_of("id").alias("s")).collect()}
    b = {r.id: r.s for r in df.repartition(9).select("id", split_of("id").alias("s")).collect()}
    assert a == b
    for i in ids:
        digest = hashlib.md5(f"12345:{i}".encode()).hexdigest()
        assert a[i] == ("train" if int(digest[:8], 16) % 10000 < 7000 else "test")


def test_validation_reasons_in_order(spark):
    rows = [
        Row(PassengerId=1, Survived=2, Sex=None, Fare=NAN, Age=NAN, source_file="f1"),
        Row(PassengerId=2, Survived=1, Sex="male", Fare=7.0, Age=None, source_file="f1"),
        Row(PassengerId=3, Survived=None, Sex="x", Fare=None, Age=3.0, source_file="f2"),
    ]
    schema = "PassengerId long, Survived int, Sex string, Fare double, Age double, source_file string"
    df = spark.createDataFrame(rows, schema)
    got = {r.PassengerId: r.reasons for r in rejected_rows(df).collect()}
    assert got == {1: ["label", "sex_null", "fare_missing", "age_nan"], 3: ["label", "fare_missing"]}
    summary = sorted(tuple(r) for r in rejections_by_file(df).collect())
    assert summary == [
        ("f1", "age_nan", 1, 2),
        ("f1", "fare_missing", 1, 2),
        ("f1", "label", 1, 2),
        ("f1", "sex_null", 1, 2),
        ("f2", "fare_missing", 1, 1),
        ("f2", "label", 1, 1),
    ]


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))
