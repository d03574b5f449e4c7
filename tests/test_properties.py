"""Properties checked on generated rows: bands, vocabulary ranks, split."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from featureline.functions.columns import band, split_of
from featureline.operators.vocabulary import fit_vocabulary
from featureline.spec import MANIFEST

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ages = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.floats(min_value=-10, max_value=130, allow_nan=False),
    st.sampled_from([0.83, 21.0, 26.0, 33.0, 71.0, float("inf"), float("-inf")]),
)


@SETTINGS
@given(values=st.lists(ages, min_size=1, max_size=40))
def test_bands_count_edges_and_are_monotone(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, a double")
    got = {r.i: r.b for r in df.select("i", band("a", MANIFEST.age_edges).alias("b")).collect()}
    for i, v in enumerate(values):
        if v is None or math.isnan(v):
            assert got[i] is None
        else:
            assert got[i] == float(sum(v >= e for e in MANIFEST.age_edges))
    numbers = sorted((v, got[i]) for i, v in enumerate(values) if v is not None and not math.isnan(v))
    assert all(a[1] <= b[1] for a, b in zip(numbers, numbers[1:]))


# Composed and decomposed forms of the same letter are different values.
TOKENS = ["a", "A", "b", " ", "\u00e9", "e\u0301", "S", "s"]
words = st.lists(st.sampled_from(TOKENS), min_size=0, max_size=3).map("".join)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), words), min_size=1, max_size=60), small=st.booleans())
def test_vocabulary_ranks_by_count_then_code_point(spark, values, small):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    vocab = fit_vocabulary(df, "v", max_local=2 if small else 10_000)
    counts = Counter(v for v in values if v is not None)
    expected = sorted(counts.items(), key=lambda t: (-t[1], t[0]))
    got = sorted(((r.v, r.rows, r.idx) for r in vocab.table.collect()), key=lambda t: t[2])
    assert [(v, c) for v, c, _ in got] == expected
    assert [i for _, _, i in got] == [float(i) for i in range(len(expected))]


@SETTINGS
@given(ids=st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=1, max_size=50), parts=st.integers(1, 5))
def test_split_is_disjoint_covering_and_partition_free(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(parts)
    got = [(r.id, r.s) for r in df.select("id", split_of("id").alias("s")).collect()]
    assert sorted(i for i, _ in got) == sorted(ids)
    for i, s in got:
        digest = hashlib.md5(f"12345:{i}".encode()).hexdigest()
        assert s == ("train" if int(digest[:8], 16) % 10000 < 7000 else "test")
