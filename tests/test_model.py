"""The logistic fit on weighted cells, checked against an independent Newton fit."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureline.operators.model import feature_cells, fit_logistic, log_loss_summary
from featureline.plans import features as fp
from featureline.plans import jobs
from featureline.session import freeze
from featureline.sources import tables
from featureline.spec import MANIFEST

FEATURES = ("x1", "x2", "x3")


def _newton(cells: list[tuple]) -> np.ndarray:
    x = np.array([[1.0, *c[:3]] for c in cells])
    y = np.array([c[3] for c in cells], dtype=float)
    w = np.array([c[4] for c in cells], dtype=float)
    b = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        g = x.T @ (w * (y - p))
        h = (x * (w * p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(h, g)
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b


def _made_up_rows(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        x1, x2, x3 = rng.randint(0, 5), rng.randint(0, 4), rng.randint(0, 1)
        margin = -1.2 - 0.2 * x1 + 0.4 * x2 + 2.0 * x3
        y = 1 if rng.random() < 1 / (1 + math.exp(-margin)) else 0
        rows.append((float(x1), float(x2), float(x3), y))
    return rows


def test_weighted_cells_reach_the_optimum(spark):
    rows = _made_up_rows(4000, 5)
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y int")
    cells = freeze(feature_cells(df, FEATURES, "y"))
    fit = fit_logistic(cells, FEATURES, "y")
    expected = _newton([tuple(r) for r in cells.collect()])
    got = np.array([fit.intercept, *fit.coefficients])
    assert np.max(np.abs(got - expected) / np.abs(expected)) < 1e-5
    summary = log_loss_summary(cells, fit, "y").collect()[0]
    p = 1 / (1 + np.exp(-(np.array([[1.0, *r[:3]] for r in rows]) @ expected)))
    y = np.array([r[3] for r in rows])
    assert summary.train_rows == len(rows) and summary.positives == int(y.sum())
    assert summary.log_loss == pytest.approx(float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))), rel=1e-7)


def test_probability_and_prediction_columns(spark):
    rows = _made_up_rows(500, 9)
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y int")
    fit = fit_logistic(freeze(feature_cells(df, FEATURES, "y")), FEATURES, "y")
    probe = spark.createDataFrame([(0.0, 0.0, 1.0), (5.0, 0.0, 0.0), (None, 1.0, 1.0)], "x1 double, x2 double, x3 double")
    out = fp.score(probe, fit).collect()
    for r in out[:2]:
        m = fit.intercept + sum(b * v for b, v in zip(fit.coefficients, (r.x1, r.x2, r.x3)))
        assert r.probability == pytest.approx(1 / (1 + math.exp(-m)))
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
    assert out[2].probability is None and out[2].prediction is None


def test_manifest_model_matches_newton_on_its_cells(spark, sf001):
    trained = fp.train(tables.passengers(spark, sf001), MANIFEST)
    expected = _newton([tuple(r) for r in trained.cells.collect()])
    got = np.array([trained.fit.intercept, *trained.fit.coefficients])
    assert np.max(np.abs(got - expected) / np.abs(expected)) < 1e-4
    table = {r.term: r.estimate for r in jobs.train_survival_model(spark, sf001).collect()}
    assert list(table) == ["intercept", *MANIFEST.features]
    assert np.allclose([table[t] for t in table], expected, rtol=1e-4)


def test_fit_trace_is_capped_at_ten_iterations(spark, sf001):
    trace = jobs.fit_trace(spark, sf001).collect()
    assert 1 <= len(trace) <= 11
    values = [r.objective for r in trace]
    assert all(b <= a + 1e-12 for a, b in zip(values, values[1:]))


def test_holdout_report_counts_every_valid_test_row(spark, sf001):
    scored = jobs.score_holdout(spark, sf001)
    report = jobs.holdout_evaluation_run(spark, sf001).collect()[0]
    n = scored.where(F.col("probability").isNotNull()).count()
    assert report.tn + report.fp + report.fn + report.tp == n
    assert 0.5 < report.roc_auc < 1.0
    approx = jobs.approx_holdout_auc(spark, sf001).collect()[0]
    assert approx.rows == n and abs(approx.roc_auc - report.roc_auc) < 0.01


def test_requests_scored_with_training_state(spark, sf001):
    scores = {r.request_id: r for r in jobs.score_requests_batch(spark, sf001).collect()}
    requests = tables.scoring_requests(spark, sf001)
    assert len(scores) == requests.select("request_id").distinct().count()
    unseen = {r.request_id for r in jobs.unseen_category_requests(spark, sf001).collect()}
    assert unseen and all(scores[i].probability is None for i in unseen)


def test_assembled_vector_keeps_feature_order(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (1.0, 0.0, 2.0)], "a double, b double, c double")
    from featureline.operators.model import assemble_vector

    got = [r.features for r in assemble_vector(df, ["c", "a", "b"], as_array=True).collect()]
    assert got == [[0.0, 0.0, 0.0], [2.0, 1.0, 0.0]]
    bad = spark.createDataFrame([(None, 1.0, 1.0)], "a double, b double, c double")
    with pytest.raises(Exception):
        assemble_vector(bad, ["a", "b", "c"]).collect()


def test_holdout_calibration_bands_cover_the_scored_rows(spark, sf0001):
    bands = jobs.holdout_calibration(spark, sf0001).collect()
    scored = jobs.score_holdout(spark, sf0001).where(F.col("probability").isNotNull())
    assert sum(b.rows for b in bands) == scored.count()
    for b in bands:
        assert 0 <= b.band <= 9
        assert b.band / 10 <= b.mean_probability <= (b.band + 1) / 10
        assert 0.0 <= b.observed_rate <= 1.0


def test_monthly_fits_match_mllib_on_each_month(spark, sf001):
    got = {}
    for r in jobs.coefficients_by_load_month(spark, sf001).collect():
        got.setdefault(r.month, {})[r.term] = r.estimate
    assert got
    prepared = fp.prepare(tables.passengers(spark, sf001), MANIFEST)
    train = fp.split_features(prepared, "train", MANIFEST).withColumn("month", F.date_format("loaded_at", "yyyy-MM"))
    for month, terms in got.items():
        cells = freeze(feature_cells(train.where(F.col("month") == month), MANIFEST.features, MANIFEST.label))
        fit = fit_logistic(cells, MANIFEST.features, MANIFEST.label)
        for term, value in fit.estimates():
            assert terms[term] == pytest.approx(value, rel=1e-4, abs=1e-6), (month, term)
