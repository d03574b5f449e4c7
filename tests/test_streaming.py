"""Streaming jobs: several micro-batches, a restart between arrivals, results equal to batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from featureline.plans import jobs
from featureline.streaming import jobs as streams
from tests.compare import _norm

TABLES = ("passengers", "manifest_lines", "scoring_requests", "outcomes")


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def arrivals(spark, sf0001, tmp_path_factory):
    """A table folder whose streamed tables arrive in two rounds of several files each.

    The training table of the scoring jobs (passengers) is complete from the
    start in ``fixed``; in ``growing`` it arrives in rounds like the others.
    """
    root = str(tmp_path_factory.mktemp("arrivals"))
    growing, fixed = os.path.join(root, "growing"), os.path.join(root, "fixed")
    halves = {}
    for name in TABLES:
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        salted = df.withColumn("_half", F.abs(F.xxhash64(*df.columns)) % 2)
        halves[name] = (salted.where("_half = 0").drop("_half"), salted.where("_half = 1").drop("_half"))
        halves[name][0].repartition(3).write.parquet(os.path.join(growing, f"{name}.parquet"))
        if name == "passengers":
            df.repartition(3).write.parquet(os.path.join(fixed, f"{name}.parquet"))
        else:
            halves[name][0].repartition(3).write.parquet(os.path.join(fixed, f"{name}.parquet"))
    return growing, fixed, halves


def _second_round(arrivals):
    growing, fixed, halves = arrivals
    for name, (_, second) in halves.items():
        second.repartition(3).write.mode("append").parquet(os.path.join(growing, f"{name}.parquet"))
        if name != "passengers":
            second.repartition(3).write.mode("append").parquet(os.path.join(fixed, f"{name}.parquet"))


@pytest.fixture(scope="module")
def restarted(spark, arrivals, tmp_path_factory):
    """Run every streaming job on the first round, add the second round, and run them again."""
    out = str(tmp_path_factory.mktemp("streams"))
    growing, fixed, _ = arrivals
    folders = {"intake": growing, "current": growing, "vocabulary": growing, "scores": fixed, "evaluation": fixed}
    names = ["intake", "current", "scores", "vocabulary", "evaluation"]
    runs = {
        "intake": streams.stream_validate_lines,
        "current": streams.stream_current_manifest,
        "scores": streams.stream_score_requests,
        "vocabulary": streams.stream_sex_vocabulary,
        "evaluation": streams.stream_outcome_evaluation,
    }
    for n in names:
        runs[n](spark, folders[n], os.path.join(out, n), max_files_per_trigger=2)
    _second_round(arrivals)
    results = {n: runs[n](spark, folders[n], os.path.join(out, n), max_files_per_trigger=2) for n in names}
    return folders, results


def test_intake_equals_batch_parse_without_duplicates(spark, restarted):
    folders, results = restarted
    folder = folders["intake"]
    lines = jobs.tables.manifest_lines(spark, folder)
    expected = jobs.landed.parse_lines(lines, keep=("source_file", "loaded_at", "line_no"))
    assert _rows(results["intake"]) == _rows(expected)


def test_current_manifest_equals_batch(spark, restarted):
    folders, results = restarted
    folder = folders["current"]
    assert _rows(results["current"]) == _rows(jobs.current_manifest(jobs.tables.passengers(spark, folder)))


def test_each_request_scored_once_as_in_batch(spark, restarted):
    folders, results = restarted
    folder = folders["scores"]
    got = results["scores"]
    assert got.count() == got.select("request_id").distinct().count()
    expected = jobs.score_requests(spark, folder)
    assert _rows(got.select("request_id", "PassengerId", "probability", "prediction")) == _rows(expected)


def test_running_vocabulary_equals_batch(spark, restarted):
    folders, results = restarted
    folder = folders["vocabulary"]
    assert _rows(results["vocabulary"]) == _rows(jobs.sex_vocabulary(spark, folder))


def test_streamed_evaluation_equals_batch(spark, restarted):
    folders, results = restarted
    folder = folders["evaluation"]
    assert _rows(results["evaluation"]) == _rows(jobs.evaluate_on_outcomes(spark, folder))
