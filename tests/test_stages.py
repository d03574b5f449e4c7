"""Stored stages: folders, refusal to overwrite, resume after a stop, current tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from featureline.plans import features as fp
from featureline.plans.current import CurrentTable
from featureline.plans.jobs import current_manifest, run_resumable
from featureline.plans.stages import (
    COEFFICIENTS,
    FEATURES_TEST,
    FEATURES_TRAIN,
    PREPARED_TEST,
    PREPARED_TRAIN,
    STAGE_MARKER,
    StagedRun,
    feature_columns,
)
from featureline.sources import tables
from featureline.sources.delimited import LOSSLESS_WRITE
from featureline.spec import MANIFEST


def _estimates(df):
    return {r.term: r.estimate for r in df.collect()}


def test_staged_run_writes_header_folders_and_matches_in_memory_fit(spark, sf0001, scratch):
    passengers = tables.passengers(spark, sf0001)
    out = os.path.join(scratch, "run")
    staged = _estimates(StagedRun(spark, out).run_all(passengers))
    for name in (PREPARED_TRAIN, PREPARED_TEST, FEATURES_TRAIN, FEATURES_TEST, COEFFICIENTS):
        assert os.path.exists(os.path.join(out, name, STAGE_MARKER)), name
    part = next(n for n in os.listdir(os.path.join(out, FEATURES_TRAIN)) if n.endswith(".csv"))
    with open(os.path.join(out, FEATURES_TRAIN, part), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(feature_columns(MANIFEST))
    trained = fp.train(passengers, MANIFEST)
    in_memory = dict(trained.fit.estimates())
    assert staged.keys() == in_memory.keys()
    for k in staged:
        assert staged[k] == pytest.approx(in_memory[k], rel=1e-6)


def test_existing_output_fails_before_writing(spark, sf0001, scratch):
    passengers = tables.passengers(spark, sf0001)
    out = os.path.join(scratch, "run")
    os.makedirs(os.path.join(out, PREPARED_TEST))
    with pytest.raises(FileExistsError):
        StagedRun(spark, out).prepare(passengers)
    assert sorted(os.listdir(out)) == [PREPARED_TEST]


def test_resume_reuses_complete_stages_and_redoes_partial_ones(spark, sf0001, scratch):
    passengers = tables.passengers(spark, sf0001)
    fresh = _estimates(StagedRun(spark, os.path.join(scratch, "fresh")).run_all(passengers))
    out = os.path.join(scratch, "stopped")
    StagedRun(spark, out).prepare(passengers)
    prepared_mtime = os.path.getmtime(os.path.join(out, PREPARED_TRAIN, STAGE_MARKER))
    # A half-written feature folder: part files from another run, no commit marker.
    feats, _ = fp.add_features(fp.prepare(passengers).rows)
    (
        feats.select(*feature_columns(MANIFEST)).limit(5).write.options(**LOSSLESS_WRITE)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .csv(os.path.join(out, FEATURES_TRAIN))
    )
    resumed = _estimates(run_resumable(spark, passengers, out))
    assert resumed.keys() == fresh.keys()
    for k in fresh:
        assert resumed[k] == pytest.approx(fresh[k], rel=1e-9)
    assert os.path.getmtime(os.path.join(out, PREPARED_TRAIN, STAGE_MARKER)) == prepared_mtime
    fresh_rows = StagedRun(spark, os.path.join(scratch, "fresh")).feature_rows().count()
    assert StagedRun(spark, out).feature_rows().count() == fresh_rows
    again = StagedRun(spark, out, resume=True)
    again.run_all(passengers)
    assert [r.status for r in again.reports] == ["reused", "reused", "reused"]


def test_current_table_merge_is_idempotent_and_order_free(spark, sf0001, scratch):
    passengers = tables.passengers(spark, sf0001)
    days = passengers.withColumn("d", F.to_date("loaded_at"))
    cut = days.select(F.expr("percentile_approx(d, 0.5)")).first()[0]
    early = days.where(F.col("d") <= F.lit(cut)).drop("d")
    late = days.where(F.col("d") > F.lit(cut)).drop("d")
    a = CurrentTable(spark, os.path.join(scratch, "a"))
    a.merge(early)
    a.merge(late)
    a.merge(late)
    b = CurrentTable(spark, os.path.join(scratch, "b"))
    b.merge(late)
    b.merge(early)
    expected = sorted(map(str, current_manifest(passengers).collect()))
    assert sorted(map(str, a.read().collect())) == expected
    assert sorted(map(str, b.read().collect())) == expected


def test_stage_outputs_account_for_every_row(spark, sf0001):
    from featureline.plans import jobs

    out = {r.folder: r for r in jobs.stage_outputs(spark, sf0001).collect()}
    assert all(r.complete for r in out.values())
    valid = fp.prepare(tables.passengers(spark, sf0001)).rows.count()
    assert out[PREPARED_TRAIN].rows + out[PREPARED_TEST].rows == valid
    assert out[FEATURES_TRAIN].rows == out[PREPARED_TRAIN].rows
    assert out[FEATURES_TEST].rows == out[PREPARED_TEST].rows
    assert out[COEFFICIENTS].rows == 4
    rejected = tables.passengers(spark, sf0001).count() - valid
    assert out["prepare_rejected"].rows == rejected


def test_current_table_ignores_an_uncommitted_snapshot(spark, sf0001, scratch):
    passengers = tables.passengers(spark, sf0001)
    table = CurrentTable(spark, os.path.join(scratch, "current"))
    table.merge(passengers)
    before = sorted(map(str, table.read().collect()))
    # A newer snapshot folder left by a stopped merge: parts written, no commit marker.
    passengers.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        os.path.join(scratch, "current", "v00000009-stopped")
    )
    assert table.latest_snapshot().startswith("v00000000-")
    assert sorted(map(str, table.read().collect())) == before


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    table = CurrentTable(spark, os.path.join(scratch, "current"), key="id", order=["at"], columns=["id", "at", "name"], buckets=8)
    columns = "id long, at int, name string"
    table.merge(spark.createDataFrame([(i, 1, f"n{i}") for i in range(200)] + [(None, 1, "no id")], columns))
    before, files = table.bucket_folders(), {p: os.path.getmtime(p) for p in _files(scratch)}
    assert len(before) == 8

    # a later version, an outdated one and a repeated row, all of one key
    table.merge(spark.createDataFrame([(7, 3, "new"), (7, 0, "old"), (7, 3, "new")], columns))
    after = table.bucket_folders()
    assert sum(after[b] != before[b] for b in before) == 1
    assert all(os.path.getmtime(p) == t for p, t in files.items())
    written = [p for p in _files(scratch) if p not in files and f"{os.sep}files{os.sep}" in p and p.endswith(".parquet")]
    assert spark.read.parquet(*written).count() < 60

    expected = {i: (1, f"n{i}") for i in range(200)} | {7: (3, "new"), None: (1, "no id")}
    rows = table.read().collect()
    assert len(rows) == 201 and {r.id: (r.at, r.name) for r in rows} == expected


def test_merge_stopped_before_its_snapshot_changes_nothing(spark, scratch, monkeypatch):
    path, columns = os.path.join(scratch, "current"), "id long, at int"
    make = lambda **options: CurrentTable(spark, path, key="id", order=["at"], columns=["id", "at"], **options)
    make(buckets=4).merge(spark.createDataFrame([(1, 1), (2, 1)], columns))
    with monkeypatch.context() as stopped:
        stopped.setattr(spark, "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            make().merge(spark.range(1, 2).selectExpr("id", "9 as at"))
    assert sorted(map(tuple, make().read().collect())) == [(1, 1), (2, 1)]
    make(buckets=50).merge(spark.createDataFrame([(2, 2), (3, 1)], columns))  # the stored number of buckets counts
    assert sorted(map(tuple, make().read().collect())) == [(1, 1), (2, 2), (3, 1)]
    assert max(make().bucket_folders()) < 4


def test_merge_of_nothing(spark, scratch):
    table = CurrentTable(spark, os.path.join(scratch, "current"), key="id", order=["at"], columns=["id", "at"])
    table.merge(spark.createDataFrame([], "id long, at int"))
    assert table.read().schema.simpleString() == "struct<id:bigint,at:int>" and table.read().count() == 0
    table.merge(spark.createDataFrame([(5, 1)], "id long, at int"))
    assert [tuple(r) for r in table.read().collect()] == [(5, 1)]


def _files(folder):
    return [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names]
