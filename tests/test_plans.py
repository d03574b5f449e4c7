"""Physical plans: pruned scans, pushed filters, no Python in the plan, no shuffle of the table."""

from __future__ import annotations

import contextlib
import io

import pytest

from featureline.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [jobs.sex_index, jobs.split_train_test, jobs.age_imputed, jobs.age_buckets, jobs.fare_buckets, jobs.score_holdout],
    ids=lambda j: j.__name__,
)
def test_row_transforms_do_not_shuffle_the_table(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WholeStageCodegen" in plan or "[codegen id" in plan


def test_scan_reads_only_the_needed_columns_and_pushes_filters(spark, sf001):
    plan = _plan(jobs.score_holdout(spark, sf001))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    for unused in ("Name", "Ticket", "Cabin", "Embarked", "Pclass", "source_file"):
        assert unused not in schema
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "In(Survived" in pushed and "IsNotNull(Sex)" in pushed


def test_reductions_aggregate_partially_before_the_shuffle(spark, sf001):
    for job in (jobs.dedupe_exact_rows, jobs.validation_summary, jobs.approx_heavy_tickets, jobs.landed_file_summary):
        plan = _plan(job(spark, sf001))
        assert plan.count("HashAggregate") >= 2, job.__name__
        assert "Window" not in plan


def test_version_pairs_use_no_window(spark, sf001):
    # Pairs come from positions in a range-partitioned order and an equi-join on them,
    # so no window gathers one passenger's versions in a single task.
    plan = _plan(jobs.redelivery_report(spark, sf001))
    assert "Window" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
