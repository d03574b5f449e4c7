"""Every job that SQL can state, compared with its DuckDB reference."""

from __future__ import annotations

import os

import pytest

from featureline.plans import jobs
from featureline.plans import reference_sql as sql
from featureline.streaming import jobs as streams
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (jobs.sex_vocabulary, sql.SEX_VOCABULARY),
    (jobs.embarked_vocabulary, sql.EMBARKED_VOCABULARY),
    (jobs.ticket_vocabulary, sql.TICKET_VOCABULARY),
    (jobs.sex_index, sql.SEX_INDEX),
    (jobs.split_train_test, sql.SPLIT_TRAIN_TEST),
    (jobs.split_counts, sql.SPLIT_COUNTS),
    (jobs.label_balance_by_split, sql.LABEL_BALANCE_BY_SPLIT),
    (jobs.age_impute_means, sql.AGE_IMPUTE_MEANS),
    (jobs.age_imputed, sql.AGE_IMPUTED),
    (jobs.age_buckets, sql.AGE_BUCKETS),
    (jobs.fare_buckets, sql.FARE_BUCKETS),
    (jobs.parse_manifest_lines, sql.PARSE_MANIFEST_LINES),
    (jobs.quarantine_bad_lines, sql.QUARANTINE_BAD_LINES),
    (jobs.landed_file_summary, sql.LANDED_FILE_SUMMARY),
    (jobs.csv_stage_round_trip, sql.CSV_STAGE_ROUND_TRIP),
    (jobs.dedupe_exact_rows, sql.DEDUPE_EXACT_ROWS),
    (jobs.current_manifest_upsert, sql.CURRENT_MANIFEST_UPSERT),
    (jobs.merge_landed_lines, sql.MERGE_LANDED_LINES),
    (jobs.redelivery_report, sql.REDELIVERY_REPORT),
    (jobs.validate_manifest, sql.VALIDATE_MANIFEST),
    (jobs.validation_summary, sql.VALIDATION_SUMMARY),
    (jobs.lookup_passengers, sql.LOOKUP_PASSENGERS),
    (jobs.prepare_stage, sql.PREPARE_STAGE),
    (jobs.feature_stage, sql.FEATURE_STAGE),
    (jobs.feature_label_counts, sql.FEATURE_LABEL_COUNTS),
    (jobs.bucket_survival_rates, sql.BUCKET_SURVIVAL_RATES),
    (jobs.current_outcomes, sql.CURRENT_OUTCOMES),
    (jobs.unseen_category_requests, sql.UNSEEN_CATEGORY_REQUESTS),
    (jobs.request_feature_shift, sql.REQUEST_FEATURE_SHIFT),
    (jobs.approx_heavy_tickets, sql.APPROX_HEAVY_TICKETS),
    (streams.stream_validate_lines, sql.STREAM_VALIDATE_LINES),
    (streams.stream_current_manifest, sql.CURRENT_MANIFEST_UPSERT),
    (streams.stream_sex_vocabulary, sql.SEX_VOCABULARY),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, scale, job, query):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(job(spark, folder), duckdb_frame(folder, query))
