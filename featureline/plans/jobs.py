"""Batch jobs over a folder of tables, each ``job(spark, folder) -> DataFrame``.

``folder`` holds the Parquet tables ``passengers``, ``manifest_lines``,
``scoring_requests`` and ``outcomes``.  Jobs that store outputs (stage
folders, quarantine tables, current-manifest snapshots) write them into a new
folder under the session's shared checkpoint folder, or under ``output`` when
one is given, and return what they stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.functions.columns import band, spec_split
from featureline.operators import sketches
from featureline.operators.evaluate import binary_report, binned_auc
from featureline.operators.impute import fit_means, impute_by_group
from featureline.operators.model import clustered_errors, feature_cells, log_loss_summary, newton_by_group, objective_trace
from featureline.operators.validate import rejected_rows, rejections_by_file, valid_rows
from featureline.operators.versions import changed_versions, count_copies, latest_per_key, one_per_key
from featureline.operators.vocabulary import fit_vocabulary
from featureline.plans import features as fp
from featureline.plans.current import CurrentTable
from featureline.plans.stages import StagedRun, feature_columns
from featureline.session import run_folder
from featureline.sources import delimited, landed, tables
from featureline.spec import MANIFEST, MANIFEST_COLUMNS, MANIFEST_SCHEMA, TRACE_MAX_ITER, PASSENGERS_SCHEMA

SPEC = MANIFEST


def _output(spark: SparkSession, name: str, output: str | None) -> str:
    return output.rstrip("/") if output else run_folder(spark, name)


# Vocabularies and the index ------------------------------------------------


def category_vocabulary(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Every distinct non-NULL value of ``column`` in the manifest, its row count and index."""
    p = tables.passengers(spark, folder)
    return fit_vocabulary(p, column, max_local=SPEC.max_local_vocabulary).table


def sex_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted state of the Sex index over every delivered row."""
    return category_vocabulary(spark, folder, "Sex")


def embarked_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The index on a column with NULLs and a stray lower-case code."""
    return category_vocabulary(spark, folder, "Embarked")


def ticket_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The index on a high-cardinality, skewed column; stays complete and exact."""
    return category_vocabulary(spark, folder, "Ticket")


def sex_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest row with its Sex index (NULL Sex gets NULL)."""
    p = tables.passengers(spark, folder)
    vocab = fit_vocabulary(p, "Sex", max_local=SPEC.max_local_vocabulary)
    return vocab.index(p.select("PassengerId", "loaded_at", "Sex"), "Sex", "Sex_indexed")


def lookup_passengers(spark: SparkSession, folder: str, ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Raw Sex and its index for the given passengers, over valid rows."""
    p = tables.passengers(spark, folder)
    prepared = fp.prepare(p, SPEC)
    wanted = sorted({int(i) for i in ids})
    return prepared.rows.where(F.col("PassengerId").isin(wanted)).select("PassengerId", "Sex", "Sex_indexed")


# Split and imputation -------------------------------------------------------


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test for every manifest row, from a seeded hash of its PassengerId."""
    p = tables.passengers(spark, folder)
    return p.select("PassengerId", "loaded_at", spec_split(SPEC).alias("split"))


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in train, in test, and in total (split NULL)."""
    p = fp.with_split(tables.passengers(spark, folder).select("PassengerId"), SPEC)
    return p.rollup("split").agg(F.count(F.lit(1)).alias("rows"))


def label_balance_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts per split, including the labels the checks reject."""
    p = fp.with_split(tables.passengers(spark, folder).select("PassengerId", "Survived"), SPEC)
    return p.groupBy("split", "Survived").agg(F.count(F.lit(1)).alias("rows"))


def _split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return fp.with_split(tables.passengers(spark, folder).select("PassengerId", "loaded_at", "Age", "Fare"), SPEC)


def age_impute_means(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted age mean of each split, with the rows used and replaced."""
    means = fit_means(_split_rows(spark, folder), "Age", by="split", sentinel=SPEC.sentinel)
    return means.select("split", F.col("mean").alias("mean_age"), "used", "replaced")


def age_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's Age with NULL and the sentinel replaced by its split's mean."""
    rows = _split_rows(spark, folder)
    out, _, _ = impute_by_group(rows, "Age", SPEC.age_imputed, by="split", sentinel=SPEC.sentinel)
    return out.select("PassengerId", "loaded_at", "split", "Age", SPEC.age_imputed)


def age_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Age band of the imputed age, six fixed bands."""
    out = age_imputed(spark, folder)
    return out.select(
        "PassengerId", "loaded_at", SPEC.age_imputed, band(SPEC.age_imputed, SPEC.age_edges).alias(SPEC.age_band)
    )


def fare_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Fare band, five fixed bands."""
    p = tables.passengers(spark, folder)
    return p.select("PassengerId", "loaded_at", "Fare", band("Fare", SPEC.fare_edges).alias(SPEC.fare_band))


# Landed files ---------------------------------------------------------------


def parse_manifest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed manifest rows, one per data line of the landed files."""
    return landed.parse_lines(tables.manifest_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write every unparseable landed line, raw, to a quarantine table and return it."""
    target = _output(spark, "quarantine-lines", output) + "/bad_lines"
    landed.bad_lines(tables.manifest_lines(spark, folder)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def infer_manifest_schema(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Column types that Spark's reader infers for the landed files, against the declared ones."""
    target = _output(spark, "inferred-types", output) + "/fields.tsv"
    return landed.infer_types(tables.manifest_lines(spark, folder), target)


def landed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, counts of header, blank, data, bad and repeated lines."""
    return landed.file_summary(tables.manifest_lines(spark, folder))


# Delimited round trips -----------------------------------------------------


def csv_stage_round_trip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the manifest as comma-delimited parts with headers and read the folder back, losslessly."""
    p = tables.passengers(spark, folder)
    schema = p.schema
    target = _output(spark, "csv-round-trip", output) + "/passengers.csv"
    # Dealt out evenly, so that the folder holds several parts of like size whatever the input's files.
    delimited.write_csv(p.repartition(max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))), target)
    return delimited.read_csv(spark, target, schema)


def csv_default_round_trip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The plain text round trip with default options and inferred types, lossy by design."""
    p = tables.passengers(spark, folder)
    target = _output(spark, "csv-default", output) + "/passengers.csv"
    delimited.write_csv_default(p, target)
    return delimited.scan_csv_default(spark, target)


# Repeats and versions --------------------------------------------------------


def dedupe_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct manifest row, with how many times it was delivered."""
    return count_copies(tables.passengers(spark, folder), "count")


def current_manifest(df: DataFrame) -> DataFrame:
    """One row per passenger: the version with the greatest loaded_at."""
    return latest_per_key(df, "PassengerId", ["loaded_at"])


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive versions of a passenger that differ, with the changed columns."""
    p = tables.passengers(spark, folder)
    out = changed_versions(p, "PassengerId", "loaded_at", list(MANIFEST_COLUMNS))
    return out.select(
        "PassengerId",
        F.col("earlier_loaded_at"),
        F.col("later_loaded_at"),
        "changed",
        "lag_seconds",
    )


# Validation ------------------------------------------------------------------


def validate_manifest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write valid rows unchanged to one table and rejected ones, with their reasons, to another; return the latter."""
    p = tables.passengers(spark, folder)
    base = _output(spark, "validation", output)
    valid_rows(p, SPEC).write.mode("errorifexists").parquet(f"{base}/valid_rows")
    target = f"{base}/rejected_rows"
    rejected_rows(p, SPEC).select("PassengerId", "source_file", "loaded_at", "reasons").write.mode(
        "errorifexists"
    ).parquet(target)
    return spark.read.parquet(target)


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per landed file and failing check, with the file's row count."""
    return rejections_by_file(tables.passengers(spark, folder), SPEC)


# Model-facing checks ---------------------------------------------------------


def _features(spark: SparkSession, folder: str) -> DataFrame:
    prepared = fp.prepare(tables.passengers(spark, folder), SPEC)
    features, _ = fp.add_features(prepared, SPEC)
    return features


def feature_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Contingency table of the three features and the label over valid train rows."""
    prepared = fp.prepare(tables.passengers(spark, folder), SPEC)
    return feature_cells(fp.split_features(prepared, "train", SPEC), SPEC.features, SPEC.label)


def bucket_survival_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate per value of each model feature, by split."""
    f = _features(spark, folder)
    stacked = ", ".join(f"'{c}', `{c}`" for c in SPEC.features)
    long = f.select("split", SPEC.label, F.expr(f"stack({len(SPEC.features)}, {stacked}) as (feature, value)"))
    agg = long.groupBy("split", "feature", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(SPEC.label) == 1).alias("survivors")
    )
    return agg.withColumn("rate", F.col("survivors") / F.col("rows"))


def train_survival_model(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole staged run: prepare and feature stages written, then the coefficient table."""
    run = StagedRun(spark, _output(spark, "survival-model", output), SPEC)
    return run.run_all(tables.passengers(spark, folder))


def train_from_file(spark: SparkSession, path: str, output: str) -> DataFrame:
    """The staged run on a tab-delimited manifest file, or a folder of them; returns the coefficient table.

    A missing file is an error, as is a header that does not name the manifest's columns.
    """
    rows = delimited.scan_tsv(spark, path, MANIFEST_SCHEMA)
    return StagedRun(spark, output, SPEC).run_all(rows, MANIFEST_SCHEMA)


def prepare_stage(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """First stage: validated, indexed and split rows, written as train and test CSV folders."""
    run = StagedRun(spark, _output(spark, "prepare-stage", output), SPEC)
    p = tables.passengers(spark, folder)
    run.prepare(p)
    return run.prepared()


def feature_stage(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Second stage: projected, imputed and banded rows, written as train and test CSV folders."""
    run = StagedRun(spark, _output(spark, "feature-stage", output), SPEC)
    run.prepare(tables.passengers(spark, folder))
    run.features()
    cols = feature_columns(SPEC)
    return run.feature_rows().select(cols[0], "split", *cols[1:])


def stage_outputs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the staged job and list every stage folder it left, with its rows and completeness."""
    run = StagedRun(spark, _output(spark, "stage-outputs", output), SPEC)
    run.run_all(tables.passengers(spark, folder))
    return run.outputs()


def coefficients_by_load_month(spark: SparkSession, folder: str) -> DataFrame:
    """The survival model fitted separately on each month of loads, to see whether it drifts.

    Index, split and age means are fitted once on all valid rows; each month's
    valid train rows are reduced to weighted cells, and every month is solved
    on its own (one group per month).  A month whose fit has no finite optimum
    gets NaN estimates.
    """
    prepared = fp.prepare(tables.passengers(spark, folder), SPEC)
    train = fp.split_features(prepared, "train", SPEC).withColumn("month", F.date_format("loaded_at", "yyyy-MM"))
    cells = feature_cells(train.where(fp.complete_rows(train, SPEC)), ["month", *SPEC.features], SPEC.label)
    fit = newton_by_group(SPEC.features, SPEC.label, "month")
    return cells.groupBy("month").applyInPandas(fit, "month string, term string, estimate double, rows bigint")


def run_resumable(spark: SparkSession, passengers: DataFrame, output: str) -> DataFrame:
    """Rerun the staged job into ``output``, reusing complete stages and redoing the rest."""
    run = StagedRun(spark, output, SPEC, resume=True)
    return run.run_all(passengers)


def logistic_fit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows, positives and mean log-loss at the fitted estimates."""
    trained = fp.train(tables.passengers(spark, folder), SPEC)
    return log_loss_summary(trained.cells, trained.fit, SPEC.label)


def coefficient_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Standard errors of the survival model's coefficients, allowing for travel groups on one ticket."""
    trained = fp.train(tables.passengers(spark, folder), SPEC)
    return clustered_errors(trained.split_features("train"), trained.fit, SPEC.label, "Ticket")


def fit_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Objective after each iteration of the survival model fit, capped at 10 iterations."""
    trained = fp.train(tables.passengers(spark, folder), SPEC, max_iter=TRACE_MAX_ITER)
    return objective_trace(spark, trained.fit)


def train_on_current_manifest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The model fitted on one latest record per passenger instead of every delivery.

    The current manifest is built and stored first; invalid rows of it are
    written to a quarantine table beside it.
    """
    target = _output(spark, "current-model", output)
    table = CurrentTable(spark, f"{target}/current_manifest")
    table.merge(tables.passengers(spark, folder))
    trained = fp.train(table.read(), SPEC)
    trained.prepared.rejected.write.mode("errorifexists").parquet(f"{target}/rejected_rows")
    return trained.fit.table(spark, SPEC.features)


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and predicted class of every valid test row under the train fit."""
    trained = fp.train(tables.passengers(spark, folder), SPEC)
    test = trained.split_features("test")
    return fp.score(test, trained.fit).select("PassengerId", "loaded_at", SPEC.label, "probability", "prediction")


def holdout_evaluation_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit on train, score the test split, report confusion counts, accuracy and ROC AUC.

    The coefficients are written beside the report so that the two stay together.
    """
    trained = fp.train(tables.passengers(spark, folder), SPEC)
    test = fp.score(trained.split_features("test"), trained.fit)
    report = binary_report(test, SPEC.label, "probability", SPEC.threshold)
    target = _output(spark, "holdout-evaluation", output)
    trained.prepared.rejected.write.mode("errorifexists").parquet(f"{target}/rejected_rows")
    trained.fit.table(spark, SPEC.features).coalesce(1).write.mode("errorifexists").parquet(f"{target}/coefficients")
    report.coalesce(1).write.mode("errorifexists").parquet(f"{target}/report")
    return spark.read.parquet(f"{target}/report")


def holdout_calibration(spark: SparkSession, folder: str, bands: int = 10) -> DataFrame:
    """Observed survival rate against mean predicted probability per probability band of the holdout.

    Band b holds probabilities in [b / bands, (b + 1) / bands), the last band
    closed at 1.  A well-calibrated model has observed_rate close to
    mean_probability in every band.
    """
    scored = score_holdout(spark, folder).where(F.col("probability").isNotNull())
    band_no = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    return scored.groupBy(band_no.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col(SPEC.label).cast("double")).alias("observed_rate"),
    )


def approx_holdout_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of the holdout scores on at most 1000 score groups, and the scored row count."""
    auc = binned_auc(score_holdout(spark, folder), SPEC.label, "probability", num_bins=1000)
    return spark.createDataFrame([auc], "roc_auc double, rows bigint")


# Approximate profiles ---------------------------------------------------------


def approx_ticket_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tickets (within a few percent) and the exact row count."""
    return sketches.distinct_estimate(tables.passengers(spark, folder), "Ticket", "distinct_tickets")


def approx_heavy_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets holding at least 0.1% of the manifest rows: the skewed keys."""
    return sketches.heavy_hitters(tables.passengers(spark, folder), "Ticket", 0.001)


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate age quartiles and median per split."""
    rows = fp.with_split(tables.passengers(spark, folder).select("PassengerId", "Age"), SPEC)
    return sketches.quantiles_by(rows, "split", "Age", (0.25, 0.5, 0.75), out="age")


# Requests and outcomes ----------------------------------------------------------



def current_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reported outcome per passenger, with the number of distinct reports."""
    o = tables.outcomes(spark, folder)
    # Reports equal in PassengerId and reported_at are copies: collapse them first, then
    # reduce per passenger with fixed-width buffers (a hash aggregate with partial results).
    reports = o.groupBy("PassengerId", "reported_at").agg(F.max("Survived").alias("Survived"))
    return reports.groupBy("PassengerId").agg(
        F.max_by("Survived", "reported_at").alias("Survived"),
        F.max("reported_at").alias("reported_at"),
        F.count(F.lit(1)).alias("reports"),
    )


def distinct_requests(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per request_id (repeated deliveries of a request are copies), with ``columns``."""
    requests = tables.scoring_requests(spark, folder)
    if columns is not None:
        requests = requests.select("request_id", *[c for c in columns if c != "request_id"])
    return one_per_key(requests, "request_id")


def unseen_category_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose Sex is NULL or never seen among valid manifest rows."""
    prepared = fp.prepare(tables.passengers(spark, folder), SPEC)
    requests = distinct_requests(spark, folder, ["PassengerId", "Sex"])
    seen = prepared.vocabulary.contains(requests, "Sex", "_fl_seen")
    return seen.where(~F.col("_fl_seen")).drop("_fl_seen")


def request_feature_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each age and fare band among the rows the survival model trains on and among requests."""
    sentinel = float(SPEC.sentinel)
    age = F.col("Age")
    age_band = F.when(age.isNull() | F.isnan(age) | (age == F.lit(sentinel)), F.lit(None).cast("double")).otherwise(
        band(age, SPEC.age_edges)
    )
    fare_band = band("Fare", SPEC.fare_edges)

    def long(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.explode(
                F.array(
                    F.struct(F.lit("age").alias("feature"), age_band.alias("band")),
                    F.struct(F.lit("fare").alias("feature"), fare_band.alias("band")),
                )
            ).alias("_fl_b"),
        ).select("source", "_fl_b.feature", "_fl_b.band")

    manifest = fp.with_split(valid_rows(tables.passengers(spark, folder), SPEC), SPEC).where("split = 'train'").select("Age", "Fare")
    requests = distinct_requests(spark, folder, ["Age", "Fare"]).select("Age", "Fare")
    n_train = manifest.select(F.count(F.lit(1))).scalar()
    n_requests = requests.select(F.count(F.lit(1))).scalar()
    counts = long(manifest, "train").unionByName(long(requests, "request")).groupBy("feature", "band").agg(
        F.count_if(F.col("source") == "train").alias("train_rows"),
        F.count_if(F.col("source") == "request").alias("request_rows"),
    )
    return counts.select(
        "feature",
        "band",
        F.try_divide(F.col("train_rows").cast("double"), n_train.cast("double")).alias("train_share"),
        F.try_divide(F.col("request_rows").cast("double"), n_requests.cast("double")).alias("request_share"),
    ).fillna(0.0, subset=["train_share", "request_share"])


def score_requests(spark: SparkSession, folder: str, trained: fp.TrainedModel | None = None) -> DataFrame:
    """Every distinct request with the probability and class of the manifest-trained model.

    Requests use the training vocabulary and the train split's age mean.  A
    request with an unseen or NULL Sex, a missing fare or a NaN age cannot be
    scored and gets NULLs.
    """
    trained = trained or fp.train(tables.passengers(spark, folder), SPEC)
    requests = distinct_requests(spark, folder, ["PassengerId", "Sex", "Age", "Fare"])
    feats = fp.features_for_new_rows(requests, trained.prepared.vocabulary, trained.train_mean(), SPEC)
    scorable = (
        F.col(SPEC.category_indexed).isNotNull()
        & F.col("Fare").isNotNull()
        & ~F.isnan("Fare")
        & ~(F.col("Age").isNotNull() & F.isnan("Age"))
    )
    p = F.when(scorable, trained.fit.probability())
    return feats.select(
        "request_id",
        "PassengerId",
        p.alias("probability"),
    ).withColumn("prediction", trained.fit.prediction(F.col("probability")))


def score_requests_batch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Score every request, write the scores keyed by request_id and the unscorable ones to quarantine."""
    scores = score_requests(spark, folder)
    target = _output(spark, "request-scores", output)
    scores.write.mode("errorifexists").parquet(f"{target}/scores")
    stored = spark.read.parquet(f"{target}/scores")
    stored.where(F.col("probability").isNull()).write.mode("errorifexists").parquet(f"{target}/unscorable")
    return stored


def latest_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return current_outcomes(spark, folder).select("PassengerId", F.col("Survived").alias("outcome"))


def evaluate_on_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, accuracy and ROC AUC of request scores against the latest outcomes."""
    scores = score_requests(spark, folder)
    joined = scores.join(latest_outcome(spark, folder), "PassengerId", "inner")
    return binary_report(joined, "outcome", "probability", SPEC.threshold)


def with_reported_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The model's columns of the manifest and of the requests whose outcome is now reported."""
    columns = ["PassengerId", "Sex", "Age", "Fare"]
    labelled = (
        distinct_requests(spark, folder, columns)
        .join(latest_outcome(spark, folder), "PassengerId", "inner")
        .where(F.col("outcome").isin(0, 1))
        .select(*columns, F.col("outcome").cast("int").alias("Survived"))
    )
    return tables.passengers(spark, folder).select(*columns, "Survived").unionByName(labelled)


def retrain_with_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Refit on the manifest plus the requests whose outcome is now reported."""
    trained = fp.train(with_reported_outcomes(spark, folder), SPEC)
    return trained.fit.table(spark, SPEC.features)


# Upserts ------------------------------------------------------------------------


def current_manifest_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the manifest deliveries into a current table, one latest row per passenger."""
    table = CurrentTable(spark, _output(spark, "current-manifest", output) + "/current_manifest")
    table.merge(tables.passengers(spark, folder))
    return table.read()


def merge_landed_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse landed files, quarantine bad lines, and upsert their passengers into the current manifest.

    A rerun into the same ``output`` gives the same table: each run stores its
    intake in a folder of its own, and ``landed.quarantined`` reads them as one.
    """
    target = _output(spark, "merge-landed", output)
    intake = landed.store_intake(tables.manifest_lines(spark, folder), f"{target}/intake/run={uuid.uuid4().hex[:12]}")
    table = CurrentTable(spark, f"{target}/current_manifest")
    table.merge(tables.passengers(spark, folder).unionByName(intake.data(), allowMissingColumns=True))
    return table.read()


def full_run_from_landed_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """From raw landed lines: quarantine bad lines, then the staged survival-model run."""
    target = _output(spark, "landed-run", output)
    intake = landed.store_intake(tables.manifest_lines(spark, folder), f"{target}/intake")
    parsed = intake.data()
    base = T.StructType(
        list(PASSENGERS_SCHEMA.fields) + [T.StructField("line_no", T.IntegerType(), True)]
    )
    run = StagedRun(spark, f"{target}/stages", SPEC)
    return run.run_all(parsed, base)
