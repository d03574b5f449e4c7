"""Structured Streaming versions of the intake, upsert, scoring and evaluation jobs.

Every job reads its tables with ``readStream``, keeps its progress in a
checkpoint folder, and writes through a sink that survives restarts:

* ``stream_validate_lines``: stateless parse into a Parquet file sink,
  partitioned by kind (``data`` rows; ``bad``, ``header`` and ``blank`` lines
  kept as the quarantine); the sink's commit log makes each line appear
  once, however often the job is stopped and restarted;
* ``stream_current_manifest``: the current version of each passenger is
  the state of a streaming aggregation; each micro-batch appends the changed
  passengers to a log whose latest version per passenger is the table, so a
  batch replayed after a stop changes nothing;
* ``stream_score_requests``: repeated deliveries dropped with streaming
  de-duplication on ``request_id`` (its keys live in the state store), then
  scored with a model fitted once in batch and stored beside the output, so
  a restart scores with the same model, into a Parquet file sink;
* ``stream_sex_vocabulary``: running counts in a streaming aggregation,
  whose updated rows are appended to a log; counts only grow, so the latest
  count of a value is its largest;
* ``stream_outcome_evaluation``: scores and outcome reports merged per
  passenger in a streaming aggregation (latest report by ``reported_at``);
  each micro-batch appends the passengers whose state changed, and the
  metrics are read from the latest state of every passenger.

Each job runs with ``availableNow`` (process what has arrived, then stop) and
returns its final table read back in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.operators.evaluate import binary_report
from featureline.operators.versions import latest_per_key
from featureline.operators.vocabulary import rank_counts
from featureline.plans import stored_model
from featureline.session import run_folder
from featureline.sources import fs, landed, tables
from featureline.spec import MANIFEST, MANIFEST_COLUMNS

SPEC = MANIFEST


def _output(spark: SparkSession, name: str, output: str | None) -> str:
    return output.rstrip("/") if output else run_folder(spark, name)


def read_stream(spark: SparkSession, folder: str, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: a folder of Parquet parts, or a single Parquet file."""
    path = tables.table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Intake of landed lines --------------------------------------------------------


def stream_validate_lines(
    spark: SparkSession, folder: str, output: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse landed lines as they arrive; data rows and quarantined lines land once each."""
    out = _output(spark, "stream-intake", output)
    lines = read_stream(spark, folder, "manifest_lines", max_files_per_trigger=max_files_per_trigger)
    classified = landed.classify(lines)
    rows = classified.select(
        *MANIFEST_COLUMNS, "source_file", "loaded_at", "line_no", "reason", "line", "kind"
    )
    writer = rows.writeStream.format("parquet").option("path", f"{out}/intake").partitionBy("kind").outputMode("append")
    _run(writer, f"{out}/_checkpoints/intake")
    return stored_intake(spark, out)


def stored_intake(spark: SparkSession, out: str, kind: str = "data") -> DataFrame:
    """Rows the intake stream committed: typed data rows, or the quarantined lines of one kind."""
    intake = spark.read.parquet(f"{out.rstrip('/')}/intake").where(F.col("kind") == kind)
    if kind == "data":
        return intake.select(*MANIFEST_COLUMNS, "source_file", "loaded_at", "line_no")
    return intake.select("source_file", "line_no", "reason", "line")


# Current manifest ------------------------------------------------------------------


def stream_current_manifest(
    spark: SparkSession, folder: str, output: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge each micro-batch of deliveries into the current manifest; late old versions never win.

    The current version of every passenger lives in the state store of a
    streaming ``max(struct(loaded_at, ...))`` aggregation.  Each micro-batch
    emits only the passengers whose version changed, and appends them to a
    change log; the current table is the latest logged version per passenger.
    A micro-batch costs work in proportion to the batch, not to the table, and
    a batch replayed after a stop only repeats log rows that the reduction
    absorbs.
    """
    out = _output(spark, "stream-current", output)
    deliveries = read_stream(spark, folder, "passengers", max_files_per_trigger=max_files_per_trigger)
    columns = deliveries.columns
    rest = [c for c in columns if c not in ("PassengerId", "loaded_at")]
    current = deliveries.groupBy("PassengerId").agg(F.max(F.struct("loaded_at", *rest)).alias("_fl_v"))
    changed = current.select("PassengerId", *[F.col(f"_fl_v.{c}").alias(c) for c in ["loaded_at", *rest]])

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).write.mode("append").parquet(f"{out}/changes")

    _run(changed.writeStream.outputMode("update").foreachBatch(append), f"{out}/_checkpoints/current")
    return current_from_changes(spark, out)


def current_from_changes(spark: SparkSession, out: str) -> DataFrame:
    """The current manifest: the latest logged version of each passenger."""
    return latest_per_key(spark.read.parquet(f"{out.rstrip('/')}/changes"), "PassengerId", ["loaded_at"])


# Scoring requests -------------------------------------------------------------------


def stream_score_requests(
    spark: SparkSession, folder: str, output: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Score each distinct request once, with the model fitted in batch on the manifest."""
    out = _output(spark, "stream-scores", output)
    model = stored_model.fitted_once(spark, tables.passengers(spark, folder), f"{out}/model", SPEC)
    scores = scored_request_stream(spark, folder, model, max_files_per_trigger=max_files_per_trigger)
    writer = scores.writeStream.format("parquet").option("path", f"{out}/scores").outputMode("append")
    _run(writer, f"{out}/_checkpoints/scores")
    return spark.read.parquet(f"{out}/scores")


def scored_request_stream(
    spark: SparkSession,
    folder: str,
    model: stored_model.ScoringModel,
    *,
    max_files_per_trigger: int | None = None,
    deduplicate: bool = True,
) -> DataFrame:
    """Scores of arriving requests; repeated deliveries dropped by request_id when asked."""
    requests = read_stream(spark, folder, "scoring_requests", max_files_per_trigger=max_files_per_trigger)
    distinct = requests.dropDuplicates(["request_id"]) if deduplicate else requests
    scored = stored_model.score_columns(distinct, model, SPEC)
    return scored.select("request_id", "PassengerId", "probability", "prediction")


# Running vocabulary -----------------------------------------------------------------


def stream_sex_vocabulary(
    spark: SparkSession, folder: str, output: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts of Sex over arriving rows, ranked into the index's vocabulary."""
    out = _output(spark, "stream-vocabulary", output)
    rows = read_stream(spark, folder, "passengers", max_files_per_trigger=max_files_per_trigger)
    counts = rows.where(F.col("Sex").isNotNull()).groupBy("Sex").agg(F.count(F.lit(1)).alias("rows"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/counts")

    _run(counts.writeStream.outputMode("update").foreachBatch(append), f"{out}/_checkpoints/counts")
    latest = spark.read.parquet(f"{out}/counts").groupBy("Sex").agg(F.max("rows").alias("rows"))
    return rank_counts(latest, "Sex", max_local=SPEC.max_local_vocabulary).table


# Evaluation as outcomes arrive ---------------------------------------------------------


def stream_outcome_evaluation(
    spark: SparkSession, folder: str, output: str | None = None, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Confusion counts, accuracy and ROC AUC, revised as scores and outcome reports arrive.

    Scores and reports meet per passenger in a streaming aggregation whose
    state holds the passenger's score and latest report (by ``reported_at``).
    Each micro-batch appends only the passengers whose state changed to a
    log, so its cost follows the batch; the metrics are read from the latest
    logged state of every passenger, so a revised outcome replaces the
    earlier one.
    """
    out = _output(spark, "stream-evaluation", output)
    model = stored_model.fitted_once(spark, tables.passengers(spark, folder), f"{out}/model", SPEC)
    # Repeated deliveries of a request are copies; the per-passenger aggregation absorbs them.
    scores = scored_request_stream(
        spark, folder, model, max_files_per_trigger=max_files_per_trigger, deduplicate=False
    ).select(
        "PassengerId",
        "probability",
        F.lit(None).cast("timestamp").alias("reported_at"),
        F.lit(None).cast("int").alias("outcome"),
        F.lit(True).alias("is_score"),
    )
    reports = read_stream(spark, folder, "outcomes", max_files_per_trigger=max_files_per_trigger).select(
        "PassengerId",
        F.lit(None).cast("double").alias("probability"),
        "reported_at",
        F.col("Survived").alias("outcome"),
        F.lit(False).alias("is_score"),
    )
    per_passenger = scores.unionByName(reports).groupBy("PassengerId").agg(
        F.max(F.when(F.col("is_score"), F.col("probability"))).alias("probability"),
        F.max_by("outcome", F.when(~F.col("is_score"), F.col("reported_at"))).alias("outcome"),
        F.max(F.when(~F.col("is_score"), F.col("reported_at"))).alias("reported_at"),
        F.max(F.col("is_score").cast("int")).alias("has_score"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/state")

    _run(per_passenger.writeStream.outputMode("update").foreachBatch(append), f"{out}/_checkpoints/evaluation")
    return evaluation_report(spark, out)


def evaluation_report(spark: SparkSession, out: str) -> DataFrame:
    """Metrics over the latest logged state of every passenger with a score."""
    log = spark.read.parquet(f"{out.rstrip('/')}/state")
    latest = log.groupBy("PassengerId").agg(
        F.max_by(F.struct("probability", "outcome", "has_score"), "batch_id").alias("s")
    )
    state = latest.select("s.probability", "s.outcome", "s.has_score")
    scored = state.where((F.col("has_score") == 1) & F.col("probability").isNotNull())
    return binary_report(scored, "outcome", "probability", SPEC.threshold)
