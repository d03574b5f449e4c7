"""Fitted scoring state kept beside a streaming job's output.

A stream that scores with a model fitted in batch must keep scoring with that
same model after a restart, even if the training table has grown since.  The
state (coefficients, category vocabulary, train age mean) is written once when
the job first starts and read back on every later start.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.operators.model import LogisticFit
from featureline.operators.vocabulary import Vocabulary, rank_counts
from featureline.plans import features as fp
from featureline.sources import fs
from featureline.spec import MANIFEST, ModelSpec

_STATE_SCHEMA = T.StructType(
    [
        T.StructField("features", T.ArrayType(T.StringType()), False),
        T.StructField("intercept", T.DoubleType(), False),
        T.StructField("coefficients", T.ArrayType(T.DoubleType()), False),
        T.StructField("threshold", T.DoubleType(), False),
        T.StructField("train_mean", T.DoubleType(), True),
        T.StructField("vocabulary_size", T.LongType(), False),
    ]
)


@dataclass(frozen=True)
class ScoringModel:
    vocabulary: Vocabulary
    train_mean: float | None
    fit: LogisticFit


def scoring_model(trained: fp.TrainedModel) -> ScoringModel:
    return ScoringModel(trained.prepared.vocabulary, trained.train_mean(), trained.fit)


def save(spark: SparkSession, model: ScoringModel, path: str) -> None:
    """Write the model; the state comes last, so a complete state means a complete model."""
    fit = model.fit
    row = (list(fit.features), fit.intercept, list(fit.coefficients), fit.threshold, model.train_mean, model.vocabulary.size)
    model.vocabulary.table.write.mode("errorifexists").parquet(f"{path}/vocabulary")
    spark.createDataFrame([row], _STATE_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/state")


def load(spark: SparkSession, path: str, spec: ModelSpec = MANIFEST) -> ScoringModel:
    state = spark.read.parquet(f"{path}/state").first()
    table = spark.read.parquet(f"{path}/vocabulary")
    vocabulary = rank_counts(table.select(spec.category, "rows"), spec.category, max_local=spec.max_local_vocabulary)
    fit = LogisticFit(
        features=tuple(state["features"]),
        intercept=float(state["intercept"]),
        coefficients=tuple(float(x) for x in state["coefficients"]),
        objective_history=(),
        iterations=0,
        threshold=float(state["threshold"]),
    )
    return ScoringModel(vocabulary, state["train_mean"], fit)


def fitted_once(spark: SparkSession, passengers: DataFrame, path: str, spec: ModelSpec = MANIFEST) -> ScoringModel:
    """The model stored under ``path``; fitted on ``passengers`` and stored there if absent.

    Each attempt to store it has its own folder, so one that a stop left half
    written is passed over.
    """
    attempts = [f"{path}/{name}" for name in fs.list_names(spark, path)]
    complete = [attempt for attempt in attempts if fs.is_complete(spark, f"{attempt}/state")]
    if complete:
        return load(spark, complete[0], spec)
    model = scoring_model(fp.train(passengers, spec))
    save(spark, model, f"{path}/attempt-{uuid.uuid4().hex[:12]}")
    return model


def released(spark: SparkSession, path: str) -> str | None:
    """Folder of the model released last under ``path``, for ``load``; None before any release."""
    complete = [name for name in fs.list_names(spark, path) if fs.is_complete(spark, f"{path}/{name}/state")]
    return f"{path}/{max(complete)}" if complete else None


def release(spark: SparkSession, model: ScoringModel, path: str) -> None:
    """Store ``model`` as the newest release under ``path``; earlier ones stay."""
    save(spark, model, f"{path}/{len(fs.list_names(spark, path)):08d}-{uuid.uuid4().hex[:8]}")


def score_columns(df: DataFrame, model: ScoringModel, spec: ModelSpec = MANIFEST) -> DataFrame:
    """Append probability and prediction to new rows using the stored state."""
    feats = fp.features_for_new_rows(df, model.vocabulary, model.train_mean, spec)
    return feats.withColumn("probability", model.fit.probability()).withColumn(
        "prediction", model.fit.prediction(F.col("probability"))
    )
