"""The three-stage job with stored stage outputs and resumable reruns.

    prepare   passengers -> data_initiated.csv, data_initiated_test.csv, prepare_rejected,
                            prepare_age_means
    features  prepared   -> data_transformed.csv, data_transformed_test.csv
    model     features   -> model_coefficients

Each stage writes once, partitioned by split, into a private attempt folder
under ``<output>/_attempts``; when the write has committed, each folder is
moved to its final name and then marked with ``_STAGE_COMPLETE``.  A stage is
complete when all its final folders carry the marker.

The prepare stage fits the category vocabulary and each split's age mean in
one pass and stores the means beside its folders; the feature stage applies
them to each split's folder as a constant, so it reads its input once.

Without ``resume`` a stage fails before writing anything if one of its final
folders exists.  With ``resume`` complete stages are reused untouched; a
partial stage's leftover folders are moved aside into ``_attempts`` and the
stage is redone, as is every stage after it, so rows of two runs never mix.
Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.operators.impute import apply_mean_value, fit_means
from featureline.plans.features import add_bands, fit_on_cells, prepare, train_cells
from featureline.sources import fs
from featureline.sources.delimited import read_csv, write_csv
from featureline.spec import MANIFEST, PASSENGERS_SCHEMA, ModelSpec

PREPARED_TRAIN = "data_initiated.csv"
PREPARED_TEST = "data_initiated_test.csv"
PREPARE_REJECTED = "prepare_rejected"
PREPARE_MEANS = "prepare_age_means"
FEATURES_TRAIN = "data_transformed.csv"
FEATURES_TEST = "data_transformed_test.csv"
COEFFICIENTS = "model_coefficients"
# Marker of a published stage folder.
STAGE_MARKER = "_STAGE_COMPLETE"

def prepared_schema(spec: ModelSpec = MANIFEST, base: T.StructType = PASSENGERS_SCHEMA) -> T.StructType:
    return T.StructType(list(base.fields) + [T.StructField(spec.category_indexed, T.DoubleType(), True)])


def feature_columns(spec: ModelSpec = MANIFEST) -> list[str]:
    return [
        spec.key,
        spec.age,
        spec.category_indexed,
        spec.fare,
        spec.label,
        spec.age_imputed,
        spec.age_band,
        spec.fare_band,
    ]


def features_schema(spec: ModelSpec = MANIFEST, base: T.StructType = PASSENGERS_SCHEMA) -> T.StructType:
    types = {f.name: f.dataType for f in base.fields}
    fields = []
    for c in feature_columns(spec):
        dtype = types.get(c, T.DoubleType())
        fields.append(T.StructField(c, dtype, True))
    return T.StructType(fields)


@dataclass
class StageReport:
    name: str
    status: str  # "written" or "reused"


class StagedRun:
    """One output folder holding the stages of one input."""

    def __init__(self, spark: SparkSession, output: str, spec: ModelSpec = MANIFEST, *, resume: bool = False):
        self.spark = spark
        self.output = output.rstrip("/")
        self.spec = spec
        self.resume = resume
        self.run_id = uuid.uuid4().hex[:12]
        self.reports: list[StageReport] = []
        self._redo_rest = False

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def _is_published(self, name: str) -> bool:
        return fs.exists(self.spark, f"{self.path(name)}/{STAGE_MARKER}")

    def _complete(self, finals: list[str]) -> bool:
        return all(self._is_published(f) for f in finals)

    def _run(self, stage: str, finals: list[str], produce: Callable[[str], dict[str, str]]) -> None:
        present = [f for f in finals if fs.exists(self.spark, self.path(f))]
        if present and not self.resume:
            raise FileExistsError(f"[PATH_ALREADY_EXISTS] {stage} output exists: {', '.join(present)}")
        if self.resume and not self._redo_rest and self._complete(finals):
            self.reports.append(StageReport(stage, "reused"))
            return
        for f in present:
            fs.rename(self.spark, self.path(f), self.path(f"_attempts/set-aside-{self.run_id}-{f}"))
        attempt = self.path(f"_attempts/{stage}-{self.run_id}")
        written = produce(attempt)
        for final, folder in written.items():
            if not fs.exists(self.spark, folder):
                fs.mkdirs(self.spark, folder)
            fs.rename(self.spark, folder, self.path(final))
            # Written after the move: a move interrupted half way (a copy on object stores)
            # never carries the marker.
            fs.touch(self.spark, f"{self.path(final)}/{STAGE_MARKER}")
        self._redo_rest = True
        self.reports.append(StageReport(stage, "written"))

    # Stage 1 ---------------------------------------------------------------
    def prepare(self, passengers: DataFrame) -> None:
        spec = self.spec

        def produce(attempt: str) -> dict[str, str]:
            prepared = prepare(passengers, spec)
            columns = [*passengers.columns, spec.category_indexed, "split"]
            write_csv(prepared.rows.select(*columns), f"{attempt}/rows", partition_by="split")
            prepared.rejected.write.mode("errorifexists").parquet(f"{attempt}/rejected")
            means = prepared.means
            if means is None:
                means = fit_means(prepared.rows, spec.age, by="split", sentinel=spec.sentinel)
            means.coalesce(1).write.mode("errorifexists").parquet(f"{attempt}/means")
            return {
                PREPARED_TRAIN: f"{attempt}/rows/split=train",
                PREPARED_TEST: f"{attempt}/rows/split=test",
                PREPARE_REJECTED: f"{attempt}/rejected",
                PREPARE_MEANS: f"{attempt}/means",
            }

        self._run("prepare", [PREPARED_TRAIN, PREPARED_TEST, PREPARE_REJECTED, PREPARE_MEANS], produce)

    def prepared(self, base: T.StructType = PASSENGERS_SCHEMA, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
        schema = prepared_schema(self.spec, base)
        parts = [self._prepared_split(split, schema) for split in splits]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _prepared_split(self, split: str, schema: T.StructType) -> DataFrame:
        folder = PREPARED_TRAIN if split == "train" else PREPARED_TEST
        return read_csv(self.spark, self.path(folder), schema).withColumn("split", F.lit(split))

    def age_means(self) -> DataFrame:
        """The per-split age means fitted by the prepare stage (split, mean, used, replaced)."""
        return self.spark.read.parquet(self.path(PREPARE_MEANS))

    def rejected(self) -> DataFrame:
        return self.spark.read.parquet(self.path(PREPARE_REJECTED))

    # Stage 2 ---------------------------------------------------------------
    def features(self, base: T.StructType = PASSENGERS_SCHEMA) -> None:
        spec = self.spec

        def produce(attempt: str) -> dict[str, str]:
            schema = prepared_schema(spec, base)
            means = {r["split"]: r["mean"] for r in self.age_means().collect()}
            parts = []
            for split in ("train", "test"):
                rows = self._prepared_split(split, schema)
                imputed = apply_mean_value(rows, means.get(split), spec.age, spec.age_imputed, sentinel=spec.sentinel)
                parts.append(add_bands(imputed, spec))
            features = parts[0].unionByName(parts[1])
            write_csv(features.select(*feature_columns(spec), "split"), f"{attempt}/rows", partition_by="split")
            return {FEATURES_TRAIN: f"{attempt}/rows/split=train", FEATURES_TEST: f"{attempt}/rows/split=test"}

        self._run("features", [FEATURES_TRAIN, FEATURES_TEST], produce)

    def feature_rows(self, base: T.StructType = PASSENGERS_SCHEMA, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
        schema = features_schema(self.spec, base)
        parts = []
        for split in splits:
            folder = FEATURES_TRAIN if split == "train" else FEATURES_TEST
            parts.append(read_csv(self.spark, self.path(folder), schema).withColumn("split", F.lit(split)))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # Stage 3 ---------------------------------------------------------------
    def model(self, base: T.StructType = PASSENGERS_SCHEMA) -> None:
        spec = self.spec

        def produce(attempt: str) -> dict[str, str]:
            cells = train_cells(self.feature_rows(base, ("train",)), spec)
            fit = fit_on_cells(cells, spec)
            fit.table(self.spark, spec.features).coalesce(1).write.mode("errorifexists").parquet(f"{attempt}/coefficients")
            return {COEFFICIENTS: f"{attempt}/coefficients"}

        self._run("model", [COEFFICIENTS], produce)

    def coefficients(self) -> DataFrame:
        return self.spark.read.parquet(self.path(COEFFICIENTS))

    def outputs(self, base: T.StructType = PASSENGERS_SCHEMA) -> DataFrame:
        """One row per stage folder: stage, folder, split, rows and whether it is complete.

        The row counts of all folders come from one job (a union of counts).
        """
        listing = [
            ("prepare", PREPARED_TRAIN, "train", "csv", prepared_schema(self.spec, base)),
            ("prepare", PREPARED_TEST, "test", "csv", prepared_schema(self.spec, base)),
            ("prepare", PREPARE_REJECTED, None, "parquet", None),
            ("prepare", PREPARE_MEANS, None, "parquet", None),
            ("features", FEATURES_TRAIN, "train", "csv", features_schema(self.spec, base)),
            ("features", FEATURES_TEST, "test", "csv", features_schema(self.spec, base)),
            ("model", COEFFICIENTS, None, "parquet", None),
        ]
        counts = []
        for stage, folder, split, kind, schema in listing:
            path = self.path(folder)
            if not fs.exists(self.spark, path):
                continue
            data = read_csv(self.spark, path, schema) if kind == "csv" else self.spark.read.parquet(path)
            counts.append(
                data.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(stage).alias("stage"),
                    F.lit(folder).alias("folder"),
                    F.lit(split).cast("string").alias("split"),
                    "rows",
                    F.lit(self._is_published(folder)).alias("complete"),
                )
            )
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out

    def run_all(self, passengers: DataFrame, base: T.StructType = PASSENGERS_SCHEMA) -> DataFrame:
        self.prepare(passengers)
        self.features(base)
        self.model(base)
        return self.coefficients()
