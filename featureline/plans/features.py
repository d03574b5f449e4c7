"""The survival model's feature pipeline as composable DataFrame steps.

    rows -> validate -> index category -> keyed split -> impute age per split
         -> age bands, fare bands -> weighted cells -> logistic fit

Each step appends columns to the same lazy plan; only fitted state (the
category vocabulary, one mean per split, four coefficients) is computed
eagerly, and all of it is bounded in size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.functions.columns import band, missing_or_sentinel, spec_split, usable_value
from featureline.operators.impute import apply_collected_means, apply_mean_value, apply_means, impute_by_group
from featureline.operators.model import LogisticFit, feature_cells, fit_logistic
from featureline.operators.validate import rejected_rows, valid_rows
from featureline.operators.vocabulary import Vocabulary, fit_vocabulary
from featureline.session import freeze
from featureline.spec import MANIFEST, ModelSpec


@dataclass(frozen=True)
class Prepared:
    rows: DataFrame  # valid rows, then <category>_indexed and split
    rejected: DataFrame  # invalid rows with their reasons
    vocabulary: Vocabulary
    # Per-split age means fitted in the same pass as the vocabulary, when both are small.
    means: DataFrame | None = None
    fitted_means: dict | None = None


def with_split(df: DataFrame, spec: ModelSpec = MANIFEST) -> DataFrame:
    return df.withColumn("split", spec_split(spec))


def fit_state(rows: DataFrame, spec: ModelSpec = MANIFEST) -> tuple[Vocabulary, dict, DataFrame] | None:
    """Fit the category vocabulary and the per-split age means in one pass.

    Both are reductions of ``groupBy(category, split)``: the vocabulary sums
    its counts over splits, the means sum its age sums over categories.  One
    aggregation with partial results replaces two scans of the input.  Returns
    None when the groups are too many to hold (then each is fitted on its own).
    """
    value = F.col(spec.age).cast("double")
    usable = usable_value(value, spec.sentinel)
    stats = rows.groupBy(spec.category, "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(usable).alias("age_sum"),
        F.count(usable).alias("used"),
        F.count_if(missing_or_sentinel(value, spec.sentinel)).alias("replaced"),
    )
    limit = 2 * spec.max_local_vocabulary + 2
    # At most limit + 1 rows reach the driver, whatever the table's size.
    got = stats.limit(limit + 1).collect()
    if len(got) > limit:
        return None
    counts: dict[str, int] = {}
    sums: dict[str, list[float]] = {}
    used: dict[str, int] = {}
    replaced: dict[str, int] = {}
    for r in got:
        if r[spec.category] is not None:
            counts[r[spec.category]] = counts.get(r[spec.category], 0) + int(r["rows"])
        split = r["split"]
        if r["age_sum"] is not None:
            sums.setdefault(split, []).append(r["age_sum"])
        used[split] = used.get(split, 0) + int(r["used"])
        replaced[split] = replaced.get(split, 0) + int(r["replaced"])
    ordered = tuple(sorted(counts.items(), key=lambda t: (-t[1], t[0])))
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(v, c, float(i)) for i, (v, c) in enumerate(ordered)],
        T.StructType(
            [
                T.StructField(spec.category, T.StringType(), True),
                T.StructField("rows", T.LongType(), False),
                T.StructField("idx", T.DoubleType(), False),
            ]
        ),
    )
    vocabulary = Vocabulary(spec.category, table, len(ordered), ordered)
    fitted = {
        split: (math.fsum(sums.get(split, [])) / used[split]) if used[split] else None for split in used
    }
    means = spark.createDataFrame(
        [(split, fitted[split], used[split], replaced[split]) for split in used],
        "split string, mean double, used bigint, replaced bigint",
    )
    return vocabulary, fitted, means


def prepare(df: DataFrame, spec: ModelSpec = MANIFEST, *, validate: bool = True) -> Prepared:
    """Validate, fit the category vocabulary on the valid rows, index, and split.

    The per-split age means are fitted in the same pass when they fit on the
    driver, and ``add_features`` then uses them.
    """
    rows = valid_rows(df, spec) if validate else df
    rejected = rejected_rows(df, spec) if validate else df.limit(0)
    split_rows = with_split(rows, spec)
    state = fit_state(split_rows, spec)
    if state is None:
        vocabulary = fit_vocabulary(rows, spec.category, max_local=spec.max_local_vocabulary)
        return Prepared(vocabulary.index(split_rows, spec.category, spec.category_indexed), rejected, vocabulary)
    vocabulary, fitted, means = state
    indexed = vocabulary.index(split_rows, spec.category, spec.category_indexed)
    return Prepared(indexed, rejected, vocabulary, means, fitted)


def add_bands(df: DataFrame, spec: ModelSpec = MANIFEST) -> DataFrame:
    return df.withColumn(spec.age_band, band(spec.age_imputed, spec.age_edges)).withColumn(
        spec.fare_band, band(spec.fare, spec.fare_edges)
    )


def add_features(
    prepared: DataFrame | Prepared, spec: ModelSpec = MANIFEST, means: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Impute age with each split's own mean, then add the age and fare bands.

    ``prepared`` is a ``Prepared`` (its means are reused when it carries them)
    or a frame with a ``split`` column.  Returns the feature rows and the
    fitted means (split, mean, used, replaced).
    """
    if isinstance(prepared, Prepared):
        if means is None and prepared.fitted_means is not None:
            imputed = apply_collected_means(
                prepared.rows, prepared.fitted_means, spec.age, spec.age_imputed, by="split", sentinel=spec.sentinel
            )
            return add_bands(imputed, spec), prepared.means
        prepared = prepared.rows
    if means is not None:
        imputed = apply_means(prepared, means, spec.age, spec.age_imputed, by="split", sentinel=spec.sentinel)
        return add_bands(imputed, spec), means
    imputed, means, _ = impute_by_group(prepared, spec.age, spec.age_imputed, by="split", sentinel=spec.sentinel)
    return add_bands(imputed, spec), means


def split_features(prepared: Prepared, split: str, spec: ModelSpec = MANIFEST) -> DataFrame:
    """Feature rows of one split, imputed with that split's mean as a literal.

    Selecting the split first and imputing with a constant keeps the keyed
    hash out of every later expression: filters on the features (pushed below
    the projections by the optimizer) then never recompute it.
    """
    rows = prepared.rows.where(F.col("split") == F.lit(split))
    if prepared.fitted_means is None:
        features, _ = add_features(prepared, spec)
        return features.where(F.col("split") == F.lit(split))
    mean = prepared.fitted_means.get(split)
    return add_bands(apply_mean_value(rows, mean, spec.age, spec.age_imputed, sentinel=spec.sentinel), spec)


def features_for_new_rows(df: DataFrame, vocabulary: Vocabulary, age_mean: float | None, spec: ModelSpec = MANIFEST) -> DataFrame:
    """Features of rows outside the training table, with fitted state from training."""
    indexed = vocabulary.index(df, spec.category, spec.category_indexed)
    imputed = apply_mean_value(indexed, age_mean, spec.age, spec.age_imputed, sentinel=spec.sentinel)
    return add_bands(imputed, spec)


def complete_rows(features: DataFrame, spec: ModelSpec = MANIFEST) -> Column:
    """Rows a fit can use: every feature present and a 0/1 label.

    Validated manifest rows always qualify; on unvalidated tables a row with a
    missing fare or label stays in the feature table but cannot enter the fit.
    """
    cond = F.col(spec.label).isin(0, 1)
    for c in spec.features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


def train_cells(features: DataFrame, spec: ModelSpec = MANIFEST) -> DataFrame:
    """Checkpointed (features, label, rows) cells of the complete train rows.

    ``features`` may hold both splits or the train split only.
    """
    train = features.where((F.col("split") == "train") & complete_rows(features, spec))
    return freeze(feature_cells(train, spec.features, spec.label))


def fit_on_cells(cells: DataFrame, spec: ModelSpec = MANIFEST, *, max_iter: int | None = None) -> LogisticFit:
    return fit_logistic(
        cells,
        spec.features,
        spec.label,
        max_iter=max_iter or spec.max_iter,
        capped=max_iter is not None,
        tol=spec.tol,
        threshold=spec.threshold,
    )


@dataclass(frozen=True)
class TrainedModel:
    prepared: Prepared
    features: DataFrame
    means: DataFrame
    cells: DataFrame
    fit: LogisticFit
    spec: ModelSpec = MANIFEST

    def train_mean(self) -> float | None:
        if self.prepared.fitted_means is not None:
            return self.prepared.fitted_means.get("train")
        row = self.means.where(F.col("split") == "train").select("mean").first()
        return None if row is None else row[0]

    def split_features(self, split: str) -> DataFrame:
        return split_features(self.prepared, split, self.spec)


def train(df: DataFrame, spec: ModelSpec = MANIFEST, *, max_iter: int | None = None) -> TrainedModel:
    """The whole in-memory run: prepare, features, cells and fit."""
    prepared = prepare(df, spec)
    features, means = add_features(prepared, spec)
    cells = train_cells(split_features(prepared, "train", spec), spec)
    fit = fit_on_cells(cells, spec, max_iter=max_iter)
    return TrainedModel(prepared, features, means, cells, fit, spec)


def score(features: DataFrame, fit: LogisticFit) -> DataFrame:
    """Append probability and prediction; NULL for rows whose features are incomplete."""
    p = fit.probability()
    return features.withColumn("probability", p).withColumn("prediction", fit.prediction(F.col("probability")))
