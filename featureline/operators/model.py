"""Binary logistic regression on discrete features, fitted on weighted cells.

The model's features are band numbers and a category index, so any number of
training rows collapses to at most (age bands x fare bands x categories x 2
labels) distinct rows.  Fitting MLlib's ``LogisticRegression`` on those cells
with their counts as ``weightCol`` maximises the same likelihood as fitting on
every row, while the optimiser's passes touch a few hundred rows.  The cells
are an aggregation with map-side partial counts, and they are checkpointed so
the iterations never recompute the scan.

Scores are native column expressions built from the fitted coefficients, so
scoring stays inside whole-stage generated code and needs no vector column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEIGHT = "rows"


def assemble_vector(df: DataFrame, features: Sequence[str], out: str = "features", *, as_array: bool = False) -> DataFrame:
    """Pack ``features``, in order, into one vector column (MLlib's ``VectorAssembler``).

    A NULL or NaN feature raises, as the assembler does.  With ``as_array``
    the vector is returned as ``array<double>``, a type every reader knows.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)
    if as_array:
        assembled = assembled.withColumn(out, vector_to_array(F.col(out)))
    return assembled


def feature_cells(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Distinct (features, label) combinations with their row counts in ``rows``."""
    return df.groupBy(*features, label).agg(F.count(F.lit(1)).alias(WEIGHT))


@dataclass(frozen=True)
class LogisticFit:
    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    objective_history: tuple[float, ...]
    iterations: int
    threshold: float = 0.5

    def margin(self, features: Sequence[str | Column] | None = None) -> Column:
        cols = features if features is not None else self.features
        total = F.lit(self.intercept)
        for c, b in zip(cols, self.coefficients):
            total = total + F.lit(b) * (F.col(c) if isinstance(c, str) else c).cast("double")
        return total

    def probability(self, features: Sequence[str | Column] | None = None) -> Column:
        """Fitted chance of label 1; NULL when any feature is NULL."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(features)))

    def prediction(self, probability: Column) -> Column:
        """1.0 when the probability exceeds the threshold, else 0.0; NULL stays NULL."""
        return (probability > F.lit(self.threshold)).cast("double")

    def estimates(self, names: Sequence[str] | None = None) -> list[tuple[str, float]]:
        names = list(names) if names is not None else list(self.features)
        return [("intercept", self.intercept)] + list(zip(names, self.coefficients))

    def table(self, spark: SparkSession, names: Sequence[str] | None = None) -> DataFrame:
        """Coefficient table: one row per term, intercept first."""
        schema = T.StructType([T.StructField("term", T.StringType(), False), T.StructField("estimate", T.DoubleType(), True)])
        return spark.createDataFrame([(t, float(e)) for t, e in self.estimates(names)], schema)


def fit_logistic(
    cells: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    weight: str = WEIGHT,
    max_iter: int = 100,
    tol: float = 1e-10,
    threshold: float = 0.5,
    capped: bool = False,
) -> LogisticFit:
    """Unpenalised binary logistic regression with intercept on weighted rows.

    ``cells`` should be small and materialised (see ``freeze``); MLlib keeps
    its own persisted copy of the rows while it iterates.  A fit that has not
    converged after ``max_iter`` iterations is an error, unless ``capped`` asks
    for the estimates reached by then.
    """
    cells = cells.select(
        *[F.col(c).cast("double").alias(c) for c in features],
        F.col(label).cast("double").alias(label),
        F.col(weight).cast("double").alias(weight),
    )
    assembled = assemble_vector(cells, features, "_fl_features")
    lr = LogisticRegression(
        featuresCol="_fl_features",
        labelCol=label,
        weightCol=weight,
        maxIter=max_iter,
        tol=tol,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        family="binomial",
        threshold=threshold,
    )
    model = lr.fit(assembled)
    summary = model.summary
    if summary.totalIterations >= max_iter and not capped:
        raise RuntimeError(f"the fit did not converge within {max_iter} iterations")
    return LogisticFit(
        features=tuple(features),
        intercept=float(model.intercept),
        coefficients=tuple(float(x) for x in model.coefficients.toArray()),
        objective_history=tuple(float(x) for x in summary.objectiveHistory),
        iterations=int(summary.totalIterations),
        threshold=threshold,
    )


def newton_by_group(features: Sequence[str], label: str, group: str, *, weight: str = WEIGHT):
    """A per-group maximum-likelihood logistic fit for ``applyInPandas`` on weighted cells.

    Each group's cells are few (bands x categories x labels), so a Newton
    solve in numpy per group is small.  Steps are halved until they improve the
    likelihood, so the solve always ends.  A feature that is constant within a
    group gets coefficient 0; a group with one label only has no finite estimates
    and gets NaN.  Returns one row per term.  Built as a
    closure so that it travels to the executors by value.
    """
    names = list(features)

    def fit(cells):
        import pandas as pd

        x = np.column_stack([np.ones(len(cells))] + [cells[c].to_numpy(dtype=float) for c in names])
        y = cells[label].to_numpy(dtype=float)
        w = cells[weight].to_numpy(dtype=float)
        b = np.zeros(x.shape[1])
        varies = np.append(True, np.ptp(x[:, 1:], axis=0) > 0)
        v = x[:, varies]

        def likelihood(c):
            return -float(w @ np.logaddexp(0.0, np.where(y == 1.0, -(v @ c), v @ c)))

        found, best = np.zeros(v.shape[1]), likelihood(np.zeros(v.shape[1]))
        while np.ptp(y) > 0:
            p = 1.0 / (1.0 + np.exp(-(v @ found)))
            hessian = (v * (w * p * (1.0 - p))[:, None]).T @ v
            step = np.linalg.lstsq(hessian, v.T @ (w * (y - p)), rcond=None)[0]
            while np.max(np.abs(step)) >= 1e-10 and likelihood(found + step) < best:
                step = step / 2
            gain = likelihood(found + step) - best
            found, best = found + step, best + gain
            if np.max(np.abs(step)) < 1e-10 or gain <= 1e-15 * abs(best):
                break
        b[varies] = found if np.ptp(y) > 0 else np.nan
        return pd.DataFrame(
            {
                group: cells[group].iloc[0],
                "term": ["intercept", *names],
                "estimate": b if np.ptp(y) > 0 else np.full(len(b), np.nan),
                "rows": int(w.sum()),
            }
        )

    return fit


def log_loss_summary(cells: DataFrame, fit: LogisticFit, label: str, *, weight: str = WEIGHT) -> DataFrame:
    """One row: rows, positives and mean log-loss of the fit over the weighted cells."""
    p = fit.probability()
    y = F.col(label).cast("double")
    w = F.col(weight)
    # log(p) for label 1, log(1 - p) for label 0, written with log1p for accuracy.
    nll = F.when(y == 1.0, -F.log(p)).otherwise(-F.log1p(-p))
    return cells.agg(
        F.sum(w).cast("bigint").alias("train_rows"),
        F.sum(F.when(y == 1.0, w).otherwise(0)).cast("bigint").alias("positives"),
        F.try_divide(F.sum(w * nll), F.sum(w).cast("double")).alias("log_loss"),
    )


def objective_trace(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    """Objective (mean log-loss) after each iteration, iteration 0 being the start."""
    schema = T.StructType([T.StructField("iteration", T.IntegerType(), False), T.StructField("objective", T.DoubleType(), False)])
    rows = [(i, float(v)) for i, v in enumerate(fit.objective_history) if not math.isnan(v)]
    return spark.createDataFrame(rows, schema)


def clustered_errors(rows: DataFrame, fit: LogisticFit, label: str, cluster: str) -> DataFrame:
    """Estimates with standard errors that allow rows of one ``cluster`` to depend on each other.

    The sandwich estimator without a small-sample correction.  A row without a
    cluster is one of its own.  Only two matrices, terms by terms, reach the driver.
    """
    terms = ["intercept", *fit.features]
    x = [F.lit(1.0), *[F.col(c).cast("double") for c in fit.features]]
    n = len(terms)
    p = fit.probability()

    def matrix(df: DataFrame, entry) -> np.ndarray:
        return np.array(df.agg(*[F.sum(entry(i, j)) for i in range(n) for j in range(n)]).first(), float).reshape(n, n)

    hessian = matrix(rows, lambda i, j: p * (1 - p) * x[i] * x[j])
    pull = F.col(label) - p
    scores = rows.select(F.col(cluster).alias("cluster"), *[(pull * x[i]).alias(f"s{i}") for i in range(n)])
    grouped = scores.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(n)])
    alone = scores.where(F.col("cluster").isNull())
    spread = matrix(grouped.unionByName(alone), lambda i, j: F.col(f"s{i}") * F.col(f"s{j}"))
    inverse = np.linalg.inv(hessian)
    errors = np.sqrt(np.diag(inverse @ spread @ inverse))
    table = [(t, float(b), float(e), float(b / e)) for (t, b), e in zip(fit.estimates(), errors)]
    return rows.sparkSession.createDataFrame(table, "term string, estimate double, std_error double, z double")
