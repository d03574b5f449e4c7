"""Mean imputation with a sentinel, fitted per group (per split by default).

Like ``pyspark.ml.feature.Imputer`` with ``setMissingValue(sentinel)``: NULL
and the sentinel are both missing; they neither enter the mean nor survive
it.  NaN does not enter the mean either, and stays NaN.  The input is always
read as double, so the mean is never truncated.

The fitted means are an aggregate with one row per group (two for a
train/test split).  When the groups are few they are collected once and
applied as literals, so later actions scan the input once; otherwise they are
joined back to the rows.  No window puts a whole split into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.functions.columns import missing_or_sentinel, usable_value


def fit_means(df: DataFrame, column: str, *, by: str = "split", sentinel: float | None = 26.0) -> DataFrame:
    """One row per ``by`` value: mean (NULL when nothing is usable), used and replaced counts."""
    value = F.col(column).cast("double")
    usable = usable_value(value, sentinel)
    return df.groupBy(by).agg(
        F.avg(usable).alias("mean"),
        F.count(usable).alias("used"),
        F.count_if(missing_or_sentinel(value, sentinel)).alias("replaced"),
    )


def apply_means(
    df: DataFrame,
    means: DataFrame,
    column: str,
    out: str,
    *,
    by: str = "split",
    sentinel: float | None = 26.0,
) -> DataFrame:
    """Append ``out``: the group's mean where ``column`` is NULL or the sentinel, else the value."""
    # One row per group, but the group count is not bounded here: no broadcast hint, so
    # adaptive execution broadcasts it only when its measured size is small.
    fitted = means.select(F.col(by).alias("_fl_by"), F.col("mean").alias("_fl_mean"))
    value = F.col(column).cast("double")
    joined = df.join(fitted, df[by].eqNullSafe(fitted["_fl_by"]), "left")
    return joined.withColumn(
        out, F.when(missing_or_sentinel(value, sentinel), F.col("_fl_mean")).otherwise(value)
    ).drop("_fl_by", "_fl_mean")


# Fitted means are held on the driver when there are at most this many groups.
MAX_LITERAL_GROUPS = 64


def collect_means(means: DataFrame, *, by: str = "split") -> tuple[dict, DataFrame] | None:
    """The fitted means as ({group: mean}, the same table held locally), or None when too many groups."""
    rows = means.limit(MAX_LITERAL_GROUPS + 1).collect()
    if len(rows) > MAX_LITERAL_GROUPS:
        return None
    local = means.sparkSession.createDataFrame(rows, means.schema)
    return {r[by]: r["mean"] for r in rows}, local


def apply_collected_means(
    df: DataFrame,
    fitted: dict,
    column: str,
    out: str,
    *,
    by: str = "split",
    sentinel: float | None = 26.0,
) -> DataFrame:
    """Like ``apply_means``, with the means as literals: no join, no second pass over the input."""
    mean = F.lit(None).cast("double")
    for group, value in fitted.items():
        mean = F.when(F.col(by).eqNullSafe(F.lit(group)), F.lit(value).cast("double")).otherwise(mean)
    value = F.col(column).cast("double")
    return df.withColumn(out, F.when(missing_or_sentinel(value, sentinel), mean).otherwise(value))


def impute_by_group(
    df: DataFrame, column: str, out: str, *, by: str = "split", sentinel: float | None = 26.0
) -> tuple[DataFrame, DataFrame, dict | None]:
    """Fit the means per group and apply them; returns rows, the means table and the collected means."""
    means = fit_means(df, column, by=by, sentinel=sentinel)
    collected = collect_means(means, by=by)
    if collected is None:
        return apply_means(df, means, column, out, by=by, sentinel=sentinel), means, None
    fitted, local = collected
    return apply_collected_means(df, fitted, column, out, by=by, sentinel=sentinel), local, fitted


def apply_mean_value(df: DataFrame, mean: float | None, column: str, out: str, *, sentinel: float | None = 26.0) -> DataFrame:
    """Append ``out`` using one fitted mean for every row (e.g. the train mean for new requests)."""
    value = F.col(column).cast("double")
    return df.withColumn(
        out, F.when(missing_or_sentinel(value, sentinel), F.lit(mean).cast("double")).otherwise(value)
    )
