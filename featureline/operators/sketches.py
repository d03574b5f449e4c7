"""Profiles that size and shape the columns before the jobs index or band them.

* distinct values: HyperLogLog++ (``approx_count_distinct``), mergeable
  partial sketches, so it never shuffles the values themselves;
* heavy keys: an exact count per key with map-side partial counts, filtered
  against a share of the total taken from a scalar subquery; the counts
  therefore meet any error bound a sketch would have to promise;
* quantiles: ``percentile_approx`` per group, whose result is always a stored
  value with rank error at most 1/accuracy of the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, column: str, out: str = "distinct", rsd: float = 0.01) -> DataFrame:
    """One row: estimated distinct non-NULL values of ``column`` and the exact row count."""
    return df.agg(
        F.approx_count_distinct(column, rsd=rsd).cast("bigint").alias(out),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` (NULL ignored) holding at least ``min_share`` of all rows.

    Rows: value, rows (its count) and share (rows / all rows, NULLs included).
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows").cast("double") >= F.lit(min_share) * total.cast("double")).select(
        column, "rows", (F.col("rows").cast("double") / total.cast("double")).alias("share")
    )


def quantiles_by(
    df: DataFrame,
    group: str,
    column: str,
    probabilities: Sequence[float],
    *,
    out: str = "value",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group and probability q: a stored value of ``column`` whose rank is close to q n.

    NULL and NaN values are left out.
    """
    value = F.col(column)
    usable = df.where(value.isNotNull() & ~F.isnan(value))
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    agg = usable.groupBy(group).agg(F.percentile_approx(column, qs, accuracy).alias("_fl_values"))
    return agg.select(
        group,
        F.posexplode("_fl_values").alias("_fl_i", out),
    ).select(group, F.try_element_at(qs, F.col("_fl_i") + 1).alias("q"), out)
