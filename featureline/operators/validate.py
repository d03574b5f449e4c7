"""Row checks the model jobs apply before fitting.

A row is valid when its label is 0 or 1, its category is present, its fare is
a number and its age is not NaN (a missing age is imputed later).  Invalid
rows are never dropped silently: they go to a quarantine table with the names
of the checks they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.columns import reasons
from featureline.spec import MANIFEST, ModelSpec


def failing_checks(spec: ModelSpec = MANIFEST) -> list[tuple[str, Column]]:
    """(name, condition that fails the row), in report order."""
    label = F.col(spec.label)
    fare = F.col(spec.fare)
    age = F.col(spec.age)
    return [
        ("label", ~F.coalesce(label.isin(0, 1), F.lit(False))),
        ("sex_null", F.col(spec.category).isNull()),
        ("fare_missing", fare.isNull() | F.isnan(fare)),
        ("age_nan", age.isNotNull() & F.isnan(age)),
    ]


def is_valid(spec: ModelSpec = MANIFEST) -> Column:
    """Passes every check; written in positive form so the label and NULL tests reach the Parquet scan."""
    fare = F.col(spec.fare)
    age = F.col(spec.age)
    return (
        F.col(spec.label).isin(0, 1)
        & F.col(spec.category).isNotNull()
        & fare.isNotNull()
        & ~F.isnan(fare)
        & (age.isNull() | ~F.isnan(age))
    )


def valid_rows(df: DataFrame, spec: ModelSpec = MANIFEST) -> DataFrame:
    return df.where(is_valid(spec))


def rejected_rows(df: DataFrame, spec: ModelSpec = MANIFEST) -> DataFrame:
    """Rows failing at least one check, with ``reasons`` (array of check names, in order)."""
    return df.withColumn("reasons", reasons(failing_checks(spec))).where(F.size("reasons") > 0)


def rejections_by_file(df: DataFrame, spec: ModelSpec = MANIFEST, file_col: str = "source_file") -> DataFrame:
    """Per file and failing check: rows failing it and the file's row count.

    One aggregation pass per file, then the check counts are unpivoted; no
    join and no per-row explode.
    """
    checks = failing_checks(spec)
    agg = df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("file_rows"),
        *[F.count_if(cond).alias(f"_fl_{name}") for name, cond in checks],
    )
    stacked = ", ".join(f"'{name}', _fl_{name}" for name, _ in checks)
    return (
        agg.select(file_col, "file_rows", F.expr(f"stack({len(checks)}, {stacked}) as (`check`, rows)"))
        .where(F.col("rows") > 0)
        .select(file_col, "check", F.col("rows").cast("bigint"), F.col("file_rows").cast("bigint"))
    )
