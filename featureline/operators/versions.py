"""Repeated and re-delivered rows: exact copies, latest versions, changes.

Every reduction here is an aggregation, so Spark combines rows map-side
before the shuffle and a key or row repeated very many times costs no more
than one partial aggregate per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.functions.columns import differs
from featureline.operators.ordering import consecutive_pairs


def count_copies(df: DataFrame, out: str = "count") -> DataFrame:
    """One row per distinct row over all columns, with how many times it occurs.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` values for each ``key``, all columns as they are.

    ``max`` over a struct led by the order columns picks the latest version;
    the remaining fields break exact ties deterministically.  It is an
    ordinary aggregate, so partial maxima are combined before the shuffle.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_fl_latest")
    reduced = df.groupBy(key).agg(latest)
    return reduced.select(key, *[F.col(f"_fl_latest.{c}").alias(c) for c in df.columns if c != key]).select(
        *df.columns
    )


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Collapse repeated deliveries that share ``key`` into one row.

    For tables whose rows sharing a key are copies: the distinct rows are then
    one per key.  Grouping on every column keeps string columns as hash keys
    (no sort-based aggregate) and lets a caller's column selection reach the
    scan.
    """
    return df.distinct()


def changed_versions(
    df: DataFrame,
    key: str,
    order: str,
    compared: Sequence[str],
) -> DataFrame:
    """Consecutive versions of each key that differ, and which columns changed.

    Versions are the distinct rows by (key, order).  Output: key,
    earlier_<order>, later_<order>, ``changed`` (names of differing
    ``compared`` columns, in the given order; NULL equals NULL, NaN equals
    NaN) and ``lag_seconds`` (whole seconds, rounded down).  Keys with a single
    version, usually nearly all, are left out before the rows are sorted.
    """
    several = df.groupBy(key).agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first < last")
    df = df.join(several.select(key), key, "left_semi")
    versions = df.select(key, order, *[c for c in compared if c not in (key, order)]).dropDuplicates([key, order])
    pairs = consecutive_pairs(versions, key, order, [c for c in compared if c not in (key, order)])
    checks = []
    for c in compared:
        if c == key:
            continue
        checks.append(F.when(differs(F.col(f"earlier_{c}"), F.col(f"later_{c}")), F.lit(c)))
    changed = F.array_compact(F.array(*checks))
    micros = F.unix_micros(f"later_{order}") - F.unix_micros(f"earlier_{order}")
    lag = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return (
        pairs.select(
            key,
            F.col(f"earlier_{order}"),
            F.col(f"later_{order}"),
            changed.alias("changed"),
            lag.alias("lag_seconds"),
        )
        .where(F.size("changed") > 0)
    )
