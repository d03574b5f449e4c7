"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and push down where Spark can push them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from featureline.spec import ModelSpec


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_hash(key: str | Column, seed: int) -> Column:
    """The first eight hex digits of md5('<seed>:<key>') as an integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_of(key: str | Column, seed: int = 12345, threshold: int = 7000) -> Column:
    """'train' or 'test' from a seeded hash of the key.

    The row goes to 'train' when the first eight hex digits of
    md5('<seed>:<key>'), read as an integer, are below ``threshold`` mod 10000.
    The result depends only on the key, never on partitioning or row order,
    so every row of one key lands in the same part.
    """
    bucket = key_hash(key, seed) % 10000
    return F.when(bucket < threshold, F.lit("train")).otherwise(F.lit("test"))


def spec_split(spec: ModelSpec, key: str | Column | None = None) -> Column:
    return split_of(key if key is not None else spec.key, spec.seed, spec.split_threshold)


def band(c: str | Column, edges: Sequence[float]) -> Column:
    """Number of ``edges`` at or below the value, as a double.

    Bands are closed on the left; the top band is open to +inf.  NULL and NaN
    give NULL (Spark orders NaN above every number, so it is caught first).
    """
    c = col(c)
    count = sum(((c >= F.lit(float(e))).cast("int") for e in edges), F.lit(0))
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double")).otherwise(count.cast("double"))


def missing_or_sentinel(c: str | Column, sentinel: float | None) -> Column:
    """True where the value is NULL or equals the sentinel."""
    c = col(c)
    if sentinel is None:
        return c.isNull()
    return c.isNull() | (c == F.lit(float(sentinel)))


def usable_value(c: str | Column, sentinel: float | None) -> Column:
    """The value where it may enter a fitted mean, else NULL (NULL, NaN, sentinel)."""
    c = col(c)
    keep = c.isNotNull() & ~F.isnan(c)
    if sentinel is not None:
        keep = keep & (c != F.lit(float(sentinel)))
    return F.when(keep, c)


def differs(a: Column, b: Column) -> Column:
    """True when two values differ; NULL equals NULL and NaN equals NaN."""
    return ~a.eqNullSafe(b)


def reasons(checks: Iterable[tuple[str, Column]]) -> Column:
    """Array of the names of the checks whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
