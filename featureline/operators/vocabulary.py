"""Category vocabulary: the fitted state of a frequency-ordered index.

Each distinct non-NULL value is counted and numbered from 0, most frequent
first, ties by ascending code point (Spark compares strings by UTF-8 bytes,
which orders them by code point).  Values are compared exactly: case, blanks
and Unicode form all matter.

A vocabulary small enough (checked while collecting it) is held on the driver,
as a ``StringIndexerModel`` would be, and applied as a literal map inside
generated code.  A larger one stays a distributed, checkpointed table, ranked
with ``ordering.preceding`` and applied with a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.operators.ordering import preceding

# Vocabularies up to this many values are applied as a literal map.
MAP_LIMIT = 64


@dataclass(frozen=True)
class Vocabulary:
    column: str
    table: DataFrame  # column, rows (bigint), idx (double)
    size: int
    ordered: tuple[tuple[str, int], ...] | None  # held on the driver when small

    def index_column(self, source: str | Column) -> Column:
        """Index of ``source`` as a column; only for vocabularies held on the driver."""
        if self.ordered is None:
            raise ValueError("the vocabulary is a distributed table; use index()")
        src = F.col(source) if isinstance(source, str) else source
        if not self.ordered:
            return F.lit(None).cast("double")
        pairs = []
        for i, (value, _) in enumerate(self.ordered):
            pairs += [F.lit(value), F.lit(float(i))]
        return F.try_element_at(F.create_map(*pairs), src)

    def index(self, df: DataFrame, source: str | None = None, out: str | None = None) -> DataFrame:
        """Append ``out`` (default ``<column>_indexed``); NULL and unseen values get NULL."""
        source = source or self.column
        out = out or f"{self.column}_indexed"
        if self.ordered is not None and self.size <= MAP_LIMIT:
            return df.withColumn(out, self.index_column(source))
        lookup = self.table.select(F.col(self.column).alias("_fl_value"), F.col("idx").alias(out))
        joined = df.join(lookup, df[source] == lookup["_fl_value"], "left")
        return joined.drop("_fl_value")

    def contains(self, df: DataFrame, source: str | None = None, out: str = "_fl_seen") -> DataFrame:
        """Append a boolean ``out``: whether the value is in the vocabulary (NULL is not)."""
        source = source or self.column
        return self.index(df, source, "_fl_idx").withColumn(out, F.col("_fl_idx").isNotNull()).drop("_fl_idx")


def _schema(column: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(column, T.StringType(), True),
            T.StructField("rows", T.LongType(), False),
            T.StructField("idx", T.DoubleType(), False),
        ]
    )


def fit_vocabulary(df: DataFrame, column: str, *, max_local: int = 10_000) -> Vocabulary:
    """Count and rank the distinct non-NULL values of ``column``.

    The counts are an aggregation with map-side partial counts, so a value
    holding a large share of the rows is combined before the shuffle.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return rank_counts(counts, column, max_local=max_local)


def rank_counts(counts: DataFrame, column: str, *, max_local: int = 10_000) -> Vocabulary:
    """Rank (value, rows) pairs, one per distinct non-NULL value, into a vocabulary.

    The counts are persisted while the size check and the ranking both read
    them, so the aggregation behind them runs once.
    """
    spark = counts.sparkSession
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # An unordered limit reads partitions until it has max_local + 1 rows, so at most that
        # many reach the driver; only a vocabulary within the limit is then sorted there.
        head = counts.limit(max_local + 1).collect()
        if len(head) <= max_local:
            ordered = tuple(sorted(((r[column], int(r["rows"])) for r in head), key=lambda t: (-t[1], t[0])))
            rows = [(v, c, float(i)) for i, (v, c) in enumerate(ordered)]
            table = spark.createDataFrame(rows, _schema(column))
            return Vocabulary(column, table, len(ordered), ordered)
        ranked, total = preceding(counts.select(column, "rows"), [F.col("rows").desc(), F.col(column).asc()])
        table = ranked.select(column, F.col("rows").cast("bigint"), F.col("preceding").cast("double").alias("idx"))
        return Vocabulary(column, table, int(total), None)
    finally:
        counts.unpersist()
