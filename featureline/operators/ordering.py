"""Positions in a total order, computed without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` pulls the whole table into one
task.  Instead the table is range-partitioned on the order, each partition is
sorted locally, and every row gets its position inside its partition.  The
only thing the driver sees is one total per partition, from which each
partition's offset follows.  The range-partitioned table is checkpointed
first, so the partition numbers used for the totals and for the rows are the
same even when tasks are retried on other executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.session import freeze

_PART = "_fl_part"
_SEQ = "_fl_seq"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def preceding(
    df: DataFrame,
    order: Sequence[Column],
    *,
    weight: str | None = None,
    out: str = "preceding",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``out``: how many rows (or how much ``weight``) come strictly before each row.

    ``order`` must be a total order on the rows (ties would get arbitrary
    positions).  Returns the new frame and the total row count (or weight).
    """
    spark = df.sparkSession
    n = _partitions(df, num_partitions)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
    )
    tagged = freeze(tagged)

    w = F.lit(1).cast("long") if weight is None else F.col(weight)
    totals = tagged.groupBy(_PART).agg(F.sum(w).alias("total")).collect()
    offsets = []
    running = 0
    for row in sorted(totals, key=lambda r: r[_PART]):
        offsets.append((int(row[_PART]), running))
        running += row["total"] or 0

    if weight is None:
        # monotonically_increasing_id is (partition << 33) + row number within the partition.
        local = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    else:
        before = Window.partitionBy(_PART).orderBy(_SEQ).rowsBetween(Window.unboundedPreceding, -1)
        local = F.coalesce(F.sum(w).over(before), F.lit(0))

    offset_type = T.LongType() if weight is None else tagged.schema[weight].dataType
    if isinstance(offset_type, T.IntegerType):
        offset_type = T.LongType()
    offset_schema = T.StructType(
        [T.StructField(_PART, T.IntegerType(), False), T.StructField("_fl_offset", offset_type, False)]
    )
    if isinstance(offset_type, T.DoubleType):
        offsets = [(p, float(o)) for p, o in offsets]
    # One row per partition: bounded by the partition count, so it is broadcast.
    offset_df = F.broadcast(spark.createDataFrame(offsets, offset_schema))
    result = (
        tagged.join(offset_df, _PART, "left")
        .withColumn(out, F.col("_fl_offset") + local)
        .drop(_PART, _SEQ, "_fl_offset")
    )
    return result, running


def consecutive_pairs(
    df: DataFrame, key: str, order: str, columns: Sequence[str], *, num_partitions: int | None = None
) -> DataFrame:
    """Pair every row with the row just before it among rows of the same ``key``.

    Rows must be unique on (key, order).  Positions come from ``preceding``
    over (key, order), and the pairs from an equi-join on position, whose keys
    are unique: a key holding a large share of the rows is spread over many
    range partitions instead of landing in one window task.
    Output columns: key, ``earlier_<c>`` and ``later_<c>`` for ``order`` and
    each of ``columns``.
    """
    keep = [order, *[c for c in columns if c not in (key, order)]]
    ranked, _ = preceding(df.select(key, *keep), [F.col(key).asc(), F.col(order).asc()], num_partitions=num_partitions)
    earlier = ranked.select(
        (F.col("preceding") + 1).alias("_fl_pos"),
        F.col(key).alias("_fl_key"),
        *[F.col(c).alias(f"earlier_{c}") for c in keep],
    )
    later = ranked.select(
        F.col("preceding").alias("_fl_pos"),
        F.col(key),
        *[F.col(c).alias(f"later_{c}") for c in keep],
    )
    joined = later.join(earlier, "_fl_pos").where(F.col(key) == F.col("_fl_key"))
    return joined.drop("_fl_pos", "_fl_key")
