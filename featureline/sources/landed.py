"""Landed manifest files, one row per raw line, parsed with the manifest schema.

Each line is classified in one pass of built-in expressions:

* ``blank``: empty once one trailing carriage return is removed;
* ``header``: the twelve column names, tab-separated, once a leading
  byte-order mark and a trailing carriage return are removed;
* ``data``: exactly twelve tab-separated fields whose numeric fields parse;
  ``""``, ``NA``, ``nan`` and ``null`` mean NULL, ``NaN`` is NaN;
* ``bad``: anything else, with reason ``field_count`` or ``bad_number``.

The explicit schema is applied field by field with ``try_cast``; nothing is
inferred.  Text fields keep their blanks and case; an empty text field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.sources.delimited import scan_tsv, write_tsv
from featureline.spec import MANIFEST_COLUMNS, MANIFEST_TYPES, MISSING_TOKENS

HEADER = "\t".join(MANIFEST_COLUMNS)
BOM = "\ufeff"  # byte-order mark


def _strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _strip_bom(line: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.when(line.startswith(BOM), F.substr(line, F.lit(2))).otherwise(line)


def _typed(token: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, parse failed) for one field token."""
    if isinstance(dtype, T.StringType):
        return F.when(token != F.lit(""), token), F.lit(False)
    missing = token.isin(*MISSING_TOKENS)
    # A cast alone would also take Java literals such as 22d, 7f and 0x1p3.
    parsed = F.when(~token.rlike("[0-9.][dDfF]\\s*$|[xX]"), token.try_cast(dtype))
    return F.when(~missing, parsed), ~missing & parsed.isNull()


def classify(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (blank, header, data, bad), ``reason``, ``text`` and the twelve typed columns.

    Built in three projections (clean, parse, classify) whose columns are each
    referenced several times, so the optimizer keeps them as separate steps
    instead of copying every parse into every output column.
    """
    passthrough = [F.col(c) for c in lines.columns]
    no_cr = _strip_cr(F.col("line"))
    cleaned = lines.select(*passthrough, (no_cr == F.lit("")).alias("_fl_blank"), _strip_bom(no_cr).alias("text"))
    fields = cleaned.select(
        *[F.col(c) for c in cleaned.columns], F.split(F.col("text"), "\t", -1).alias("_fl_fields")
    )
    parsed_cols = []
    failed = F.lit(False)
    for i, name in enumerate(MANIFEST_COLUMNS):
        value, bad = _typed(F.try_element_at(F.col("_fl_fields"), F.lit(i + 1)), MANIFEST_TYPES[name])
        parsed_cols.append(value.cast(MANIFEST_TYPES[name]).alias(f"_fl_v{i}"))
        failed = failed | bad
    parsed = fields.select(
        *[F.col(c) for c in cleaned.columns],
        F.size("_fl_fields").alias("_fl_n"),
        failed.alias("_fl_failed"),
        *parsed_cols,
    )
    kind = (
        F.when(F.col("_fl_blank"), F.lit("blank"))
        .when(F.col("text") == F.lit(HEADER), F.lit("header"))
        .when((F.col("_fl_n") != 12) | F.col("_fl_failed"), F.lit("bad"))
        .otherwise(F.lit("data"))
    )
    reason = F.when(F.col("_fl_n") != 12, F.lit("field_count")).otherwise(F.lit("bad_number"))
    kinded = parsed.withColumn("kind", kind)
    is_data = F.col("kind") == "data"
    return kinded.select(
        *[F.col(c) for c in lines.columns],
        "text",
        "kind",
        F.when(F.col("kind") == "bad", reason).alias("reason"),
        *[F.when(is_data, F.col(f"_fl_v{i}")).alias(name) for i, name in enumerate(MANIFEST_COLUMNS)],
    )


def parse_lines(lines: DataFrame, *, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Typed manifest rows, one per data line (repeats included), with ``keep`` columns."""
    return classify(lines).where(F.col("kind") == "data").select(*MANIFEST_COLUMNS, *keep)


class StoredIntake:
    """Landed lines classified once and stored as Parquet, partitioned by kind.

    The data rows (typed) and the quarantined lines (bad, header, blank, each
    with its raw text) come from one pass over the lines.  Later steps filter
    and aggregate on the typed columns many times; reading the stored table
    parses every line once and cuts the lineage there.
    """

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path

    def _read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def data(self) -> DataFrame:
        """Typed manifest rows with source_file, loaded_at and line_no."""
        return self._read().where(F.col("kind") == "data").select(*MANIFEST_COLUMNS, "source_file", "loaded_at", "line_no")

    def quarantine(self) -> DataFrame:
        """Lines that are not data: source_file, line_no, reason (bad lines only) and the raw line."""
        return self._read().where(F.col("kind") == "bad").select("source_file", "line_no", "reason", "line")


def store_intake(lines: DataFrame, target: str) -> StoredIntake:
    """Classify ``lines`` and write them to ``target`` partitioned by kind, in one pass."""
    rows = classify(lines).select(*MANIFEST_COLUMNS, "source_file", "loaded_at", "line_no", "reason", "line", "kind")
    rows.write.mode("errorifexists").partitionBy("kind").parquet(target)
    return StoredIntake(lines.sparkSession, target)


def quarantined(spark, path: str) -> DataFrame:
    """Bad lines of all intakes stored in folders ``run=...`` under ``path``, each line once."""
    bad = spark.read.parquet(path).where(F.col("kind") == "bad")
    return bad.select("source_file", "line_no", "reason", "line").dropDuplicates(["source_file", "line_no"])


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, header nor data: file, line number, reason and raw text."""
    return classify(lines).where(F.col("kind") == "bad").select("source_file", "line_no", "reason", "line")


def file_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: line counts by kind and data lines repeating an earlier one.

    Two aggregations: first per (file, kind, data text) so that repeats of a
    line are counted with map-side partial sums, then per file.
    """
    c = classify(lines)
    data_text = F.when(F.col("kind") == "data", F.col("text"))
    per_text = c.groupBy("source_file", "kind", data_text.alias("_fl_text")).agg(
        F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("loaded_at")
    )
    kind = F.col("kind")
    n = F.col("n")
    return per_text.groupBy("source_file").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.sum(n).cast("bigint").alias("lines"),
        F.sum(F.when(kind == "header", n).otherwise(0)).cast("bigint").alias("headers"),
        F.sum(F.when(kind == "blank", n).otherwise(0)).cast("bigint").alias("blanks"),
        F.sum(F.when(kind == "data", n).otherwise(0)).cast("bigint").alias("data_lines"),
        F.sum(F.when(kind == "bad", n).otherwise(0)).cast("bigint").alias("bad_lines"),
        F.sum(F.when(kind == "data", n - 1).otherwise(0)).cast("bigint").alias("repeated_lines"),
    )


def infer_types(lines: DataFrame, target: str) -> DataFrame:
    """Column types that Spark's reader infers for the landed files, against the declared ones.

    The fields of all lines but blank ones and headers are written to ``target``
    as tab-delimited text and read back with inferred types.  Rows: column,
    position, inferred_type, declared_type, matches.
    """
    spark = lines.sparkSession
    text = lines.select(_strip_bom(_strip_cr(F.col("line"))).alias("text"))
    fields = text.where((F.trim("text") != "") & (F.col("text") != HEADER)).select(F.split("text", "\t", -1).alias("f"))
    named = fields.select(*[F.try_element_at("f", F.lit(i + 1)).alias(c) for i, c in enumerate(MANIFEST_COLUMNS)])
    write_tsv(named, target)
    inferred = dict(scan_tsv(spark, target).dtypes)
    declared = {c: MANIFEST_TYPES[c].simpleString() for c in MANIFEST_COLUMNS}
    return spark.createDataFrame(
        [(c, i, inferred[c], declared[c], inferred[c] == declared[c]) for i, c in enumerate(MANIFEST_COLUMNS)],
        "column string, position int, inferred_type string, declared_type string, matches boolean",
    )
