"""Delimited text: tab-delimited input files and comma-delimited stage folders.

Two sets of options are offered.  ``DEFAULT`` is Spark's plain CSV behaviour
with a header, which is lossy: blanks are trimmed, empty strings come back as
NULL, timestamps lose microseconds and inferred types change with the data.
``LOSSLESS`` keeps every value: NULL is written as ``\\N`` (so it differs from
an empty string), text that starts with a backslash gets one more, quotes are escaped by doubling, blanks are kept,
timestamps carry microseconds and an offset, and folders are read back with
an explicit schema and multi-line records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Rows per part file: one task reads a whole part that holds text.
PART_ROWS = 1_000_000

LOSSLESS_WRITE = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

LOSSLESS_READ = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Tab-delimited text with a header, one file or a folder of them; an empty field is NULL.

    With ``schema`` the header must name its columns, and quoted text may hold
    tabs, doubled quotes and line breaks.  Without it types are inferred.
    """
    reader = spark.read.options(sep="\t", header=True, escape='"')
    if schema is not None:
        return reader.options(multiLine=True, enforceSchema=False).schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def write_tsv(df: DataFrame, path: str) -> None:
    """Tab-delimited parts with headers, as ``scan_tsv`` reads them; NULL and empty text become empty fields."""
    kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": ""}
    df.write.mode("errorifexists").options(sep="\t", header=True, escape='"', **kept).csv(path)


def scan_csv_default(spark: SparkSession, path: str) -> DataFrame:
    """A folder of comma-delimited parts with headers, default options, inferred types."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def write_csv_default(df: DataFrame, path: str) -> None:
    """Comma-delimited parts with headers and Spark's default options; fails if ``path`` exists."""
    df.write.mode("errorifexists").option("header", "true").csv(path)


def _each_text(df: DataFrame, change, skip: str | None = None) -> DataFrame:
    """The table with ``change`` applied to its text columns."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != skip]
    return df.withColumns({c: change(df[c]) for c in texts}) if texts else df


def _escaped(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescaped(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.substr(text, F.lit(2))).otherwise(text)


def write_csv(df: DataFrame, path: str, *, partition_by: str | None = None, max_records_per_file: int = PART_ROWS) -> None:
    """Comma-delimited parts, each with a header, written losslessly; fails if ``path`` exists."""
    writer = _each_text(df, _escaped, partition_by).write.mode("errorifexists").options(**LOSSLESS_WRITE)
    writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back as one table with ``schema``.

    Only text can hold line breaks: parts without text columns are split between tasks.
    """
    has_text = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    reader = spark.read.schema(schema).options(**LOSSLESS_READ).option("multiLine", has_text)
    return _each_text(reader.csv(path), _unescaped)
