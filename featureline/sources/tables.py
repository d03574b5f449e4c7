"""Reading the stored tables the jobs work on.

Tables are Parquet, one dataset per name under a folder, so scans get column
pruning and filter push-down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("passengers", "manifest_lines", "scoring_requests", "outcomes")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; a missing table raises PATH_NOT_FOUND."""
    return spark.read.parquet(table_path(folder, name))


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passengers")


def manifest_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "manifest_lines")


def scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_requests")


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outcomes")
