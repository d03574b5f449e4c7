"""Documents dealt into chunks, so that a chunk can ask the whole corpus.

Several operators need facts about the corpus for nearly every word of every
document.  A row per word would be far too many, so documents are dealt into
chunks of a bounded size by a hash of their id: a chunk sends each distinct
key once, the keys meet in a shuffle, and the answers go back to the chunks
that asked.  Traffic grows in proportion to the corpus, and a key that occurs
everywhere costs one row per chunk.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.session import run_folder

CHUNK_BYTES = 16 << 20
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def chunked(docs: DataFrame, id_column: str, text_column: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``chunk``, ``doc_id`` and ``text`` of every row; about ``chunk_bytes`` of text a chunk."""
    named = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    total = named.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    count = max(1, math.ceil(total / chunk_bytes))
    return named.select(F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("chunk"), "doc_id", "text")


def _written(df: DataFrame, write) -> str:
    """Path in the shared folder to which ``write`` has written the table; Spark then removes the shuffle files behind it."""
    conf, path = df.sparkSession.conf, run_folder(df.sparkSession, "corpus")
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        write(path)
    finally:
        conf.set(CLEANUP, before)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Write the table to the shared folder and read it back, which cuts its lineage."""
    return df.sparkSession.read.schema(df.schema).parquet(_written(df, df.write.parquet))


def stored_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Like ``stored``, in buckets of a key by which the table can then be grouped without a shuffle."""
    name = f"buckets_{uuid.uuid4().hex}"
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.format("parquet").option("compression", "zstd").bucketBy(buckets, key)
    _written(df, lambda path: writer.saveAsTable(name, path=path))
    return df.sparkSession.table(name)
