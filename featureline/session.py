"""Shared folders and lineage cuts.

Jobs that must freeze an intermediate result (a range-partitioned sort whose
partition numbers are used twice, a fitted table read by many iterations)
write it with ``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``.  Stage outputs of runs started without an explicit
output folder go under the same shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, taken from the session.

    A cluster session must name it in ``spark.checkpoint.dir``.  Only a
    ``local[...]`` session without one gets a fresh temporary folder, because
    there driver and executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
                "jobs cut lineage there so that lost executors do not force recomputation"
            )
        configured = tempfile.mkdtemp(prefix="featureline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The frame is persisted while the checkpoint is written, so its plan runs
    once (writing a checkpoint of an unpersisted plan would run it twice).
    """
    checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/featureline-runs/{name}-{uuid.uuid4().hex[:12]}"
