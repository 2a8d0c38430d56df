"""Shared storage for intermediate results.

Jobs that must cut lineage, or stage durable intermediate tables, write into
the shared folder the cluster names in ``spark.checkpoint.dir``; a
machine-local temporary folder would vanish with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder for one job's intermediate data."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """A filesystem path for a ``file:`` URI or plain path (other schemes unchanged)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Survives executor loss, unlike a local checkpoint, and pins
    non-deterministic columns (such as partition-position ids) to one value.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
