"""Where jobs write: a shared folder named by the session's checkpoint setting."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Outputs, checkpoints and lineage cuts go there, never to a machine-local
    temporary folder, so they survive the loss of an executor.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` uses the shared folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/lineage")
    return root


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/jsonsieve/{label}-{uuid.uuid4().hex[:12]}"
