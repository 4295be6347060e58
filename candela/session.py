"""Session helpers: where jobs write their tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write their result tables, stream checkpoints and lineage cuts under
    it. When the setting is missing, a local-mode session gets a fresh
    folder of its own (single machine, so local disk is shared); a cluster
    session must name one.
    """
    sc = spark.sparkContext
    current = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="candela-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
