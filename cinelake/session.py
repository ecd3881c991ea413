"""Where jobs keep intermediate and output tables.

Cluster jobs keep their intermediate tables in the shared folder the cluster
names in `spark.checkpoint.dir`.  Only a local session without that setting
gets a folder of its own, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for a local session if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
