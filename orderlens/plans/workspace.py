"""Shared work folder for written tables and checkpoints.

Jobs that write tables, cut lineage or keep streaming checkpoints need a
folder every executor can reach. It comes from the session's
``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
local-mode session without one gets a fresh temporary folder, which is what
tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, name: str) -> str:
    """Folder under the shared folder of a table that every run of a job appends to or replaces."""
    return f"{shared_dir(spark).rstrip('/')}/{name}"
