"""Where incremental jobs and staged steps keep their tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint location.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster one of them must name a shared file system.  Only a
    local-mode session with neither gets a folder under the machine's
    temporary folder, set as the context's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint location, owned by the caller."""
    return os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")
