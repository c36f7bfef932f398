"""Fresh folders on shared storage for jobs that write.

Everything a job writes for itself (audit tables, stream checkpoints, staged
copies) goes under the session's checkpoint directory, which on a cluster is a
shared folder every executor can reach.  Only a local-mode session without one
gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root."""
    return f"{shared_root(spark)}/adtally/{purpose}-{uuid.uuid4().hex}"
