"""Where jobs write their tables: the shared folder the cluster names for checkpoints.

Jobs never pick a machine-local folder. They read `spark.checkpoint.dir` from
the session (or the checkpoint folder set on the context) and make a fresh
sub-folder per run under it, so concurrent runs never share files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode the driver's disk is the whole cluster's disk, so a
        # private temporary folder is a valid shared folder.
        root = tempfile.mkdtemp(prefix="trellis-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir for the session"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/trellis/{label}-{uuid.uuid4().hex[:12]}"
