"""Where jobs put the tables and stream state they write for themselves.

Intermediate results and streaming checkpoints go under the shared folder the
cluster names in ``spark.checkpoint.dir``, so every executor can reach them
and a lost executor costs a recomputation, never the data. Each call gets a
fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh local folder is created and registered; on a cluster a missing
    setting is an error, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="courierscope-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/courierscope/{purpose}-{uuid.uuid4().hex[:12]}"
