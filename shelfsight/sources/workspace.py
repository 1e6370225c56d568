"""Where jobs write their tables.

Outputs, snapshots and streaming checkpoints go under the folder that the
cluster names in ``spark.checkpoint.dir``: a shared file system every
executor can reach, so a lost executor never takes written state with it.
When the session has no such setting (a bare local session), one is set
under the SQL warehouse folder, which is also shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def workspace_dir(spark: SparkSession) -> str:
    """The shared root for written tables; sets a checkpoint folder only if none is set."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def source_key(source: str) -> str:
    """A short name for an input, by which later runs find what earlier ones left for it."""
    return hashlib.sha256(source.encode()).hexdigest()[:16]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, so no run reads what it overwrites."""
    return f"{workspace_dir(spark)}/shelfsight/{job}/run-{uuid.uuid4().hex[:12]}"
