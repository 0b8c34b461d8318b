"""Shared working folders: checkpoints, stream state and exports.

Everything a job must find again after a failure or restart (streaming
checkpoints and sinks, exported files) lives under the cluster's shared
checkpoint folder, named by the session setting ``spark.checkpoint.dir``.
A cluster must have that setting. A local session without it gets a folder
inside its warehouse.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (a remote session)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    context = _context(spark)
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root and context is not None:
        root = context.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        if context is not None and not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_checkpoints"
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder (a lineage cut)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def source_tag(path: str) -> str:
    """A short stable tag for an input location, to keep state per input apart."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for this library's state."""
    return "/".join([checkpoint_root(spark), "basketflow", *parts])
