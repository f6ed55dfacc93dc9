"""Where jobs keep checkpoints and intermediate tables.

The shared folder named by ``spark.checkpoint.dir`` is used. Only a local session
without one gets a fresh local folder; on a cluster its absence is an error, since
executors would each write to a disk of their own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new local folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith(("local[", "local-")) and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = configured or tempfile.mkdtemp(prefix="procura-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint root and read back, for results that are read more than once."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
