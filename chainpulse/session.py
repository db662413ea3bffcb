"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the metrics assume; applied to an existing session without
# replacing anything the cluster configured explicitly, except the time zone,
# which must be UTC for timestamps to render as the chain's UTC times.
RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Static settings worth giving when the session is created (they cannot be
# changed later): capturing the Python call site of every Column function
# roughly doubles the driver time to build a plan and only enriches errors.
AT_STARTUP = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for k, v in RECOMMENDED.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if it has one."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Long lineages are cut by writing to this folder, which on a cluster must
    be shared storage every executor can reach.  It is read from the session;
    a job never invents a machine-local default.
    """
    d = configured_checkpoint_dir(spark)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the context for ``DataFrame.checkpoint``."""
    d = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one job's state."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the checkpoint folder and read back, for results that are used several times."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
