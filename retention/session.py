"""Session helpers: a UTC session and the shared folder for lineage cuts and stream state."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "retention", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes (UTC, AQE)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Stream checkpoints, stored rollups and lineage cuts live below it, so that
    they survive the loss of any executor. A job never invents a local folder;
    the caller must configure one. Spark puts its own checkpoints into a random folder
    below the one that is set; state goes beside it, where a later session finds it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        own = spark.sparkContext.getCheckpointDir()
        folder = os.path.dirname(own.rstrip("/")) if own else None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints and job state"
        )
    return folder


def state_path(spark: SparkSession, *parts: str, root: str | None = None) -> str:
    """A path below the shared checkpoint folder, with a part of its own for each table folder ``root``."""
    own = [hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]] if root else []
    return os.path.join(checkpoint_root(spark), "retention", *own, *parts)


def durable(frame: DataFrame) -> DataFrame:
    """Cut the lineage by a checkpoint in the shared folder that the session names."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()
