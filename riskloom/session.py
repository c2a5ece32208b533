"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all stored times are UTC instants and
    every calendar rule (days, months, years) is a UTC rule."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). When neither is set, a local session gets a fresh folder of
    its own. A cluster session raises an error, since executors could not see
    each other's files in a machine-local folder.
    """
    found = spark.conf.get(CHECKPOINT_CONF, None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if found:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(found.rstrip("/") + "/_rdd")
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    found = tempfile.mkdtemp(prefix="riskloom-")
    spark.conf.set(CHECKPOINT_CONF, found)
    spark.sparkContext.setCheckpointDir(found + "/_rdd")
    return found


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
