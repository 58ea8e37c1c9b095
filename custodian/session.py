"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Day and month truncation and date/timestamp casts follow the session
    zone; all report semantics are defined on UTC days.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC_ZONE)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, streaming progress and job outputs go below it, so that they
    survive the loss of any executor. When the setting is absent a private
    folder is made, but only for a local session: on a cluster a machine-local
    folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running custodian jobs on a cluster"
        )
    made = tempfile.mkdtemp(prefix="custodian-")
    spark.sparkContext.setCheckpointDir(made)
    return made


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/custodian/{purpose}-{uuid.uuid4().hex}"
