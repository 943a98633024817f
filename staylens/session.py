"""Spark session settings and the shared working folder.

Jobs that write files (CSV exports, saved models, streaming sinks and their
progress logs, lineage checkpoints) put them in a folder under the cluster's
shared checkpoint location, ``spark.checkpoint.dir``.  That setting is read
from the running session; a fresh folder is only created when it is unset and
Spark runs in local mode, as it does in unit tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package is written for.  Adaptive execution lets
# Spark turn a join against a small aggregated side into a broadcast join only
# after it has measured that side, and split skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of jobs that cut lineage are removed once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "staylens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs locally, a new folder is made
    and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="staylens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    root = checkpoint_root(spark)
    return f"{root}/staylens/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    Later plans start from the files, and Spark knows their size when it picks
    a join.
    """
    path = f"{job_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
