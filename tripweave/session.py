"""Session settings and the shared working folder.

Jobs that must materialize intermediate tables, keep streaming checkpoints or
write new tables without an explicit location put them under the folder the
cluster names in ``spark.checkpoint.dir``: a shared filesystem that every
executor and the driver can reach, so work survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. The session time zone only matters for
# the UTC instants of landing events and requests; trip times are zone-less.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL options the jobs assume (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    When the setting is absent and Spark runs in local mode (one machine, so a
    local folder is shared by definition), a fresh temporary folder is set as
    the checkpoint folder. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a shared folder (HDFS, "
                "object store or a mount every executor sees) before running jobs "
                "that materialize intermediate data"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used path under the shared folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
