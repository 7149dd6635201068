"""Session-level helpers: the shared work folder and recommended settings.

Intermediate tables (the stored warehouse, checkpoints, stream progress) go
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  Only a local-mode session without that setting gets a
folder of its own, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a session running these jobs should have.  Adaptive execution
# re-plans joins and coalesces shuffle partitions at run time and splits
# skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    return None


def shared_dir(spark: SparkSession) -> str:
    """Root of this session's shared work folder.

    Read from the session's checkpoint directory.  When none is set, a
    local-mode session gets a fresh temporary folder; any other master must
    name one, since a machine-local folder is not visible to executors.
    """
    found = _configured_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir`` itself, for tables that later applications read again.

    A session without that setting has only its own work folder.
    """
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark)).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
