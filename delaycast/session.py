"""Session settings and the shared work folder.

Jobs that persist intermediate results (checkpoints, ledger tables, model
versions, stream sinks) write under the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that must be a shared file system; the
package never falls back to a machine-local folder there.  Only a local-mode
session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("delaycast")

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming de-duplication keeps every message id seen; RocksDB keeps that
    # state off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "delaycast",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store) that every executor can reach")
        directory = tempfile.mkdtemp(prefix="delaycast-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", directory)
        log.info("local session: using %s for checkpoints", directory)
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(directory)
    except Exception:  # Spark Connect sessions have no SparkContext
        pass
    return directory


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run under the checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/delaycast/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, *owner: object) -> str:
    """The folder under the checkpoint folder that every run for the same ``owner`` shares."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/delaycast/{name}-{hashlib.sha256(repr(owner).encode()).hexdigest()[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
