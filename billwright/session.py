"""Session settings and the shared work folder for jobs that write tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes, splits skewed partitions and coalesces small ones; speculation
# stays off because a duplicate task would repeat order-service calls; the
# RocksDB state store keeps large streaming state (dedupe) off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.speculation": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("billwright")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only for a local master.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is; a cluster session without it is an error, because a folder on one
    machine is not visible to executors on others.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    elif spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="billwright-ckpt-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a shared folder for jobs that write tables")
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one job's tables and checkpoints."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/billwright/{purpose}/{uuid.uuid4().hex}"


def shared_dir(spark: SparkSession, purpose: str, root: str) -> str:
    """The folder that all runs over the tables at ``root`` share for one purpose, in this session and later ones."""
    name = hashlib.sha256(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    base = ensure_checkpoint_dir(spark).rstrip("/").rpartition("/")[0]  # Spark adds a folder of its own for each session
    return f"{base}/billwright/{purpose}/{name}"


def local_path(path: str) -> str | None:
    """Filesystem path of a ``file:`` URI or plain path; None for remote storage."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in path:
        return None
    return os.path.abspath(path)
