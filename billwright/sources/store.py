"""Writing job outputs as whole Parquet tables and reading them back.

Nothing here deletes or overwrites data. A table that must be written exactly
once is written into a fresh attempt folder under its location; the first
committed attempt (in name order) is the table. An attempt that failed leaves
its own uncommitted folder behind, which is never read; the next run simply
writes a new attempt beside it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

ATTEMPT_PREFIX = "attempt="


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new location and return the stored table.

    The location must not exist yet: every run writes a complete new version,
    and readers switch to it only after the write has committed, so a failed or
    retried run never leaves a half-replaced table behind.
    """
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark, path: str) -> bool:
    """Whether a table was completely written at ``path`` (its commit marker exists)."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def subfolders(spark, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none when it does not exist."""
    if not exists(spark, path):
        return []
    fs, hpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def _attempt_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{ATTEMPT_PREFIX}{stamp}-{uuid.uuid4().hex[:12]}"


def committed_attempt(spark, path: str) -> str | None:
    """Location of the first committed attempt under ``path``; None when there is none."""
    base = path.rstrip("/")
    for name in subfolders(spark, base):
        if name.startswith(ATTEMPT_PREFIX) and committed(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None


def done(spark, path: str) -> bool:
    """Whether an output written with ``once`` or ``write_once`` exists at ``path``."""
    return committed_attempt(spark, path) is not None


def once(spark, path: str, write: Callable[[str], object]) -> str:
    """Run ``write(location)`` for a fresh attempt unless one is committed; return the table's location."""
    location = committed_attempt(spark, path)
    if location is None:
        write(f"{path.rstrip('/')}/{_attempt_name()}")
        location = committed_attempt(spark, path)
    return location


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` under ``path`` unless a committed attempt is already there; return the stored table.

    Re-running a plan that ends in a side effect (calls to an outside service)
    then reads the recorded outcome instead of repeating the calls.
    """
    spark = df.sparkSession

    def write(location: str) -> None:
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(location)

    location = once(spark, path, write)
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def read_once(spark, path: str, schema=None) -> DataFrame:
    """The table written with ``write_once`` at ``path``."""
    location = committed_attempt(spark, path)
    if location is None:
        raise FileNotFoundError(f"no committed table under {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(location)
