"""Manifests of change files: what landed where and when.

A manifest is a DataFrame ``(path, last_modified, size_bytes)``. It comes either
from a bucket listing table or from listing a file system with Spark's
``binaryFile`` source (only metadata columns are selected, so file contents are
never read). A path listed several times (a file rewritten in place) counts by
its latest listing at or before the run's clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.functions import paths as P
from billwright.functions.timecols import MICROS_PER_HOUR, epoch_micros, instant_lit


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` at any depth with its modification time and size."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        F.col("path"),
        F.col("modificationTime").alias("last_modified"),
        F.col("length").alias("size_bytes"),
    )


def latest_listing(manifest: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """One row per path: its latest listed time (not after ``now``) and that listing's size."""
    listed = manifest
    if now is not None:
        listed = listed.where(F.col("last_modified") <= instant_lit(now))
    return listed.groupBy("path").agg(
        F.max("last_modified").alias("last_modified"),
        F.max_by("size_bytes", "last_modified").alias("size_bytes"),
    )


def with_path_parts(manifest: DataFrame) -> DataFrame:
    """Add bucket, object key, zone, dbo table segment and staged key columns."""
    key = P.object_key("path")
    return (
        manifest.withColumn("bucket", P.bucket("path"))
        .withColumn("object_key", key)
        .withColumn("zone", P.zone("object_key"))
        .withColumn("table_name", P.dbo_segment("object_key"))
        .withColumn("staged_key", P.staged_key("object_key"))
    )


def derive_paths(manifest: DataFrame) -> DataFrame:
    """One row per distinct path with its parts."""
    return with_path_parts(manifest.select("path").distinct()).select(
        "path", "bucket", "object_key", "zone", "table_name", "staged_key"
    )


def captured_files(manifest: DataFrame, staged: bool = False) -> DataFrame:
    """Rows of files under the four captured table folders of one zone, with ``table_name``."""
    folder = P.captured_folder(P.object_key("path"), staged=staged)
    return manifest.withColumn("table_name", folder).where(F.col("table_name").isNotNull())


def raw_change_files(manifest: DataFrame) -> DataFrame:
    """Raw change files of the captured tables, latest listing per path."""
    return captured_files(latest_listing(manifest)).select(
        "table_name", "path", "last_modified", "size_bytes"
    )


def filter_recent_files(
    files: DataFrame, now: dt.datetime | str, hours: int = 5
) -> DataFrame:
    """Files modified at or after ``now - hours`` (inclusive)."""
    cutoff = epoch_micros(now) - hours * MICROS_PER_HOUR
    return files.where(F.unix_micros("last_modified") >= F.lit(cutoff))


def filter_expired_files(
    files: DataFrame, now: dt.datetime | str, hours: int = 200
) -> DataFrame:
    """Files modified strictly before ``now - hours``."""
    cutoff = epoch_micros(now) - hours * MICROS_PER_HOUR
    return files.where(F.unix_micros("last_modified") < F.lit(cutoff))


def recent_change_files(
    manifest: DataFrame, now: dt.datetime | str, hours: int = 5
) -> DataFrame:
    """Raw captured files whose latest time (not after ``now``) is within the lookback."""
    files = captured_files(latest_listing(manifest, now))
    return filter_recent_files(files, now, hours).select("table_name", "path", "last_modified")


def staged_files(manifest: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Staged captured files with their latest time not after ``now``."""
    return captured_files(latest_listing(manifest, now), staged=True).select(
        "table_name", "path", "last_modified"
    )


def expired_staged_files(
    manifest: DataFrame, now: dt.datetime | str, hours: int = 200
) -> DataFrame:
    """Staged captured files older than the retention (strict)."""
    return filter_expired_files(staged_files(manifest, now), now, hours)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the ``change_files`` listing, clock 2026-12-01 00:00 UTC.

_KEY = "regexp_extract(path, '^s3://[^/]*/(.*)$', 1)"
_NOW = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"


def _captured_sql(prefix: str) -> str:
    return (
        f"CASE WHEN regexp_extract({_KEY}, '^{prefix}([^/]+)/', 1) "
        f"IN ('orders', 'stop', 'movement_order', 'movement') "
        f"THEN regexp_extract({_KEY}, '^{prefix}([^/]+)/', 1) END"
    )


LIST_CHANGE_FILES_SQL = f"""
SELECT table_name, path, last_modified, size_bytes FROM (
  SELECT {_captured_sql('prod/dbo/')} AS table_name, path,
         max(last_modified) AS last_modified, arg_max(size_bytes, last_modified) AS size_bytes
  FROM change_files WHERE regexp_matches(path, '^s3://[^/]*/') GROUP BY path
) WHERE table_name IS NOT NULL
"""

DERIVE_FILE_PATHS_SQL = f"""
SELECT path,
  CASE WHEN regexp_matches(path, '^s3://[^/]*/') THEN regexp_extract(path, '^s3://([^/]*)/', 1) END AS bucket,
  CASE WHEN regexp_matches(path, '^s3://[^/]*/') THEN {_KEY} END AS object_key,
  CASE WHEN {_KEY} LIKE 'prod/dbo/%' THEN 'raw'
       WHEN {_KEY} LIKE 'stage/prod/dbo/%' THEN 'staged' ELSE 'other' END AS zone,
  CASE WHEN {_KEY} LIKE 'prod/dbo/%' OR {_KEY} LIKE 'stage/prod/dbo/%'
       THEN regexp_extract({_KEY}, '^(stage/)?prod/dbo/([^/]*)', 2) END AS table_name,
  CASE WHEN {_KEY} LIKE 'prod/dbo/%' THEN 'stage/' || {_KEY} END AS staged_key
FROM (SELECT DISTINCT path FROM change_files)
"""

RECENT_CHANGE_FILES_SQL = f"""
SELECT table_name, path, last_modified FROM (
  SELECT {_captured_sql('prod/dbo/')} AS table_name, path, max(last_modified) AS last_modified
  FROM change_files WHERE last_modified <= {_NOW} AND regexp_matches(path, '^s3://[^/]*/')
  GROUP BY path
) WHERE table_name IS NOT NULL AND last_modified >= {_NOW} - INTERVAL 5 HOUR
"""

EXPIRED_STAGED_FILES_SQL = f"""
SELECT table_name, path, last_modified FROM (
  SELECT {_captured_sql('stage/prod/dbo/')} AS table_name, path, max(last_modified) AS last_modified
  FROM change_files WHERE last_modified <= {_NOW} AND regexp_matches(path, '^s3://[^/]*/')
  GROUP BY path
) WHERE table_name IS NOT NULL AND last_modified < {_NOW} - INTERVAL 200 HOUR
"""
