"""Landing change files in staged tables, catching up on missed ones, and expiring old staged data.

Staging takes the raw change files whose latest listed time lies within the
lookback and appends their rows to one staged table per log, stamped with
``source_file``, ``source_modified`` and ``staged_at``. Files already staged
with the same ``source_modified`` are skipped by an anti-join, so a rerun with
the same clock adds nothing (a plain append would create version ties, which
silently change the current state).

All runs share one staged zone. Expiry, and staging a file anew after it was
rewritten, take rows out of it: the rows that stay are written to a new folder of
the zone, and every later run reads and stages there (``zone_folder``). Data of
earlier runs is never deleted; storage lifecycle rules remove the old folders.
Raw files and other prefixes are never touched. Jobs that change a zone must not
run at the same time.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from billwright import schemas
from billwright.functions import paths as P
from billwright.functions.timecols import MICROS_PER_HOUR, epoch_micros, instant_lit
from billwright.sources import manifest as M
from billwright.sources import store

STAGED_COLUMNS = ["source_modified", "staged_at"]


def staged_table_path(folder: str, log: str) -> str:
    return f"{folder.rstrip('/')}/{log}"


def _renewals(staged_root: str) -> str:
    return f"{staged_root.rstrip('/')}/_renewed"


def zone_folder(spark: SparkSession, staged_root: str) -> str:
    """The folder that holds the staged tables now: that of the last renewal, or the zone itself before any."""
    for name in reversed(store.subfolders(spark, _renewals(staged_root))):
        if store.done(spark, f"{_renewals(staged_root)}/{name}/removed_rows"):
            return f"{_renewals(staged_root)}/{name}"
    return staged_root


def recent_raw_files(listing: DataFrame, now: dt.datetime | str, hours: int = 5) -> DataFrame:
    """Raw captured files within the lookback: table folder, path and time."""
    return M.recent_change_files(listing, now, hours).select(
        "table_name",
        F.col("path").alias("source_file"),
        F.col("last_modified").alias("source_modified"),
    )


def recent_rows(log: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``log`` from ``files`` (``source_file``, ``source_modified``).

    File names grow with time, so the first and last name narrow the scan to the row groups that can hold the files.
    """
    ends = files.agg(F.min("source_file"), F.max("source_file")).first()
    return log.where(F.col("source_file").between(*ends)).join(files.select("source_file", "source_modified"), "source_file")


def staged_schema(log_name: str) -> StructType:
    """Columns of a staged table: those of its log, the file's time and the staging time."""
    added = [StructField(name, TimestampType()) for name in STAGED_COLUMNS]
    return StructType([*schemas.TABLES[log_name].fields, *added])


def stage_log(
    spark: SparkSession,
    log_name: str,
    rows: DataFrame,
    staged_root: str,
    now: dt.datetime | str,
) -> None:
    """Append the ``rows`` of one log whose (file, time) is not staged yet."""
    target = staged_table_path(zone_folder(spark, staged_root), log_name)
    if store.committed(spark, target):
        done = spark.read.schema(staged_schema(log_name)).parquet(target)
        done = done.select("source_file", "source_modified").distinct()
        rows = rows.join(done, ["source_file", "source_modified"], "left_anti")
    rows = rows.withColumn("staged_at", instant_lit(now)).select(*staged_schema(log_name).names)
    rows.write.mode("append").parquet(target)


def stage_files(
    spark: SparkSession,
    logs: dict[str, DataFrame],
    files: DataFrame,
    staged_root: str,
    now: dt.datetime | str,
) -> DataFrame:
    """Stage the rows of ``files`` (table_name, source_file, source_modified); report the rows of each.

    The report gives each file's table folder, path, time and the number of
    log rows it carries (0 when the log holds none of its rows).

    The list of files is computed once and checkpointed. Each log is then
    scanned once: its rows of these files are persisted, appended to the staged
    table and counted per file, and the report is checkpointed before they are
    released.
    """
    files = files.checkpoint()
    counts, persisted = [], []
    for log_name, log in logs.items():
        folder = schemas.FOLDER_OF_LOG[log_name]
        mine = files.where(F.col("table_name") == folder)
        rows = recent_rows(log, mine).persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(rows)
        stage_log(spark, log_name, rows, staged_root, now)
        per_file = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        counts.append(
            mine.join(per_file, "source_file", "left").select(
                "table_name", "source_file", "source_modified",
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            )
        )
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    report = report.checkpoint()
    for rows in persisted:
        rows.unpersist()
    return report


def stage_recent(
    spark: SparkSession,
    logs: dict[str, DataFrame],
    listing: DataFrame,
    staged_root: str,
    now: dt.datetime | str,
    hours: int = 5,
) -> DataFrame:
    """Stage the files within the lookback; report one row per file with its number of rows."""
    return stage_files(spark, logs, recent_raw_files(listing, now, hours), staged_root, now)


def missed_files(listing: DataFrame, now: dt.datetime | str, lookback: int = 5, retention: int = 200) -> DataFrame:
    """Raw files that the lookback has passed over, or that were rewritten after they were staged.

    These are older than ``lookback`` hours, still within the ``retention``, and have no staged copy or an older one.
    ``staged_modified`` is the copy's time, NULL without one.
    """
    known = M.latest_listing(listing, now)
    raw = M.filter_expired_files(M.filter_recent_files(M.captured_files(known), now, retention), now, lookback)
    staged_path = F.concat(F.lit(P.URI_SCHEME), P.bucket("path"), F.lit("/"), P.staged_key(P.object_key("path")))
    copies = M.captured_files(known, staged=True).select(
        F.col("path").alias("_copy"), F.col("last_modified").alias("staged_modified"))
    found = raw.withColumn("_copy", staged_path).join(copies, "_copy", "left")
    return found.where("staged_modified IS NULL OR staged_modified < last_modified").select(
        "table_name", F.col("path").alias("source_file"), F.col("last_modified").alias("source_modified"), "staged_modified")


def restage_missed(
    spark: SparkSession, logs: dict[str, DataFrame], listing: DataFrame, staged_root: str, now: dt.datetime | str,
    lookback: int = 5, retention: int = 200,
) -> DataFrame:
    """Stage the missed files' rows in place of any staged from older copies; report the files and their rows."""
    missed = missed_files(listing, now, lookback, retention).checkpoint()
    report = stage_files(spark, logs, missed.drop("staged_modified"), staged_root, now)
    renew_zone(spark, staged_root, now)
    return report.join(missed.select("source_file", "staged_modified"), "source_file").select(
        "table_name", "source_file", "source_modified", "staged_modified", "rows")


def _staged_rows(spark: SparkSession, folder: str, log_name: str) -> DataFrame | None:
    path = staged_table_path(folder, log_name)
    return spark.read.schema(staged_schema(log_name)).parquet(path) if store.committed(spark, path) else None


def _newest_copies(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("source_file").agg(F.max("source_modified").alias("source_modified"))
    return rows.join(newest, ["source_file", "source_modified"], "left_semi").select(*rows.columns)


def read_staged(spark: SparkSession, staged_root: str, log_name: str) -> DataFrame:
    """Staged rows of one log, keeping only each file's newest staged copy."""
    rows = _staged_rows(spark, zone_folder(spark, staged_root), log_name)
    return spark.createDataFrame([], staged_schema(log_name)) if rows is None else _newest_copies(rows)


def expire_staged(
    listing: DataFrame, now: dt.datetime | str, hours: int = 200
) -> tuple[DataFrame, DataFrame]:
    """(staged files that remain, removed files per table) under the retention rule."""
    staged = M.staged_files(listing, now)
    expired = M.filter_expired_files(staged, now, hours)
    remaining = staged.join(expired.select("path"), "path", "left_anti").select(
        "table_name", "path", "last_modified"
    )
    removed = expired.groupBy("table_name").agg(F.count(F.lit(1)).alias("removed_files"))
    return remaining, removed


def expire_staged_rows(
    staged: DataFrame, now: dt.datetime | str, hours: int = 200
) -> DataFrame:
    """Staged rows whose file's own time is within the retention (inclusive)."""
    cutoff = epoch_micros(now) - hours * MICROS_PER_HOUR
    return staged.where(F.unix_micros("source_modified") >= F.lit(cutoff))


def renew_zone(spark: SparkSession, staged_root: str, now: dt.datetime | str, hours: int | None = None) -> None:
    """Take rows of replaced file copies, and with ``hours`` those past this retention, out of the staged tables.

    Nothing is written when there are no such rows, so running it again changes nothing.
    """
    folder = zone_folder(spark, staged_root)
    tables = {log_name: _staged_rows(spark, folder, log_name) for log_name in schemas.CHANGE_LOGS}
    kept = {log_name: _newest_copies(rows) for log_name, rows in tables.items() if rows is not None}
    if hours is not None:
        kept = {log_name: expire_staged_rows(rows, now, hours) for log_name, rows in kept.items()}
    removed = [(log_name, tables[log_name].count() - rows.count()) for log_name, rows in kept.items()]
    if any(count for _, count in removed):
        number = len(store.subfolders(spark, _renewals(staged_root)))
        target = f"{_renewals(staged_root)}/{number:06d}"
        for log_name, rows in kept.items():
            store.write_table(rows, staged_table_path(target, log_name))
        store.write_once(spark.createDataFrame(removed, "log string, rows long"), f"{target}/removed_rows")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the listing and logs, clock 2026-12-01 00:00 UTC.

_LOG_OF_FOLDER_SQL = (
    "CASE f.table_name WHEN 'orders' THEN 'order_changes' WHEN 'stop' THEN 'stop_changes' "
    "WHEN 'movement_order' THEN 'movement_order_changes' ELSE 'movement_changes' END"
)

STAGE_RECENT_CHANGES_SQL = f"""
WITH f AS ({M.RECENT_CHANGE_FILES_SQL}),
r AS (
  SELECT 'order_changes' AS log, source_file, count(*) AS n FROM order_changes GROUP BY source_file
  UNION ALL SELECT 'stop_changes', source_file, count(*) FROM stop_changes GROUP BY source_file
  UNION ALL SELECT 'movement_order_changes', source_file, count(*) FROM movement_order_changes GROUP BY source_file
  UNION ALL SELECT 'movement_changes', source_file, count(*) FROM movement_changes GROUP BY source_file
)
SELECT f.table_name, f.path AS source_file, f.last_modified AS source_modified,
       coalesce(r.n, 0) AS rows
FROM f LEFT JOIN r ON r.source_file = f.path AND r.log = {_LOG_OF_FOLDER_SQL}
"""

EXPIRE_STAGED_CHANGES_SQL = """
SELECT table_name, path, last_modified FROM (
  SELECT CASE WHEN regexp_extract(regexp_extract(path, '^s3://[^/]*/(.*)$', 1), '^stage/prod/dbo/([^/]+)/', 1)
              IN ('orders', 'stop', 'movement_order', 'movement')
         THEN regexp_extract(regexp_extract(path, '^s3://[^/]*/(.*)$', 1), '^stage/prod/dbo/([^/]+)/', 1) END
           AS table_name,
         path, max(last_modified) AS last_modified
  FROM change_files WHERE last_modified <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
    AND regexp_matches(path, '^s3://[^/]*/')
  GROUP BY path
) WHERE table_name IS NOT NULL
  AND last_modified >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 200 HOUR
"""
