"""How dirty the captured change logs are, and what that does to the current state.

Every report runs on the four logs at once: each log is processed by the same
DataFrame function and the results are stacked with a ``table_name`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwright.functions.timecols import minutes_between, utc_hour
from billwright.operators.scans import BLOCK_BITS, in_blocks, min_over_higher, previous_value
from billwright.operators.snapshot import latest_rows, snapshot_sql, valid_versions
from billwright.sources.tables import union_logs
from billwright.sources.manifest import latest_listing

LOG_NAMES = ("order_changes", "stop_changes", "movement_order_changes", "movement_changes")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _keyed(parts: list[DataFrame]) -> DataFrame:
    """Join one-row-per-log metric frames on ``table_name`` (four rows each)."""
    out = parts[0]
    for part in parts[1:]:
        out = out.join(part, "table_name", "left")
    return out


def _row_counts(df: DataFrame) -> DataFrame:
    """rows, distinct_rows and ids of one log from one grouping of its exact copies."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("id").alias("ids"),
    )


def _current_state_counts(df: DataFrame) -> DataFrame:
    """tied_ids and deleted_ids of one log from one pass over its current rows."""
    per_id = latest_rows(df).distinct().groupBy("id").agg(
        F.count(F.lit(1)).alias("_variants"),
        F.max((F.col("op") == "D").cast("int")).alias("_deleted"),
    )
    return per_id.agg(
        _count_if(F.col("_variants") >= 2).alias("tied_ids"),
        _count_if(F.col("_deleted") == 1).alias("deleted_ids"),
    )


def quality_report(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log: rows, distinct rows, ids, ids with tied newest versions, deleted ids.

    Each log is shuffled twice: once grouped by whole rows (rows, distinct rows,
    ids) and once for its current state (ties and deletions).
    """
    counts = union_logs(logs, _row_counts)
    current = union_logs(logs, _current_state_counts)
    return _keyed([counts, current]).select(
        "table_name",
        "rows",
        "distinct_rows",
        "ids",
        F.coalesce("tied_ids", F.lit(0)).alias("tied_ids"),
        F.coalesce("deleted_ids", F.lit(0)).alias("deleted_ids"),
    )


def version_conflicts(log: DataFrame) -> DataFrame:
    """Ids whose newest version is held by two or more distinct rows."""
    return (
        latest_rows(log)
        .distinct()
        .groupBy("id")
        .agg(F.max("transact_id").alias("transact_id"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Groups of exact copies (all columns equal, NULLs equal) with two or more members."""
    return (
        log.groupBy(*log.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("id", "transact_id", "commit_ts", "source_file", "copies")
    )


def late_arrivals(log: DataFrame, listing: DataFrame, bits: Sequence[int] = BLOCK_BITS) -> DataFrame:
    """Rows that landed after a newer version of the same entity had landed.

    A row's arrival is the latest listed time of its source file; rows from an
    unlisted file are left out. Exact repeats count once. ``newer_arrived`` is
    the earliest arrival among the id's rows with a higher version: a running
    minimum over the id's versions, computed block-wise so a heavily updated id
    is spread over many tasks.
    """
    arrivals = latest_listing(listing).select(
        F.col("path").alias("source_file"), F.col("last_modified").alias("arrived")
    )
    landed = in_blocks(log.where(valid_versions(log)), "id", "transact_id", bits).join(arrivals, "source_file")
    # Only late rows are deduplicated, so only those are shuffled for it.
    return (
        min_over_higher(landed, "id", "transact_id", "arrived", "newer_arrived", bits)
        .where(F.col("newer_arrived") < F.col("arrived"))
        .distinct()
        .select("id", "transact_id", "source_file", "arrived", "newer_arrived")
    )


def departure_revisions(stops: DataFrame) -> DataFrame:
    """Stops whose departure time took two or more distinct values across versions."""
    return (
        stops.where(F.col("id").isNotNull() & F.col("actual_departure").isNotNull())
        .groupBy(F.col("id").alias("stop_id"))
        .agg(
            F.count_distinct("actual_departure").alias("distinct_departures"),
            F.min("actual_departure").alias("first_departure"),
            F.max("actual_departure").alias("last_departure"),
        )
        .where(F.col("distinct_departures") >= 2)
        .withColumn("spread_minutes", minutes_between(F.col("first_departure"), F.col("last_departure")))
    )


def top_changed_entities(logs: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The ``n`` ids with most rows in each log, ties broken by id ascending.

    ``row_number() <= n`` plans as a partial ``WindowGroupLimit`` before the
    shuffle, so each map task ships at most ``n`` rows per log.
    """
    counts = union_logs(
        logs,
        lambda df: df.where(F.col("id").isNotNull()).groupBy("id").agg(
            F.count(F.lit(1)).alias("versions")
        ),
    )
    order = Window.partitionBy("table_name").orderBy(F.col("versions").desc(), F.col("id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("table_name", F.col("rank").cast("int"), "id", "versions")
    )


def hourly_volume(log: DataFrame) -> DataFrame:
    """Rows and distinct ids per UTC commit hour."""
    return log.groupBy(utc_hour("commit_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")
    )


def status_history(orders: DataFrame, bits: Sequence[int] = BLOCK_BITS) -> DataFrame:
    """Versions at which each order's status changed, with the status before and after.

    A version's status is the smallest of its rows' statuses (NULL only if all
    are NULL) and its commit time the earliest. The first version always shows.
    The previous version's status comes from a block-wise scan, so an order
    with a very long history does not sit in one task.
    """
    versions = (
        orders.where(valid_versions(orders))
        .groupBy("id", "transact_id")
        .agg(F.min("status").alias("status"), F.min("commit_ts").alias("commit_ts"))
    )
    walked = previous_value(versions, "id", "transact_id", "status", "previous_status", bits)
    return walked.where(
        F.col("_is_first") | ~F.col("status").eqNullSafe(F.col("previous_status"))
    ).select(
        F.col("id").alias("order_id"), "transact_id", "commit_ts", "status", "previous_status"
    )


def split_invalid(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, invalid rows with a reason): NULL id or NULL version."""
    valid = log.where(valid_versions(log))
    invalid = log.where(~valid_versions(log)).select(
        "id",
        "transact_id",
        "commit_ts",
        "source_file",
        F.when(F.col("id").isNull(), F.lit("null_id")).otherwise(F.lit("null_version")).alias("reason"),
    )
    return valid, invalid


# ---------------------------------------------------------------- reference SQL


def _per_log(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t, snap=snapshot_sql(t)) for t in LOG_NAMES)


CHANGE_LOG_QUALITY_REPORT_SQL = _per_log(
    "SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    "(SELECT count(DISTINCT id) FROM {t}) AS ids, "
    "(SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {snap}) GROUP BY id "
    "HAVING count(*) >= 2)) AS tied_ids, "
    "(SELECT count(DISTINCT id) FROM {snap} WHERE op = 'D') AS deleted_ids"
)

VERSION_CONFLICTS_SQL = _per_log(
    "SELECT '{t}' AS table_name, id, max(transact_id) AS transact_id, count(*) AS variants "
    "FROM (SELECT DISTINCT * FROM {snap}) GROUP BY id HAVING count(*) >= 2"
)

DUPLICATE_CHANGE_ROWS_SQL = _per_log(
    "SELECT '{t}' AS table_name, id, transact_id, commit_ts, source_file, copies FROM "
    "(SELECT *, count(*) AS copies FROM {t} GROUP BY ALL) WHERE copies >= 2"
)

LATE_ARRIVING_CHANGES_SQL = _per_log(
    "SELECT '{t}' AS table_name, r.id, r.transact_id, r.source_file, r.arrived, "
    "(SELECT min(x.arrived) FROM (SELECT DISTINCT t2.id, t2.transact_id, f2.arrived FROM {t} t2 "
    " JOIN (SELECT path, max(last_modified) AS arrived FROM change_files GROUP BY path) f2 "
    " ON f2.path = t2.source_file) x WHERE x.id = r.id AND x.transact_id > r.transact_id) AS newer_arrived "
    "FROM (SELECT d.*, f.arrived FROM (SELECT DISTINCT * FROM {t} WHERE id IS NOT NULL AND "
    "transact_id IS NOT NULL) d JOIN (SELECT path, max(last_modified) AS arrived FROM change_files "
    "GROUP BY path) f ON f.path = d.source_file) r "
    "WHERE EXISTS (SELECT 1 FROM {t} t3 JOIN (SELECT path, max(last_modified) AS arrived FROM "
    "change_files GROUP BY path) f3 ON f3.path = t3.source_file WHERE t3.id = r.id AND "
    "t3.transact_id > r.transact_id AND f3.arrived < r.arrived)"
)

DEPARTURE_REVISIONS_SQL = """
SELECT id AS stop_id, count(DISTINCT actual_departure) AS distinct_departures,
       min(actual_departure) AS first_departure, max(actual_departure) AS last_departure,
       CAST(trunc((epoch_us(max(actual_departure)) - epoch_us(min(actual_departure))) / 60000000) AS BIGINT)
         AS spread_minutes
FROM stop_changes WHERE id IS NOT NULL AND actual_departure IS NOT NULL
GROUP BY id HAVING count(DISTINCT actual_departure) >= 2
"""

TOP_CHANGED_ENTITIES_SQL = _per_log(
    "SELECT * FROM (SELECT '{t}' AS table_name, CAST(row_number() OVER (ORDER BY count(*) DESC, "
    "CAST(id AS BLOB)) AS INTEGER) AS rank, id, count(*) AS versions FROM {t} WHERE id IS NOT NULL "
    "GROUP BY id) WHERE rank <= 10"
)

CHANGE_VOLUME_BY_HOUR_SQL = _per_log(
    "SELECT '{t}' AS table_name, date_trunc('hour', commit_ts) AS hour, count(*) AS rows, "
    "count(DISTINCT id) AS ids FROM {t} GROUP BY date_trunc('hour', commit_ts)"
)

ORDER_STATUS_HISTORY_SQL = """
WITH v AS (
  SELECT id, transact_id, min(status COLLATE "binary") AS status, min(commit_ts) AS commit_ts
  FROM order_changes WHERE id IS NOT NULL AND transact_id IS NOT NULL GROUP BY id, transact_id
), w AS (
  SELECT *, lag(status) OVER (PARTITION BY id ORDER BY transact_id) AS previous_status,
         row_number() OVER (PARTITION BY id ORDER BY transact_id) AS rn FROM v
)
SELECT id AS order_id, transact_id, commit_ts, status, previous_status FROM w
WHERE rn = 1 OR status IS DISTINCT FROM previous_status
"""

QUARANTINE_INVALID_CHANGES_SQL = _per_log(
    "SELECT '{t}' AS table_name, id, transact_id, commit_ts, source_file, "
    "CASE WHEN id IS NULL THEN 'null_id' ELSE 'null_version' END AS reason FROM {t} "
    "WHERE id IS NULL OR transact_id IS NULL"
)
