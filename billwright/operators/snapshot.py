"""Current state of a change log: the rows at each key's highest version.

A change log holds many versions of each entity. The current snapshot keeps,
for every key, *all* rows at the highest version: tied rows and exact repeats
stay, rows with a NULL key or version are dropped (they can never win an
equality match), and the ``op`` column is not interpreted, so a deletion row can
be current. Filters on payload columns must run after this step; filtering
first would revive an older version of an entity whose newest version fails.

The snapshot is planned as ``rank() == 1`` over a window partitioned by key.
Spark turns that into a partial ``WindowGroupLimit`` on the map side, so each
map task ships only its locally newest rows per key. A hot key with millions of
versions (a shared trailer-pool stop, say) therefore costs one row per map task
in the shuffle instead of all of its history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ("id",)
VERSION = "transact_id"


def valid_versions(log: DataFrame, keys: Sequence[str] = KEY, version: str = VERSION) -> Column:
    """Rows that can take part in a snapshot: key and version both present."""
    cond = F.col(version).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_rows(
    log: DataFrame, keys: Sequence[str] = KEY, version: str = VERSION
) -> DataFrame:
    """Every row at its key's highest version, ties and repeats kept."""
    window = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return (
        log.where(valid_versions(log, keys, version))
        .withColumn("_version_rank", F.rank().over(window))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def max_version(
    log: DataFrame, keys: Sequence[str] = KEY, version: str = VERSION
) -> DataFrame:
    """One row per non-null key: its highest non-null version and its row count.

    ``versions`` counts every row of the key, repeats and NULL versions included.
    Partial aggregation on the map side keeps a hot key from skewing the shuffle.
    """
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return (
        log.where(cond)
        .groupBy(*keys)
        .agg(F.max(version).alias(version), F.count(F.lit(1)).alias("versions"))
    )


def rows_as_of(
    log: DataFrame,
    at: Column,
    keys: Sequence[str] = KEY,
    version: str = VERSION,
    commit_col: str = "commit_ts",
) -> DataFrame:
    """Point-in-time snapshot: ``latest_rows`` over the rows committed at or before ``at``."""
    return latest_rows(log.where(F.col(commit_col) <= at), keys, version)


def merge_latest(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str] = KEY, version: str = VERSION
) -> DataFrame:
    """Fold new change rows into a stored snapshot.

    For each key a newer version replaces all snapshot rows, an equal version
    joins them as a tie and an older one is ignored. Because every stored row is
    already at its key's maximum, this equals ``latest_rows`` over the whole log.
    """
    return latest_rows(snapshot.unionByName(changes), keys, version)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results, written with max-and-join instead of a
# window, so they check the snapshot independently of the Spark plan.


def snapshot_sql(table: str, where: str = "TRUE") -> str:
    """Subquery of the rows of ``table`` at their id's highest version."""
    return (
        f"(SELECT t.* FROM (SELECT * FROM {table} WHERE {where}) t "
        f"JOIN (SELECT id, max(transact_id) AS transact_id FROM {table} WHERE {where} GROUP BY id) mx "
        f"ON t.id = mx.id AND t.transact_id = mx.transact_id)"
    )


LATEST_ORDERS_SQL = f"SELECT * FROM {snapshot_sql('order_changes')}"
LATEST_STOPS_SQL = f"SELECT * FROM {snapshot_sql('stop_changes')}"
LATEST_MOVEMENT_LINKS_SQL = f"SELECT * FROM {snapshot_sql('movement_order_changes')}"
LATEST_MOVEMENTS_SQL = f"SELECT * FROM {snapshot_sql('movement_changes')}"

ORDERS_AS_OF_SQL = (
    "SELECT * FROM "
    + snapshot_sql("order_changes", "commit_ts <= TIMESTAMPTZ '2026-11-15 00:00:00+00'")
)

MAX_VERSION_PER_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, max(transact_id) AS transact_id, count(*) AS versions "
    f"FROM {t} WHERE id IS NOT NULL GROUP BY id"
    for t in ("order_changes", "stop_changes", "movement_order_changes", "movement_changes")
)
