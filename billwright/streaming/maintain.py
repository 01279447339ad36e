"""Tables kept up to date from change streams with ``foreachBatch``.

Spark replays an epoch after a failure, so the batch function runs at least
once. Everything a batch stores is written once under the query's checkpoint and
epoch, which makes a replay add nothing. Snapshots, candidates, outcomes and
counts are stored as each batch's own newest rows and ranked when read; once many
batches have gathered, the next run first compacts them. The streaming checkpoint
holds the consumed offsets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright import schemas
from billwright.functions.timecols import utc_hour
from billwright.operators.audit import latest_outcomes, upsert_audit
from billwright.operators.snapshot import latest_rows
from billwright.plans import snapshot_store
from billwright.plans.ready_to_bill import Snapshots, ready_to_bill_from_snapshots
from billwright.sources import store
from billwright.streaming.sources import FILES_PER_BATCH, change_stream, run_available, tagged_union


COMPACT_AFTER = 32


def _run_batches(
    stream: DataFrame, checkpoint: str, name: str, handle: Callable[[DataFrame, int, str], None], mode: str = "append"
) -> None:
    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        handle(batch, epoch_id, f"{checkpoint}#{epoch_id}")

    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    run_available([query])


# ---------------------------------------------------------------- current orders


def maintain_snapshot(
    spark: SparkSession, stream: DataFrame, snapshot_root: str, checkpoint: str, name: str
) -> DataFrame:
    """Keep the rows at each id's highest version seen so far; returns the stored snapshot."""

    def handle(batch: DataFrame, epoch: int, batch_id: str) -> None:
        snapshot_store.add(spark, snapshot_root, batch, batch_id)

    snapshot_store.compact(spark, snapshot_root, stream.schema, least=COMPACT_AFTER)
    _run_batches(stream, checkpoint, name, handle)
    return snapshot_store.read_current(spark, snapshot_root, stream.schema)


# ---------------------------------------------------------------- candidates


def touched_orders(batch: dict[str, DataFrame], stored: Snapshots) -> DataFrame:
    """Order ids whose candidate rows a batch of change rows can change.

    The selection for an order reads only its own rows, its links, the
    movements of those links and its two stops. So a batch touches: the orders
    it changes; the old and new order of every link it changes; the orders
    linked to a movement it changes; the orders that name a stop it changes.
    ``stored`` holds all stored rows, replaced ones too, so no old link is missed.
    """
    link_ids = batch["movement_order_changes"].select("id").distinct()
    moved = batch["movement_changes"].select(F.col("id").alias("movement_id")).distinct()
    stop_ids = batch["stop_changes"].select(F.col("id").alias("stop_id")).distinct()
    named_stops = stored.orders.select("id", F.explode(F.array("shipper_stop_id", "consignee_stop_id")).alias("stop_id"))
    parts = [
        batch["order_changes"].select("id"),
        stored.links.join(link_ids, "id", "left_semi").select(F.col("order_id").alias("id")),
        stored.links.join(moved, "movement_id", "left_semi").select(F.col("order_id").alias("id")),
        named_stops.join(stop_ids, "stop_id", "left_semi").select("id"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("id").isNotNull()).distinct()


# What a log row says about its capture, not about the entity; no billing test reads it.
CAPTURE_COLUMNS = ["transact_id", "op", "commit_ts", "source_file"]


def current_of(stored: Snapshots, orders: DataFrame) -> Snapshots:
    """The current rows the selection reads for the order ids in ``orders`` (column ``id``).

    Stored rows are narrowed by their own ids before they are ranked, so a link
    that has moved to another order does not come back. Orders and links also say
    which stops and movements to read, so they are persisted; callers unpersist them.
    """
    def newest(rows: DataFrame, ids: DataFrame) -> DataFrame:
        return latest_rows(rows.join(ids.where(F.col("id").isNotNull()).distinct(), "id", "left_semi"))

    mine = newest(stored.orders, orders).drop(*CAPTURE_COLUMNS).persist()
    linked = stored.links.join(orders.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
    links = newest(stored.links, linked.select("id")).drop(*CAPTURE_COLUMNS).persist()
    return Snapshots(
        mine,
        newest(stored.stops, mine.select(F.explode(F.array("shipper_stop_id", "consignee_stop_id")).alias("id"))),
        links,
        newest(stored.movements, links.select(F.col("movement_id").alias("id"))),
    )


CANDIDATE_STATE = "order_id string, batch bigint, candidate {}"


def maintain_candidates(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    state_root: str,
    checkpoint: str,
    as_of: dt.date | str,
    min_hours: int = 48,
) -> DataFrame:
    """After each micro-batch, bring the candidates up to date with all rows so far.

    The four log streams run as one query. A batch adds its newest rows to the
    stored snapshot of every log and recomputes the candidates of the orders it
    can affect. Those orders' rows are stored with the number of the batch; an
    order that is no candidate gets one row that says so. The rows of an order's
    last batch are its candidates.
    """
    union = tagged_union(streams)
    logs = list(streams)
    root = f"{state_root}/candidates"
    state = CANDIDATE_STATE.format(schemas.CANDIDATES.simpleString())

    def handle(batch: DataFrame, epoch: int, batch_id: str) -> None:
        batch = batch.persist()
        try:
            rows = {
                log: batch.where(F.col("table_name") == log).select(*schemas.CHANGE_LOGS[log].names)
                for log in logs
            }
            for log in logs:
                snapshot_store.add(spark, f"{state_root}/{log}", rows[log], batch_id)
            stored = Snapshots(*(
                snapshot_store.stored_rows(spark, f"{state_root}/{log}", schemas.CHANGE_LOGS[log]) for log in logs
            ))
            touched = touched_orders(rows, stored).checkpoint()
        finally:
            batch.unpersist()
        current = current_of(stored, touched)
        try:
            fresh = ready_to_bill_from_snapshots(current, as_of, min_hours)
            fresh = fresh.select(F.col("order_id").alias("id"), F.struct(*schemas.CANDIDATES.names).alias("candidate"))
            outcome = touched.join(fresh, "id", "left").select(
                F.col("id").alias("order_id"), F.lit(epoch).cast("bigint").alias("batch"), "candidate")
            snapshot_store.add_rows(spark, root, outcome, batch_id)
        finally:
            current.orders.unpersist()
            current.links.unpersist()

    # Candidates are up to date with all stored rows between runs, so replaced rows have done their work.
    for log in logs:
        snapshot_store.compact(spark, f"{state_root}/{log}", schemas.CHANGE_LOGS[log], least=COMPACT_AFTER)
    snapshot_store.compact(spark, root, state, ["order_id"], "batch", least=COMPACT_AFTER)
    _run_batches(union, checkpoint, "stream_ready_to_bill", handle)
    current = snapshot_store.read_current(spark, root, state, ["order_id"], "batch")
    return current.where(F.col("candidate").isNotNull()).select("candidate.*")


# ---------------------------------------------------------------- audit


def maintain_audit(
    spark: SparkSession, audit: DataFrame, attempts: DataFrame, state_root: str, checkpoint: str
) -> DataFrame:
    """Apply streamed write-back outcomes to the audit table; returns the audit columns.

    The audit table is stored as it was at the first start. Each batch adds its
    newest answered attempt per order; the newest of all batches replaces the order's row.
    """
    start = store.write_once(audit.select("order_id", "ready_to_bill", "status"), f"{state_root}/start")

    def handle(batch: DataFrame, epoch: int, batch_id: str) -> None:
        newest = latest_outcomes(batch).withColumnRenamed("ready_to_bill", "http_status")
        snapshot_store.add_rows(spark, f"{state_root}/outcomes", newest.select(*OUTCOMES), batch_id)

    _run_batches(attempts, checkpoint, "stream_audit_upsert", handle)
    schema = attempts.select(*OUTCOMES).schema
    return upsert_audit(start, latest_outcomes(snapshot_store.stored_rows(spark, f"{state_root}/outcomes", schema)))


OUTCOMES = ["order_id", "attempt_id", "attempted_at", "http_status"]


# ---------------------------------------------------------------- hourly counts


COUNT_COLUMNS = ["table_name", "hour", "rows"]


def _maintain_counts(spark: SparkSession, counts: DataFrame, state_root: str, checkpoint: str, name: str) -> DataFrame:
    """Store the counts that each batch changed, with the number of the batch; the newest of each log and hour hold."""
    state = counts.select(*COUNT_COLUMNS, F.lit(0).cast("bigint").alias("batch")).schema
    keys = ["table_name", "hour"]

    def handle(batch: DataFrame, epoch: int, batch_id: str) -> None:
        changed = batch.select(*COUNT_COLUMNS, F.lit(epoch).cast("bigint").alias("batch"))
        snapshot_store.add_rows(spark, state_root, changed, batch_id)

    snapshot_store.compact(spark, state_root, state, keys, "batch", least=COMPACT_AFTER)
    _run_batches(counts, checkpoint, name, handle, "update")
    return snapshot_store.read_current(spark, state_root, state, keys, "batch").select(*COUNT_COLUMNS)


def hourly_counts(
    spark: SparkSession, streams: dict[str, DataFrame], state_root: str, checkpoint: str
) -> DataFrame:
    """Rows per log and UTC commit hour, late rows included (no lateness cut-off)."""
    union = tagged_union(streams, ["commit_ts"])
    counts = union.groupBy("table_name", utc_hour("commit_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return _maintain_counts(spark, counts, state_root, checkpoint, "stream_change_counts_by_hour")


def bounded_hourly_counts(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    state_root: str,
    checkpoint: str,
    lateness_hours: int = 6,
) -> DataFrame:
    """Hourly counts whose state stays bounded: rows later than the allowance are dropped.

    Each log's watermark trails its own newest commit time by ``lateness_hours``,
    and the slowest log's holds, so a fast log does not make others late;
    hours behind it are final, leave the state store and are no longer updated.
    """
    timed = {name: log.withWatermark("commit_ts", f"{lateness_hours} hours") for name, log in streams.items()}
    union = tagged_union(timed, ["commit_ts"])
    counts = union.groupBy("table_name", F.window("commit_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select("table_name", F.col("window.start").alias("hour"), "rows")
    return _maintain_counts(spark, counts, state_root, checkpoint, "stream_hourly_counts_bounded_state")


def log_streams(
    spark: SparkSession, sources: dict[str, tuple[str, str | None]], max_files_per_trigger: int = FILES_PER_BATCH
) -> dict[str, DataFrame]:
    return {
        table: change_stream(spark, folder, table, glob, max_files_per_trigger)
        for table, (folder, glob) in sources.items()
    }


# Reference statement for DuckDB: hourly counts once all input is consumed.
STREAM_CHANGE_COUNTS_BY_HOUR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, date_trunc('hour', commit_ts) AS hour, count(*) AS rows "
    f"FROM {t} GROUP BY date_trunc('hour', commit_ts)"
    for t in schemas.CHANGE_LOGS
)
