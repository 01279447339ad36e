"""Runnable jobs: one function per named job, each taking ``(spark, root)``.

``root`` is the folder that holds the captured tables (one Parquet dataset per
table, named as in ``billwright.schemas``). Keyword parameters carry the run's
clock and thresholds. The default clock is the end of the capture window of the
bundled sample tables (2026-12-01 00:00 UTC); scheduled runs pass their own.
Jobs that write tables put them in a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright import schemas
from billwright.functions.json_patch import patch_json_flag, repeated_members
from billwright.functions import timecols as TC
from billwright.functions.timecols import instant_lit
from billwright.operators import audit as A
from billwright.operators import billing as B
from billwright.operators import documents as D
from billwright.operators import graph as G
from billwright.operators import history as H
from billwright.operators import invoicing as INV
from billwright.operators import quality as Q
from billwright.operators import relations as R
from billwright.operators import risk as RISK
from billwright.operators import sketches as SK
from billwright.operators import snapshot as S
from billwright.operators import writeback as W
from billwright.operators.double_entries import double_entries
from billwright.plans import archive as AR
from billwright.plans import backfill as BF
from billwright.plans import billing_run as RUN
from billwright.plans import flagging as FL
from billwright.plans import legacy as LEG
from billwright.plans import retention as RET
from billwright.plans import run_changes as RC
from billwright.plans import snapshot_buckets as BUCKETS
from billwright.plans import staging as ST
from billwright.plans import ready_to_bill as RTB
from billwright.plans import snapshot_store as SNAP
from billwright.session import shared_dir, work_dir
from billwright.sources import csv_export as CSV
from billwright.sources import manifest as M
from billwright.sources import store as Store
from billwright.sources import tables as T
from billwright.streaming import ingest as ING
from billwright.streaming import maintain as MT
from billwright.streaming import sources as STS

DEFAULT_AS_OF = dt.date(2026, 12, 1)
DEFAULT_NOW = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
MIN_HOURS = 48


def _log(spark: SparkSession, root: str, name: str) -> DataFrame:
    return T.scan_change_log(spark, root, name)


def _snapshots(spark: SparkSession, root: str) -> RTB.Snapshots:
    return RTB.Snapshots.of(
        _log(spark, root, "order_changes"),
        _log(spark, root, "stop_changes"),
        _log(spark, root, "movement_order_changes"),
        _log(spark, root, "movement_changes"),
    )


# ---------------------------------------------------------------- selection


def ready_to_bill_candidates(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Orders that can be invoiced as of midnight UTC of ``as_of``."""
    return RTB.ready_to_bill_from_snapshots(_snapshots(spark, root), as_of, min_hours)


def latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current order rows: every row at its id's highest version."""
    return S.latest_rows(_log(spark, root, "order_changes"))


def latest_stops(spark: SparkSession, root: str) -> DataFrame:
    """Current stop rows."""
    return S.latest_rows(_log(spark, root, "stop_changes"))


def latest_movement_links(spark: SparkSession, root: str) -> DataFrame:
    """Current order-to-movement link rows."""
    return S.latest_rows(_log(spark, root, "movement_order_changes"))


def latest_movements(spark: SparkSession, root: str) -> DataFrame:
    """Current movement rows."""
    return S.latest_rows(_log(spark, root, "movement_changes"))


def max_version_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Highest version and row count of every key in each change log."""
    return T.union_logs(T.read_change_logs(spark, root), S.max_version).select(
        "table_name", "id", "transact_id", "versions"
    )


def billable_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current order rows passing the order-level billing tests."""
    return B.filter_billable_orders(latest_orders(spark, root)).select(
        "id", "transact_id", "status", "order_mode", "total_charge", "ready_to_bill",
        "shipper_stop_id", "consignee_stop_id",
    )


def delivered_movements(spark: SparkSession, root: str) -> DataFrame:
    """Current movement rows with the delivered brokerage code."""
    return B.filter_delivered_movements(latest_movements(spark, root)).select(
        "id", "transact_id", "brokerage_status", "carrier_id"
    )


def moves_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Moves of each current order that has a current link."""
    return B.count_moves(latest_orders(spark, root), latest_movement_links(spark, root))


def single_move_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders counted with exactly one move."""
    return B.filter_single_move(moves_per_order(spark, root))


def moves_per_order_outer(spark: SparkSession, root: str) -> DataFrame:
    """Moves of every current order, zero without a current link."""
    return B.count_moves_outer(latest_orders(spark, root), latest_movement_links(spark, root))


def multi_move_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders counted with more than one move."""
    return R.multi_move_orders(latest_orders(spark, root), latest_movement_links(spark, root))


def consignee_departure_hours(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Whole hours from each current order's consignee departure to the as-of midnight."""
    return R.consignee_departure_hours(latest_orders(spark, root), latest_stops(spark, root), as_of)


def aged_consignee_orders(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Current orders whose consignee departed at least ``min_hours`` before the as-of midnight."""
    return consignee_departure_hours(spark, root, as_of).where(F.col("date_diff_hrs") >= min_hours)


def order_stop_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with both current stops."""
    return R.order_stop_pairs(latest_orders(spark, root), latest_stops(spark, root))


def order_movements(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with the movements reached through their current links."""
    snap = _snapshots(spark, root)
    return R.order_movements(snap.orders, snap.links, snap.movements)


def enrich_orders_outer(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with stops, links and movements attached, unmatched orders kept."""
    snap = _snapshots(spark, root)
    return R.enrich_orders_outer(snap.orders, snap.stops, snap.links, snap.movements)


def billing_checks(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Which billing tests each current delivered order row passes."""
    snap = _snapshots(spark, root)
    return R.billing_checks(snap.orders, snap.stops, snap.links, snap.movements, as_of, min_hours)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References between current entities that point to nothing."""
    snap = _snapshots(spark, root)
    return R.orphan_references(snap.orders, snap.stops, snap.links, snap.movements)


def orders_as_of(
    spark: SparkSession, root: str, at: dt.datetime | str = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """The current order snapshot as it stood at commit time ``at``."""
    return S.rows_as_of(_log(spark, root, "order_changes"), instant_lit(at))


# ---------------------------------------------------------------- scanning


def scan_change_logs(spark: SparkSession, root: str) -> DataFrame:
    """Per change log: rows, files, missing keys and versions, commit span."""
    return T.scan_report(T.read_change_logs(spark, root))



# ---------------------------------------------------------------- change files


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, "change_files")


def list_change_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of raw change files of the four captured tables."""
    return M.raw_change_files(_listing(spark, root))


def derive_file_paths(spark: SparkSession, root: str) -> DataFrame:
    """Bucket, key, zone, table and staged key of every listed path."""
    return M.derive_paths(_listing(spark, root))


def recent_change_files(
    spark: SparkSession, root: str, now: dt.datetime | str = DEFAULT_NOW, hours: int = 5
) -> DataFrame:
    """Raw change files within the staging lookback (dry run of staging)."""
    return M.recent_change_files(_listing(spark, root), now, hours)


def expired_staged_files(
    spark: SparkSession, root: str, now: dt.datetime | str = DEFAULT_NOW, hours: int = 200
) -> DataFrame:
    """Staged change files past the retention (dry run of expiry)."""
    return M.expired_staged_files(_listing(spark, root), now, hours)


# ---------------------------------------------------------------- audit


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, "put_attempts")


def _audit(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, "billing_audit")


def classify_put_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each logged update call labelled by its HTTP code."""
    return A.classify_put_outcomes(_attempts(spark, root))


def audit_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Audited orders per outcome and HTTP code."""
    return A.audit_outcome_summary(_audit(spark, root))


def put_runs_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tries, orders and outcomes of each write-back run."""
    return A.put_runs_summary(_attempts(spark, root))


def attempts_until_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Tries each order needed before the service accepted it."""
    return A.attempts_until_accepted(_attempts(spark, root))


def upsert_billing_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fold logged outcomes into the audit table and store it as a new whole version."""
    merged = A.upsert_audit(_audit(spark, root), A.latest_outcomes(_attempts(spark, root)))
    target = out or work_dir(spark, "billing_audit")
    return Store.write_table(merged, target)


def audit_retry_queue(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Candidate orders that still need an update."""
    return A.audit_retry_queue(ready_to_bill_candidates(spark, root, as_of, min_hours), _audit(spark, root))


def accepted_but_unflagged(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Candidate orders whose update was accepted but whose captured flag is still unset."""
    return A.accepted_but_unflagged(
        ready_to_bill_candidates(spark, root, as_of, min_hours), _audit(spark, root)
    )


def billing_backlog_by_day(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Candidate rows and orders per consignee departure day."""
    return A.billing_backlog_by_day(ready_to_bill_candidates(spark, root, as_of, min_hours))


# ---------------------------------------------------------------- capture quality


def change_log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows, tied versions and deleted entities per change log."""
    return Q.quality_report(T.read_change_logs(spark, root))


def version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose newest version is held by rows that disagree."""
    return T.union_logs(T.read_change_logs(spark, root), Q.version_conflicts).select(
        "table_name", "id", "transact_id", "variants"
    )


def duplicate_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Change rows captured more than once, with their number of copies."""
    return T.union_logs(T.read_change_logs(spark, root), Q.duplicate_rows)


def late_arriving_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change rows that landed after a newer version of the same entity."""
    listing = _listing(spark, root)
    return T.union_logs(T.read_change_logs(spark, root), lambda df: Q.late_arrivals(df, listing))


def departure_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Stops whose departure time changed across versions."""
    return Q.departure_revisions(_log(spark, root, "stop_changes"))


def top_changed_entities(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most frequently changed entities of each change log."""
    return Q.top_changed_entities(T.read_change_logs(spark, root), n)


def change_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct ids per log and UTC commit hour."""
    return T.union_logs(T.read_change_logs(spark, root), Q.hourly_volume)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions at which each order's status changed."""
    return Q.status_history(_log(spark, root, "order_changes"))


def quarantine_invalid_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store change rows with a missing key or version in a quarantine table and return it.

    The valid rows of each log pass on unchanged to a table under ``valid``; both together are exactly the input.
    """
    base = out or work_dir(spark, "quarantine")
    logs = T.read_change_logs(spark, root)
    for name, log in logs.items():
        Store.write_table(Q.split_invalid(log)[0], f"{base}/valid/{name}")
    return Store.write_table(T.union_logs(logs, lambda df: Q.split_invalid(df)[1]), f"{base}/invalid")


# ---------------------------------------------------------------- order service


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, "order_documents")


def fetch_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """The service document of every current order id (service stand-in: order_documents)."""
    orders = _log(spark, root, "order_changes")
    ids = orders.where(S.valid_versions(orders)).select(F.col("id").alias("order_id"))
    return W.lookup_documents(ids, _documents(spark, root))


def patch_ready_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each successfully fetched document with its top-level ready_to_bill set to true."""
    docs = _documents(spark, root).where(F.col("get_status") == 200)
    with repeated_members(spark):
        patched = docs.select("order_id", patch_json_flag("document").alias("document"))
    return patched.select("order_id", F.col("document").isNotNull().alias("valid"), "document")


def write_back_flags(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Send every valid fetched document, flagged, to the service; one outcome per order."""
    base = out or work_dir(spark, "write_back")
    docs = _documents(spark, root).where(F.col("get_status") == 200)
    with repeated_members(spark):
        records = docs.select("order_id", patch_json_flag("document").alias("document"), "put_status")
    records = records.where(F.col("document").isNotNull())
    outcomes = W.write_back(records, W.recorded_service("put_status"), f"{base}/outcomes")
    return outcomes.select("order_id", "http_status", "status")


def flag_orders_ready_to_bill(
    spark: SparkSession,
    root: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    min_hours: int = MIN_HOURS,
    out: str | None = None,
) -> DataFrame:
    """Flag each candidate order through the service; failed lookups go to an errors table."""
    base = out or work_dir(spark, "flag_orders")
    candidates = ready_to_bill_candidates(spark, root, as_of, min_hours)
    looked_up = _looked_up_candidates(candidates, _documents(spark, root))
    outcomes, _ = FL.flag_orders(
        looked_up, W.recorded_service("put_status"), f"{base}/outcomes", f"{base}/errors"
    )
    return outcomes


def _looked_up_candidates(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    ids = candidates.select("order_id").distinct()
    return W.lookup_documents(ids, documents).join(
        documents.select("order_id", "put_status"), "order_id", "left"
    )


# ---------------------------------------------------------------- staging, export, runs


def _staged_zone(spark: SparkSession, root: str) -> str:
    return shared_dir(spark, "staged", root)


def _stamp(now: dt.datetime | str) -> str:
    return TC.as_instant(now).strftime("%Y%m%dT%H%M%S")


def stage_recent_changes(
    spark: SparkSession, root: str, now: dt.datetime | str = DEFAULT_NOW, hours: int = 5,
    out: str | None = None,
) -> DataFrame:
    """Stage the rows of raw files modified within the lookback; report the files staged.

    ``out`` is the staged zone; by default it is the one that all runs over these tables share.
    """
    staged_root = out or _staged_zone(spark, root)
    report = ST.stage_recent(
        spark, T.read_change_logs(spark, root), _listing(spark, root), staged_root, now, hours
    )
    return Store.write_table(report, work_dir(spark, f"staging-report-{_stamp(now)}"))


def restage_missed_changes(
    spark: SparkSession, root: str, now: dt.datetime | str = DEFAULT_NOW, hours: int = 5, retention: int = 200,
    staged: str | None = None,
) -> DataFrame:
    """Stage the raw files that the lookback passed over or that were rewritten after staging; report them.

    Their rows take the place of rows staged from an older copy of the same file. A rerun adds nothing.
    """
    report = ST.restage_missed(spark, T.read_change_logs(spark, root), _listing(spark, root),
                               staged or _staged_zone(spark, root), now, hours, retention)
    return Store.write_table(report, work_dir(spark, f"restaging-report-{_stamp(now)}"))


def expire_staged_changes(
    spark: SparkSession, root: str, now: dt.datetime | str = DEFAULT_NOW, hours: int = 200,
    out: str | None = None, staged: str | None = None,
) -> DataFrame:
    """Drop staged files past the retention from the staged tables and the staged manifest; return what remains.

    ``staged`` is the staged zone; by default it is the one that all runs over these tables share. Later runs no longer
    see the expired rows. Writes the remaining manifest and the removed-file counts per table, one set per ``now``.
    """
    base = f"{out or work_dir(spark, 'expire')}/{_stamp(now)}"
    ST.renew_zone(spark, staged or _staged_zone(spark, root), now, hours)
    remaining, removed = ST.expire_staged(_listing(spark, root), now, hours)
    Store.write_once(removed, f"{base}/removed_counts")
    return Store.write_once(remaining, f"{base}/staged_manifest")


def export_candidates_csv(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS,
    out: str | None = None,
) -> DataFrame:
    """Export the candidates as CSV to a fresh location; return the rows read back."""
    base = out or work_dir(spark, "export")
    location = CSV.export_csv(ready_to_bill_candidates(spark, root, as_of, min_hours), f"{base}/candidates")
    Store.write_once(spark.createDataFrame([(location,)], "location string"), f"{base}/location")
    return CSV.read_csv_records(spark, location, schemas.CANDIDATES)


def read_candidate_records(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS,
    out: str | None = None,
) -> DataFrame:
    """Read an exported candidate CSV back by its header with the declared schema."""
    base = out or work_dir(spark, "export")
    location = f"{base}/candidates"
    CSV.export_csv(ready_to_bill_candidates(spark, root, as_of, min_hours), location)
    return CSV.read_csv_records(spark, location, schemas.CANDIDATES)


def billing_run(
    spark: SparkSession, root: str, now: dt.datetime | str = DEFAULT_NOW, min_hours: int = MIN_HOURS,
    out: str | None = None, staged: str | None = None,
) -> DataFrame:
    """One scheduled billing run; returns the audit table after it.

    ``staged`` is the staged zone; by default it is the one that all runs over these tables share.
    """
    documents = _documents(spark, root)
    result = RUN.run_billing(
        spark,
        T.read_change_logs(spark, root),
        _listing(spark, root),
        lambda ids: _looked_up_candidates(ids, documents),
        _audit(spark, root),
        W.recorded_service("put_status"),
        out or work_dir(spark, "billing_run"),
        staged or _staged_zone(spark, root),
        now,
        min_hours,
    )
    return result["audit"]


# ---------------------------------------------------------------- history and replays


def ready_to_bill_legacy(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = 96, n: int = 10
) -> DataFrame:
    """The earlier candidate query: no snapshots, shipper age, distinct rows, first ``n``."""
    return LEG.ready_to_bill_legacy(
        _log(spark, root, "order_changes"),
        _log(spark, root, "stop_changes"),
        _log(spark, root, "movement_order_changes"),
        _log(spark, root, "movement_changes"),
        as_of,
        min_hours,
        n,
    )


def daily_billable_backfill(
    spark: SparkSession,
    root: str,
    first_day: dt.date | str = dt.date(2026, 9, 2),
    last_day: dt.date | str = DEFAULT_AS_OF,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Candidate counts as the selection would have run at each midnight of the range."""
    return BF.daily_billable_backfill(
        spark,
        _log(spark, root, "order_changes"),
        _log(spark, root, "stop_changes"),
        _log(spark, root, "movement_order_changes"),
        _log(spark, root, "movement_changes"),
        first_day,
        last_day,
        min_hours,
    )


def merge_order_changes_into_snapshot(
    spark: SparkSession,
    root: str,
    cut: dt.datetime | str = dt.datetime(2026, 11, 24, tzinfo=dt.timezone.utc),
    out: str | None = None,
) -> DataFrame:
    """Build the order snapshot from rows before ``cut``, then merge the rows from ``cut`` on."""
    store_root = out or work_dir(spark, "order_snapshot")
    orders = _log(spark, root, "order_changes")
    cut_col = instant_lit(cut)
    SNAP.add(spark, store_root, orders.where(F.col("commit_ts") < cut_col), "initial")
    batch_id = f"commit_ts>={TC.as_instant(cut).isoformat()}"
    return SNAP.merge(spark, store_root, orders.where(F.col("commit_ts") >= cut_col), batch_id)


def order_snapshot_bucketed_merge(
    spark: SparkSession,
    root: str,
    first_day: dt.date | str = dt.date(2026, 11, 24),
    last_day: dt.date | str | None = None,
    buckets: int = BUCKETS.BUCKETS,
    out: str | None = None,
) -> DataFrame:
    """The order snapshot stored in buckets by id and merged day by day; each day rewrites only the buckets it touches."""
    path = out or work_dir(spark, "order_buckets")
    return BUCKETS.merge_days(_log(spark, root, "order_changes"), path, first_day, last_day, buckets)


def build_change_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every log with the period in which each row was current; return the periods of all four.

    The tables are under ``out``, one per log; ``operators.history.rows_at`` reads the state of any moment from them.
    """
    base = out or work_dir(spark, "history")
    stored = {
        name: Store.write_table(H.with_validity(log), f"{base}/{name}") for name, log in T.read_change_logs(spark, root).items()
    }
    return T.union_logs(stored, lambda history: history.select("id", "transact_id", "source_file", "valid_from", "valid_to"))


def staged_retention_coverage(
    spark: SparkSession, root: str, now: dt.datetime | str = DEFAULT_NOW, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Billable orders that a selection over staged files misses or wrongly picks, per length of retention."""
    logs = T.read_change_logs(spark, root)
    return RET.retention_coverage(*logs.values(), _listing(spark, root), now, min_hours=min_hours)


def candidate_changes_between_runs(
    spark: SparkSession, root: str, from_date: dt.date | str = dt.date(2026, 11, 24), to_date: dt.date | str = DEFAULT_AS_OF,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Orders that are billable on one of two days only, with the tests they pass on the other."""
    logs = T.read_change_logs(spark, root)
    return RC.candidate_changes(*logs.values(), from_date, to_date, work_dir(spark, "changed_orders"), min_hours)


def document_state_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose service document disagrees with the captured state on charge or stops."""
    return D.state_conflicts(_documents(spark, root), _log(spark, root, "order_changes"))


def unbilled_revenue_by_customer(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Orders, revenue and oldest departure waiting to be invoiced, per customer."""
    return D.unbilled_revenue(ready_to_bill_candidates(spark, root, as_of, min_hours),
                              _log(spark, root, "order_changes"), _documents(spark, root))


def double_entered_orders(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Billable orders that look like a shipment entered twice, each with its closest twin."""
    snap = _snapshots(spark, root)
    return double_entries(RTB.ready_to_bill_from_snapshots(snap, as_of, min_hours), snap.orders, snap.stops, _documents(spark, root))


def build_invoice_packets(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS, out: str | None = None
) -> DataFrame:
    """One complete record per billable order, written as JSON for the invoicing system and read back."""
    snap = _snapshots(spark, root)
    packets = INV.invoice_packets(
        RTB.ready_to_bill_from_snapshots(snap, as_of, min_hours), snap, _documents(spark, root))
    path = out or work_dir(spark, "invoice_packets")
    packets.write.mode("errorifexists").options(**INV.JSON_OPTIONS).json(path)
    return spark.read.schema(packets.schema).options(**INV.JSON_OPTIONS).json(path)


def candidate_charge_in_lane(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Where the charge of each billable order stands among delivered orders of its lane."""
    snap = _snapshots(spark, root)
    return INV.charges_in_lanes(RTB.ready_to_bill_from_snapshots(snap, as_of, min_hours), snap, as_of, min_hours)


def archive_settled_orders(
    spark: SparkSession, root: str, now: dt.datetime | str = DEFAULT_NOW, hours: int = 200, out: str | None = None
) -> DataFrame:
    """Split every log into archived rows of settled orders and remaining rows; return the archived entities."""
    return AR.archive_settled(T.read_change_logs(spark, root), out or work_dir(spark, "archive"), now, hours)


def billing_delay_by_week(spark: SparkSession, root: str) -> DataFrame:
    """How long delivered orders wait until they are flagged ready to bill, per week of delivery."""
    return H.billing_delays(_log(spark, root, "order_changes"))


def stop_dwell_hours(spark: SparkSession, root: str) -> DataFrame:
    """Current stops per stop type and whole hours between arrival and departure."""
    return H.dwell_hours(_log(spark, root, "stop_changes"))


# ---------------------------------------------------------------- sketches


def approx_distinct_keys_per_table(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct entities per change log."""
    return SK.approx_distinct_ids(T.read_change_logs(spark, root))


def approx_file_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of the delay from commit to file landing, per change log."""
    return SK.file_lag_quantiles(T.read_change_logs(spark, root), _listing(spark, root))


def approx_consignee_age_quantiles(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Quantiles of hours since consignee departure over current orders."""
    return SK.value_quantiles(consignee_departure_hours(spark, root, as_of), "date_diff_hrs")


# ---------------------------------------------------------------- streaming


def _table_sources(root: str, tables) -> dict[str, tuple[str, str]]:
    """Each table read as a stream of its own file(s) in the table folder."""
    return {t: (root, STS.table_glob(t)) for t in tables}


def stream_ingest_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the four logs as file streams into staged tables; rows per log and source file."""
    base = out or work_dir(spark, "stream_ingest")
    ING.ingest_changes(
        spark, _table_sources(root, schemas.CHANGE_LOGS), f"{base}/staged", f"{base}/checkpoints"
    )
    return ING.rows_per_source_file(ING.read_ingested(spark, f"{base}/staged"))


def stream_dedupe_order_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order change rows streamed into a staged table with exact repeats dropped."""
    base = out or work_dir(spark, "stream_dedupe")
    ING.dedupe_changes(
        spark, root, STS.table_glob("order_changes"), "order_changes",
        f"{base}/staged", f"{base}/checkpoint",
    )
    return spark.read.schema(schemas.ORDER_CHANGES).parquet(f"{base}/staged")


def stream_current_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current order snapshot maintained from the order change stream."""
    base = out or work_dir(spark, "stream_orders")
    stream = STS.change_stream(spark, root, "order_changes", STS.table_glob("order_changes"))
    return MT.maintain_snapshot(spark, stream, f"{base}/snapshot", f"{base}/checkpoint", "stream_current_orders")


def stream_ready_to_bill(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS,
    out: str | None = None,
) -> DataFrame:
    """Candidates kept fresh from the four change streams."""
    base = out or work_dir(spark, "stream_candidates")
    streams = MT.log_streams(spark, _table_sources(root, schemas.CHANGE_LOGS))
    return MT.maintain_candidates(spark, streams, f"{base}/state", f"{base}/checkpoint", as_of, min_hours)


def stream_change_counts_by_hour(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live hourly change counts per log, late rows included."""
    base = out or work_dir(spark, "stream_counts")
    streams = MT.log_streams(spark, _table_sources(root, schemas.CHANGE_LOGS))
    return MT.hourly_counts(spark, streams, f"{base}/counts", f"{base}/checkpoint")


def stream_hourly_counts_bounded_state(
    spark: SparkSession, root: str, lateness_hours: int = 6, out: str | None = None
) -> DataFrame:
    """Hourly change counts with bounded state: rows beyond the lateness allowance are dropped."""
    base = out or work_dir(spark, "stream_bounded_counts")
    streams = MT.log_streams(spark, _table_sources(root, schemas.CHANGE_LOGS))
    return MT.bounded_hourly_counts(spark, streams, f"{base}/counts", f"{base}/checkpoint", lateness_hours)


def stream_audit_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The audit table with write-back outcomes applied as they are logged."""
    base = out or work_dir(spark, "stream_audit")
    attempts = STS.change_stream(spark, root, "put_attempts", STS.table_glob("put_attempts"))
    return MT.maintain_audit(spark, _audit(spark, root), attempts, f"{base}/audit", f"{base}/checkpoint")


# ---------------------------------------------------------------- consolidation and risk


def movement_consolidation_groups(spark: SparkSession, root: str) -> DataFrame:
    """Orders grouped by movements they share, directly or through chains of links."""
    return G.consolidation_groups(latest_movement_links(spark, root))


def rejection_risk_model(
    spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Rejection risk of each candidate order, learned from past write-back answers."""
    return RISK.score_candidates(
        ready_to_bill_candidates(spark, root, as_of, min_hours),
        _attempts(spark, root),
        _documents(spark, root),
        _log(spark, root, "order_changes"),
        as_of,
    )
