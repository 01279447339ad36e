"""Every job that has a reference SQL statement must return the same bag of rows.

Runs over the two smaller sample scales and over the odd-rows copy, which holds
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from billwright import jobs
from billwright.operators import audit, billing, quality, relations, snapshot, writeback
from billwright.sources import manifest, tables
from oracle import assert_same_bag

CASES = {
    "ready_to_bill_candidates": (jobs.ready_to_bill_candidates, "SELECT * FROM candidates"),
    "latest_orders": (jobs.latest_orders, snapshot.LATEST_ORDERS_SQL),
    "latest_stops": (jobs.latest_stops, snapshot.LATEST_STOPS_SQL),
    "latest_movement_links": (jobs.latest_movement_links, snapshot.LATEST_MOVEMENT_LINKS_SQL),
    "latest_movements": (jobs.latest_movements, snapshot.LATEST_MOVEMENTS_SQL),
    "orders_as_of": (jobs.orders_as_of, snapshot.ORDERS_AS_OF_SQL),
    "max_version_per_key": (jobs.max_version_per_key, snapshot.MAX_VERSION_PER_KEY_SQL),
    "billable_orders": (jobs.billable_orders, billing.BILLABLE_ORDERS_SQL),
    "delivered_movements": (jobs.delivered_movements, billing.DELIVERED_MOVEMENTS_SQL),
    "moves_per_order": (jobs.moves_per_order, billing.MOVES_PER_ORDER_SQL),
    "single_move_orders": (jobs.single_move_orders, billing.SINGLE_MOVE_ORDERS_SQL),
    "moves_per_order_outer": (jobs.moves_per_order_outer, billing.MOVES_PER_ORDER_OUTER_SQL),
    "multi_move_orders": (jobs.multi_move_orders, relations.MULTI_MOVE_ORDERS_SQL),
    "consignee_departure_hours": (jobs.consignee_departure_hours, relations.CONSIGNEE_DEPARTURE_HOURS_SQL),
    "aged_consignee_orders": (jobs.aged_consignee_orders, relations.AGED_CONSIGNEE_ORDERS_SQL),
    "order_stop_pairs": (jobs.order_stop_pairs, relations.ORDER_STOP_PAIRS_SQL),
    "order_movements": (jobs.order_movements, relations.ORDER_MOVEMENTS_SQL),
    "enrich_orders_outer": (jobs.enrich_orders_outer, relations.ENRICH_ORDERS_OUTER_SQL),
    "billing_checks": (jobs.billing_checks, relations.BILLING_CHECKS_SQL),
    "orphan_references": (jobs.orphan_references, relations.ORPHAN_REFERENCES_SQL),
    "scan_change_logs": (jobs.scan_change_logs, tables.SCAN_CHANGE_LOGS_SQL),
    "list_change_files": (jobs.list_change_files, manifest.LIST_CHANGE_FILES_SQL),
    "derive_file_paths": (jobs.derive_file_paths, manifest.DERIVE_FILE_PATHS_SQL),
    "recent_change_files": (jobs.recent_change_files, manifest.RECENT_CHANGE_FILES_SQL),
    "expired_staged_files": (jobs.expired_staged_files, manifest.EXPIRED_STAGED_FILES_SQL),
    "classify_put_outcomes": (jobs.classify_put_outcomes, audit.CLASSIFY_PUT_OUTCOMES_SQL),
    "audit_outcome_summary": (jobs.audit_outcome_summary, audit.AUDIT_OUTCOME_SUMMARY_SQL),
    "put_runs_summary": (jobs.put_runs_summary, audit.PUT_RUNS_SUMMARY_SQL),
    "attempts_until_accepted": (jobs.attempts_until_accepted, audit.ATTEMPTS_UNTIL_ACCEPTED_SQL),
    "upsert_billing_audit": (jobs.upsert_billing_audit, audit.UPSERT_BILLING_AUDIT_SQL),
    "audit_retry_queue": (jobs.audit_retry_queue, audit.AUDIT_RETRY_QUEUE_SQL),
    "accepted_but_unflagged": (jobs.accepted_but_unflagged, audit.ACCEPTED_BUT_UNFLAGGED_SQL),
    "billing_backlog_by_day": (jobs.billing_backlog_by_day, audit.BILLING_BACKLOG_BY_DAY_SQL),
    "change_log_quality_report": (jobs.change_log_quality_report, quality.CHANGE_LOG_QUALITY_REPORT_SQL),
    "version_conflicts": (jobs.version_conflicts, quality.VERSION_CONFLICTS_SQL),
    "duplicate_change_rows": (jobs.duplicate_change_rows, quality.DUPLICATE_CHANGE_ROWS_SQL),
    "late_arriving_changes": (jobs.late_arriving_changes, quality.LATE_ARRIVING_CHANGES_SQL),
    "departure_revisions": (jobs.departure_revisions, quality.DEPARTURE_REVISIONS_SQL),
    "top_changed_entities": (jobs.top_changed_entities, quality.TOP_CHANGED_ENTITIES_SQL),
    "change_volume_by_hour": (jobs.change_volume_by_hour, quality.CHANGE_VOLUME_BY_HOUR_SQL),
    "order_status_history": (jobs.order_status_history, quality.ORDER_STATUS_HISTORY_SQL),
    "quarantine_invalid_changes": (jobs.quarantine_invalid_changes, quality.QUARANTINE_INVALID_CHANGES_SQL),
    "fetch_order_documents": (jobs.fetch_order_documents, writeback.FETCH_ORDER_DOCUMENTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, roots, name, scale):
    job, sql = CASES[name]
    root = roots[scale]
    assert_same_bag(job(spark, root), root, sql)
