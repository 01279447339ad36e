"""One scheduled billing run, as a single Spark application.

1. Stage the change files that landed within the lookback.
2. Select the ready-to-bill candidates over the full change logs.
3. Export them as CSV and record the location.
4. Flag each distinct candidate order through the order service (errors table).
5. Fold every non-error outcome into the audit table, written as a new version.

Staged rows go to ``staged_dir``, which all runs share. Every other output goes to
the run folder ``run_dir``; rerunning with the same folder reuses the stored
outcomes instead of staging or calling the service again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright import schemas
from billwright.functions.timecols import as_date, as_instant
from billwright.operators.audit import ERROR, upsert_audit
from billwright.operators.writeback import OrderService
from billwright.plans import flagging, staging
from billwright.plans.ready_to_bill import ready_to_bill
from billwright.sources import csv_export, store


def run_billing(
    spark: SparkSession,
    logs: dict[str, DataFrame],
    listing: DataFrame,
    looked_up: Callable[[DataFrame], DataFrame],
    audit: DataFrame,
    client_factory: Callable[[], OrderService],
    run_dir: str,
    staged_dir: str,
    now: dt.datetime | str,
    min_hours: int = 48,
    lookback_hours: int = 5,
) -> dict[str, DataFrame | str]:
    """Run every step; returns the audit table and the run's other outputs.

    ``looked_up`` maps the distinct candidate order ids to their service lookup
    (``order_id``, ``get_status``, ``document`` and any columns the client reads).
    """
    base = run_dir.rstrip("/")
    as_of = as_date(as_instant(now))
    if not store.done(spark, f"{base}/staged_files"):
        report = staging.stage_recent(spark, logs, listing, staged_dir, now, lookback_hours)
        store.write_once(report, f"{base}/staged_files")
    staged_report = store.read_once(spark, f"{base}/staged_files")
    candidates = ready_to_bill(
        logs["order_changes"], logs["stop_changes"], logs["movement_order_changes"],
        logs["movement_changes"], as_of, min_hours,
    )
    export_path = store.once(
        spark, f"{base}/candidates_csv", lambda location: csv_export.export_csv(candidates, location)
    )
    exported = csv_export.read_csv_records(spark, export_path, schemas.CANDIDATES)
    store.write_once(
        spark.createDataFrame([(export_path,)], "location string"), f"{base}/export_location"
    )
    ids = exported.select("order_id").distinct()
    outcomes, errors = flagging.flag_orders(
        looked_up(ids), client_factory, f"{base}/outcomes", f"{base}/errors"
    )
    updates = outcomes.where(F.col("status") != ERROR).select(
        "order_id", F.col("http_status").alias("ready_to_bill"), "status"
    )
    new_audit = store.write_once(upsert_audit(audit, updates), f"{base}/billing_audit")
    counts = store.write_once(flagging.outcome_counts(outcomes), f"{base}/outcome_counts")
    return {
        "audit": new_audit,
        "outcomes": outcomes,
        "errors": errors,
        "counts": counts,
        "staged_files": staged_report,
        "export_location": export_path,
    }


# Reference statement of the audit table after one run, for DuckDB over the
# tables as views (clock 2026-12-01 00:00 UTC). A document counts as sendable
# when, trimmed, it is a JSON object.
def billing_run_sql(candidates_sql: str) -> str:
    return f"""
WITH c AS (SELECT DISTINCT order_id FROM ({candidates_sql})),
d AS (
  SELECT c.order_id, od.get_status, regexp_replace(od.document, '^\\s+|\\s+$', '', 'g') AS doc,
         od.put_status
  FROM c LEFT JOIN order_documents od ON od.order_id = c.order_id
),
sent AS (
  SELECT order_id, put_status FROM d
  WHERE get_status = 200 AND json_valid(doc) AND json_type(doc) = 'OBJECT' AND put_status IS NOT NULL
)
SELECT order_id, ready_to_bill, status FROM billing_audit
WHERE order_id NOT IN (SELECT order_id FROM sent)
UNION ALL
SELECT order_id, put_status AS ready_to_bill,
       CASE WHEN put_status = 200 THEN 'Accepted' ELSE 'Rejected' END AS status
FROM sent
"""


BILLING_RUN_SQL = billing_run_sql("SELECT * FROM candidates")
