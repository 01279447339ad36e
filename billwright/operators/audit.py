"""Write-back outcomes and the billing audit table.

The audit table keeps one row per order: the HTTP code of the latest update
(stored in ``ready_to_bill``, as the audit store has always done) and its
outcome, ``Accepted`` for exactly 200 and ``Rejected`` for anything else.
``put_attempts`` logs every update call; rows with the same ``attempt_id`` are
copies of one call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.functions.timecols import utc_date

ACCEPTED = "Accepted"
REJECTED = "Rejected"
ERROR = "Error"


def classify_outcome(code: Column | str, no_answer: str | None = None) -> Column:
    """``Accepted`` for exactly 200, ``Rejected`` for any other code, ``no_answer`` for NULL."""
    c = F.col(code) if isinstance(code, str) else code
    missing = F.lit(no_answer) if no_answer is not None else F.lit(None).cast("string")
    return F.when(c.isNull(), missing).when(c == 200, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per update call (logged copies share an ``attempt_id``)."""
    return attempts.dropDuplicates(["attempt_id"])


def classify_put_outcomes(attempts: DataFrame) -> DataFrame:
    return distinct_attempts(attempts).select(
        "attempt_id", "order_id", "http_status", classify_outcome("http_status").alias("outcome")
    )


def audit_outcome_summary(audit: DataFrame) -> DataFrame:
    """Audited orders per (status, code); NULLs form their own groups."""
    return audit.groupBy("status", F.col("ready_to_bill").alias("code")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def put_runs_summary(attempts: DataFrame) -> DataFrame:
    """Per write-back run: tries, distinct orders, outcomes and time span."""
    code = F.col("http_status")
    return distinct_attempts(attempts).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("order_id").alias("orders"),
        _count_if(code == 200).alias("accepted"),
        _count_if(code.isNotNull() & (code != 200)).alias("rejected"),
        _count_if(code.isNull()).alias("no_answer"),
        F.min("attempted_at").alias("first_attempt"),
        F.max("attempted_at").alias("last_attempt"),
    )


def attempts_until_accepted(attempts: DataFrame) -> DataFrame:
    """Per order: tries, first try, first acceptance and tries made before it.

    The first acceptance per order is a pre-aggregated one-row-per-order table;
    joining it back and aggregating again reuse one hash partitioning on the
    order id, so the attempts are shuffled once.
    """
    calls = distinct_attempts(attempts)
    accepted = calls.groupBy("order_id").agg(
        F.min(F.when(F.col("http_status") == 200, F.col("attempted_at"))).alias("accepted_at")
    )
    return (
        calls.join(accepted, "order_id")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.min("attempted_at").alias("first_attempt"),
            F.first("accepted_at").alias("accepted_at"),
            _count_if(F.col("attempted_at") < F.col("accepted_at")).alias("_before"),
        )
        .select(
            "order_id",
            "attempts",
            "first_attempt",
            "accepted_at",
            F.when(F.col("accepted_at").isNotNull(), F.col("_before")).alias("tries_before_accept"),
        )
    )


def latest_outcomes(attempts: DataFrame) -> DataFrame:
    """Per order, the newest answered attempt (by time, then larger attempt id) as an audit row.

    A ``max`` over a struct is an ordinary aggregate, so it combines map-side:
    an order with a huge retry history costs one row per map task.
    """
    answered = distinct_attempts(attempts).where(F.col("http_status").isNotNull())
    newest = answered.groupBy("order_id").agg(
        F.max(F.struct("attempted_at", "attempt_id", "http_status")).alias("_latest")
    )
    return newest.select(
        "order_id",
        F.col("_latest.http_status").alias("ready_to_bill"),
        classify_outcome(F.col("_latest.http_status")).alias("status"),
        F.col("_latest.attempted_at").alias("attempted_at"),
        F.col("_latest.attempt_id").alias("attempt_id"),
    )


def upsert_audit(existing: DataFrame, outcomes: DataFrame, key: str = "order_id") -> DataFrame:
    """Insert or wholly replace the audit row of each order that has a new outcome."""
    new = outcomes.select(key, "ready_to_bill", "status")
    kept = existing.select(key, "ready_to_bill", "status").join(new.select(key), key, "left_anti")
    return kept.unionByName(new)


def audit_retry_queue(candidates: DataFrame, audit: DataFrame) -> DataFrame:
    """Candidate orders without an audit row or whose last update was not accepted."""
    ids = candidates.select("order_id").distinct()
    return (
        ids.join(audit.select("order_id", "status", "ready_to_bill"), "order_id", "left")
        .where(~F.coalesce(F.col("status") == ACCEPTED, F.lit(False)))
        .select(
            "order_id",
            F.col("status").alias("last_status"),
            F.col("ready_to_bill").alias("last_code"),
        )
    )


def accepted_but_unflagged(candidates: DataFrame, audit: DataFrame) -> DataFrame:
    """Candidate orders (still unflagged in the captured state) whose update was accepted."""
    ids = candidates.select("order_id").distinct()
    return ids.join(
        audit.where(F.col("status") == ACCEPTED).select("order_id", F.col("ready_to_bill").alias("code")),
        "order_id",
    )


def billing_backlog_by_day(candidates: DataFrame) -> DataFrame:
    """Candidate rows and distinct orders per UTC day of the consignee departure."""
    return candidates.groupBy(utc_date("actual_departure").alias("departure_day")).agg(
        F.count(F.lit(1)).alias("candidate_rows"),
        F.count_distinct("order_id").alias("orders"),
    )


# ---------------------------------------------------------------- reference SQL

_DISTINCT_ATTEMPTS = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY attempt_id) AS rn "
    "FROM put_attempts) WHERE rn = 1)"
)

CLASSIFY_PUT_OUTCOMES_SQL = f"""
SELECT attempt_id, order_id, http_status,
       CASE WHEN http_status IS NULL THEN NULL WHEN http_status = 200 THEN 'Accepted'
            ELSE 'Rejected' END AS outcome
FROM {_DISTINCT_ATTEMPTS}
"""

AUDIT_OUTCOME_SUMMARY_SQL = """
SELECT status, ready_to_bill AS code, count(*) AS orders FROM billing_audit GROUP BY status, ready_to_bill
"""

PUT_RUNS_SUMMARY_SQL = f"""
SELECT run_id, count(*) AS attempts, count(DISTINCT order_id) AS orders,
       count(*) FILTER (WHERE http_status = 200) AS accepted,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS rejected,
       count(*) FILTER (WHERE http_status IS NULL) AS no_answer,
       min(attempted_at) AS first_attempt, max(attempted_at) AS last_attempt
FROM {_DISTINCT_ATTEMPTS} GROUP BY run_id
"""

ATTEMPTS_UNTIL_ACCEPTED_SQL = f"""
WITH a AS {_DISTINCT_ATTEMPTS},
acc AS (SELECT order_id, min(attempted_at) FILTER (WHERE http_status = 200) AS accepted_at
        FROM a GROUP BY order_id)
SELECT a.order_id, count(*) AS attempts, min(a.attempted_at) AS first_attempt,
       any_value(acc.accepted_at) AS accepted_at,
       CASE WHEN any_value(acc.accepted_at) IS NOT NULL
            THEN count(*) FILTER (WHERE a.attempted_at < acc.accepted_at) END AS tries_before_accept
FROM a JOIN acc USING (order_id) GROUP BY a.order_id
"""

UPSERT_BILLING_AUDIT_SQL = f"""
WITH n AS (
  SELECT order_id, http_status FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY attempted_at DESC, attempt_id DESC) AS r
    FROM {_DISTINCT_ATTEMPTS} WHERE http_status IS NOT NULL) WHERE r = 1
)
SELECT order_id, ready_to_bill, status FROM billing_audit
WHERE order_id NOT IN (SELECT order_id FROM n)
UNION ALL
SELECT order_id, http_status AS ready_to_bill,
       CASE WHEN http_status = 200 THEN 'Accepted' ELSE 'Rejected' END AS status FROM n
"""


def retry_queue_sql(candidates_sql: str) -> str:
    return f"""
SELECT c.order_id, a.status AS last_status, a.ready_to_bill AS last_code
FROM (SELECT DISTINCT order_id FROM ({candidates_sql})) c
LEFT JOIN billing_audit a ON a.order_id = c.order_id
WHERE a.order_id IS NULL OR a.status IS DISTINCT FROM 'Accepted'
"""


def accepted_but_unflagged_sql(candidates_sql: str) -> str:
    return f"""
SELECT c.order_id, a.ready_to_bill AS code
FROM (SELECT DISTINCT order_id FROM ({candidates_sql})) c
JOIN billing_audit a ON a.order_id = c.order_id WHERE a.status = 'Accepted'
"""


def backlog_by_day_sql(candidates_sql: str) -> str:
    return f"""
SELECT CAST(actual_departure AS DATE) AS departure_day, count(*) AS candidate_rows,
       count(DISTINCT order_id) AS orders
FROM ({candidates_sql}) GROUP BY CAST(actual_departure AS DATE)
"""


# These read the selected orders from a view called candidates.
AUDIT_RETRY_QUEUE_SQL = retry_queue_sql("SELECT * FROM candidates")
ACCEPTED_BUT_UNFLAGGED_SQL = accepted_but_unflagged_sql("SELECT * FROM candidates")
BILLING_BACKLOG_BY_DAY_SQL = backlog_by_day_sql("SELECT * FROM candidates")
