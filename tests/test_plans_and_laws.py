"""Physical-plan checks and algebraic laws of the snapshot and audit steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from billwright import jobs, schemas
from billwright.operators import audit, snapshot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_selection_plan_is_partially_limited_and_stays_in_the_jvm(spark, roots):
    plan = _plan(jobs.ready_to_bill_candidates(spark, roots["sf0.01"]))
    assert "WindowGroupLimit" in plan
    for python_or_cross in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert python_or_cross not in plan


def test_scans_push_filters_and_prune_columns(spark, roots):
    df = jobs.ready_to_bill_candidates(spark, roots["sf0.01"])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(transact_id), IsNotNull(id)]" in text
    # The stop scan reads only what the selection needs, not the location columns.
    assert "location_name" not in text


def test_snapshot_laws(spark, roots):
    log = jobs._log(spark, roots["odd"], "order_changes")
    once = snapshot.latest_rows(log)
    twice = snapshot.latest_rows(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    shuffled = snapshot.latest_rows(log.orderBy(F.rand(7)))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
    older = log.where(F.col("transact_id").isNotNull()).withColumn("transact_id", F.col("transact_id") - 1)
    padded = snapshot.latest_rows(log.unionByName(older))
    assert once.exceptAll(padded).count() == 0 and padded.exceptAll(once).count() == 0


def test_merge_of_split_log_equals_whole_snapshot(spark, roots):
    log = jobs._log(spark, roots["odd"], "order_changes")
    cut = F.lit("2026-10-15 00:00:00").cast("timestamp")
    merged = snapshot.merge_latest(
        snapshot.latest_rows(log.where(F.col("commit_ts") < cut)), log.where(F.col("commit_ts") >= cut)
    )
    whole = snapshot.latest_rows(log)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_audit_upsert_is_idempotent_and_keyed(spark, roots):
    root = roots["odd"]
    existing = spark.read.schema(schemas.BILLING_AUDIT).parquet(f"{root}/billing_audit.parquet")
    attempts = spark.read.schema(schemas.PUT_ATTEMPTS).parquet(f"{root}/put_attempts.parquet")
    once = audit.upsert_audit(existing, audit.latest_outcomes(attempts))
    twice = audit.upsert_audit(once, audit.latest_outcomes(attempts))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == once.select("order_id").distinct().count()


def test_rejected_then_accepted_leaves_one_accepted_row(spark):
    # Made-up audit and call log for the test.
    existing = spark.createDataFrame([("O1", 400, "Rejected")], schemas.BILLING_AUDIT)
    calls = spark.createDataFrame(
        [(1, 1, "O1", "2026-11-01 00:00:00", 400), (2, 2, "O1", "2026-11-01 02:00:00", 200)],
        "attempt_id long, run_id long, order_id string, t string, http_status int",
    ).select("attempt_id", "run_id", "order_id", F.col("t").cast("timestamp").alias("attempted_at"), "http_status")
    rows = audit.upsert_audit(existing, audit.latest_outcomes(calls)).collect()
    assert [tuple(r) for r in rows] == [("O1", 200, "Accepted")]


def test_classify_outcome_codes(spark):
    df = spark.createDataFrame([(200,), (201,), (400,), (500,), (None,)], "code int")
    got = [r[0] for r in df.select(audit.classify_outcome("code", "Error")).collect()]
    assert got == ["Accepted", "Rejected", "Rejected", "Rejected", "Error"]


def test_ready_checks_name_exactly_the_candidate_orders(spark, roots):
    for scale in ("sf0.01", "odd"):
        root = roots[scale]
        ready = jobs.billing_checks(spark, root).where("ready").select("order_id").distinct()
        candidates = jobs.ready_to_bill_candidates(spark, root).select("order_id").distinct()
        assert ready.exceptAll(candidates).count() == 0, scale
        assert candidates.exceptAll(ready).count() == 0, scale
