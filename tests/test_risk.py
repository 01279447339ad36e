"""Rejection risk model: held-out quality on a time split, and scoring of the candidates."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from billwright import jobs
from billwright.operators import risk


def test_held_out_ranking_beats_chance(spark, roots):
    root = roots["sf0.01"]
    examples = risk.training_set(
        jobs._attempts(spark, root), jobs._documents(spark, root), jobs._log(spark, root, "order_changes")
    )
    split = F.lit("2026-11-10 00:00:00").cast("timestamp")
    train, test = examples.where(F.col("attempted_at") < split), examples.where(F.col("attempted_at") >= split)
    assert train.count() > 0 and test.count() > 0
    model = risk.fit(train)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="rejected").evaluate(
        risk.risk_of(model, test)
    )
    assert auc > 0.5


def test_history_features_use_only_earlier_calls(spark):
    # Made-up call log for the test: one order rejected twice, then accepted.
    rows = [(1, 1, "A", "2026-11-01 00:00:00", 400), (2, 1, "A", "2026-11-01 02:00:00", 500),
            (2, 1, "A", "2026-11-01 02:00:00", 500), (3, 2, "A", "2026-11-02 00:00:00", 200)]
    attempts = spark.createDataFrame(rows, "attempt_id long, run_id long, order_id string, t string, http_status int")
    attempts = attempts.select("attempt_id", "run_id", "order_id", F.col("t").cast("timestamp").alias("attempted_at"), "http_status")
    got = [(r.prior_attempts, r.prior_rejections, r.last_rejected, r.rejected)
           for r in risk.attempt_examples(attempts).orderBy("attempted_at").collect()]
    assert got == [(0.0, 0.0, 0.0, 1.0), (1.0, 1.0, 1.0, 1.0), (2.0, 2.0, 1.0, 0.0)]


def test_features_are_those_of_the_moment_of_the_call(spark):
    # Made-up calls and order versions: one version comes after the first call, one after the scoring time.
    calls = spark.sql("""SELECT * FROM VALUES (1L, 'A', TIMESTAMP '2026-11-01 00:00:00Z', 400),
        (2L, 'A', TIMESTAMP '2026-11-03 00:00:00Z', 200) AS t(attempt_id, order_id, attempted_at, http_status)""")
    orders = spark.sql("""SELECT * FROM VALUES ('A', 1L, TIMESTAMP '2026-10-01 00:00:00Z', 'T', 10.0),
        ('A', 2L, TIMESTAMP '2026-11-02 00:00:00Z', 'L', 20.0), ('A', 3L, TIMESTAMP '2026-11-20 00:00:00Z', 'T', 30.0)
        AS t(id, transact_id, commit_ts, order_mode, total_charge)""")
    got = {r.attempted_at.day: (r.charge, r.versions) for r in risk.order_features(calls, orders).collect()}
    assert got == {1: (10.0, 1.0), 3: (20.0, 2.0)}
    ids = spark.createDataFrame([("A",), ("B",)], "order_id string")
    now = F.lit("2026-11-04 12:00:00Z").cast("timestamp")
    rows = {r.order_id: r for r in risk.history_at(ids, calls, now).collect()}
    assert (rows["A"].prior_attempts, rows["A"].last_rejected, rows["A"].hours_since_last) == (2.0, 0.0, 36.0)
    assert (rows["B"].prior_attempts, rows["B"].hours_since_last) == (0.0, 0.0)


def test_scores_every_candidate_once(spark, roots):
    root = roots["sf0.001"]
    scored = jobs.rejection_risk_model(spark, root)
    candidates = jobs.ready_to_bill_candidates(spark, root).select("order_id").distinct()
    assert scored.count() == candidates.count() == scored.select("order_id").distinct().count()
    assert scored.where((F.col("rejection_risk") < 0) | (F.col("rejection_risk") > 1)).count() == 0
