"""Rejection risk: which orders the order service is likely to reject on update.

Every answered update call in ``put_attempts`` is a training example, labelled
rejected when its HTTP code is not 200. Features describe what was known when
the call was made: the order's earlier calls (how many, how many rejected,
whether the last one was rejected), the service document (size, whether it is a
JSON object, how its ready_to_bill member is typed) and the order's captured
state at that time (mode, charge, number of versions committed before the call).
A logistic regression from Spark ML is trained on the executors. A candidate is
scored as if it were called at the given moment. Service documents have no
history, so their features are those of today.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwright.functions.json_patch import json_object
from billwright.functions.timecols import as_date, instant_lit
from billwright.operators.audit import distinct_attempts
from billwright.operators.snapshot import valid_versions

HISTORY_FEATURES = ["prior_attempts", "prior_rejections", "last_rejected", "hours_since_last"]
DOCUMENT_FEATURES = ["doc_chars", "doc_is_object", "flag_absent", "flag_is_bool", "doc_found"]
ORDER_FEATURES = ["mode_truckload", "charge", "charge_positive", "versions"]
FEATURES = HISTORY_FEATURES + DOCUMENT_FEATURES + ORDER_FEATURES


def _double(c):
    return F.coalesce(c.cast("double"), F.lit(0.0))


def document_features(documents: DataFrame) -> DataFrame:
    members = json_object("document")
    flag = F.element_at(members, F.lit("ready_to_bill"))
    return documents.select(
        "order_id",
        _double(F.length("document")).alias("doc_chars"),
        _double(members.isNotNull()).alias("doc_is_object"),
        _double(members.isNotNull() & flag.isNull()).alias("flag_absent"),
        _double(F.coalesce(F.schema_of_variant(flag) == "BOOLEAN", F.lit(False))).alias("flag_is_bool"),
        _double(F.col("get_status") == 200).alias("doc_found"),
    )


def order_features(calls: DataFrame, orders: DataFrame) -> DataFrame:
    """Each (order_id, attempted_at) of ``calls`` with the order as it stood then.

    Only versions committed before the call count. Tied newest rows give the larger values.
    """
    versions = orders.where(valid_versions(orders)).select(
        F.col("id").alias("order_id"), "commit_ts",
        F.struct("transact_id", (F.col("order_mode") == "T").alias("truckload"), "total_charge").alias("_row"),
    )
    seen = calls.select("order_id", "attempted_at").distinct().join(versions, "order_id").where(
        F.col("commit_ts") < F.col("attempted_at")
    )
    return seen.groupBy("order_id", "attempted_at").agg(
        F.max("_row").alias("_now"), F.count(F.lit(1)).alias("_versions")
    ).select(
        "order_id",
        "attempted_at",
        _double(F.col("_now.truckload")).alias("mode_truckload"),
        _double(F.col("_now.total_charge")).alias("charge"),
        _double(F.col("_now.total_charge") > 0).alias("charge_positive"),
        _double(F.col("_versions")).alias("versions"),
    )


def attempt_examples(attempts: DataFrame) -> DataFrame:
    """Answered calls with their label and the order's call history before each call."""
    answered = distinct_attempts(attempts).where(F.col("http_status").isNotNull()).withColumn(
        "rejected", (F.col("http_status") != 200).cast("double")
    )
    earlier = Window.partitionBy("order_id").orderBy("attempted_at", "attempt_id")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    return answered.select(
        "order_id",
        "attempted_at",
        "rejected",
        F.count(F.lit(1)).over(before).cast("double").alias("prior_attempts"),
        _double(F.sum("rejected").over(before)).alias("prior_rejections"),
        _double(F.lag("rejected").over(earlier)).alias("last_rejected"),
        _double(
            (F.unix_seconds("attempted_at") - F.unix_seconds(F.lag("attempted_at").over(earlier))) / 3600.0
        ).alias("hours_since_last"),
    )


def history_at(ids: DataFrame, attempts: DataFrame, now: Column) -> DataFrame:
    """Each order of ``ids`` with its call history before ``now``, as features of a call made then."""
    answered = distinct_attempts(attempts).where(F.col("http_status").isNotNull() & (F.col("attempted_at") < now))
    newest = answered.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("prior_attempts"),
        F.count(F.when(F.col("http_status") != 200, 1)).cast("double").alias("prior_rejections"),
        F.max(F.struct("attempted_at", "attempt_id", "http_status")).alias("_last"),
    )
    return ids.join(newest, "order_id", "left").select(
        "order_id",
        now.alias("attempted_at"),
        _double(F.col("prior_attempts")).alias("prior_attempts"),
        _double(F.col("prior_rejections")).alias("prior_rejections"),
        _double(F.col("_last.http_status") != 200).alias("last_rejected"),
        _double((F.unix_seconds(now) - F.unix_seconds("_last.attempted_at")) / 3600.0).alias("hours_since_last"),
    )


def _with_features(calls: DataFrame, documents: DataFrame, orders: DataFrame) -> DataFrame:
    joined = calls.join(document_features(documents), "order_id", "left").join(
        order_features(calls, orders), ["order_id", "attempted_at"], "left"
    )
    return joined.fillna(0.0, subset=FEATURES)


def training_set(attempts: DataFrame, documents: DataFrame, orders: DataFrame) -> DataFrame:
    return _with_features(attempt_examples(attempts), documents, orders)


def fit(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the pipeline; the examples are persisted (memory, then disk) for the iterations."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="rejected", regParam=reg, maxIter=50),
    ])
    examples = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(examples)
    finally:
        examples.unpersist()


def risk_of(model: PipelineModel, examples: DataFrame) -> DataFrame:
    scored = model.transform(examples)
    return scored.withColumn(
        "rejection_risk", F.get(vector_to_array(F.col("probability")), 1)
    )


def score_candidates(
    candidates: DataFrame, attempts: DataFrame, documents: DataFrame, orders: DataFrame,
    as_of: dt.date | str, model: PipelineModel | None = None,
) -> DataFrame:
    """Rejection risk of each distinct candidate order when called at midnight UTC of ``as_of``.

    Without a ``model``, one is trained on all calls answered before then.
    """
    now = instant_lit(dt.datetime.combine(as_date(as_of), dt.time(), dt.timezone.utc))
    model = model or fit(training_set(attempts.where(F.col("attempted_at") < now), documents, orders))
    calls = history_at(candidates.select("order_id").distinct(), attempts, now)
    scored = risk_of(model, _with_features(calls, documents, orders))
    return scored.select(
        "order_id",
        "rejection_risk",
        F.col("prior_attempts").cast("bigint").alias("prior_attempts"),
        F.col("prior_rejections").cast("bigint").alias("prior_rejections"),
    )
