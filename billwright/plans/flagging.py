"""Flag candidate orders ready to bill through the order service.

Each distinct candidate order is looked up; when the lookup succeeds and the
document is one JSON object, the document is sent back with its top-level
``ready_to_bill`` member set to true. Lookups that fail (no such order, an
error code, a document that is not a JSON object) and updates that get no
answer go to an errors table; nothing is sent for a failed lookup.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.json_patch import patch_json_flag, repeated_members
from billwright.operators.audit import ERROR
from billwright.operators.writeback import OrderService, write_back
from billwright.sources import store

ERRORS_COLUMNS = ["order_id", "stage", "reason", "http_status"]


def prepare_updates(looked_up: DataFrame) -> DataFrame:
    """Add the patched document (NULL when nothing can be sent) and the lookup error reason."""
    patched = F.when(F.col("get_status") == 200, patch_json_flag("document"))
    reason = (
        F.when(F.col("get_status").isNull(), F.lit("not_found"))
        .when(F.col("get_status") != 200, F.lit("lookup_failed"))
        .otherwise(F.lit("invalid_document"))
    )
    with repeated_members(looked_up.sparkSession):
        prepared = looked_up.withColumn("patched", patched)
    return prepared.withColumn("lookup_error", F.when(F.col("patched").isNull(), reason))


def flag_orders(
    looked_up: DataFrame,
    client_factory: Callable[[], OrderService],
    outcomes_path: str,
    errors_path: str,
    batch_size: int = 10,
    concurrency: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Send the patched documents; return (one outcome per order, errors table).

    ``looked_up`` holds one row per order: ``order_id``, ``get_status``,
    ``document`` and any columns the client reads.
    """
    spark = looked_up.sparkSession
    prepared = prepare_updates(looked_up)
    if not (store.done(spark, outcomes_path) and store.done(spark, errors_path)):
        # Stored once: the sends and the lookup errors both read it, and the
        # lookups behind it must not run twice.
        prepared = prepared.checkpoint()
    extra = [c for c in looked_up.columns if c not in ("order_id", "get_status", "document")]
    to_send = prepared.where(F.col("patched").isNotNull()).select(
        "order_id", F.col("patched").alias("document"), *extra
    )
    sent = write_back(to_send, client_factory, outcomes_path, batch_size, concurrency)
    errors = prepared.where(F.col("patched").isNull()).select(
        "order_id",
        F.lit("lookup").alias("stage"),
        F.col("lookup_error").alias("reason"),
        F.col("get_status").alias("http_status"),
    ).unionByName(
        sent.where(F.col("status") == ERROR).select(
            "order_id", F.lit("update").alias("stage"), F.col("error").alias("reason"), "http_status"
        )
    )
    stored_errors = store.write_once(errors, errors_path)
    failed_lookups = stored_errors.where(F.col("stage") == "lookup").select(
        "order_id",
        F.lit(ERROR).alias("status"),
        F.lit(None).cast("int").alias("http_status"),
        F.lit(None).cast("string").alias("document"),
    )
    outcomes = sent.select("order_id", "status", "http_status", "document").unionByName(failed_lookups)
    return outcomes, stored_errors


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Accepted, rejected and error counts of one run."""
    return outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
