"""Reading order documents: typed members of the JSON text that the order service keeps for an order.

A document counts when the service returned it and it is one JSON object. Of members that share a name the last counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.functions.json_patch import json_object, repeated_members
from billwright.operators.snapshot import latest_rows


def _is(value: Column, kind: str) -> Column:
    return F.coalesce(F.schema_of_variant(value) == kind, F.lit(False))


def text_of(value: Column) -> Column:
    """A JSON string as text; NULL for any other JSON type."""
    return F.when(_is(value, "STRING"), value.try_cast("string"))


def equals_amount(value: Column, amount: Column) -> Column:
    """Whether a JSON number has exactly the value of a decimal ``amount``; 1200 equals 1200.00.

    Whole numbers and fractions are compared digit by digit. Numbers written with an exponent, or with more than 38
    digits, are compared as doubles.
    """
    digits = F.regexp_replace(amount.cast("string"), r"\.?0+$", "")
    digits = F.when(amount == amount.cast("bigint"), amount.cast("bigint").cast("string")).otherwise(digits)
    kind = F.schema_of_variant(value)
    return F.coalesce(
        F.when((kind == "BIGINT") | kind.startswith("DECIMAL"), value.try_cast("string") == digits)
        .when(kind == "DOUBLE", value.try_cast("double") == amount.cast("double")), F.lit(False))


def returned_objects(documents: DataFrame) -> DataFrame:
    """(order_id, members): the documents that the service returned as one JSON object."""
    with repeated_members(documents.sparkSession):
        found = documents.where("get_status = 200").select("order_id", json_object("document").alias("members"))
    return found.where("members IS NOT NULL")


def state_conflicts(documents: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose document disagrees with the current rows of the order log on charge, shipper or consignee stop.

    There is a conflict when the current rows hold a value and none of them is that of the document. A stop agrees when
    it is the ``id`` of any of the document's stops. Only members and ids are joined, never whole documents.
    """
    member = (lambda name: F.element_at("members", F.lit(name)))
    elements = member("stops").try_cast("array<variant>")
    stop_ids = F.transform(elements, lambda stop: text_of(F.element_at(stop.try_cast("map<string,variant>"), F.lit("id"))))
    read = returned_objects(documents).select(
        "order_id", member("total_charge").alias("_charge"), F.coalesce(stop_ids, F.array().cast("array<string>")).alias("_stops"))
    current = latest_rows(orders).select(
        F.col("id").alias("order_id"), "total_charge", "shipper_stop_id", "consignee_stop_id")
    listed = (lambda stop: F.coalesce(F.exists("_stops", lambda found: F.coalesce(found == stop, F.lit(False))), F.lit(False)))
    facts = {
        "charge_conflict": ("total_charge", equals_amount(F.col("_charge"), F.col("total_charge"))),
        "shipper_conflict": ("shipper_stop_id", listed(F.col("shipper_stop_id"))),
        "consignee_conflict": ("consignee_stop_id", listed(F.col("consignee_stop_id"))),
    }
    # NULL where the row has no value, so that only rows with one are looked at.
    agreed = [F.max(F.when(F.col(column).isNotNull(), agrees)).alias(name) for name, (column, agrees) in facts.items()]
    checked = current.join(read, "order_id").groupBy("order_id").agg(*agreed)
    conflicts = checked.select("order_id", *(F.coalesce(~F.col(name), F.lit(False)).alias(name) for name in facts))
    return conflicts.where("charge_conflict OR shipper_conflict OR consignee_conflict")


def unbilled_revenue(candidates: DataFrame, orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Orders, revenue and earliest departure of the billable ``candidates`` per customer named in their documents.

    Orders without a document, or whose document names no customer, are summed under NULL.
    """
    waiting = candidates.groupBy("order_id").agg(F.min("actual_departure").alias("_departure"))
    charges = latest_rows(orders).select(F.col("id").alias("order_id"), "total_charge")
    customers = returned_objects(documents).select(
        "order_id", text_of(F.element_at("members", F.lit("customer_id"))).alias("customer_id"))
    return waiting.join(charges, "order_id").join(customers, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_charge").cast("decimal(28,2)").alias("revenue"),
        F.min("_departure").alias("oldest_departure"))
