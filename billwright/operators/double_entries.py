"""Billable orders that look like a shipment entered twice, so that no customer pays twice for one delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwright.operators.documents import returned_objects, text_of

DAY = 24 * 3600 * 1_000_000  # microseconds
PLACE = ["location_name", "city_name", "state"]
WHITE = " \t\n\r\x0b\x0c"


def _shipments(orders: DataFrame, stops: DataFrame, documents: DataFrame) -> DataFrame:
    """(order_id, at, customer_id, places): delivered orders with a known customer, both places and a departure."""
    customers = returned_objects(documents).select(
        "order_id", text_of(F.element_at("members", F.lit("customer_id"))).alias("customer_id"))
    delivered = orders.where("status = 'D'").select(F.col("id").alias("order_id"), "shipper_stop_id", "consignee_stop_id")

    def at(role: str) -> DataFrame:
        place = [F.lower(F.btrim(F.col(name), F.lit(WHITE))).alias(f"{role}_{name}") for name in PLACE]
        return stops.select(F.col("id").alias(f"{role}_stop_id"), *place, F.unix_micros("actual_departure").alias(f"{role}_at"))

    return (
        delivered.join(at("shipper").drop("shipper_at"), "shipper_stop_id").join(at("consignee"), "consignee_stop_id")
        .join(customers, "order_id")
        .select("order_id", F.col("consignee_at").alias("at"), "customer_id",
                *(f"{role}_{name}" for role in ("shipper", "consignee") for name in PLACE))
        .dropna().distinct()
    )


def double_entries(candidates: DataFrame, orders: DataFrame, stops: DataFrame, documents: DataFrame) -> DataFrame:
    """Each candidate order with the closest other delivery of the same customer between the same places, within a day.

    Shipments are sorted by departure and compared with their neighbours only, so a busy lane costs no more per shipment
    than a quiet one. They are sorted per lane and day, each shipment also standing in the days beside its own, so that
    no task receives a whole lane. Orders can repeat in a lane; the neighbour sought is the nearest of another order.
    """
    shipments = _shipments(orders, stops, documents)
    lane = [name for name in shipments.columns if name not in ("order_id", "at")]
    own_day = F.floor(F.col("at") / DAY)
    spread = shipments.withColumn("_day", F.explode(F.array(own_day - 1, own_day, own_day + 1)))
    part = [*lane, "_day"]
    moment = Window.partitionBy(*part, "at")
    spread = spread.withColumn("_first", F.min("order_id").over(moment))
    spread = spread.withColumn("_second", F.min(F.when(F.col("order_id") != F.col("_first"), F.col("order_id"))).over(moment))
    seen = F.struct("at", "_first", "_second")

    def nearest(ordered: Window) -> Column:
        """The last row before this one, in the window's order, that belongs to another order."""
        return F.last(F.col("_step"), ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))

    def twin(found: Column) -> Column:
        other = F.when(found["_first"] != F.col("order_id"), found["_first"]).otherwise(found["_second"])
        gap = F.abs(found["at"] - F.col("at"))
        return F.when(gap <= DAY, F.struct(gap.alias("gap"), other.alias("twin")))

    before = Window.partitionBy(*part).orderBy("at", "order_id")
    after = Window.partitionBy(*part).orderBy(F.desc("at"), F.desc("order_id"))
    for name, ordered in (("_before", before), ("_after", after)):
        changes = F.lag("order_id").over(ordered) != F.col("order_id")
        spread = spread.withColumn("_step", F.when(changes, F.lag(seen).over(ordered))).withColumn(name, nearest(ordered))
    asked = candidates.select("order_id").distinct()
    closest = (
        spread.where(F.col("_day") == own_day).join(asked, "order_id", "left_semi")
        .groupBy("order_id").agg(F.min(F.least(twin(F.col("_before")), twin(F.col("_after")))).alias("_found"))
        .where("_found IS NOT NULL")
        .select("order_id", F.col("_found.twin").alias("twin_order_id"), F.floor(F.col("_found.gap") / 60_000_000).alias("gap_minutes"))
    )
    own = orders.select(F.col("id").alias("order_id"), "total_charge")
    other = orders.select(F.col("id").alias("twin_order_id"), F.col("total_charge").alias("_charge"), "ready_to_bill")
    some = lambda test: F.coalesce(F.max(test), F.lit(False))
    return closest.join(own, "order_id").join(other, "twin_order_id").groupBy("order_id", "twin_order_id", "gap_minutes").agg(
        some(F.col("total_charge") == F.col("_charge")).alias("same_charge"),
        some(F.col("ready_to_bill") == "Y").alias("twin_flagged"))
