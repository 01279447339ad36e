"""What invoicing needs to know about the orders that can be billed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwright.operators import billing as B
from billwright.operators.documents import returned_objects, text_of
from billwright.plans.ready_to_bill import Snapshots

STOP_FIELDS = ["stop_id", "stop_type", "location_name", "city_name", "state", "actual_arrival", "actual_departure"]
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def _stops_of(orders: DataFrame, stops: DataFrame) -> DataFrame:
    """(order_id, stops): the distinct stops that carry an order's id or that the order names, by arrival."""
    fields = stops.withColumn("stop_id", F.col("id"))
    named = orders.select("order_id", F.explode(F.array("shipper_stop_id", "consignee_stop_id")).alias("stop_id"))
    carried = fields.join(orders.select("order_id"), "order_id").select("order_id", *STOP_FIELDS)
    found = carried.unionByName(fields.drop("order_id").join(named, "stop_id").select("order_id", *STOP_FIELDS)).distinct()
    by_arrival = ["actual_arrival", "stop_id", *(f for f in STOP_FIELDS if f not in ("actual_arrival", "stop_id"))]
    # Missing values sort last: each field is preceded by whether it is missing.
    place = [part for i, f in enumerate(by_arrival) for part in (F.col(f).isNull().alias(f"_{i}"), F.col(f).alias(f"_v{i}"))]
    ordered = F.sort_array(F.collect_list(F.struct(*place, F.struct(*STOP_FIELDS).alias("stop"))))
    return found.groupBy("order_id").agg(F.transform(ordered, lambda s: s["stop"]).alias("stops"))


def invoice_packets(candidates: DataFrame, snap: Snapshots, documents: DataFrame) -> DataFrame:
    """One record per candidate order: customer, charge, movement, carriers and stops in order of arrival."""
    ids = candidates.select("order_id").distinct()
    orders = snap.orders.withColumnRenamed("id", "order_id").join(ids, "order_id").select(
        "order_id", "total_charge", "shipper_stop_id", "consignee_stop_id")
    # A candidate has exactly one current row and one current link with a movement.
    moves = snap.links.where("movement_id IS NOT NULL").join(ids, "order_id").select("order_id", "movement_id")
    carriers = B.filter_delivered_movements(snap.movements).groupBy(F.col("id").alias("movement_id")).agg(
        F.sort_array(F.collect_set("carrier_id")).alias("carrier_ids"))
    customers = returned_objects(documents).select(
        "order_id", text_of(F.element_at("members", F.lit("customer_id"))).alias("customer_id"))
    return (
        orders.join(moves, "order_id").join(carriers, "movement_id").join(customers, "order_id", "left")
        .join(_stops_of(orders, snap.stops), "order_id")
        .select("order_id", "customer_id", "total_charge", "movement_id", "carrier_ids", "stops")
    )


def charges_in_lanes(candidates: DataFrame, snap: Snapshots, as_of: dt.date | str, min_hours: int = 48) -> DataFrame:
    """Where each candidate's charge stands among the delivered orders between the same two states.

    A lane's prices are the distinct pairs of order and charge. They are counted per amount, and ranks and medians are
    read off the running counts, so a task holds the different amounts of a busy lane but never its orders.
    """
    stops = snap.stops.select("id", "state", "actual_departure")
    delivered = B.filter_billable_orders(snap.orders.withColumn("ready_to_bill", F.lit(B.UNBILLED_FLAG)))  # billed or not
    in_lane = (
        delivered.select(F.col("id").alias("order_id"), "total_charge", "shipper_stop_id", "consignee_stop_id")
        .join(stops.select(F.col("id").alias("shipper_stop_id"), F.col("state").alias("origin_state")), "shipper_stop_id")
        .join(stops.select(F.col("id").alias("consignee_stop_id"), F.col("state").alias("destination_state"), "actual_departure"),
              "consignee_stop_id")
    )
    lane = ["origin_state", "destination_state"]
    amounts = in_lane.select(*lane, "order_id", "total_charge").distinct().groupBy(*lane, "total_charge").agg(
        F.count(F.lit(1)).alias("_prices"))
    whole = Window.partitionBy(*lane)
    counted = amounts.withColumn("_up_to", F.sum("_prices").over(whole.orderBy("total_charge"))).withColumn(
        "lane_prices", F.sum("_prices").over(whole))
    half = F.when(2 * F.col("_up_to") >= F.col("lane_prices"), F.col("total_charge"))
    standing = counted.select(
        *(F.col(name).alias(f"_{name}") for name in (*lane, "total_charge")), "lane_prices",
        (F.col("_up_to") - F.col("_prices")).alias("lower_prices"), F.min(half).over(whole).alias("median_charge"))
    asked = B.filter_min_age(in_lane, "actual_departure", as_of, min_hours).join(
        candidates.select("order_id").distinct(), "order_id").select("order_id", *lane, "total_charge").distinct()
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in (*lane, "total_charge")]
    return asked.join(standing, same).select("order_id", *lane, "total_charge", "lane_prices", "lower_prices", "median_charge")
