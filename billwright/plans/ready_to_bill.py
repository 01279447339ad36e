"""The ready-to-bill selection: orders that can be invoiced today.

An order qualifies when its current state is delivered, truckload, charged and
unbilled; it has exactly one counted move; that move's current movement is
delivered; and its consignee stop departed at least ``min_hours`` whole hours
before midnight UTC of ``as_of``. One output row per surviving join
combination: tied or repeated stop and movement rows duplicate the order.

Plan shape: each of the four logs is snapshotted exactly once, as a window
rank (one shuffle each, partially limited on the map side). The number of
current rows per order is a second window over the order snapshot's own
partitioning, and the moves per order a map-side-combined count of links that
also carries the single movement, so the move test needs no join fan-out and
no second pass over any log. The shipper and consignee tests share one join
with the stop snapshot. After the order tests only candidate-sized data moves:
the stop join, a window per order and the movement join. Join strategies are
left to adaptive execution, which broadcasts a side only when its measured
size is under the broadcast threshold and splits skewed partitions (a stop
shared by many orders) otherwise.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwright.operators import billing as B
from billwright.operators.snapshot import latest_rows


@dataclass(frozen=True)
class Snapshots:
    """Current rows of the four change logs."""

    orders: DataFrame
    stops: DataFrame
    links: DataFrame
    movements: DataFrame

    @classmethod
    def of(cls, orders: DataFrame, stops: DataFrame, links: DataFrame, movements: DataFrame):
        return cls(latest_rows(orders), latest_rows(stops), latest_rows(links), latest_rows(movements))


def ready_to_bill_from_snapshots(
    snap: Snapshots, as_of: dt.date | str, min_hours: int = 48
) -> DataFrame:
    # Current rows per order id, counted over the snapshot's own partitioning
    # (no second scan or shuffle of the order log).
    orders = snap.orders.select(
        "id", "status", "order_mode", "total_charge", "ready_to_bill",
        "shipper_stop_id", "consignee_stop_id",
    ).withColumn("_order_rows", F.count(F.lit(1)).over(Window.partitionBy("id")))
    # Moves are counted over links with a movement. An order passes the move
    # test only with one current row and one such link, so the aggregate can
    # also carry that link's movement and the link log is snapshotted once.
    link_moves = (
        snap.links.where(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id").alias("id"))
        .agg(F.count("movement_id").alias("_moves"), F.max("movement_id").alias("movement_id"))
    )
    single = (
        B.filter_billable_orders(orders)
        .join(link_moves, "id")
        .where(F.col("_order_rows") * F.col("_moves") == 1)
        .drop("_order_rows", "_moves", "order_mode", "total_charge")
    )
    # Both stop roles go through one join with one stop snapshot: each order
    # (now one row per id) becomes a shipper row and a consignee row, matched
    # on the stop id. Every current shipper row multiplies the order's rows,
    # so each qualifying consignee row is repeated once per shipper match.
    role = F.explode(F.array(
        F.struct(F.lit(True).alias("_shipper"), F.col("shipper_stop_id").alias("_stop_id")),
        F.struct(F.lit(False).alias("_shipper"), F.col("consignee_stop_id").alias("_stop_id")),
    ))
    roles = single.select("*", role.alias("_role")).select("*", "_role._shipper", "_role._stop_id").drop("_role")
    stops = snap.stops.select(F.col("id").alias("_stop_id"), "actual_departure")
    matched = roles.join(stops, "_stop_id").withColumn(
        "_shipper_rows", F.count(F.when(F.col("_shipper"), F.lit(1))).over(Window.partitionBy("id"))
    )
    consignees = B.filter_min_age(
        matched.where(~F.col("_shipper") & (F.col("_shipper_rows") > 0)),
        "actual_departure", as_of, min_hours,
    ).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_shipper_rows").cast("int"))))
    movements = B.filter_delivered_movements(snap.movements).select(
        F.col("id").alias("movement_id"), "brokerage_status"
    )
    joined = consignees.join(movements, "movement_id").withColumn(
        "num_of_moves", F.lit(1).cast("bigint")
    )
    return B.project_candidates(joined.withColumnRenamed("id", "order_id"))


def ready_to_bill(
    orders: DataFrame,
    stops: DataFrame,
    links: DataFrame,
    movements: DataFrame,
    as_of: dt.date | str,
    min_hours: int = 48,
) -> DataFrame:
    """Ready-to-bill candidates from the four raw change logs."""
    return ready_to_bill_from_snapshots(
        Snapshots.of(orders, stops, links, movements), as_of, min_hours
    )
