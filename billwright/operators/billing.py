"""Building blocks of the ready-to-bill selection.

Every function takes and returns DataFrames. Inputs are current snapshots
(see ``operators.snapshot``); all comparisons are exact, so a lower-case code,
a trailing space or a NULL fails a test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.timecols import hours_since
from billwright.operators.snapshot import snapshot_sql as _snap

# Order codes tested by the billing query: delivered status, truckload mode, unbilled flag.
DELIVERED_STATUS = "D"
TRUCKLOAD_MODE = "T"
UNBILLED_FLAG = "N"
# The movement code for a delivered movement; the source system really spells it this way.
DELIVERED_MOVEMENT = "DELIVERD"


def billable_condition(status: str = DELIVERED_STATUS, mode: str = TRUCKLOAD_MODE):
    return (
        (F.col("status") == status)
        & (F.col("order_mode") == mode)
        & (F.col("total_charge") > 0)
        & (F.col("ready_to_bill") == UNBILLED_FLAG)
    )


def filter_billable_orders(
    orders: DataFrame, status: str = DELIVERED_STATUS, mode: str = TRUCKLOAD_MODE
) -> DataFrame:
    """Current order rows that are delivered, truckload, charged and not yet flagged."""
    return orders.where(billable_condition(status, mode))


def filter_delivered_movements(
    movements: DataFrame, status: str = DELIVERED_MOVEMENT
) -> DataFrame:
    """Current movement rows whose brokerage status is exactly the delivered code."""
    return movements.where(F.col("brokerage_status") == status)


def with_hours_since(
    df: DataFrame, ts: str, as_of: dt.date | str, name: str = "date_diff_hrs"
) -> DataFrame:
    """Add whole hours from ``ts`` to midnight UTC of ``as_of``."""
    return df.withColumn(name, hours_since(ts, as_of))


def filter_min_age(
    df: DataFrame, ts: str, as_of: dt.date | str, hours: int = 48, name: str = "date_diff_hrs"
) -> DataFrame:
    """Rows whose ``ts`` lies at least ``hours`` whole hours before midnight of ``as_of``."""
    if name not in df.columns:
        df = with_hours_since(df, ts, as_of, name)
    return df.where(F.col(name) >= hours)


def count_moves(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Moves per current order, counted the way the billing query counts them.

    The count equals the number of non-NULL ``movement_id`` values over the inner
    join of current order rows and current link rows on the order id, so tied
    order rows and repeated links count again. Only orders with at least one
    current link row get a row (possibly with 0 moves).

    Rather than materialising that join, both sides are pre-aggregated per order
    id and the counts multiplied: an order with thousands of links and tied rows
    never fans out, and the final join is one-to-one on the order id.
    """
    order_rows = orders.groupBy(F.col("id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("_order_rows")
    )
    link_moves = links.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count("movement_id").alias("_moves")
    )
    return order_rows.join(link_moves, "order_id").select(
        "order_id", (F.col("_order_rows") * F.col("_moves")).alias("num_of_moves")
    )


def count_moves_outer(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Moves per distinct current order id, 0 when it has no current link with a movement."""
    order_rows = orders.groupBy(F.col("id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("_order_rows")
    )
    link_moves = (
        links.where(F.col("order_id").isNotNull() & F.col("movement_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_moves"))
    )
    return order_rows.join(link_moves, "order_id", "left").select(
        "order_id",
        (F.col("_order_rows") * F.coalesce(F.col("_moves"), F.lit(0))).alias("num_of_moves"),
    )


def filter_single_move(counts: DataFrame, n: int = 1) -> DataFrame:
    """Orders with exactly ``n`` counted moves."""
    return counts.where(F.col("num_of_moves") == n)


def stop_side(stops: DataFrame, role: str) -> DataFrame:
    """Stop snapshot columns renamed for one role (``shipper`` or ``consignee``)."""
    return stops.select(
        F.col("id").alias(f"{role}_stop_id"),
        F.col("actual_departure").alias(f"{role}_departure"),
    )


def join_stops(orders: DataFrame, stops: DataFrame) -> DataFrame:
    """Each order row with its current shipper and consignee stop rows, both required.

    A regular inner join (not a semi-join): tied or repeated stop rows duplicate
    the order, exactly as the join in the billing query does.
    """
    return orders.join(stop_side(stops, "shipper"), "shipper_stop_id").join(
        stop_side(stops, "consignee"), "consignee_stop_id"
    )


def join_movements(orders: DataFrame, links: DataFrame, movements: DataFrame) -> DataFrame:
    """Order rows followed through current links to current movements."""
    link_cols = links.select(
        F.col("id").alias("link_id"), F.col("order_id").alias("id"), "movement_id"
    ).where(F.col("movement_id").isNotNull())
    movement_cols = movements.select(
        F.col("id").alias("movement_id"), "brokerage_status"
    )
    return orders.join(link_cols, "id").join(movement_cols, "movement_id")


CANDIDATE_COLUMNS = [
    "order_id",
    "actual_departure",
    "shipper_stop_id",
    "consignee_stop_id",
    "status",
    "num_of_moves",
    "brokerage_status",
    "date_diff_hrs",
    "ready_to_bill",
]


def project_candidates(df: DataFrame) -> DataFrame:
    """The nine candidate columns in output order, with their declared types."""
    return df.select(
        F.col("order_id").cast("string"),
        F.col("actual_departure").cast("timestamp"),
        F.col("shipper_stop_id").cast("string"),
        F.col("consignee_stop_id").cast("string"),
        F.col("status").cast("string"),
        F.col("num_of_moves").cast("bigint"),
        F.col("brokerage_status").cast("string"),
        F.col("date_diff_hrs").cast("bigint"),
        F.col("ready_to_bill").cast("string"),
    )


# ---------------------------------------------------------------- reference SQL

BILLABLE_ORDERS_SQL = f"""
SELECT id, transact_id, status, order_mode, total_charge, ready_to_bill,
       shipper_stop_id, consignee_stop_id
FROM {_snap('order_changes')} o
WHERE status = 'D' AND order_mode = 'T' AND total_charge > 0 AND ready_to_bill = 'N'
"""

DELIVERED_MOVEMENTS_SQL = f"""
SELECT id, transact_id, brokerage_status, carrier_id
FROM {_snap('movement_changes')} m WHERE brokerage_status = 'DELIVERD'
"""

MOVES_PER_ORDER_SQL = f"""
SELECT o.id AS order_id, count(l.movement_id) AS num_of_moves
FROM {_snap('order_changes')} o JOIN {_snap('movement_order_changes')} l ON l.order_id = o.id
GROUP BY o.id
"""

SINGLE_MOVE_ORDERS_SQL = f"SELECT * FROM ({MOVES_PER_ORDER_SQL}) WHERE num_of_moves = 1"

MOVES_PER_ORDER_OUTER_SQL = f"""
SELECT o.id AS order_id, count(l.movement_id) AS num_of_moves
FROM {_snap('order_changes')} o LEFT JOIN {_snap('movement_order_changes')} l ON l.order_id = o.id
GROUP BY o.id
"""
