"""Joins between current entities: orders with their stops, links and movements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwright.functions.timecols import hours_since
from billwright.operators import billing as B
from billwright.operators.snapshot import snapshot_sql


def order_stop_pairs(orders: DataFrame, stops: DataFrame) -> DataFrame:
    """Current orders with both current stops; tied stop rows duplicate the order."""
    base = orders.select(F.col("id").alias("order_id"), "shipper_stop_id", "consignee_stop_id")
    return B.join_stops(base, stops).select(
        "order_id", "shipper_stop_id", "shipper_departure", "consignee_stop_id", "consignee_departure"
    )


def consignee_departure_hours(
    orders: DataFrame, stops: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Each current order row joined to its current consignee stop rows, with the age in hours."""
    base = orders.select(F.col("id").alias("order_id"), "consignee_stop_id")
    consignees = stops.select(F.col("id").alias("consignee_stop_id"), "actual_departure")
    return base.join(consignees, "consignee_stop_id").select(
        "order_id",
        "consignee_stop_id",
        "actual_departure",
        hours_since("actual_departure", as_of).alias("date_diff_hrs"),
    )


def order_movements(orders: DataFrame, links: DataFrame, movements: DataFrame) -> DataFrame:
    """Current orders followed through current links to current movements."""
    base = orders.select("id")
    return B.join_movements(base, links, movements).select(
        F.col("id").alias("order_id"), "link_id", "movement_id", "brokerage_status"
    )


def enrich_orders_outer(
    orders: DataFrame, stops: DataFrame, links: DataFrame, movements: DataFrame
) -> DataFrame:
    """Current orders with stops, links and movements attached, unmatched orders kept."""
    base = orders.select(
        F.col("id").alias("order_id"), "status", "ready_to_bill", "shipper_stop_id", "consignee_stop_id"
    )
    link_cols = links.select(
        F.col("order_id"), F.col("id").alias("link_id"), F.col("movement_id")
    )
    movement_cols = movements.select(F.col("id").alias("_movement_key"), "brokerage_status")
    joined = (
        base.join(B.stop_side(stops, "shipper"), "shipper_stop_id", "left")
        .join(B.stop_side(stops, "consignee"), "consignee_stop_id", "left")
        .join(link_cols, "order_id", "left")
        .join(movement_cols, F.col("movement_id") == F.col("_movement_key"), "left")
    )
    return joined.select(
        "order_id",
        "status",
        "ready_to_bill",
        "shipper_stop_id",
        "shipper_departure",
        "consignee_stop_id",
        "consignee_departure",
        "link_id",
        "movement_id",
        "brokerage_status",
    )


def multi_move_orders(orders: DataFrame, links: DataFrame) -> DataFrame:
    """Orders counted with two or more moves, with their distinct movements.

    One aggregate over the links gives both the counted moves and the distinct
    movements of each order; the order side contributes its current row count.
    """
    order_rows = orders.groupBy(F.col("id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("_order_rows")
    )
    link_facts = links.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count("movement_id").alias("_moves"),
        F.count_distinct("movement_id").alias("movements"),
    )
    return (
        order_rows.join(link_facts, "order_id")
        .select("order_id", (F.col("_order_rows") * F.col("_moves")).alias("num_of_moves"), "movements")
        .where(F.col("num_of_moves") >= 2)
    )


def orphan_references(
    orders: DataFrame, stops: DataFrame, links: DataFrame, movements: DataFrame
) -> DataFrame:
    """References between current entities that match no current entity.

    Every reference is tagged with the table it points at, and all of them
    go through one join against the distinct ids of the three target
    snapshots, tagged the same way. Each snapshot is read once as a
    source or target, and nothing fans out on a hot id (distinct references
    against distinct ids; adaptive execution splits a skewed id).
    """

    def ids(df: DataFrame, target: str) -> DataFrame:
        return df.select(F.lit(target).alias("target"), F.col("id").alias("missing_id"))

    targets = ids(stops, "stop").unionByName(ids(orders, "order")).unionByName(
        ids(movements, "movement")
    ).distinct()

    def refs(df: DataFrame, *kinds: tuple[str, str, str]) -> DataFrame:
        ref = F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.lit(target).alias("target"), F.col(column).alias("missing_id"))
            for kind, target, column in kinds
        ]))
        return df.select(F.col("id").alias("source_id"), ref.alias("_ref")).select(
            "_ref.kind", "source_id", "_ref.missing_id", "_ref.target"
        )

    references = refs(
        orders, ("shipper_stop", "stop", "shipper_stop_id"), ("consignee_stop", "stop", "consignee_stop_id")
    ).unionByName(
        refs(links, ("link_order", "order", "order_id"), ("link_movement", "movement", "movement_id"))
    )
    # A left join kept where nothing matched: unlike a left_anti join, the
    # optimizer does not copy it into each branch of the union of references
    # (which would read the three target snapshots once per branch).
    found = targets.withColumn("_found", F.lit(True))
    return (
        references.where(F.col("missing_id").isNotNull())
        .distinct()
        .join(found, ["target", "missing_id"], "left")
        .where(F.col("_found").isNull())
        .select("kind", "source_id", "missing_id")
    )


def billing_checks(
    orders: DataFrame,
    stops: DataFrame,
    links: DataFrame,
    movements: DataFrame,
    as_of: dt.date | str,
    min_hours: int = 48,
) -> DataFrame:
    """For every current delivered order row, which billing tests it passes.

    Each order-level fact is computed once per order id as a small keyed table
    (existence sets, move counts) and left-joined back, so the checks never
    multiply rows. The order and link snapshots are each read once: the
    current rows per order are a window over the order snapshot, and one
    aggregate over the links gives both the move count and whether some link
    leads to a delivered movement.
    """
    with_rows = orders.withColumn("_order_rows", F.count(F.lit(1)).over(Window.partitionBy("id")))
    delivered = with_rows.where(F.col("status") == B.DELIVERED_STATUS)
    stop_ids = stops.select(F.col("id").alias("_stop")).distinct()
    # One row per current stop id: whether some current row of it is old enough.
    consignee_facts = stops.groupBy(F.col("id").alias("_consignee")).agg(
        F.max(F.coalesce(hours_since("actual_departure", as_of) >= min_hours, F.lit(False))).alias("_aged")
    )
    delivered_ids = B.filter_delivered_movements(movements).select(
        F.col("id").alias("movement_id"), F.lit(True).alias("_delivered")
    ).distinct()
    link_facts = (
        links.where(F.col("order_id").isNotNull())
        .select(F.col("order_id").alias("id"), "movement_id")
        .join(delivered_ids, "movement_id", "left")
        .groupBy("id")
        .agg(
            F.count("movement_id").alias("_moves"),
            F.max(F.coalesce(F.col("_delivered"), F.lit(False))).alias("delivered_move"),
        )
    )
    checked = (
        delivered.join(stop_ids.withColumn("_shipper_found", F.lit(True)),
                       F.col("shipper_stop_id") == F.col("_stop"), "left")
        .drop("_stop")
        .join(consignee_facts, F.col("consignee_stop_id") == F.col("_consignee"), "left")
        .withColumn("_consignee_found", F.col("_consignee").isNotNull())
        .withColumn("aged", F.col("_aged"))
        .join(link_facts, "id", "left")
        .withColumn(
            "single_move", F.col("_order_rows") * F.coalesce(F.col("_moves"), F.lit(0)) == 1
        )
    )
    false = F.lit(False)
    cols = {
        "mode_ok": F.coalesce(F.col("order_mode") == B.TRUCKLOAD_MODE, false),
        "charge_ok": F.coalesce(F.col("total_charge") > 0, false),
        "unbilled": F.coalesce(F.col("ready_to_bill") == B.UNBILLED_FLAG, false),
        "stops_found": F.coalesce(F.col("_shipper_found") & F.col("_consignee_found"), false),
        "single_move": F.coalesce(F.col("single_move"), false),
        "delivered_move": F.coalesce(F.col("delivered_move"), false),
        "aged": F.coalesce(F.col("aged"), false),
    }
    ready = None
    for c in cols.values():
        ready = c if ready is None else ready & c
    return checked.select(
        F.col("id").alias("order_id"),
        "transact_id",
        *[c.alias(name) for name, c in cols.items()],
        ready.alias("ready"),
    )


# ---------------------------------------------------------------- reference SQL

_O = snapshot_sql("order_changes")
_S = snapshot_sql("stop_changes")
_L = snapshot_sql("movement_order_changes")
_M = snapshot_sql("movement_changes")
_AS_OF = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"

CONSIGNEE_DEPARTURE_HOURS_SQL = f"""
SELECT o.id AS order_id, o.consignee_stop_id, s.actual_departure,
       date_sub('hour', s.actual_departure, {_AS_OF}) AS date_diff_hrs
FROM {_O} o JOIN {_S} s ON s.id = o.consignee_stop_id
"""

AGED_CONSIGNEE_ORDERS_SQL = (
    f"SELECT * FROM ({CONSIGNEE_DEPARTURE_HOURS_SQL}) WHERE date_diff_hrs >= 48"
)

ORDER_STOP_PAIRS_SQL = f"""
SELECT o.id AS order_id, o.shipper_stop_id, s1.actual_departure AS shipper_departure,
       o.consignee_stop_id, s2.actual_departure AS consignee_departure
FROM {_O} o JOIN {_S} s1 ON s1.id = o.shipper_stop_id JOIN {_S} s2 ON s2.id = o.consignee_stop_id
"""

ORDER_MOVEMENTS_SQL = f"""
SELECT o.id AS order_id, l.id AS link_id, l.movement_id, m.brokerage_status
FROM {_O} o JOIN {_L} l ON l.order_id = o.id JOIN {_M} m ON m.id = l.movement_id
"""

ENRICH_ORDERS_OUTER_SQL = f"""
SELECT o.id AS order_id, o.status, o.ready_to_bill, o.shipper_stop_id,
       s1.actual_departure AS shipper_departure, o.consignee_stop_id,
       s2.actual_departure AS consignee_departure, l.id AS link_id, l.movement_id,
       m.brokerage_status
FROM {_O} o
LEFT JOIN {_S} s1 ON s1.id = o.shipper_stop_id
LEFT JOIN {_S} s2 ON s2.id = o.consignee_stop_id
LEFT JOIN {_L} l ON l.order_id = o.id
LEFT JOIN {_M} m ON m.id = l.movement_id
"""

MULTI_MOVE_ORDERS_SQL = f"""
SELECT o.id AS order_id, count(l.movement_id) AS num_of_moves,
       count(DISTINCT l.movement_id) AS movements
FROM {_O} o JOIN {_L} l ON l.order_id = o.id
GROUP BY o.id HAVING count(l.movement_id) >= 2
"""

ORPHAN_REFERENCES_SQL = f"""
WITH o AS {_O}, s AS {_S}, l AS {_L}, m AS {_M}
SELECT DISTINCT 'shipper_stop' AS kind, o.id AS source_id, o.shipper_stop_id AS missing_id
FROM o WHERE o.shipper_stop_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.id = o.shipper_stop_id)
UNION
SELECT DISTINCT 'consignee_stop', o.id, o.consignee_stop_id
FROM o WHERE o.consignee_stop_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.id = o.consignee_stop_id)
UNION
SELECT DISTINCT 'link_order', l.id, l.order_id
FROM l WHERE l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM o WHERE o.id = l.order_id)
UNION
SELECT DISTINCT 'link_movement', l.id, l.movement_id
FROM l WHERE l.movement_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m WHERE m.id = l.movement_id)
"""

BILLING_CHECKS_SQL = f"""
WITH o AS {_O}, s AS {_S}, l AS {_L}, m AS {_M},
mo AS (SELECT o.id, count(l.movement_id) AS n FROM o LEFT JOIN l ON l.order_id = o.id GROUP BY o.id),
c AS (
  SELECT o.id AS order_id, o.transact_id,
    coalesce(o.order_mode = 'T', false) AS mode_ok,
    coalesce(o.total_charge > 0, false) AS charge_ok,
    coalesce(o.ready_to_bill = 'N', false) AS unbilled,
    (EXISTS (SELECT 1 FROM s WHERE s.id = o.shipper_stop_id)
     AND EXISTS (SELECT 1 FROM s WHERE s.id = o.consignee_stop_id)) AS stops_found,
    coalesce((SELECT n FROM mo WHERE mo.id = o.id) = 1, false) AS single_move,
    EXISTS (SELECT 1 FROM l JOIN m ON m.id = l.movement_id
            WHERE l.order_id = o.id AND m.brokerage_status = 'DELIVERD') AS delivered_move,
    EXISTS (SELECT 1 FROM s WHERE s.id = o.consignee_stop_id
            AND date_sub('hour', s.actual_departure, {_AS_OF}) >= 48) AS aged
  FROM o WHERE o.status = 'D'
)
SELECT *, mode_ok AND charge_ok AND unbilled AND stops_found AND single_move
          AND delivered_move AND aged AS ready
FROM c
"""
