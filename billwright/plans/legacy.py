"""The earlier candidate query, kept for comparison with the current selection.

It reads every log row (no version snapshots), attaches stops, links and
movements with outer joins, tests the *shipper* departure against a 96-hour
threshold, removes duplicate rows and returns the first ``n`` rows in sorted
order. Its filters turn every outer join but the consignee's into an inner one,
and the consignee's stop adds no column, so after duplicate removal that join
cannot change the answer; the plan therefore skips it. Repeated versions of a
stop or movement are reduced to distinct rows before they are joined. An order with several
versions multiplies its move count and drops out, exactly as before.

The final ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``):
each task keeps its own ``n`` best rows and only those reach the final merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.timecols import hours_since
from billwright.operators import billing as B

LEGACY_COLUMNS = [
    "order_id",
    "actual_departure",
    "status",
    "num_of_moves",
    "brokerage_status",
    "shipper_stop_id",
    "consignee_stop_id",
    "date_diff_hrs",
    "ready_to_bill",
]


def ready_to_bill_legacy(
    orders: DataFrame,
    stops: DataFrame,
    links: DataFrame,
    movements: DataFrame,
    as_of: dt.date | str,
    min_hours: int = 96,
    n: int = 10,
) -> DataFrame:
    moves = B.count_moves_outer(orders.where(F.col("id").isNotNull()), links).where(
        F.col("num_of_moves") == 1
    )
    flagged = orders.where(
        (F.col("status") == B.DELIVERED_STATUS) & (F.col("ready_to_bill") == B.UNBILLED_FLAG)
    ).select(
        F.col("id").alias("order_id"), "status", "ready_to_bill", "shipper_stop_id", "consignee_stop_id"
    )
    shippers = stops.select(F.col("id").alias("shipper_stop_id"), "actual_departure").withColumn(
        "date_diff_hrs", hours_since("actual_departure", as_of)
    ).where(F.col("date_diff_hrs") >= min_hours).distinct()
    link_cols = links.where(F.col("movement_id").isNotNull()).select("order_id", "movement_id")
    delivered = B.filter_delivered_movements(movements).select(
        F.col("id").alias("movement_id"), "brokerage_status"
    ).distinct()
    joined = (
        flagged.join(moves, "order_id")
        .join(shippers, "shipper_stop_id")
        .join(link_cols, "order_id")
        .join(delivered, "movement_id")
    )
    ordered = [F.col(c).asc_nulls_first() for c in LEGACY_COLUMNS]
    return joined.select(*LEGACY_COLUMNS).distinct().orderBy(*ordered).limit(n)
