"""Which orders became billable or stopped being so between two days, and why.

Both days are selected at once: the later one sees every row that the earlier one
sees (see ``operators.run_ranges``). The billing tests are then worked out only
for the orders that changed, on the day that leaves them out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwright.functions.timecols import as_date, hours_since, midnight_micros
from billwright.operators import billing as B
from billwright.operators.run_ranges import candidate_ranges, current_ranges
from billwright.operators.snapshot import valid_versions
from billwright.sources.store import write_table

TESTS = ["delivered", "mode_ok", "charge_ok", "unbilled", "stops_found", "single_move", "delivered_move", "aged"]


def _old_enough(days: list[dt.date], min_hours: int) -> Column:
    """Whether ``actual_departure`` is old enough on the day numbered ``run``."""
    ages = F.when(F.col("run") == 0, hours_since("actual_departure", days[0])).otherwise(hours_since("actual_departure", days[1]))
    return F.coalesce(ages >= min_hours, F.lit(False))


def candidate_changes(
    orders: DataFrame, stops: DataFrame, links: DataFrame, movements: DataFrame, from_date: dt.date | str,
    to_date: dt.date | str, folder: str, min_hours: int = 48,
) -> DataFrame:
    """One row per order that is billable on one of two days only: what changed and the tests it passes on the other.

    Each day sees the rows committed before its midnight. ``folder`` is a new folder for the changed orders, which
    are stored before their tests are worked out. An order without a current row on the other day passes no test.
    """
    days = sorted((as_date(from_date), as_date(to_date)))
    first, last = map(midnight_micros, days)

    def seen(log: DataFrame) -> DataFrame:
        committed = F.unix_micros("commit_ts")
        return log.where(valid_versions(log) & (committed < last)).withColumn("_from", F.when(committed < first, 0).otherwise(1))

    orders, stops, links, movements = map(seen, (orders, stops, links, movements))
    runs = F.explode(F.sequence("_from", "_until")).alias("run")
    found = candidate_ranges(orders, stops, links, movements, 1).select("order_id", "actual_departure", runs)
    changed = found.where(_old_enough(days, min_hours)).groupBy("order_id").agg(
        F.min("run").alias("_first"), F.max("run").alias("_last")).where("_first = _last")
    changed = write_table(changed.select("order_id", (1 - F.col("_first")).alias("run")), folder)
    tests = _tests_passed(changed, orders, stops, links, movements, days, min_hours)
    left_out_first = F.lit(0 if as_date(from_date) <= as_date(to_date) else 1)
    label = F.when(F.col("run") == left_out_first, "appeared").otherwise("disappeared")
    return changed.join(tests, ["order_id", "run"], "left").select(
        "order_id", label.alias("change"), *(F.coalesce(test, F.lit(False)).alias(test) for test in TESTS))


def _tests_passed(changed: DataFrame, orders: DataFrame, stops: DataFrame, links: DataFrame, movements: DataFrame,
                  days: list[dt.date], min_hours: int) -> DataFrame:
    """(order_id, run, tests): whether some row of the order that is current in the run passes each test.

    Each log is read once. Stops and movements are looked up for the rows of the changed orders only.
    """
    per_order = Window.partitionBy("order_id", "run")

    def of_changed(log: DataFrame, key: str) -> DataFrame:
        rows = current_ranges(log, 1).withColumnRenamed(key, "order_id")
        return rows.join(changed, "order_id").where("run BETWEEN _from AND _until").drop("_from", "_until")

    def look_up(rows: DataFrame, key: str, current: DataFrame) -> DataFrame:
        """``rows`` with the rows that ``current`` has for their ``key`` in their run; ``_found`` is NULL without any."""
        current = current.withColumnRenamed("id", "_found")
        return rows.join(current, (F.col(key) == F.col("_found")) & F.col("run").between(F.col("_from"), F.col("_until")), "left")

    delivered = B.filter_delivered_movements(current_ranges(movements.select("id", "transact_id", "brokerage_status", "_from"), 1))
    linked = of_changed(links.select("id", "transact_id", "order_id", "movement_id", "_from"), "order_id").select(
        "order_id", "run", "movement_id", F.count("movement_id").over(per_order).alias("_moves"))
    moves = look_up(linked, "movement_id", delivered).groupBy("order_id", "run").agg(
        F.max("_moves").alias("_moves"), F.max(F.col("_found").isNotNull()).alias("delivered_move"))
    passed = {
        "delivered": F.col("status") == B.DELIVERED_STATUS,
        "mode_ok": F.col("order_mode") == B.TRUCKLOAD_MODE,
        "charge_ok": F.col("total_charge") > 0,
        "unbilled": F.col("ready_to_bill") == B.UNBILLED_FLAG,
    }
    rows = of_changed(orders, "id").select(
        "order_id", "run", "shipper_stop_id", "consignee_stop_id", F.count(F.lit(1)).over(per_order).alias("_rows"),
        *(F.max(test).over(per_order).alias(name) for name, test in passed.items()))
    # Each order row is looked up by both of its stops at once.
    stop_ids = rows.withColumn("_stop_id", F.explode(F.array("shipper_stop_id", "consignee_stop_id")))
    known = current_ranges(stops.select("id", "transact_id", "actual_departure", "_from"), 1)
    whole = ["order_id", "run", "_rows", *passed]
    with_stops = look_up(stop_ids, "_stop_id", known).groupBy(*whole, "shipper_stop_id", "consignee_stop_id").agg(
        F.max(F.col("_found") == F.col("shipper_stop_id")).alias("_shipper"),
        F.max(F.col("_found") == F.col("consignee_stop_id")).alias("_consignee"),
        F.max((F.col("_found") == F.col("consignee_stop_id")) & _old_enough(days, min_hours)).alias("_aged"))
    facts = with_stops.groupBy(*whole).agg(
        F.max(F.col("_shipper") & F.col("_consignee")).alias("stops_found"), F.max("_aged").alias("aged"))
    return facts.join(moves, ["order_id", "run"], "left").withColumn("single_move", F.col("_rows") * F.col("_moves") == 1).select(
        "order_id", "run", *TESTS)
