"""Moving settled orders and everything that belongs to them out of the change logs.

An order is settled when it is billed or void and has not changed for a while. Its
stops, links and movements go with it unless an order or link that remains still
needs them, so no later billing selection can notice. Entities move whole, with
all their rows. Archived and remaining rows are written as new tables; the logs
themselves are left as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.functions.timecols import MICROS_PER_HOUR, epoch_micros
from billwright.operators.snapshot import latest_rows
from billwright.sources.store import write_table
from billwright.sources.tables import union_logs


def settled_orders(orders: DataFrame, now: dt.datetime | str, hours: int) -> DataFrame:
    """Ids whose current rows are all billed or void and whose rows are all older than ``hours``."""
    closed = F.coalesce(F.col("ready_to_bill") == "Y", F.lit(False)) | F.coalesce(F.col("status") == "V", F.lit(False))
    done = latest_rows(orders).groupBy("id").agg(F.min(closed).alias("_closed")).where("_closed").select("id")
    last_change = orders.groupBy("id").agg(F.max(F.unix_micros("commit_ts")).alias("_last"))
    return done.join(last_change.where(F.col("_last") < epoch_micros(now) - hours * MICROS_PER_HOUR), "id").select("id")


def _whole(rows: DataFrame, key: str, column: str, known: DataFrame) -> DataFrame:
    """Values of ``key`` whose rows all have a ``column`` among the ids of ``known``."""
    marked = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(column).alias("id")).join(
        known.select("id", F.lit(True).alias("_known")), "id", "left")
    all_known: Column = F.min(F.coalesce("_known", F.lit(False)))
    return marked.groupBy(F.col("_key").alias("id")).agg(all_known.alias("_all")).where("_all").select("id")


def archive_settled(logs: dict[str, DataFrame], folder: str, now: dt.datetime | str, hours: int = 200) -> DataFrame:
    """Write ``archive/<log>`` and ``active/<log>`` under a new ``folder``; return the archived entities and their rows."""
    orders, stops, links, movements = (
        logs[name] for name in ("order_changes", "stop_changes", "movement_order_changes", "movement_changes"))
    ids = {"order_changes": write_table(settled_orders(orders, now, hours), f"{folder}/ids/order_changes")}
    remaining = orders.join(ids["order_changes"], "id", "left_anti")
    needed = remaining.select(F.explode(F.array("shipper_stop_id", "consignee_stop_id")).alias("id")).distinct()
    free_stops = _whole(stops, "id", "order_id", ids["order_changes"]).join(needed, "id", "left_anti")
    ids["stop_changes"] = write_table(free_stops, f"{folder}/ids/stop_changes")
    ids["movement_order_changes"] = write_table(
        _whole(links, "id", "order_id", ids["order_changes"]), f"{folder}/ids/movement_order_changes")
    free_movements = _whole(links.withColumnRenamed("id", "link_id"), "movement_id", "link_id", ids["movement_order_changes"])
    ids["movement_changes"] = write_table(free_movements, f"{folder}/ids/movement_changes")
    archived = {}
    for name, log in logs.items():
        archived[name] = write_table(log.join(ids[name], "id", "left_semi").select(*log.columns), f"{folder}/archive/{name}")
        write_table(log.join(ids[name], "id", "left_anti").select(*log.columns), f"{folder}/active/{name}")
    return union_logs(archived, lambda rows: rows.groupBy("id").agg(F.count(F.lit(1)).alias("rows")))
