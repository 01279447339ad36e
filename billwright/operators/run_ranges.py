"""The billing selection for many runs at once, where each run sees more rows than the one before.

Runs are numbered. Every log row has ``_from``, the first run that sees it; all
later runs see it too. Instead of selecting once per run (one scan of every log
for each), each row gets the range of runs in which it is current: from the
first that sees it until the one before the first that sees a higher version of
its id. Rows join on their keys where their ranges overlap, so nothing is
repeated per run before the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwright.operators import billing as B
from billwright.operators.snapshot import latest_rows


def current_ranges(rows: DataFrame, last: int) -> DataFrame:
    """Rows that are current in some run up to ``last``, with the runs ``_from`` to ``_until``.

    Only the newest of the rows that a run adds to an id can be current. The others
    are left out before the runs of an id are compared, however often it changed.
    """
    by_run = Window.partitionBy("id").orderBy("_from")
    earlier = F.max("transact_id").over(by_run.rangeBetween(Window.unboundedPreceding, -1))
    current = latest_rows(rows, ["id", "_from"]).withColumn("_earlier", earlier).where(
        "_earlier IS NULL OR transact_id >= _earlier")
    next_version = F.min(F.expr("CASE WHEN _earlier IS NULL OR transact_id > _earlier THEN _from END")).over(
        by_run.rangeBetween(1, Window.unboundedFollowing))
    return current.withColumn("_until", F.coalesce(next_version - 1, F.lit(last))).drop("_earlier")


def single_row_ranges(rows: DataFrame, last: int, keep: Column) -> DataFrame:
    """Rows passing ``keep``, with the runs ``_from`` to ``_until`` in which they are their key's only current row.

    A version has a single current row from the run that first sees it until the
    one before the next that adds a current row. Finding these runs takes only keys
    and versions, so of the whole rows just those passing ``keep`` are moved.
    """
    by_run = Window.partitionBy("id").orderBy("_from")
    earlier = F.max("transact_id").over(by_run.rowsBetween(Window.unboundedPreceding, -1))
    newest = latest_rows(rows.select("id", "transact_id", "_from"), ["id", "_from"]).groupBy("id", "_from").agg(
        F.max("transact_id").alias("transact_id"), F.count(F.lit(1)).alias("_rows"))
    current = newest.withColumn("_earlier", earlier).where("_earlier IS NULL OR transact_id >= _earlier")
    until = F.coalesce(F.lead("_from").over(by_run) - 1, F.lit(last))
    alone = current.withColumn("_until", until).where("_rows = 1 AND (_earlier IS NULL OR transact_id > _earlier)")
    return rows.where(keep).join(alone.drop("_rows", "_earlier"), ["id", "transact_id", "_from"])


def single_moves(links: DataFrame) -> DataFrame:
    """(id, movement_id, _from, _until): runs in which an order has exactly one link with a movement.

    ``links`` holds current ranges. The number of links changes only where a
    range starts or has ended, so it is a running sum over those runs. Where it is
    one, that link ends last of all that have started.
    """
    counted = links.where("order_id IS NOT NULL AND movement_id IS NOT NULL").select(
        F.col("order_id").alias("id"), F.struct("_until", "movement_id").alias("_link"), "_from", "_until"
    )
    change = F.explode(F.array(
        F.struct(F.col("_from").alias("run"), F.lit(1).alias("by")),
        F.struct((F.col("_until") + 1).alias("run"), F.lit(-1).alias("by")),
    ))
    changes = counted.select("id", "_link", change.alias("c")).groupBy("id", F.col("c.run").alias("_from")).agg(
        F.sum("c.by").alias("_by"), F.max("_link").alias("_link")
    )
    by_run = Window.partitionBy("id").orderBy("_from")
    return changes.select(
        "id", F.max("_link").over(by_run)["movement_id"].alias("movement_id"), "_from",
        (F.lead("_from").over(by_run) - 1).alias("_until"), F.sum("_by").over(by_run).alias("_moves")
    ).where("_moves = 1").drop("_moves")


def meet(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of both sides with the same ``on`` and a common range of runs, which becomes their range."""
    right = right.withColumnsRenamed({"_from": "_from2", "_until": "_until2"})
    return (
        left.join(right, on)
        .where("_from <= _until2 AND _from2 <= _until")
        .withColumns({"_from": F.greatest("_from", "_from2"), "_until": F.least("_until", "_until2")})
        .drop("_from2", "_until2")
    )


def _with_stops(orders: DataFrame, stops: DataFrame) -> DataFrame:
    """(id, movement_id, actual_departure, _from, _until): orders with both stops, once per pair of stop rows and common range.

    Each order row becomes a shipper row and a consignee row, so the stops are read once. An order has
    one row in any run, so matches with a common run belong to the same row. Stops are joined by role as
    well: both sides are then shuffled for the join, and a stop that many orders share can be split.
    """
    roles = F.explode(F.array(
        F.struct(F.lit("shipper").alias("role"), F.col("shipper_stop_id").alias("stop_id")),
        F.struct(F.lit("consignee").alias("role"), F.col("consignee_stop_id").alias("stop_id")),
    )).alias("_stop")
    named = orders.select("id", "movement_id", "_from", "_until", roles).select("*", "_stop.*").drop("_stop")
    known = stops.select(
        F.col("id").alias("stop_id"), F.explode(F.array(F.lit("shipper"), F.lit("consignee"))).alias("role"),
        "actual_departure", "_from", "_until")
    matches = meet(named, known, ["stop_id", "role"]).groupBy("id").agg(
        F.collect_list(F.when(F.col("role") == "shipper", F.struct("_from", "_until"))).alias("_shippers"),
        F.collect_list(F.when(F.col("role") == "consignee", F.struct("movement_id", "actual_departure", "_from", "_until")))
        .alias("_consignees"))
    shippers = matches.select("id", "_consignees", F.explode("_shippers").alias("s"))
    return shippers.select("id", "s", F.explode("_consignees").alias("c")).where(
        "s._from <= c._until AND c._from <= s._until").select(
        "id", "c.movement_id", "c.actual_departure", F.greatest("s._from", "c._from").alias("_from"),
        F.least("s._until", "c._until").alias("_until"))


def candidate_ranges(orders: DataFrame, stops: DataFrame, links: DataFrame, movements: DataFrame, last: int) -> DataFrame:
    """(order_id, actual_departure, _from, _until): rows that pass every billing test but the age, and in which runs.

    The one-run selection on ranges: rows join when they share a key and some
    run. Callers repeat only what survives every join for each of its runs.
    """
    o = single_row_ranges(orders, last, B.billable_condition()).select(
        "id", "shipper_stop_id", "consignee_stop_id", "_from", "_until"
    )
    moved = meet(o, single_moves(current_ranges(links, last)), "id")
    with_stops = _with_stops(moved, current_ranges(stops, last))
    delivered = B.filter_delivered_movements(current_ranges(movements, last)).select(
        F.col("id").alias("movement_id"), "_from", "_until"
    )
    return meet(with_stops, delivered, "movement_id").select(F.col("id").alias("order_id"), "actual_departure", "_from", "_until")
