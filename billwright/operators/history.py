"""What the versions of an entity say about its past: periods of validity, waiting times, dwell times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwright.functions.timecols import hours_between, utc_date
from billwright.operators import billing as B
from billwright.operators.scans import min_over_higher
from billwright.operators.snapshot import latest_rows, valid_versions


def with_validity(log: DataFrame) -> DataFrame:
    """Rows of ``log`` that were ever current, with ``valid_from`` and ``valid_to`` (NULL while still current).

    A row is valid from its commit until the first commit of a higher version of its id. A row that such a version
    preceded was never current and is left out. Ties and exact repeats stay. Whole rows are shuffled once.
    """
    ends = min_over_higher(log.where(valid_versions(log)), "id", "transact_id", "commit_ts", "valid_to")
    dated = ends.withColumn("valid_from", F.col("commit_ts"))
    return dated.where("valid_to IS NULL OR valid_to > valid_from").select(*log.columns, "valid_from", "valid_to")


def rows_at(history: DataFrame, at: Column) -> DataFrame:
    """The rows of a stored history that were current at a moment."""
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def billing_delays(orders: DataFrame) -> DataFrame:
    """Per UTC week of delivery: orders delivered, orders flagged since, and the median and 90% waiting hours.

    An order counts from its first commit as delivered, unless its first version was delivered already. It is flagged
    by its first commit with the flag set that is not earlier. Percentiles are exact: each is read off the running
    count of waiting times, so no task gathers the orders of a week.
    """
    rows = orders.where(valid_versions(orders))
    is_delivered = F.col("status") == B.DELIVERED_STATUS
    delivered = rows.groupBy("id").agg(
        F.min(F.when(is_delivered, F.col("commit_ts"))).alias("delivered_at"),
        F.min(F.when(is_delivered, F.col("transact_id"))).alias("_delivered"), F.min("transact_id").alias("_first"),
    ).where("_delivered > _first").select("id", "delivered_at")
    flags = rows.where(F.col("ready_to_bill") == "Y").select("id", "commit_ts")
    flagged = flags.join(delivered, "id").where("commit_ts >= delivered_at").groupBy("id").agg(
        F.min("commit_ts").alias("flagged_at"))
    day = utc_date("delivered_at")
    waits = delivered.join(flagged, "id", "left").select(
        F.date_sub(day, F.weekday(day)).alias("week"),
        hours_between(F.col("delivered_at"), F.unix_micros("flagged_at")).alias("hours"))
    counts = waits.groupBy("week", "hours").agg(F.count(F.lit(1)).alias("_orders"))
    week = Window.partitionBy("week")
    flagged_orders = F.when(F.col("hours").isNotNull(), F.col("_orders"))
    running = counts.withColumn("_total", F.sum(flagged_orders).over(week)).withColumn(
        "_so_far", F.sum(flagged_orders).over(week.orderBy(F.asc_nulls_last("hours"))))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("_so_far") * 100 >= F.col("_total") * percent, F.col("hours")))

    return running.groupBy("week").agg(
        F.sum("_orders").alias("delivered"), F.coalesce(F.sum(flagged_orders), F.lit(0)).alias("flagged"),
        percentile(50).alias("p50_hours"), percentile(90).alias("p90_hours"))


def dwell_hours(stops: DataFrame) -> DataFrame:
    """Stops per type and whole hours between arrival and departure, over the current rows of the stop log.

    ``reversed`` counts the stops that left before they arrived. A stop whose tied rows disagree is in several groups.
    """
    hours = hours_between(F.col("actual_arrival"), F.unix_micros("actual_departure"))
    backwards = F.coalesce(F.col("actual_departure") < F.col("actual_arrival"), F.lit(False))
    # Each stop is counted once per group; grouping by its id first needs no shuffle after the current rows.
    per_stop = latest_rows(stops).groupBy("id", "stop_type", hours.alias("dwell_hours")).agg(F.max(backwards).alias("_reversed"))
    return per_stop.groupBy("stop_type", "dwell_hours").agg(
        F.count(F.lit(1)).alias("stops"), F.count(F.when(F.col("_reversed"), F.lit(1))).alias("reversed"))
