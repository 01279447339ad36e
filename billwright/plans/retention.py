"""What the length of retention does to the billing selection.

A selection that reads only staged files misses changes whose files have expired.
The shorter the retention, the fewer rows are left, so the retention lengths form
nested runs: each landed row belongs to the shortest retention that still holds
its file and to all longer ones. All runs are selected at once over these ranges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.timecols import MICROS_PER_HOUR, as_date, as_instant, epoch_micros
from billwright.operators.billing import filter_min_age
from billwright.operators.run_ranges import candidate_ranges
from billwright.operators.snapshot import valid_versions
from billwright.sources.manifest import latest_listing

RETENTION_HOURS = tuple(range(200, 2201, 200))


def retention_coverage(
    orders: DataFrame, stops: DataFrame, links: DataFrame, movements: DataFrame, listing: DataFrame,
    now: dt.datetime | str, hours: Sequence[int] = RETENTION_HOURS, min_hours: int = 48,
) -> DataFrame:
    """Per retention length: billable orders selected, orders missed, and orders picked wrongly.

    Orders are compared with the selection over all rows that have landed by ``now``. A row lands with the latest
    listing of its source file; rows of files that are not listed never count.
    """
    hours = sorted(hours)
    landed = latest_listing(listing, now).select(F.col("path").alias("source_file"), F.unix_micros("last_modified").alias("_landed"))
    cutoffs = [epoch_micros(now) - h * MICROS_PER_HOUR for h in hours]
    shortest = F.coalesce(*(F.when(F.col("_landed") >= cutoff, F.lit(run)) for run, cutoff in enumerate(cutoffs)), F.lit(len(hours)))
    whole = len(hours)  # the run that sees every landed row

    def seen(log: DataFrame) -> DataFrame:
        return log.where(valid_versions(log)).join(landed, "source_file").withColumn("_from", shortest).drop("_landed")

    found = candidate_ranges(seen(orders), seen(stops), seen(links), seen(movements), whole)
    old_enough = filter_min_age(found, "actual_departure", as_date(as_instant(now)), min_hours)
    runs = old_enough.select("order_id", F.explode(F.sequence("_from", "_until")).alias("run")).groupBy("order_id").agg(
        F.collect_set("run").alias("runs"))  # at most one entry for each retention length and one for all rows
    in_all = F.array_contains("runs", whole)
    per_run = runs.select("runs", F.explode(F.sequence(F.lit(0), F.lit(whole - 1))).alias("run")).select(
        "run", F.expr("array_contains(runs, run)").alias("_in"), in_all.alias("_in_all"))
    counts = per_run.groupBy("run").agg(
        F.count_if("_in").alias("orders"), F.count_if(~F.col("_in") & F.col("_in_all")).alias("missed"),
        F.count_if(F.col("_in") & ~F.col("_in_all")).alias("wrong"))
    lengths = orders.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, hours))).alias("run", "retention_hours"))
    return lengths.join(counts, "run", "left").select(
        "retention_hours", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("orders", "missed", "wrong")))
