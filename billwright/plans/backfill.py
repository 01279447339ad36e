"""Replay the ready-to-bill selection for every day of a date range.

For day ``D`` the selection sees only log rows committed before ``D`` 00:00 UTC
and measures departure ages to that midnight. A row is first seen on the day
after its commit, and later days see it too, so all days are selected at once
over ranges of days (see ``operators.run_ranges``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.functions.timecols import MICROS_PER_HOUR, as_date, utc_date
from billwright.operators.run_ranges import candidate_ranges
from billwright.operators.snapshot import valid_versions

MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _day_number(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def seen_from_day(log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Valid rows with ``_from``, the number of the first day of the range that sees them; the rest are left out."""
    day = F.unix_date(utc_date("commit_ts")) + 1
    return log.where(valid_versions(log) & (day <= _day_number(last_day))).withColumn(
        "_from", F.greatest(day, F.lit(_day_number(first_day)))
    )


def daily_candidates(
    orders: DataFrame,
    stops: DataFrame,
    links: DataFrame,
    movements: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    min_hours: int = 48,
) -> DataFrame:
    """Candidate rows of every day, with the day in ``as_of``."""
    seen = (seen_from_day(log, first_day, last_day) for log in (orders, stops, links, movements))
    found = candidate_ranges(*seen, _day_number(last_day))
    return (
        found.withColumn("_day", F.explode(F.sequence("_from", "_until")))
        .where(_hours_to_day("actual_departure") >= min_hours)
        .select(F.date_from_unix_date("_day").alias("as_of"), "order_id")
    )


def _hours_to_day(ts: str) -> Column:
    midnight = F.col("_day").cast("bigint") * F.lit(MICROS_PER_DAY)
    return F.call_function("div", midnight - F.unix_micros(F.col(ts)), F.lit(MICROS_PER_HOUR))


def daily_billable_backfill(
    spark: SparkSession,
    orders: DataFrame,
    stops: DataFrame,
    links: DataFrame,
    movements: DataFrame,
    first_day: dt.date | str,
    last_day: dt.date | str,
    min_hours: int = 48,
) -> DataFrame:
    """Candidate rows and distinct orders per day; days without candidates report 0."""
    first, last = as_date(first_day), as_date(last_day)
    per_day = daily_candidates(orders, stops, links, movements, first, last, min_hours).groupBy(
        "as_of"
    ).agg(F.count(F.lit(1)).alias("candidate_rows"), F.count_distinct("order_id").alias("orders"))
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("as_of")
    )
    return calendar.join(per_day, "as_of", "left").select(
        "as_of",
        F.coalesce("candidate_rows", F.lit(0)).cast("bigint").alias("candidate_rows"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )
