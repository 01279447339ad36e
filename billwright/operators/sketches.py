"""Approximate counts and quantiles with Spark's built-in sketches.

``theta_sketch_agg`` (a distinct-count sketch) and ``percentile_approx`` (a
mergeable quantile summary) both combine map-side, so each task ships one
small sketch per group instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.timecols import seconds_between
from billwright.sources.manifest import latest_listing
from billwright.sources.tables import union_logs

# Log2 of the entries a distinct-count sketch keeps: counts up to that size are exact.
DISTINCT_SIZE = 14
# Rank accuracy of the quantile summary (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_ids(logs: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct non-null ids per log; exact while they fit the sketch."""
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("id", DISTINCT_SIZE))
    return union_logs(logs, lambda df: df.agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("approx_ids")))


def quantile_columns(values: str) -> list:
    q = F.percentile_approx(values, QUANTILES, QUANTILE_ACCURACY)
    return [q[i].cast("double").alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)]


def file_lag_quantiles(logs: dict[str, DataFrame], listing: DataFrame) -> DataFrame:
    """Per log: rows from listed files and quantiles of seconds from commit to file landing."""
    landed = latest_listing(listing).select(
        F.col("path").alias("source_file"), F.col("last_modified").alias("_landed")
    )

    def lags(df: DataFrame) -> DataFrame:
        joined = df.select("source_file", "commit_ts").join(landed, "source_file")
        return joined.select(seconds_between(F.col("commit_ts"), F.col("_landed")).alias("lag")).agg(
            F.count(F.lit(1)).alias("rows"), *quantile_columns("lag")
        ).where(F.col("rows") > 0)

    return union_logs(logs, lags)


def value_quantiles(df: DataFrame, column: str) -> DataFrame:
    """Exact row count and approximate quantiles of the non-null values of ``column``."""
    values = df.where(F.col(column).isNotNull())
    return values.agg(F.count(F.lit(1)).alias("rows"), *quantile_columns(column))
