"""A stored current state in buckets by id, brought up to date one daily batch at a time.

A batch touches few ids of a large state. The state is therefore partitioned by a
hash of the id, and a batch rewrites only the buckets that hold its ids, through
Spark's dynamic partition overwrite; all other files stay as they are.

Stored rows name the batch they came with. A batch that is merged again, after a
failure or by mistake, first takes out its own rows, so nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from billwright.functions.timecols import as_date, midnight_micros
from billwright.operators.snapshot import latest_rows, valid_versions

BUCKETS = 64


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def _placed(rows: DataFrame, batch: dt.date, buckets: int) -> DataFrame:
    return rows.withColumn("_batch", F.lit(batch)).withColumn("_bucket", _bucket(buckets))


def _write(rows: DataFrame, path: str) -> None:
    """Write whole buckets, one task each; buckets without rows stay as they are."""
    rows.repartition("_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "_bucket").parquet(path)


def stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """All stored rows with their batch and bucket; ``like`` has the columns of the log."""
    added = [StructField("_batch", DateType()), StructField("_bucket", IntegerType())]
    return spark.read.schema(StructType([*like.schema.fields, *added])).parquet(path)


def merge_day(log: DataFrame, path: str, day: dt.date, buckets: int = BUCKETS) -> list[int]:
    """Merge the rows committed on one UTC day into the state at ``path``; return the buckets that were rewritten.

    For each id a newer version replaces all stored rows, an equal version joins them and an older one is ignored.
    """
    committed = F.unix_micros("commit_ts")
    start, end = midnight_micros(day), midnight_micros(day + dt.timedelta(days=1))
    batch = _placed(log.where(valid_versions(log) & (committed >= start) & (committed < end)), day, buckets)
    touched = sorted(row._bucket for row in batch.select("_bucket").distinct().collect())  # at most ``buckets`` numbers
    if touched:
        kept = stored(log.sparkSession, path, log).where(F.col("_bucket").isin(touched) & (F.col("_batch") != day))
        _write(latest_rows(kept.unionByName(batch)), path)
    return touched


def merge_days(log: DataFrame, path: str, first_day: dt.date | str, last_day: dt.date | str | None = None,
               buckets: int = BUCKETS) -> DataFrame:
    """Store the state before ``first_day`` in a new folder ``path``, merge each day up to ``last_day``, return the state.

    ``last_day`` defaults to the last UTC commit date of ``log``. The folder must be new: only files written by this
    run are ever replaced. A later run starts from the log's rows before its own first day.
    """
    spark, first = log.sparkSession, as_date(first_day)
    if last_day is None:
        newest = log.agg(F.max(F.unix_seconds("commit_ts"))).first()[0]
        last_day = first if newest is None else dt.date(1970, 1, 1) + dt.timedelta(days=newest // 86_400)
    before = log.where(F.unix_micros("commit_ts") < midnight_micros(first))
    start = _placed(latest_rows(before), first - dt.timedelta(days=1), buckets)
    start.repartition("_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(path)
    day = first
    while day <= as_date(last_day):
        merge_day(log, path, day, buckets)
        day += dt.timedelta(days=1)
    return stored(spark, path, log).select(*log.columns)
