"""Running scans over each key's versions that stay balanced when one key is huge.

A window partitioned by key puts all versions of a key into one task; a
trailer-pool stop updated all day would make that task a straggler. For keys with
more than ``2 ** bits`` rows, these scans cut the version numbers into fixed blocks
of ``2 ** bits`` and run the window inside each block of a key. With one row per key
and version, no block can hold more rows than version numbers, whatever the data.
What a block needs from its neighbours is one value, found by the same scan over one
row per block; for that, the blocks are themselves cut into blocks, once per entry of
``BLOCK_BITS``. All other keys stay whole and need nothing beyond their own window,
so whole rows can be scanned at the cost of one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = (20, 22)
BUCKETS = 1 << 16


def in_blocks(df: DataFrame, key: str, order: str, bits: Sequence[int] = BLOCK_BITS) -> DataFrame:
    """Add ``_block``: the block of ``order`` that a row of a key with many rows is in, NULL for all other keys.

    Rows are counted per hash bucket of keys, which takes next to no shuffle; small keys that share the bucket of a
    large one are cut into blocks too. The scans below use the column if it is there, so rows can be counted before a join.
    """
    if not bits:
        return df.withColumn("_block", F.lit(None).cast("bigint"))
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("_bucket")
    busy = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 2 ** bits[0])
    return df.select("*", bucket).join(F.broadcast(busy), "_bucket", "left").select(
        *df.columns, F.when(F.col("_rows").isNotNull(), _block(order, bits)).alias("_block"))


def _block(order: str, bits: Sequence[int]) -> Column:
    return F.shiftright(F.col(order).cast("bigint"), bits[0])


def _blocked(df: DataFrame, key: str, order: str, bits: Sequence[int]) -> DataFrame:
    return df if "_block" in df.columns else in_blocks(df, key, order, bits)


def _of_blocks(blocks: DataFrame, bits: Sequence[int]) -> DataFrame:
    """One row per block, made ready for the scan over blocks: its number is ``_at``."""
    at = blocks.withColumnRenamed("_block", "_at")
    return at.withColumn("_block", _block("_at", bits)) if bits else at


def min_over_higher(
    df: DataFrame, key: str, order: str, value: str, out: str, bits: Sequence[int] = BLOCK_BITS
) -> DataFrame:
    """Add ``out``: the minimum of ``value`` over the key's rows with a strictly higher ``order``.

    Several rows may share a key and an ``order``, which must be integral.
    """
    if not bits:
        return _min_above(df, [key], order, value, out)
    blocked = _blocked(df, key, order, bits)
    least = blocked.where("_block IS NOT NULL").groupBy(key, "_block").agg(F.min(value).alias("_least"))
    carry = min_over_higher(_of_blocks(least, bits[1:]), key, "_at", "_least", "_carry", bits[1:]).where(
        F.col("_carry").isNotNull()).select(key, F.col("_at").alias("_block"), "_carry")
    local = _min_above(blocked, [key, "_block"], order, value, "_local")
    return local.join(carry, [key, "_block"], "left").select(
        *(c for c in df.columns if c != "_block"), F.least("_local", "_carry").alias(out)
    )


def _min_above(df: DataFrame, parts: list[str], order: str, value: str, out: str) -> DataFrame:
    window = Window.partitionBy(*parts).orderBy(F.col(order).desc())
    # Of rows that share an order, the first has seen higher ones only: its minimum is the greatest, or NULL.
    seen = F.struct(F.col("_seen").isNull(), F.col("_seen").alias("least"))
    return df.withColumn("_seen", F.min(value).over(window.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        out, F.max(seen).over(window.rangeBetween(Window.currentRow, Window.currentRow))["least"]).drop("_seen")


def previous_value(
    df: DataFrame, key: str, order: str, value: str, out: str, bits: Sequence[int] = BLOCK_BITS
) -> DataFrame:
    """Add ``out``: ``value`` of the key's row with the next lower ``order`` (NULL for the first).

    Also adds ``_is_first`` (the key's lowest ``order``). ``df`` should hold one
    row per (key, order); ``order`` must be integral.
    """
    if not bits:
        by_order = Window.partitionBy(key).orderBy(order)
        return df.withColumn(out, F.lag(value).over(by_order)).withColumn(
            "_is_first", F.row_number().over(by_order) == 1
        )
    blocked = _blocked(df, key, order, bits)
    tails = blocked.where("_block IS NOT NULL").groupBy(key, "_block").agg(F.max_by(value, order).alias("_tail"))
    carry = previous_value(
        _of_blocks(tails, bits[1:]), key, "_at", "_tail", "_before", bits[1:]
    ).where(~F.col("_is_first")).select(key, F.col("_at").alias("_block"), "_before", F.lit(True).alias("_follows"))
    in_block = Window.partitionBy(key, "_block").orderBy(order)
    local = blocked.withColumn("_local", F.lag(value).over(in_block)).withColumn(
        "_leads", F.row_number().over(in_block) == 1
    )
    return local.join(carry, [key, "_block"], "left").select(
        *(c for c in df.columns if c != "_block"),
        F.when(F.col("_leads"), F.col("_before")).otherwise(F.col("_local")).alias(out),
        (F.col("_leads") & F.col("_follows").isNull()).alias("_is_first"),
    )
