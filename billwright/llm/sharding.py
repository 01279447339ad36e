"""Placing records into shards of near-equal size through fixed virtual slots.

A record's slot is a hash of its id and never changes. Bytes are summed per
slot, and a small stored table maps each slot to a shard. Rebalancing edits that
table: slots are taken from the largest down, a slot stays where the previous
version put it while its shard has room, and otherwise moves to the shard that
holds least. Every edit is a new version beside the old ones, so a reader can
still resolve placements made earlier, and a later run over more records edits
the newest version, so that most records stay in their shard.

Only the slot table, whose length is a parameter, is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwright.session import work_dir
from billwright.sources import store

SLOTS = 4096
MAP = "version int, virtual_slot int, shard int"


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The fixed virtual slot of a record; a NULL key has one too."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def first_map(slot_sizes: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the map: slots dealt to shards in turn, whatever they hold."""
    return slot_sizes.select(F.lit(1).alias("version"), "virtual_slot",
                             F.pmod("virtual_slot", F.lit(shards)).cast("int").alias("shard"))


def rebalance(current: DataFrame, slot_sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of the map ``current``, edited so that bytes per shard come near equal.

    ``slot_sizes`` has virtual_slot, bytes and rows. Ties go to the smaller slot and the smaller shard.
    """
    sized = current.join(slot_sizes, "virtual_slot").select("version", "virtual_slot", "shard", "bytes")
    ordered = F.sort_array(F.collect_list(
        F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "shard", "bytes")))
    table = sized.agg(ordered.alias("slots"), F.sum("bytes").alias("total"), F.max("version").alias("version"))
    room = F.ceil(F.col("total") / shards)
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"),
    )

    def step(state: Column, slot: Column) -> Column:
        loads = state["loads"]
        stays = F.get(loads, slot["shard"]) + slot["bytes"] <= room
        least = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        place = F.array(F.when(stays, slot["shard"]).otherwise(least))
        return F.get(F.transform(place, lambda to: F.struct(
            F.transform(loads, lambda load, i: load + F.when(i == to, slot["bytes"]).otherwise(0)).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), to.alias("shard"))))
            .alias("placed"),
        )), F.lit(0))

    placed = F.aggregate("slots", start, step, lambda state: state["placed"])
    return table.select((F.col("version") + 1).alias("version"), F.explode(placed).alias("p")).select(
        "version", "p.virtual_slot", "p.shard")


def slot_map(spark: SparkSession, maps: str) -> DataFrame | None:
    """The newest version stored under ``maps``; None when there is none."""
    for name in reversed(store.subfolders(spark, maps)):
        if store.done(spark, f"{maps}/{name}"):
            return store.read_once(spark, f"{maps}/{name}", MAP)
    return None


def edit_map(maps: str, slot_sizes: DataFrame, shards: int) -> DataFrame:
    """Store the next version of the map under ``maps``, rebalanced for ``slot_sizes``, and return it.

    ``slot_sizes`` has a row for every slot. A new folder gets version 1, dealt in turn, and then version 2.
    """
    spark = slot_sizes.sparkSession
    current = slot_map(spark, maps)
    if current is None:
        current = store.write_once(first_map(slot_sizes, shards), f"{maps}/{1:08d}")
    version, slots = current.agg(F.max("version"), F.count("version")).first()
    if slots != slot_sizes.count():
        raise ValueError(f"the map under {maps} has {slots} slots; the number of slots never changes")
    return store.write_once(rebalance(current, slot_sizes, shards), f"{maps}/{version + 1:08d}")


def assign_shards(records: DataFrame, key: str, size: str, order: list[str], shards: int = 8,
                  slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """``records`` with virtual_slot, shard and slot, its place in the shard (from 0, without gaps).

    ``order`` names columns that order the records of one virtual slot. ``maps`` is the folder of the stored map, which
    this run edits; a new one by default. No records give no rows. Columns of the added names are replaced.
    """
    spark = records.sparkSession
    folder = work_dir(spark, "shards")
    held = store.write_table(records.withColumn("virtual_slot", slot_of(F.col(key), slots)), f"{folder}/records")
    sizes = held.groupBy("virtual_slot").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows"))
    every = spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    sizes = store.write_table(every.join(sizes, "virtual_slot", "left").na.fill(0, ["bytes", "rows"]), f"{folder}/slot_sizes")
    stored = edit_map(maps or f"{folder}/slot_map", sizes, shards)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    current = stored.join(sizes, "virtual_slot").select(
        "virtual_slot", F.col("shard"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (held.drop("shard", "slot").withColumn("_place", place)
            .join(F.broadcast(current), "virtual_slot")  # at most one row per slot
            .withColumn("slot", (F.col("_first") + F.col("_place")).cast("long")).drop("_first", "_place"))
