"""Mixing sources to target weights by balanced sampling with the cube method.

Every source has a share of the whole; a document's expected number of copies is
its source's target over its source's size. The whole part is taken for certain.
The fraction is an inclusion probability, and the cube method rounds it: it
takes three undecided documents at a time, moves their probabilities along the
one direction that changes neither the expected size nor the expected number of
documents, and stops when one of them reaches 0 or 1.

Documents are decided in chunks of bounded length. Each chunk leaves a dozen
undecided; these are gathered into new chunks, level by level, until one chunk
per source is left. Its last undecided documents are rounded, and a few documents
of fitting size change sides to bring the source's size back to its target.
Random steps are seeded from the chunk, so a rerun mixes the same documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwright.session import work_dir
from billwright.sources.store import write_table

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
CHUNK = 2000
LANDING = 12
WAITING = 10


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: weighted shares of the total size, at most ``most`` x a size.

    Weights repeat over the sources in code-point order, NULL last. What a capped source leaves is shared among the
    others by weight. Sources are capped in the order of size over weight, so running sums find where capping ends.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*map(F.lit, weights)), (rank - 1) % len(weights)).cast("double")
    capped = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    tightest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = tightest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rate = capped.withColumn("rate", left / open_weight)
    # The rate at the first source that stays under its cap holds for all sources after it.
    final = F.min(F.when(F.col("cap") >= F.col("rate") * F.col("weight"), F.struct(
        (F.col("cap") / F.col("weight")).alias("order"), F.col("rate"))))
    return rate.withColumn("final", final.over(whole)).select(
        "source", "source_size", F.least("cap", F.col("final.rate") * F.col("weight")).alias("target"))


def fly(sizes: np.ndarray, chances: np.ndarray, seed: int) -> np.ndarray:
    """Move ``chances`` to 0 or 1, keeping their sum and their sum weighted by ``sizes``; up to two may stay between."""
    chances = chances.astype(float).copy()
    draw = iter(np.random.default_rng(seed).random(2 * len(sizes) + 4).tolist())
    size, chance = sizes.tolist(), chances.tolist()
    active: list[int] = []
    for unit in range(len(size)):
        if 0 < chance[unit] < 1:
            active.append(unit)
        while len(active) == 3 or len(active) == 2 and size[active[0]] == size[active[1]]:
            if len(active) == 2:
                way = (1.0, -1.0)
            else:
                i, j, k = (size[u] for u in active)
                way = (float(j - k), float(k - i), float(i - j)) if i != j or j != k else (1.0, -1.0, 0.0)
            up = min((1 - chance[u]) / w if w > 0 else -chance[u] / w for u, w in zip(active, way) if w)
            down = min(chance[u] / w if w > 0 else (chance[u] - 1) / w for u, w in zip(active, way) if w)
            step = up if next(draw) * (up + down) < down else -down
            for u, w in zip(active, way):
                moved = chance[u] + step * w
                chance[u] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            active = [u for u in active if 0 < chance[u] < 1]
    return np.array(chance)


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Round the last ``chances``, then flip up to ``LANDING`` documents to undo what rounding added or took."""
    decided = np.round(chances)
    for _ in range(LANDING):
        excess = float((decided - chances) @ sizes)
        after = np.abs(excess + np.where(decided == 1, -1, 1) * sizes)
        if not len(after) or after.min() >= abs(excess):
            break
        best = int(np.argmin(after))
        decided[best] = 1 - decided[best]
    return decided


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
        chunk: int = CHUNK) -> DataFrame:
    """(source, doc_id, source_size, target, copies): how often the mix takes each document.

    ``documents`` has doc_id, source and size. Rows that share both doc_id and source (NULLs included) are one unit
    and share their number of copies. A source without any size has target 0 and no copies.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "mix")
    units = write_table(documents.groupBy("source", "doc_id").agg(F.sum("size").alias("size")), f"{folder}/units")
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("units"))
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    targets = write_table(targets.withColumnRenamed("source", "_source"), f"{folder}/targets")
    same = F.col("source").eqNullSafe(F.col("_source"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = units.join(targets, same).withColumn("expected", expected).select(
        "source", "doc_id", "size", "source_size", "target", F.floor("expected").alias("whole"),
        (F.col("expected") - F.floor("expected")).alias("chance"))
    kind = units.schema["doc_id"].dataType
    open_ = planned.select("source", F.col("doc_id").cast("string"), "size", "chance")  # as text, ids stay exact beside NULLs

    decided, level = [], 0
    while True:
        counts = open_.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / chunk).alias("chunks"))
        open_ = open_.join(counts.withColumnRenamed("source", "_source"), same).withColumn(
            "chunk", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.col("chunks"))).drop("_source")

        def decide(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["doc_id", "size"], ignore_index=True)
            sizes, chances = rows["size"].to_numpy(), rows["chance"].to_numpy()
            seed = zlib.crc32(f"{rows['source'][0]}/{rows['chunk'][0]}/{rows['chunks'][0]}".encode())
            last = rows["chunks"][0] == 1
            flying = np.ones(len(rows), bool)
            if not last:  # a few documents of all sizes wait for the next level, where they help to land
                flying[np.argsort(sizes, kind="stable")[np.linspace(0, len(rows) - 1, WAITING).astype(int)]] = False
            chances = chances.copy()
            chances[flying] = fly(sizes[flying], chances[flying], seed)
            return rows[["source", "doc_id", "size"]].assign(chance=land(sizes, chances) if last else chances)

        flown = write_table(open_.groupBy("source", "chunk").applyInPandas(
            decide, open_.select("source", "doc_id", "size", F.lit(0.0).alias("chance")).schema),
            f"{folder}/level={level}")
        decided.append(flown.where("chance IN (0, 1)"))
        open_ = flown.where("chance > 0 AND chance < 1")
        level += 1
        if open_.isEmpty():
            break
    chosen = decided[0]
    for more in decided[1:]:
        chosen = chosen.unionByName(more)
    chosen = chosen.select(F.col("source").alias("_source"), F.col("doc_id").cast(kind).alias("_doc_id"), "chance")
    return planned.drop("chance").join(chosen, same & F.col("doc_id").eqNullSafe(F.col("_doc_id"))).select(
        "source", "doc_id", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))
