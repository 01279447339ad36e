"""Exact search for the vectors with the highest inner products, with block-at-a-time pruning.

Vectors are stored in blocks of neighbours. For each block and component the
highest and lowest value are kept; the larger product with the query's component,
summed over components, bounds every score in the block. A query visits blocks
from the highest bound down and scores whole blocks, until the next bound is
below its k-th best score. No vector that belongs in the result can be missed.

Vectors are dealt into parts and queries into groups, both of bounded size, and
each part meets each group in one task; the parts' best rows are then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwright.session import work_dir
from billwright.sources.store import write_table

PART = 8192
QUERY_GROUP = 16_384
BLOCK = 128


def scaled(embedding: Column, scale: int = 1024) -> Column:
    """Components as whole numbers: floor(``scale`` * x). NULL for a vector that is NULL or has a NULL, NaN or infinity."""
    unusable = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~unusable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def search_part(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                query_copies: np.ndarray, queries: np.ndarray, k: int,
                block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of the query, vector id, score) of the ``k`` best vectors of this part for each query, itself left out.

    ``copies`` tells apart rows that have the same id and vector.
    """
    exact = float(np.abs(vectors).max(initial=1)) * float(np.abs(queries).max(initial=1)) * vectors.shape[1] < 2.0**53
    kind = np.float64 if exact else object  # products beyond 53 bits are computed with unbounded integers
    strongest = np.abs(vectors).argmax(axis=1) if vectors.shape[1] else np.zeros(len(vectors), int)
    order = np.lexsort((ids, vectors[np.arange(len(vectors)), strongest] if vectors.shape[1] else ids, strongest))
    ids, copies, vectors = ids[order], copies[order], vectors[order].astype(kind)
    queries = queries.astype(kind)
    starts = np.arange(0, len(ids), block)
    highest, lowest = (f.reduceat(vectors, starts, axis=0) for f in (np.maximum, np.minimum))
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    visits = np.argsort(-bounds.astype(float), axis=1, kind="stable")
    best = [(np.zeros(0, kind), np.zeros(0, ids.dtype)) for _ in query_ids]
    open_ = np.arange(len(query_ids))
    for turn in range(len(starts)):
        open_ = np.array([q for q in open_ if len(best[q][0]) < k or bounds[q, visits[q, turn]] >= best[q][0][-1]], int)
        if not len(open_):
            break
        for b in np.unique(visits[open_, turn]):
            asking = open_[visits[open_, turn] == b]
            rows = slice(starts[b], starts[b] + block)
            scores = queries[asking] @ vectors[rows].T
            for q, score in zip(asking, scores):
                kept, names = best[q]
                good = (ids[rows] != query_ids[q]) | (copies[rows] != query_copies[q])
                if not good.all():
                    good |= (vectors[rows] != queries[q]).any(axis=1)
                if len(kept) == k:
                    good &= score >= kept[-1]
                score, found = np.append(kept, score[good]), np.append(names, ids[rows][good])
                top = np.lexsort((found, -score))[:k]
                best[q] = score[top], found[top]
    sizes = [len(names) for _, names in best]
    return (np.repeat(np.arange(len(sizes)), sizes), np.concatenate([n for _, n in best]),
            np.concatenate([s for s, _ in best]).astype(np.int64))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, part: int = PART, group: int = QUERY_GROUP) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query, ties to the smaller vec_id.

    Both inputs have vec_id and vector (whole numbers). A row is never its own result, but others with its id can be;
    each row of ``queries`` has its own ranks. Rows with a NULL id or vector take no part, and missing components of
    shorter vectors count as 0.
    """
    folder = work_dir(vectors.sparkSession, "vector-search")

    def dealt(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
        rows = rows.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL")
        rows = rows.groupBy("vec_id", "vector").count().select(
            "vec_id", "vector", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("copy"))
        rows = write_table(rows.withColumn("row", F.monotonically_increasing_id()), f"{folder}/{name}")
        parts = -(-rows.count() // size) or 1
        return rows.withColumn(name, F.pmod(F.xxhash64("vec_id", "row"), F.lit(parts)).cast("int")), parts

    held, parts = dealt(vectors, "part", part)
    asked, groups = dealt(queries, "asking", group)
    held = held.withColumn("asking", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def meet(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(max(map(len, held["vector"])), max(map(len, asked["vector"])))
        matrices = []
        for rows in (held, asked):
            matrix = np.zeros((len(rows), width), np.int64)
            for i, vector in enumerate(rows["vector"]):
                matrix[i, :len(vector)] = vector
            matrices.append(matrix)
        query, ids, scores = search_part(held["vec_id"].to_numpy(), held["copy"].to_numpy(), matrices[0],
                                         asked["vec_id"].to_numpy(), asked["copy"].to_numpy(), matrices[1], k)
        return pd.DataFrame({"row": asked["row"].to_numpy()[query], "query_id": asked["vec_id"].to_numpy()[query],
                             "vec_id": ids, "score": scores})

    best = held.groupBy("part", "asking").cogroup(asked.groupBy("part", "asking")).applyInPandas(
        meet, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
