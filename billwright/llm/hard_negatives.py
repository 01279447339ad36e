"""Hard negatives for contrastive training, found exactly by the threshold algorithm.

An anchor's positives are the vectors of its own label with the highest scores, the
inner products with the anchor. A hard negative has another label and a score that
lies in a window just below that of a positive.

Candidates are dealt into parts of bounded size. A part sorts its vectors once by
each component. An anchor reads these lists together, from the top where its own
component is positive and from the bottom where it is negative, and looks up the
full score of every vector that comes by. What the lists have reached bounds the
score of all vectors not yet seen; an anchor stops as soon as this threshold is
strictly below the k-th score in each of its windows, so ties are never cut. The
best rows of all parts are then merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwright.session import work_dir
from billwright.sources.store import write_table

PART = 8192
ANCHORS = 16384
FIRST_DEPTH = 4
_MOST = 2**63 - 1


def whole_numbers(embedding: Column, scale: int) -> Column:
    """floor(``scale`` * x) of every component; NULL for a vector that is NULL or holds a NULL, NaN or infinity."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


class Lists:
    """The vectors of one part, sorted by each component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def scan(self, anchor: np.ndarray, finished: Callable[[np.ndarray, np.ndarray, float], bool]) -> tuple[np.ndarray, np.ndarray]:
        """(places, scores) of the vectors seen until ``finished(places, scores, threshold)`` or all are seen."""
        count, used = len(self.vectors), np.flatnonzero(anchor)
        if not len(used):
            return np.arange(count), np.zeros(count, self.vectors.dtype)
        forward = anchor[used] < 0
        seen, scores = np.zeros(count, bool), np.zeros(count, self.vectors.dtype)
        start, depth = 0, FIRST_DEPTH
        while True:
            rows = np.arange(start, min(depth, count))
            lists = np.where(forward, self.order[rows][:, used], self.order[count - 1 - rows][:, used])
            fresh = np.zeros(count, bool)
            fresh[lists] = True
            fresh &= ~seen
            scores[fresh] = self.vectors[fresh] @ anchor
            seen |= fresh
            places = np.flatnonzero(seen)
            threshold = (self.vectors[lists[-1], used] * anchor[used]).sum()
            if len(places) == count or finished(places, scores[places], threshold):
                return places, scores[places]
            start, depth = depth, 2 * depth


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` first of these rows: highest score, then smallest id."""
    if len(scores) > k:
        enough = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return enough[np.lexsort((ids[enough], -scores[enough]))[:k]]
    return np.lexsort((ids, -scores))


def best_in_windows(lists: Lists, anchor: np.ndarray, wanted: np.ndarray, ids: np.ndarray, k: int,
                    windows: list[tuple[int, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(places, scores) of the ``k`` first ``wanted`` vectors with a score inside each window, ends included."""

    def finished(places: np.ndarray, scores: np.ndarray, threshold: float) -> bool:
        scores = scores[wanted[places]]
        return all(threshold < low or np.count_nonzero((scores > threshold) & (scores <= high)) >= k for low, high in windows)

    places, scores = lists.scan(anchor, finished)
    places, scores = places[wanted[places]], scores[wanted[places]]
    out = []
    for low, high in windows:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        inside = inside[_first(scores[inside], ids[places[inside]], k)]
        out.append((places[inside], scores[inside]))
    return out


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.combine_chunks()
    sizes = rows.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return matrix


def _meet(held: pa.Table, asked: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best rows of one part for each anchor of one group and each of its windows."""
    if not held.num_rows or not asked.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in ("anchor", "window", "id", "score")})
    width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy().max() for t in (held, asked)), 1)
    vectors, anchors = _matrix(held["vector"], width), _matrix(asked["vector"], width)
    if float(np.abs(vectors).max()) * float(np.abs(anchors).max()) * width < 2.0**53:
        vectors, anchors = vectors.astype(float), anchors.astype(float)
    else:
        vectors, anchors = vectors.astype(object), anchors.astype(object)  # exact beyond 53 bits
    ids, rows, labels = (held[name].to_numpy() for name in ("id", "row", "label"))
    lists, found = Lists(vectors), []
    for anchor, row, label, windows in zip(anchors, asked["row"].to_pylist(), asked["label"].to_pylist(), asked["windows"].to_pylist()):
        wanted = (labels == label) & (rows != row) if same_label else labels != label
        limits = [(w["low"], w["high"]) for w in windows]
        for window, (places, scores) in zip(windows, best_in_windows(lists, anchor, wanted, ids, k, limits)):
            found.append((np.full(len(places), row), np.full(len(places), window["number"]), ids[places], np.clip(scores, -_MOST, _MOST).astype(np.int64)
                          if scores.dtype == object else scores.astype(np.int64)))
    columns = (np.concatenate(parts) for parts in zip(*found))
    return pa.table(dict(zip(("anchor", "window", "id", "score"), columns)))


def _search(held: DataFrame, asked: DataFrame, parts: int, groups: int, k: int, same_label: bool) -> DataFrame:
    """(anchor, window, rank, id, score): the ``k`` first rows of every anchor's windows over all parts."""
    held = held.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.toDF(*asked.columns)  # columns of its own, as both sides come from one table
    found = held.groupBy("part", "group").cogroup(asked.groupBy("part", "group")).applyInArrow(
        lambda h, a: _meet(h, a, k, same_label), "anchor long, window long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = 80,
         highest: int = 100, part: int = PART, group: int = ANCHORS) -> DataFrame:
    """Hard negatives beside every anchor's best positives, from ``vectors`` (vec_id, label, vector of whole numbers).

    Anchors are the rows that meet ``is_anchor``. Positives and negatives go by score, highest first, then by vec_id. A
    negative's score is between ``lowest`` and ``highest`` percent of the positive's, ends included; positives with a
    score below 0 have none. Columns: anchor_id, positive_id, rank (among the negatives returned), negative_id,
    positive_score, negative_score.

    Rows with a NULL in one of the three columns, or in a vector, take no part. Repeated rows each count; an anchor is
    only kept from being its own positive. Missing components of shorter vectors count as 0. Other columns are not read.
    """
    folder = work_dir(vectors.sparkSession, "hard-negatives")
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)").select(
        F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), "vector",
        F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"))
    rows = write_table(rows, f"{folder}/vectors")
    asking = rows.where("asks")
    parts, groups = (-(-max(table.count(), 1) // size) for table, size in ((rows, part), (asking, group)))
    held = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
    asked = asking.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))

    def window(number: Column, low: Column, high: Column) -> Column:
        return F.struct(*(c.cast("long").alias(name) for c, name in ((number, "number"), (low, "low"), (high, "high"))))

    everything = F.array(window(F.lit(0), F.lit(-_MOST), F.lit(_MOST)))
    best = _search(held, asked.withColumn("windows", everything), parts, groups, positives, True)
    best = write_table(best.select("anchor", F.col("rank").alias("window"), F.col("id").alias("positive_id"),
                                   F.col("score").alias("positive_score")), f"{folder}/positives")
    score = F.col("positive_score").cast("decimal(20,0)")
    below = best.where("positive_score >= 0").groupBy(F.col("anchor").alias("row")).agg(F.collect_list(
        window(F.col("window"), F.ceil(score * lowest / 100), F.floor(score * highest / 100))).alias("windows"))
    found = _search(held, asked.join(below, "row"), parts, groups, negatives, False)
    names = asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return found.join(best, ["anchor", "window"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
