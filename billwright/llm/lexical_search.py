"""The best documents for each of many text queries, ranked exactly by weighted term counts.

Queries are answered term at a time with limited accumulators. A task reads its
documents in parts and lists, for every query term, the part's documents that
hold it. A query takes its terms from the rarest to the most common and adds what
each is worth to the scores of the documents that hold it. What the terms still
to come can add at most is known; once that is less than the k-th best score so
far, no further document gets a score of its own, and the long lists of common
terms only complete the scores already begun. These are exact, and no document
that belongs in the result is missed. The k-th best score carries over from part
to part, so later parts open ever fewer scores.

Texts are read twice, first for the counts over all documents and then for the
search, and never shuffled: each task hands on at most k rows for each query.
Queries are sent to the tasks in blocks of bounded size.

A term is a run of letters, digits and non-ASCII characters; only A-Z are
lower-cased. With N documents that hold a term, L terms in all of them, n terms in
one, ``df`` documents holding a term and ``tf`` its occurrences in one, a document
scores the sum over the query's distinct terms of w * (10**9 * tf div (1000 * tf +
20 * m)), where w = floor(1000 * ln((2N + 2) / (2df + 1))) and m = 50 + 50 * n * N div L.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwright.session import work_dir
from billwright.sources.store import write_table

PART_BYTES = 32 << 20
BLOCK_BYTES = 8 << 20
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return (text or b"").translate(_LOWER).split()


@dataclass
class Part:
    """Documents of one part: ids, lengths in terms, and one key per occurrence of a query term."""

    ids: list[int | None]
    lengths: list[int]
    found: list[np.ndarray]


def _parts(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int], part_bytes: int) -> Iterator[Part]:
    """Documents with at least one term, in parts of about ``part_bytes`` of text; columns are (id, text)."""
    part, size = Part([], [], []), 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            words = terms(text.as_py())
            if not words:
                continue
            part.ids.append(key.as_py())
            part.lengths.append(len(words))
            part.found.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words)))
            size += len(text.as_buffer())
            if size >= part_bytes:
                yield part
                part, size = Part([], [], []), 0
    if part.ids:
        yield part


def _postings(part: Part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, document's place in the part, occurrences), sorted by term and document."""
    places = np.repeat(np.arange(len(part.ids)), part.lengths)
    found = np.concatenate(part.found)
    held = found >= 0
    keys, counts = np.unique(found[held] * len(part.ids) + places[held], return_counts=True)
    return keys // len(part.ids), keys % len(part.ids), counts


class Best:
    """The best documents of one query so far."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids, self.unnamed = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def least(self) -> int:
        """The k-th best score; 0 while there are fewer."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 0

    def add(self, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        unnamed = np.append(self.unnamed, unnamed)
        first = np.lexsort((ids, unnamed, -scores))[:self.k]
        self.scores, self.ids, self.unnamed = scores[first], ids[first], unnamed[first]


def accumulate(query: list[int], lists: dict[int, tuple[np.ndarray, np.ndarray, int]], scores: np.ndarray, k: int,
               least: int) -> np.ndarray:
    """Add one query's terms, rarest first, to the zeroed ``scores`` of a part; return the places of those begun.

    ``lists`` has for each term the documents that hold it, what it adds to each, and the most it adds to any.
    ``least`` is a score that k documents of earlier parts reach.
    """
    held = [lists[term] for term in query if term in lists]
    left = sum(most for _, _, most in held)
    whole, begun, opening = left, np.zeros(0, np.int64), True
    for places, worth, most in held:
        if opening and left < max(least, whole - left):  # no partial score can be above what earlier terms add
            kth = np.partition(scores[begun], -k)[-k] if len(begun) >= k else 0
            opening = left >= max(least, kth)
        if opening:
            begun = np.append(begun, places[scores[places] == 0])
            scores[places] += worth
        else:
            known = scores[places] > 0
            scores[places[known]] += worth[known]
        left -= most
    return begun


@dataclass
class Block:
    """Queries sent to the tasks together: their terms by number, rarest first, and what a term weighs."""

    vocabulary: dict[bytes, int]
    queries: list[list[int]]
    weights: np.ndarray
    documents: int
    words: int


def search_task(batches: Iterator[pa.RecordBatch], block: Block, k: int, part_bytes: int) -> Iterator[tuple[int, Best]]:
    """The best documents of one task for each query, as (the query's place in the block, its best)."""
    best = [Best(k) for _ in block.queries]
    for part in _parts(batches, block.vocabulary, part_bytes):
        term, place, count = _postings(part)
        if not len(term):
            continue
        size = 50 + 50 * np.array(part.lengths, np.int64) * block.documents // block.words
        worth = block.weights[term] * (10**9 * count // (1000 * count + 20 * size[place]))
        useful = worth > 0
        term, place, worth = term[useful], place[useful], worth[useful]
        if not len(term):
            continue
        starts = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
        most = np.maximum.reduceat(worth, starts).tolist()
        ends = np.append(starts[1:], len(term))
        lists = {t: (place[a:b], worth[a:b], m) for t, a, b, m in zip(term[starts].tolist(), starts, ends, most)}
        unnamed = np.array([i is None for i in part.ids])
        ids = np.array([i or 0 for i in part.ids], np.int64)
        scores = np.zeros(len(ids), np.int64)
        for query, top in zip(block.queries, best):
            begun = accumulate(query, lists, scores, k, top.least())
            good = begun[scores[begun] >= max(top.least(), 1)]
            if len(good):
                top.add(scores[good], ids[good], unnamed[good])
            scores[begun] = 0
    yield from enumerate(best)


def _count_terms(documents: DataFrame, vocabulary: dict[bytes, int], part_bytes: int) -> dict[int, tuple[int, int]]:
    """Documents holding each term, and at -1 the documents with terms and all their terms."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, words = np.zeros(len(shared.value), np.int64), 0, 0
        for part in _parts(batches, shared.value, part_bytes):
            held += np.bincount(_postings(part)[0], minlength=len(held))
            documents, words = documents + len(part.ids), words + sum(part.lengths)
        some = np.flatnonzero(held)
        yield pa.record_batch({"term": np.append(some, -1), "documents": np.append(held[some], documents),
                               "words": np.append(np.zeros(len(some), np.int64), words)})

    counts = documents.mapInArrow(count, "term long, documents long, words long").groupBy("term").agg(
        F.sum("documents"), F.sum("words"))
    return {term: (held, words) for term, held, words in counts.collect()}  # at most one row for each term of the block


def search(documents: DataFrame, queries: DataFrame, k: int, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text", part_bytes: int = PART_BYTES,
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(query_key, rank, key, score): the ``k`` highest-scoring documents above 0 of each query, ties to the smaller key.

    ``key`` holds whole numbers. NULL texts have no terms; a query without terms finds nothing. Each row of either table
    counts by itself: repeated documents all rank, and repeated queries each have their own ranks. Documents whose key
    is NULL come last among equal scores. Other columns are not read.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(key).cast("long").alias("_id"), F.col(text).cast("binary").alias("_text"))
    asked = queries.select(F.col(query_key).alias("_key"), F.col(query_text).cast("binary").alias("_text"))
    asked = write_table(asked.withColumn("_query", F.monotonically_increasing_id()), work_dir(spark, "text-queries"))
    total = asked.agg(F.sum(F.coalesce(F.octet_length("_text"), F.lit(0)) + 64)).first()[0] or 0
    blocks = total // block_bytes + 1
    found = [_search_block(docs, asked.where(F.pmod(F.xxhash64("_query"), F.lit(blocks)) == b), k, part_bytes)
             for b in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    best_first = Window.partitionBy("_query").orderBy(F.desc("score"), F.asc_nulls_last("_id"))
    ranked = result.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.join(asked.select("_query", "_key"), "_query").select(
        F.col("_key").alias(query_key), "rank", F.col("_id").alias(key), "score")


def _search_block(docs: DataFrame, queries: DataFrame, k: int, part_bytes: int) -> DataFrame:
    """(_query, _id, score): every task's best documents for the queries of one block."""
    rows = queries.select("_query", "_text").collect()  # one block, of bounded size
    wanted = [set(terms(None if row._text is None else bytes(row._text))) for row in rows]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    counts = _count_terms(docs, vocabulary, part_bytes)
    documents, words = counts.get(-1, (0, 0))
    held = [counts.get(i, (0, 0))[0] for i in range(len(vocabulary))]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held], np.int64)
    ordered = [sorted((vocabulary[term] for term in query), key=lambda i: (held[i], i)) for query in wanted]
    names = np.array([row._query for row in rows], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(Block(vocabulary, ordered, weights, documents, words))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query, top in search_task(batches, shared.value, k, part_bytes):
            if len(top.ids):
                yield pa.record_batch({"_query": np.full(len(top.ids), names[query]), "_id": pa.array(top.ids, mask=top.unnamed),
                                       "score": top.scores})

    return docs.mapInArrow(best, "_query long, _id long, score long")
