"""Ranked search returns what scoring every document by hand returns."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from billwright.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_search(documents: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    held = [(key, Counter(plain_terms(text))) for key, text in documents]
    held = [(key, counts, counts.total()) for key, counts in held if counts]
    n_all, words = len(held), sum(n for _, _, n in held)
    df = Counter(term for _, counts, _ in held for term in counts)
    out = []
    for item, text in queries:
        scored = []
        for key, counts, n in held:
            m = 50 + 50 * n * n_all // words
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in set(plain_terms(text)) if counts[t])
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        out += [(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def rows_of(result) -> list[tuple]:
    return sorted(map(tuple, result.collect()), key=str)


@pytest.mark.parametrize("part_bytes, block_bytes", [(1 << 20, 1 << 20), (900, 300)])
def test_same_ranks_as_scoring_every_document(spark, part_bytes, block_bytes):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "Naïve-word", "東京", "don't", "É"]
    common = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(most: int) -> str:
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, common, k=rng.randrange(most)))

    documents = [(rng.randrange(-500, 10**18), text(60)) for _ in range(700)]
    # Made-up odd rows: no id, no text, an id beyond 2**53 beside a missing one, repeats and a very long text.
    documents += [(None, "w250 w3"), (None, None), (7, None), (8, ""), (9, " .,;"), (2**53 + 1, "w250 w3"), (2**53 + 1, "w250 w3"),
                  (11, "W1 w1 " * 40000)] + documents[:20]
    queries = [(i, text(25)) for i in range(40)] + [(3, "w250 W250"), (3, "w250"), (None, "w1 w2 w3"), (50, None), (51, "?!"), (52, "unheard")]
    docs = spark.createDataFrame([(text, key, "x", 1) for key, text in documents],
                                 "text string, doc_id long, _text string, score int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical_search.search(docs, asked, 10, part_bytes=part_bytes, block_bytes=block_bytes)
    assert rows_of(found) == plain_search(documents, queries, 10)


def test_common_terms_open_no_scores_once_they_cannot_matter():
    import numpy as np

    rare = (np.arange(5), np.full(5, 900), 900)
    common = (np.arange(100), np.full(100, 10), 10)
    scores = np.zeros(100, np.int64)
    begun = lexical_search.accumulate([0, 1], {0: rare, 1: common}, scores, 5, 0)
    assert sorted(begun) == list(range(5)) and scores[:5].tolist() == [910] * 5 and not scores[5:].any()
    scores[:] = 0
    assert len(lexical_search.accumulate([0, 1], {0: rare, 1: common}, scores, 6, 0)) == 100
    scores[:] = 0
    assert len(lexical_search.accumulate([1], {1: common}, scores, 6, 10)) == 100  # ties with the k-th best still count
    scores[:] = 0
    assert len(lexical_search.accumulate([1], {1: common}, scores, 6, 11)) == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), asked, 5).collect() == []
    assert lexical_search.search(docs, asked.limit(0), 5).collect() == []
