"""Mined negatives against scoring and sorting every pair in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from billwright.llm import hard_negatives


def plain(rows: list[tuple], k: int = 5) -> list[tuple]:
    rows = [r for r in rows if None not in r and None not in r[2]]
    out = []
    for a, (anchor, label, vector) in enumerate(rows):
        if anchor % 10:
            continue
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, other) for b, (i, other, v) in enumerate(rows) if b != a]
        for p, positive, _ in sorted(s for s in scored if s[2] == label)[:k]:
            inside = sorted(s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p)
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(inside[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("part, group", [(8192, 16384), (37, 9)])
def test_same_rows_as_scoring_every_pair(spark, part, group):
    rng = random.Random(8)
    rows = [(i, rng.randrange(3), [rng.randrange(-9, 10) for _ in range(4)]) for i in range(200)]
    # Made-up odd rows: missing values, repeated ids and rows, zero and short vectors, ids beyond 2**53.
    rows += [(None, 1, [1, 2, 3, 4]), (210, None, [1, 2, 3, 4]), (220, 1, None), (230, 1, [1, None, 3, 4]), (240, 1, [0, 0, 0, 0])]
    rows += [(250, 2, [5]), (260, 2, []), (10**17 + 1, 1, [9, 9, 9, 9]), (10**17, 0, [9, 9, 9, 9]), (10, 0, [1, 1, 1, 1])] + rows[:30]
    table = spark.createDataFrame([(1, *r, "x") for r in rows], "row int, vec_id long, label int, vector array<long>, part string")
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, part=part, group=group)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_products_beyond_53_bits_are_exact(spark):
    big = 2**30
    rows = [(0, 0, [big, 3]), (1, 0, [big, 5]), (2, 1, [big, 4]), (3, 1, [big, 5]), (4, 1, [big, 6])]
    found = hard_negatives.mine(spark.createDataFrame(rows, "vec_id long, label int, vector array<long>"), F.col("vec_id") == 0)
    assert [(r.negative_id, r.negative_score) for r in found.orderBy("rank").collect()] == [(3, 2**60 + 15), (2, 2**60 + 12)]


def test_scan_stops_before_all_vectors_are_seen():
    vectors = np.random.default_rng(1).normal(size=(5000, 3))
    lists = hard_negatives.Lists(vectors)
    anchor = np.array([3.0, 0.0, -1.0])
    best = np.sort(vectors @ anchor)[::-1][:5]
    places, scores = lists.scan(anchor, lambda places, scores, threshold: (scores > threshold).sum() >= 5)
    assert len(places) < 1000 and np.allclose(np.sort(scores)[::-1][:5], best)


def test_unusable_vectors_and_empty_tables(spark):
    odd = [([0.5, -0.3],), ([float("nan"), 1.0],), ([float("-inf"), 1.0],), ([None, 1.0],), (None,), ([],)]
    scaled = spark.createDataFrame(odd, "e array<float>").select(hard_negatives.whole_numbers(F.col("e"), 256)).collect()
    assert [r[0] for r in scaled] == [[128, -77], None, None, None, None, []]
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.mine(empty, F.lit(True)).collect() == []
