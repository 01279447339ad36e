"""SimHash groups against comparing all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from billwright.llm import simhash


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_close_pairs_are_all_found(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {0}
    for centre in centres:
        for _ in range(12):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(sorted(prints))]
    frame = spark.createDataFrame(rows, "rep long, fingerprint long")
    for distance in (1, 2, 3, 4):
        got = {tuple(sorted(pair)) for pair in simhash.close_pairs(frame, distance).collect()}
        expected = {(a, b) for a, x in rows for b, y in rows if a < b and ((x ^ y) & (1 << 64) - 1).bit_count() <= distance}
        assert got == expected, distance


def test_groups_with_copies_odd_rows_and_clashing_columns(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = {1: " ".join(words), 2: " ".join(words).upper(), 3: " ".join(words[:399]), 4: "", 5: None, 6: " \n ",
             7: "one", 8: "One", 9: "two words", 10: " ".join(reversed(words)) * 20}
    docs = spark.createDataFrame([*((i, t, "x") for i, t in texts.items()), (1, texts[1], "x"), (None, "one", "x")],
                                 "doc_id long, text string, fingerprint string")
    rows = simhash.near_duplicates(docs, 3, 2).collect()
    prints = {i: simhash.fingerprint(None if t is None else t.encode(), 3) & (1 << 64) - 1 for i, t in texts.items()}
    assert prints[1] == prints[2] and prints[4] == prints[5] == prints[6] == 0
    expected = plain_groups(prints, 2)
    assert len(rows) == 12 and all(r.component == expected[r.doc_id] for r in rows if r.doc_id is not None)
    kept = [r.doc_id for r in simhash.keep_one_per_group(docs, 3, 2).collect()]
    assert sorted(kept, key=lambda i: i or 0) == [None, *sorted(set(expected.values()))]
    assert simhash.near_duplicates(docs.where(F.lit(False)), 3, 2).collect() == []
