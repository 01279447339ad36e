"""Source mixes keep their targets; shards are balanced and numbered without gaps."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from billwright.llm import mixing, sharding


def plain_targets(sizes: dict, most: int = 3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while True:
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return target | share
        target |= {s: float(most * sizes[s]) for s in over}
        free -= over
        left = sum(sizes.values()) - sum(target.values())


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["b", "b", "b", "é", "a", None, "tiny"][: 7 if i % 50 == 0 else 6]), int(rng.paretovariate(1.6) * 30))
            for i in range(3000)] + [(None, "a", 7), (5, "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, size in rows:
        sizes[source] += size
    chosen = mixing.mix(docs, chunk=200).collect()
    size_of = {(r[0], r[1]): r[2] for r in rows}
    for r in chosen:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * size_of[r.doc_id, r.source]
    expected = plain_targets(sizes)
    for r in chosen:
        assert r.target == pytest.approx(expected[r.source])
    for source, target in expected.items():
        assert taken[source] == pytest.approx(target, rel=0.03, abs=20), source
    assert sorted(map(str, mixing.mix(docs.repartition(7), chunk=200).collect())) == sorted(map(str, chosen))
    assert mixing.mix(docs.limit(0)).collect() == []


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(2)
    rows = [(i if i % 97 else None, int(rng.paretovariate(1.2) * 100), "old") for i in range(4000)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, size long, shard string"),
                                    "doc_id", "size", ["doc_id", "size"], shards=5, slots=512).collect()
    load, places = defaultdict(int), defaultdict(list)
    for r in placed:
        load[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert len(placed) == len(rows) and set(load) == set(range(5))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load.values()) - min(load.values()) < 0.02 * sum(load.values()) / 5


def test_rebalancing_moves_few_slots(spark):
    sizes = spark.createDataFrame([(s, 100 + s % 7, 1) for s in range(64)], "virtual_slot int, bytes long, rows long")
    first = sharding.first_map(sizes, 4)
    moved = sharding.rebalance(first, sizes, 4).alias("n").join(first.alias("o"), "virtual_slot").where("n.shard <> o.shard")
    assert moved.count() <= 8


def test_later_runs_edit_the_stored_map(spark, scratch):
    rng = random.Random(5)
    rows = [(i, int(rng.paretovariate(1.5) * 100)) for i in range(6000)]
    maps = f"{scratch}/maps"

    def place(count: int, shards: int) -> dict:
        docs = spark.createDataFrame(rows[:count], "doc_id long, size long")
        placed = sharding.assign_shards(docs, "doc_id", "size", ["doc_id"], shards, slots=256, maps=maps).collect()
        load = defaultdict(int)
        for r in placed:
            load[r.shard] += r.size
        assert len(load) == shards and max(load.values()) < 1.1 * sum(load.values()) / shards
        return {r.doc_id: r.shard for r in placed}

    first, second = place(5000, 4), place(6000, 4)
    assert sharding.slot_map(spark, maps).first().version == 3
    assert sum(second[i] != shard for i, shard in first.items()) < 0.15 * len(first)
    third = place(6000, 5)
    assert sum(third[i] != shard for i, shard in second.items()) < 0.35 * len(second)
    with pytest.raises(ValueError):
        sharding.assign_shards(spark.createDataFrame(rows[:9], "doc_id long, size long"), "doc_id", "size", ["doc_id"], 4, 128, maps)


def test_no_records_give_no_shards(spark):
    docs = spark.createDataFrame([], "doc_id long, size long")
    assert sharding.assign_shards(docs, "doc_id", "size", ["doc_id"]).collect() == []
