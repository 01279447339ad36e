"""Consolidation groups against a plain union-find over the same links."""

from __future__ import annotations

import pytest

from billwright import jobs
from billwright.operators import graph
from billwright.operators.snapshot import LATEST_MOVEMENT_LINKS_SQL
from oracle import duck


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for order, movement in pairs:
        a, b = find(("o", order)), find(("m", movement))
        if a != b:
            parent[a] = b
    groups = {}
    for order, movement in pairs:
        groups.setdefault(find(("o", order)), (set(), set()))
        groups[find(("o", order))][0].add(order)
        groups[find(("o", order))][1].add(movement)
    out = {}
    for orders, movements in groups.values():
        label = min(orders, key=lambda s: s.encode("utf-8"))
        for order in orders:
            out[order] = (label, len(orders), len(movements))
    return out


def _check(rows, pairs):
    got = {r.order_id: (r.group_id, r.orders, r.movements) for r in rows}
    assert got == _union_find(pairs)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_groups_match_union_find(spark, roots, scale):
    root = roots[scale]
    pairs = duck(root).execute(
        f"SELECT DISTINCT order_id, movement_id FROM ({LATEST_MOVEMENT_LINKS_SQL}) "
        f"WHERE order_id IS NOT NULL AND movement_id IS NOT NULL"
    ).fetchall()
    _check(jobs.movement_consolidation_groups(spark, root).collect(), pairs)


def test_long_chain_and_odd_ids(spark):
    # Made-up links for the test: a 40-step chain, a star, and ids differing by case and spaces.
    pairs = [(f"o{i:03d}", f"m{i:03d}") for i in range(40)] + [(f"o{i + 1:03d}", f"m{i:03d}") for i in range(39)]
    pairs += [("star", f"s{i}") for i in range(5)] + [(f"x{i}", "s0") for i in range(5)]
    pairs += [("A", "mm"), ("a", "mm"), ("a ", "other")]
    links = spark.createDataFrame(
        [(f"L{i}", order, movement) for i, (order, movement) in enumerate(pairs)],
        "id string, order_id string, movement_id string",
    )
    _check(graph.consolidation_groups(links).collect(), pairs)


def test_long_chain_with_the_lowest_id_at_the_far_end(spark, monkeypatch):
    # Made-up links for the test: 300 orders in a row, shuffled labels, lowest id last.
    rounds = []
    original = type(spark.range(0)).isEmpty
    monkeypatch.setattr(type(spark.range(0)), "isEmpty", lambda self: rounds.append(1) or original(self))
    names = [f"o{(i * 7919) % 1000 + 1:04d}" for i in range(299)] + ["o0000"]
    links = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    got = {r.node: r.component for r in graph.connected_components(links).collect()}
    assert got == dict.fromkeys(names, "o0000")
    assert len(rounds) < 20
