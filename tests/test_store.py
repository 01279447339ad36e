"""Stored outputs: written once, never overwritten, failed attempts left alone."""

from __future__ import annotations

import os

from billwright.plans import snapshot_store
from billwright.sources import store


def _leave_failed_attempt(folder: str) -> str:
    """A made-up half-written attempt: data files but no commit marker."""
    os.makedirs(folder)
    junk = os.path.join(folder, "part-00000.parquet")
    with open(junk, "wb") as fh:
        fh.write(b"not parquet")
    return junk


def test_write_once_skips_a_failed_attempt_and_writes_once(spark, scratch):
    path = f"{scratch}/table"
    junk = _leave_failed_attempt(f"{path}/{store.ATTEMPT_PREFIX}00000000T000000-000000000000")
    assert not store.done(spark, path)
    first = store.write_once(spark.createDataFrame([(1,), (2,)], "x int"), path)
    assert sorted(r.x for r in first.collect()) == [1, 2]
    again = store.write_once(spark.createDataFrame([(9,)], "x int"), path)
    assert sorted(r.x for r in again.collect()) == [1, 2]
    assert sorted(r.x for r in store.read_once(spark, path).collect()) == [1, 2]
    assert os.path.exists(junk)


def test_batches_are_stored_by_their_size_and_compacted(spark, scratch):
    schema = "id string, transact_id long, x int"
    many = spark.createDataFrame([(f"k{i}", 1, i) for i in range(500)], schema)
    few = spark.createDataFrame([("k1", 2, -1), ("k1", 1, 7), ("new", 5, 0)], schema)
    expected = {(f"k{i}", 1, i) for i in range(500) if i != 1} | {("k1", 2, -1), ("new", 5, 0)}
    snapshot_store.add(spark, scratch, few, "b2")
    snapshot_store.merge(spark, scratch, many, "b1")
    assert {tuple(r) for r in snapshot_store.merge(spark, scratch, few, "b2").collect()} == expected
    assert snapshot_store.stored_rows(spark, scratch, schema).count() == 502
    snapshot_store.compact(spark, scratch, schema, least=3)
    assert snapshot_store.stored_rows(spark, scratch, schema).count() == 502
    snapshot_store.compact(spark, scratch, schema, least=2)
    assert snapshot_store.stored_rows(spark, scratch, schema).count() == len(expected)
    snapshot_store.add(spark, scratch, few, "b2")
    last = spark.createDataFrame([("k1", 3, 3)], schema)
    now = {tuple(r) for r in snapshot_store.merge(spark, scratch, last, "b3").collect()}
    assert now == expected - {("k1", 2, -1)} | {("k1", 3, 3)}
