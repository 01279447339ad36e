"""Exact duplicates against grouping the normalised texts in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from billwright.llm import exact_dedup


def plain(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(key)
    out = []
    for text, keys in groups.items():
        keys.sort(key=lambda k: (k is None, k))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(key, keys[0], len(keys), place == 0, digest) for place, key in enumerate(keys)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["a", "b ", " c", "d\n", "é", " ", " x", "\x1f"]
    rows = [(i, rng.choice(["", " ", "\t"]).join(rng.choices(words, k=rng.randrange(5)))) for i in range(600)]
    # Made-up odd rows: missing ids and texts, repeated ids, one text held by a third of all rows, a very long text.
    rows += [(None, "only here"), (None, None), (None, "twice"), (None, "twice"), (5000, None), (5001, "   "), (5002, " ")]
    rows += [(2**60 + 1, "far"), (2**60, "far"), (7000, "same"), (7000, "same"), (7000, "other"), (6000, "x y " * 200_000)]
    rows += [(8000 + i, "hot\r\n text") for i in range(150)] + [(9000 + i, "hot text") for i in range(150)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("capacity, map_bits", [(1 << 20, 26), (20, 15)])
def test_same_groups_as_plain_python(spark, rows, scratch, capacity, map_bits):
    docs = spark.createDataFrame([(key, text, 1, "x") for key, text in rows], "doc_id long, text string, bucket int, _text string")
    found = exact_dedup.find_duplicates(docs.repartition(6), capacity=capacity, map_bits=map_bits, index=f"{scratch}/index")
    result = found.collect()
    assert sorted((tuple(r)[:5] for r in result), key=str) == plain(rows)
    assert {r.place for r in result} == {0}
    entries = spark.read.parquet(f"{scratch}/index/entries")
    sizes = [r["count"] for r in entries.groupBy("bucket").count().collect()]
    assert sum(sizes) == len({r.text_sha256 for r in result}) and max(sizes) <= capacity
    assert (len(sizes) > 1) == (capacity < sum(sizes))


def test_only_overfull_buckets_split(spark):
    # Hashes made up for the test: 40 with leading bits 11, one with 00.
    hashes = [(-1 - (i << 50),) for i in range(40)] + [(5,)]
    slots, depth = exact_dedup.directory(spark.createDataFrame(hashes, "_hash long"), 25)
    found = {r.slot: (r.bucket, r.local_depth) for r in slots.collect()}
    assert depth > 1 and found[0] == (0, 1) and len(found) >= 3
    assert exact_dedup.directory(spark.createDataFrame(hashes, "_hash long"), 41)[1] == 0


def test_texts_that_share_a_hash_are_chained(spark, monkeypatch):
    # A weak hash makes different texts meet under one value.
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda column: F.length(column).cast("long"))
    rows = [(1, "aa"), (2, "bb"), (3, "aa"), (4, "cc"), (5, "ddd")]
    found = exact_dedup.find_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == plain(rows)
    assert len({(r.text_sha256, r.place) for r in found}) == 4 and {r.place for r in found} == {0, 1, 2}


def test_different_texts_with_one_digest_stop_the_job(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda column: F.length(column).cast("long"))
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda column, bits: F.hex(F.length(column)))
    with pytest.raises(Exception, match="share a hash"):
        exact_dedup.find_duplicates(spark.createDataFrame([(1, "aa"), (2, "bb")], "doc_id long, text string")).collect()


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string").limit(0)
    assert exact_dedup.find_duplicates(docs).collect() == []
