"""Near-duplicate documents by SimHash fingerprints and anchor covering.

A fingerprint has 64 bits; a bit is set when it is set in over half the hashes
of a document's word shingles. Fingerprints that differ in few bits are linked,
and linked documents form groups.

Candidates meet at anchors. Of two fingerprints within ``max_distance`` bits,
one 32-bit half differs in at most half that many. The anchors of a half are the
words of a Hamming code on 31 of its bits, with the last bit free: every half
lies within one bit of exactly one anchor, its home. Each fingerprint is copied
to every anchor within that radius plus the allowed distance, so two close
fingerprints always meet at the home of either. About 17 copies per half do for
distances of 2 and 3. Equal fingerprints are joined into one before that, so
copies of a document, however many, cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.llm.batches import beside, sent_if_small
from billwright.operators.graph import connected_components
from billwright.session import work_dir
from billwright.sources.store import write_table

SEED = 42
HALF = 0xFFFFFFFF


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the ``shingle``-word shingles of a UTF-8 text, repeats counted, as a signed 64-bit number.

    A-Z are lower-cased and words are separated by ASCII white space. A text of fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    totals = np.zeros(64, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    for part in np.array_split(hashes, count // 65536 + 1):
        totals += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > count, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of every document, written once to the session's work folder."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle) for t in batch.column("_text")]
            yield beside(batch, [key], fingerprint=np.array(values, np.int64))

    source = documents.select(key, F.col(text).cast("binary").alias("_text"))
    kind = documents.schema[key].dataType.simpleString()
    out = source.mapInArrow(hashed, f"`{key}` {kind}, fingerprint long")
    return write_table(out, work_dir(documents.sparkSession, "fingerprints"))


def _syndrome(half: Column) -> Column:
    """The exclusive or of the positions (1 to 31) of the set bits; bit 0 is free."""
    value = F.lit(0)
    for j in range(5):
        mask = sum(1 << i for i in range(1, 32) if i >> j & 1)
        value = value + F.bit_count(half.bitwiseAND(F.lit(mask))) % 2 * (1 << j)
    return value.cast("int")


def _steps(radius: int) -> Column:
    """For each syndrome, the bits to flip to reach every anchor within ``radius``."""
    steps: list[list[int]] = [[] for _ in range(32)]
    for weight in range(radius + 1):
        for bits in combinations(range(32), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= bit
            steps[syndrome].append(sum(1 << bit for bit in bits))
    return F.array(*(F.array(*(F.lit(s).cast("long") for s in row)) for row in steps))


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): the ``rep`` of every two rows of ``prints`` whose fingerprints differ in 1 to ``max_distance`` bits.

    ``prints`` has one row per distinct fingerprint.
    """
    halves = prints.select("rep", "fingerprint", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("fingerprint").bitwiseAND(F.lit(HALF)).alias("half")),
        F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fingerprint", 32).alias("half")),
    )).alias("h")).select("rep", "fingerprint", "h.side", "h.half").withColumn("syndrome", _syndrome(F.col("half")))
    flip = F.when(F.col("syndrome") > 0, F.expr("shiftleft(1L, syndrome)")).otherwise(F.lit(0).cast("long"))
    place = (lambda anchor: F.expr("shiftleft(cast(side as long), 32)").bitwiseOR(anchor))
    home = halves.select(place(F.col("half").bitwiseXOR(flip)).alias("anchor"), F.col("rep").alias("a"),
                         F.col("fingerprint").alias("fa"))
    near = halves.select(
        F.explode(F.transform(F.get(_steps(1 + max_distance // 2), F.col("syndrome")),
                              lambda step: place(F.col("half").bitwiseXOR(step)))).alias("anchor"),
        F.col("rep").alias("b"), F.col("fingerprint").alias("fb"))
    differing = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb")))
    return home.join(near, "anchor").where((F.col("fa") < F.col("fb")) & (differing <= max_distance)).select("a", "b")


def near_duplicates(documents: DataFrame, shingle: int, max_distance: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, fingerprint, component) per document; ``component`` is the smallest key of its group.

    Documents without words share fingerprint 0 and are linked like any other. A document whose key is NULL has a
    fingerprint and the component of the documents it is close to through equal fingerprints, else NULL.
    """
    prints = fingerprints(documents, shingle, key, text)
    reps = prints.groupBy("fingerprint").agg(F.min(key).alias("rep")).where("rep IS NOT NULL")
    reps = write_table(reps, work_dir(documents.sparkSession, "fingerprint-classes"))
    groups = connected_components(close_pairs(reps, max_distance)).withColumnRenamed("node", "rep")
    classes = reps.join(groups, "rep", "left").select("fingerprint", F.coalesce("component", "rep").alias("component"))
    return prints.join(classes, "fingerprint", "left").select(key, "fingerprint", "component")


def keep_one_per_group(documents: DataFrame, shingle: int, max_distance: int, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that of the smallest key.

    Rows that repeat that key count as copies, and one of them stays. Rows without a key cannot be told apart, so all
    of them stay.
    """
    groups = near_duplicates(documents, shingle, max_distance, key, text)
    stays = F.count(F.when(F.col(key) == F.col("component"), F.lit(1)))
    # Most documents are their group's only row, so the list of the others is short and the texts can stay where they are.
    others = groups.where(F.col(key).isNotNull()).groupBy(key).agg(stays.alias("_rows")).where("_rows <> 1")
    others = write_table(others, work_dir(documents.sparkSession, "copies"))
    single = documents.join(sent_if_small(others.select(key)), key, "left_anti")
    repeated = documents.join(sent_if_small(others.where("_rows > 1").select(key)), key, "left_semi").dropDuplicates([key])
    return single.unionByName(repeated)
