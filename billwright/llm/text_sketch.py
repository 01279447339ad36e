"""Comparing versions of a text by invertible Bloom lookup sketches of its paragraphs.

Paragraphs are cut into sentences, and these into pieces of some 15 bytes at
places that depend only on the bytes around them, so an edit changes only the
pieces near it, in any language and without any line or sentence ends. Each piece
has a 64-bit digest that is added to three cells of a small table; a cell holds a
count, the exclusive or of its digests and that of their check values.
Subtracting two tables cancels what the texts share. A cell left with a single
digest reveals it; removing it from its other cells reveals more, until all
differing digests are known. If that gets stuck, larger tables are tried.

The differences of a whole batch of text pairs are peeled together, each pair in
its own range of cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 12
GROWTH = 2
REACH = 12
LONGEST = 24
BUCKET_BYTES = 16 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    values = (values ^ np.uint64(salt * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def pieces(text: str) -> list[bytes]:
    """A text cut at line and sentence ends and where the hash of four bytes is the lowest within ``REACH`` bytes.

    Repetitive text may have no single lowest hash; it is cut every ``LONGEST`` bytes.
    """
    lines = text.encode().replace(b". ", b".\n").replace(b"! ", b"!\n").replace(b"? ", b"?\n")
    around = np.frombuffer(bytes(3) + lines, np.uint8).astype(np.uint32)
    hashes = (around[3:] | around[2:-1] << 8 | around[1:-2] << 16 | around[:-3] << 24) * np.uint32(0x9E3779B1)
    hashes ^= hashes >> 15
    size = len(hashes) - REACH
    if size > REACH:
        lowest, width = hashes, 1  # of ``width`` hashes from each place on
        while width < REACH:
            step = min(width, REACH - width)
            lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
        middle = hashes[REACH:size]
        cuts = REACH + 1 + np.flatnonzero((middle < lowest[:len(middle)]) & (middle < lowest[REACH + 1:]))
        lines = np.insert(np.frombuffer(lines, np.uint8), cuts, 10).tobytes()
    parts = [part for part in lines.split(b"\n") if part]
    if max(map(len, parts), default=0) > LONGEST:
        parts = [part[at:at + LONGEST] for part in parts for at in range(0, len(part), LONGEST)]
    return parts


def digests(text: str) -> np.ndarray:
    """Distinct digests of a text's pieces; a repeated piece has one for each time it occurs."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces(text)), np.uint64)
    hashes.sort()
    if len(hashes) > 1 and (hashes[1:] == hashes[:-1]).any():
        place = np.arange(len(hashes))
        first = np.maximum.accumulate(np.where(np.append(True, hashes[1:] != hashes[:-1]), place, 0))
        hashes = hashes + (place - first).astype(np.uint64) * _MIX
    return hashes


def _cells_of(values: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    third = size // 3
    return np.concatenate([start + j * third + (_mixed(values, size + j + 1) % np.uint64(third)).astype(np.int64)
                           for j in range(3)])


class Sketches:
    """One table of ``size`` cells for each of ``count`` texts or pairs."""

    def __init__(self, count: int, size: int):
        self.size = size
        self.number = np.zeros(count * size, np.int32)
        self.digest = np.zeros(count * size, np.uint64)
        self.check = np.zeros(count * size, np.uint64)

    def add(self, owner: np.ndarray, values: np.ndarray, sign: np.ndarray | int) -> None:
        """Add digests to their owners' tables, or take them away where ``sign`` is -1."""
        cells = _cells_of(values, owner * self.size, self.size)
        np.add.at(self.number, cells, np.tile(np.broadcast_to(np.int32(sign), values.shape), 3))
        np.bitwise_xor.at(self.digest, cells, np.tile(values, 3))
        np.bitwise_xor.at(self.check, cells, np.tile(_mixed(values, 0), 3))

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """(differing digests found, whether all were found) per table; empties the tables as far as possible."""
        count = len(self.number) // self.size
        found = np.zeros(count, np.int64)
        cells = np.flatnonzero(np.abs(self.number) == 1)
        while True:
            cells = cells[(np.abs(self.number[cells]) == 1) & (self.check[cells] == _mixed(self.digest[cells], 0))]
            if not len(cells):
                break
            owner = cells // self.size
            _, single = np.unique(self.digest[cells] ^ _mixed(owner.astype(np.uint64), 7), return_index=True)
            cells, owner = cells[single], owner[single]
            values = self.digest[cells]
            sign = self.number[cells]
            found += np.bincount(owner, minlength=count)
            self.add(owner, values, -sign)
            cells = np.unique(_cells_of(values, owner * self.size, self.size))
        left = (self.number != 0) | (self.digest != 0)
        return found, ~left.reshape(count, self.size).any(axis=1)


def _joined(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = [len(s) for s in sets]
    return np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.zeros(0, np.uint64)])


def fingerprint_texts(sets: list[np.ndarray], cells: int = CELLS) -> list[str]:
    """The smallest sketch of each set of digests, in hexadecimal; equal texts have equal ones.

    Its size is fixed: two of them alone show whether texts are equal, and which pieces differ if those are few (up to
    about 9 with 12 cells). ``likeness`` needs the digests.
    """
    tables = Sketches(len(sets), cells)
    tables.add(*_joined(sets), 1)
    rows = np.concatenate((tables.number.astype("<i8").view("<u8").reshape(-1, cells), tables.digest.reshape(-1, cells),
                           tables.check.reshape(-1, cells)), axis=1).astype("<u8")
    return [row.tobytes().hex() for row in rows]


def _first_size(left: np.ndarray, right: np.ndarray, cells: int) -> int:
    """How many times ``cells`` must grow to hold what two sets probably differ in, judged by one digest in eight."""
    a, b = (digests[digests % np.uint64(8) == 0] for digests in (left, right))
    apart = 8 * len(np.setxor1d(a, b, assume_unique=True))
    return max(int(np.ceil(np.log(max(1.4 * apart, 1) / cells) / np.log(GROWTH))), 0)


def differences(left: list[np.ndarray], right: list[np.ndarray], cells: int = CELLS) -> np.ndarray:
    """How many digests are in only one of each two sets, recovered from subtracted sketches.

    Each pair starts with a sketch that probably fits it and tries larger ones until all of its digests are recovered.
    """
    out = np.zeros(len(left), np.int64)
    size = np.array([_first_size(a, b, cells) for a, b in zip(left, right)], int)
    turn = 0
    while (size >= turn).any():
        open_ = np.flatnonzero(size == turn)
        if len(open_):
            tables = Sketches(len(open_), cells * GROWTH**turn)
            tables.add(*_joined([left[i] for i in open_]), 1)
            tables.add(*_joined([right[i] for i in open_]), -1)
            found, whole = tables.peel()
            out[open_[whole]] = found[whole]
            size[open_[whole]], size[open_[~whole]] = -1, turn + 1
        turn += 1
    return out


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared digests over all digests of each two sets; 1 for two empty ones."""
    both = np.array([len(a) + len(b) for a, b in zip(left, right)], float)
    apart = differences(left, right)
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


def with_next(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Rows (bucket, borrowed, doc_id as text, text), sorted so that each document is followed by the next by descending id.

    Ids are cut into ranges of about ``bucket_bytes`` of text. The first document of a range is also sent, marked as
    borrowed, to the end of the range before it, and the very first to the last range. Rows that repeat an id follow
    each other by text; a NULL id counts as the lowest.
    """
    lowest = -(1 << 63)
    docs = documents.select(F.coalesce("doc_id", F.lit(lowest)).alias("_at"), F.col("doc_id").cast("string"),
                            F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    ranges = int(total // bucket_bytes) + 1
    cuts = docs.approxQuantile("_at", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    docs = docs.withColumn("_number", F.col("_at").cast("double"))
    if cuts:
        splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
        docs = Bucketizer(splits=splits, inputCol="_number", outputCol="bucket").transform(docs)
    else:
        docs = docs.withColumn("bucket", F.lit(0.0))
    heads = docs.groupBy("bucket").agg(F.max("_at").alias("_at")).orderBy(F.desc("bucket")).collect()  # one per range
    lent = [(row._at, heads[i - 1].bucket) for i, row in enumerate(heads)]
    lent = documents.sparkSession.createDataFrame(lent, "_at long, _to double")
    placed = docs.join(F.broadcast(lent), "_at", "left").select("_at", "doc_id", "text", F.explode(F.filter(F.array(
        F.struct("bucket", F.lit(False).alias("borrowed")), F.struct(F.col("_to").alias("bucket"), F.lit(True).alias("borrowed"))),
        lambda place: place["bucket"].isNotNull())).alias("p"))
    return (placed.select("p.bucket", "p.borrowed", "_at", "doc_id", "text").repartitionById(ranges, F.col("bucket").cast("int"))
            .sortWithinPartitions("bucket", "borrowed", F.desc("_at"), "text").drop("_at"))


def compare_edits(documents: DataFrame) -> DataFrame:
    """Each document against an edited version and against the next document, by descending id.

    The edit replaces the last third of a text's characters by as many from the start of the next text. Columns:
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next. NULL texts are empty.
    """

    def compare(pairs: list[tuple]) -> pd.DataFrame:
        own, edited, following, shas, before = [], [], [], [], None
        for _, text, after in pairs:
            third = len(text) // 3
            changed = text[:len(text) - third] + after[:third]
            shas.append(hashlib.sha256(changed.encode()).hexdigest())
            own.append(following[-1] if text is before else digests(text))
            edited.append(digests(changed))
            following.append(digests(after))
            before = after
        return pd.DataFrame({
            "doc_id": pd.array([p[0] for p in pairs], "string"), "n_chars": [len(p[1]) for p in pairs],
            "edited_sha256": shas, "fingerprint": fingerprint_texts(own), "edited_fingerprint": fingerprint_texts(edited),
            "near_edited": likeness(own, edited), "near_next": likeness(own, following),
        })

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            pairs = []
            for row in zip(batch["bucket"], batch["borrowed"], batch["doc_id"], batch["text"]):
                if last is not None and not last[1] and last[0] == row[0]:
                    pairs.append(last[2:] + row[3:])
                last = row
            for start in range(0, len(pairs), 1000):
                yield compare(pairs[start:start + 1000])

    compared = with_next(documents).mapInPandas(
        follow, "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double")
    return compared.withColumn("doc_id", F.col("doc_id").cast("long"))
