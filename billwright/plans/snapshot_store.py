"""A stored current state, kept as the newest rows of each batch of changes.

Every batch is written once, into a folder named after it, with only its own
newest rows per key; what a batch costs to store follows its size. Readers rank
the rows of all batches together, so the order in which batches arrive does not
matter and a batch that is replayed finds its folder written and adds nothing.
``compact`` gathers what is stored so far into one table that replaces the
batches it covers when reading.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from billwright.operators.snapshot import KEY, VERSION, latest_rows
from billwright.sources import store


def _name(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode("utf-8")).hexdigest()[:32]


def add_rows(spark: SparkSession, root: str, rows: DataFrame, batch_id: str) -> None:
    """Store ``rows`` as one batch unless that batch is stored already."""
    store.write_once(rows, f"{root}/batches/{_name(batch_id)}")


def add(
    spark: SparkSession, root: str, changes: DataFrame, batch_id: str,
    keys: Sequence[str] = KEY, version: str = VERSION,
) -> None:
    """Store the newest rows of one batch unless that batch is stored already."""
    add_rows(spark, root, latest_rows(changes, keys, version), batch_id)


def stored_rows(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """All stored rows, including those that a later batch has replaced; empty when nothing is stored."""
    batches = set(store.subfolders(spark, f"{root}/batches"))
    paths = []
    for name in reversed(store.subfolders(spark, f"{root}/compacted")):
        covered = f"{root}/compacted/{name}/covered"
        if store.done(spark, covered):
            batches -= {row.batch for row in store.read_once(spark, covered).collect()}  # one short name per batch
            paths.append(store.committed_attempt(spark, f"{root}/compacted/{name}/rows"))
            break
    found = (store.committed_attempt(spark, f"{root}/batches/{name}") for name in sorted(batches))
    paths += [path for path in found if path]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_current(
    spark: SparkSession, root: str, schema: StructType | str, keys: Sequence[str] = KEY, version: str = VERSION
) -> DataFrame:
    """The rows at each key's highest version over all stored batches."""
    return latest_rows(stored_rows(spark, root, schema), keys, version)


def merge(
    spark: SparkSession, root: str, changes: DataFrame, batch_id: str,
    keys: Sequence[str] = KEY, version: str = VERSION,
) -> DataFrame:
    """Store one batch and return the state with it."""
    add(spark, root, changes, batch_id, keys, version)
    return read_current(spark, root, changes.schema, keys, version)


def compact(
    spark: SparkSession, root: str, schema: StructType | str, keys: Sequence[str] = KEY, version: str = VERSION,
    least: int = 1,
) -> None:
    """Write the current state as one table that stands for all batches stored so far.

    Does nothing unless ``least`` batches were added since the last time. Call it between runs of the jobs that add
    batches. Nothing is deleted.
    """
    names = store.subfolders(spark, f"{root}/batches")
    before = int(next(reversed(store.subfolders(spark, f"{root}/compacted")), 0))
    if len(names) - before < least:
        return
    committed = [(name,) for name in names if store.done(spark, f"{root}/batches/{name}")]
    if not committed:
        return
    base = f"{root}/compacted/{len(committed):012d}"
    store.write_once(read_current(spark, root, schema, keys, version), f"{base}/rows")
    store.write_once(spark.createDataFrame(committed, "batch string"), f"{base}/covered")
