"""Arrow batches and joins that several operators share."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST = 4_000_000


def beside(batch: pa.RecordBatch, keep: Sequence[str], **added) -> pa.RecordBatch:
    """The columns ``keep`` of a batch exactly as they are, NULLs and long ids included, with new columns after them."""
    return pa.RecordBatch.from_arrays([batch.column(name) for name in keep] + [pa.array(values) for values in added.values()],
                                      names=[*keep, *added])


def sent_if_small(keys: DataFrame, most: int = MOST_BROADCAST) -> DataFrame:
    """A stored table of a few narrow columns, broadcast if it has at most ``most`` rows; else joins shuffle both sides."""
    return F.broadcast(keys) if keys.count() <= most else keys
