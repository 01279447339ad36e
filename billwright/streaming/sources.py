"""Change logs as file streams, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billwright import schemas

FILES_PER_BATCH = 1000


def change_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    glob: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """New files of one table under ``source_dir`` as a stream (schema never inferred).

    ``glob`` names what to read under ``source_dir``: files, or folders of part
    files. Each micro-batch takes at most ``max_files_per_trigger`` files.
    """
    reader = (
        spark.readStream.schema(schemas.TABLES[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob}" if glob else source_dir)


def table_glob(table: str) -> str:
    """Pattern of a table stored as the file, or the folder of part files, ``<table>.parquet``."""
    return f"{table}.parquet*"


def tagged_union(streams: dict[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Stack several log streams with a ``table_name`` column (missing columns are NULL)."""
    out = None
    for name, df in streams.items():
        part = df.select(*(columns or df.columns)).withColumn("table_name", F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def run_available(queries: list[StreamingQuery]) -> None:
    """Wait until every query has consumed all input available at its start."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()
