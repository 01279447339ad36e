"""Continuous ingestion of the change logs into staged tables, and stream-side deduplication.

Each log gets its own query, sink folder and checkpoint. The Parquet file sink
records committed files in its ``_spark_metadata`` log and the checkpoint
records consumed source files, so a query stopped at any point and restarted
neither loses nor repeats a file. The stream needs immutable input files: a
file rewritten in place is not picked up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billwright import schemas
from billwright.sources.tables import union_logs
from billwright.streaming.sources import change_stream, run_available


def start_ingest(
    spark: SparkSession,
    sources: dict[str, tuple[str, str | None]],
    staged_root: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start one file-to-Parquet query per log; ``sources`` maps a log to (folder, glob)."""
    queries = []
    for table, (folder, glob) in sources.items():
        writer = (
            change_stream(spark, folder, table, glob)
            .writeStream.format("parquet")
            .option("path", f"{staged_root}/{table}")
            .option("checkpointLocation", f"{checkpoint_root}/{table}")
            .queryName(f"ingest_{table}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def ingest_changes(
    spark: SparkSession,
    sources: dict[str, tuple[str, str | None]],
    staged_root: str,
    checkpoint_root: str,
) -> None:
    """Ingest everything available now, then stop."""
    run_available(start_ingest(spark, sources, staged_root, checkpoint_root))


def read_ingested(spark: SparkSession, staged_root: str) -> dict[str, DataFrame]:
    """Staged rows of each log, read through the sinks' commit logs."""
    return {
        table: spark.read.schema(schema).parquet(f"{staged_root}/{table}")
        for table, schema in schemas.CHANGE_LOGS.items()
    }


def rows_per_source_file(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows per log and source file."""
    return union_logs(
        logs, lambda df: df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    )


def dedupe_changes(
    spark: SparkSession,
    folder: str,
    glob: str | None,
    table: str,
    sink: str,
    checkpoint: str,
) -> None:
    """Append each distinct row of the stream to ``sink`` once, however far apart repeats arrive.

    The dedup state holds every distinct row seen so far (it is checkpointed,
    so a restart never lets a repeat through); a RocksDB state store keeps it
    off the JVM heap at scale.
    """
    stream = change_stream(spark, folder, table, glob)
    query = (
        stream.dropDuplicates()
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(f"dedupe_{table}")
        .start()
    )
    run_available([query])


# Reference statements for DuckDB: what the streams must hold once all input is consumed.
STREAM_INGEST_CHANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, source_file, count(*) AS rows FROM {t} GROUP BY source_file"
    for t in schemas.CHANGE_LOGS
)
STREAM_DEDUPE_ORDER_CHANGES_SQL = "SELECT DISTINCT * FROM order_changes"
