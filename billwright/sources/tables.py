"""Reading the captured tables with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billwright import schemas


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared column names and types."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Raise unless every declared column is stored with exactly the declared type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        found = stored_types.get(field.name)
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found != field.dataType:
            problems.append(
                f"column {field.name} is {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    verify: bool = True,
) -> DataFrame:
    """Read ``name`` under ``root`` with its declared schema.

    The stored schema is compared with the declared one first (this reads only
    file footers), so a column of the wrong type fails the job up front instead
    of being coerced or silently nulled.
    """
    declared = schema or schemas.TABLES[name]
    path = table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    if verify:
        stored = spark.read.format(fmt).load(path).schema
        check_schema(name, stored, declared)
    return spark.read.format(fmt).schema(declared).load(path)


def scan_change_log(
    spark: SparkSession, root: str, table: str, fmt: str = "parquet"
) -> DataFrame:
    """All captured versions of one change log, read with its declared schema."""
    return read_table(spark, root, table, schemas.CHANGE_LOGS[table], fmt=fmt)


def read_change_logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four change logs keyed by table name."""
    return {name: scan_change_log(spark, root, name) for name in schemas.CHANGE_LOGS}


def union_logs(
    logs: dict[str, DataFrame], build: "callable[[DataFrame], DataFrame]"
) -> DataFrame:
    """Apply ``build`` to each log and stack the results with a ``table_name`` column."""
    parts = [
        build(df).select(F.lit(name).alias("table_name"), "*") for name, df in logs.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def scan_report(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log: rows read, distinct source files, missing keys and versions, commit span."""

    def summarize(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file").alias("files"),
            _count_if(F.col("id").isNull()).alias("null_ids"),
            _count_if(F.col("transact_id").isNull()).alias("null_versions"),
            F.min("commit_ts").alias("first_commit"),
            F.max("commit_ts").alias("last_commit"),
        )

    return union_logs(logs, summarize)


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


# Reference statement of the scan report for DuckDB, over the four logs as views.
SCAN_CHANGE_LOGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT source_file) AS files, "
    f"count(*) FILTER (WHERE id IS NULL) AS null_ids, "
    f"count(*) FILTER (WHERE transact_id IS NULL) AS null_versions, "
    f"min(commit_ts) AS first_commit, max(commit_ts) AS last_commit FROM {t}"
    for t in schemas.CHANGE_LOGS
)
