"""CSV export of a result and reading it back by its header, with declared types.

Options are chosen so every value survives the round trip: leading and trailing
spaces are kept, an empty string stays empty (quoted) while NULL is an empty
field, quotes, commas and newlines are quoted, and timestamps carry
microseconds and a UTC offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}
# A quoted empty field is read as this marker and turned back into "" below,
# because an unquoted empty field (NULL) and "" are otherwise read alike.
EMPTY_MARKER = "\u0001"
READ_OPTIONS = {
    **CSV_OPTIONS,
    "emptyValue": EMPTY_MARKER,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header line to a new location and return it.

    Each part file starts with the header; an empty result still writes a
    header-only file, so readers can tell "no rows" from "no export".
    """
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV by header name with the declared schema, never inferring types.

    A header-only export gives zero rows; a missing location raises.
    """
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
