"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables.

The view ``candidates`` holds the billing selection, worked out in plain Python.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

import replay

TABLES = (
    "order_changes",
    "stop_changes",
    "movement_order_changes",
    "movement_changes",
    "change_files",
    "order_documents",
    "billing_audit",
    "put_attempts",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    con.execute("CREATE TABLE candidates (order_id VARCHAR, actual_departure TIMESTAMPTZ, shipper_stop_id VARCHAR, "
                "consignee_stop_id VARCHAR, status VARCHAR, num_of_moves BIGINT, brokerage_status VARCHAR, "
                "date_diff_hrs BIGINT, ready_to_bill VARCHAR)")
    for row in replay.candidates(root):
        con.execute("INSERT INTO candidates VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?)", row)
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    return value


def _rows(table) -> list[tuple]:
    columns = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_norm(v) for v in row) for row in zip(*columns)]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, _rows(table)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    table = duck(root).sql(sql).to_arrow_table()
    return table.column_names, _rows(table)


def assert_same_bag(df, root: str, sql: str) -> int:
    """Equal column names and equal rows as a multiset; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_bag, d_bag = Counter(s_rows), Counter(d_rows)
    if s_bag != d_bag:
        only_s = list((s_bag - d_bag).elements())[:5]
        only_d = list((d_bag - s_bag).elements())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}"
        )
    return len(s_rows)
