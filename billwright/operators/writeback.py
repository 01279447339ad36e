"""Looking up and updating orders in the order service, from Spark tasks.

The service is reached through a client object created once per partition by
a picklable ``client_factory``. A client answers two calls:

* ``get(order_id) -> (status_code, document_text)`` looks an order up;
* ``put(record) -> status_code | None`` sends ``record["document"]`` as the
  order's new body and returns the HTTP code (None when no answer came).

Updates run in ``concurrency`` partitions (so at most that many batches are in
flight against the service) and in batches of at most ``batch_size`` records.
A failing call marks only its own record as an error; the other records and
batches carry on. Outcomes are stored once and read back, so later actions on
the result never call the service again. Delivery is at least once: a task
that dies mid-partition is retried and resends that partition's batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.operators.audit import ACCEPTED, ERROR, REJECTED
from billwright.sources import store

OUTCOME_SCHEMA = "order_id string, http_status int, status string, document string, error string"
OUTCOME_ARROW = pa.schema([("order_id", pa.string()), ("http_status", pa.int32()), ("status", pa.string()),
                           ("document", pa.string()), ("error", pa.string())])
LOOKUP_SCHEMA = "order_id string, get_status int, document string"


class OrderService(Protocol):
    def get(self, order_id: str) -> tuple[int | None, str | None]: ...

    def put(self, record: dict[str, Any]) -> int | None: ...


class RecordedService:
    """A stand-in service that replays recorded answers carried on each record.

    Lookups come from a documents table joined beforehand; an update is
    answered with the record's ``answer_column`` value (None means no answer).
    Used for dry runs and for replaying a captured service against new data.
    """

    def __init__(self, answer_column: str = "put_status"):
        self.answer_column = answer_column

    def get(self, order_id: str) -> tuple[int | None, str | None]:
        raise NotImplementedError("lookups of a recorded service are table joins")

    def put(self, record: dict[str, Any]) -> int | None:
        value = record.get(self.answer_column)
        if value is None or (isinstance(value, float) and value != value):
            return None
        return int(value)


def recorded_service(answer_column: str = "put_status") -> Callable[[], RecordedService]:
    return lambda: RecordedService(answer_column)


def _status(code: int | None) -> str:
    if code is None:
        return ERROR
    return ACCEPTED if code == 200 else REJECTED


def _send_batch(client: OrderService, records: list[dict[str, Any]]) -> list[dict[str, Any]]:
    out = []
    for record in records:
        code, error = None, None
        try:
            code = client.put(record)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        out.append({
            "order_id": record["order_id"],
            "http_status": code,
            "status": _status(code),
            "document": record["document"],
            "error": error if error else (None if code is not None else "no answer"),
        })
    return out


def _sender(client_factory: Callable[[], OrderService], batch_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, batch_size):
                rows += _send_batch(client, batch.slice(start, batch_size).to_pylist())
            yield pa.RecordBatch.from_pylist(rows, OUTCOME_ARROW)
        close = getattr(client, "close", None)
        if close:
            close()

    return run


def write_back(
    records: DataFrame,
    client_factory: Callable[[], OrderService],
    outcomes_path: str,
    batch_size: int = 10,
    concurrency: int = 2,
) -> DataFrame:
    """Send each record's ``document`` for its ``order_id``; one stored outcome per record.

    ``records`` holds ``order_id``, ``document`` and any columns the client
    reads. Duplicate order ids are sent once. The outcome table at
    ``outcomes_path`` is written once; if a committed one exists, nothing is sent.
    """
    unique = records.dropDuplicates(["order_id"])
    sent = unique.repartition(concurrency, "order_id").mapInArrow(
        _sender(client_factory, batch_size), OUTCOME_SCHEMA
    )
    return store.write_once(sent, outcomes_path)


def _fetcher(client_factory: Callable[[], OrderService]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for frame in frames:
            rows = []
            for order_id in frame["order_id"]:
                try:
                    code, doc = client.get(order_id)
                except Exception:
                    code, doc = None, None
                rows.append({"order_id": order_id, "get_status": code, "document": doc if code == 200 else None})
            yield pd.DataFrame(rows, columns=["order_id", "get_status", "document"]).astype({"get_status": "Int32"})

    return run


def fetch_documents(
    ids: DataFrame, client_factory: Callable[[], OrderService], concurrency: int = 2
) -> DataFrame:
    """Look up each order id through the service (one client per partition)."""
    return (
        ids.select("order_id").distinct().repartition(concurrency, "order_id")
        .mapInPandas(_fetcher(client_factory), LOOKUP_SCHEMA)
    )


def lookup_documents(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """Look each order id up in a documents table standing in for the service.

    ``get_status`` is NULL when the service has no row for the order; the
    document is kept only for a successful (200) lookup.
    """
    return ids.select("order_id").distinct().join(
        documents.select("order_id", "get_status", "document"), "order_id", "left"
    ).select(
        "order_id",
        "get_status",
        F.when(F.col("get_status") == 200, F.col("document")).alias("document"),
    )


# Reference statement of the document lookup for DuckDB, over the tables as views.
FETCH_ORDER_DOCUMENTS_SQL = """
SELECT i.order_id, d.get_status, CASE WHEN d.get_status = 200 THEN d.document END AS document
FROM (SELECT DISTINCT id AS order_id FROM order_changes
      WHERE id IS NOT NULL AND transact_id IS NOT NULL) i
LEFT JOIN order_documents d ON d.order_id = i.order_id
"""
