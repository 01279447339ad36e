"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas, never with inference, so a file
whose column types drift fails loudly instead of silently changing answers
(for example an ``id`` read as a number would lose its leading zeros).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
INT = IntegerType()
TS = TimestampType()
MONEY = DecimalType(18, 2)
BOOL = BooleanType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    """Nullable struct from ``(name, type)`` pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Columns every change log carries in front of and behind its payload.
_LOG_HEAD = (("id", STRING), ("transact_id", LONG), ("op", STRING), ("commit_ts", TS))
_LOG_TAIL = (("source_file", STRING),)

ORDER_CHANGES = struct(
    *_LOG_HEAD,
    ("status", STRING),
    ("order_mode", STRING),
    ("total_charge", MONEY),
    ("ready_to_bill", STRING),
    ("shipper_stop_id", STRING),
    ("consignee_stop_id", STRING),
    *_LOG_TAIL,
)

STOP_CHANGES = struct(
    *_LOG_HEAD,
    ("order_id", STRING),
    ("stop_type", STRING),
    ("location_name", STRING),
    ("city_name", STRING),
    ("state", STRING),
    ("actual_arrival", TS),
    ("actual_departure", TS),
    *_LOG_TAIL,
)

MOVEMENT_ORDER_CHANGES = struct(
    *_LOG_HEAD,
    ("order_id", STRING),
    ("movement_id", STRING),
    *_LOG_TAIL,
)

MOVEMENT_CHANGES = struct(
    *_LOG_HEAD,
    ("brokerage_status", STRING),
    ("carrier_id", STRING),
    *_LOG_TAIL,
)

CHANGE_FILES = struct(("path", STRING), ("last_modified", TS), ("size_bytes", LONG))

ORDER_DOCUMENTS = struct(
    ("order_id", STRING), ("document", STRING), ("get_status", INT), ("put_status", INT)
)

BILLING_AUDIT = struct(("order_id", STRING), ("ready_to_bill", INT), ("status", STRING))

PUT_ATTEMPTS = struct(
    ("attempt_id", LONG),
    ("run_id", LONG),
    ("order_id", STRING),
    ("attempted_at", TS),
    ("http_status", INT),
)

# The nine columns of the ready-to-bill candidate set, in output order.
CANDIDATES = struct(
    ("order_id", STRING),
    ("actual_departure", TS),
    ("shipper_stop_id", STRING),
    ("consignee_stop_id", STRING),
    ("status", STRING),
    ("num_of_moves", LONG),
    ("brokerage_status", STRING),
    ("date_diff_hrs", LONG),
    ("ready_to_bill", STRING),
)

# The four change logs, keyed by table name.
CHANGE_LOGS: dict[str, StructType] = {
    "order_changes": ORDER_CHANGES,
    "stop_changes": STOP_CHANGES,
    "movement_order_changes": MOVEMENT_ORDER_CHANGES,
    "movement_changes": MOVEMENT_CHANGES,
}

TABLES: dict[str, StructType] = {
    **CHANGE_LOGS,
    "change_files": CHANGE_FILES,
    "order_documents": ORDER_DOCUMENTS,
    "billing_audit": BILLING_AUDIT,
    "put_attempts": PUT_ATTEMPTS,
}

# Object-store folder name of each captured table, and the log it feeds.
FOLDER_OF_LOG = {
    "order_changes": "orders",
    "stop_changes": "stop",
    "movement_order_changes": "movement_order",
    "movement_changes": "movement",
}
LOG_OF_FOLDER = {folder: log for log, folder in FOLDER_OF_LOG.items()}
