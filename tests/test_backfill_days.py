"""Daily states of a change log against a day-by-day replay in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from billwright import schemas
from billwright.operators import run_ranges
from billwright.operators.snapshot import valid_versions
from billwright.plans import backfill
from billwright.plans.ready_to_bill import ready_to_bill

UTC = dt.timezone.utc
FIRST, LAST = dt.date(2024, 1, 2), dt.date(2024, 1, 12)


def _at(day, hour=12):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


# Made-up versions: repeats committed on different days, ties, a late older
# version, a version committed after the range, NULL key and version.
ROWS = [
    ("a", 1, _at(1), "x"),
    ("a", 2, _at(3), "y"),
    ("a", 2, _at(5), "y"),
    ("a", 3, _at(8), "z"),
    ("b", 5, _at(2), "x"),
    ("b", 5, _at(2), "x"),
    ("b", 4, _at(6), "w"),
    ("c", 7, _at(4, 0), "x"),
    ("c", 7, _at(4, 23), "q"),
    ("d", 1, _at(11), "x"),
    ("d", 2, _at(20), "x"),
    (None, 1, _at(1), "x"),
    ("e", None, _at(1), "x"),
    ("f", 9, _at(1), "q"),
]


def _current(day: dt.date):
    visible = [r for r in ROWS if r[0] is not None and r[1] is not None and r[2].date() < day]
    top = {}
    for r in visible:
        top[r[0]] = max(top.get(r[0], r[1]), r[1])
    return [r for r in visible if r[1] == top[r[0]]]


def _days():
    day = FIRST
    while day <= LAST:
        yield day
        day += dt.timedelta(days=1)


def _log(spark):
    return spark.createDataFrame(ROWS, "id string, transact_id long, commit_ts timestamp, payload string")


def _number(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def _seen(spark):
    return backfill.seen_from_day(_log(spark), FIRST, LAST)


def _each_day(ranges):
    days = F.explode(F.sequence("_from", "_until")).alias("day")
    return ranges.select(days, "*").select(F.date_from_unix_date("day"), "id", "transact_id", "payload")


def test_current_ranges_match_replay(spark):
    got = _each_day(run_ranges.current_ranges(_seen(spark), _number(LAST)))
    expected = Counter((d, r[0], r[1], r[3]) for d in _days() for r in _current(d))
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_single_row_ranges_match_replay(spark):
    keep = F.col("payload") != "q"
    got = _each_day(run_ranges.single_row_ranges(_seen(spark), _number(LAST), keep))
    expected = Counter()
    for d in _days():
        by_id = {}
        for r in _current(d):
            by_id.setdefault(r[0], []).append(r)
        for rows in by_id.values():
            if len(rows) == 1 and rows[0][3] != "q":
                expected[(d, rows[0][0], rows[0][1], rows[0][3])] += 1
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_single_moves_match_counting_each_day(spark):
    # Made-up links: two that overlap, one that replaces another on the same day, one without a
    # movement, two that start and end while another lasts.
    links = [("o", "m1", 2, 5), ("o", "m2", 4, 8), ("o", "m3", 9, 10), ("p", None, 2, 9), ("p", "m1", 3, 3), (None, "m9", 2, 4),
             ("q", "m4", 2, 6), ("q", "m4", 2, 6), ("r", "m5", 1, 11), ("r", "m6", 3, 4), ("r", "m7", 6, 6)]
    found = run_ranges.single_moves(spark.createDataFrame(links, "order_id string, movement_id string, _from int, _until int"))
    got = Counter((r.id, r.movement_id, d) for r in found.collect() for d in range(r._from, r._until + 1))
    expected = Counter()
    for order in ("o", "p", "q", "r"):
        for day in range(1, 13):
            on = [m for o, m, a, b in links if o == order and m and a <= day <= b]
            if len(on) == 1:
                expected[order, on[0], day] += 1
    assert got == expected


# Made-up logs, each row with the first of three runs that sees it: stops shared by both roles and by several
# orders, tied and repeated rows, versions at the highest number, missing ids, and rows that arrive out of order.
TOP = 2**63 - 1
SEEN = {
    "order_changes": ("shipper_stop_id", "consignee_stop_id", "status"), "stop_changes": ("actual_departure",),
    "movement_order_changes": ("order_id", "movement_id"), "movement_changes": ("brokerage_status",),
}
SEEN_ROWS = {
    "order_changes": [
        ("a", 1, 0, "s1", "s2", "D"), ("b", 1, 0, "s1", "s1", "D"), ("c", 1, 0, "s3", "s2", "D"), ("c", 2, 1, "s1", "s3", "D"),
        ("d", 1, 0, "s1", "s2", "D"), ("d", 1, 2, "s1", "s2", "D"), ("e", TOP, 1, "s2", "s1", "D"), ("e", 4, 2, "s1", "s1", "D"),
        ("f", 1, 0, None, "s1", "D"), ("g", 1, 0, "s1", None, "D"), ("h", 1, 0, "s1", "s2", "D"), ("h", 2, 1, "s1", "s2", "A"),
        (None, 1, 0, "s1", "s2", "D"), ("i", None, 0, "s1", "s2", "D"),
    ],
    "stop_changes": [
        ("s1", 1, 0, _at(1)), ("s1", 1, 0, _at(1)), ("s1", 1, 1, _at(2)), ("s1", 3, 2, _at(3)), ("s2", TOP, 0, _at(4)),
        ("s2", 1, 1, _at(5)), ("s3", 1, 1, None), ("s3", 2, 2, _at(6)), (None, 1, 0, _at(7)),
    ],
    "movement_order_changes": [
        *((f"l{order}", 1, 0, order, "m1") for order in "abcdefghi"), ("la2", 1, 1, "a", "m2"), ("la2", 2, 2, "b", None),
        ("none", 1, 0, None, "m1"),
    ],
    "movement_changes": [("m1", 1, 0, "DELIVERD"), ("m1", 1, 1, "DELIVERD"), ("m1", 2, 2, "DELIVERD"), ("m2", 1, 0, "OPEN")],
}


def _seen_logs(spark, folder):
    """The made-up logs read from storage, with ``_from``."""
    for table, rows in SEEN_ROWS.items():
        names = ["id", "transact_id", "_from", *SEEN[table]]
        fixed = {"order_mode": "T", "total_charge": Decimal(5), "ready_to_bill": "N"}
        schema = StructType([*schemas.CHANGE_LOGS[table].fields, StructField("_from", IntegerType())])
        full = [fixed | dict(zip(names, row, strict=True)) for row in rows]
        spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in full], schema).write.parquet(f"{folder}/{table}")
    return [spark.read.parquet(f"{folder}/{table}") for table in SEEN_ROWS]


def test_candidate_ranges_match_selecting_once_per_run(spark, scratch):
    logs = [log.where(valid_versions(log)) for log in _seen_logs(spark, scratch)]
    found = run_ranges.candidate_ranges(*logs, 2)
    got = Counter((r.order_id, r.actual_departure, run) for r in found.collect() for run in range(r._from, r._until + 1))
    expected = Counter()
    for run in range(3):
        selected = ready_to_bill(*(log.where(F.col("_from") <= run) for log in logs), "2030-01-01")
        expected.update((r.order_id, r.actual_departure, run) for r in selected.collect())
    assert len(expected) > 8 and max(expected.values()) > 3
    assert {key: n for key, n in got.items() if key[1] is not None} == expected  # the age, which fails without a departure, is not tested yet


def test_candidate_ranges_read_a_log_once_and_orders_twice(spark, scratch):
    found = run_ranges.candidate_ranges(*_seen_logs(spark, scratch), 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[[^\]]*\] parquet", plan)) == 5
