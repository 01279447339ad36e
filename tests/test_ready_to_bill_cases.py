"""The ready-to-bill selection on small hand-built logs, one change at a time.

Each case starts from one billable order ``O`` (delivered, truckload, charge
100, unflagged) with shipper stop ``A`` and consignee stop ``B``, which left at
midnight on 2024-01-27 and 2024-01-28, and one link ``L`` to a delivered
movement ``M``; everything is at version 1. The selection runs as of 2024-01-31.
"""

from __future__ import annotations

import datetime as dt

import pytest

from billwright import schemas
from billwright.plans.ready_to_bill import ready_to_bill
from billwright.plans.legacy import ready_to_bill_legacy

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
FILE = "s3://bucket/prod/dbo/orders/f.parquet"


def ts(day, hour=0, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second, tzinfo=UTC)


def order(id="O", v=1, status="D", mode="T", charge=100, flag="N", shipper="A", consignee="B"):
    from decimal import Decimal

    amount = None if charge is None else Decimal(charge).quantize(Decimal("0.01"))
    return (id, v, None, T0, status, mode, amount, flag, shipper, consignee, FILE)


def stop(id, departure, v=1):
    return (id, v, None, T0, "O", "PU", "Dock", "City", "ST", None, departure, FILE)


def link(id="L", v=1, order_id="O", movement="M"):
    return (id, v, None, T0, order_id, movement, FILE)


def movement(id="M", v=1, status="DELIVERD"):
    return (id, v, None, T0, status, "C1", FILE)


BASE = {
    "orders": [order()],
    "stops": [stop("A", ts(27)), stop("B", ts(28))],
    "links": [link()],
    "movements": [movement()],
}


def with_change(**changes):
    case = {k: list(v) for k, v in BASE.items()}
    for key, fn in changes.items():
        case[key] = fn(case[key])
    return case


CASES = {
    "unchanged": (with_change(), 1),
    "exactly 48 hours": (with_change(stops=lambda s: [s[0], stop("B", ts(29))]), 1),
    "one second short": (with_change(stops=lambda s: [s[0], stop("B", ts(29, 0, 0, 1))]), 0),
    "consignee departure NULL": (with_change(stops=lambda s: [s[0], stop("B", None)]), 0),
    "shipper departure NULL": (with_change(stops=lambda s: [stop("A", None), s[1]]), 1),
    "shipper missing": (with_change(stops=lambda s: [s[1]]), 0),
    "newer version flagged": (with_change(orders=lambda o: o + [order(v=2, flag="Y")]), 0),
    "older version arrives late": (with_change(orders=lambda o: o + [order(v=0, status="P")]), 1),
    "charge zero": (with_change(orders=lambda o: [order(charge=0)]), 0),
    "status spelled DELIVERED": (with_change(movements=lambda m: [movement(status="DELIVERED")]), 0),
    "no link": (with_change(links=lambda l: []), 0),
    "second link to missing movement": (with_change(links=lambda l: l + [link("L2", movement="M9")]), 0),
    "second link without movement": (with_change(links=lambda l: l + [link("L2", movement=None)]), 1),
    "link moved to another order": (with_change(links=lambda l: l + [link(v=2, order_id="X")]), 0),
    "order row repeated": (with_change(orders=lambda o: o + o), 0),
    "link row repeated": (with_change(links=lambda l: l + l), 0),
    "shipper repeated": (with_change(stops=lambda s: [s[0], s[0], s[1]]), 2),
    "consignee and movement repeated": (
        with_change(stops=lambda s: [s[0], s[1], s[1]], movements=lambda m: m + m), 4
    ),
    "only order version NULL": (with_change(orders=lambda o: [order(v=None)]), 0),
    "shipper equals consignee": (with_change(orders=lambda o: [order(shipper="B")]), 1),
    "lower-case status": (with_change(orders=lambda o: [order(status="d")]), 0),
    "mode with trailing space": (with_change(orders=lambda o: [order(mode="T ")]), 0),
    "NULL order id": (with_change(orders=lambda o: [order(id=None)]), 0),
    "newer stop version clears departure": (
        with_change(stops=lambda s: s + [stop("B", None, v=2)]), 0
    ),
    "shipper tied, consignee tied with one row too young": (
        with_change(stops=lambda s: [s[0], s[0], s[1], stop("B", ts(30))]), 2
    ),
    "shipper tied three times, consignee repeated": (
        with_change(stops=lambda s: [s[0], s[0], s[0], s[1], s[1]]), 6
    ),
    "shipper equals consignee, tied": (
        with_change(orders=lambda o: [order(shipper="B")], stops=lambda s: [s[1], s[1]]), 4
    ),
}


def _frames(spark, case):
    return (
        spark.createDataFrame(case["orders"], schemas.ORDER_CHANGES),
        spark.createDataFrame(case["stops"], schemas.STOP_CHANGES),
        spark.createDataFrame(case["links"], schemas.MOVEMENT_ORDER_CHANGES),
        spark.createDataFrame(case["movements"], schemas.MOVEMENT_CHANGES),
    )


@pytest.mark.parametrize("name", list(CASES))
def test_case(spark, name):
    case, expected = CASES[name]
    result = ready_to_bill(*_frames(spark, case), dt.date(2024, 1, 31))
    rows = result.collect()
    assert len(rows) == expected
    for r in rows:
        assert (r.order_id, r.num_of_moves, r.brokerage_status, r.ready_to_bill) == ("O", 1, "DELIVERD", "N")
        assert r.date_diff_hrs >= 48


def test_orders_sharing_stops_each_keep_their_rows(spark):
    case = with_change(
        orders=lambda o: o + [order(id="P")],
        stops=lambda s: [s[0], s[0], s[1]],
        links=lambda l: l + [link("L2", order_id="P")],
    )
    rows = ready_to_bill(*_frames(spark, case), dt.date(2024, 1, 31)).collect()
    assert sorted(r.order_id for r in rows) == ["O", "O", "P", "P"]


def test_hours_truncate_and_go_negative(spark):
    case = with_change(stops=lambda s: [s[0], stop("B", ts(29, 0, 1))])
    assert ready_to_bill(*_frames(spark, case), dt.date(2024, 1, 31), min_hours=47).first().date_diff_hrs == 47
    case = with_change(stops=lambda s: [s[0], stop("B", ts(31, 1))])
    assert ready_to_bill(*_frames(spark, case), dt.date(2024, 1, 31), min_hours=-5).first().date_diff_hrs == -1


def test_time_zone_does_not_change_hours(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        rows = ready_to_bill(*_frames(spark, with_change()), dt.date(2024, 1, 31)).collect()
        assert [r.date_diff_hrs for r in rows] == [72]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_legacy_counts_every_version(spark):
    # Two versions of the order double its move count, so the legacy query drops it.
    case = with_change(orders=lambda o: o + [order(v=2)])
    assert ready_to_bill_legacy(*_frames(spark, case), dt.date(2024, 1, 31), min_hours=96).count() == 0
    rows = ready_to_bill_legacy(*_frames(spark, with_change()), dt.date(2024, 1, 31), min_hours=96).collect()
    assert [(r.order_id, r.date_diff_hrs) for r in rows] == [("O", 96)]
