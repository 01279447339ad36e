"""Orders entered twice, against comparing all pairs of shipments."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from billwright import jobs
from billwright.operators.double_entries import double_entries

START = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("seed", range(3))
def test_closest_other_order_is_found(spark, seed):
    rng = random.Random(seed)
    names = ["Dock A", " dock a\t", "DOCK B", "Döck B", None]
    stops = [(f"s{i}", rng.choice(names[:3] if i % 9 else names), "Reno", "NV",
              START + dt.timedelta(minutes=30 * rng.randint(0, 400), seconds=rng.choice([0, 0, 59])) if i % 11 else None) for i in range(150)]
    stops += [(s[0], s[1], s[2], s[3], START + dt.timedelta(hours=rng.randint(0, 200))) for s in stops[:40]]  # tied rows
    orders = [(f"o{rng.randint(0, 110)}", rng.choice("DDDA"), rng.choice([100, 200, None]), rng.choice("YN"),
               f"s{rng.randint(0, 149)}", f"s{rng.randint(0, 149)}") for _ in range(300)]
    documents = [(f"o{i}", 200 if i % 13 else 404, json.dumps({"customer_id": rng.choice(["c1", "c1", "c2", None])})) for i in range(105)]
    asked = [(f"o{i}",) for i in range(0, 111, 2)] * 2

    customer = {o: json.loads(d)["customer_id"] for o, status, d in documents if status == 200}
    place = lambda s: None if s[1] is None else (s[1].strip().lower(), s[2].lower(), s[3].lower())
    shipments = [(o[0], (customer.get(o[0]), place(a), place(b)), b[4]) for o in orders if o[1] == "D"
                 for a in stops if a[0] == o[4] for b in stops if b[0] == o[5]]
    shipments = [s for s in shipments if None not in s[1] and s[2]]
    expected = set()
    for order, in set(asked):
        found = [(abs(x[2] - y[2]), y[0]) for x in shipments if x[0] == order for y in shipments
                 if y[0] != order and x[1] == y[1] and abs(x[2] - y[2]) <= dt.timedelta(days=1)]
        if found:
            gap, twin = min(found)
            own, other = ([o for o in orders if o[0] == name] for name in (order, twin))
            expected.add((order, twin, int(gap.total_seconds() // 60), any(a[2] == b[2] is not None for a in own for b in other),
                          any(o[3] == "Y" for o in other)))
    assert len(expected) > 10
    got = double_entries(
        spark.createDataFrame(asked, "order_id string"),
        spark.createDataFrame(orders, "id string, status string, total_charge int, ready_to_bill string, shipper_stop_id string, consignee_stop_id string"),
        spark.createDataFrame(stops, "id string, location_name string, city_name string, state string, actual_departure timestamp"),
        spark.createDataFrame(documents, "order_id string, get_status int, document string")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, roots, scale):
    found = jobs.double_entered_orders(spark, roots[scale])
    assert found.dtypes == [("order_id", "string"), ("twin_order_id", "string"), ("gap_minutes", "bigint"),
                            ("same_charge", "boolean"), ("twin_flagged", "boolean")]
    billable = {r.order_id for r in jobs.ready_to_bill_candidates(spark, roots[scale]).collect()}
    rows = found.collect()
    assert len({r.order_id for r in rows}) == len(rows) and {r.order_id for r in rows} <= billable
