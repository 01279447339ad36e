"""Invoice packets, charges in lanes and archived orders against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import duckdb
import pytest

import replay
from billwright import jobs, schemas
from billwright.plans.ready_to_bill import ready_to_bill

SMALL = ["sf0.001", "odd"]
STOP = ("id", "stop_type", "location_name", "city_name", "state", "actual_arrival", "actual_departure")


def table(root: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"SELECT * FROM '{root}/{name}.parquet'")
    names = [column[0] for column in rows.description]
    plain = lambda v: v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    return [dict(zip(names, map(plain, row))) for row in rows.fetchall()]


def current(root: str, name: str) -> list[dict]:
    return replay.current([r for r in table(root, name) if r["id"] is not None], None)


def missing_last(values) -> list[tuple]:
    return [(v is None, v.encode() if isinstance(v, str) else v) for v in values]


@pytest.mark.parametrize("scale", SMALL)
def test_invoice_packets(spark, roots, scale, scratch):
    root = roots[scale]
    orders, stops = replay.by(current(root, "order_changes"), "id"), current(root, "stop_changes")
    links, movements = replay.by(current(root, "movement_order_changes"), "order_id"), replay.by(current(root, "movement_changes"), "id")
    documents = {}
    for row in table(root, "order_documents"):
        try:
            found = json.loads((row["document"] or "").strip())
        except ValueError:
            continue
        if row["get_status"] == 200 and isinstance(found, dict):
            documents[row["order_id"]] = found.get("customer_id")
    expected = {}
    for order_id in {row[0] for row in replay.candidates(root)}:
        order = orders[order_id][0]
        movement = next(link["movement_id"] for link in links[order_id] if link["movement_id"])
        named = (order["shipper_stop_id"], order["consignee_stop_id"])
        mine = {tuple(s[f] for f in STOP) for s in stops if s["order_id"] == order_id or s["id"] in named}
        expected[order_id] = (
            documents.get(order_id), order["total_charge"], movement,
            sorted({m["carrier_id"] for m in movements[movement] if m["brokerage_status"] == "DELIVERD" and m["carrier_id"]}),
            sorted(mine, key=lambda s: missing_last((s[5], s[0], *s[1:5], s[6]))))
    found = jobs.build_invoice_packets(spark, root, out=f"{scratch}/packets")
    assert expected and {r.order_id: (*r[1:5], [tuple(s) for s in r.stops]) for r in found.collect()} == expected
    objects = [json.loads(line) for part in Path(f"{scratch}/packets").glob("part-*") for line in part.read_text("utf8").splitlines()]
    assert sorted(o["order_id"] for o in objects) == sorted(expected) and all(set(o) == set(found.columns) for o in objects)


@pytest.mark.parametrize("scale", SMALL)
def test_charges_in_lanes(spark, roots, scale):
    root = roots[scale]
    stops = replay.by(current(root, "stop_changes"), "id")
    prices, lanes = defaultdict(set), defaultdict(set)
    candidates = {row[0] for row in replay.candidates(root)}
    for o in current(root, "order_changes"):
        if o["status"] != "D" or o["order_mode"] != "T" or not (o["total_charge"] or 0) > 0:
            continue
        for shipper, consignee in product(stops[o["shipper_stop_id"]], stops[o["consignee_stop_id"]]):
            lane = shipper["state"], consignee["state"]
            prices[lane].add((o["id"], o["total_charge"]))
            if o["id"] in candidates and replay.age(consignee["actual_departure"], replay.AS_OF) >= 48:
                lanes[o["id"], o["total_charge"]].add(lane)
    expected = Counter()
    for (order_id, charge), found in lanes.items():
        for lane in found:
            charges = sorted(c for _, c in prices[lane])
            expected[order_id, *lane, charge, len(charges), sum(c < charge for c in charges), charges[(len(charges) - 1) // 2]] += 1
    assert expected and Counter(map(tuple, jobs.candidate_charge_in_lane(spark, root).collect())) == expected


@pytest.mark.parametrize("scale", SMALL)
def test_archive_keeps_every_row_and_every_candidate(spark, roots, scale, scratch):
    root = roots[scale]
    logs = {name: table(root, name) for name in schemas.CHANGE_LOGS}
    cutoff = dt.datetime(2026, 12, 1) - dt.timedelta(hours=200)
    newest = replay.by(current(root, "order_changes"), "id")
    settled = {i for i, rows in replay.by(logs["order_changes"], "id").items()
               if newest.get(i) and all(r["ready_to_bill"] == "Y" or r["status"] == "V" for r in newest[i]) and all(r["commit_ts"] < cutoff for r in rows)}
    left = [r for r in logs["order_changes"] if r["id"] not in settled]
    needed = {r[name] for r in left for name in ("shipper_stop_id", "consignee_stop_id")}
    whole = lambda name: {i for i, rows in replay.by(logs[name], "id").items() if all(r["order_id"] in settled for r in rows)}
    gone = {"order_changes": settled, "stop_changes": whole("stop_changes") - needed, "movement_order_changes": whole("movement_order_changes")}
    archived = lambda r: r["id"] in gone["movement_order_changes"]
    named = [{r["movement_id"] for r in logs["movement_order_changes"] if archived(r) == state} for state in (True, False)]
    gone["movement_changes"] = named[0] - named[1] - {None}
    expected = Counter({(name, i): n for name, rows in logs.items() for i, n in Counter(r["id"] for r in rows).items() if i in gone[name]})
    found = jobs.archive_settled_orders(spark, root, out=f"{scratch}/first")
    assert expected and Counter({(r.table_name, r.id): r.rows for r in found.collect()}) == expected

    active = {name: spark.read.schema(schema).parquet(f"{scratch}/first/active/{name}") for name, schema in schemas.CHANGE_LOGS.items()}
    for name, rows in active.items():
        both = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{scratch}/first/archive/{name}"))
        log = jobs._log(spark, root, name)
        assert both.exceptAll(log).isEmpty() and log.exceptAll(both).isEmpty()
    assert jobs.AR.archive_settled(active, f"{scratch}/second", "2026-12-01T00:00:00Z").isEmpty()
    for as_of in ("2026-12-01", "2027-02-01"):
        before = ready_to_bill(*(jobs._log(spark, root, name) for name in schemas.CHANGE_LOGS), as_of)
        assert sorted(map(tuple, before.collect())) == sorted(map(tuple, ready_to_bill(*active.values(), as_of).collect()))
