"""The billing selections worked out row by row in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import lru_cache
from itertools import product

import duckdb

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)
COLUMNS = {
    "order_changes": "id, transact_id, commit_ts, source_file, status, order_mode, total_charge, ready_to_bill, shipper_stop_id, consignee_stop_id",
    "stop_changes": "id, transact_id, commit_ts, source_file, stop_type, actual_arrival, actual_departure",
    "movement_order_changes": "id, transact_id, commit_ts, source_file, order_id, movement_id",
    "movement_changes": "id, transact_id, commit_ts, source_file, brokerage_status",
}


@lru_cache(maxsize=None)
def logs(root: str) -> dict[str, list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    out = {}
    for table, columns in COLUMNS.items():
        rows = con.execute(f"SELECT {columns} FROM read_parquet('{root}/{table}.parquet')").fetchall()
        out[table] = [dict(zip(columns.split(", "), row)) for row in rows]
    return out


def by(rows: list[dict], key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            groups[row[key]].append(row)
    return groups


def current(rows: list[dict], before: dt.datetime | None) -> list[dict]:
    """Rows at each id's highest version, among those committed before a moment."""
    seen = [r for r in rows if r["transact_id"] is not None and (before is None or utc(r["commit_ts"]) < before)]
    return [r for group in by(seen, "id").values() for r in group
            if r["transact_id"] == max(x["transact_id"] for x in group)]


def utc(moment: dt.datetime) -> dt.datetime:
    return moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment


def age(departure: dt.datetime | None, as_of: dt.datetime) -> int:
    """Whole hours since a departure; -1 when it is unknown."""
    return -1 if departure is None else int((as_of - utc(departure)).total_seconds() // 3600)


def candidates(root: str, as_of: dt.datetime = AS_OF, before: dt.datetime | None = None, seen=lambda row: True) -> list[tuple]:
    """The selection over the rows that were committed before a moment and that ``seen`` accepts."""
    tables = {name: current(list(filter(seen, rows)), before) for name, rows in logs(root).items()}
    orders, stops = by(tables["order_changes"], "id"), by(tables["stop_changes"], "id")
    links, movements = by(tables["movement_order_changes"], "order_id"), by(tables["movement_changes"], "id")
    found = []
    for order_id, versions in orders.items():
        moves = len(versions) * sum(link["movement_id"] is not None for link in links[order_id])
        for o in versions:
            if moves != 1 or (o["status"], o["order_mode"], o["ready_to_bill"]) != ("D", "T", "N") or not (o["total_charge"] or 0) > 0:
                continue
            for shipper, consignee, link in product(stops[o["shipper_stop_id"]], stops[o["consignee_stop_id"]], links[order_id]):
                hours = age(consignee["actual_departure"], as_of)
                found += [(order_id, consignee["actual_departure"], shipper["id"], consignee["id"], "D", moves, "DELIVERD", hours, "N")
                          for m in movements[link["movement_id"]] if m["brokerage_status"] == "DELIVERD" and hours >= 48]
    return found


def legacy(root: str, as_of: dt.datetime = AS_OF, n: int = 10) -> list[tuple]:
    """Every captured version counts, the shipper must have left 96 hours ago, and the first distinct rows are kept."""
    tables = logs(root)
    orders, stops = by(tables["order_changes"], "id"), by(tables["stop_changes"], "id")
    links, movements = by(tables["movement_order_changes"], "order_id"), by(tables["movement_changes"], "id")
    found = set()
    for order_id, versions in orders.items():
        moved = [link["movement_id"] for link in links[order_id] if link["movement_id"] is not None]
        if len(versions) * len(moved) != 1 or not any(m["brokerage_status"] == "DELIVERD" for m in movements[moved[0]]):
            continue
        o = versions[0]
        if (o["status"], o["ready_to_bill"]) == ("D", "N"):
            found |= {(order_id, s["actual_departure"], "D", 1, "DELIVERD", o["shipper_stop_id"], o["consignee_stop_id"],
                       age(s["actual_departure"], as_of), "N")
                      for s in stops[o["shipper_stop_id"]] if age(s["actual_departure"], as_of) >= 96}
    return sorted(found, key=lambda row: [(value is not None, value) for value in row])[:n]
