"""Histories, retention, changes between runs and stored snapshots against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

import replay
from billwright import jobs, schemas
from billwright.functions.timecols import instant_lit
from billwright.operators import documents, history
from billwright.operators.snapshot import LATEST_ORDERS_SQL
from billwright.plans import snapshot_buckets, staging
from oracle import assert_same_bag

UTC = dt.timezone.utc
SMALL = ["sf0.001", "odd"]


def rows_of(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def query(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql.format(root=root)).fetchall()


def whole_hours(start: dt.datetime, end: dt.datetime) -> int:
    seconds = (end - start) / dt.timedelta(microseconds=1)
    return int(seconds / 3_600_000_000)


# ---------------------------------------------------------------- history


@pytest.mark.parametrize("scale", SMALL)
def test_history_gives_the_state_of_any_moment(spark, roots, scale, scratch):
    root = roots[scale]
    periods = jobs.build_change_history(spark, root, out=scratch)
    assert periods.where("valid_to <= valid_from").isEmpty()
    for at in ("2026-09-01T01:00:00Z", "2026-10-11T07:30:00Z", "2026-12-31T00:00:00Z"):
        moment = dt.datetime.fromisoformat(at)
        for name, log in replay.logs(root).items():
            stored = spark.read.parquet(f"{scratch}/{name}")
            found = rows_of(history.rows_at(stored, instant_lit(at)).select("id", "transact_id", "source_file"))
            expected = replay.current([r for r in log if r["id"] is not None and replay.utc(r["commit_ts"]) <= moment], None)
            assert found == Counter((r["id"], r["transact_id"], r["source_file"]) for r in expected), (name, at)
    orders = spark.read.parquet(f"{scratch}/order_changes")
    assert orders.columns == [*schemas.ORDER_CHANGES.names, "valid_from", "valid_to"]
    assert_same_bag(history.rows_at(orders, instant_lit("2026-12-31T00:00:00Z")).select(*schemas.ORDER_CHANGES.names), root, LATEST_ORDERS_SQL)


def test_periods_of_late_and_tied_versions(spark):
    # Made-up versions: 3 arrives before 2, which was never current; 3 is tied; 4 has the same commit time as 5.
    at = [dt.datetime(2026, 1, day) for day in range(1, 9)]
    rows = [("a", 1, at[0]), ("a", 2, at[3]), ("a", 3, at[2]), ("a", 3, at[4]), ("a", 4, at[5]), ("a", 5, at[5]), (None, 1, at[0]), ("b", None, at[0])]
    found = history.with_validity(spark.createDataFrame(rows, "id string, transact_id long, commit_ts timestamp"))
    assert rows_of(found.select("transact_id", "valid_from", "valid_to")) == Counter(
        [(1, at[0], at[2]), (3, at[2], at[5]), (3, at[4], at[5]), (5, at[5], None)])


# ---------------------------------------------------------------- stored snapshot


@pytest.mark.parametrize("scale, buckets", [("sf0.001", 64), ("odd", 5)])
def test_bucketed_snapshot_equals_the_latest_orders(spark, roots, scale, buckets, scratch):
    root = roots[scale]
    path = f"{scratch}/snapshot"
    assert_same_bag(jobs.order_snapshot_bucketed_merge(spark, root, buckets=buckets, out=path), root, LATEST_ORDERS_SQL)
    log = jobs._log(spark, root, "order_changes")
    for day in (dt.date(2026, 11, 30), dt.date(2026, 11, 25)):  # merging a stored batch again changes nothing
        snapshot_buckets.merge_day(log, path, day, buckets)
    assert_same_bag(snapshot_buckets.stored(spark, path, log).select(*log.columns), root, LATEST_ORDERS_SQL)


def test_a_batch_rewrites_only_its_buckets(spark, scratch):
    # Made-up orders, one per id; the second day changes a single id and repeats a row of the first day.
    first, second = dt.datetime(2026, 1, 1, 5, tzinfo=UTC), dt.datetime(2026, 1, 2, 5, tzinfo=UTC)
    rows = [(f"{i:03}", 1, first, "x") for i in range(200)] + [("007", 2, second, "y"), ("007", 2, second, "y"), ("007", 0, second, "old")]
    log = spark.createDataFrame(rows, "id string, transact_id long, commit_ts timestamp, status string")
    path = f"{scratch}/snapshot"
    snapshot_buckets.merge_days(log, path, "2026-01-02", "2026-01-01", buckets=8)
    files = lambda: {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}
    before = files()
    touched = snapshot_buckets.merge_day(log, path, dt.date(2026, 1, 2), buckets=8)
    assert len(touched) == 1 and len(before - files()) == 1 and len(before) == 8
    state = rows_of(snapshot_buckets.stored(spark, path, log).select("id", "status"))
    assert state == Counter({(f"{i:03}", "x"): 1 for i in range(200) if i != 7} | {("007", "y"): 2})


# ---------------------------------------------------------------- retention and changes between runs


def landing_times(root: str, now: dt.datetime) -> dict[str, dt.datetime]:
    times = {}
    for path, modified in query(root, "SELECT path, last_modified FROM '{root}/change_files.parquet'"):
        if replay.utc(modified) <= now:
            times[path] = max(times.get(path, replay.utc(modified)), replay.utc(modified))
    return times


@pytest.mark.parametrize("scale", SMALL)
def test_retention_coverage(spark, roots, scale):
    root, now = roots[scale], replay.AS_OF
    landed = landing_times(root, now)

    def selected(since: dt.datetime) -> set:
        inside = lambda row: row["source_file"] in landed and landed[row["source_file"]] >= since
        return {row[0] for row in replay.candidates(root, seen=inside)}

    whole = selected(dt.datetime(1970, 1, 1, tzinfo=UTC))
    expected = Counter()
    for hours in range(200, 2201, 200):
        run = selected(now - dt.timedelta(hours=hours))
        expected[hours, len(run), len(whole - run), len(run - whole)] += 1
    assert rows_of(jobs.staged_retention_coverage(spark, root)) == expected


def passing(root: str, day: dt.datetime, order_id: str) -> tuple:
    tables = {name: replay.by(replay.current(rows, day), "id") for name, rows in replay.logs(root).items()}
    rows = tables["order_changes"].get(order_id, [])
    links = [link for group in tables["movement_order_changes"].values() for link in group if link["order_id"] == order_id]
    moves = [link["movement_id"] for link in links if link["movement_id"] is not None]
    stops, movements = tables["stop_changes"], tables["movement_changes"]
    return (
        any(o["status"] == "D" for o in rows), any(o["order_mode"] == "T" for o in rows),
        any((o["total_charge"] or 0) > 0 for o in rows), any(o["ready_to_bill"] == "N" for o in rows),
        any(stops.get(o["shipper_stop_id"]) and stops.get(o["consignee_stop_id"]) for o in rows) or False,
        len(rows) * len(moves) == 1,
        bool(rows) and any(m["brokerage_status"] == "DELIVERD" for move in moves for m in movements.get(move, [])),
        any(replay.age(s["actual_departure"], day) >= 48 for o in rows for s in stops.get(o["consignee_stop_id"], [])),
    )


@pytest.mark.parametrize("scale", SMALL)
def test_changes_between_runs(spark, roots, scale):
    root = roots[scale]
    days = [dt.datetime(2026, 11, 10, tzinfo=UTC), dt.datetime(2026, 12, 1, tzinfo=UTC)]
    runs = [{row[0] for row in replay.candidates(root, day, before=day)} for day in days]
    expected = Counter((order, "appeared", *map(bool, passing(root, days[0], order))) for order in runs[1] - runs[0])
    expected.update((order, "disappeared", *map(bool, passing(root, days[1], order))) for order in runs[0] - runs[1])
    found = jobs.candidate_changes_between_runs(spark, root, "2026-11-10", "2026-12-01")
    assert expected and rows_of(found) == expected
    swapped = jobs.candidate_changes_between_runs(spark, root, "2026-12-01", "2026-11-10")
    other = {"appeared": "disappeared", "disappeared": "appeared"}
    assert rows_of(swapped) == Counter((order, other[change], *tests) for order, change, *tests in expected)
    assert jobs.candidate_changes_between_runs(spark, root, "2026-12-01", "2026-12-01").isEmpty()


def test_tests_of_changed_orders_read_each_log_once(spark, roots):
    found = jobs.candidate_changes_between_runs(spark, roots["sf0.001"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[[^\]]*transact_id[^\]]*\] parquet", plan)) == 4


# ---------------------------------------------------------------- delays and dwell times


@pytest.mark.parametrize("scale", SMALL)
def test_billing_delay_by_week(spark, roots, scale):
    weeks = defaultdict(list)
    for rows in replay.by(replay.logs(roots[scale])["order_changes"], "id").values():
        rows = [r for r in rows if r["transact_id"] is not None]
        delivered = [r for r in rows if r["status"] == "D"]
        if not delivered or min(r["transact_id"] for r in delivered) == min(r["transact_id"] for r in rows):
            continue
        start = min(r["commit_ts"] for r in delivered)
        flags = [r["commit_ts"] for r in rows if r["ready_to_bill"] == "Y" and r["commit_ts"] >= start]
        day = replay.utc(start).astimezone(UTC).date()
        weeks[day - dt.timedelta(days=day.weekday())].append(whole_hours(start, min(flags)) if flags else None)
    expected = Counter()
    for week, waits in weeks.items():
        hours = sorted(h for h in waits if h is not None)
        ranks = [hours[-(-len(hours) * p // 100) - 1] if hours else None for p in (50, 90)]
        expected[week, len(waits), len(hours), *ranks] += 1
    assert rows_of(jobs.billing_delay_by_week(spark, roots[scale])) == expected


@pytest.mark.parametrize("scale", SMALL)
def test_stop_dwell_hours(spark, roots, scale):
    groups, backwards = defaultdict(set), defaultdict(set)
    current = replay.current([r for r in replay.logs(roots[scale])["stop_changes"] if r["id"] is not None], None)
    for r in current:
        known = r["actual_arrival"] is not None and r["actual_departure"] is not None
        group = r["stop_type"], whole_hours(r["actual_arrival"], r["actual_departure"]) if known else None
        groups[group].add(r["id"])
        if known and r["actual_departure"] < r["actual_arrival"]:
            backwards[group].add(r["id"])
    assert rows_of(jobs.stop_dwell_hours(spark, roots[scale])) == Counter(
        (*group, len(ids), len(backwards[group])) for group, ids in groups.items())


def test_dwell_is_truncated_toward_zero(spark):
    # Made-up stops that left 1 h 59 min after, 30 min before and 90 min before they arrived.
    noon = dt.datetime(2026, 1, 1, 12)
    rows = [(str(i), 1, "DL", noon, noon + dt.timedelta(minutes=m)) for i, m in enumerate((119, -30, -90))]
    stops = spark.createDataFrame(rows, "id string, transact_id long, stop_type string, actual_arrival timestamp, actual_departure timestamp")
    assert rows_of(history.dwell_hours(stops)) == Counter([("DL", 1, 1, 0), ("DL", 0, 1, 1), ("DL", -1, 1, 1)])


# ---------------------------------------------------------------- documents


def order_objects(root: str) -> dict[str, dict]:
    found = {}
    for order_id, text, status in query(root, "SELECT order_id, document, get_status FROM '{root}/order_documents.parquet'"):
        try:
            value = json.loads((text or "").strip(), parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            continue
        if status == 200 and isinstance(value, dict):
            found[order_id] = value
    return found


def plain_conflicts(objects: dict[str, dict], orders: list[dict]) -> Counter:
    expected = Counter()
    for order_id, rows in replay.by(orders, "id").items():
        if order_id not in objects:
            continue
        document = objects[order_id]
        charge, stops = document.get("total_charge"), document.get("stops")
        ids = [s.get("id") for s in stops if isinstance(s, dict)] if isinstance(stops, list) else []
        held = {name: [r[name] for r in rows if r[name] is not None] for name in ("total_charge", "shipper_stop_id", "consignee_stop_id")}
        found = (bool(held["total_charge"]) and not (isinstance(charge, Decimal) and charge in held["total_charge"]),
                 *(bool(held[name]) and not set(held[name]) & {i for i in ids if isinstance(i, str)}
                   for name in ("shipper_stop_id", "consignee_stop_id")))
        if any(found):
            expected[order_id, *found] += 1
    return expected


@pytest.mark.parametrize("scale", SMALL)
def test_document_state_conflicts(spark, roots, scale):
    orders = replay.current([r for r in replay.logs(roots[scale])["order_changes"] if r["id"] is not None], None)
    expected = plain_conflicts(order_objects(roots[scale]), orders)
    assert expected and rows_of(jobs.document_state_conflicts(spark, roots[scale])) == expected


def test_amounts_and_stops_are_compared_by_type_and_exact_value(spark):
    # Made-up documents: numbers in many spellings, a text instead of a number, repeated members, odd stops.
    texts = ['{"total_charge":1200}', '{"total_charge":1200.00}', '{"total_charge":1.2e3}', '{"total_charge":"1200"}', '{"total_charge":1200.001}',
             '{"total_charge":1200.0000000000000000000000001}', '{"total_charge":5,"total_charge":1200}', '{"total_charge":null}', "{}",
             '{"total_charge":1200,"stops":[{"id":"s1"},{"id":2},null,7,{"id":"s2 "}]}', '{"total_charge":1200,"stops":[{"id":"x","id":"s1"},{"id":"s2"}]}',
             '{"total_charge":1200,"stops":{"id":"s1"}}', "[1]", '{"total_charge":']
    docs = spark.createDataFrame([(str(i), text, 200) for i, text in enumerate(texts)] + [("99", "{}", 404)],
                                 "order_id string, document string, get_status int")
    rows = [{"id": str(i), "transact_id": 1, "total_charge": Decimal("1200.00"), "shipper_stop_id": "s1", "consignee_stop_id": "s2"}
            for i in [*range(len(texts)), 99]]
    orders = spark.createDataFrame([tuple(r.values()) for r in rows],
                                   "id string, transact_id long, total_charge decimal(18,2), shipper_stop_id string, consignee_stop_id string")
    objects = {}
    for i, text in enumerate(texts):
        try:
            objects[str(i)] = json.loads(text, parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            pass
    objects = {i: value for i, value in objects.items() if isinstance(value, dict)}
    assert rows_of(documents.state_conflicts(docs, orders)) == plain_conflicts(objects, rows)


@pytest.mark.parametrize("scale", SMALL)
def test_unbilled_revenue_by_customer(spark, roots, scale):
    root = roots[scale]
    objects, groups = order_objects(root), defaultdict(list)
    charges = {r["id"]: r["total_charge"] for r in replay.current([r for r in replay.logs(root)["order_changes"] if r["id"]], None)}
    waiting = defaultdict(list)
    for row in replay.candidates(root):
        waiting[row[0]].append(row[1])
    for order_id, departures in waiting.items():
        customer = objects.get(order_id, {}).get("customer_id")
        groups[customer if isinstance(customer, str) else None].append((charges[order_id], min(departures)))
    expected = Counter((customer, len(found), sum(c for c, _ in found), min(d for _, d in found).replace(tzinfo=None)) for customer, found in groups.items())
    assert expected and rows_of(jobs.unbilled_revenue_by_customer(spark, root)) == expected


# ---------------------------------------------------------------- staged files


@pytest.mark.parametrize("scale", [*SMALL, "sf0.01"])
def test_restaging_missed_files(spark, roots, scale, scratch):
    root, now = roots[scale], replay.AS_OF
    landed = landing_times(root, now)
    counts = Counter(("orders" if name == "order_changes" else name.removesuffix("_changes"), r["source_file"])
                     for name, rows in replay.logs(root).items() for r in rows)
    expected = Counter()
    for path, time in landed.items():
        parts = path.split("/", 6)
        if len(parts) < 7 or parts[:2] != ["s3:", ""] or parts[3:5] != ["prod", "dbo"] or parts[5] not in schemas.LOG_OF_FOLDER:
            continue
        copy = landed.get("/".join([*parts[:3], "stage", *parts[3:]]))
        if now - dt.timedelta(hours=200) <= time < now - dt.timedelta(hours=5) and (copy is None or copy < time):
            expected[parts[5], path, time.replace(tzinfo=None), copy and copy.replace(tzinfo=None), counts[parts[5], path]] += 1
    report = jobs.restage_missed_changes(spark, root, staged=scratch)
    assert rows_of(report) == expected
    staged = lambda: {log: rows_of(staging.read_staged(spark, scratch, log)) for log in schemas.CHANGE_LOGS}
    once = staged()
    assert sum(rows.total() for rows in once.values()) == sum(row[4] for row in expected)
    jobs.restage_missed_changes(spark, root, staged=scratch)
    assert staged() == once


def test_rows_of_an_older_copy_are_replaced_and_expired_rows_go(spark, scratch):
    # Made-up log and listing: one file staged, rewritten and staged again; another one past the retention.
    names = [f"s3://b/prod/dbo/orders/{name}.parquet" for name in "ab"]
    empty = {log: spark.createDataFrame([], schema) for log, schema in schemas.CHANGE_LOGS.items()}

    def stage(day: int, rows: int) -> None:
        base = {"id": "1", "transact_id": 1, "commit_ts": dt.datetime(2026, 1, 1)}
        log = spark.createDataFrame([base | {"source_file": name, "status": str(day)} for name in names for _ in range(rows)], schemas.ORDER_CHANGES)
        listing = spark.createDataFrame([(names[0], dt.datetime(2026, 1, day), 1), (names[1], dt.datetime(2026, 1, 1), 1)], schemas.CHANGE_FILES)
        staging.restage_missed(spark, empty | {"order_changes": log}, listing, scratch, f"2026-01-0{day}T12:00:00Z")

    held = lambda: Counter(r.status for r in spark.read.parquet(
        staging.staged_table_path(staging.zone_folder(spark, scratch), "order_changes")).collect())
    stage(2, 3)
    assert held() == {"2": 6}
    stage(4, 2)
    assert held() == {"4": 2, "2": 3}
    staging.renew_zone(spark, scratch, "2026-01-04T00:00:00Z", hours=48)
    folder = staging.zone_folder(spark, scratch)
    assert held() == {"4": 2}
    staging.renew_zone(spark, scratch, "2026-01-04T00:00:00Z", hours=48)
    assert staging.zone_folder(spark, scratch) == folder


def test_expiry_acts_on_the_zone_that_later_runs_share(spark, roots):
    root = roots["sf0.001"]
    zone = jobs._staged_zone(spark, root)
    jobs.stage_recent_changes(spark, root, now="2026-11-20T00:00:00Z", hours=48)
    assert not staging.read_staged(spark, zone, "stop_changes").isEmpty()
    jobs.expire_staged_changes(spark, root)
    for log in schemas.CHANGE_LOGS:
        assert staging.read_staged(spark, zone, log).where("source_modified < TIMESTAMP'2026-11-22 16:00:00'").isEmpty()
    jobs.stage_recent_changes(spark, root, hours=48)
    assert not staging.read_staged(spark, zone, "stop_changes").isEmpty()
