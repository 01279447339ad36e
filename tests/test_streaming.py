"""Streaming jobs over several files and micro-batches, with a stop and restart in between.

Each table is split (in row order) into several files in a landing folder; the
first files land, the stream runs and stops, the rest land and the stream is
restarted from its checkpoint. The final tables must equal the batch results.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil

import pyarrow.parquet as pq
import pytest

from billwright import jobs, schemas
from billwright.operators import audit, snapshot
from billwright.streaming import ingest, maintain
from billwright.streaming.sources import change_stream
from oracle import assert_same_bag

LOGS = list(schemas.CHANGE_LOGS)


def _split(root, table, landing, parts):
    """Write ``table`` as ``parts`` files in row order; return their paths (not yet landed)."""
    data = pq.read_table(os.path.join(root, f"{table}.parquet"))
    folder = os.path.join(landing, table)
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    staged = []
    for i in range(parts):
        staged.append((os.path.join(folder, f"part-{i:03d}.parquet"), data.slice(i * step, step)))
    return folder, staged


def _land(files):
    for path, chunk in files:
        pq.write_table(chunk, path + ".inprogress")
        os.rename(path + ".inprogress", path)


@pytest.fixture(params=["sf0.001", "odd"])
def scale(request):
    return request.param


def _two_phase(root, tables, landing, parts=4):
    folders, later = {}, []
    for table in tables:
        folder, files = _split(root, table, landing, parts)
        folders[table] = folder
        _land(files[: parts // 2])
        later.extend(files[parts // 2:])
    return folders, later


def test_ingest_survives_restart(spark, roots, scale, scratch):
    root = roots[scale]
    folders, later = _two_phase(root, LOGS, f"{scratch}/landing")
    sources = {t: (folders[t], None) for t in LOGS}
    ingest.ingest_changes(spark, sources, f"{scratch}/staged", f"{scratch}/ckpt")
    _land(later)
    ingest.ingest_changes(spark, sources, f"{scratch}/staged", f"{scratch}/ckpt")
    ingest.ingest_changes(spark, sources, f"{scratch}/staged", f"{scratch}/ckpt")
    sql = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, source_file, count(*) AS rows FROM {t} GROUP BY source_file" for t in LOGS
    )
    assert_same_bag(ingest.rows_per_source_file(ingest.read_ingested(spark, f"{scratch}/staged")), root, sql)


def test_current_orders_stream_survives_restart(spark, roots, scale, scratch):
    root = roots[scale]
    folders, later = _two_phase(root, ["order_changes"], f"{scratch}/landing")

    def run():
        stream = change_stream(spark, folders["order_changes"], "order_changes")
        return maintain.maintain_snapshot(spark, stream, f"{scratch}/snap", f"{scratch}/ckpt", "orders")

    run()
    _land(later)
    assert_same_bag(run(), root, snapshot.LATEST_ORDERS_SQL)
    assert_same_bag(run(), root, snapshot.LATEST_ORDERS_SQL)


def test_ready_to_bill_stream_survives_restart(spark, roots, scale, scratch):
    root = roots[scale]
    folders, later = _two_phase(root, LOGS, f"{scratch}/landing", parts=3)

    def run():
        streams = maintain.log_streams(spark, {t: (folders[t], None) for t in LOGS})
        return maintain.maintain_candidates(
            spark, streams, f"{scratch}/state", f"{scratch}/ckpt", "2026-12-01"
        )

    run()
    _land(later)
    assert_same_bag(run(), root, "SELECT * FROM candidates")


def test_audit_stream_survives_restart(spark, roots, scale, scratch):
    root = roots[scale]
    folders, later = _two_phase(root, ["put_attempts"], f"{scratch}/landing")
    start = spark.read.parquet(os.path.join(root, "billing_audit.parquet"))

    def run():
        stream = change_stream(spark, folders["put_attempts"], "put_attempts")
        return maintain.maintain_audit(spark, start, stream, f"{scratch}/audit", f"{scratch}/ckpt")

    run()
    _land(later)
    assert_same_bag(run(), root, audit.UPSERT_BILLING_AUDIT_SQL)


def test_dedupe_stream_survives_restart(spark, roots, scale, scratch):
    root = roots[scale]
    folders, later = _two_phase(root, ["order_changes"], f"{scratch}/landing")

    def run():
        ingest.dedupe_changes(
            spark, folders["order_changes"], None, "order_changes", f"{scratch}/out", f"{scratch}/ckpt"
        )

    run()
    _land(later)
    run()
    out = spark.read.schema(schemas.ORDER_CHANGES).parquet(f"{scratch}/out")
    assert_same_bag(out, root, "SELECT DISTINCT * FROM order_changes")


def test_hourly_counts_streams(spark, roots, scale, scratch):
    root = roots[scale]
    folders, later = _two_phase(root, LOGS, f"{scratch}/landing")

    def run():
        streams = maintain.log_streams(spark, {t: (folders[t], None) for t in LOGS})
        return maintain.hourly_counts(spark, streams, f"{scratch}/counts", f"{scratch}/ckpt")

    run()
    _land(later)
    sql = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, date_trunc('hour', commit_ts) AS hour, count(*) AS rows "
        f"FROM {t} GROUP BY 2" for t in LOGS
    )
    assert_same_bag(run(), root, sql)


def test_bounded_counts_never_exceed_full_counts(spark, roots, scratch):
    root = roots["sf0.001"]
    folders, later = _two_phase(root, LOGS, f"{scratch}/landing")
    _land(later)
    streams = maintain.log_streams(spark, {t: (folders[t], None) for t in LOGS})
    bounded = {
        (r.table_name, r.hour): r.rows
        for r in maintain.bounded_hourly_counts(spark, streams, f"{scratch}/b", f"{scratch}/bc", 6).collect()
    }
    streams = maintain.log_streams(spark, {t: (folders[t], None) for t in LOGS})
    full = {
        (r.table_name, r.hour): r.rows
        for r in maintain.hourly_counts(spark, streams, f"{scratch}/f", f"{scratch}/fc").collect()
    }
    assert bounded and set(bounded) <= set(full)
    assert all(0 < n <= full[k] for k, n in bounded.items())


def test_rows_later_than_the_allowance_are_dropped(spark, scratch, monkeypatch):
    monkeypatch.setattr(maintain, "COMPACT_AFTER", 2)
    # Made-up order changes: on the third run one row is 12 hours behind the newest, another one hour.
    for run, hours in enumerate([[12], [20, 20], [8, 19]]):
        rows = [{"id": str(hour), "transact_id": run, "commit_ts": dt.datetime(2026, 1, 10, hour, 30)} for hour in hours]
        batch = f"{scratch}/batch-{run}"
        spark.createDataFrame(rows, schemas.ORDER_CHANGES).coalesce(1).write.parquet(batch)
        os.makedirs(f"{scratch}/landing", exist_ok=True)
        shutil.copy(next(e.path for e in os.scandir(batch) if e.name.endswith(".parquet")), f"{scratch}/landing/{run}.parquet")
        found = {}
        for name, count, more in (("full", maintain.hourly_counts, ()), ("bounded", maintain.bounded_hourly_counts, (6,))):
            streams = maintain.log_streams(spark, {"order_changes": (f"{scratch}/landing", None)})
            found[name] = {r.hour.hour: r.rows for r in count(spark, streams, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", *more).collect()}
    assert found == {"full": {8: 1, 12: 1, 19: 1, 20: 2}, "bounded": {12: 1, 19: 1, 20: 2}}


def test_ready_to_bill_stream_matches_batch_after_every_file(spark, roots, scratch):
    """Files of the four logs land one at a time, interleaved; after each the
    stored candidates equal the batch selection over everything landed so far."""
    from billwright.plans.ready_to_bill import ready_to_bill

    root = roots["odd"]
    landing = f"{scratch}/landing"
    pending = {t: _split(root, t, landing, 3)[1] for t in LOGS}
    order = [t for i in range(3) for t in (LOGS if i % 2 == 0 else LOGS[::-1])]
    landed = {t: [] for t in LOGS}

    def landed_log(table):
        paths = landed[table]
        if not paths:
            return spark.createDataFrame([], schemas.CHANGE_LOGS[table])
        return spark.read.schema(schemas.CHANGE_LOGS[table]).parquet(*paths)

    for table in order:
        path, chunk = pending[table].pop(0)
        _land([(path, chunk)])
        landed[table].append(path)
        streams = maintain.log_streams(spark, {t: (f"{landing}/{t}", None) for t in LOGS})
        got = maintain.maintain_candidates(spark, streams, f"{scratch}/state", f"{scratch}/ckpt", "2026-12-01")
        want = ready_to_bill(*(landed_log(t) for t in LOGS), "2026-12-01")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr), table


def _stored_tables(df):
    """How many times the plan of ``df`` reads a table from storage, persisted parts left out."""
    return len(re.findall(r"Relation \[[^\]]*\] parquet", df._jdf.queryExecution().optimizedPlan().toString()))


def test_candidates_of_a_batch_read_stored_orders_and_links_once(spark, scratch):
    """Also with stops shared by both roles, missing ids, repeated rows and a link that moved to another order."""
    def log(table, *rows):
        names = schemas.CHANGE_LOGS[table].names
        return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schemas.CHANGE_LOGS[table])

    def order(key, shipper, consignee):
        return {"id": key, "transact_id": 1, "status": "D", "shipper_stop_id": shipper, "consignee_stop_id": consignee}

    def link(key, version, order_id, movement):
        return {"id": key, "transact_id": version, "order_id": order_id, "movement_id": movement}

    orders = [order("a", "s1", "s1"), order("b", "s2", None), order("c", None, "s1"), order("c", None, "s1"),
              order("d", None, None), order("e", "s3", "s4"), order("f", "s3", "s4"), order("g", "s3", "s4")]
    links = [link("l1", 1, "e", "m1"), link("l1", 2, "f", "m2"), link("l2", 1, None, "m3"), link("l3", 1, "g", "m3"),
             link("l4", 1, "b", None)]
    tables = {"order_changes": orders, "stop_changes": [{"id": "s1", "transact_id": 1}],
              "movement_order_changes": links, "movement_changes": [{"id": "m2", "transact_id": 1}]}
    for table, rows in tables.items():
        log(table, *rows).write.parquet(f"{scratch}/{table}")
    stored = maintain.Snapshots(*(spark.read.schema(schemas.CHANGE_LOGS[t]).parquet(f"{scratch}/{t}") for t in LOGS))
    batch = {
        "order_changes": log("order_changes", {"id": None, "transact_id": 1}, {"id": "new"}),
        "stop_changes": log("stop_changes", {"id": "s1"}, {"id": "s1"}, {"id": None}),
        "movement_order_changes": log("movement_order_changes", {"id": "l1"}, {"id": None}),
        "movement_changes": log("movement_changes", {"id": "m3"}, {"id": None}),
    }
    touched = maintain.touched_orders(batch, stored)
    assert sorted(row.id for row in touched.collect()) == ["a", "c", "e", "f", "g", "new"]
    assert _stored_tables(touched) == 3  # orders once, links by their own id and by movement

    current = maintain.current_of(stored, touched.checkpoint())
    assert sorted(row.id for row in current.orders.collect()) == ["a", "c", "c", "e", "f", "g"]
    assert sorted((row.id, row.order_id) for row in current.links.collect()) == [("l1", "f"), ("l3", "g")]
    assert [row.id for row in current.stops.collect()] == ["s1"]
    assert [row.id for row in current.movements.collect()] == ["m2"]
    assert _stored_tables(current.stops) == _stored_tables(current.movements) == 1
    current.orders.unpersist()
    current.links.unpersist()


def test_streams_read_tables_stored_as_folders(spark, roots, scratch):
    root = roots["sf0.001"]
    for table in (*LOGS, "put_attempts"):
        spark.read.parquet(f"{root}/{table}.parquet").repartition(2).write.parquet(f"{scratch}/{table}.parquet")
    shutil.copy(f"{root}/billing_audit.parquet", scratch)
    for job in (jobs.stream_ingest_changes, jobs.stream_dedupe_order_changes, jobs.stream_audit_upsert):
        whole, parts = job(spark, root), job(spark, scratch)
        assert not whole.isEmpty() and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
