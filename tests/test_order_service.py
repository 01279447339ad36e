"""Document lookup, JSON patching and write-back, checked against plain-Python versions."""

from __future__ import annotations

import json
import os

import pandas as pd
import pyarrow as pa
import pytest

from billwright import jobs
from billwright.functions.json_patch import patch_json_flag, repeated_members
from billwright.operators import writeback as W
from billwright.plans import flagging
from billwright.sources import store
from oracle import duck


def _py_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text.strip())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _py_patch(text):
    obj = _py_object(text)
    if obj is None:
        return None
    obj = dict(obj)
    obj["ready_to_bill"] = True
    return obj


def _numbers(text):
    object_ = json.loads(text, parse_float=str, parse_int=str)
    return {key: value for key, value in object_.items() if key != "ready_to_bill"}


def _docs(root):
    return pd.read_parquet(os.path.join(root, "order_documents.parquet"))


def test_patch_keeps_types_and_adds_flag(spark):
    # Made-up documents for the test: nested values, unicode, odd spacing, invalid text.
    docs = [
        '{"id":"007","ready_to_bill":"N","stops":[1,2.5,{"x":null}],"note":"é\\n\\"q\\"\\t"}',
        '  \n{"total": 1.0e3, "big": 12345678901234567890, "flag": false}\t ',
        '{"nested":{"ready_to_bill":1}}',
        '{"long":%s,"in":{"long":[-%s]},"text":"%s","k\\"ey":null}' % (("1234567" * 7,) * 3),
        # Numbers that no double or decimal type holds, the flag in a nested object too, with escapes, as an object, and twice.
        '{"a":0.1234567890123456789012345,"b":1e400,"ready_to_bill":false}',
        '{"a":0.1234567890123456789012345,"b":1e400}',
        '{"in":{"ready_to_bill":1},"ready_to_bill" : null,"b":1e400}',
        '{"ready\\u005fto_bill":0,"in":{"ready_to_bill":1}}',
        '{"ready_to_bill":{"x":[1]},"y":"\\"ready_to_bill\\":false"}',
        '{"ready_to_bill":"N","a":1,"a":2,"ready_to_bill":"Y"}',
        " { } ",
        "[1, 2]",
        "",
        '{"id": "trunc',
        '"text"',
        None,
    ]
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    with repeated_members(spark):
        got = [r[0] for r in df.select(patch_json_flag("doc")).collect()]
    for text, out in zip(docs, got):
        expected = _py_patch(text)
        if expected is None:
            assert out is None, text
        else:
            assert json.loads(out) == expected
            # Python reads numbers as doubles; as text they must be unchanged.
            assert _numbers(out) == _numbers(text)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_patch_ready_flag_job(spark, roots, scale):
    root = roots[scale]
    got = {r.order_id: (r.valid, r.document) for r in jobs.patch_ready_flag(spark, root).collect()}
    docs = _docs(root)
    docs = docs[docs.get_status == 200]
    assert len(got) == len(docs)
    for order_id, text in zip(docs.order_id, docs.document):
        valid, patched = got[order_id]
        expected = _py_patch(text)
        assert valid == (expected is not None)
        assert (json.loads(patched) if patched else None) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fetch_order_documents(spark, roots, scale):
    root = roots[scale]
    got = {tuple(r) for r in jobs.fetch_order_documents(spark, root).collect()}
    orders = pd.read_parquet(os.path.join(root, "order_changes.parquet"))
    ids = set(orders[orders.id.notna() & orders.transact_id.notna()].id)
    docs = _docs(root).set_index("order_id")
    expected = set()
    for i in ids:
        if i in docs.index:
            status = int(docs.at[i, "get_status"])
            expected.add((i, status, docs.at[i, "document"] if status == 200 else None))
        else:
            expected.add((i, None, None))
    assert got == expected


def _answer(code):
    if code is None or pd.isna(code):
        return None, "Error"
    return int(code), "Accepted" if int(code) == 200 else "Rejected"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_write_back_flags(spark, roots, scale, scratch):
    root = roots[scale]
    got = jobs.write_back_flags(spark, root, out=scratch)
    rows = {r.order_id: (r.http_status, r.status) for r in got.collect()}
    docs = _docs(root)
    expected = {}
    for order_id, status, text, put in zip(docs.order_id, docs.get_status, docs.document, docs.put_status):
        if status == 200 and _py_object(text) is not None:
            expected[order_id] = _answer(put)
    assert rows == expected


def test_flag_orders_ready_to_bill(spark, roots, scratch):
    root = roots["sf0.01"]
    got = {r.order_id: r for r in jobs.flag_orders_ready_to_bill(spark, root, out=scratch).collect()}
    candidate_ids = set(duck(root).execute(
        f"SELECT DISTINCT order_id FROM candidates").fetchall())
    candidate_ids = {c[0] for c in candidate_ids}
    assert set(got) == candidate_ids
    docs = _docs(root).set_index("order_id")
    for order_id in candidate_ids:
        row = got[order_id]
        if order_id not in docs.index or docs.at[order_id, "get_status"] != 200 \
                or _py_object(docs.at[order_id, "document"]) is None:
            assert (row.status, row.http_status, row.document) == ("Error", None, None)
            continue
        code, status = _answer(docs.at[order_id, "put_status"])
        assert (row.http_status, row.status) == (code, status)
        assert json.loads(row.document) == _py_patch(docs.at[order_id, "document"])
    errors = store.read_once(spark, f"{scratch}/errors")
    expected_errors = sum(1 for r in got.values() if r.status == "Error")
    assert errors.count() == expected_errors


class CountingService:
    """Fake service for the test: answers 200, fails on one made-up order id."""


    def put(self, record):
        if record["order_id"] == "boom":
            raise ConnectionError("made-up transport failure")
        return 200


def test_write_back_batches_isolate_failures_and_do_not_resend(spark, scratch):
    ids = [f"{i:04d}" for i in range(45)] + ["boom", "0001"]
    records = spark.createDataFrame([(i, '{"a":1}') for i in ids], "order_id string, document string")
    path = f"{scratch}/outcomes"
    out = W.write_back(records, CountingService, path, batch_size=10, concurrency=2)
    rows = {r.order_id: r for r in out.collect()}
    assert len(rows) == 46
    assert rows["boom"].status == "Error" and rows["boom"].http_status is None
    assert all(r.status == "Accepted" for k, r in rows.items() if k != "boom")
    assert out.rdd.getNumPartitions() >= 1
    # A second run over the same location reads the stored outcomes instead of sending.
    again = W.write_back(records.limit(0), CountingService, path)
    assert again.count() == 46


def test_prepare_updates_reasons(spark):
    # Made-up lookups for the test.
    rows = [("a", 200, '{"x":1}'), ("b", 404, None), ("c", None, None), ("d", 200, "[1]")]
    df = spark.createDataFrame(rows, "order_id string, get_status int, document string")
    got = {r.order_id: r.lookup_error for r in flagging.prepare_updates(df).collect()}
    assert got == {"a": None, "b": "lookup_failed", "c": "not_found", "d": "invalid_document"}


def test_only_whole_single_objects_are_patched(spark):
    # Made-up documents for the test.
    texts = {'{"a":1}': True, ' {"a":{"b":[1]}}\n': True, '{"a":1}{"b":2}': False, '{"a":1}]': False,
             '{"a":1},{"b":2}': False, '[{"a":1}]': False, '{"a":1': False, "": False}
    frame = spark.createDataFrame([(t,) for t in texts], "document string")
    got = {r.document: r.valid for r in frame.select("document", patch_json_flag("document").isNotNull().alias("valid")).collect()}
    assert got == texts


def test_outcomes_of_many_sends_come_in_one_batch():
    # Made-up orders and answers for the test.
    orders = pa.RecordBatch.from_pylist([{"order_id": str(i), "document": "{}", "put_status": [200, 500, None][i % 3]} for i in range(95)])
    [outcomes] = W._sender(W.recorded_service(), 10)(iter([orders]))
    assert [(r["order_id"], r["http_status"], r["status"]) for r in outcomes.to_pylist()] == [
        (str(i), *_answer([200, 500, None][i % 3])) for i in range(95)]
