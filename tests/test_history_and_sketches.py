"""Legacy query, daily replay, incremental snapshot merge and approximate sketches."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from billwright import jobs
from billwright.functions.timecols import instant_lit
from billwright.operators.snapshot import LATEST_ORDERS_SQL
from billwright.plans import snapshot_store
import replay
from oracle import assert_same_bag, duck

LOGS = ("order_changes", "stop_changes", "movement_order_changes", "movement_changes")


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_legacy_matches_replay(spark, roots, scale):
    root = roots[scale]
    got = [tuple(row) for row in jobs.ready_to_bill_legacy(spark, root).collect()]
    assert got == [(row[0], row[1].replace(tzinfo=None), *row[2:]) for row in replay.legacy(root)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_matches_daily_reruns(spark, roots, scale):
    root = roots[scale]
    got = {row.as_of: (row.candidate_rows, row.orders) for row in jobs.daily_billable_backfill(spark, root).collect()}
    for day in sorted(got)[::9]:
        midnight = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        rows = replay.candidates(root, midnight, before=midnight)
        assert got[day] == (len(rows), len({row[0] for row in rows})), day


def test_backfill_last_day_equals_full_selection(spark, roots):
    root = roots["sf0.01"]
    last = jobs.daily_billable_backfill(spark, root, "2026-12-01", "2026-12-01").first()
    full = duck(root).execute(
        f"SELECT count(*), count(DISTINCT order_id) FROM candidates"
    ).fetchone()
    assert (last.candidate_rows, last.orders) == full


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_equals_full_snapshot_and_is_idempotent(spark, roots, scale, scratch):
    root = roots[scale]
    merged = jobs.merge_order_changes_into_snapshot(spark, root, out=scratch)
    assert_same_bag(merged, root, LATEST_ORDERS_SQL)
    orders = jobs._log(spark, root, "order_changes")
    cut = instant_lit("2026-11-24T00:00:00Z")
    from pyspark.sql import functions as F

    again = snapshot_store.merge(
        spark, scratch, orders.where(F.col("commit_ts") >= cut), "commit_ts>=2026-11-24T00:00:00+00:00"
    )
    assert_same_bag(again, root, LATEST_ORDERS_SQL)


def _exact_distinct(root):
    con = duck(root)
    return {t: con.execute(f"SELECT count(DISTINCT id) FROM {t}").fetchone()[0] for t in LOGS}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_distinct_within_tolerance(spark, roots, scale):
    root = roots[scale]
    exact = _exact_distinct(root)
    for row in jobs.approx_distinct_keys_per_table(spark, root).collect():
        true = exact[row.table_name]
        if true <= 1000:
            assert row.approx_ids == true
        else:
            assert abs(row.approx_ids - true) <= 0.05 * true


def _rank_bounds(values, q):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
    hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
    return lo, hi


def _check_quantiles(row, values):
    assert row.rows == len(values)
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo, hi = _rank_bounds(values, q)
        assert lo - 1e-6 <= got <= hi + 1e-6, (q, got, lo, hi)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_file_lag_quantiles(spark, roots, scale):
    root = roots[scale]
    con = duck(root)
    for row in jobs.approx_file_lag_quantiles(spark, root).collect():
        values = [v[0] for v in con.execute(
            f"SELECT (epoch_us(f.landed) - epoch_us(t.commit_ts)) / 1e6 FROM {row.table_name} t "
            f"JOIN (SELECT path, max(last_modified) AS landed FROM change_files GROUP BY path) f "
            f"ON f.path = t.source_file").fetchall()]
        _check_quantiles(row, values)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_consignee_age_quantiles(spark, roots, scale):
    from billwright.operators.relations import CONSIGNEE_DEPARTURE_HOURS_SQL

    root = roots[scale]
    values = [v[0] for v in duck(root).execute(
        f"SELECT date_diff_hrs FROM ({CONSIGNEE_DEPARTURE_HOURS_SQL}) WHERE actual_departure IS NOT NULL"
    ).fetchall()]
    _check_quantiles(jobs.approx_consignee_age_quantiles(spark, root).first(), values)
