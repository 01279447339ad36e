"""Staging, expiry, CSV export and the full billing run, including reruns."""

from __future__ import annotations

from collections import Counter

import pytest

from billwright import jobs, schemas
from billwright.plans import billing_run, staging
from billwright.sources import csv_export, store
from oracle import assert_same_bag


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_stage_recent_changes_report_and_rerun(spark, roots, scale, scratch):
    root = roots[scale]
    report = jobs.stage_recent_changes(spark, root, out=scratch)
    assert_same_bag(report, root, staging.STAGE_RECENT_CHANGES_SQL)
    total = sum(r.rows for r in report.collect())
    staged = {
        log: spark.read.parquet(staging.staged_table_path(scratch, log)).count()
        for log in schemas.CHANGE_LOGS
    }
    assert sum(staged.values()) == total
    # A second run with the same clock lands nothing new.
    again = staging.stage_recent(
        spark,
        {log: jobs._log(spark, root, log) for log in schemas.CHANGE_LOGS},
        jobs._listing(spark, root),
        scratch,
        jobs.DEFAULT_NOW,
    )
    assert again.count() == report.count()
    for log, n in staged.items():
        assert spark.read.parquet(staging.staged_table_path(scratch, log)).count() == n


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_expire_staged_changes(spark, roots, scale, scratch):
    root = roots[scale]
    assert_same_bag(jobs.expire_staged_changes(spark, root, out=scratch), root, staging.EXPIRE_STAGED_CHANGES_SQL)
    assert store.read_once(spark, f"{scratch}/20261201T000000/removed_counts").count() <= 4


def test_staging_time_boundaries(spark, scratch):
    # Made-up listing for the test: a file exactly 5 hours old is staged, one a second older is not.
    listing = spark.createDataFrame(
        [
            ("s3://b/prod/dbo/orders/a.parquet", "2026-11-30 19:00:00"),
            ("s3://b/prod/dbo/orders/b.parquet", "2026-11-30 18:59:59"),
            ("s3://b/prod/dbo/orders_archive/c.parquet", "2026-11-30 23:00:00"),
            ("s3://b/stage/prod/dbo/orders/d.parquet", "2026-11-22 16:00:00"),
            ("s3://b/stage/prod/dbo/orders/e.parquet", "2026-11-22 15:59:59"),
        ],
        "path string, last_modified string",
    ).selectExpr("path", "to_timestamp(last_modified) AS last_modified", "1L AS size_bytes")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    recent = {r.source_file for r in staging.recent_raw_files(listing, jobs.DEFAULT_NOW).collect()}
    assert recent == {"s3://b/prod/dbo/orders/a.parquet"}
    remaining, removed = staging.expire_staged(listing, jobs.DEFAULT_NOW)
    assert {r.path for r in remaining.collect()} == {"s3://b/stage/prod/dbo/orders/d.parquet"}
    assert [tuple(r) for r in removed.collect()] == [("orders", 1)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_round_trip(spark, roots, scale, scratch):
    root = roots[scale]
    back = jobs.export_candidates_csv(spark, root, out=scratch)
    assert_same_bag(back, root, "SELECT * FROM candidates")
    location = store.read_once(spark, f"{scratch}/location").first().location
    assert location.endswith("/candidates")


def test_header_only_and_missing_export(spark, scratch):
    empty = spark.createDataFrame([], schemas.CANDIDATES)
    path = csv_export.export_csv(empty, f"{scratch}/empty")
    assert csv_export.read_csv_records(spark, path, schemas.CANDIDATES).count() == 0
    with pytest.raises(Exception):
        csv_export.read_csv_records(spark, f"{scratch}/missing", schemas.CANDIDATES).count()


def test_leading_zeros_spaces_and_quotes_survive(spark, scratch):
    # Made-up candidate rows for the test.
    import datetime as dt

    ts = dt.datetime(2026, 11, 28, 1, 2, 3, 456789, tzinfo=dt.timezone.utc)
    rows = [("007", ts, " S1 ", "", 'a "quoted", multi\nline', 1, "DELIVERD", 71, None)]
    df = spark.createDataFrame(rows, schemas.CANDIDATES)
    back = csv_export.read_csv_records(spark, csv_export.export_csv(df, f"{scratch}/x"), schemas.CANDIDATES)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_billing_run_audit_and_rerun(spark, roots, scale, scratch):
    root = roots[scale]
    audit = jobs.billing_run(spark, root, out=scratch)
    assert_same_bag(audit, root, billing_run.BILLING_RUN_SQL)
    again = jobs.billing_run(spark, root, out=scratch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, audit.collect()))


def test_later_windows_stage_their_own_files_and_expiry_drops_old_rows(spark, roots, scratch):
    root = roots["sf0.01"]
    empty = jobs.stage_recent_changes(spark, root, now="2026-08-01T00:00:00Z", out=f"{scratch}/staged")
    assert empty.count() == 0
    expected = Counter()
    for now in ("2026-11-20T00:00:00Z", "2026-12-01T00:00:00Z"):
        report = jobs.stage_recent_changes(spark, root, now=now, out=f"{scratch}/staged").collect()
        fresh = jobs.recent_change_files(spark, root, now=now).count()
        assert len(report) == fresh > 0
        expected.update({row.source_file: row.rows for row in report})
    staged = {log: staging.read_staged(spark, f"{scratch}/staged", log) for log in schemas.CHANGE_LOGS}
    assert sum(df.count() for df in staged.values()) == sum(expected.values())
    assert staged["order_changes"].columns == [*schemas.TABLES["order_changes"].names, "source_modified", "staged_at"]
    jobs.expire_staged_changes(spark, root, out=f"{scratch}/kept", staged=f"{scratch}/staged")
    kept = staging.read_staged(spark, f"{scratch}/staged", "stop_changes")
    assert kept.where("source_modified < TIMESTAMP'2026-11-22 16:00:00'").isEmpty() and not kept.isEmpty()


def test_quarantine_and_valid_rows_are_the_input(spark, roots, scratch):
    invalid = jobs.quarantine_invalid_changes(spark, roots["odd"], out=scratch).groupBy("table_name").count().collect()
    for log in schemas.CHANGE_LOGS:
        source = jobs._log(spark, roots["odd"], log)
        valid = spark.read.parquet(f"{scratch}/valid/{log}")
        assert valid.count() + sum(row["count"] for row in invalid if row.table_name == log) == source.count()
        assert valid.exceptAll(source).isEmpty()
