"""Block-wise scans equal the plain per-key windows, with blocks small enough to split keys."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from billwright import jobs
from billwright.operators import quality, scans
from oracle import assert_same_bag


@pytest.mark.parametrize("bits", [(), (1,), (2, 3), (1, 2, 1), scans.BLOCK_BITS])
def test_min_over_higher_matches_window(spark, bits):
    # Made-up versions for the test: one key with many versions and gaps, a few small keys.
    rows = [("hot", v * 7 + (v % 3), 1000 - v * 13 % 97) for v in range(60)]
    rows += [("a", 1, 5), ("a", 2, None), ("a", 9, 3), ("b", 4, 8)]
    df = spark.createDataFrame(rows, "k string, v long, x long")
    got = scans.min_over_higher(df, "k", "v", "x", "m", bits)
    w = Window.partitionBy("k").orderBy(F.col("v").desc()).rangeBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("m", F.min("x").over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.mark.parametrize("bits", [(), (1,), (2, 3), (1, 2, 1), scans.BLOCK_BITS])
def test_previous_value_matches_lag(spark, bits):
    rows = [("hot", v * 3, ["A", "B", None][v % 3]) for v in range(40)] + [("c", 5, "Z")]
    df = spark.createDataFrame(rows, "k string, v long, s string")
    got = scans.previous_value(df, "k", "v", "s", "p", bits)
    w = Window.partitionBy("k").orderBy("v")
    expected = df.withColumn("p", F.lag("s").over(w)).withColumn("_is_first", F.row_number().over(w) == 1)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_arrivals_with_tiny_blocks(spark, roots, scale):
    root = roots[scale]
    listing = jobs._listing(spark, root)
    logs = {t: jobs._log(spark, root, t) for t in quality.LOG_NAMES}
    from billwright.sources.tables import union_logs

    got = union_logs(logs, lambda df: quality.late_arrivals(df, listing, bits=(1, 2)))
    assert_same_bag(got, root, quality.LATE_ARRIVING_CHANGES_SQL)


def test_status_history_with_tiny_blocks(spark, roots):
    root = roots["odd"]
    got = quality.status_history(jobs._log(spark, root, "order_changes"), bits=(1, 2))
    assert_same_bag(got, root, quality.ORDER_STATUS_HISTORY_SQL)


@pytest.mark.parametrize("bits", [(), (1,), (2, 3), scans.BLOCK_BITS])
def test_rows_that_share_a_version_see_only_higher_ones(spark, bits):
    rows = [("a", v // 3, [7, None, 4, 9][v % 4]) for v in range(20)] + [("b", 2, 1), ("b", 2, 5), ("b", 3, None)]
    got = scans.min_over_higher(spark.createDataFrame(rows, "k string, v long, x long"), "k", "v", "x", "m", bits)
    higher = [[x for k, v, x in rows if k == key and v > at and x is not None] for key, at, _ in rows]
    expected = [(*row, min(values, default=None)) for row, values in zip(rows, higher)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_late_rows_are_found_without_joining_rows_to_their_versions(spark):
    log = spark.createDataFrame([("a", 1, "x", "f3"), ("a", 1, "x", "f3"), ("a", 1, "y", "f3"), ("a", 2, "x", "f1"), ("a", 3, "x", "f2")],
                                "id string, transact_id long, status string, source_file string")
    listing = spark.createDataFrame([(f"f{n}", n, 1) for n in (1, 2, 3)], "path string, last_modified long, size_bytes long")
    late = quality.late_arrivals(log, listing)
    assert sorted(map(tuple, late.collect())) == [("a", 1, "f3", 3, 1)] * 2
    plan = late._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "transact_id" in line]
