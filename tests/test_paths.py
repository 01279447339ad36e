"""Object-store path columns against a plain-Python statement of the same rules."""

from __future__ import annotations

import re

from billwright.functions import paths as P

# Made-up paths covering the shapes a bucket listing can hold.
PATHS = [
    "s3://lake/prod/dbo/orders/2026/11/30/part-0.parquet",
    "s3://lake/prod/dbo/stop/x.parquet",
    "s3://lake/prod/dbo/movement_order/a/b/c",
    "s3://lake/prod/dbo/movement/",
    "s3://lake/prod/dbo/movement",
    "s3://lake/prod/dbo/orders_archive/x.parquet",
    "s3://lake/prod/dbo//x.parquet",
    "s3://lake/prod/dbo/",
    "s3://lake/stage/prod/dbo/orders/x.parquet",
    "s3://lake/stage/prod/dbo/stop",
    "s3://lake/stage/prod/dbo/order_notes/y",
    "s3://lake/other/prod/dbo/orders/x",
    "s3://lake/",
    "s3://lake",
    "s3:///prod/dbo/orders/x",
    "S3://lake/prod/dbo/orders/x",
    "s3:/lake/prod/dbo/orders/x",
    "file:/tmp/prod/dbo/orders/x",
    "s3://la\nke/prod/dbo/orders/line\nbreak",
    "s3://lake/prod/dbo/Orders/x",
    "s3://lake/prod/dbo/orders /x",
    "",
    None,
]

URI = re.compile(r"^s3://([^/]*)/(.*)$", re.S)


def expected(path):
    m = URI.match(path) if path is not None else None
    bucket, key = (m.group(1), m.group(2)) if m else (None, None)
    if key is None:
        return (bucket, key, "other", None, None, None, None)
    zone = "raw" if key.startswith("prod/dbo/") else "staged" if key.startswith("stage/prod/dbo/") else "other"
    seg = re.match(r"^(?:stage/)?prod/dbo/([^/]*)", key, re.S)
    dbo = seg.group(1) if seg and zone != "other" else None
    raw = re.match(r"^prod/dbo/([^/]+)/", key, re.S)
    staged = re.match(r"^stage/prod/dbo/([^/]+)/", key, re.S)
    raw_folder = raw.group(1) if raw and raw.group(1) in P.CAPTURED_FOLDERS else None
    staged_folder = staged.group(1) if staged and staged.group(1) in P.CAPTURED_FOLDERS else None
    staged_key = "stage/" + key if zone == "raw" else None
    return (bucket, key, zone, dbo, raw_folder, staged_folder, staged_key)


def test_path_parts_match_the_pattern_rules(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "path string")
    key = P.object_key("path")
    got = df.select(
        "path",
        P.bucket("path"),
        key,
        P.zone(key),
        P.dbo_segment(key),
        P.captured_folder(key),
        P.captured_folder(key, staged=True),
        P.staged_key(key),
    ).collect()
    assert len(got) == len(PATHS)
    for row in got:
        assert tuple(row[1:]) == expected(row[0]), row[0]
