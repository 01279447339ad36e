"""Object-store path columns: bucket, key, zone, captured table and staged key.

Raw change files live under ``s3://<bucket>/prod/dbo/<table>/...``; their staged
copies keep the raw key behind a ``stage/`` prefix. Matching is exact and
case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URI_SCHEME = "s3://"
RAW_PREFIX = "prod/dbo/"
STAGE_PREFIX = "stage/"
STAGED_PREFIX = STAGE_PREFIX + RAW_PREFIX

# Folder names of the four captured tables in the landing bucket.
CAPTURED_FOLDERS = ("orders", "stop", "movement_order", "movement")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Paths are cut with plain string functions (prefix tests, ``locate``,
# ``substr``, ``substring_index``) rather than regular expressions: they stay in
# generated code and cost a few comparisons per row of a bucket listing.


def _bucket_end(p: Column) -> Column:
    """1-based position of the ``/`` that ends the bucket; 0 when there is none."""
    return F.locate("/", p, len(URI_SCHEME) + 1)


def bucket(path: Column | str) -> Column:
    """Text between ``s3://`` and the next ``/``; NULL for other path shapes."""
    p = _col(path)
    end = _bucket_end(p)
    start = len(URI_SCHEME) + 1
    return F.when(p.startswith(URI_SCHEME) & (end > 0), p.substr(F.lit(start), end - start))


def object_key(path: Column | str) -> Column:
    """Everything after the bucket's ``/``; NULL for other path shapes."""
    p = _col(path)
    end = _bucket_end(p)
    return F.when(p.startswith(URI_SCHEME) & (end > 0), p.substr(end + 1, F.length(p)))


def _segment_after(k: Column, prefix: str) -> Column:
    """The text after ``prefix`` up to (not including) the next ``/`` or the end."""
    rest = k.substr(F.lit(len(prefix) + 1), F.length(k))
    return F.substring_index(rest, "/", 1)


def zone(key: Column | str) -> Column:
    """``raw``, ``staged`` or ``other`` by the key's prefix."""
    k = _col(key)
    return (
        F.when(k.startswith(RAW_PREFIX), F.lit("raw"))
        .when(k.startswith(STAGED_PREFIX), F.lit("staged"))
        .otherwise(F.lit("other"))
    )


def dbo_segment(key: Column | str) -> Column:
    """The path segment right after ``dbo/`` for raw and staged keys, else NULL."""
    k = _col(key)
    return F.when(k.startswith(RAW_PREFIX), _segment_after(k, RAW_PREFIX)).when(
        k.startswith(STAGED_PREFIX), _segment_after(k, STAGED_PREFIX)
    )


def captured_folder(key: Column | str, staged: bool = False) -> Column:
    """The captured table folder of a file key ``[stage/]prod/dbo/<T>/...``, else NULL.

    Only the four captured folders count; ``orders_archive/`` and other
    prefixes, and a key naming the folder itself, give NULL.
    """
    k = _col(key)
    prefix = STAGED_PREFIX if staged else RAW_PREFIX
    folder = _segment_after(k, prefix)
    # The folder must be followed by a "/", i.e. the key names a file inside it.
    inside = F.locate("/", k, len(prefix) + 1) > 0
    return F.when(k.startswith(prefix) & inside & folder.isin(*CAPTURED_FOLDERS), folder)


def staged_key(key: Column | str) -> Column:
    """Staged key of a raw key (``stage/`` + key); NULL for other keys."""
    k = _col(key)
    return F.when(k.startswith(RAW_PREFIX), F.concat(F.lit(STAGE_PREFIX), k))
