"""Patching one top-level member of JSON documents, as a native column expression.

Documents are edited as text, so every other member keeps its value to the last
digit, its type, its order and its spacing. Parsing only decides whether the text
is one JSON object and whether it has the member. Text that is not one JSON object
(an array, a scalar, an empty or truncated string) yields NULL. Of members that
share a name the last one counts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITESPACE = r"^[\s\u00a0]+|[\s\u00a0]+$"
_SCALAR = r'(?:true|false|null|-?\d[-+.\deE]*+|"[^"\\]*+")'


@contextmanager
def repeated_members(spark: SparkSession) -> Iterator[None]:
    """Accept JSON objects that repeat a member in expressions applied to DataFrames within this block."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _trimmed(doc: Column | str) -> Column:
    return F.regexp_replace(_col(doc), WHITESPACE, "")


def json_object(doc: Column | str) -> Column:
    """The document as ``map<string, variant>``; NULL unless it is one JSON object."""
    # Inside an array with an end mark, text after the object breaks the array or adds elements.
    parts = F.try_parse_json(F.concat(F.lit("["), _trimmed(doc), F.lit(',"end"]'))).try_cast("array<variant>")
    return _once(parts, lambda p: F.when(F.size(p) == 2, F.get(p, F.lit(0)).try_cast("map<string,variant>")))


def is_json_object(doc: Column | str) -> Column:
    """True when the trimmed text parses as one JSON object."""
    return json_object(doc).isNotNull()


def patch_json_flag(doc: Column | str, field: str = "ready_to_bill", value: str = "true") -> Column:
    """Set (replace or add) top-level ``field`` to the JSON literal ``value``.

    Returns the patched document as JSON text, or NULL when the input is not
    one JSON object. A plain value is replaced where it stands. Where the text
    names the field more than once (a nested object may have it too), spells it
    with escapes or gives it an object or array, the new value is added as the
    last member, which is the one that counts.
    """
    return _once(_trimmed(doc), lambda text: _once(json_object(text), lambda members: _patched(text, members, field, value)))


def _patched(text: Column, members: Column, field: str, value: str) -> Column:
    name = json.dumps(field)
    before = re.escape(name) + r"\s*+:"
    once = F.regexp_count(text, F.lit(before)) == 1
    in_place = once & text.rlike(before + r"\s*+" + _SCALAR) & ~text.rlike(r"\\u00[2-7]")
    replaced = F.regexp_replace(text, before + r"\s*+" + _SCALAR, f"{name}:{value}".replace("\\", r"\\").replace("$", r"\$"))
    body = F.substring(text, F.lit(1), F.length(text) - 1)
    added = F.concat(body, F.when(F.size(members) > 0, ",").otherwise(""), F.lit(f"{name}:{value}}}"))
    has = F.map_contains_key(members, F.lit(field))
    return F.when(members.isNotNull(), F.when(has & in_place, replaced).otherwise(added))
