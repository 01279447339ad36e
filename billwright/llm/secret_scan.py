"""Finding secrets in texts: known credential shapes, and strings too random to be words.

Shapes: ``assign`` (a password or key given a value of 12 or more characters),
``access`` (access-key ids) and ``hex`` (long hexadecimal runs).

``entropy`` covers what has no known shape. A candidate is an unbroken string
that mixes letters and digits. A window of fixed length slides over it while the
count of each character is kept up to date: one character enters, one leaves,
and only their two terms of the Shannon entropy change. A candidate is a secret
when its most random window reaches the threshold of its character class and no
allow-list pattern matches it. Known shapes inside a candidate count as numbers
for the allow-list: a path with a long id is no secret, but a random token after
the id makes the whole candidate one. Names made of readable words, with a digit here
and there, are allowed too. Candidates that known shapes cover
completely add nothing and are left out.

All work is done by column expressions, row by row, so nothing is shuffled.
Positions are code points, the end exclusive. A NULL or empty text has no spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 12
ACCESS_ID = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"

ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
# Bits per character that the most random window must reach, by the narrowest class that holds the string.
CLASS_THRESHOLDS = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[0-9a-z]+$|^[0-9A-Z]+$", 3.5), (r".", 3.7))
# UUIDs, and names whose parts are each one plain word or one number.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[+/_=-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([+/_=-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[+/_=-]*$",
)
# A word that can be read aloud: four or more letters, at most two vowels or consonants in a row.
_CONSONANT, _VOWELS = "[b-df-hj-np-tv-xz]", "[aeiouy]{1,2}"
READABLE = (rf"(?:[A-Z](?=[a-z]{{3}})|(?<![a-z])(?=[a-z]{{4}})){_CONSONANT}{{0,2}}{_VOWELS}"
            rf"(?:{_CONSONANT}{{1,2}}{_VOWELS})*{_CONSONANT}{{0,2}}(?![a-z])")
_SPAN = "struct<start:int,kind:int,end:int,match:string>"


def _located(text: Column, pattern: str, kind: str) -> Column:
    """Every match of ``pattern`` as a span, from the lengths of the matches and of the text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.array().cast(f"array<{_SPAN}>")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)),
                       lambda match, gap: F.struct(gap.alias("gap"), match.alias("match")))
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def _terms(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(F.lit(0.0))


def window_entropy(string: Column, window: int) -> Column:
    """Highest Shannon entropy (bits per character) of any ``window`` characters in a row of ``string``.

    Characters outside ``ALPHABET`` share one count. NULL for strings shorter than the window.
    """
    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
        F.lit(0.0).cast("double").alias("terms"),
        F.lit(None).cast("double").alias("least"),
    )

    def step(state: Column, move: Column) -> Column:
        entering, leaving = move["entering"], move["leaving"]
        old = F.when(leaving >= 0, F.get(state["counts"], leaving)).otherwise(0)
        new = F.get(state["counts"], entering) - F.when(leaving == entering, 1).otherwise(0)
        terms = state["terms"] - _terms(old) + _terms(old - 1) - _terms(new) + _terms(new + 1)
        counts = F.transform(state["counts"], lambda n, i: n + (i == entering).cast("int") - (i == leaving).cast("int"))
        return F.struct(
            counts.alias("counts"), terms.alias("terms"),
            F.when(move["full"], F.least(state["least"], terms)).otherwise(state["least"]).alias("least"),
        )

    moves = F.transform(codes, lambda code, i: F.struct(
        code.alias("entering"),
        F.when(i >= window, F.get(codes, i - window)).otherwise(-1).alias("leaving"),
        (i >= window - 1).alias("full"),
    ))
    return F.aggregate(moves, start, step, lambda s: F.log2(F.lit(float(window))) - s["least"] / window)


def _outside(candidate: Column, shapes: Column) -> Column:
    """The candidate's string with a 0 in place of each character that lies in one of ``shapes``."""

    def cover(string: Column, shape: Column) -> Column:
        start = F.greatest(shape["start"], candidate["start"])
        size = F.least(shape["end"], candidate["end"]) - start
        return F.overlay(string, F.repeat(F.lit("0"), size), start - candidate["start"] + 1, size)

    overlapping = F.filter(shapes, lambda k: (k["start"] < candidate["end"]) & (candidate["start"] < k["end"]))
    return F.aggregate(overlapping, candidate["match"], cover)


def _is_random(string: Column, outside: Column, window: int, allowed: Sequence[str]) -> Column:
    threshold = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASS_THRESHOLDS):
        threshold = F.when(string.rlike(pattern), bits).otherwise(threshold)
    known = outside.rlike("^0*$")
    for pattern in allowed:
        known = known | string.rlike(pattern) | outside.rlike(pattern)
    # Names that are readable for the most part are no secrets, unless a long string stands beside the words.
    rest = F.regexp_replace(string, READABLE, "-")
    unread = F.length(F.regexp_replace(string, READABLE, ""))
    known = known | (2 * unread <= F.length(string)) & ~rest.rlike("[A-Za-z0-9]{16}")
    return ~known & (window_entropy(string, window) >= threshold)


def find_secrets(
    documents: DataFrame, text: str = "text", into: str = "secrets", window: int = 20,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """``documents`` with one more column: the array of spans (start, kind, end, match) by start, then kind.

    ``kind`` indexes ``KINDS``. Other columns pass through unchanged; a column already called ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(_located(whole, ASSIGNMENT, "assign"),
                        lambda s: F.length(F.regexp_extract(s["match"], ASSIGNMENT, 2)) >= ASSIGNED_LENGTH)
    shapes = F.concat(assigned, _located(whole, ACCESS_ID, "access"), _located(whole, HEX_RUN, "hex"))
    free = documents.withColumn(into, shapes)
    random = F.filter(
        _located(whole, CANDIDATE, "entropy"),
        lambda s: _is_random(s["match"], _outside(s, F.col(into)), window, allowed),
    )
    return free.withColumn(into, F.array_sort(F.concat(F.col(into), random)))


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; overlapping secrets share one mark.

    Texts without secrets, NULL included, stay as they are.
    """
    found = find_secrets(documents, text, "_secrets")
    body = F.col(text)

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        kept = F.concat(done["out"], F.substring(body, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(fresh, kept).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(F.col("_secrets"), start, step,
                        lambda done: F.concat(done["out"], F.substring(body, done["at"] + 1, F.length(body))))
    return found.withColumn(text, F.when(F.size("_secrets") > 0, clean).otherwise(body)).drop("_secrets")
