"""WKT point text to coordinates.

A landed point is ``POINT (<longitude> <latitude>)``. Feeds vary the spelling,
so a point is accepted when its trimmed text is the word POINT in any case,
optional blanks, ``(``, optional blanks, a number, one or more blanks, a number,
optional blanks and ``)``. A number is an optional sign, digits, an optional
fraction and an optional exponent. Everything else (comma separators, ``EMPTY``,
``NaN``, missing parts, no wrapper, letters) is malformed. On well-formed text
this equals dropping the ``POINT (`` prefix and the ``)`` suffix and splitting
once at the space.

The pattern runs in the JVM regex engine inside whole-stage code generation.
Validity is derived from the same ``regexp_extract`` expression that yields
the longitude, so with subexpression elimination each point is matched once
for its longitude and status and once for its latitude.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
POINT_PATTERN = rf"^\s*(?i:POINT)\s*\(\s*({NUMBER})\s+({NUMBER})\s*\)\s*$"

# The white space that counts as blank: the characters of the regex class \s
# (space, tab, line feed, carriage return, form feed, vertical tab).
WHITESPACE = " \t\n\r\f\x0b"


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing white space (no regex involved)."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """True for null, empty or all-blank text."""
    return text.isNull() | (strip_blanks(text) == F.lit(""))


def _number_text(text: Column, group: int) -> Column:
    # regexp_extract yields "" when the pattern does not match; a matching
    # number group is never empty, so "" means malformed.
    return F.regexp_extract(text, POINT_PATTERN, group)


def point_longitude(text: Column) -> Column:
    """First number of a well-formed point, else null."""
    return F.nullif(_number_text(text, 1), F.lit("")).cast("double")


def point_latitude(text: Column) -> Column:
    """Second number of a well-formed point, else null."""
    return F.nullif(_number_text(text, 2), F.lit("")).cast("double")


def point_status(text: Column) -> Column:
    """'missing' for null or blank text, 'ok' for a point, else 'malformed'."""
    return (
        F.when(is_blank(text), F.lit("missing"))
        .when(_number_text(text, 1) != F.lit(""), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
