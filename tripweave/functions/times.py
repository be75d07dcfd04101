"""Trip time text to a zone-less timestamp.

Trip times are local wall-clock times without a zone. Each value is trimmed and
tried against an ordered list of Spark datetime patterns; the first pattern that
matches the whole text and names a real date and time wins. The default list is
the day-first form the feeds use, then ISO:

* ``dd-MM-yy HH:mm``       two-digit fields, ``yy`` meaning 2000 to 2099
* ``yyyy-MM-dd HH:mm:ss``

``try_to_timestamp`` parses without failing under ANSI mode but yields an
instant in the session time zone. When that zone has a fixed offset (UTC, the
recommended setting) every wall-clock time exists, and casting the instant to
``timestamp_ntz`` gives back exactly the written time: one parse per format.
In a zone with daylight-saving gaps a gap time would come back shifted, so
there ``try_to_timestamp`` only guards validity and ``to_timestamp_ntz``, which
never consults the zone, produces the value.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.points import is_blank, strip_blanks

DEFAULT_TIME_FORMATS: tuple[str, ...] = ("dd-MM-yy HH:mm", "yyyy-MM-dd HH:mm:ss")

_FIXED_ZONES = {"UTC", "GMT", "Z", "UCT", "ZULU", "UNIVERSAL", "ETC/UTC", "ETC/GMT", "ETC/UCT", "ETC/ZULU"}
_OFFSET = re.compile(r"^(UTC|GMT)?[+-]\d{1,2}(:\d{2})?$")


def session_zone_is_fixed() -> bool:
    """Whether the active session's time zone has a fixed UTC offset."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    zone = (spark.conf.get("spark.sql.session.timeZone") or "").upper()
    return zone in _FIXED_ZONES or bool(_OFFSET.match(zone))


def _digits(fmt: str) -> str:
    """The regular expression of texts with as many digits as a numeric pattern asks for:
    one letter stands for one or two digits, more letters for as many digits."""
    parts = re.findall(r"[A-Za-z]+|[^A-Za-z]+", fmt)
    shape = [re.escape(p) if not p.isalpha() else r"[0-9]{1,2}" if len(p) == 1 else f"[0-9]{{{len(p)}}}" for p in parts]
    return f"^{''.join(shape)}$"


def _parse_one(stripped: Column, fmt: str, fixed_zone: bool) -> Column:
    pattern = F.lit(fmt)
    if fmt not in DEFAULT_TIME_FORMATS and re.fullmatch(r"[dMyHms/:. -]+", fmt):
        # Spark takes any number of digits for a single letter and a signed longer year.
        stripped = F.when(stripped.rlike(_digits(fmt)), stripped)
    if fixed_zone:
        return F.try_to_timestamp(stripped, pattern).cast("timestamp_ntz")
    return F.when(F.try_to_timestamp(stripped, pattern).isNotNull(), F.to_timestamp_ntz(stripped, pattern))


def parse_trip_time(text: Column, formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> Column:
    """Timestamp_ntz of the first fitting format; null for blank or unparseable text."""
    if not formats:
        raise ValueError("at least one time format is required")
    fixed_zone = session_zone_is_fixed()
    stripped = strip_blanks(text)
    parsed = F.coalesce(*[_parse_one(stripped, fmt, fixed_zone) for fmt in formats])
    return F.when(~is_blank(text), parsed)


def time_status(text: Column, formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> Column:
    """'missing' for null or blank text, 'ok' when it parses, else 'malformed'."""
    return (
        F.when(is_blank(text), F.lit("missing"))
        .when(parse_trip_time(text, formats).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
