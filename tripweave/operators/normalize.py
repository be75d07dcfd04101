"""Raw landed trip text to the stored trips layout.

One output row per input row: points become four doubles, the time becomes a
zone-less timestamp, empty region and data source text becomes null. A value
that is present but cannot be parsed is *malformed*:

* ``on_error="null"`` (lenient) keeps the row and nulls that value;
* ``on_error="fail"`` (strict) fails the job with an error naming the column and
  showing the value, so nothing downstream is written.

Null, empty or blank values are never errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.functions.points import (
    POINT_PATTERN,
    is_blank,
    point_latitude,
    point_longitude,
    point_status,
)
from tripweave.functions.times import DEFAULT_TIME_FORMATS, parse_trip_time, time_status
from tripweave.schema import STORED_COLUMNS

ON_ERROR_MODES = ("null", "fail")

CHECKED_COLUMNS = ("origin_coord", "destination_coord", "datetime")

# Columns added by ``parse_fields``: the text of each point's two numbers ("" when
# the point is malformed), the parsed time, and whether each checked value is blank.
PARSED_COLUMNS = ("_olon", "_olat", "_dlon", "_dlat", "_ts", "_oblank", "_dblank", "_tblank")


def parse_fields(raw: DataFrame, formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> DataFrame:
    """Raw rows plus every parsed field, each computed exactly once.

    Values, statuses and reasons are all derived from these columns in a later
    projection. Spark keeps the two projections apart because the parsed
    columns are expensive and referenced more than once, so no regex or
    datetime parse runs twice for a row.
    """
    o, d, t = F.col("origin_coord"), F.col("destination_coord"), F.col("datetime")
    return raw.select(
        "*",
        F.regexp_extract(o, POINT_PATTERN, 1).alias("_olon"),
        F.regexp_extract(o, POINT_PATTERN, 2).alias("_olat"),
        F.regexp_extract(d, POINT_PATTERN, 1).alias("_dlon"),
        F.regexp_extract(d, POINT_PATTERN, 2).alias("_dlat"),
        parse_trip_time(t, formats).alias("_ts"),
        is_blank(o).alias("_oblank"),
        is_blank(d).alias("_dblank"),
        is_blank(t).alias("_tblank"),
    )


def _bad(field: str) -> Column:
    """Present but unparseable, from the parsed columns."""
    if field == "origin_coord":
        return ~F.col("_oblank") & (F.col("_olon") == "")
    if field == "destination_coord":
        return ~F.col("_dblank") & (F.col("_dlon") == "")
    return ~F.col("_tblank") & F.col("_ts").isNull()


def _status(field: str) -> Column:
    blank = {"origin_coord": "_oblank", "destination_coord": "_dblank", "datetime": "_tblank"}[field]
    return (
        F.when(F.col(blank), F.lit("missing"))
        .when(_bad(field), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )


def _reason() -> Column:
    """Comma-joined names of malformed columns, in column order; null if none."""
    joined = F.concat_ws(",", *[F.when(_bad(c), F.lit(c)) for c in CHECKED_COLUMNS])
    return F.nullif(joined, F.lit(""))


def _number(text_col: str) -> Column:
    return F.nullif(F.col(text_col), F.lit("")).cast("double")


def _empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _stored(on_error: str) -> list[Column]:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    cols = {
        "origin_lat": _number("_olat"),
        "origin_long": _number("_olon"),
        "destination_lat": _number("_dlat"),
        "destination_long": _number("_dlon"),
        "datetime": F.col("_ts"),
    }
    return [
        _empty_to_null(F.col("region")).alias("region"),
        *[cols[c].alias(c) for c in STORED_COLUMNS[1:6]],
        _empty_to_null(F.col("datasource")).alias("datasource"),
    ]


def _well_formed() -> Column:
    """True for every row that parses; evaluating it on another row fails the job.

    As a filter it runs whatever columns are read afterwards, even for a count.
    """
    check: Column = F.lit(True)
    for field in reversed(CHECKED_COLUMNS):
        message = F.concat(F.lit(f"malformed {field}: '"), F.col(field), F.lit("'"))
        check = F.when(_bad(field), F.raise_error(message).cast("boolean")).otherwise(check)
    return check


def normalize_trips(
    raw: DataFrame,
    formats: Sequence[str] = DEFAULT_TIME_FORMATS,
    on_error: str = "null",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Raw rows (region, origin_coord, destination_coord, datetime, datasource)
    to stored rows, in stored column order; ``keep`` passes extra columns through
    after them. Columns are bound by name, so input order does not matter."""
    stored = _stored(on_error)
    parsed = parse_fields(raw, formats)
    if on_error == "fail":
        parsed = parsed.where(_well_formed())
    return parsed.select(*stored, *[F.col(c) for c in keep])


def normalize_with_flags(raw: DataFrame, formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> DataFrame:
    """Lenient stored rows plus ``_malformed``: whether any point or the time of
    the raw row was present but unparseable."""
    return parse_fields(raw, formats).select(*_stored("null"), _reason().isNotNull().alias("_malformed"))


def with_reason(df: DataFrame, formats: Sequence[str] = DEFAULT_TIME_FORMATS, name: str = "reason") -> DataFrame:
    """The input columns plus the comma-joined malformed columns (null if none)."""
    return parse_fields(df, formats).select(*df.columns, _reason().alias(name))


def reread_lines(lines: DataFrame, formats: Sequence[str]) -> DataFrame:
    """The lines with ``reason`` as for ``with_reason`` and ``trip``, a struct of the stored columns."""
    trip = F.struct(*_stored("null")).alias("trip")
    return parse_fields(lines, formats).select(*lines.columns, _reason().alias("reason"), trip)


def with_parsed_time(df: DataFrame, formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> DataFrame:
    """The input columns plus ``trip_time`` (parsed datetime) and ``malformed``."""
    return parse_fields(df, formats).select(
        *df.columns, F.col("_ts").alias("trip_time"), _reason().isNotNull().alias("malformed")
    )


def split_raw(raw: DataFrame, formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> DataFrame:
    """Landed rows split into values: file_name, line_no and the point text
    next to the seven stored columns."""
    return parse_fields(raw, formats).select(
        "file_name", "line_no", "origin_coord", "destination_coord", *_stored("null")
    )


def project_trip_columns(split: DataFrame) -> DataFrame:
    """Keep exactly the seven stored columns, selected by name, in stored order."""
    return split.select(*STORED_COLUMNS)


def split_coordinates(
    raw: DataFrame, keys: Sequence[str] = ("file_name", "line_no"), distinct_keys: bool = True
) -> DataFrame:
    """Both raw point columns of each row as four coordinate columns.

    With ``distinct_keys`` one row per key is kept (repeated captures of a line
    are copies); the coordinates are parsed before that shuffle, so it moves
    doubles rather than point text.
    """
    origin, dest = F.col("origin_coord"), F.col("destination_coord")
    split = raw.select(
        *keys,
        point_latitude(origin).alias("origin_lat"),
        point_longitude(origin).alias("origin_long"),
        point_latitude(dest).alias("destination_lat"),
        point_longitude(dest).alias("destination_long"),
    )
    return split.dropDuplicates(list(keys)) if distinct_keys and keys else split


def parse_points(raw: DataFrame, column: str = "origin_coord") -> DataFrame:
    """Distinct point texts of a column with their coordinates and validity."""
    text = F.col("point")
    return (
        raw.select(F.col(column).alias("point"))
        .where(text.isNotNull())
        .distinct()
        .select(
            "point",
            point_longitude(text).alias("long"),
            point_latitude(text).alias("lat"),
            (point_status(text) == "ok").alias("valid"),
        )
    )


def parse_times(
    raw: DataFrame, column: str = "datetime", formats: Sequence[str] = DEFAULT_TIME_FORMATS
) -> DataFrame:
    """Distinct time texts of a column with the parsed value and whether it parsed."""
    text = F.col("text")
    return (
        raw.select(F.col(column).alias("text"))
        .where(text.isNotNull())
        .distinct()
        .select(
            "text",
            parse_trip_time(text, formats).alias("parsed"),
            (time_status(text, formats) != "malformed").alias("ok"),
        )
    )


def validate_raw(
    landed: DataFrame,
    keys: Sequence[str] = ("file_name", "line_no"),
    formats: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> DataFrame:
    """Per distinct landed line, the status of each raw field.

    Repeated captures of one line (equal keys) are copies, so their statuses are
    equal too: the statuses are computed first and only the narrow status rows
    cross the de-duplicating shuffle.
    """
    region = F.col("region")
    return (
        parse_fields(landed, formats)
        .select(
            *keys,
            F.when(region.isNull() | (region == ""), F.lit("missing")).otherwise(F.lit("ok")).alias("region_status"),
            _status("origin_coord").alias("origin_status"),
            _status("destination_coord").alias("destination_status"),
            _status("datetime").alias("datetime_status"),
        )
        .dropDuplicates(list(keys))
    )


def quarantine_rows(
    landed: DataFrame,
    keys: Sequence[str] = ("file_name", "line_no"),
    formats: Sequence[str] = DEFAULT_TIME_FORMATS,
    dedupe: bool = True,
) -> DataFrame:
    """Landed lines with a malformed point or time, unchanged, plus ``reason``."""
    # Filter first: only the (few) malformed lines reach the de-duplicating shuffle.
    flagged = with_reason(landed, formats).where(F.col("reason").isNotNull())
    return flagged.dropDuplicates(list(keys)) if dedupe else flagged
