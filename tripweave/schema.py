"""Declared schemas of landed trip files and of the stored trips table."""

from __future__ import annotations

from pyspark.sql import types as T

# Header of a landed trip CSV file, in the order the feeds write it.
RAW_COLUMNS: tuple[str, ...] = (
    "region",
    "origin_coord",
    "destination_coord",
    "datetime",
    "datasource",
)

# Columns of the stored trips table, in stored order.
STORED_COLUMNS: tuple[str, ...] = (
    "region",
    "origin_lat",
    "origin_long",
    "destination_lat",
    "destination_long",
    "datetime",
    "datasource",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

STORED_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType(), True),
        T.StructField("origin_lat", T.DoubleType(), True),
        T.StructField("origin_long", T.DoubleType(), True),
        T.StructField("destination_lat", T.DoubleType(), True),
        T.StructField("destination_long", T.DoubleType(), True),
        T.StructField("datetime", T.TimestampNTZType(), True),
        T.StructField("datasource", T.StringType(), True),
    ]
)

# Landed rows as kept in a raw table: the CSV fields plus where they came from.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        *RAW_SCHEMA.fields,
    ]
)

LANDING_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("target", T.StringType(), True),
        T.StructField("event_kind", T.StringType(), True),
    ]
)

WEEKLY_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("backend", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("lat1", T.DoubleType(), True),
        T.StructField("long1", T.DoubleType(), True),
        T.StructField("lat2", T.DoubleType(), True),
        T.StructField("long2", T.DoubleType(), True),
    ]
)

WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("start_of_week", T.StringType(), True),
        T.StructField("average_trips", T.DoubleType(), True),
    ]
)
