"""Calendar fields of zone-less trip times.

Weeks start on Sunday and run across month and year ends. ``date_trunc('week')``
starts weeks on Monday, so the week start is computed as the date minus its
Sunday-based weekday instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_LABEL_FORMAT = "yyyy/MM/dd"


def trip_date(ts: Column) -> Column:
    """Calendar date of a timestamp_ntz (no zone conversion)."""
    return F.to_date(ts)


def day_of_week_sunday0(date: Column) -> Column:
    """Sunday = 0 through Saturday = 6."""
    return F.dayofweek(date) - 1


def week_start_sunday(date: Column) -> Column:
    """The Sunday on or before the date."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def date_label(date: Column) -> Column:
    """Date as yyyy/MM/dd text."""
    return F.date_format(date, DATE_LABEL_FORMAT)
