"""Column expressions used by the trip operators; all run inside the JVM."""

from tripweave.functions.calendar import (
    date_label,
    day_of_week_sunday0,
    trip_date,
    week_start_sunday,
)
from tripweave.functions.points import (
    POINT_PATTERN,
    is_blank,
    point_latitude,
    point_longitude,
    point_status,
    strip_blanks,
)
from tripweave.functions.times import (
    DEFAULT_TIME_FORMATS,
    parse_trip_time,
    time_status,
)

__all__ = [
    "DEFAULT_TIME_FORMATS",
    "POINT_PATTERN",
    "date_label",
    "day_of_week_sunday0",
    "is_blank",
    "parse_trip_time",
    "point_latitude",
    "point_longitude",
    "point_status",
    "strip_blanks",
    "time_status",
    "trip_date",
    "week_start_sunday",
]
