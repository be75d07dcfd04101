"""DataFrame-to-DataFrame trip operators.

They build plans without running them, except for three small measuring jobs
that decide a broadcast: request answering counts its box cells per grid level,
late-row detection counts the per-file arrivals, and the canonical-region
lookup counts the distinct region values.
"""

from tripweave.operators.filters import (
    BoundingBox,
    filter_bbox,
    filter_datasource,
    filter_region,
    filter_trips,
)
from tripweave.operators.normalize import normalize_trips, project_trip_columns
from tripweave.operators.weekly import daily_counts, weekly_average, weekly_json

__all__ = [
    "BoundingBox",
    "daily_counts",
    "filter_bbox",
    "filter_datasource",
    "filter_region",
    "filter_trips",
    "normalize_trips",
    "project_trip_columns",
    "weekly_average",
    "weekly_json",
]
