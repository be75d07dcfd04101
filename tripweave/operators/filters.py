"""Trip filters: region, data source and bounding box.

All filters compare values as literals in column expressions, so user text is
never interpreted as SQL, and Catalyst pushes every comparison down to the
Parquet scan (row-group skipping) or the JDBC source (``WHERE`` clause).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoundingBox:
    """A box given by two opposite corners, latitude first, in any order.

    Because only the smaller and larger value per axis matter, a box can never
    cross longitude 180.
    """

    lat1: float
    long1: float
    lat2: float
    long2: float

    @property
    def lat_low(self) -> float:
        return min(self.lat1, self.lat2)

    @property
    def lat_high(self) -> float:
        return max(self.lat1, self.lat2)

    @property
    def long_low(self) -> float:
        return min(self.long1, self.long2)

    @property
    def long_high(self) -> float:
        return max(self.long1, self.long2)

    @classmethod
    def from_corners(
        cls,
        lat1: float | None,
        long1: float | None,
        lat2: float | None,
        long2: float | None,
    ) -> BoundingBox | None:
        """A box from four optional values: None when all are missing.

        One to three values is a partial box and is rejected, never ignored.
        """
        given = [v is not None for v in (lat1, long1, lat2, long2)]
        if not any(given):
            return None
        if not all(given):
            raise ValueError(f"partial box: {sum(given)} of the 4 corner values given")
        return cls(float(lat1), float(long1), float(lat2), float(long2))


def box_predicate(box: BoundingBox, prefix_cols: tuple[str, str, str, str] | None = None) -> Column:
    """Both trip ends inside the box, edges included; a null coordinate fails."""
    o_lat, o_long, d_lat, d_long = prefix_cols or (
        "origin_lat",
        "origin_long",
        "destination_lat",
        "destination_long",
    )
    lat_lo, lat_hi = F.lit(box.lat_low), F.lit(box.lat_high)
    long_lo, long_hi = F.lit(box.long_low), F.lit(box.long_high)
    return (
        F.col(o_lat).between(lat_lo, lat_hi)
        & F.col(o_long).between(long_lo, long_hi)
        & F.col(d_lat).between(lat_lo, lat_hi)
        & F.col(d_long).between(long_lo, long_hi)
    )


def filter_region(trips: DataFrame, region: str) -> DataFrame:
    """Trips whose region equals the text exactly; null regions never match."""
    return trips.where(F.col("region") == F.lit(region))


def filter_datasource(trips: DataFrame, datasource: str) -> DataFrame:
    """Trips reported by one data source, matched exactly."""
    return trips.where(F.col("datasource") == F.lit(datasource))


def filter_bbox(trips: DataFrame, box: BoundingBox) -> DataFrame:
    """Trips with origin and destination both inside the box."""
    return trips.where(box_predicate(box))


def filter_trips(
    trips: DataFrame,
    region: str | None = None,
    box: BoundingBox | None = None,
    datasource: str | None = None,
) -> DataFrame:
    """Apply only the filters that are given (region, box, data source)."""
    out = trips
    if region is not None:
        out = filter_region(out, region)
    if box is not None:
        out = filter_bbox(out, box)
    if datasource is not None:
        out = filter_datasource(out, datasource)
    return out
