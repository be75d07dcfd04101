"""Report jobs that write tables: the materialized weekly report, and the
weekly report over either backend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.operators.filters import BoundingBox
from tripweave.operators.weekly import weekly_average
from tripweave.plans.ingest import Warehouse
from tripweave.sources.tables import read_trips_table
from tripweave.sources.versioned import publish_version, read_latest

LOCAL_BACKEND = "lite"


def weekly_avg_all_regions(trips: DataFrame) -> DataFrame:
    """Weekly rows for every non-null region value at once (one pass)."""
    from pyspark.sql import functions as F

    return weekly_average(trips.where(F.col("region").isNotNull()), keys=["region"], ordered=False)


def materialize_weekly_reports(spark: SparkSession, trips: DataFrame, report_root: str) -> DataFrame:
    """Publish a new version of the all-regions weekly report and return the
    published report as readers see it."""
    publish_version(weekly_avg_all_regions(trips), report_root)
    return read_latest(spark, report_root)


def weekly_report_any_source(
    spark: SparkSession,
    local_trips_path: str,
    warehouse: Warehouse | None = None,
    backend: str | None = LOCAL_BACKEND,
    region: str | None = None,
    lat1: float | None = None,
    long1: float | None = None,
    lat2: float | None = None,
    long2: float | None = None,
) -> DataFrame:
    """Weekly averages for a region, a full box or both, over the local trips
    table (backend 'lite' or omitted) or the warehouse copy (any other text).

    No filter, or a box with one to three values, raises ValueError before any
    data is read. The region is only compared as a value.
    """
    box = BoundingBox.from_corners(lat1, long1, lat2, long2)
    if region is None and box is None:
        raise ValueError("no filter: give a region, a full box, or both")
    if backend is None or backend == LOCAL_BACKEND:
        trips = read_trips_table(spark, local_trips_path)
    else:
        if warehouse is None:
            raise ValueError(f"backend {backend!r} needs a warehouse")
        trips = warehouse.read(spark)
    return weekly_average(trips, region=region, box=box)
