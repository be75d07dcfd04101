"""Weekly-report requests answered in one batch.

A request carries an optional region and an optional box (four corner values).
It is valid with a region, a full box or both; no filter or a partial box is an
error. Requests with equal filters get equal answers, so the work is done once
per *distinct filter*:

* region-only filters join the (region, day) aggregate of the trips, which is
  tiny compared with the trips;
* box filters (with or without a region) are counted against bitmaps of the trips
  in the order of each coordinate, so the pairs of a request and a trip it selects
  are never rows (see ``operators.ranges``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.functions.calendar import trip_date, week_start_sunday
from tripweave.operators.ranges import daily_counts_in_ranges
from tripweave.operators.weekly import weekly_from_daily, weekly_json
from tripweave.session import new_shared_dir
from tripweave.sources.tables import write_new_table

VALID_KINDS = ("region", "box", "region_box")
FILTER_COLUMNS = ("f_kind", "f_region", "lat_lo", "lat_hi", "long_lo", "long_hi")
# Coordinates that a box bounds, and the start of the names of its bounds.
BOX_COLUMNS = {"origin_lat": "lat", "origin_long": "long", "destination_lat": "lat", "destination_long": "long"}


def _kind() -> tuple[Column, Column]:
    corners = ["lat1", "long1", "lat2", "long2"]
    box_count = sum(F.col(c).isNotNull().cast("int") for c in corners)
    has_region = F.col("region").isNotNull()
    kind = (
        F.when((box_count >= 1) & (box_count <= 3), F.lit("partial_box"))
        .when(has_region & (box_count == 0), F.lit("region"))
        .when(~has_region & (box_count == 4), F.lit("box"))
        .when(has_region & (box_count == 4), F.lit("region_box"))
        .otherwise(F.lit("no_filter"))
    )
    return kind, box_count


def classify_requests(requests: DataFrame) -> DataFrame:
    """Per request: kind, number of box values given, validity, local backend.

    The region counts as present whenever it is non-null (an empty string or the
    text 'null' simply matches nothing). The backend is local when it is exactly
    'lite' or omitted.
    """
    kind, box_count = _kind()
    return requests.select(
        "request_id",
        kind.alias("kind"),
        box_count.cast("int").alias("box_count"),
        kind.isin(*VALID_KINDS).alias("valid"),
        (F.col("backend").isNull() | (F.col("backend") == "lite")).alias("uses_local"),
    )


def request_filters(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Requests with their kind and normalized filter (box as low/high bounds),
    computed in one projection; ``keep`` passes further columns through."""
    kind, _ = _kind()
    classified = requests.select("request_id", *keep, "region", "lat1", "long1", "lat2", "long2", kind.alias("kind"))
    has_box = F.col("kind").isin("box", "region_box")
    normalized = classified.select(
        "request_id",
        *keep,
        "kind",
        F.col("kind").isin(*VALID_KINDS).alias("valid"),
        F.col("kind").alias("f_kind"),
        F.when(F.col("kind").isin("region", "region_box"), F.col("region")).alias("f_region"),
        F.when(has_box, F.least("lat1", "lat2")).alias("lat_lo"),
        F.when(has_box, F.greatest("lat1", "lat2")).alias("lat_hi"),
        F.when(has_box, F.least("long1", "long2")).alias("long_lo"),
        F.when(has_box, F.greatest("long1", "long2")).alias("long_hi"),
    )
    # One string per distinct filter: JSON of its fields (doubles printed in
    # their shortest exact form, absent fields omitted), so equal filters share
    # a key and different filters never do.
    return normalized.withColumn("fkey", F.to_json(F.struct(*FILTER_COLUMNS)))


def filter_ranges() -> list[Column]:
    """A filter as the region and the bounds of each coordinate that it asks for."""
    bounds = [F.col(f"{axis}_{end}").alias(f"{c}_{end}") for c, axis in BOX_COLUMNS.items() for end in ("lo", "hi")]
    return [F.col("f_region").alias("region"), *bounds]


def filter_daily_counts(trips: DataFrame, filters: DataFrame) -> DataFrame:
    """Per distinct valid filter and day: matched rows and rows with a time.

    Columns: fkey, date, rows, trips. The null date carries the matched trips without
    a time (trips = 0 there).
    """
    day = trip_date(F.col("datetime")).alias("date")
    region_filters = filters.where(F.col("f_kind") == "region")
    per_region_day = trips.groupBy("region", day).agg(F.count(F.lit(1)).alias("rows"))
    # Both sides are aggregates (regions x days, distinct requested regions);
    # adaptive execution picks the join strategy from their measured sizes.
    by_region = per_region_day.join(
        region_filters, per_region_day["region"] == region_filters["f_region"]
    ).select("fkey", "date", "rows")

    box_filters = filters.where(F.col("f_kind").isin("box", "region_box"))
    boxes = box_filters.select(F.monotonically_increasing_id().alias("id"), "fkey", *filter_ranges())
    boxes = write_new_table(boxes, new_shared_dir(trips.sparkSession, "boxes"))
    counts = daily_counts_in_ranges(trips.select(day, "region", *BOX_COLUMNS), boxes, list(BOX_COLUMNS))
    by_box = counts.join(boxes.select("id", "fkey"), "id").select("fkey", "date", "rows")
    return by_region.unionByName(by_box).withColumn("trips", dated_rows())


def dated_rows() -> Column:
    """The rows of a day, none for the null date."""
    return F.when(F.col("date").isNotNull(), F.col("rows")).otherwise(0)


def _valid_filters(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    rf = request_filters(requests)
    distinct = rf.where("valid").select("fkey", *FILTER_COLUMNS).distinct()
    return rf, distinct


def weekly_report_requests(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per valid request and week: request_id, start_of_week, average_trips."""
    rf, filters = _valid_filters(requests)
    daily = filter_daily_counts(trips, filters).select(
        "fkey", "date", week_start_sunday(F.col("date")).alias("start_of_week"), "trips"
    )
    weekly = weekly_from_daily(daily, ["fkey"])
    return rf.where("valid").join(weekly, "fkey").select("request_id", "start_of_week", "average_trips")


def request_trip_matches(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """Per valid request: matched rows, rows with a time, distinct active days."""
    rf, filters = _valid_filters(requests)
    per_filter = filter_daily_counts(trips, filters).groupBy("fkey").agg(
        F.sum("rows").alias("matched"), F.sum("trips").alias("dated"), F.count("date").alias("active_days")
    )
    joined = rf.where("valid").join(per_filter, "fkey", "left")
    return joined.select(
        "request_id",
        F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce(F.col("dated"), F.lit(0)).cast("bigint").alias("dated"),
        F.coalesce(F.col("active_days"), F.lit(0)).cast("bigint").alias("active_days"),
    )


def weekly_request_responses(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """The reply to every request: a week-keyed JSON object, or an error."""
    rf, filters = _valid_filters(requests)
    daily = filter_daily_counts(trips, filters).select(
        "fkey", "date", week_start_sunday(F.col("date")).alias("start_of_week"), "trips"
    )
    per_filter = weekly_json(weekly_from_daily(daily, ["fkey"]), ["fkey"])
    joined = rf.join(per_filter, "fkey", "left")
    error = (
        F.when(F.col("kind") == "no_filter", F.lit("no filter"))
        .when(F.col("kind") == "partial_box", F.lit("partial box"))
    )
    return joined.select(
        "request_id",
        F.when(F.col("valid"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(F.col("valid"), F.coalesce(F.col("weekly"), F.lit("{}"))).alias("weekly"),
        error.alias("error"),
    )
