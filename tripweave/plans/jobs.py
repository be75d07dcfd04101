"""Jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the Parquet tables
``trips``, ``raw_trips``, ``landing_files`` and ``weekly_requests`` (each at
``<folder>/<name>.parquet``), runs one report or load, and returns its result
as a DataFrame. Jobs that write put their output in a new folder under the
session's shared working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.times import DEFAULT_TIME_FORMATS
from tripweave.operators import (
    approx,
    cleaning,
    forecast,
    landing,
    normalize,
    places,
    quality,
    rankings,
    replay,
    requests,
    suggestions,
    uploads,
    weekly,
)
from tripweave.operators.filters import BoundingBox, filter_bbox, filter_datasource, filter_region, filter_trips
from tripweave.plans import ingest, reports, upkeep
from tripweave.schema import LANDED_SCHEMA, LANDING_EVENT_SCHEMA, WEEKLY_REQUEST_SCHEMA
from tripweave.session import new_shared_dir
from tripweave.sources import staging, tables
from tripweave.streaming import jobs as streams
from tripweave.streaming import sources as stream_sources

# Defaults of the parameterized jobs: the busiest region of the data set, a box
# around its centre (corners deliberately given high corner first) and the
# largest feed.
DEFAULT_REGION = "Velmora"
DEFAULT_BOX = BoundingBox(47.45, 8.60, 47.30, 8.45)
DEFAULT_DATASOURCE = "metro_hop"
DEFAULT_SINCE = dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trips table of the folder, declared schema."""
    return tables.read_trips_table(spark, _path(tables_dir, "trips"))


def read_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw rows (file, line and the five text fields)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(_path(tables_dir, "raw_trips"))


def read_landing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file-arrival notifications."""
    return spark.read.schema(LANDING_EVENT_SCHEMA).parquet(_path(tables_dir, "landing_files"))


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The received weekly-report requests."""
    return spark.read.schema(WEEKLY_REQUEST_SCHEMA).parquet(_path(tables_dir, "weekly_requests"))


# --- parsing and normalization --------------------------------------------


def parse_point_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct origin point text with its longitude, latitude and validity."""
    return normalize.parse_points(read_landed(spark, tables_dir), "origin_coord")


def split_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four coordinate columns per distinct landed line, from its two point texts."""
    return normalize.split_coordinates(read_landed(spark, tables_dir))


def parse_trip_datetime(
    spark: SparkSession, tables_dir: str, formats: Sequence[str] = DEFAULT_TIME_FORMATS
) -> DataFrame:
    """Each distinct time text with its parsed zone-less time and whether it parsed."""
    return normalize.parse_times(read_landed(spark, tables_dir), "datetime", formats)


def normalize_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row in the stored layout; malformed values become null."""
    return normalize.normalize_trips(read_landed(spark, tables_dir), on_error="null")


def normalize_trips_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row in the stored layout; fails on the first malformed value."""
    return normalize.normalize_trips(read_landed(spark, tables_dir), on_error="fail")


def project_trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split landed rows reduced to the seven stored columns, by name."""
    # Split rows keep their origin (file, line) and point text next to the
    # parsed values; the projection keeps only the stored columns, by name.
    return normalize.project_trip_columns(normalize.split_raw(read_landed(spark, tables_dir)))


def raw_trip_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct landed line, whether each field is ok, missing or malformed."""
    return normalize.validate_raw(read_landed(spark, tables_dir))


def raw_trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with a malformed point or time, written to their own table."""
    quarantined = normalize.quarantine_rows(read_landed(spark, tables_dir))
    return tables.write_new_table(quarantined, new_shared_dir(spark, "quarantine"))


# --- calendar, filters and weekly reports ------------------------------------


def trip_calendar_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, Sunday-based weekday, week start and labels of each distinct trip time."""
    return weekly.calendar_fields(read_trips(spark, tables_dir))


def filter_region_job(spark: SparkSession, tables_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Trips of one region, matched exactly."""
    return filter_region(read_trips(spark, tables_dir), region)


def filter_datasource_job(
    spark: SparkSession, tables_dir: str, datasource: str = DEFAULT_DATASOURCE
) -> DataFrame:
    """Trips reported by one data source."""
    return filter_datasource(read_trips(spark, tables_dir), datasource)


def filter_bbox_job(spark: SparkSession, tables_dir: str, box: BoundingBox = DEFAULT_BOX) -> DataFrame:
    """Trips with both ends inside a box given by any two opposite corners."""
    return filter_bbox(read_trips(spark, tables_dir), box)


def filter_region_bbox(
    spark: SparkSession, tables_dir: str, region: str = DEFAULT_REGION, box: BoundingBox = DEFAULT_BOX
) -> DataFrame:
    """Trips of one region with both ends inside a box."""
    return filter_trips(read_trips(spark, tables_dir), region=region, box=box)


def daily_trip_counts(
    spark: SparkSession, tables_dir: str, region: str | None = None, box: BoundingBox | None = None
) -> DataFrame:
    """Dated trips per calendar day with the Sunday week start, of all trips or of
    those of a region, inside a box, or both."""
    trips = filter_trips(read_trips(spark, tables_dir), region=region, box=box)
    return weekly.daily_counts(trips, keep_null_day=False)


def daily_trip_counts_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated trips per region and calendar day."""
    daily = weekly.daily_counts(read_trips(spark, tables_dir), ["region"], keep_null_day=False)
    return daily.select("region", "date", "trips")


def weekly_avg_region(spark: SparkSession, tables_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Average trips per active day, per Sunday week, for one region."""
    return weekly.weekly_average(read_trips(spark, tables_dir), region=region)


def weekly_avg_bbox(spark: SparkSession, tables_dir: str, box: BoundingBox = DEFAULT_BOX) -> DataFrame:
    """Average trips per active day, per Sunday week, for trips inside a box."""
    return weekly.weekly_average(read_trips(spark, tables_dir), box=box)


def weekly_avg_region_bbox(
    spark: SparkSession, tables_dir: str, region: str = DEFAULT_REGION, box: BoundingBox = DEFAULT_BOX
) -> DataFrame:
    """Average trips per active day, per Sunday week, for one region inside a box."""
    return weekly.weekly_average(read_trips(spark, tables_dir), region=region, box=box)


def weekly_avg_any_source(
    spark: SparkSession,
    tables_dir: str,
    backend: str | None = "lite",
    region: str | None = DEFAULT_REGION,
    box: BoundingBox | None = DEFAULT_BOX,
    warehouse: ingest.Warehouse | None = None,
) -> DataFrame:
    """The weekly report with optional filters, over the local table or the warehouse copy."""
    corners = (box.lat1, box.long1, box.lat2, box.long2) if box else (None, None, None, None)
    return reports.weekly_report_any_source(
        spark, _path(tables_dir, "trips"), warehouse, backend, region, *corners
    )


def weekly_json_map(spark: SparkSession, tables_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """One region's weekly averages as a JSON object keyed by week, newest first."""
    rows = weekly.weekly_average(read_trips(spark, tables_dir), region=region, ordered=False)
    return weekly.weekly_json(rows)


def weekly_avg_all_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly averages of every region in one pass."""
    return reports.weekly_avg_all_regions(read_trips(spark, tables_dir))


def weekly_avg_by_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly averages of every data source in one pass."""
    trips = read_trips(spark, tables_dir).where(F.col("datasource").isNotNull())
    return weekly.weekly_average(trips, keys=["datasource"], ordered=False)


def weekly_avg_all_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly averages over the whole table."""
    return weekly.weekly_average(read_trips(spark, tables_dir))


def materialize_weekly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the all-regions weekly report as a new version of a report table."""
    root = new_shared_dir(spark, "weekly-report")
    return reports.materialize_weekly_reports(spark, read_trips(spark, tables_dir), root)


def weekly_trip_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next weeks' average trips per active day for each region, from its last weeks."""
    return forecast.weekly_trip_forecast(read_trips(spark, tables_dir), level_weeks=forecast.LEVEL_WEEKS)


# --- rankings and activity ----------------------------------------------------


def region_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per region value."""
    return rankings.region_frequency(read_trips(spark, tables_dir))


def top_regions(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The k busiest regions."""
    return rankings.top_regions(read_trips(spark, tables_dir), k)


def join_top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of the two busiest regions."""
    return rankings.join_top_regions(read_trips(spark, tables_dir), 2)


def datasource_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trip time of each data source."""
    return rankings.datasource_latest(read_trips(spark, tables_dir))


def first_datasource_by_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data source that went quiet first."""
    return rankings.first_datasource_by_latest(read_trips(spark, tables_dir), "stalest")


def top_regions_stalest_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In the two busiest regions, the source whose latest trip is oldest."""
    return rankings.top_regions_source(read_trips(spark, tables_dir), "stalest")


def top_regions_freshest_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In the two busiest regions, the source with the most recent trip."""
    return rankings.top_regions_source(read_trips(spark, tables_dir), "freshest")


def datasource_latest_in_top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source in the two busiest regions, ranked stalest first."""
    return rankings.datasource_latest_in_top_regions(read_trips(spark, tables_dir))


def datasource_latest_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and latest trip per region and data source."""
    return rankings.datasource_latest_per_region(read_trips(spark, tables_dir))


def regions_for_datasource(
    spark: SparkSession, tables_dir: str, datasource: str = DEFAULT_DATASOURCE
) -> DataFrame:
    """The regions in which one data source reported trips."""
    return rankings.regions_for_datasource(read_trips(spark, tables_dir), datasource)


def distinct_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct region value."""
    return rankings.distinct_regions(read_trips(spark, tables_dir))


def regions_per_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every data source, its sorted regions and whether a null region occurs."""
    return rankings.regions_per_datasource(read_trips(spark, tables_dir))


def region_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: trips, active days and weeks, first and last trip, sources."""
    return quality.region_activity_summary(read_trips(spark, tables_dir))


def datasource_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data source: trips, first and last trip, active days, regions."""
    return quality.datasource_activity_span(read_trips(spark, tables_dir))


def region_bounding_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The box around every trip end of each region."""
    return quality.region_bounding_boxes(read_trips(spark, tables_dir))


# --- data quality ------------------------------------------------------------


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored more than once, with their number of copies."""
    return quality.duplicate_trip_rows(read_trips(spark, tables_dir))


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct row once, written as a new table."""
    deduped = quality.dedupe_trips(read_trips(spark, tables_dir))
    return tables.write_new_table(deduped, new_shared_dir(spark, "trips-deduped"))


def region_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region values that differ only by case, blanks or Unicode form."""
    return quality.region_spelling_variants(read_trips(spark, tables_dir))


def trip_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count per stored column."""
    return quality.trip_null_profile(read_trips(spark, tables_dir))


# --- landing area --------------------------------------------------------------


def landing_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files announced by more than one notification."""
    return landing.landing_redeliveries(read_landing_events(spark, tables_dir))


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications against landed rows, per file."""
    return landing.landing_reconciliation(read_landing_events(spark, tables_dir), read_landed(spark, tables_dir))


def late_landing_rows(spark: SparkSession, tables_dir: str, lag_hours: int = 72) -> DataFrame:
    """Landed trips that arrived more than the lag after they happened."""
    return landing.late_landing_rows(
        read_landing_events(spark, tables_dir), read_landed(spark, tables_dir), lag_hours * 60
    )


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, malformed rows, regions and trip time range."""
    return landing.landing_file_report(read_landed(spark, tables_dir))


def route_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each announced file loaded once into the store its first notification names."""
    work = new_shared_dir(spark, "route")
    warehouse = ingest.Warehouse(table=f"{work}/warehouse_trips")
    return ingest.route_landing_files(
        spark,
        read_landing_events(spark, tables_dir),
        read_landed(spark, tables_dir),
        f"{work}/trips",
        f"{work}/staging",
        warehouse,
    )


# --- tables and files ----------------------------------------------------------


def scan_trips_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trips table as it is."""
    return read_trips(spark, tables_dir)


def append_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips appended twice to a new table, read back."""
    target = new_shared_dir(spark, "trips-appended")
    trips = read_trips(spark, tables_dir)
    tables.append_trips(trips, target)
    tables.append_trips(trips, target)
    return tables.read_trips_table(spark, target)


def write_bounded_files(spark: SparkSession, tables_dir: str, cap: int = 5000) -> DataFrame:
    """The trips written as files of at most ``cap`` rows; rows per file."""
    target = new_shared_dir(spark, "trips-bounded")
    tables.write_bounded_files(read_trips(spark, tables_dir), target, cap)
    return tables.file_row_counts(spark, target)


def load_report(spark: SparkSession, tables_dir: str, cap: int = 100_000) -> DataFrame:
    """One size-capped load of the trips, reported per region from the written files."""
    target = new_shared_dir(spark, "trips-capped")
    return ingest.load_with_file_cap(read_trips(spark, tables_dir), target, cap)


def stage_trips_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips exported as CSV under a new staging prefix, read back as text."""
    prefix = staging.stage_trips_csv(read_trips(spark, tables_dir), new_shared_dir(spark, "staging"))
    return staging.read_staged_text(spark, prefix)


# --- requests ----------------------------------------------------------------------


def weekly_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request classified by the filters it validly carries."""
    return requests.classify_requests(read_requests(spark, tables_dir))


def suggest_requested_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region probably meant by each requested text that matches no trip."""
    return suggestions.suggest_requested_regions(read_requests(spark, tables_dir), read_trips(spark, tables_dir))


def weekly_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly rows for every valid request, in one batch."""
    return requests.weekly_report_requests(read_requests(spark, tables_dir), read_trips(spark, tables_dir))


def request_trip_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips selected by each valid request, before averaging."""
    return requests.request_trip_matches(read_requests(spark, tables_dir), read_trips(spark, tables_dir))


def weekly_request_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply to every request: week-keyed JSON or an error."""
    return requests.weekly_request_responses(read_requests(spark, tables_dir), read_trips(spark, tables_dir))


# --- estimates -----------------------------------------------------------------------


def approx_top_regions(spark: SparkSession, tables_dir: str, k: int = 10, eps: float = 0.001) -> DataFrame:
    """Busiest regions estimated in fixed memory."""
    return approx.approx_top_regions(read_trips(spark, tables_dir), k, eps)


def approx_distinct_regions_per_datasource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct regions per data source."""
    return approx.approx_distinct_regions_per_datasource(read_trips(spark, tables_dir))


def approx_daily_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of each region's daily trip counts."""
    return approx.approx_daily_count_quantiles(read_trips(spark, tables_dir))


# --- streaming -------------------------------------------------------------------------


def stream_region_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per region maintained by a streaming job over the trips table."""
    work = new_shared_dir(spark, "stream-region-frequency")
    source = stream_sources.stream_trips_table(spark, _path(tables_dir, "trips"))
    streams.region_frequency_stream(source, f"{work}/result", f"{work}/checkpoint")
    return streams.read_region_frequency(spark, f"{work}/result")


def stream_datasource_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trip per data source maintained by a streaming job."""
    work = new_shared_dir(spark, "stream-datasource-latest")
    source = stream_sources.stream_trips_table(spark, _path(tables_dir, "trips"))
    streams.datasource_latest_stream(source, f"{work}/result", f"{work}/checkpoint")
    return streams.read_datasource_latest(spark, f"{work}/result")


def stream_weekly_avg_region(spark: SparkSession, tables_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """One region's weekly averages maintained by a streaming job."""
    work = new_shared_dir(spark, "stream-weekly")
    source = stream_sources.stream_trips_table(spark, _path(tables_dir, "trips"))
    streams.weekly_region_stream(source, region, f"{work}/result", f"{work}/checkpoint")
    return streams.read_weekly_region(spark, f"{work}/result")


def stream_landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-file landing report maintained by a streaming job."""
    work = new_shared_dir(spark, "stream-landing-report")
    source = stream_sources.stream_landed_rows(spark, _path(tables_dir, "raw_trips"))
    streams.landing_report_stream(source, f"{work}/result", f"{work}/checkpoint")
    return streams.read_landing_report(spark, f"{work}/result")


def stream_quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed raw rows split into loaded trips and quarantined lines."""
    work = new_shared_dir(spark, "stream-quarantine")
    source = stream_sources.stream_landed_rows(spark, _path(tables_dir, "raw_trips"))
    streams.quarantine_stream(source, f"{work}/trips", f"{work}/quarantine", f"{work}/checkpoint")
    return streams.read_quarantine(spark, f"{work}/quarantine")



# --- further weekly views ----------------------------------------------------------------


def weekly_avg_canonical_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly averages per canonical region, spelling variants merged."""
    return weekly.weekly_avg_canonical_region(read_trips(spark, tables_dir))


def datasource_weekly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's share of a region's dated trips per week."""
    return weekly.datasource_weekly_share(read_trips(spark, tables_dir))


def top_regions_by_week(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k busiest regions of every week."""
    return weekly.top_regions_by_week(read_trips(spark, tables_dir), k)


def datasource_gaps(spark: SparkSession, tables_dir: str, min_days: int = 1) -> DataFrame:
    """Runs of days without trips for each data source."""
    return quality.datasource_gaps(read_trips(spark, tables_dir), min_days)


def weekly_avg_region_revisions(spark: SparkSession, tables_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """How one region's weekly averages changed as each day's files arrived."""
    return landing.weekly_avg_revisions(
        read_landing_events(spark, tables_dir), read_landed(spark, tables_dir), region
    )


# --- stored trips and reports as files arrive -----------------------------------------------


def repeated_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with the first upload of its content."""
    return uploads.original_uploads(read_landed(spark, tables_dir), read_landing_events(spark, tables_dir))


def landing_to_weekly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that landed, loaded into a new store; the weekly report published there."""
    return upkeep.landing_to_weekly_reports(
        spark, new_shared_dir(spark, "store"), read_landed(spark, tables_dir), read_landing_events(spark, tables_dir)
    )


def refresh_weekly_reports(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """The region weeks that announced files arriving from ``since`` on change in a
    stored report made from the files before."""
    root = new_shared_dir(spark, "store")
    arrivals = landing.first_notifications(read_landing_events(spark, tables_dir)).select("file_name", "arrival")
    announced = read_landed(spark, tables_dir).join(arrivals, "file_name")
    upkeep.refresh_weekly_reports(spark, root, announced.where(F.col("arrival") < F.lit(since)))
    return upkeep.refresh_weekly_reports(spark, root, announced)


def undo_file_load(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """All landed files loaded, then one taken out again, by default the last to arrive."""
    root = new_shared_dir(spark, "store")
    landed = read_landed(spark, tables_dir)
    file_name = file_name or uploads.last_file(landed, read_landing_events(spark, tables_dir))
    upkeep.store_trips(spark, root, normalize.normalize_trips(landed))
    return upkeep.undo_file_load(spark, root, landed, file_name)


def reprocess_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines read again with further time formats."""
    root = new_shared_dir(spark, "store")
    upkeep.quarantine_lines(spark, root, normalize.quarantine_rows(read_landed(spark, tables_dir)))
    return upkeep.reprocess_quarantine(spark, root)


def replay_weekly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every valid request was answered from the files its store held by then."""
    return replay.replay_weekly_requests(
        read_requests(spark, tables_dir), read_landing_events(spark, tables_dir), read_landed(spark, tables_dir)
    )


# --- places ----------------------------------------------------------------------------------


def similar_trip_groups(spark: SparkSession, tables_dir: str, per_degree: int = 10) -> DataFrame:
    """Trips by origin cell, destination cell and hour of day."""
    return places.similar_trip_groups(read_trips(spark, tables_dir), per_degree)


def pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas where many trips start, each with its box."""
    return places.pickup_zones(read_trips(spark, tables_dir))


def repair_swapped_coordinates(spark: SparkSession, tables_dir: str, reach: float = 1.0) -> DataFrame:
    """The trips with swapped ends put right, written as a new table."""
    repaired = places.repair_swapped_ends(read_trips(spark, tables_dir), reach)
    return tables.write_new_table(repaired, new_shared_dir(spark, "trips-repaired"))


def clean_trips_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean copy of the trips, written as a new table."""
    return tables.write_new_table(cleaning.clean_trips(read_trips(spark, tables_dir)), new_shared_dir(spark, "trips-clean"))


def publish_anonymous_trips(spark: SparkSession, tables_dir: str, fewest: int = 10) -> DataFrame:
    """Coarse groups of trips for publication, written as a new table."""
    groups = cleaning.anonymous_trips(read_trips(spark, tables_dir), fewest)
    return tables.write_new_table(groups, new_shared_dir(spark, "trips-anonymous"))


# --- checks of feeds and reports ----------------------------------------------------------------


def unusual_feed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a data source delivered far fewer or more trips than usual."""
    return quality.unusual_feed_days(read_trips(spark, tables_dir))


def month_first_report_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly reports with times read as month first, beside the right ones."""
    return weekly.month_first_errors(read_landed(spark, tables_dir))


def weekly_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast of the past four weeks beside what came."""
    return forecast.weekly_forecast_accuracy(read_trips(spark, tables_dir))
