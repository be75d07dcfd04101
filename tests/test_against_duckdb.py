"""Each table-folder job equals its DuckDB statement, as a multiset of rows."""

import pytest

from tests.conftest import tables_dir
from tests.duck import as_multiset, duck_rows
from tripweave.plans import duckdb_sql as sql
from tripweave.plans import jobs

CASES = [
    (jobs.parse_point_text, sql.PARSE_POINT_TEXT),
    (jobs.split_coordinates, sql.SPLIT_COORDINATES),
    (jobs.parse_trip_datetime, sql.PARSE_TRIP_DATETIME),
    (jobs.trip_calendar_fields, sql.TRIP_CALENDAR_FIELDS),
    (jobs.filter_region_job, sql.FILTER_REGION),
    (jobs.filter_datasource_job, sql.FILTER_DATASOURCE),
    (jobs.filter_bbox_job, sql.FILTER_BBOX),
    (jobs.filter_region_bbox, sql.FILTER_REGION_BBOX),
    (jobs.daily_trip_counts, sql.DAILY_TRIP_COUNTS),
    (jobs.daily_trip_counts_by_region, sql.DAILY_TRIP_COUNTS_BY_REGION),
    (jobs.region_activity_summary, sql.REGION_ACTIVITY_SUMMARY),
    (jobs.normalize_trips, sql.NORMALIZE_TRIPS),
    (jobs.project_trip_columns, sql.NORMALIZE_TRIPS),
    (jobs.route_landing_files, sql.ROUTE_LANDING_FILES),
    (jobs.raw_trip_validation, sql.RAW_TRIP_VALIDATION),
    (jobs.raw_trip_quarantine, sql.RAW_TRIP_QUARANTINE),
    (jobs.landing_file_report, sql.LANDING_FILE_REPORT),
    (jobs.scan_trips_table, sql.ALL_TRIPS),
    (jobs.append_trips, sql.APPENDED_TWICE),
    (jobs.duplicate_trip_rows, sql.DUPLICATE_TRIP_ROWS),
    (jobs.dedupe_trips, sql.DEDUPE_TRIPS),
    (jobs.region_spelling_variants, sql.REGION_SPELLING_VARIANTS),
    (jobs.trip_null_profile, sql.TRIP_NULL_PROFILE),
    (jobs.landing_redeliveries, sql.LANDING_REDELIVERIES),
    (jobs.landing_reconciliation, sql.LANDING_RECONCILIATION),
    (jobs.late_landing_rows, sql.LATE_LANDING_ROWS),
    (jobs.region_bounding_boxes, sql.REGION_BOUNDING_BOXES),
    (jobs.datasource_activity_span, sql.DATASOURCE_ACTIVITY_SPAN),
    (jobs.regions_per_datasource, sql.REGIONS_PER_DATASOURCE),
    (jobs.top_regions_stalest_source, sql.TOP_REGIONS_STALEST_SOURCE),
    (jobs.top_regions_freshest_source, sql.TOP_REGIONS_FRESHEST_SOURCE),
    (jobs.regions_for_datasource, sql.REGIONS_FOR_DATASOURCE),
    (jobs.region_frequency, sql.REGION_FREQUENCY),
    (jobs.top_regions, sql.TOP_REGIONS),
    (jobs.datasource_latest, sql.DATASOURCE_LATEST),
    (jobs.first_datasource_by_latest, sql.FIRST_DATASOURCE_BY_LATEST),
    (jobs.distinct_regions, sql.DISTINCT_REGIONS),
    (jobs.join_top_regions, sql.JOIN_TOP_REGIONS),
    (jobs.datasource_latest_in_top_regions, sql.DATASOURCE_LATEST_IN_TOP_REGIONS),
    (jobs.datasource_latest_per_region, sql.DATASOURCE_LATEST_PER_REGION),
    (jobs.weekly_request_validation, sql.WEEKLY_REQUEST_VALIDATION),
    (jobs.weekly_report_requests, sql.WEEKLY_REPORT_REQUESTS),
    (jobs.request_trip_matches, sql.REQUEST_TRIP_MATCHES),
    (jobs.weekly_request_responses, sql.WEEKLY_REQUEST_RESPONSES),
    (jobs.stream_region_frequency, sql.REGION_FREQUENCY),
    (jobs.stream_datasource_latest, sql.DATASOURCE_LATEST),
    (jobs.stream_weekly_avg_region, sql.WEEKLY_AVG_REGION),
    (jobs.stream_landing_file_report, sql.LANDING_FILE_REPORT),
    (jobs.stream_quarantine_bad_rows, sql.RAW_TRIP_QUARANTINE),
    (jobs.materialize_weekly_reports, sql.WEEKLY_AVG_ALL_REGIONS),
    (jobs.weekly_avg_region, sql.WEEKLY_AVG_REGION),
    (jobs.weekly_avg_bbox, sql.WEEKLY_AVG_BBOX),
    (jobs.weekly_avg_region_bbox, sql.WEEKLY_AVG_REGION_BBOX),
    (jobs.weekly_avg_any_source, sql.WEEKLY_AVG_REGION_BBOX),
    (jobs.weekly_json_map, sql.WEEKLY_JSON_MAP),
    (jobs.weekly_avg_all_regions, sql.WEEKLY_AVG_ALL_REGIONS),
    (jobs.weekly_avg_by_datasource, sql.WEEKLY_AVG_BY_DATASOURCE),
    (jobs.weekly_avg_all_trips, sql.WEEKLY_AVG_ALL_TRIPS),
    (jobs.weekly_avg_canonical_region, sql.WEEKLY_AVG_CANONICAL_REGION),
    (jobs.datasource_weekly_share, sql.DATASOURCE_WEEKLY_SHARE),
    (jobs.top_regions_by_week, sql.TOP_REGIONS_BY_WEEK),
    (jobs.datasource_gaps, sql.DATASOURCE_GAPS),
    (jobs.weekly_avg_region_revisions, sql.WEEKLY_AVG_REGION_REVISIONS),
    (jobs.repeated_uploads, sql.REPEATED_UPLOADS),
    (jobs.landing_to_weekly_reports, sql.LANDING_TO_WEEKLY_REPORTS),
    (jobs.refresh_weekly_reports, sql.REFRESH_WEEKLY_REPORTS),
    (jobs.undo_file_load, sql.UNDO_FILE_LOAD),
    (jobs.reprocess_quarantine, sql.REPROCESS_QUARANTINE),
    (jobs.replay_weekly_requests, sql.REPLAY_WEEKLY_REQUESTS),
    (jobs.similar_trip_groups, sql.SIMILAR_TRIP_GROUPS),
    (jobs.pickup_zones, sql.PICKUP_ZONES),
    (jobs.repair_swapped_coordinates, sql.REPAIR_SWAPPED_COORDINATES),
    (jobs.clean_trips_table, sql.CLEAN_TRIPS_TABLE),
    (jobs.publish_anonymous_trips, sql.PUBLISH_ANONYMOUS_TRIPS),
    (jobs.unusual_feed_days, sql.UNUSUAL_FEED_DAYS),
    (jobs.month_first_report_errors, sql.MONTH_FIRST_REPORT_ERRORS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, scale, job, statement):
    folder = tables_dir(scale)
    got = as_multiset(tuple(r) for r in job(spark, folder).collect())
    want = as_multiset(duck_rows(statement, folder))
    assert got == want


@pytest.mark.parametrize("job", [jobs.weekly_avg_region, jobs.weekly_avg_bbox, jobs.weekly_avg_all_trips])
def test_weekly_rows_newest_first_null_last(spark, job):
    weeks = [r["start_of_week"] for r in job(spark, tables_dir("odd")).collect()]
    dated = [w for w in weeks if w is not None]
    assert dated == sorted(dated, reverse=True)
    assert None not in weeks or weeks[-1] is None
