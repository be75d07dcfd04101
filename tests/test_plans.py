"""Physical plans: filters reach the scan, joins are broadcast where the size is
bounded, aggregates are partial, and no Python runs in the hot path."""

from tests.conftest import tables_dir
from tripweave.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_box_and_region_filters_reach_parquet_scan(spark):
    p = plan(jobs.weekly_avg_region_bbox(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(region), IsNotNull(origin_lat)" in p
    assert "EqualTo(region,Velmora)" in p
    assert "GreaterThanOrEqual(origin_lat,47.3)" in p and "LessThanOrEqual(destination_long,8.6)" in p
    assert "origin_coord" not in p


def test_weekly_plan_is_jvm_only_with_partial_aggregation(spark):
    p = plan(jobs.weekly_avg_all_regions(spark, tables_dir("sf0.01")))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "partial_count" in p


def test_column_pruning(spark):
    p = jobs.region_frequency(spark, tables_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<region:string>" in p


def test_top_regions_semi_join_is_broadcast(spark):
    df = jobs.join_top_regions(spark, tables_dir("sf0.01"))
    df.collect()
    p = plan(df)
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    assert "TakeOrderedAndProject" in p


def test_request_box_join_is_an_equi_join(spark):
    df = jobs.weekly_report_requests(spark, tables_dir("sf0.01"))
    df.collect()
    p = plan(df)
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BroadcastHashJoin" in p


def test_spelling_variants_run_without_python(spark):
    for job in (jobs.region_spelling_variants, jobs.weekly_avg_canonical_region):
        p = plan(job(spark, tables_dir("sf0.01")))
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

READ_ONLY_JOBS = [
    jobs.parse_point_text, jobs.split_coordinates, jobs.parse_trip_datetime, jobs.normalize_trips,
    jobs.raw_trip_validation, jobs.trip_calendar_fields, jobs.daily_trip_counts, jobs.weekly_avg_region,
    jobs.weekly_avg_bbox, jobs.weekly_avg_all_regions, jobs.weekly_avg_by_datasource, jobs.weekly_json_map,
    jobs.region_activity_summary, jobs.datasource_activity_span, jobs.region_bounding_boxes,
    jobs.duplicate_trip_rows, jobs.region_spelling_variants, jobs.trip_null_profile, jobs.landing_file_report,
    jobs.landing_reconciliation, jobs.late_landing_rows, jobs.regions_per_datasource, jobs.top_regions_stalest_source,
    jobs.datasource_latest_in_top_regions, jobs.weekly_request_responses, jobs.request_trip_matches,
    jobs.approx_distinct_regions_per_datasource, jobs.approx_daily_count_quantiles, jobs.weekly_trip_forecast,
    jobs.weekly_avg_canonical_region, jobs.datasource_weekly_share, jobs.top_regions_by_week, jobs.datasource_gaps,
    jobs.weekly_avg_region_revisions,
]


def test_no_trip_job_runs_python(spark):
    folder = tables_dir("sf0.001")
    for job in READ_ONLY_JOBS:
        p = plan(job(spark, folder))
        assert not any(node in p for node in PYTHON_NODES), job.__name__
    assert not any(node in plan(jobs.approx_top_regions(spark, folder)) for node in PYTHON_NODES)
