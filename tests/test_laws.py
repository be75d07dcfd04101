"""Laws the reports must satisfy on the odd tables (nulls, repeats, variants)."""

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tripweave.operators import quality, rankings, weekly
from tripweave.operators.filters import BoundingBox, filter_bbox
from tripweave.plans import jobs


def trips(spark):
    return jobs.read_trips(spark, tables_dir("odd"))


def test_dedupe_is_idempotent_and_duplicates_add_up(spark):
    t = trips(spark)
    once = quality.dedupe_trips(t)
    assert once.count() == quality.dedupe_trips(once).count() == t.distinct().count()
    extra = quality.duplicate_trip_rows(t).agg(F.sum(F.col("copies") - 1)).first()[0]
    assert extra == t.count() - t.distinct().count()


def test_region_box_holds_every_complete_trip(spark):
    t = trips(spark)
    for row in quality.region_bounding_boxes(t).orderBy(F.col("trips").desc()).take(5):
        box = BoundingBox(row["min_lat"], row["min_long"], row["max_lat"], row["max_long"])
        mine = t.where(F.col("region") == row["region"])
        complete = mine.dropna(subset=["origin_lat", "origin_long", "destination_lat", "destination_long"])
        assert filter_bbox(mine, box).count() == complete.count()


def test_regions_per_source_agree_with_regions_for_source(spark):
    t = trips(spark)
    for row in rankings.regions_per_datasource(t).collect():
        listed = sorted(row["regions"]) + ([None] if row["has_null_region"] else [])
        direct = [r["region"] for r in rankings.regions_for_datasource(t, row["datasource"]).collect()]
        assert sorted(listed, key=lambda v: (v is None, v or "")) == sorted(direct, key=lambda v: (v is None, v or ""))


def test_frequencies_sum_to_rows_and_weekly_rows_match_region_reports(spark):
    t = trips(spark)
    assert rankings.region_frequency(t).agg(F.sum("frequency")).first()[0] == t.count()
    everything = {(r["region"], r["start_of_week"], r["average_trips"]) for r in jobs.weekly_avg_all_regions(spark, tables_dir("odd")).collect()}
    for region in ("Velmora", "Sant'Orvena"):
        one = {(region, r["start_of_week"], r["average_trips"]) for r in weekly.weekly_average(t, region=region).collect()}
        assert one and one == {x for x in everything if x[0] == region}


def test_stalest_source_is_rank_one(spark):
    t = trips(spark)
    ranked = rankings.datasource_latest_in_top_regions(t).where("rank_stalest = 1").first()["datasource"]
    assert ranked == rankings.top_regions_source(t, "stalest").first()["datasource"]
